"""Quality rules that clean a text line by line before judging the document.

Each line is judged on its own by three rules (punctuation, navigation,
boilerplate). Failing lines are removed, and a document that loses too much of its
text this way is rejected, as is one that fails the base limits on length and repetition.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_IN_WINDOW = 5
# Rows whose cleaned texts are held beside the originals.
ROWS_AT_ONCE = 256
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# A document is rejected when its removed lines hold more than this share of its words.
MAX_REMOVED_SHARE = 0.5
# A line of at least so many words should hold some sentence punctuation.
LONG_LINE = 12
# Share of a line's words that may carry symbols, shouting marks or separators.
MAX_MARKED_SHARE = 0.3

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SENTENCE_MARK = re.compile(rb"[.,;:!?]|\xe3\x80\x82|\xe2\x80\xa6|\xe0\xa5\xa4")
SEPARATOR = re.compile(rb"(?:^|\s)(?:[|/>-]|\xc2\xbb|\xc2\xb7|\xe2\x80\xba|\xe2\x80\xa2)(?=\s|$)")
BOILERPLATE = re.compile(
    rb"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|enable javascript"
    rb"|we use cookies|accept cookies|subscribe to our newsletter|sign up for our|click here to"
    rb"|skip to (?:main )?content|powered by|back to top|share (?:this )?on (?:facebook|twitter)",
    re.IGNORECASE,
)

REPORT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_words long, base_failed boolean, kept boolean, cleaned string"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window which occurs at least twice, first occurrences included."""
    if len(words) <= WORDS_IN_WINDOW:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    single, width = code, 1
    while width < WORDS_IN_WINDOW:
        # Each window gets a dense number, so the next product cannot overflow.
        code = np.unique(code[:-1] * len(ids) + single[width:], return_inverse=True)[1]
        width += 1
    twice = np.bincount(code)[code] > 1
    covered = np.zeros(len(words), bool)
    for k in range(WORDS_IN_WINDOW):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def line_passes(line: bytes, words: list[bytes]) -> bool:
    """Whether a line with words passes the punctuation, navigation and boilerplate rules."""
    n = len(words)
    marks = len(line) - len(line.translate(None, SYMBOLS + b"!"))
    if marks > MAX_MARKED_SHARE * n and marks > 2:
        return False
    if n >= LONG_LINE and not SENTENCE_MARK.search(line):
        return False
    separators = len(SEPARATOR.findall(line))
    if separators > 2 and separators > MAX_MARKED_SHARE * n / 2:
        return False
    return not (BOILERPLATE.search(line) and n < 40)


def judge(text: bytes) -> tuple:
    """The values of REPORT for one text."""
    words = text.split()
    n, n_dup, removed = len(words), 0, 0
    seen: set[bytes] = set()
    kept_lines = []
    for line in text.split(b"\n"):
        in_line = line.split()
        if in_line:
            n_dup += line in seen
            seen.add(line)
            if not line_passes(line, in_line):
                removed += len(in_line)
                continue
        kept_lines.append(line)
    repeated = repeated_words(words)
    chars = len(text.translate(None, WHITE_SPACE).decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    base_failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    kept = not base_failed and removed <= MAX_REMOVED_SHARE * n
    cleaned = b"\n".join(kept_lines).decode("utf-8", "replace")
    return n, chars, symbols, n_dup, repeated, removed, base_failed, kept, cleaned


def line_report(text: Column, with_text: bool = True) -> Column:
    """A struct of REPORT for a text column; null counts as an empty text.

    with_text=False leaves cleaned null, which saves moving the texts back.
    """

    @F.arrow_udf(f"struct<{REPORT.replace(' ', ':').replace(',:', ',')}>")
    def report(texts: pa.Array) -> pa.Array:
        rows = [judge(t.as_py() or b"") for t in texts]
        kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.string()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        if not with_text:
            columns[-1] = [None] * len(rows)
        names = [field.split()[0] for field in REPORT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return report(text.cast("binary"))


def measure_quality(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id and the values of REPORT except cleaned.

    Texts that are null or empty have no words, so they fail the base limits.
    Repeated rows are judged alike, one by one; other columns of docs are ignored.
    """
    return docs.select("doc_id", line_report(F.col("text"), with_text=False).alias("r")).select("doc_id", "r.*").drop("cleaned")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their failing lines removed and n_chars brought up to date.

    Each text is judged once, and of a batch only the documents that pass are passed on, so memory holds
    little more than the texts of one batch. Null and empty texts fail the base limits, repeated
    rows are judged one by one, and other columns stay as they are.
    """
    place, names = docs.columns.index("text"), docs.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                verdicts = [judge((t.as_py() or "").encode("utf-8", "replace"))[-2:] for t in rows.column(place)]
                cleaned = [text for kept, text in verdicts if kept]
                kept = rows.filter(pa.array([kept for kept, _ in verdicts], pa.bool_()))
                yield kept.set_column(place, rows.schema.field(place), pa.array(cleaned, rows.schema.field(place).type))

    cleaned = docs.mapInArrow(clean, docs.schema)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else cleaned
