import re

from compraflow.llm.quality import clean_documents, measure_quality

SCHEMA = "doc_id long, text string, n_chars long, kept string, r string"
PROSE = "The office published its yearly report in March, and the council discussed it at length."
MENU = "Home | News | Sport | Weather"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 5)}
    seen, n_dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            n_dup += line in seen
            seen.add(line)
    base_failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(repeated), base_failed


TEXTS = [
    None, "", " \n\t ", PROSE, f"{PROSE}\n{PROSE}\n{PROSE}", f"{PROSE}\n \n \n{MENU}", f"{MENU}\n{MENU} x\n{PROSE[:30]}", "a b c d e a b c d e f g h i j k",
    "uno dos tres\x85 cuatro\x1fcinco ñandú 中文 seis siete ocho nueve diez once", "x " * 30000, "word% " * 20, f"{PROSE}\nAll rights reserved.",
]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_counts_equal_a_plain_count(spark):
    for row in measure_quality(documents(spark, TEXTS)).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed)
        text = TEXTS[row.doc_id]
        assert found == (counts(text) if len(text or "") < 50000 else (30000, 30000, 0, 0, 30000, True)), text
        assert not (row.base_failed and row.kept)


def test_documents_of_failing_lines_go_and_others_lose_the_lines(spark):
    docs = documents(spark, TEXTS)
    kept = {r.doc_id: r for r in clean_documents(docs).collect()}
    assert set(kept) == {3, 5, 8, 11}
    assert kept[5].text == f"{PROSE}\n \n " and kept[5].n_chars == len(kept[5].text)
    assert kept[11].text == PROSE and clean_documents(docs).columns == docs.columns


def test_empty_table(spark):
    assert measure_quality(documents(spark, [])).collect() == []
