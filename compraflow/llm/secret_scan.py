"""Finding credentials in texts, also where they are encoded.

A worklist starts with the text itself. Every layer is scanned, then unwrapped:
percent and backslash escapes and UTF-16 are decoded in place, base64 runs and compressed
data become layers of their own, until no new layer appears. A layer met before at
the same place is not entered again, so data that decodes to itself ends, while
every copy of an encoded credential is found. Positions are carried through every
decoding, so each finding names the span of the original text.
"""

from __future__ import annotations

import binascii
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which findings at one position are listed.
ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
MIN_VALUE = 8

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_RUN = re.compile(r"[0-9a-f]{32,}")

_ESCAPE = re.compile(
    r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\u\{[0-9A-Fa-f]{1,6}\}|\\x[0-9A-Fa-f]{2}"
    # ASCII characters in UTF-16.
    r"|(?:\x00[\x01-\x7f]){8,}|(?:[\x01-\x7f]\x00){8,}[\x01-\x7f]?"
)
# The shortest assignment that counts takes 19 characters of base64 and one of padding.
_BASE64 = re.compile(r"([A-Za-z0-9+/_-]{19,})={0,2}")
# A further line of wrapped base64 holds nothing else, but for the end of a quotation.
_NEXT_LINE = re.compile(r"""(?:\r?\n|(?:\\r)?\\n)[ \t]*([A-Za-z0-9+/_-]+)={0,2}(?=[ \t]*(?:[\r\n\\]|\Z)|["'`<)\]},])""")
_ZSTD_START = b"\x28\xb5\x2f\xfd"
# The first two bytes of zlib data are a multiple of 31.
_ZLIB_STARTS = [bytes([a, b]) for a in range(0x08, 0x80, 0x10) for b in range(256) if (a * 256 + b) % 31 == 0 and not b & 0x20]
_PACKED = re.compile(b"|".join(map(re.escape, [b"\x1f\x8b\x08", _ZSTD_START, *_ZLIB_STARTS])))
# Compressed data is expanded up to this size, which stops decompression bombs.
MAX_EXPANDED_BYTES = 64 << 20

FINDINGS = "array<struct<kind:string,start:int,end:int,depth:int>>"


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the credentials written plainly in text."""
    for m in _ASSIGNED.finditer(text):
        if m.end(2) - m.start(2) >= MIN_VALUE:
            yield ASSIGN, m.start(), m.end()
    for kind, pattern in ((ACCESS, _ACCESS_KEY), (HEX, _HEX_RUN)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end()


class _Layer:
    """A decoded text; character i stands for the original span starts[i] to ends[i]."""

    def __init__(self, text: str, starts=None, ends=None, depth: int = 0):
        self.text, self.starts, self.ends, self.depth = text, starts, ends, depth

    def span(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (int(self.starts[start]), int(self.ends[end - 1]))


def _unescape(run: str) -> tuple[str, list[int]]:
    """The characters of an escape sequence, and the offset in it where each ends."""
    if "\0" in run:
        chars = run.replace("\0", "")
        return chars, [min(2 * i + 2, len(run)) for i in range(len(chars))]
    if run[0] == "\\":
        code = int(run.strip("\\ux{}"), 16)
        return (chr(code) if code < 0x110000 else "�"), [len(run)]
    raw = bytes.fromhex(run.replace("%", ""))
    try:
        chars = raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1"), [3 * (i + 1) for i in range(len(raw))]
    return chars, (3 * np.cumsum([len(c.encode("utf-8")) for c in chars])).tolist()


def _without_escapes(layer: _Layer) -> _Layer | None:
    """The layer with its URL and Unicode escapes and UTF-16 decoded; None if it has none."""
    pieces, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(layer.text):
        chars, stops = _unescape(m.group())
        plain = np.arange(at, m.start())
        pieces += [layer.text[at : m.start()], chars]
        starts += [plain, m.start() + np.array([0, *stops[:-1]])]
        ends += [plain + 1, m.start() + np.array(stops)]
        at = m.end()
    if not pieces:
        return None
    plain = np.arange(at, len(layer.text))
    starts, ends = np.concatenate([*starts, plain]), np.concatenate([*ends, plain + 1])
    if layer.starts is not None:
        starts, ends = layer.starts[starts], layer.ends[ends - 1]
    return _Layer("".join(pieces) + layer.text[at:], starts, ends, layer.depth + 1)


def _expanded(raw: memoryview) -> tuple[bytes, int | None] | None:
    """The content of the compressed data that raw starts with and the data's length, None where it is cut off.

    None if raw starts with anything else than gzip, zlib or Zstandard data.
    """
    try:
        if raw[:4] != _ZSTD_START:
            unpacker = zlib.decompressobj(47)
            content = unpacker.decompress(raw, MAX_EXPANDED_BYTES)
            return content, len(raw) - len(unpacker.unused_data) if unpacker.eof else None
        unpacker, content = zstandard.ZstdDecompressor().decompressobj(), bytearray()
        # Small steps bound what a decompression bomb can expand to at once.
        for k in range(0, len(raw), 1024):
            content += unpacker.decompress(raw[k : k + 1024])
            if unpacker.eof:
                return bytes(content), min(k + 1024, len(raw)) - len(unpacker.unused_data)
            if len(content) >= MAX_EXPANDED_BYTES:
                break
        return bytes(content), None
    except (zlib.error, zstandard.ZstdError):
        return None


def _unpacked(raw: bytes) -> Iterator[tuple[bytes, int, int, bool]]:
    """The content of all compressed data in raw, its start and end there, and whether it is whole.

    Data packed repeatedly is unpacked to the last.
    """
    after = 0
    for m in _PACKED.finditer(raw):
        found = _expanded(memoryview(raw)[m.start() :]) if m.start() >= after else None
        if not found or not found[0]:
            continue
        content, length = found
        if length is not None:
            after = m.start() + length
        while _PACKED.match(content) and (inner := _expanded(memoryview(content))) and inner[0] not in (b"", content):
            content = inner[0]
        yield content, m.start(), len(raw) if length is None else after, length is not None


def _base64_runs(text: str) -> Iterator[tuple[str, np.ndarray, int]]:
    """The characters of each base64 run without its padding, their positions, and the run's end.

    Lines of equal length, the last one at most as long, are one wrapped run.
    """
    at = 0
    while m := _BASE64.search(text, at):
        lines, at, width = [m.span(1)], m.end(), len(m[1])
        while lines[-1] == (at - width, at) and (more := _NEXT_LINE.match(text, at)) and len(more[1]) <= width:
            lines.append(more.span(1))
            at = more.end()
        yield "".join(text[start:stop] for start, stop in lines), np.concatenate([np.arange(*line) for line in lines]), at


def _base64_layers(layer: _Layer) -> Iterator[_Layer]:
    """The layers that base64 runs hold: their bytes, one character each, and the content of compressed data in them.

    What stands before the encoded data may belong to the run, so it is decoded from each of its first four characters.
    """

    def inner(content: bytes, starts: np.ndarray, ends: np.ndarray) -> _Layer:
        if layer.starts is not None:
            starts, ends = layer.starts[starts], layer.ends[ends - 1]
        return _Layer(content.decode("latin-1"), starts, ends, layer.depth + 1)

    for run, places, end in _base64_runs(layer.text):
        run = run.replace("-", "+").replace("_", "/")
        for skipped in range(4):
            # A single character after the last group of four holds no whole byte.
            chars = run[skipped : len(run) - ((len(run) - skipped) % 4 == 1)]
            raw = binascii.a2b_base64(chars + "=" * (-len(chars) % 4))
            if not raw:
                continue
            first = np.arange(len(raw)) * 4 // 3 + skipped
            last = (np.arange(len(raw)) * 8 + 7) // 6 + skipped
            starts, ends = places[first], places[last] + 1
            for content, start, stop, whole in _unpacked(raw):
                if whole:
                    # What is stored uncompressed in it would be found twice.
                    raw = raw[:start] + b" " * (stop - start) + raw[stop:]
                stop = end if stop == len(raw) else int(ends[stop - 1])
                yield inner(content, np.full(len(content), starts[start]), np.full(len(content), stop))
            if not raw.isspace():
                yield inner(raw, starts, ends)


def find_in_text(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of every credential, by start and kind; depth 0 is the text as written."""
    found: dict[tuple[str, int, int], int] = {}
    worklist, met = [_Layer(text)], {(text, 0, len(text))}
    while worklist:
        layer = worklist.pop(0)
        for kind, start, end in scan(layer.text):
            found.setdefault((kind, *layer.span(start, end)), layer.depth)
        unescaped = _without_escapes(layer) if any(c in layer.text for c in "%\\\0") else None
        for inner in [*([unescaped] if unescaped else []), *_base64_layers(layer)]:
            place = (inner.text, *inner.span(0, len(inner.text)))
            if place not in met:
                met.add(place)
                worklist.append(inner)
    rows = [(*key, depth) for key, depth in found.items()]
    return sorted(rows, key=lambda r: (r[1], KINDS.index(r[0]), r[2]))


def masked(text: str) -> str:
    """The text with every credential replaced by its kind in brackets, overlapping ones by the first kind."""
    out, at = [], 0
    for kind, start, end, _ in find_in_text(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _text_of(value: pa.Scalar) -> str:
    return (value.as_py() or b"").decode("utf-8", "replace")


def _find(texts: pa.Array) -> pa.Array:
    rows = [[dict(zip(("kind", "start", "end", "depth"), r, strict=True)) for r in find_in_text(_text_of(t))] for t in texts]
    entry = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("depth", pa.int32())])
    return pa.array(rows, pa.list_(entry))


def _mask(texts: pa.Array) -> pa.Array:
    return pa.array([masked(_text_of(t)) if t.is_valid else None for t in texts], pa.string())


def secret_findings(text: Column) -> Column:
    """An array of the credentials in a text column, by start and kind; empty for null or empty texts."""
    return F.arrow_udf(_find, FINDINGS)(text.cast("binary"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and findings for every row of docs; repeated rows give repeated findings."""
    return docs.select("doc_id", secret_findings(F.col("text")).alias("findings"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """docs with the credentials in text replaced by their kind; n_chars follows, null texts stay null."""
    masked_docs = docs.withColumn("text", F.arrow_udf(_mask, "string")(F.col("text").cast("binary")))
    return masked_docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked_docs
