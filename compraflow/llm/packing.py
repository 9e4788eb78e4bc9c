"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, pieces and attention cost (the sum of
squared lengths). Pieces are placed by falling length into the open sequence whose
weighted residual norm after the placement is smallest, among those that hold the piece
under every capacity; if none does, a new one is opened.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_DOCUMENT = 0
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces that one task packs together; more would fill sequences hardly better.
PIECES_IN_BLOCK = 8192
# Encoded words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 400_000

PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacities:
    """What a sequence can hold, and how much each residual counts when one is chosen."""

    tokens: int = 2048
    pieces: int = 2048
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)


class Encoder:
    """Byte-level BPE ids of texts, by the vocabulary in a folder of tokenizer files.

    The ids are those that the tokenizers library gives for byte_bpe_50k.json; the
    same vocabulary as ranks is several times faster. A space before a visible
    character always begins a token, so texts are split there and words met before are looked up.
    The vocabulary's added tokens, such as <|endoftext|>, have one id wherever a text holds them.
    """

    def __init__(self, tokenizer_dir: str):
        import tiktoken

        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
            self._added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in json.load(vocabulary)["added_tokens"]}
        # Without added tokens the pattern matches nothing.
        self._added_at = re.compile("(" + ("|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or r"(?!)") + ")")
        self._spaced = re.compile(r" \s| \Z")
        self._words: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        # Plain texts and added tokens alternate.
        parts = self._added_at.split(text)
        return b"".join(self._added[part] if i % 2 else self._plain_ids(part) for i, part in enumerate(parts))

    def _plain_ids(self, text: str) -> bytes:
        if self._spaced.search(text):
            return self._plain(text)
        known, (first, *rest) = self._words, text.split(" ")
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        out = [self._plain(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._plain(" " + word)
            out.append(ids)
        return b"".join(out)


_ENCODERS: dict[str, Encoder] = {}


def encoder(tokenizer_dir: str) -> Encoder:
    """The encoder of a folder, made once in each worker process."""
    if tokenizer_dir not in _ENCODERS:
        _ENCODERS[tokenizer_dir] = Encoder(tokenizer_dir)
    return _ENCODERS[tokenizer_dir]


def cut(ids: bytes, tokens: int) -> Iterator[tuple[int, int, int]]:
    """(start, length, CRC-32 of the ids) of a document's pieces; only the first may be short of tokens."""
    total = len(ids) // 4
    stops = range((total - 1) % tokens + 1, total + 1, tokens)
    start = 0
    for stop in stops:
        yield start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])
        start = stop


def best_fit(lengths: np.ndarray, capacities: Capacities) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset in it of each piece."""
    limits = np.array([capacities.tokens, capacities.pieces, capacities.attention], float)
    weights = np.array(capacities.weights)
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    room = np.zeros((256, 3))
    number, used = np.zeros(256, np.int64), 0
    opened, smallest = 0, lengths.min(initial=capacities.tokens)
    for i in np.argsort(-lengths, kind="stable"):
        size = np.array([lengths[i], 1, lengths[i] ** 2], float)
        if (size > limits).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds the capacities of a sequence")
        left = room[:used] - size
        fits = (left >= 0).all(axis=1)
        if fits.any():
            k = int(np.where(fits, (left / limits) ** 2 @ weights, np.inf).argmin())
        else:
            if used == len(room):
                room, number = np.concatenate([room, np.zeros_like(room)]), np.concatenate([number, np.zeros_like(number)])
            k, used = used, used + 1
            room[k], number[k], opened = limits, opened, opened + 1
        sequence[i], offset[i] = number[k], capacities.tokens - room[k, 0]
        room[k] -= size
        if (room[k] < [smallest, 1, smallest**2]).any():
            # Nothing fits any more, so the last open sequence takes its place.
            used -= 1
            room[k], number[k] = room[used], number[used]
    return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacities: Capacities = Capacities()) -> DataFrame:
    """Cut and pack every row of docs (doc_id, text); returns PACKED, one row per piece.

    A document is its ids followed by END_OF_DOCUMENT, so a null or empty text is one
    token long. Repeated rows are packed each on their own. Each task packs what it
    has read in blocks of PIECES_IN_BLOCK, which needs no shuffle and bounds its memory.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, after = encoder(tokenizer_dir).ids, TaskContext.get().partitionId() << 40
        end, block = np.array([END_OF_DOCUMENT], "<u4").tobytes(), []

        def packed() -> pa.RecordBatch:
            nonlocal after
            doc_id, piece, start, length, crc = zip(*block, strict=True)
            sequence, offset = best_fit(np.array(length), capacities)
            columns = [doc_id, piece, start, length, crc, sequence + after, offset]
            after += int(sequence.max()) + 1
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            block.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in PACKED.split(", ")])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                block.extend((doc_id, k, *piece) for k, piece in enumerate(cut(ids, capacities.tokens)))
                if len(block) >= PIECES_IN_BLOCK:
                    yield packed()
        if block:
            yield packed()

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pack, PACKED)
