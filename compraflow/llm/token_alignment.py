"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text cover the same bytes. Two pointers, one in each
sequence, meet every pair of overlapping tokens; where two tokens end at the same
byte, the texts are cut into groups. The pointers of all texts of a batch move in
lockstep, as two NumPy vectors, and texts that are finished leave the vectors.
Long texts enter as several lanes of LANE_TOKENS each, so no step works for one text alone.

How often two tokens are linked in the whole corpus is counted over blocks of texts:
a block sends each of its distinct pairs once and gets the pair's count back, so
neither a frequent pair nor the table of all pairs has to fit anywhere whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compraflow.llm.packing import SPLIT_PATTERN
from compraflow.llm.storage import stored

# A block takes texts until it holds so many bytes; the last text may exceed them.
BLOCK_BYTES = 4_000_000
LANE_TOKENS = 512
# What follows an id in the text of the groups: another of the same vocabulary, those of B, the next group.
MARKS = ",|;"

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, places binary, pairs array<long>, links array<long>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokenizers:
    """The byte-level vocabulary A and the piece vocabulary B of a folder, with the bytes of every token."""

    def __init__(self, tokenizer_dir: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens_a = pa.array([by_rank.get(i, b"") for i in range(max(by_rank) + 1)], pa.large_binary())
        self.tokens_b = pa.array([self._piece(i) for i in range(self._b.vocab_size())], pa.large_binary())
        self.length_a, self.length_b = (pc.binary_length(tokens).to_numpy() for tokens in (self.tokens_a, self.tokens_b))

    def _piece(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of a space and each text, by A and by B; both are empty unless they spell exactly that."""
        whole = [" " + text if text else "" for text in texts]
        a = [self._a.encode_to_numpy(text, disallowed_special=()) for text in whole]
        b = [np.array(ids, np.uint32) for ids in self._b.encode(texts, num_threads=1)]
        spelt = [text.encode() for text in whole]
        together = b"".join(spelt)
        if self.spell(self.tokens_a, a) != together or self.spell(self.tokens_b, b) != together:
            for i, text in enumerate(spelt):
                if not self.spell(self.tokens_a, a[i : i + 1]) == text == self.spell(self.tokens_b, b[i : i + 1]):
                    a[i] = b[i] = np.zeros(0, np.uint32)
        return a, b

    @staticmethod
    def spell(tokens: pa.Array, ids: list[np.ndarray]) -> bytes:
        """The joined bytes of all ids."""
        taken = tokens.take(pa.array(np.concatenate(ids)))
        return taken.buffers()[2].to_pybytes() if sum(map(len, ids)) else b""


_TOKENIZERS: dict[str, Tokenizers] = {}


def tokenizers(tokenizer_dir: str) -> Tokenizers:
    """The tokenizers of a folder, loaded once in each worker process."""
    if tokenizer_dir not in _TOKENIZERS:
        _TOKENIZERS[tokenizer_dir] = Tokenizers(tokenizer_dir)
    return _TOKENIZERS[tokenizer_dir]


def merge_tokens(end_a: np.ndarray, end_b: np.ndarray, first_a: np.ndarray, lane_tokens: int = LANE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of texts laid end to end.

    end_a and end_b are the bytes where tokens end, first_a the first A token of each text.
    Returns the A and the B token of each link, and for each A and each B token whether a group ends with it.
    """
    n = len(end_a)
    cut_a, cut_b = np.zeros(n, bool), np.zeros(len(end_b), bool)
    if not n:
        return np.zeros(0, int), np.zeros(0, int), cut_a, cut_b
    sizes = np.diff(first_a, append=n)
    lanes = -(-sizes // lane_tokens)
    within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(first_a, lanes) + within * lane_tokens
    stop = np.append(a[1:], n)
    # A lane begins at the B token that covers the first byte of its first A token.
    b = np.searchsorted(end_b, np.where(a > 0, end_a[a - 1], 0), side="right")
    links_a, links_b = [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        ends_a, ends_b = end_a[a], end_b[b]
        together = ends_a == ends_b
        cut_a[a[together]] = True
        cut_b[b[together]] = True
        a, b = a + (ends_a <= ends_b), b + (ends_b <= ends_a)
        running = a < stop
        if not running.all():
            a, b, stop = a[running], b[running], stop[running]
    return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b


@lru_cache(4)
def _marked_ids(n: int) -> pa.Array:
    return pa.array([f"{i}{mark}" for i in range(n) for mark in MARKS], pa.large_string())


def _spelt_groups(ids_a: np.ndarray, ids_b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """All groups as text, each ended by a semicolon, and where each id's text begins and the last one's ends."""
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    before_b = np.concatenate([[0], np.nonzero(cut_b)[0] + 1])
    before_a = np.concatenate([[0], np.nonzero(cut_a)[0] + 1])
    place_a = np.arange(len(ids_a)) + before_b[group_a]
    place_b = np.arange(len(ids_b)) + before_a[group_b + 1]
    ids, mark = np.empty((2, len(ids_a) + len(ids_b)), np.int64)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a], mark[place_b] = np.where(cut_a, 1, 0), np.where(cut_b, 2, 0)
    spelt = _marked_ids(int(ids.max()) + 1).take(pa.array(ids * len(MARKS) + mark))
    offsets = np.frombuffer(spelt.buffers()[1], np.int64)[: len(ids) + 1]
    return memoryview(spelt.buffers()[2]), offsets


def align_block(a: list[np.ndarray], b: list[np.ndarray], length_a: np.ndarray, length_b: np.ndarray) -> tuple[dict[str, np.ndarray], list[str], list[bytes], np.ndarray, np.ndarray]:
    """Align the texts of a block, given the A and the B ids of each.

    Returns the counts of each text, the digest of its groups, its distinct links as
    compressed places in the block's pairs with their numbers, the pairs, and how many links each has.
    """
    n, n_a, n_b = len(a), np.array(list(map(len, a))), np.array(list(map(len, b)))
    ids_a, ids_b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
    first_a = np.cumsum(n_a) - n_a
    link_a, link_b, cut_a, cut_b = merge_tokens(np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b]), first_a[n_a > 0])
    text_of = np.repeat(np.arange(n), n_a)
    linked = text_of[link_a]
    coded = pa.array(ids_a[link_a] << 32 | ids_b[link_b]).dictionary_encode()
    pairs, found = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    order = np.argsort(pairs)
    pairs, links = pairs[order], np.bincount(found, minlength=len(pairs))[order]
    place = np.argsort(order)[found]
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of[cut_a], minlength=n), "n_links": np.bincount(linked, minlength=n)}

    digests = [""] * n
    if len(ids_a):
        text, offsets = _spelt_groups(ids_a, ids_b, cut_a, cut_b)
        ends = offsets[np.cumsum(n_a + n_b)]
        starts = np.concatenate([[0], ends[:-1]])
        # The last group's semicolon is no part of the text.
        digests = [hashlib.sha256(text[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]

    own, times = np.unique(linked * max(len(pairs), 1) + place, return_counts=True)
    stops = np.searchsorted(own // max(len(pairs), 1), np.arange(n), side="right")
    own %= max(len(pairs), 1)
    pack, places, start = zstandard.ZstdCompressor(1).compress, [], 0
    for stop in stops.tolist():
        places.append(pack(np.concatenate([np.diff(own[start:stop], prepend=0), times[start:stop]]).astype("<u4").tobytes()))
        start = stop
    return counts, digests, places, pairs, links


def _aligned(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """ALIGNED: a row per text, of which the first of each block holds the block's pairs."""
    names = [field.split()[0] for field in ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number = tokenizers(tokenizer_dir), TaskContext.get().partitionId() << 32
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            counts, digests, places, pairs, links = align_block(*tools.encode(texts), tools.length_a, tools.length_b)
            once = lambda values: pa.array([values] + [None] * (len(texts) - 1), pa.list_(pa.int64()))
            columns = [pa.array(doc_ids, pa.int64()), pa.array([number] * len(texts), pa.int64()), *[pa.array(counts[c], pa.int64()) for c in COUNTS]]
            return pa.RecordBatch.from_arrays([*columns, pa.array(digests), pa.array(places, pa.binary()), once(pairs), once(links)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                texts.append((text.as_py() or b"").decode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield block()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(align, ALIGNED)


def _with_pair_counts(key: tuple, texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """The texts of one block with the corpus-wide counts of their links."""
    order = np.argsort(pairs["pair"].to_numpy())
    n, best = pairs["n"].to_numpy()[order], pairs["best"].to_numpy()[order]
    unpack, n_best, count_sum = zstandard.ZstdDecompressor().decompress, [], []
    for packed in texts["places"].to_pylist():
        steps, times = np.frombuffer(unpack(packed), "<u4").reshape(2, -1).astype(np.int64)
        places = np.cumsum(steps)
        n_best.append(int(times[best[places]].sum()))
        count_sum.append(int((times * n[places]).sum()))
    found = texts.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
    return found.select([field.split()[0] for field in RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Align the tokens of both vocabularies over every row of docs (doc_id, text).

    Returns RESULT, one row per row of docs: numbers of A and B tokens, groups and links;
    n_best, the links whose pair is the most frequent one of its B token in all texts, ties
    included; count_sum, the sum over the links of how often their pair is linked in all texts; and
    the SHA-256 of the groups, written as "a1,a2|b1;a3|b2". Texts that are null, empty or not spelt
    exactly by both vocabularies have no tokens: their numbers are 0 and the digest is ''.
    Repeated rows count each on their own; other columns are ignored.
    """
    aligned = stored(_aligned(docs, tokenizer_dir), "aligned_texts")
    in_block = aligned.where("pairs is not null").select("block", F.explode(F.arrays_zip("pairs", "links")).alias("p"))
    in_block = in_block.select("block", F.col("p.pairs").alias("pair"), F.col("p.links").alias("links"))
    counts = in_block.groupBy("pair").agg(F.sum("links").alias("n"))
    # A B token has at most as many pairs as A has tokens.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    counts = stored(counts.select("pair", "n", (F.col("n") == F.max("n").over(of_b)).alias("best")), "pair_counts")
    known = in_block.select(F.col("block").alias("of_block"), "pair").join(counts, "pair")
    texts = aligned.drop("pairs", "links")
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_with_pair_counts, RESULT)
