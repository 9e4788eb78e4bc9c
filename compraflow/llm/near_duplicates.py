"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are sets of five-word shingles. Those that agree on a whole band of their
MinHash signatures are candidates. Their signatures are then compared batch by
batch, and a pair is dropped as soon as the agreement so far makes a similarity above the
threshold less likely than the chosen miss probability. What is left is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compraflow.llm.grouping import connected_components, paired_blocks
from compraflow.llm.storage import stored

WORDS_IN_SHINGLE = 5
# Documents are linked from this similarity (intersection by union) on, in hundredths.
MIN_PERCENT = 85
# Of documents that are to stay distinct, copies go from this similarity on.
MIN_PERCENT_OF_COPIES = 80
HASHES = 126
BATCH = 21
MISS_PROBABILITY = 1e-4
BLOCK_ROWS = 256
# Larger sets do not travel with the blocks, which bounds the memory of one.
MAX_CARRIED_SHINGLES = 5000
REMEMBERED_WORDS = 500_000
FILTER_BITS = 2**26

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, HASHES, np.uint32)
_word_hashes: dict[bytes, int] = {}


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_word_hashes) > REMEMBERED_WORDS:
        _word_hashes.clear()
    known, codes = _word_hashes, []
    for word in words:
        code = known.get(word)
        if code is None:
            code = known[word] = xxhash.xxh3_64_intdigest(word)
        codes.append(code)
    codes = np.array(codes, np.uint64)
    n, mix = min(WORDS_IN_SHINGLE, len(codes)), np.uint64(0x9E3779B97F4A7C15)
    # The number of words goes in first, so that short texts never equal a shingle.
    out = np.full(len(codes) - n + 1, n, np.uint64)
    for k in range(n):
        out = (out ^ codes[k : len(codes) - n + 1 + k]) * mix
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(hashes: np.ndarray) -> bytes:
    """The least value of each hash function over the set, as 32-bit numbers."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.uint32(2**32 - 1))
    for k in range(0, len(low), 512):
        mixed = (low[k : k + 512] ^ _OFFSETS[:, None]) * _FACTORS[:, None]
        mixed ^= mixed >> np.uint32(15)
        least = np.minimum(least, (mixed * np.uint32(0x2C1B3C6D)).min(1))
    return least.tobytes()


def _sketch(texts: pa.Array) -> pa.Array:
    sets = [shingles(t.as_py() or b"") for t in texts]
    keys = [hashlib.md5(s.tobytes()).hexdigest() if len(s) else None for s in sets]
    columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.string()), pa.array([signature(s) if len(s) else None for s in sets], pa.binary())]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "signature"])


@lru_cache
def banding(min_percent: int, miss: float = MISS_PROBABILITY) -> tuple[int, int]:
    """Number of bands and of hash values in each: the longest bands of which pairs at the threshold share one, but for the miss probability."""
    missed = lambda rows: (1 - (min_percent / 100) ** rows) ** (HASHES // rows)
    rows = max((r for r in range(1, HASHES + 1) if missed(r) <= miss), default=1)
    return HASHES // rows, rows


@lru_cache
def least_matches(n: int, threshold: float, miss: float) -> int:
    """Fewest of n equal hash values that keep a pair.

    With every similarity equally likely at first, the chance that it reaches the threshold after
    m matches is that of at most m successes in n + 1 trials with the threshold's probability.
    """
    chance = 0.0
    for m in range(n + 1):
        chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if chance >= miss:
            return m
    return n


def survivors(a: np.ndarray, b: np.ndarray, threshold: float, miss: float) -> np.ndarray:
    """Indexes of the rows whose signatures a and b stay likely to reach the threshold, batch after batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), int)
    for k in range(0, a.shape[1], BATCH):
        matches = matches + (a[left, k : k + BATCH] == b[left, k : k + BATCH]).sum(1)
        keep = matches >= least_matches(min(k + BATCH, a.shape[1]), threshold, miss)
        left, matches = left[keep], matches[keep]
    return left


def _signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), -1)


def _likely(threshold: float, miss: float):
    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array) -> pa.Array:
        keep = np.zeros(len(a), bool)
        if len(a):
            keep[survivors(_signatures(a), _signatures(b), threshold, miss)] = True
        return pa.array(keep)

    return likely


def _confirmed(min_percent: int):
    @F.arrow_udf("boolean")
    def confirmed(a: pa.Array, b: pa.Array) -> pa.Array:
        sets = lru_cache(64)(shingles)
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = sets(x.as_py()), sets(y.as_py())
            out.append(similar(x, y, min_percent))
        return pa.array(out, pa.bool_())

    return confirmed


def similar(x: np.ndarray, y: np.ndarray, min_percent: int) -> bool:
    """Whether two shingle sets reach the similarity."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= min_percent * (len(x) + len(y) - common)


def _carried_set(texts: pa.Array) -> pa.Array:
    sets = (shingles(t.as_py() or b"") for t in texts)
    return pa.array([s.tobytes() if len(s) <= MAX_CARRIED_SHINGLES else None for s in sets], pa.binary())


def _links_across(min_percent: int, miss: float):
    """Links (a, b, confirmed) of a block between documents that are not connected yet.

    A link that joins two groups connects them for the rest of the block. Pairs of
    which a set was too large to carry are returned unconfirmed.
    """

    bands, rows = banding(min_percent, miss)

    def compare(table: pa.Table) -> pa.Table:
        is_right = table["is_right"].to_numpy()
        right, left = table.filter(pa.array(is_right)), table.filter(pa.array(~is_right))
        found = []
        if len(left) and len(right):
            sets = lambda side: [None if v is None else np.frombuffer(v, np.uint64) for v in side["shingles"].to_pylist()]
            ids, s, own_sets = left["id"].to_numpy(), _signatures(left["signature"]), sets(left)
            groups, right_groups = left["component"].to_numpy().copy(), right["component"].to_numpy().copy()
            band = left["band"][0].as_py()
            for i, (one, sig, own) in enumerate(zip(right["id"].to_numpy(), _signatures(right["signature"]), sets(right), strict=True)):
                apart = np.nonzero(groups != right_groups[i])[0]
                near = apart[survivors(s[apart], np.broadcast_to(sig, (len(apart), len(sig))), min_percent / 100, miss)]
                # A pair that agrees on several bands is compared by the first of them only.
                agree = (s[near] == sig)[:, : bands * rows].reshape(-1, bands, rows).all(2)
                for k in near[agree.argmax(1) == band]:
                    joined = groups[k]
                    if joined == right_groups[i]:
                        continue
                    carried = own is not None and own_sets[k] is not None
                    if carried and not similar(own, own_sets[k], min_percent):
                        continue
                    found.append((min(one, ids[k]), max(one, ids[k]), carried))
                    if carried:
                        groups[groups == joined] = right_groups[i]
                        right_groups[right_groups == joined] = right_groups[i]
        a, b, confirmed = zip(*found, strict=True) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "confirmed": pa.array(confirmed, pa.bool_())})

    return compare


def _confirm(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their full sets."""
    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    # The common partner is joined last, so that its pairs follow each other.
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.where(_confirmed(min_percent)("text_a", "text_b")).select("a", "b")


def rows_with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is among ids, without shuffling most of the others.

    A bitmap of FILTER_BITS hashed ids (8 MB) is broadcast and drops most other rows where they are
    read; the join drops those that share a bit. With more ids than bits the join does all the work.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmap = ids.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    held = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = rows.select("*", part.alias("_part"), bit.alias("_bit")).join(F.broadcast(bitmap), "_part")
    likely = placed.where(F.getbit(held, (F.col("_bit") % 8).cast("int")) == 1)
    return likely.select(*rows.columns).join(ids, "id", "left_semi")


def near_duplicate_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, miss_probability: float = MISS_PROBABILITY) -> DataFrame:
    """Link the rows of docs (doc_id, text) whose shingle sets are similar by at least min_percent.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by links, itself
    included) and kept (doc_id = component_id). Null texts and texts without words have no
    shingles and no links. Documents with equal sets are compared once. A document is first
    compared with the smallest one that it shares a bucket with, then with the smallest of each
    bucket that this leaves it apart from, then with all others of the buckets where it still
    is apart. So a large group of copies costs about one comparison a document, and no
    link between groups is lost. Other columns are ignored.
    """
    threshold = min_percent / 100
    text = F.col("text").cast("binary")
    sketches = stored(docs.select("doc_id", F.arrow_udf(_sketch, "struct<n_shingles:long,set_key:string,signature:binary>")(text).alias("s")).select("doc_id", "s.*"), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = stored(sets, "sets")
    bands, rows_in_band = banding(min_percent, miss_probability)
    width = 4 * rows_in_band
    keys = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(bands)]
    buckets = sets.select("id", F.posexplode(F.array(*keys)).alias("band", "bucket"))
    firsts = buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("bucket", "first")
    buckets = stored(buckets.join(stored(firsts, "buckets"), "bucket"), "bucket_rows")

    signatures = sets.select("id", "signature")
    side = lambda name: signatures.select(F.col("id").alias(name), F.col("signature").alias(f"signature_{name}"))
    # Only documents that share a bucket are ever compared. Their texts are brought together once.
    texts = docs.select(F.col("doc_id").alias("id"), text.alias("text"))
    texts = stored(rows_with_ids(texts, stored(buckets.select("id").distinct(), "candidates")), "candidate_texts")

    def likely(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        return stored(both.where(_likely(threshold, miss_probability)("signature_a", "signature_b")).select("a", "b"), "likely_pairs")

    def with_components(links: DataFrame) -> DataFrame:
        """The bucket rows with the components of the document and of the bucket's first one."""
        components = stored(connected_components(links), "components")
        component_of = lambda node, name: components.select(F.col("node").alias(node), F.col("component").alias(name))
        rows = buckets.join(component_of("id", "own"), "id", "left").join(component_of("first", "firsts"), "first", "left")
        return stored(rows.select("bucket", "band", "id", "first", F.coalesce("own", "id").alias("component"), F.coalesce("firsts", "first").alias("main")), "bucket_components")

    # One comparison a document connects most copies; the firsts of its other buckets follow only where it stays apart from them.
    compared = likely(buckets.where("id <> first").groupBy("id").agg(F.min("first").alias("a")).select("a", F.col("id").alias("b")))
    links = stored(_confirm(compared, texts, min_percent), "links")
    apart = with_components(links).where("component <> main").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    more = likely(apart.join(compared, ["a", "b"], "left_anti"))
    links = stored(links.union(_confirm(more, texts, min_percent)), "links")

    # Documents that stay apart from the first of a bucket may still be linked with another one in it.
    rows = with_components(links).drop("first")
    apart = rows.where("component <> main")
    mixed = stored(rows.join(stored(apart.select("bucket").distinct(), "mixed_buckets"), "bucket", "left_semi"), "mixed_rows")
    carried = texts.join(mixed.select("id").distinct(), "id").select("id", F.arrow_udf(_carried_set, "binary")("text").alias("shingles"))
    mixed = mixed.join(signatures, "id").join(stored(carried, "carried_sets"), "id")
    blocks = paired_blocks(mixed, mixed.where("component <> main"), "bucket", "id", BLOCK_ROWS)
    across = blocks.groupBy("bucket", "left_block", "right_block").applyInArrow(_links_across(min_percent, miss_probability), "a long, b long, confirmed boolean")
    across = stored(across.distinct(), "links_across")
    unconfirmed = across.where("not confirmed").select("a", "b").join(compared.union(more), ["a", "b"], "left_anti")
    links = links.union(across.where("confirmed").select("a", "b")).union(_confirm(unconfirmed, texts, min_percent))

    components = connected_components(links)
    groups = sets.join(components, F.col("id") == F.col("node"), "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", "set_key").join(stored(groups, "groups"), "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def distinct_documents(docs: DataFrame, min_percent: int = MIN_PERCENT_OF_COPIES) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, with the columns of docs.

    Rows without a doc_id are not compared and all stay.
    """
    named = docs.where("doc_id is not null")
    kept = near_duplicate_documents(named, min_percent).where("kept").select("doc_id").distinct()
    return named.join(kept, "doc_id", "left_semi").select(*docs.columns).union(docs.where("doc_id is null"))
