"""Importance resampling of documents towards a target distribution.

Documents and target texts are bags of words hashed into buckets. A bucket's gain tells how
much more frequent it is in the target texts, a document's weight is the mean gain of its
words, and adding Gumbel noise to the weights turns the highest scores into a sample
without replacement in proportion to importance.

Buckets are CRC-32 values, computed for all distinct words of a batch at once: words of
equal length form the rows of a byte matrix, whose columns update all checksums in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from compraflow.llm.storage import stored

BUCKETS = 10_000
# Documents with fewer words are never drawn.
MIN_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
# Texts are hashed together until they hold so many bytes.
BATCH_BYTES = 4_000_000

SPACE = 32
# Lower-cases A-Z and turns all but letters, digits and bytes of longer characters into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else SPACE for b in range(256))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


def crc32_of_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of the byte runs of data that begin at starts."""
    out = np.zeros(len(starts), np.uint32)
    by_length = np.argsort(lengths, kind="stable")
    sizes, first = np.unique(lengths[by_length], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(by_length, first[1:]), strict=False):
        crc, place = np.full(len(rows), 0xFFFFFFFF, np.uint32), starts[rows]
        for column in range(size):
            crc = CRC_TABLE[(crc ^ data[place + column]) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of the texts, in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join([*[t.translate(PLAIN) for t in texts], b""]), np.uint8)
    in_word = data != SPACE
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.int64), counts
    # Without the spaces the words are an Arrow array, which finds the distinct ones.
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[in_word])])
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    bounds = np.frombuffer(distinct.buffers()[1], np.int64)[: len(distinct) + 1]
    crc = crc32_of_words(np.frombuffer(distinct.buffers()[2], np.uint8), bounds[:-1], np.diff(bounds))
    return (crc % BUCKETS).astype(np.int64)[coded.indices.to_numpy()], counts


def _in_batches(texts: pa.Array) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text.as_py() or b"")
        size += len(batch[-1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of the text column fall into each bucket; the driver gets one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in _in_batches(batch.column(0)):
                total += np.bincount(word_buckets(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(BUCKETS, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, add-one smoothed."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratio = lambda s, t: (t + 1) * s_all / ((s + 1) * t_all)
    return np.array([math.floor(1000 * math.log(ratio(s, t))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weights(gains: np.ndarray):
    @F.arrow_udf("struct<n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        numbers, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in _in_batches(texts):
            buckets, counts = word_buckets(part)
            sums = np.concatenate([[0], np.cumsum(gains[buckets])])
            ends = np.cumsum(counts)
            numbers.append(counts)
            weights.append((sums[ends] - sums[ends - counts]) // np.maximum(counts, 1))
        columns = [pa.array(np.concatenate(c), pa.int64()) for c in (numbers, weights)]
        return pa.StructArray.from_arrays(columns, ["n_features", "weight"])

    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise drawn from a hash of the id, the same on every run; a null id counts as ''."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw percent of the docs (doc_id, text) that have min_words, by likeness to the target texts (text).

    Returns every row of docs as doc_id, n_features (words), weight, score and rank: 1, 2, 3 and so on by
    falling score, ties by doc_id, null for those not drawn. Null and empty texts have no words and weight 0.
    Repeated rows are drawn each on their own; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", _weights(gains)(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "scores")

    # Scores are thousandths between the least gain and the greatest plus the noise's range, so few are distinct.
    long_enough = F.col("n_features") >= min_words
    by_score = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = by_score.select(F.col("score").alias("of_score"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    ranked = scored.join(F.broadcast(places), long_enough & (F.col("score") == F.col("of_score")), "left")
    equal = Window.partitionBy("score", F.col("before").isNull()).orderBy("doc_id")
    rank = (F.col("before") + F.row_number().over(equal)).cast("long")
    ranked = ranked.withColumn("rank", rank)
    drawn = F.col("rank") <= F.floor(F.col("all") * percent / 100)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("rank")).alias("rank"))
