"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. Slot i takes the point frac(i * golden ratio) of the
unit interval, on which every source holds a stretch as long as its share, so any run of
slots draws from the sources close to their shares. Each source's documents are shuffled
and laid end to end, cut into blocks of equal length, and its k-th block fills its
k-th slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from compraflow.llm.grouping import running_start
from compraflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = 0.6180339887498949
WEIGHTS = (3, 1, 2)
# The mix holds this many times the words of all documents.
SHARE = 1.5
# No document is taken more often than this.
MAX_REPEATS = 2
WORDS_IN_BLOCK = 128
# A source's documents are shuffled and summed in so many parts.
SHUFFLE_PARTS = 1024
SLOTS_IN_PART = 65536


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words, 0 for a null text); rows that repeat a doc_id are one document."""
    rows = docs.select("doc_id", F.struct(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), "source").alias("d"))
    return rows.groupBy("doc_id").agg(F.max("d").alias("d")).select("doc_id", "d.source", "d.size")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """source_no, source, source_size and target (words) of each source.

    Sources are numbered by name, null last, and take the weights in turn. A source
    whose share exceeds max_repeats times its size stops there and the others share the
    rest by weight. The rank by size per weight tells which sources stop: the level that
    the others reach is the largest of the levels left after each stopped source.
    There is one row per source, so the windows over all of them are small.
    """
    if not 0 < share <= max_repeats:
        raise ValueError("share must be above 0 and at most max_repeats")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("source_no"), F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    rows = rows.withColumn("weight", turn).withColumn("most", F.col("source_size") * max_repeats)
    every = Window.partitionBy()
    later = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * share - (F.sum("most").over(every) - F.sum("most").over(later))
    rows = rows.withColumn("level", left / F.sum("weight").over(later))
    level = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(every)
    target = F.coalesce(F.least(F.col("most").cast("double"), level * F.col("weight")), F.lit(0.0))
    return rows.select("source_no", "source", "source_size", target.alias("target"))


def mix_schedule(sizes: DataFrame, targets: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """The mix: slot, doc_id, repeat (from 0), first_word (from 0) and n_words of each piece.

    Each source gives exactly its rounded target. A source's last blocks may find no
    slot, as its number of slots differs from its share by a few; they follow after all slots.
    """
    spark = sizes.sparkSession
    # One row per source.
    quotas = [(r.source_no, r.source, r.source_size, round(r.target)) for r in targets.orderBy("source_no").collect()]
    total = sum(q[3] for q in quotas)
    bounds, below = [], 0
    for *_, quota in quotas:
        below += quota
        bounds.append(below / max(total, 1))
    n_slots = -(-total // WORDS_IN_BLOCK)
    point = F.pmod(F.col("id") * F.lit(GOLDEN_RATIO), F.lit(1.0))
    bounds_before = F.filter(F.array(*map(F.lit, bounds[:-1])) if len(bounds) > 1 else F.array().cast("array<double>"), lambda b: b <= point)
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), F.size(bounds_before).alias("source_no"), F.lit(1).alias("one"))
    slots = running_start(slots, ["source_no"], F.floor(F.col("slot") / SLOTS_IN_PART), ["slot"], "one", "block")

    known = spark.createDataFrame(quotas, "source_no int, named string, source_size long, quota long")
    docs = sizes.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("named")))
    docs = docs.withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed)))
    part = F.pmod(F.col("shuffled"), F.lit(SHUFFLE_PARTS))
    docs = running_start(docs, ["source_no"], part, ["shuffled", "doc_id"], "size", "start")
    docs = docs.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    docs = docs.withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size"))
    docs = docs.withColumn("stop", F.least(F.col("start") + F.col("size"), "quota")).where("start < stop")
    block = lambda word: F.floor(word / WORDS_IN_BLOCK)
    docs = docs.withColumn("block", F.explode(F.sequence(block(F.col("start")), block(F.col("stop") - 1))))
    first = F.greatest("start", F.col("block") * WORDS_IN_BLOCK)
    n_words = F.least("stop", (F.col("block") + 1) * WORDS_IN_BLOCK) - first
    pieces = docs.select("source_no", "block", "doc_id", "repeat", (first - F.col("start")).alias("first_word"), n_words.alias("n_words"))
    slot = F.coalesce("slot", F.col("block") + n_slots)
    return pieces.join(slots, ["source_no", "block"], "left").select(slot.alias("slot"), "doc_id", "repeat", "first_word", "n_words")


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: doc_id, size, source_size, target (of its source), taken, the words the mix takes from it, and first_slot.

    first_slot is the document's first place in the mix. Documents that are not taken have 0 words and no slot. The same rows and seed always give the same mix.
    """
    sizes = stored(measured(docs), "sizes")
    targets = stored(source_targets(sizes), "targets")
    taken = mix_schedule(sizes, targets, seed=seed).groupBy("doc_id").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    named = targets.withColumnRenamed("source", "named")
    rows = sizes.join(named, F.col("source").eqNullSafe(F.col("named"))).join(taken, "doc_id", "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_corpus(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, one row each time a document is taken, with the columns of docs.

    Rows are in the order of their first slots, so that any stretch of them draws from all sources.
    Where a source's target ends inside a document, the row keeps the words taken,
    joined by single spaces.
    """
    sizes = stored(measured(docs), "sizes")
    schedule = mix_schedule(sizes, source_targets(sizes), seed=seed)
    taken = schedule.groupBy("doc_id", "repeat").agg(F.sum("n_words").alias("_taken"), F.min("slot").alias("_slot")).join(sizes.select("doc_id", F.col("size").alias("_size")), "doc_id")
    rows = docs.dropDuplicates(["doc_id"]).join(taken.withColumnRenamed("repeat", "_repeat"), "doc_id").orderBy("_slot", "doc_id", "_repeat")
    words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("_taken").cast("int")), " ")
    new = {"text": F.when(F.col("_taken") < F.col("_size"), words).otherwise(F.col("text"))}
    rows = rows.withColumns(new)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    return rows.select(*docs.columns)
