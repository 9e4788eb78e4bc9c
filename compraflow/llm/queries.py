"""The operators applied to whole tables, with their usual parameters.

Each function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from compraflow.llm import chat_format, html_text, mixing, near_duplicates, packing, pseudonyms, quality, resampling, secret_scan, token_alignment, toxicity, vectors, warc
from compraflow.llm.storage import stored, work_folder

CAPTURED_AT = "2025-01-01T00:00:00Z"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def web_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list each page's capture."""
    path = work_folder(spark, "archives")
    warc.write_archives(_table(spark, tables_dir, "pages"), path, CAPTURED_AT)
    # The archives are parsed once for all kinds of records; payloads stay there, since only their sizes and digests are listed.
    records = stored(warc.read_records(spark, path).drop("payload"), "records")
    captures = warc.assemble_captures(records)
    page_id = F.element_at("metadata.fields", "page-id").cast("long")
    kind, digest = F.col("response.record_type"), F.col("response.declared_digest")
    rows = captures.select("capture_id", page_id.alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"), digest.alias("payload_digest"), kind.alias("record_type"), F.col("response.refers_to").alias("refers_to_id"))
    rows = stored(rows, "captures")
    original = rows.where("record_type = 'response'").select(F.col("capture_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    joined = rows.join(original, "refers_to_id", "left")
    return joined.select("page_id", F.coalesce("full_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.measure_quality(_table(spark, tables_dir, "documents"))


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.near_duplicate_documents(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels."""
    return toxicity.score_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str = "change this key") -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonyms.pseudonymize(_table(spark, tables_dir, "documents"), key)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, by the vocabulary in TOKENIZER_DIR."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of those written plainly, and the spans of all."""
    rows = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    plain = F.filter("findings", lambda f: f["depth"] == 0)
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(plain, lambda f: f["kind"] == F.lit(kind))).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS]
    return rows.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and where it first does."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    rows = html_text.extract_articles(_table(spark, tables_dir, "pages"))
    return rows.withColumn("n_chars", F.char_length("text").cast("long"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Size and digests of each conversation's turns and of what its loss covers, read back from the formatted text."""
    rows = chat_format.format_conversations(turns)
    said = F.array_join(F.transform(chat_format.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    rows = rows.select("*", said.alias("said"), F.array_join(chat_format.read_loss(F.col("formatted"), F.col("loss_spans")), "").alias("learnt"))
    return rows.select(
        F.col("tree_id").alias("conv_id"), "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents drawn by their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between the tokens of two vocabularies over all documents, by the files in TOKENIZER_DIR."""
    return token_alignment.align_tokenizers(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
