"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of the input tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from compraflow.llm import mixing, near_duplicates, packing, quality, secret_scan
from compraflow.llm.storage import stored


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove failing lines, and the documents that fail the quality rules."""
    return quality.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return secret_scan.mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources by their target weights; a document taken twice has two rows."""
    return mixing.mixed_corpus(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", clean),
    ("near-duplicate removal", deduplicate),
    ("secret masking", mask_secrets),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
