"""The whole corpus pipeline over real-looking documents with null, empty and repeated texts among them."""

from collections import defaultdict

import corpus_pipeline
from compraflow.llm import secret_scan


def test_every_stage_takes_effect(spark, data_dir, scratch):
    given = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [r.asDict() for r in given.collect()]
    clean_rows = {r.doc_id for r in corpus_pipeline.clean(spark, given, data_dir).collect()}
    kept = next(r for r in rows if r["doc_id"] in clean_rows)
    first = max(r["doc_id"] for r in rows) + 1
    # The credential is made up for this test.
    texts = [None, "", kept["text"], kept["text"], kept["text"] + "\npassword=abcd1234efgh"]
    added = [kept | {"doc_id": first + i, "text": text, "n_chars": len(text or "")} for i, text in enumerate(texts)]
    spark.createDataFrame(rows + added, given.schema).write.parquet(f"{scratch}/documents.parquet")

    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == given.columns
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen.append([r.doc_id for r in docs.collect()])
    cleaned, distinct, masked, mixed = map(set, seen)
    assert mixed <= masked == distinct < cleaned < {r["doc_id"] for r in rows + added}
    assert not cleaned & {first, first + 1}
    # Of the text and its copies one document stays.
    assert len(distinct & {kept["doc_id"], first + 2, first + 3, first + 4}) <= 1
    assert all(not r.findings for r in secret_scan.find_secrets(docs).collect())

    lengths = defaultdict(int)
    for r in corpus_pipeline.run(spark, scratch).collect():
        lengths[r.sequence_id] += r.length
    assert lengths and max(lengths.values()) <= 2048
