"""Importance resampling against a plain word-by-word computation; the texts are made up for the test."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from compraflow.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lowered)


def _bucket(word):
    return zlib.crc32(word.encode()) % 10000


def _expected(docs, target):
    s, t = (Counter(_bucket(w) for text in texts for w in _words(text)) for texts in ([d[1] for d in docs], target))
    n_s, n_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
    rows = {}
    for doc_id, text in docs:
        words = _words(text)
        weight = sum(gain(_bucket(w)) for w in words) // len(words) if words else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows[doc_id] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-r[2], i) for i, r in rows.items() if r[0] >= 20)
    ranks = {i: k for k, (_, i) in enumerate(able[: 10 * len(able) // 100], 1)}
    return {i: (*r, ranks.get(i)) for i, r in rows.items()}


@pytest.mark.parametrize("batch_bytes", [1, 4_000_000])
def test_scores_and_ranks_equal_plain_computation(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(resampling, "BATCH_BYTES", batch_bytes)
    rng = random.Random(4)
    vocabulary = ["Uno", "dos,", "TRES", "ñandú", "x-y", "1984", "...", "中文", "\U0001f600", "É", "a\x00b", "licitación", "w" * 300]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 21, 60])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\t\n "), (303, "uno " * 5000)]
    target = ["dos tres 1984 " * 9, None, "ñandú"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3)
    rows = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in rows} == _expected(docs, target)
    assert len(rows) == len(docs)


def test_repeated_rows_and_missing_ids_are_ranked_on_their_own(spark):
    text = " ".join(f"palabra{i}" for i in range(25))
    docs = spark.createDataFrame([(7, text)] * 30 + [(None, text)] * 30, "doc_id long, text string")
    ranks = [r.rank for r in resampling.resample(docs, docs).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5, 6]
    assert len(ranks) == 60


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
