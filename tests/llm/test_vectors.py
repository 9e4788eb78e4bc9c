from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from compraflow.llm import vectors as vector_search
from compraflow.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, n_links string, kept string"


def brute_force(rows, min_cosine=0.95):
    """vec_id -> (n_links, component_id) by comparing all pairs."""
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = {i: set() for i, _ in rows}
    for i, x in usable.items():
        for j, y in usable.items():
            if i < j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= min_cosine:
                links[i].add(j)
                links[j].add(i)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += links[j]
    return {i: (len(links[i]), component[i]) for i in links}


def result(spark, rows):
    found = near_duplicate_vectors(spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)).collect()
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    return {r.vec_id: (r.n_links, r.component_id) for r in found}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(60, 24))
    vectors = [centers[i % 60] + rng.normal(size=24) * rng.choice([0.05, 0.3, 0.6]) for i in range(400)]
    rows = [(i * 7, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    rows += [(9000 + i, rows[5][1]) for i in range(20)]
    assert result(spark, rows) == brute_force(rows)


def test_odd_vectors_link_with_nothing(spark):
    one = [1.0, 2.0, 2.0]
    rows = [(1, None), (2, []), (3, [0.0, 0.0, 0.0]), (4, [1.0, None, 2.0]), (5, [1.0, float("nan"), 2.0]), (6, [float("inf"), 1.0, 1.0])]
    rows += [(7, one), (8, one), (9, [2.0, 4.0, 4.0]), (10, [1.0, 2.0, 2.0, 0.0]), (11, [-1.0, -2.0, -2.0])]
    found = result(spark, rows)
    assert found == brute_force(rows)
    assert found[7] == (2, 7) and found[10] == (0, 10)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_usable_vectors(spark, rows):
    assert result(spark, rows) == {i: (0, i) for i, _ in rows}


def test_groups_across_many_lists_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_IN_LIST", 30)
    monkeypatch.setattr(vector_search, "CODED_ROWS", 100)
    monkeypatch.setattr(vector_search, "EXACT_ROWS", 20)
    rng = np.random.default_rng(5)
    centers = rng.normal(size=(300, 32))
    vectors = [centers[i % 300 if i < 800 else 0] + rng.normal(size=32) * rng.choice([0.05, 0.15]) for i in range(900)]
    rows = [(i * 3, np.float32(v).tolist()) for i, v in enumerate(vectors)]
    rows += [(5000 + i, rows[7][1]) for i in range(10)]
    assert result(spark, rows) == brute_force(rows)


def test_steps_store_less_than_the_vectors(spark):
    """Lists hold codes, so what the search keeps between its steps stays below the size of the vectors themselves."""
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    x = np.random.default_rng(7).normal(size=(12_000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    before = size()
    assert near_duplicate_vectors(table).where("n_links = 0 and kept").count() == len(x)
    assert size() - before < x.nbytes
