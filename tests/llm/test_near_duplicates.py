import random
import re

import numpy as np
import pyarrow as pa

from compraflow.llm import near_duplicates
from compraflow.llm.grouping import connected_components
from compraflow.llm.near_duplicates import distinct_documents, least_matches, near_duplicate_documents

SCHEMA = "doc_id long, text string, component_id string, id string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def brute_force(rows, min_percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    ids = sorted(sets)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])]
    group = components(ids, linked)
    return {i: (len(sets[i]), group[i], group[i] == i) for i in ids}


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([6, 40, 150, 400]))]
        for copy in range(rng.choice([1, 2, 15])):
            rows.append((len(rows) * 3 + 1, edited(words, rng.choice([0, 0, 1, 2, 3, 5]), rng)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One two"), (1004, "one  TWO"), (1005, "one two three"), (1006, "É a"), (1007, "é a")]
    rows += [(2000, "long " * 60000 + "end"), (2001, "long " * 50000 + "end")]
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_documents(df).collect()}
    expected = brute_force(rows)
    assert found == expected
    kept = distinct_documents(df)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == {i for i, v in brute_force(rows, 80).items() if v[2]}


def test_distinct_documents_drop_copies_from_80_percent_on_and_keep_rows_without_an_id(spark):
    # A changed word changes the five shingles that it is in.
    words = [f"w{i}" for i in range(50)]
    near, far = words[:25] + ["new"] + words[26:], words[:15] + ["new"] + words[16:30] + ["new"] + words[31:]
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far)), (None, " ".join(words)), (None, None)]
    shared = len(shingle_set(rows[0][1]) & shingle_set(rows[1][1])) / len(shingle_set(rows[0][1]) | shingle_set(rows[1][1]))
    assert 0.8 <= shared < 0.85
    kept = distinct_documents(spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3]


def test_bands_rarely_miss_a_pair_at_the_threshold():
    assert near_duplicates.banding(85) == (21, 6)
    for percent in (50, 80, 85, 95):
        bands, rows = near_duplicates.banding(percent)
        assert bands * rows <= near_duplicates.HASHES and (1 - (percent / 100) ** rows) ** bands <= 1e-4


def test_empty_table(spark):
    assert near_duplicate_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(2)
    names = rng.sample(range(10_000), 90)
    links = [(names[i], names[i + 1]) for i in range(39)] + [(names[50], names[i]) for i in range(51, 80)] + [(names[85], names[85])]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links + links[:5], "a long, b long")).collect()}
    expected = components(names, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert found == {n: expected[n] for n in linked}


def test_few_matches_drop_a_pair_only_when_it_is_unlikely():
    rng = np.random.default_rng(0)
    for n in (21, 126):
        dropped = (rng.binomial(n, 0.85, 200_000) < least_matches(n, 0.85, 1e-4)).mean()
        assert dropped < 2e-3
    assert least_matches(126, 0.85, 1e-4) > 80


def test_a_block_links_groups_once_and_leaves_large_sets_to_a_later_check():
    words = [f"w{i}" for i in range(60)]
    sets = [near_duplicates.shingles(" ".join(words + [f"end{i}"]).encode()) for i in range(3)]

    def block(carried):
        rows = [(i, i, side, s) for side in (False, True) for i, s in enumerate(sets)]
        return pa.table({
            "id": [r[0] for r in rows], "component": [r[1] for r in rows], "is_right": [r[2] for r in rows], "band": [0] * len(rows),
            # Equal signatures make every pair a candidate of the first band.
            "signature": pa.array([near_duplicates.signature(sets[0])] * len(rows), pa.binary()),
            "shingles": pa.array([r[3].tobytes() if carried else None for r in rows], pa.binary()),
        })

    find = near_duplicates._links_across(85, 1e-4)
    confirmed = find(block(True)).to_pylist()
    assert len(confirmed) == 2 and all(r["confirmed"] for r in confirmed)
    open_pairs = {(r["a"], r["b"]) for r in find(block(False)).to_pylist() if not r["confirmed"]}
    assert open_pairs == {(0, 1), (0, 2), (1, 2)}
    assert near_duplicates._links_across(99, 1e-4)(block(True)).num_rows == 0
