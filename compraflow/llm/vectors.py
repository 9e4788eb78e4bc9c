"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length 1 and put in the inverted list of their nearest coarse
centroid; what remains after subtracting it is coded in subspaces. A vector also
searches the lists just across its list's border. The lists hold only
codes; as each code's own error is kept, comparing codes rules out only vectors that
are certainly too far from all others. The rest are fetched and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compraflow.llm.grouping import block_pairs, connected_components, local_components
from compraflow.llm.storage import stored

# Lists hold about this many vectors. Above 4 million vectors there are 2 lists for each unit of the count's root,
# which keeps the work of finding a vector's lists and that of searching them alike.
VECTORS_IN_LIST = 1000
MAX_LISTS = 16_384
# How many lists a vector is put in on average, its own included. With fewer lists, or few near a border, no near duplicate is missed.
SEARCHED_LISTS = 8
# The index is fitted on 8 vectors a list within these bounds; every vector is indexed.
SAMPLE_ROWS = (20_000, 65_536)
DIMENSIONS, CODES = 2, 256
CODED_ROWS, EXACT_ROWS = 20_000, 8_000


@dataclass
class Index:
    """Coarse centroids, the codebooks of the residuals (subspace, code, dimension) and how far across borders to search."""

    centroids: np.ndarray
    codebooks: np.ndarray
    reach: float = 0.0

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def borders(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid, and its distance to the border with every other list (0 for its own)."""
        c = self.centroids
        d = squared_distances(x, c)
        home = d.argmin(1)
        own = np.arange(len(x)), home
        d -= d[own][:, None]
        gaps = np.sqrt(squared_distances(c[home], c))
        gaps[own] = 1
        return home, d / (2 * np.maximum(gaps, 1e-6))

    def encode(self, residuals: np.ndarray) -> np.ndarray:
        parts = residuals.reshape(len(residuals), len(self.codebooks), -1)
        return np.stack([nearest(parts[:, m], book) for m, book in enumerate(self.codebooks)], 1).astype(np.uint8)

    def decode(self, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return self.centroids[home] + self.codebooks[np.arange(len(self.codebooks)), codes].reshape(len(codes), -1)


def squared_distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centers.T + (centers**2).sum(1), 0)


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = (centers**2).sum(1) / 2
    return np.concatenate([(x[k : k + 2048] @ centers.T - half).argmax(1) for k in range(0, len(x), 2048)])


def k_means(x: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """Centres of k clusters of x; an empty cluster keeps its centre."""
    centers = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        cluster = nearest(x, centers)
        counts = np.bincount(cluster, minlength=k)
        sums = np.stack([np.bincount(cluster, column, k) for column in x.T], 1)
        centers[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centers


def unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, filled up with zeros to a common width."""
    x = np.zeros((len(vectors), width))
    x[np.arange(width) < pc.list_value_length(vectors).to_numpy(zero_copy_only=False)[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def fit_index(sample: np.ndarray, n_lists: int, chord: float) -> Index:
    """Fit an index on rows of length 1 whose width is a multiple of DIMENSIONS, for near duplicates within chord."""
    sample = sample.astype(np.float32)
    centroids = k_means(sample, min(n_lists, len(sample)))
    some = sample[:4096]
    parts = (some - centroids[nearest(some, centroids)]).reshape(len(some), -1, DIMENSIONS)
    index = Index(centroids, np.stack([k_means(parts[:, m], min(CODES, len(some))) for m in range(parts.shape[1])]))
    # Of two near duplicates on both sides of a border, one lies within half the chord of it: no reach beyond that finds more.
    index.reach = chord / 2
    if len(centroids) > SEARCHED_LISTS:
        borders = index.borders(some[:1024])[1]
        index.reach = min(index.reach, float(np.partition(borders, SEARCHED_LISTS * len(borders) - 1, None)[SEARCHED_LISTS * len(borders) - 1]))
    return index


_CODED = "high long, low int, id long, home int, lists array<int>, codes binary, error float"


def _encode(index: Index):
    """Codes, home list and searched lists of vectors (high, low, id, embedding)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                x = unit_rows(batch.column(3), index.width).astype(np.float32)
                home, borders = index.borders(x)
                row, found = np.nonzero(borders <= index.reach)
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(x) + 1)), pa.int32()), pa.array(found, pa.int32()))
                codes = index.encode(x - index.centroids[home])
                error = np.sqrt(((x - index.decode(home, codes)) ** 2).sum(1))
                columns = [*batch.columns[:3], pa.array(home, pa.int32()), lists, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error, pa.float32())]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _CODED.split(", ")])

    return encode


def _blocks(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks that meet in a group of block_pairs."""
    block = table["block"].to_numpy()
    return np.flatnonzero(block == table["first_block"][0].as_py()), np.flatnonzero(block == table["second_block"][0].as_py())


def _candidates(index: Index, chord: float):
    """The vectors of a list that may have a near duplicate there, judged by their codes."""

    def candidates(table: pa.Table) -> pa.Table:
        home = table["home"].to_numpy()
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(len(table), -1)
        x = index.decode(home, codes)
        # Two vectors are too far apart if their codes' distance exceeds the chord and both errors, that is margin + margin.
        # Both squares are spread over added columns, so that one product of matrices tells: it is negative then.
        margin = (chord / 2 + table["error"].to_numpy() + 1e-4)[:, None]
        rest, one = (margin**2 - (x**2).sum(1, keepdims=True)) / 2, np.ones((len(x), 1))
        left, right = np.hstack([x, margin, rest, one]).astype(np.float32), np.hstack([x, margin, one, rest]).astype(np.float32)
        near = np.zeros(len(x), bool)
        is_home = home == table["list"][0].as_py()
        first, second = _blocks(table)
        pairs = [(first[is_home[first]], second)]
        if first[0] != second[0]:
            pairs.append((second[is_home[second]], first[~is_home[first]]))
        for rows, others in pairs:
            for k in range(0, len(rows), 512):
                part = rows[k : k + 512]
                score = left[part] @ right[others].T
                place = np.searchsorted(others, part)
                itself = np.flatnonzero(others[np.minimum(place, len(others) - 1)] == part) if len(others) else []
                score[itself, place[itself]] = -1
                near[part] |= score.max(1, initial=-1) >= 0
                near[others] |= score.max(0, initial=-1) >= 0
        return table.select(["id", "list", "copies"]).filter(pa.array(near))

    return candidates


def _compare(width: int, min_cosine: float):
    """Links between the vectors of a list, without those that an earlier list finds too."""

    def compare(table: pa.Table) -> pa.Table:
        vectors = table["embedding"].combine_chunks()
        ids, copies, x = table["id"].to_numpy(), table["copies"].to_numpy(), unit_rows(vectors, width)
        length = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        here, lists = table["list"][0].as_py(), table["lists"].combine_chunks()
        n_lists = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        earlier = np.full((len(x), n_lists.max()), -1)
        earlier[np.arange(n_lists.max()) < n_lists[:, None]] = lists.flatten().to_numpy()
        earlier[earlier >= here] = -1
        first, second = _blocks(table)
        if len(np.unique(ids)) < len(ids):
            once = np.unique(np.column_stack([ids, x]), axis=0, return_index=True)[1]
            first, second = np.intersect1d(first, once), np.intersect1d(second, once)
        links, label = np.zeros(len(x)), np.arange(len(x))
        for k in range(0, len(first), 256):
            part = first[k : k + 256]
            a, b = np.nonzero(x[part] @ x[second].T >= min_cosine)
            a, b = part[a], second[b]
            keep = (ids[a] != ids[b]) & (length[a] == length[b])
            if first[0] == second[0]:
                keep &= a < b
            a, b = a[keep], b[keep]
            known = np.zeros(len(a), bool)
            for column in earlier.T:
                which = np.flatnonzero(column[a] >= 0)
                known[which] |= (earlier[b[which]] == column[a[which]][:, None]).any(1)
            a, b = a[~known], b[~known]
            links += np.bincount(a, copies[b], len(x)) + np.bincount(b, copies[a], len(x))
            label = local_components(len(x), np.concatenate([a, np.arange(len(x))]), np.concatenate([b, label]))
        linked = np.flatnonzero(links)
        # The label is a row number; its vector stands for the component.
        return pa.table({"id": ids[linked], "n_links": links[linked].astype(np.int64), "linked": ids[label[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Link the rows of vectors (vec_id, embedding) whose cosine is at least min_cosine.

    Returns vec_id, n_links (other vectors linked directly), component_id (smallest vec_id
    reachable by links, itself included) and kept (vec_id = component_id). Null, empty
    and zero vectors, and those with null or non-finite components, have no links; nor have
    vectors of different lengths. Equal vectors, known by 96 bits of hashes, are compared
    once and linked by their counts. Other columns are ignored.
    """
    e = F.col("embedding")
    finite = F.forall(e, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists(e, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, e).alias("embedding"))
    keyed = rows.where("embedding is not null").select(F.xxhash64("embedding").alias("high"), F.hash("embedding").alias("low"), F.col("vec_id").cast("long").alias("id"), "embedding")
    count, longest = keyed.agg(F.approx_count_distinct("high"), F.max(F.size("embedding"))).first()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    width = -(-longest // DIMENSIONS) * DIMENSIONS
    chord = float(np.sqrt(2 - 2 * min_cosine))
    n_lists = min(-(-count // VECTORS_IN_LIST), int(2 * count**0.5) + 1, MAX_LISTS)
    sample = keyed.orderBy(F.xxhash64("id")).limit(min(max(8 * n_lists, SAMPLE_ROWS[0]), SAMPLE_ROWS[1])).select("embedding").toArrow()
    # Copies are left out, as they would take up centroids. The rows are mixed, since unique sorts them.
    sample = np.unique(unit_rows(sample["embedding"].combine_chunks(), width), axis=0)
    index = fit_index(np.random.default_rng(0).permutation(sample), n_lists, chord)

    coded = keyed.mapInArrow(_encode(index), _CODED)
    coded = coded.groupBy("high", "low").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min(F.struct("home", "lists", "codes", "error")).alias("c"))
    coded = stored(coded.select("high", "low", "id", "copies", "c.*"), "coded_vectors")
    entries = coded.select(F.explode("lists").alias("list"), "id", "copies", "home", "codes", "error")
    near = block_pairs(entries, "list", "id", CODED_ROWS).groupBy("list", "first_block", "second_block").applyInArrow(_candidates(index, chord), "id long, list int, copies long")
    near = stored(near.groupBy("id").agg(F.max("copies").alias("copies"), F.collect_set("list").alias("lists")), "near_vectors")

    fetched = near.join(keyed.select("id", "embedding"), "id").select(F.explode("lists").alias("list"), "id", "copies", "lists", "embedding")
    sizes = near.select(F.explode("lists").alias("list"))
    found = block_pairs(fetched, "list", "id", EXACT_ROWS, sizes).groupBy("list", "first_block", "second_block").applyInArrow(_compare(width, min_cosine), "id long, n_links long, linked long")
    found = stored(found, "vector_links")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("linked").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = coded.select("high", "low", "id", "copies").join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left")
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    groups = groups.select("high", "low", n_links.alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    keys = [F.when(F.col("embedding").isNotNull(), code("embedding")).alias(name) for name, code in (("high", F.xxhash64), ("low", F.hash))]
    linked = rows.select("vec_id", *keys).join(groups, ["high", "low"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
