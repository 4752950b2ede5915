"""Approximate nearest neighbours by inner product, over balanced posting lists.

Centroids are fitted to a bounded sample, with a penalty on large lists. A graph of near centroids,
small enough for every task's memory, is searched for the lists of a vector. Vectors near a border
are copied to several lists. A query visits all lists whose distance is within a ratio of the nearest
one's, however many they are. Lists and their queries are cut into parts of bounded size, so that no
task gets a hot list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
LIST_ROWS, MOST_LISTS = 512, 4096
COPIES, COPY_RATIO = 4, 1.1
VISIT_RATIO = 1.25
PART_ROWS = 4096
BATCH_ROWS = 16_384
GRAPH_DEGREE = 16


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be compared: not null or zero, every component finite."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(good & F.exists("vector", lambda x: x != 0))


@dataclass
class CentroidGraph:
    """Centroids of unit length vectors, each linked to its nearest ones."""

    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, n_lists: int, rounds: int = 12) -> CentroidGraph:
        """Balanced k-means: a list's size adds to its distance while vectors are dealt out."""
        rng = np.random.default_rng(0)
        centroids = sample[rng.choice(len(sample), n_lists, replace=False)]
        size = np.ones(n_lists)
        for _ in range(rounds):
            gap = 2 - 2 * sample @ centroids.T + 0.05 * size / size.mean()
            own = gap.argmin(axis=1)
            size = np.bincount(own, minlength=n_lists).astype(float)
            sums = np.zeros_like(centroids)
            np.add.at(sums, own, sample)
            norm = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.where(norm > 0, sums / np.maximum(norm, 1e-12), centroids)
        near = np.argsort(-(centroids @ centroids.T), axis=1)[:, 1 : GRAPH_DEGREE + 1]
        ring = (np.arange(n_lists)[:, None] + 1) % n_lists  # keeps the graph in one piece
        return CentroidGraph(centroids, np.hstack([near, ring]))

    def search(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(lists, distances) of about the ``count`` nearest centroids of each vector, nearest first.

        All vectors walk the graph together: each goes on from its best centroid not yet left.
        """
        n, k = len(vectors), len(self.centroids)
        count = min(count, k)
        rows = np.arange(n)[:, None]
        distance, left = np.full((n, k), np.inf), np.zeros((n, k), bool)
        at = np.broadcast_to(np.linspace(0, k - 1, min(k, 8)).astype(int), (n, min(k, 8)))
        for _ in range(count + 8):
            dots = np.einsum("nd,nmd->nm", vectors, self.centroids[at])
            distance[rows, at] = np.sqrt(np.maximum(2 - 2 * dots, 0))
            best = np.where(left, np.inf, distance).argmin(axis=1)
            left[rows[:, 0], best] = True
            at = self.links[best]
        found = np.argpartition(distance, count - 1, axis=1)[:, :count]
        found = np.take_along_axis(found, np.take_along_axis(distance, found, 1).argsort(axis=1), 1)
        return found, np.take_along_axis(distance, found, 1)

    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, list) of every list whose distance is at most ``ratio`` times that of the row's nearest."""
        distance = np.sqrt(np.maximum(2 - 2 * vectors @ self.centroids.T, 0))
        return np.nonzero(distance <= ratio * distance.min(axis=1, keepdims=True) + 1e-9)


def fit_lists(vectors: DataFrame) -> tuple[CentroidGraph, float]:
    """The graph, fitted to at most ``SAMPLE_ROWS`` rows picked by a hash, and the largest norm."""
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, largest = vectors.agg(F.count("*"), F.sqrt(F.max(square))).first()
    picked = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(SAMPLE_ROWS).collect()
    sample = lifted(np.array([r.vector for r in picked], float), largest)
    lists = min(MOST_LISTS, max(1, n // LIST_ROWS), len(sample))
    return CentroidGraph.fit(sample, lists), largest


def lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Vectors of norm one, with a coordinate added, whose distance to a query falls as the inner product grows."""
    vectors = vectors / largest
    return np.hstack([vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(axis=1, keepdims=True), 0))])


def _to_lists(rows: DataFrame, graph: CentroidGraph, largest: float, queries: bool) -> DataFrame:
    """``rows`` (vec_id, vector) once for each posting list they belong to or, as queries, visit."""

    def spread(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                values = np.stack(part.column("vector").to_numpy(zero_copy_only=False)).astype(float)
                if queries:
                    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
                    row, own = graph.within(np.hstack([unit, np.zeros((len(unit), 1))]), VISIT_RATIO)
                else:
                    lists, gaps = graph.search(lifted(values, largest), COPIES)
                    row, place = np.nonzero(gaps <= COPY_RATIO * gaps[:, :1] + 1e-9)
                    own = lists[row, place]
                for at in range(0, len(row), BATCH_ROWS):
                    chosen = part.take(pa.array(row[at : at + BATCH_ROWS]))
                    yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(own[at : at + BATCH_ROWS])], names=["vec_id", "vector", "list"])

    return rows.mapInArrow(spread, "vec_id long, vector array<double>, list long")


def _best(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best ids of one list part for each query, scored pair by pair in the same order of sums."""
    out = []
    if len(left) and len(right):
        right = right.sort_values("vec_id")
        ids, vectors = right["vec_id"].to_numpy(), np.stack(right["vector"].to_numpy())
        firsts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        most = min(k, len(firsts))
        for start in range(0, len(left), 256):
            some = left.iloc[start : start + 256]
            queries = np.stack(some["vector"].to_numpy())
            rough = queries @ vectors.T
            rough[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
            by_id = np.maximum.reduceat(rough, firsts, axis=1)  # an id takes one place, however often it occurs
            least = -np.partition(-by_id, most - 1, axis=1)[:, most - 1]
            slack = 1e-9 * np.maximum(1.0, np.abs(least))
            row, at = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
            exact = np.zeros(len(row))
            for d in range(vectors.shape[1]):  # equal vectors get equal scores
                exact += queries[row, d] * vectors[at, d]
            found = pd.DataFrame({"query_id": some["vec_id"].to_numpy()[row], "vec_id": ids[at], "score": exact})
            found = found.sort_values(["score", "vec_id"], ascending=[False, True]).drop_duplicates(["query_id", "vec_id"])
            out.append(found.groupby("query_id").head(k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` nearest rows of ``vectors`` found.

    Both have vec_id and vector. Score is the inner product in double precision; ties go to the
    smaller vec_id. A query's own vec_id is no candidate. Vectors that are null or zero, or hold null
    or infinite components, take no part, nor do rows without an id; rows that repeat an id count
    once, with their best score. All vectors must have the same length.
    """
    as_double = [F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")]
    vectors = usable(vectors.select(*as_double).dropna())
    queries = usable(queries.select(*as_double).dropna())
    fields = "query_id long, rank int, vec_id long, score double"
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], fields)
    graph, largest = fit_lists(vectors)
    vectors, queries = vectors.dropDuplicates(), queries.dropDuplicates()  # equal rows would all go to one part
    postings, visits = (_to_lists(rows, graph, largest, q) for rows, q in ((vectors, False), (queries, True)))
    # A row for each list, of which there are MOST_LISTS at most.
    sizes = [F.broadcast(x.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).alias(name))) for x, name in ((postings, "parts"), (visits, "blocks"))]
    grid = [x.join(sizes[0], "list").join(sizes[1], "list") for x in (postings, visits)]
    own = [F.pmod(F.xxhash64("vec_id", "vector"), n) for n in ("parts", "blocks")]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("parts", "blocks")]
    left = grid[1].select("vec_id", "vector", "list", own[1].alias("block"), every[0].alias("part"))
    right = grid[0].select("vec_id", "vector", "list", own[0].alias("part"), every[1].alias("block"))
    keys = ("list", "part", "block")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double"
    )
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
