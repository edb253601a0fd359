"""Exact top-k search by inner product with pairs of cover trees.

Stored vectors and queries are both indexed.  A pair of tree nodes is skipped
when even the largest inner product that their centres and covering radii allow
is below the worst k-th score among the node's queries.

The upper nodes of the trees are shared by all tasks: vectors and queries are
dealt to the nearest of a few centres, and a query goes only to the centres that
can still hold one of its best.  Below, every task compares one bounded block of
vectors with one bounded block of queries, each in a cover tree of its own.
What is skipped can never hold a result, so the search is exact for any data;
data without clusters only leaves less to skip.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

NEAREST = 5
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors from which the shared centres, and first bounds for the queries, are taken.
SAMPLE = 4000
#: Vectors of one centre up to which it is worth one more, the most centres, and the rows of a block.
BLOCK = 50_000
CENTRES = 256
#: Points of a tree node that is not divided further, and the most children of a node.
LEAF = 256
CHILDREN = 16
QUERY_EVERY = 50
#: Scores are whole numbers, so a bound this far below one cannot hide it.
SLACK = 0.5


def spread_centres(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices of centres, the nearest centre of each point, and its distance.

    Each new centre is the point farthest from all others.  So the centres
    are at least as far apart as the farthest point is from its centre, which is
    what a level of a cover tree asks for.
    """
    chosen, owner = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < most and distance.max() > 0:
        far = int(distance.argmax())
        other = np.linalg.norm(points - points[far], axis=1)
        nearer = other < distance
        owner[nearer], distance[nearer] = len(chosen), other[nearer]
        chosen.append(far)
    return np.array(chosen), owner, distance


class CoverTree:
    """A cover tree over the rows of ``points``.

    Node ``i`` covers ``order[first[i]:last[i]]`` within ``radius[i]`` around
    ``centre[i]``; ``children[i]`` lists its nodes one level below.
    """

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.first, self.last, self.radius, centres, self.children = [0], [len(points)], [], [], []
        at = 0
        while at < len(self.first):
            own = self.order[self.first[at] : self.last[at]]
            chosen, owner, _ = spread_centres(points[own], CHILDREN if len(own) > leaf else 1)
            centres.append(points[own[0]])
            self.radius.append(float(np.linalg.norm(points[own] - points[own[0]], axis=1).max()))
            self.children.append([])
            if len(chosen) > 1:
                sizes = np.bincount(owner, minlength=len(chosen))
                by = np.lexsort((own != own[chosen[owner]], owner))  # each centre comes first in its part
                self.order[self.first[at] : self.last[at]] = own[by]
                edges = self.first[at] + np.r_[0, np.cumsum(sizes)]
                self.children[at] = list(range(len(self.first), len(self.first) + len(chosen)))
                self.first += edges[:-1].tolist()
                self.last += edges[1:].tolist()
            at += 1
        self.centre = np.array(centres)
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.radius = np.array(self.radius)


def ceiling(a: CoverTree, i: np.ndarray, b: CoverTree, j: np.ndarray) -> np.ndarray:
    """The largest inner products that points of nodes ``i`` of ``a`` and ``j`` of ``b`` can have."""
    around = np.outer(a.radius[i], b.norm[j] + b.radius[j]) + np.outer(a.norm[i], b.radius[j])
    return (a.centre[i] @ b.centre[j].T + around) * (1 + 1e-12) + SLACK


class DualSearch:
    """The best ``k`` stored vectors of each query, found by walking two cover trees together.

    ``floor`` holds a score for each query that at least ``k`` vectors reach.
    ``compared`` counts the pairs of vectors whose product was taken.
    """

    def __init__(self, ids: np.ndarray, stored: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int = NEAREST):
        self.k, self.compared = k, 0
        self.data, self.asked = CoverTree(stored.astype(float)), CoverTree(queries.astype(float), 64)
        largest = float(np.abs(stored).max()) * float(np.abs(queries).max()) * stored.shape[1]
        kind = float if largest < 2**52 else np.int64  # products of floats are fast, and exact up to there
        self.ids, self.stored = ids[self.data.order], stored[self.data.order].astype(kind)
        self.query_ids, self.queries = query_ids[self.asked.order], queries[self.asked.order].astype(kind)
        self.worst = floor[self.asked.order].astype(float)
        self.found = [np.zeros((0, 3), np.int64)] * len(queries)
        self._walk()

    def _walk(self) -> None:
        start = np.zeros(1, int)
        open_ = [(float(ceiling(self.asked, start, self.data, start)[0, 0]), 0, 0)]
        while open_:
            bound, q, d = open_.pop()
            if bound < self.worst[self.asked.first[q] : self.asked.last[q]].min():
                continue
            below, within = self.asked.children[q], self.data.children[d]
            if not below and not within:
                self._compare(q, d)
                continue
            # The wider of two nodes is opened first.
            if below and (not within or self.asked.radius[q] > self.data.radius[d]):
                i, j = np.array(below), np.array([d])
            else:
                i, j = np.array([q]), np.array(within)
            bounds = ceiling(self.asked, i, self.data, j).ravel()
            pairs = [(float(bounds[n]), int(i[n // len(j)]), int(j[n % len(j)])) for n in np.argsort(bounds)]
            open_ += pairs  # the most promising pair is taken first

    def _compare(self, q: int, d: int) -> None:
        for a in range(self.data.first[d], self.data.last[d], 8192):
            rows = slice(self.asked.first[q], self.asked.last[q])
            cols = slice(a, min(a + 8192, self.data.last[d]))
            scores = self.queries[rows] @ self.stored[cols].T
            self.compared += scores.size
            other = self.query_ids[rows, None] != self.ids[None, cols]
            reached = other & (scores >= self.worst[rows, None])
            for i in np.flatnonzero(reached.any(axis=1)):
                at = np.flatnonzero(reached[i])
                if len(at) > self.k:
                    at = at[scores[i, at] >= np.partition(scores[i, at], -self.k)[-self.k]]
                new = np.c_[-scores[i, at].astype(np.int64), self.ids[cols][at]]
                own = self.found[rows.start + i]
                both = np.concatenate([own[:, :2], new])
                best = both[np.lexsort((both[:, 1], both[:, 0]))[: self.k]]
                self.found[rows.start + i] = best
                if len(best) == self.k:
                    self.worst[rows.start + i] = max(self.worst[rows.start + i], float(-best[-1, 0]))

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, stored vector, score) of the best found."""
        sizes = [len(f) for f in self.found]
        rows = np.concatenate([f[:, :2] for f in self.found]) if self.found else np.zeros((0, 2), np.int64)
        return np.repeat(self.query_ids, sizes), rows[:, 1], -rows[:, 0]


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``scale`` rounded down, one row for each id."""
    own = F.col("embedding").cast("array<double>")
    sound = "size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < 2147483647)"
    rows = vectors.select("vec_id", F.transform(own, lambda x: x * scale).alias("v")).where(f"vec_id is not null and {sound}")
    return rows.groupBy("vec_id").agg(F.min(F.transform("v", lambda x: F.floor(x).cast("int"))).alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


class Centres:
    """The upper nodes of all trees: a few centres, and the vectors of a sample for first bounds."""

    def __init__(self, ids: np.ndarray, sample: np.ndarray, most: int, k: int):
        self.ids, self.sample, self.k = ids, sample.astype(float), k
        chosen, *_ = spread_centres(self.sample, most)
        self.points = self.sample[chosen]
        self.norms = np.linalg.norm(self.points, axis=1)
        self.reach = np.zeros(len(chosen))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each vector and its distance."""
        rough = self.norms**2 / 2 - vectors @ self.points.T
        centre = rough.argmin(axis=1)
        return centre, np.linalg.norm(vectors - self.points[centre], axis=1)

    def promising(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """A score that each query's best reach at least, and the centres whose vectors can reach it."""
        floor = np.full(len(ids), -np.inf)
        if len(self.ids) > self.k:
            scores = queries @ self.sample.T
            scores[ids[:, None] == self.ids[None]] = -np.inf
            floor = np.partition(scores, -self.k, axis=1)[:, -self.k]
        norm = np.linalg.norm(queries, axis=1)
        most = (queries @ self.points.T + norm[:, None] * self.reach) * (1 + 1e-12) + SLACK
        return floor, [np.flatnonzero(row).tolist() for row in (most >= floor[:, None]) & (self.reach >= 0)]


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, scale: int = SCALE, block: int = BLOCK) -> DataFrame:
    """The ``k`` ``vectors`` (``vec_id``, ``embedding``) with the highest inner product for each of ``queries``.

    Components are multiplied by ``scale`` and rounded down first, so scores are
    whole numbers.  A query never finds its own id; ties go to the smaller id;
    with fewer vectors all are returned.  An id given several times counts once,
    with its smallest vector.  Vectors that are null or empty, or hold nulls,
    non-finite numbers or numbers beyond 32 bits, take no part, nor do those of
    another length than most.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    stored = settle(quantised(vectors, scale), "vectors")
    length = stored.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usual = F.size("v") == length.n
    stored, asked = stored.where(usual), settle(quantised(queries, scale).where(usual), "queries")
    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    centres = Centres(drawn["vec_id"].to_numpy(), _matrix(drawn["v"]), min(CENTRES, -(-length["count"] // block)), k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                centre, distance = centres.nearest(_matrix(batch.column(1)).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(centre, pa.int32()), pa.array(distance)], ["vec_id", "v", "centre", "distance"])

    placed = settle(stored.mapInArrow(place, "vec_id long, v array<int>, centre int, distance double"), "placed")
    sizes = placed.groupBy("centre").agg(F.max("distance").alias("reach"), F.count("*").alias("n")).collect()
    centres.reach[:] = -1  # a centre without vectors is never searched
    for row in sizes:
        centres.reach[row.centre] = row.reach
    blocks = {row.centre: -(-row.n // block) for row in sizes}
    query_blocks = max(1, -(-asked.count() // block))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                floor, goals = centres.promising(batch.column(0).to_numpy(), _matrix(batch.column(1)).astype(float))
                parts = [[{"centre": c, "block": b} for c in own for b in range(blocks[c])] for own in goals]
                kind = pa.list_(pa.struct([("centre", pa.int32()), ("block", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(floor), pa.array(parts, kind)], ["vec_id", "v", "floor", "parts"])

    of_query = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("asked")
    sought = asked.mapInArrow(route, "vec_id long, v array<int>, floor double, parts array<struct<centre: int, block: int>>").select(
        "vec_id", "v", "floor", of_query, F.inline("parts")
    )
    count = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("centre"))
    held = placed.select(
        "vec_id", "v", "centre", F.pmod(F.xxhash64("vec_id"), count).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("asked"),
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64),) * 3
        if len(left) and len(right):
            pair = DualSearch(
                left["vec_id"].to_numpy(), _matrix(left["v"]).astype(np.int64),
                right["vec_id"].to_numpy(), _matrix(right["v"]).astype(np.int64), right["floor"].to_numpy(), k,
            )
            found = pair.results()
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    keys = ["centre", "block", "asked"]
    pairs = held.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches by inner product of every vector whose id is divisible by 50, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return best_matches(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
