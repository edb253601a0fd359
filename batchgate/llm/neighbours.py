"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts that
separate few neighbours, and a small classifier learns which part a vector
belongs to.  Every vector is stored in its most probable part; a query searches
its several most probable parts exactly.  How many is measured on sample
vectors that the classifier has not seen, so that the wanted recall is met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

#: Vectors that the partition is fitted on, and the number of its parts (a power of two).
SAMPLE = 4000
PARTS = 16
NEAREST = 5
#: Recall to reach on the sample; neighbours in the whole table are closer, hence easier.
RECALL = 0.97
#: Vectors and queries that one task compares at once.
STORED_BLOCK = 20_000
QUERY_BLOCK = 5_000
QUERY_EVERY = 50
#: Above the rounding of a matrix product, below any difference that matters.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def balanced_parts(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Halve the graph ``near`` (0/1 matrix) again and again at the median of its slowest mode."""
    found = np.zeros(len(near), int)
    groups = [np.arange(len(near))]
    while len(groups) < parts:
        halves = []
        for own in groups:
            links = near[np.ix_(own, own)] + np.eye(len(own), dtype=near.dtype)
            degree = links.sum(axis=1)
            mode = rng.normal(size=len(own))
            for _ in range(60):
                mode = links @ mode / degree
                mode -= mode @ degree / degree.sum()
                mode /= np.linalg.norm(mode) or 1.0
            order = np.argsort(mode, kind="stable")
            halves += [own[order[: len(own) // 2]], own[order[len(own) // 2 :]]]
        groups = halves
    for i, own in enumerate(groups):
        found[own] = i
    return found


class Partition:
    """A linear classifier of vectors into balanced parts, and how many parts a query needs."""

    def __init__(self, sample: np.ndarray, parts: int = PARTS, recall: float = RECALL):
        rng = np.random.default_rng(3)
        own = unit(sample)
        while parts > 1 and len(own) < 40 * parts:
            parts //= 2
        self.weights = np.zeros((own.shape[1] + 1, parts))
        taught, fresh = own[::2], own[1::2]
        if parts > 1:
            near = taught @ taught.T
            np.fill_diagonal(near, -2)
            top = np.argpartition(-near, 10, axis=1)[:, :10]
            graph = np.zeros(near.shape, np.float32)
            np.put_along_axis(graph, top, 1, axis=1)
            self._learn(taught, np.eye(parts)[balanced_parts(np.maximum(graph, graph.T), parts, rng)])
        self.probes = parts
        if parts > 1:
            near = fresh @ fresh.T
            np.fill_diagonal(near, -2)
            top = np.argpartition(-near, NEAREST, axis=1)[:, :NEAREST]
            ranked = self.ranked(fresh)
            place = np.argsort(ranked, axis=1)
            needed = np.take_along_axis(place, ranked[:, 0][top], axis=1)
            self.probes = next(m for m in range(1, parts + 1) if (needed < m).mean() >= recall)

    def _learn(self, x: np.ndarray, y: np.ndarray) -> None:
        x = np.c_[x, np.ones(len(x))]
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, 301):
            logits = x @ self.weights
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            slope = x.T @ (chance / chance.sum(axis=1, keepdims=True) - y) / len(x) + 1e-4 * self.weights
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            self.weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The parts of each unit vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the vectors that have a direction and the table's usual length."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        "vec_id is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
        " and exists(v, x -> x != 0)"
    )
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual.n if usual else 0))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(ids: np.ndarray, stored: np.ndarray, query_id: int, query: np.ndarray, rough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``stored`` by exact cosine; ``rough`` holds the cosines up to rounding."""
    rough = np.where(ids == query_id, -np.inf, rough)
    count = min(NEAREST, int(np.isfinite(rough).sum()))
    if not count:
        return ids[:0], rough[:0]
    near = np.flatnonzero(rough >= np.partition(rough, -count)[-count] - ROUNDING)
    a, b = stored[near], np.broadcast_to(query, (len(near), len(query)))
    score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    order = np.lexsort((ids[near], -score))[:count]
    return ids[near][order], score[order]


def nearest(vectors: DataFrame, queries: DataFrame, parts: int = PARTS) -> DataFrame:
    """The five nearest ``vectors`` (``vec_id``, ``embedding``) of each of ``queries``, by cosine.

    A query never finds its own id.  Ties go to the smaller id.  Vectors that
    are null, zero, of unusual length or hold nulls or non-finite numbers take
    no part.
    """
    stored = settle(usable(vectors), "vectors")
    asked = settle(usable(queries), "queries")
    drawn = stored.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("v").toArrow().column(0).combine_chunks()
    empty = "query_id long, rank int, vec_id long, score double"
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], empty)
    model = Partition(_rows(drawn), parts)
    parts, probes = model.weights.shape[1], model.probes
    blocks = max(1, -(-stored.count() // (parts * STORED_BLOCK)))
    query_blocks = max(1, -(-asked.count() * probes // (parts * QUERY_BLOCK)))

    def routed(most: int):
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    ranked = model.ranked(unit(_rows(batch.column(1))))[:, :most]
                    lists = pa.array(ranked.tolist(), pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["vec_id", "v", "parts"])
        return route

    kind = "vec_id long, v array<double>, parts array<int>"

    def spread(count: int, own: str, other: str, others: int):
        """Give each row one block of its own kind and a copy for every block of the other kind."""
        return [F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)]

    held = stored.mapInArrow(routed(1), kind).select("vec_id", "v", F.col("parts")[0].alias("part"), *spread(blocks, "block", "asked", query_blocks))
    sought = asked.mapInArrow(routed(probes), kind).select("vec_id", "v", F.explode("parts").alias("part")).select(
        "vec_id", "v", "part", *spread(query_blocks, "asked", "block", blocks)
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(left) and len(right):
            ids, own = left["vec_id"].to_numpy(), _rows(left["v"].combine_chunks())
            asking, query = right["vec_id"].to_numpy(), _rows(right["v"].combine_chunks())
            units, query_units = unit(own), unit(query)
            for a in range(0, len(query), 256):
                rough = query_units[a : a + 256] @ units.T
                for i, row in enumerate(rough, a):
                    near, score = _best(ids, own, asking[i], query[i], row)
                    found += zip([int(asking[i])] * len(near), near.tolist(), score.tolist())
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    keys = ["part", "block", "asked"]
    found = held.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every vector whose id is divisible by 50, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
