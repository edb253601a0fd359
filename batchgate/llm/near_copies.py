"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority over the hashes of a document's
word shingles.  Two documents are linked when their fingerprints differ in at
most ``radius`` bits.  Distinct fingerprints are cut into blocks of bits; two
that differ in few bits agree on most blocks, so every pair within the radius
meets in at least one shard, keyed by the blocks agreed on.  Each shard holds
a BK-tree: a node's children are keyed by their Hamming distance to it, and a
search follows only the edges within the radius of the distance just measured.
A shard reports the links of a spanning forest, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.links import components
from batchgate.llm.tables import read_table, settle

SHINGLE = 4
RADIUS = 4
SEED = 42
#: Blocks beyond the radius: two fingerprints within it agree on at least so many blocks.
AGREED = 2
#: Fingerprints of one tree; a larger shard is searched as pairs of parts of about this size.
TREE = 4096
#: Pairs of a search and a tree node that are compared at once.
FRONT = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    count, size = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, SEED) for x in runs), "<u8", size)
    for part in np.array_split(hashes, -(-size // 65536)):
        count += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > size, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per document (``doc_id``, ``text``) its ``fp``, the fingerprint as a signed 64-bit integer."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, fp long")


def block_masks(radius: int) -> list[int]:
    """Bit masks such that any two 64-bit values within ``radius`` bits are equal under one of them at least."""
    edges = np.linspace(0, 64, radius + AGREED + 1).round().astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, AGREED)]


class Forest:
    """BK-trees over ``values``, one for each value of ``shard``, grown a level at a time."""

    def __init__(self, values: np.ndarray, shard: np.ndarray):
        n = len(values)
        self.values, self.root = values, np.zeros(n, int)
        parent, edge = np.full(n, -1), np.zeros(n, int)
        order = np.argsort(shard, kind="stable")
        first = np.r_[True, shard[order][1:] != shard[order][:-1]] if n else np.zeros(0, bool)
        above = order[first][np.cumsum(first) - 1]
        self.root[order] = above
        rest, above = order[~first], above[~first]
        while len(rest):
            distance = np.bitwise_count(values[rest] ^ values[above]).astype(int)
            key = above * 65 + distance
            by = np.argsort(key, kind="stable")
            rest, above, distance, key = rest[by], above[by], distance[by], key[by]
            first = np.r_[True, key[1:] != key[:-1]]
            parent[rest[first]], edge[rest[first]] = above[first], distance[first]
            above = rest[first][np.cumsum(first) - 1][~first]
            rest = rest[~first]
        self.child = np.flatnonzero(parent >= 0)
        key = parent[self.child] * 65 + edge[self.child]
        by = np.argsort(key)
        self.child, self.key = self.child[by], key[by]

    def pairs(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of positions within ``radius`` bits in one tree, in bounded portions."""
        todo = [(np.arange(len(self.values)), self.root)]
        while todo:
            query, node = todo.pop()
            if len(query) > FRONT:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(int)
            near = (distance <= radius) & (query != node)
            yield query[near], node[near]
            low = np.searchsorted(self.key, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.key, node * 65 + np.minimum(distance + radius, 64), "right")
            fan = high - low
            if fan.any():
                start = np.repeat(low - np.r_[0, np.cumsum(fan)[:-1]], fan)
                todo.append((np.repeat(query, fan), self.child[start + np.arange(fan.sum())]))


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each ``a`` and ``b``; ``root`` names each position's smallest member."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        if len(a):
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root[:] = root[root]


def shard_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that join the documents of ``prints`` (``node``, distinct ``fp``) within ``radius`` bits."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(radius)])
    dealt = prints.select("node", "fp", F.posexplode(masks).alias("mask", "_m")).select(
        "node", "fp", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("_m"))).alias("shard")
    )
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / TREE).cast("int")
    part = F.pmod(F.xxhash64("fp"), F.col("_parts")).cast("int")
    # A part meets every other part of its shard in one tree; a shard of one part is one tree.
    other = F.explode(F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_parts") - 1), F.col("_part"))))
    trees = (
        dealt.join(sizes.select("shard", parts.alias("_parts")), "shard")
        .withColumn("_part", part)
        .withColumn("_other", other)
        .select("node", "fp", F.xxhash64("shard", F.least("_part", "_other"), F.greatest("_part", "_other")).alias("tree"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        node, fp, tree = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(3))
        by = np.argsort(node, kind="stable")
        node, fp, tree = node[by], fp[by].view("<u8"), tree[by]
        root = np.arange(len(node))
        for a, b in Forest(fp, tree).pairs(radius):
            unite(root, a, b)
        linked = np.flatnonzero(root != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return trees.repartition("tree").mapInArrow(link, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest document id that links of at most
    ``radius`` bits reach.  Null, empty and blank texts have fingerprint zero
    and link like others.  Repeated rows stay; a row without an id gets the
    component of its fingerprint, null if no document with an id has it.
    """
    rows = settle(fingerprints(docs, shingle), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("doc_id").cast("long").alias("node"))
    roots = components(shard_links(prints.where("node is not null"), radius))
    owners = prints.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return rows.join(owners, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each linked group: the smallest id, or any row if none has an id.

    Rows without an id link like others, and of repeated rows one stays.
    """
    # Stored once, each row keeps its number.
    numbered = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_doc"), F.monotonically_increasing_id().alias("_row"))
    rows = settle(numbered, "rows")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    prints = settle(fingerprints(rows.select(rank.alias("doc_id"), "text"), shingle), "fingerprints")
    firsts = settle(prints.groupBy("fp").agg(F.min("doc_id").alias("_first")), "firsts")
    roots = components(shard_links(firsts.select(F.col("fp").alias("node"), "fp"), radius)).withColumnRenamed("node", "fp")
    groups = firsts.join(roots, "fp", "left").groupBy(F.coalesce("root", "fp").alias("_group"))
    stay = groups.agg(F.min("_first").alias("_first")).select("_first._row")
    return rows.join(stay, "_row", "left_semi").select("_doc.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and linked group of every document."""
    return near_copies(read_table(spark, folder, "documents"))
