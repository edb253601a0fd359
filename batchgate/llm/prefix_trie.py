"""Statistics of every conversation prefix, from double-array tries.

Conversations that begin alike share their first turns' nodes in one trie.  It
is cut into shards: the distinct conversations are sorted by their turns over
all tasks, and each task packs its part of the order into a double array.  A
turn is a dense number there; the child of node ``s`` for turn ``c`` is node
``BASE[s] + c``, which is right if its ``CHECK`` is ``s``.

Only the nodes on the edge between two parts of the order lie in several shards.
Each shard knows how many turns its first conversation shares with the last one
before it, so it counts no node twice, and the parts of these few nodes are added
up globally.  Equal conversations are merged beforehand, so neither a common
conversation nor a common first turn makes a shard larger.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import settle

#: Turns of a shard, about.
SHARD_TURNS = 400_000
#: Range of ids whose list is put together at once.
ID_BLOCK = 1 << 13
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_key(role: Column, text: Column) -> Column:
    """A turn as 16 bytes that tell it from others, and its text's code points; null reads as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.struct(F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text))).alias("id"), F.length(text).alias("chars"))


def gathered(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its ordered turns.

    Turns without a number come first; turns with equal numbers follow an order
    that their role and text fix.  Rows without a ``conv_id`` belong to no
    conversation.  Only short keys of the turns are brought together.
    """
    key = turn_key(F.col("role"), F.col("text"))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), key.alias("key")).alias("t"))
    return rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t"))["key"].alias("turns"))


class DoubleArray:
    """A trie over sequences of the numbers 0 to ``letters`` - 1 in the arrays ``base`` and ``check``; the root is slot 0."""

    def __init__(self, letters: int):
        self.letters, self.low = letters, 1
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.r_[self.base, np.zeros(more, np.int64)], np.r_[self.check, np.full(more, -1, np.int64)]

    def _free(self) -> np.ndarray:
        """Free slots in ascending order; all lower ones are taken."""
        free = np.flatnonzero(self.check[self.low :] < 0) + self.low
        self.low = int(free[0]) if len(free) else len(self.check)
        return free

    def add_children(self, parents: np.ndarray, letters: np.ndarray) -> None:
        """Give each of ``parents`` (ascending, once for each child) its children; each parent is given once."""
        self._reserve(self.low + len(parents) + self.letters + 1)
        first = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]])
        sizes = np.diff(np.r_[first, len(parents)])
        for a, n in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            self._fit(int(parents[a]), letters[a : a + n])
        only = first[sizes == 1]
        free = self._free()
        if len(free) < len(only):
            self._reserve(len(self.check) + len(only))
            free = self._free()
        self.base[parents[only]] = free[: len(only)] - letters[only]
        self.check[free[: len(only)]] = parents[only]

    def _fit(self, parent: int, letters: np.ndarray) -> None:
        """Take the first place where all children of ``parent`` fall on free slots."""
        self._reserve(self.low + 2)
        free = self._free()
        for a in range(0, len(free), 64):
            bases = free[a : a + 64] - letters[0]
            self._reserve(int(bases[-1] + letters[-1]) + 1)
            fits = (self.check[bases[:, None] + letters] < 0).all(axis=1)
            if fits.any():
                return self._take(parent, int(bases[fits.argmax()]), letters)
        size = len(self.check)
        self._reserve(size + int(letters[-1] - letters[0]) + 1)
        return self._take(parent, size - int(letters[0]), letters)

    def _take(self, parent: int, base: int, letters: np.ndarray) -> None:
        self.base[parent] = base
        self.check[base + letters] = parent

    def child(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The child of each node for its letter; -1 where there is none."""
        at = self.base[nodes] + letters
        there = (at > 0) & (at < len(self.check))
        return np.where(there & (self.check[np.where(there, at, 0)] == nodes), at, -1)


class Trie:
    """A double array over sequences ``flat[edges[i]:edges[i + 1]]``, built one depth at a time."""

    def __init__(self, flat: np.ndarray, edges: np.ndarray):
        _, first, code = np.unique(flat, return_index=True, return_inverse=True)
        dense = np.empty(len(first), np.int64)
        dense[np.argsort(first)] = np.arange(len(first))  # numbered as they come, so that siblings lie close together
        self.codes, self.edges, self.sizes = dense[code], edges, np.diff(edges)
        self.array = DoubleArray(len(first))
        for _, nodes, letters, _ in self._levels():
            pairs = np.unique(nodes * len(first) + letters)
            self.array.add_children(pairs // len(first), pairs % len(first))

    def _levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per depth: the sequences that go on, their nodes, next numbers and places in ``flat``."""
        rows, nodes = np.flatnonzero(self.sizes > 0), np.zeros(int((self.sizes > 0).sum()), np.int64)
        depth = 0
        while len(rows):
            places = self.edges[rows] + depth
            letters = self.codes[places]
            yield rows, nodes, letters, places
            nodes, depth = self.array.child(nodes, letters), depth + 1
            on = self.sizes[rows] > depth
            rows, nodes = rows[on], nodes[on]

    def walk(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per depth from 1: the sequences that reach it, their nodes, and the places of their turns in ``flat``."""
        for rows, nodes, letters, places in self._levels():
            yield rows, self.array.child(nodes, letters), places


_NODE = [
    ("shard", pa.int32()), ("node", pa.int64()), ("parent", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()),
    ("key", pa.binary()), ("parent_key", pa.binary()),
]
_NODE_DDL = """shard int, node long, parent long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved long, ends string, key binary, parent_key binary"""


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard's trie with what its conversations add to each; nodes of several shards have a ``key``."""
    ids = shard["ids"].combine_chunks()
    edges = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())].astype(np.int64)
    flat = np.array(ids.flatten().to_pylist(), "S16") if edges[-1] else np.zeros(0, "S16")
    chars = shard["chars"].combine_chunks().flatten().to_numpy()
    convs, least = shard["n"].to_numpy(), shard["least"].to_numpy()
    trie = Trie(flat, edges)
    size = len(trie.array.check)
    depth, length = np.full(size, -1, np.int64), np.zeros(size, np.int64)
    count, lowest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    last = np.zeros(len(convs), np.int64)
    depth[0], count[0], lowest[0] = 0, convs.sum(), least.min()
    before, after = shard["before"][0].as_py(), shard["after"][0].as_py()
    first_row, last_row = (int(np.flatnonzero(shard[c].to_numpy(zero_copy_only=False))[0]) for c in ("is_first", "is_last"))
    edge = {0: 0} if max(before, after) >= 0 else {}  # nodes that other shards have too, and their depth
    owned = np.ones(size, bool)
    owned[0] = before < 0
    for d, (rows, nodes, places) in enumerate(trie.walk(), 1):
        last[rows], depth[nodes], length[nodes] = nodes, d, chars[places]
        np.add.at(count, nodes, convs[rows])
        np.minimum.at(lowest, nodes, least[rows])
        for row, shared in ((first_row, before), (last_row, after)):
            if d <= shared:
                edge[int(nodes[np.searchsorted(rows, row)])] = d
        if d <= before:
            owned[nodes[np.searchsorted(rows, first_row)]] = False
    made = np.flatnonzero(depth >= 0)
    parent = trie.array.check
    children, leaves = np.zeros(size, np.int64), np.zeros(size, np.int64)
    below = made[made > 0]
    np.add.at(children, parent[below[owned[below]]], 1)
    inner = np.zeros(size, bool)
    inner[parent[below]] = True
    if after == trie.sizes[last_row]:
        inner[last[last_row]] = True  # the next shard goes on from here
    leaves[made] = owned[made] & ~inner[made]
    saved = count * length - length * owned
    by_depth = below[np.argsort(-depth[below], kind="stable")]
    for nodes in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
        np.add.at(leaves, parent[nodes], leaves[nodes])
        np.add.at(saved, parent[nodes], saved[nodes])
    ends = dict(zip(last.tolist(), shard["ends"].to_pylist()))
    keys = {0: hashlib.md5().digest()} if edge else {}
    for row, shared in ((first_row, before), (last_row, after)):
        path, node = hashlib.md5(), np.zeros(1, np.int64)
        for place in range(edges[row], edges[row] + max(0, shared)):
            path.update(ids.values[place].as_py())
            node = trie.array.child(node, trie.codes[place : place + 1])
            keys[int(node[0])] = path.digest()
    shown, above = made.tolist(), parent[made]
    top = [None if n == 0 else p for n, p in zip(shown, lowest[above].tolist())]
    columns = [
        np.full(len(made), shard["shard"][0].as_py()), made, above, depth[made], lowest[made], top, count[made], children[made],
        leaves[made], saved[made], [ends.get(n) for n in shown], [keys.get(n) for n in shown],
        [keys.get(p) if n in keys and n else None for n, p in zip(shown, above.tolist())],
    ]
    return pa.table([pa.array(c, kind) for c, (_, kind) in zip(columns, _NODE)], [name for name, _ in _NODE])


def _ends(convs: DataFrame) -> DataFrame:
    """Per ``seq``: the digest of its conversations' ids in ascending order, joined by commas.

    The ids are put together in blocks; a task then reads the blocks one after another and holds only the digest.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    lists = convs.groupBy("seq", block.alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for seq, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if seq != now:
                    done.append((now, state.hexdigest()))
                    now, state = seq, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield _digests([d for d in done if d[0] is not None])
        if now is not None:
            yield _digests([(now, state.hexdigest())])

    return lists.repartition("seq").sortWithinPartitions("seq", "block").select("seq", "ids").mapInArrow(digest, "seq binary, ends string")


def _digests(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["seq", "ends"])


def _sharded(convs: DataFrame, shard_turns: int) -> DataFrame:
    """Distinct conversations in the order of their turns, cut into shards that know what they share with their neighbours."""
    ids = F.transform("turns", lambda t: t["id"])
    own = convs.select(F.col("conv_id").cast("long").alias("conv_id"), "turns", F.unhex(F.md5(F.array_join(F.transform(ids, F.hex), "").cast("binary"))).alias("seq"))
    own = settle(own, "conversations")
    same = own.groupBy("seq").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), F.any_value("turns").alias("turns"))
    distinct = settle(same.join(_ends(own), "seq").select(ids.alias("ids"), F.transform("turns", lambda t: t["chars"]).alias("chars"), "n", "least", "ends"), "distinct")
    total = distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    dealt = distinct.repartitionByRange(max(1, -(-total // shard_turns)), "ids").withColumn("shard", F.spark_partition_id())
    dealt = settle(dealt, "shards")
    ends = dealt.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    order = Window.orderBy("shard")  # one row for each shard

    def shared(a: Column, b: Column) -> Column:
        """How many turns two different conversations share at their start; -1 if one is missing."""
        return F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False) - 1, F.lit(-1))

    edges = ends.select(
        "shard", "first", "last", shared(F.lag("last").over(order), F.col("first")).alias("before"), shared(F.col("last"), F.lead("first").over(order)).alias("after")
    )
    return dealt.join(edges, "shard").select(
        "shard", "ids", "chars", "n", "least", "ends", "before", "after", (F.col("ids") == F.col("first")).alias("is_first"), (F.col("ids") == F.col("last")).alias("is_last")
    )


def prefix_nodes(convs: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations ``convs`` (``conv_id``, ``turns`` as :func:`gathered` gives them).

    A node is a sequence of ``depth`` turns; the root has none.  Its members are
    the conversations that start with it.  ``conv_id`` is the smallest of them
    and ``parent_conv_id`` that of the node one turn shorter (null for the root).
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer,
    ``n_leaves`` the nodes without children in the subtree.  ``saved_tokens`` are
    the code points that need not be stored again when members share their
    beginning.  ``ends_sha256`` digests the ids of the members that end here.
    Without conversations there are no nodes; a null or empty list of turns ends at the root.
    """
    sound = convs.where("conv_id is not null").select("conv_id", F.coalesce("turns", F.array().cast(convs.schema["turns"].dataType)).alias("turns"))
    nodes = settle(_sharded(sound, shard_turns).groupBy("shard").applyInArrow(shard_nodes, _NODE_DDL), "nodes")
    parts = nodes.where("key is not null")
    whole = settle(
        parts.groupBy("key").agg(
            F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")], F.max("ends").alias("ends"),
        ),
        "shared-nodes",
    )
    names = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    joined = whole.join(names, "parent_key", "left")
    # A parent on an edge is known by its place in the shard, so that a common parent is looked up in every shard apart.
    places = parts.join(whole.select("key", F.col("conv_id").alias("_above")), "key").select("shard", F.col("node").alias("parent"), "_above")
    single = nodes.where("key is null").join(places, ["shard", "parent"], "left").withColumn("_above", F.coalesce("_above", "parent_conv_id"))
    columns = ["conv_id", "depth", F.col("_above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens")]
    ends = F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")
    return joined.select(*columns, ends).unionByName(single.select(*columns, ends))
