"""Removing passages that repeat anywhere in the corpus, with a family of suffix arrays.

A byte goes if a string of LENGTH bytes that covers it also starts somewhere
else.  Comparing every start with every other is avoided in three steps.

1. Each string is represented by one of its GRAM-byte parts, the one with the
   smallest hash.  Equal strings choose equal parts, so strings whose part
   occurs once in the corpus are unique.  Neighbouring strings mostly choose
   the same part and form one *stretch*.
2. Equal stretches are counted; one of each kind goes on.
3. The kinds that share a part are compared by suffix arrays of bounded
   batches.  The arrays form levels: two levels of equal size merge into one of
   twice the size, and a merge finds the long matches between them.  A level
   keeps one suffix for each distinct string.

A part with very many kinds would make one task too large.  Its strings are
compared by 128-bit hashes that are counted over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

LENGTH = 400
GRAM = 200
#: Bytes of a text that are hashed at once.
BLOCK = 1 << 19
#: Bytes of a batch that gets a suffix array of its own.
BATCH = 4_000_000
#: Kinds of one part that suffix arrays compare.
CROWD = 5_000

_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64((1 << 22) - 1)


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + LENGTH, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Stretches:
    """Cuts texts into stretches of string starts that share their representing part."""

    def __init__(self, length: int = LENGTH, gram: int = GRAM):
        self.length, self.gram = length, gram
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def of(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(hash of the part, first start, number of starts) of each stretch."""
        for base in range(0, len(data) - self.length + 1, BLOCK):
            yield from self._block(np.frombuffer(data, np.uint8)[base : base + BLOCK + self.length - 1], base)

    def _block(self, data: np.ndarray, base: int) -> Iterator[tuple[int, int, int]]:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        parts = (sums[self.gram :] - sums[: -self.gram]) * self.down[: len(sums) - self.gram]
        parts = (parts ^ (parts >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        place = np.arange(len(parts), dtype=np.uint64)
        width = self.length - self.gram + 1
        # The smallest of each run of `width` values: the end of one block of values and the start of the next.
        marked = np.full(-(-len(parts) // width) * width, ~np.uint64(0))
        marked[: len(parts)] = (parts & ~_LOW) | place
        rows = marked.reshape(-1, width)
        ends = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.minimum.accumulate(rows, axis=1).ravel()
        count = len(data) - self.length + 1
        chosen = (np.minimum(ends[:count], starts[width - 1 : width - 1 + count]) & _LOW).astype(np.int64)
        first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        sizes = np.diff(np.r_[first, count])
        yield from zip(parts[chosen[first]].view(np.int64).tolist(), (first + base).tolist(), sizes.tolist())


class Level:
    """A suffix array over ``text``, by the first ``length`` bytes, with one suffix for each distinct string.

    ``owner`` says for each suffix which of all strings it stands for.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int):
        self.text, self.length = text, length
        order, group = self._sorted(starts)
        same = group[1:] == group[:-1]
        repeated = np.r_[False, same] | np.r_[same, False]
        self.repeated = owner[order[repeated]]
        kept = order[np.r_[True, ~same]] if len(order) else order
        self.starts, self.owner = starts[kept], owner[kept]

    def _sorted(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order of the suffixes and their group of equal strings, refined eight bytes at a time."""
        words = np.ndarray(max(0, len(self.text) - 7), ">u8", self.text, strides=(1,))
        order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
        open_ = np.arange(len(starts))
        for at in [*range(0, self.length - 7, 8), *([self.length - 8] if self.length % 8 else [])]:
            if not len(open_):
                break
            own, within = order[open_], group[open_]
            word = words[starts[own] + at].astype(np.uint64)
            new = within[1:] != within[:-1]
            if (new | (word[1:] == word[:-1])).all():
                continue
            by = np.lexsort((word, within))
            own, within, word = own[by], within[by], word[by]
            order[open_] = own
            new = np.r_[True, (within[1:] != within[:-1]) | (word[1:] != word[:-1])]
            group[open_] = open_[new][np.cumsum(new) - 1]
            open_ = open_[~(new & np.r_[new[1:], True])]
        return order, group

    def merged(self, other: Level) -> Level:
        text = np.concatenate([self.text, other.text])
        return Level(text, np.r_[self.starts, other.starts + len(self.text)], np.r_[self.owner, other.owner], self.length)


class Family:
    """Levels of doubling size; ``repeated`` gathers the strings found more than once."""

    def __init__(self, length: int = LENGTH):
        self.length, self.levels, self.repeated = length, [], []

    def add(self, text: bytes, starts: np.ndarray, owner: np.ndarray) -> None:
        self._push(Level(np.frombuffer(text, np.uint8), starts, owner, self.length), 0)

    def _push(self, level: Level, size: int) -> None:
        self.repeated.append(level.repeated)
        while self.levels and self.levels[-1][1] <= size:
            level, size = self.levels.pop()[0].merged(level), size + 1
            self.repeated.append(level.repeated)
        self.levels.append((level, size))

    def finish(self) -> np.ndarray:
        while len(self.levels) > 1:
            last = self.levels.pop()[0]
            self._push(self.levels.pop()[0].merged(last), 99)
        return np.unique(np.concatenate(self.repeated)) if self.repeated else np.zeros(0, int)


def runs(places: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of consecutive numbers in an ascending list."""
    cut = np.flatnonzero(np.diff(places) > 1)
    return list(zip(places[np.r_[0, cut + 1]].tolist(), places[np.r_[cut, len(places) - 1]].tolist())) if len(places) else []


_KIND = "part long, kind long"
_RANGES = "array<struct<first: int, last: int>>"
_RANGE_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def find_stretches(texts: DataFrame, length: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Stretches(length, gram)
        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data = data.as_py()
                found = list(cutter.of(data))
                if found:
                    part, start, size = zip(*found)
                    kind = [xxhash.xxh3_64_intdigest(data[a : a + n + length - 1]) - (1 << 63) for _, a, n in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key] * len(found)), pa.array(part), pa.array(kind, pa.int64()), pa.array(start, pa.int64()),
                         pa.array(size, pa.int32())], ["key", "part", "kind", "start", "size"])

    return texts.select("key", "data").mapInArrow(cut, f"key long, {_KIND}, start long, size int")


def _texts_of(kinds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The text of each stretch in ``kinds``, read where it first occurs."""
    wanted = kinds.groupBy("at.key").agg(F.collect_list(F.struct("part", "kind", "at.start", "at.size", "crowded")).alias("wanted"))
    one = F.explode("wanted").alias("w")
    piece = F.substring(F.col("data"), (F.col("w.start") + 1).cast("int"), F.col("w.size") + F.lit(length - 1))
    return texts.join(wanted, "key").select("data", one).select("w.part", "w.kind", "w.size", "w.crowded", piece.alias("text"))


def _by_suffixes(stretches: DataFrame, length: int) -> DataFrame:
    """Which starts of each stretch begin a string that another place has too, by suffix arrays."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, part, kind, sizes = Family(length), [], [], []
        text, starts, total, base = [], [], 0, 0

        def close() -> None:
            nonlocal text, starts, total, base
            if text:
                own = np.concatenate(starts)
                family.add(b"".join(text), own, base + np.arange(len(own)))
                base += len(own)
            text, starts, total = [], [], 0

        for batch in batches:
            part += batch.column(0).to_pylist()
            kind += batch.column(1).to_pylist()
            for size, data in zip(batch.column(2).to_pylist(), batch.column(3)):
                data = data.as_py()
                sizes.append(size)
                text.append(data)
                starts.append(total + np.arange(size))
                total += len(data)
                if total >= BATCH:
                    close()
        close()
        found = family.finish()
        edges = np.r_[0, np.cumsum(np.array(sizes, int))]
        cut = np.searchsorted(found, edges)
        held = [i for i in range(len(sizes)) if cut[i] < cut[i + 1]]
        for a in range(0, len(held), 10_000):
            own = held[a : a + 10_000]
            ranges = [[{"first": x, "last": y} for x, y in runs(found[cut[i] : cut[i + 1]] - edges[i])] for i in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part[i] for i in own], pa.int64()), pa.array([kind[i] for i in own], pa.int64()), pa.array(ranges, _RANGE_TYPE)],
                ["part", "kind", "ranges"])

    return stretches.select("part", "kind", "size", "text").repartition("part").mapInArrow(compare, f"{_KIND}, ranges {_RANGES}")


def _by_hashes(stretches: DataFrame, length: int) -> DataFrame:
    """The same for stretches whose part has too many kinds for one task."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, kind, size, data in zip(*(c.to_pylist() for c in batch.columns)):
                own = [xxhash.xxh3_128_digest(data[i : i + length]) for i in range(size)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * size), pa.array([kind] * size), pa.array(range(size), pa.int32()), pa.array(own, pa.binary())],
                    ["part", "kind", "first", "hash"])

    strings = stretches.select("part", "kind", "size", "text").mapInArrow(hashed, f"{_KIND}, first int, hash binary")
    repeated = strings.groupBy("hash").count().where("count > 1").select("hash")
    return strings.join(repeated, "hash").groupBy("part", "kind").agg(
        F.collect_list(F.struct("first", F.col("first").alias("last"))).alias("ranges")
    )


def repeated_ranges(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """Per ``key`` of ``texts`` (``key``, binary ``data``) the ``ranges`` of starts whose string also starts elsewhere."""
    # A very common part or kind makes one key of these joins large.  Spark divides such a key between tasks if both
    # sides are read from tables, hence the small tables of counts.
    stretches = settle(find_stretches(texts, length, gram), "stretches")
    again = settle(stretches.groupBy("part").count().where("count > 1").select("part"), "again")
    shared = settle(stretches.join(again, "part"), "shared")
    kinds = settle(shared.groupBy("part", "kind").agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("at")), "kinds")
    mixed = kinds.groupBy("part").agg((F.count("*") > crowd).alias("crowded"), F.count("*").alias("kinds")).where("kinds > 1")
    compared = settle(_texts_of(kinds.join(settle(mixed, "mixed"), "part"), texts, length), "compared")
    found = _by_suffixes(compared.where("not crowded"), length).union(_by_hashes(compared.where("crowded"), length))
    whole = kinds.where("n > 1").select("part", "kind", F.array(F.struct(F.lit(0).alias("first"), (F.col("at.size") - 1).alias("last"))).alias("ranges"))
    known = settle(found.join(whole.select("part", "kind"), ["part", "kind"], "left_anti").union(whole), "known")
    placed = shared.join(known, ["part", "kind"]).select(
        "key", F.transform("ranges", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"]).alias("last"))).alias("r")
    )
    return placed.groupBy("key").agg(F.flatten(F.collect_list("r")).alias("ranges"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without repeated passages: ``kept`` bytes and what was removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (binary: a cut may fall within a letter).  A null text counts
    as empty, texts shorter than ``length`` stay whole, and repeated rows are
    copies of each other like any two documents.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), data.alias("data"))
    ranges = repeated_ranges(texts, length, gram, crowd)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for data, own in zip(batch.column(1), batch.column(2)):
                data, gone, count, end, left = data.as_py(), 0, 0, 0, []
                for first, last in sorted((r["first"], r["last"] + length) for r in own.as_py() or ()):
                    if first > end or not count:
                        left.append(data[end:first])
                        count, end = count + 1, first
                    gone += max(0, last - end)
                    end = max(end, last)
                left.append(data[end:])
                kept.append(b"".join(left))
                removed.append(gone)
                spans.append(count)
            sizes = [len(x.as_py()) for x in batch.column(1)]
            numbers = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(ranges, "key", "left").select("doc_id", "data", "ranges").mapInArrow(strip, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as a digest."""
    left = remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
