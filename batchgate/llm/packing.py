"""Packing documents into training sequences by multiway differencing.

Every document becomes token ids and an end id.  It is cut into full sequences
and short pieces; the short pieces are dealt into groups of about a thousand,
and each group is divided into windows of near-equal length by the
Karmarkar-Karp differencing method: partial partitions are merged so that the
fullest window of one meets the emptiest of the other.  The window count starts
at the least possible one and rises while any window exceeds the capacity.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

CAPACITY = 2048
#: Longest short piece: with several pieces a window, differencing leaves almost no imbalance.
SHORT = 512
GROUP = 1000
END_ID = 1
PIECES = "start long, length long, ids_crc32 long, doc_tokens long"
#: Distinct words whose ids a Python worker remembers before the older ones are forgotten; results stay the same.
REMEMBERED = 300_000

_PLAIN = re.compile("[!-;=-~À-ɏ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[\W_]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Token ids (little-endian 32-bit) by word, for tokenizers that never join text across white space.

    Plain Latin words take a short way through the vocabulary's merge table;
    any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.older: dict[str, bytes] = {}
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: byte_level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x250)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(word)
        if ids is None:
            lower = word.lower()  # of a few plain letters, the lower case is not plain
            ids = self.plain(lower) if _PLAIN.fullmatch(word) and _PLAIN.fullmatch(lower) else self.whole(word)
        self[word] = ids
        return ids

    def plain(self, word: str) -> bytes:
        parts = [word] if word.isalpha() else _PARTS.findall(word)
        if not word.isascii():
            parts = [x.translate(self.letters) for x in parts]
        return array("I", [t.id for x in parts for t in self.model.tokenize(x)]).tobytes()

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def of(self, text: str) -> bytes:
        if _SEPARATORS.search(text):  # str.split() parts words here, the tokenizer does not
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


def cuts(tokens: int, capacity: int = CAPACITY, short: int = SHORT) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full sequences first, then near-equal short pieces."""
    full = tokens // capacity
    found = [(i * capacity, capacity) for i in range(full)]
    rest = tokens - full * capacity
    parts = -(-rest // short)
    edges = [full * capacity + rest * i // parts for i in range(parts + 1)] if parts else []
    return found + [(a, b - a) for a, b in zip(edges, edges[1:])]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, short: int = SHORT) -> DataFrame:
    """One row per piece of each document (``doc_id``, ``text``); a null text counts as empty."""
    id_type = docs.schema["doc_id"].dataType

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer)
        end = array("I", [END_ID]).tobytes()
        for batch in batches:
            owner, start, length, crc, tokens = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                n = len(ids) // 4
                for a, size in cuts(n, capacity, short):
                    owner.append(i)
                    start.append(a)
                    length.append(size)
                    crc.append(zlib.crc32(ids[4 * a : 4 * (a + size)]))
                    tokens.append(n)
            numbers = [pa.array(x, pa.int64()) for x in (start, length, crc, tokens)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *numbers], names)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type.simpleString()}, {PIECES}")


def difference(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, int]:
    """Karmarkar-Karp: the window (0 to ``windows`` - 1) of each size, and the largest window's sum.

    A partial partition holds the sums of all windows less their minimum, in
    descending order, and for each window a node of a tree whose leaves are the
    sizes in it (-1: empty).  The two partitions with the largest spread merge
    until one is left.
    """
    n = len(sizes)
    if windows == 1:
        return np.zeros(n, int), int(sizes.sum())
    left, right = np.full(2 * n, -1), np.full(2 * n, -1)
    free = n
    heap: list = [(-int(s), i, None, None) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    turn = n

    def opened(item: tuple) -> tuple[np.ndarray, np.ndarray]:
        if item[2] is not None:
            return item[2], item[3]
        sums, nodes = np.zeros(windows, int), np.full(windows, -1)
        sums[0], nodes[0] = -item[0], item[1]
        return sums, nodes

    while len(heap) > 1:
        sums, nodes = opened(heapq.heappop(heap))
        other_sums, other_nodes = opened(heapq.heappop(heap))
        sums, other_nodes = sums + other_sums[::-1], other_nodes[::-1]
        joined = np.maximum(nodes, other_nodes)
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        fresh = np.arange(free, free + len(both))
        left[fresh], right[fresh], joined[both] = nodes[both], other_nodes[both], fresh
        free += len(both)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order] - sums[order[-1]]
        heapq.heappush(heap, (-int(sums[0]), turn, sums, joined[order]))
        turn += 1
    _, nodes = opened(heap[0])
    window = np.full(2 * n, -1)
    window[nodes[nodes >= 0]] = np.flatnonzero(nodes >= 0)
    for node in range(free - 1, n - 1, -1):
        window[left[node]] = window[right[node]] = window[node]
    return window[:n], int(np.bincount(window[:n], sizes).max())


def fill_windows(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each piece; no window holds more than ``capacity`` (each length is at most that)."""
    window = np.empty(len(lengths), int)
    full = lengths == capacity
    window[full] = np.arange(full.sum())
    rest = lengths[~full]
    if len(rest):
        count = -(-int(rest.sum()) // capacity)
        placed, most = difference(rest, count)
        while most > capacity:
            count += 1
            placed, most = difference(rest, count)
        window[~full] = full.sum() + placed
    return window


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    ``pieces`` is read twice, so it should be a stored table.  Rows are dealt
    to groups at random, whatever their keys; an empty table stays empty.
    """
    groups = max(1, -(-pieces.count() // group))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        window = fill_windows(rows["length"].to_numpy(), capacity)
        rows = rows.drop(columns="_group").assign(sequence_id=(int(key[0]) << 24) + window)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.floor(F.rand(11) * groups).cast("long"))
    return dealt.groupBy("_group").applyInPandas(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; more columns are ignored) into sequences of 2048 token ids.

    ``tokenizer`` is a tokenizer file.  Every id of a document, its end id
    included, lies in exactly one piece.  Null and empty texts give the end id
    alone; repeated rows and rows without an id are packed one by one.
    """
    return pack_pieces(settle(cut_documents(docs, tokenizer), "pieces"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents with the word-level vocabulary found in ``TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)
