"""Choosing documents that read like a target collection, by importance resampling.

Every run of one or two words falls into one of a fixed number of buckets.  A
bucket's gain says how much more often the target collection uses it than the
corpus does, and a document weighs the mean gain of its runs.  Random noise on
top of the weights turns "take the best" into a weighted draw without
replacement: documents like the target come often, others still come at times.

The corpus is split into words once.  The buckets of each document are stored,
so that the second look at it only sums gains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from batchgate.llm.tables import ranked, read_table, settle

#: ASCII characters that no word holds: all but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN = 2
#: Documents with fewer words are never drawn, and this many of a hundred others are.
LEAST_WORDS = 20
PERCENT = 25
SEED = 7
#: Characters that are split at once.
PIECE = 1 << 20

_GAP = re.compile(BETWEEN)


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """The text in pieces of about ``size`` characters, never cut within a word."""
    at = 0
    while len(text) - at > size and (gap := _GAP.search(text, at + size)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:]


class Buckets:
    """Finds the buckets of all runs of up to ``run`` words of a text."""

    def __init__(self, count: int = BUCKETS, run: int = RUN):
        if count > 1 << 16:
            raise ValueError("buckets are stored in 16 bits")
        self.count, self.run = count, run
        self.split = Split(Regex(BETWEEN + "+"), "removed")

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """(number of words, bucket of each run).  A null text has none."""
        lowered = (text or "").encode().lower().decode()  # bytes lower only A to Z
        found, words, carried = [np.zeros(0, "<u2")], 0, []
        for piece in pieces(lowered):
            own = " ".join([word for word, _ in self.split.pre_tokenize_str(piece)]).encode().split(b" ")
            own = own if own != [b""] else []
            words += len(own)
            found.append(self._runs(carried + own, len(carried)))
            carried = (carried + own)[-(self.run - 1) :] if self.run > 1 else []
        return words, np.concatenate(found)

    def _runs(self, words: list[bytes], known: int) -> np.ndarray:
        """Buckets of the runs that end after the first ``known`` words."""
        text = b" ".join(words)
        sizes = np.fromiter(map(len, words), int, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = (ends - sizes).tolist()
        ends = ends.tolist()
        sums = [
            crc32(text[a:b])
            for length in range(1, self.run + 1)
            for a, b in zip(starts[max(0, known - length + 1) :], ends[max(known, length - 1) :])
        ]
        return (np.array(sums, np.int64) % self.count).astype("<u2")


def _bucketed(docs: DataFrame, count: int, run: int) -> DataFrame:
    """``doc_id`` and ``row`` of ``docs`` with the number of words and the buckets of the text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets(count, run)
        for batch in batches:
            words, runs = zip(*[buckets.of(x.as_py()) for x in batch.column("text")]) if len(batch) else ((), ())
            own = [pa.array(words, pa.int64()), pa.array([len(r) for r in runs], pa.int64()), pa.array([r.tobytes() for r in runs], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row"), *own], ["doc_id", "row", "n_words", "n_features", "runs"])

    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in ("doc_id", "row"))
    return docs.mapInArrow(measure, f"{kinds}, n_words long, n_features long, runs binary")


def _histogram(bucketed: DataFrame, count: int, name: str) -> DataFrame:
    """How many runs of all documents fall into each ``bucket``."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            for runs in batch.column(0):
                total += np.bincount(np.frombuffer(runs.as_py(), "<u2"), minlength=count)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", name])

    return bucketed.select("runs").mapInArrow(tally, f"bucket long, {name} long").groupBy("bucket").agg(F.sum(name).alias(name))


def bucket_gains(corpus: DataFrame, target: DataFrame, count: int) -> np.ndarray:
    """The gain of each bucket in thousandths: the log of its share in the target over its share in the corpus.

    One number for each of ``count`` buckets comes to the driver, whatever the corpus.
    """
    every = corpus.sparkSession.range(count).withColumnRenamed("id", "bucket")
    both = every.join(_histogram(corpus, count, "s"), "bucket", "left").join(_histogram(target, count, "t"), "bucket", "left").fillna(0)
    total = both.agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")).first()
    share = (F.col("t") + 1.0) * F.lit(total.s + count) / ((F.col("s") + 1.0) * F.lit(total.t + count))
    rows = both.select("bucket", F.floor(1000 * F.log(share)).alias("gain")).collect()
    gains = np.zeros(count, np.int64)
    gains[[r.bucket for r in rows]] = [r.gain for r in rows]
    return gains


def _weighed(bucketed: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = (np.frombuffer(x.as_py(), "<u2") for x in batch.column("runs"))
            weights = [int(gains[r].sum()) // len(r) if len(r) else 0 for r in runs]
            kept = [batch.column(c) for c in ("doc_id", "row", "n_words", "n_features")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(weights, pa.int64())], ["doc_id", "row", "n_words", "n_features", "weight"])

    kinds = ", ".join(f"{c} {bucketed.schema[c].dataType.simpleString()}" for c in ("doc_id", "row"))
    return bucketed.mapInArrow(weigh, f"{kinds}, n_words long, n_features long, weight long")


def _scored(docs: DataFrame, target: DataFrame, percent: int, least_words: int, count: int, run: int, seed: int) -> DataFrame:
    corpus = settle(_bucketed(docs, count, run), "runs")
    blank = F.lit(None).cast("int")
    wanted = settle(_bucketed(target.select(blank.alias("doc_id"), blank.alias("row"), "text"), count, run), "target-runs")
    weighed = _weighed(corpus, bucket_gains(corpus, wanted, count))
    # The id alone decides the draw's noise, so that another run draws the same documents.
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = settle(weighed.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_words") >= least_words
    placed = ranked(scored.where(long_enough), [F.desc("score"), F.asc("doc_id")], "rank")
    drawn = placed.count() * percent // 100
    placed = placed.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return placed.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))


def importance(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
    count: int = BUCKETS, run: int = RUN, seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with its ``n_features``, ``weight``, ``score`` and ``rank`` in the draw.

    ``percent`` of the documents with at least ``least_words`` words are drawn:
    those with the highest scores, ties to the smaller id.  The others have no
    rank.  ``target`` needs only a ``text``.  A null text has no words and
    weighs 0; an id given several times takes part once for each row; a null id
    comes before others.  Further columns are ignored.
    """
    rows = docs.select("doc_id", F.lit(None).cast("int").alias("row"), "text")
    return _scored(rows, target, percent, least_words, count, run, seed).select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, **options) -> DataFrame:
    """The drawn rows of ``docs``, whole and with all their columns."""
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"), "text")
    defaults = {"least_words": LEAST_WORDS, "count": BUCKETS, "run": RUN, "seed": SEED}
    return _scored(rows, target, percent, **(defaults | options)).where("rank is not null").select("row.*")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the documents, those that read like the benchmark's texts first."""
    return importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
