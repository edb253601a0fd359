"""Toxicity scores: boosted trees over dense text features, calibrated to probabilities.

The features are densities over the whole text: words of an insult lexicon
(stated, and word beginnings learned from labelled documents), insults close to a second-person
pronoun, capitals, punctuation, and words obfuscated with digits or symbols.
The model is fitted on a bounded sample of labelled documents; every document
is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

#: Insults and slurs on intellect, worth and character in common English use.
INSULTS = """
    arse ass asshole bastard bitch bollocks brainless bullshit clown coward cretin crap creep cunt damn degenerate
    dick dimwit dirtbag disgusting douche dumb dumbass dunce fool freak fuck fucking garbage halfwit hate idiot idiotic
    idiots ignorant imbecile incompetent jerk kill lazy liar loser losers lowlife maggot moron moronic morons motherfucker
    nitwit parasite pathetic pig piss prick pussy rat retard retarded rubbish scum scumbag shit shitty sicko slut
    stupid stupidity suck sucks trash twat twit ugly useless vermin vile wanker whore wimp worthless wretch
""".split()
SECOND_PERSON = "you your yours yourself yourselves youre ur u ya thou du dich dir dein tu te toi ton vous votre tus".split()

#: Bound on the labelled documents that the model is fitted on.
SAMPLE = 12_000
#: Word beginnings learned from the labels, and their length in letters.
LEARNED = 100
STEM = 5
#: The distance in words that counts as close to a pronoun.
NEAR = 4
THRESHOLD = 0.3
FEATURES = 12

_PERSONS = frozenset(SECOND_PERSON)
_PLAIN = str.maketrans({chr(c): " " for c in range(128) if not chr(c).isalnum()})
#: Letters behind usual stand-ins; other symbols vanish, so that s.t.u.p.i.d reads as one word.
_SPELT = str.maketrans(
    {chr(c): None for c in range(33, 128) if not chr(c).isalnum()} | dict(zip("013457@$", "oieastas"))
)
_OBSCURED = re.compile(r"[A-Za-z]+(?:[0-9@$*#!+]+|(?:[._-][A-Za-z](?![A-Za-z]))+)[A-Za-z]+")


def features(text: str | None, insults: frozenset, learned: frozenset) -> list[float]:
    """Dense features of a text; all zero without words."""
    text = text or ""
    words = text.lower().translate(_PLAIN).split()
    if not words:
        return [0.0] * FEATURES
    n = len(words)
    hits = [i for i, w in enumerate(words) if w in insults or w[:STEM] in learned]
    taught = sum([w[:STEM] in learned for w in words])
    spelt = sum(w in insults for w in text.lower().translate(_SPELT).split())
    close = sum(not _PERSONS.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    persons = sum(map(_PERSONS.__contains__, words))
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=128)
    letters = max(1, int(counts[65:91].sum() + counts[97:123].sum()))
    signs = int(counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum())
    obscured = len(_OBSCURED.findall(text))
    return [
        np.log1p(n), len(hits) / n, np.log1p(len(hits)), taught / n, np.log1p(taught), spelt / n,
        close / n, persons / n, counts[65:91].sum() / letters, signs / len(text), counts[33] / n, obscured / n,
    ]


def with_features(docs: DataFrame, learned: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` and the ``features`` of its ``text``."""
    insults, taught = frozenset(INSULTS), frozenset(learned)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(x.as_py(), insults, taught) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(found, pa.list_(pa.float64()))], [*keep, "features"]
            )

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select("text", *keep).mapInArrow(measure, f"{kept}, features array<double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is set aside for measuring the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def telling_stems(sample: DataFrame, most: int = LEARNED) -> list[str]:
    """The word beginnings whose documents are toxic most clearly, by a lower bound of their log odds.

    Insults of any language are found this way, inflected or compounded.  A
    beginning counts by the documents that have it, or that have it repeatedly.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    stems = sample.select("doc_id", "toxic", F.explode(words).alias("word")).where("length(word) > 2")
    found = stems.groupBy("doc_id", "toxic", F.substring("word", 1, STEM).alias("stem")).count()
    total = sample.agg(F.sum("toxic").alias("b"), F.count("*").alias("n")).first()
    toxic = total.b or 0

    def clear(times: int) -> Column:
        often = F.col("count") >= times
        bad, good = (F.count(F.when(often & (F.col("toxic") == x), 1)) for x in (1, 0))
        odds = F.log((bad + 0.5) / (toxic + 1)) - F.log((good + 0.5) / (total.n - toxic + 1))
        return F.when(bad >= 10, odds - 3 * F.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)))

    scored = found.groupBy("stem").agg(F.greatest(clear(1), clear(2), clear(4)).alias("odds")).where("odds > 0.7")
    return [r.stem for r in scored.orderBy(F.desc("odds"), "stem").limit(most).collect()]


class Scorer:
    """A fitted model: the learned word beginnings, the trees and the calibration curve.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``.  Without both labels
    there is nothing to learn and every score is the share of toxic labels.
    The calibration uses a third of the documents that the trees have not seen;
    with too few labels for that, both use all.
    """

    def __init__(self, labelled: DataFrame):
        sample = settle(labelled.where("toxic is not null"), "labelled")
        self.stems = telling_stems(sample)
        self.share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        self.trees = None
        if 0 < self.share < 1:
            measured = with_features(sample, self.stems, ["doc_id", "toxic"])
            fold = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
            rows = settle(
                measured.select(
                    array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), fold.alias("fold")
                ).coalesce(2),
                "features",
            )
            taught, checked = rows.where("not fold"), rows.where("fold")
            if taught.select("label").distinct().count() < 2 or not checked.limit(1).count():
                taught = checked = rows  # too few to set some apart
            trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7)
            self.trees = trees.fit(taught)
            self.curve = IsotonicRegression(featuresCol="raw").fit(self._raw(checked))

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1]).drop("prediction")

    def score(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs`` but ``text``, and its ``score`` (0 to 1)."""
        keep = [c for c in docs.columns if c != "text"]
        if self.trees is None:
            return docs.select(*keep, F.lit(float(self.share)).alias("score"))
        measured = with_features(docs, self.stems, keep).withColumn("features", array_to_vector("features"))
        scored = self.curve.transform(self._raw(measured))
        # A little of the trees' own probability orders documents on one step of the curve.
        score = 0.99 * F.col("prediction") + 0.01 * F.col("raw")
        return scored.select(*keep, F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Scorer:
    """Fit on at most ``most`` documents whose labels are not set aside, drawn by a hash of the id."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    return Scorer(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from a score of 0.3 on.

    Null, empty and wordless texts are scored from all-zero features.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = fit(docs, read_table(spark, folder, "labels")).score(docs)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score as toxic."""
    scored = fit(docs, labels).score(docs.select("text", F.struct(*docs.columns).alias("row")))
    return scored.where(F.col("score") < THRESHOLD).select("row.*")
