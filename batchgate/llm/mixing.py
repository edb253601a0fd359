"""Mixing sources to target shares by entropy balancing.

Each source gets a target number of words.  The documents' rates stay as close
as possible (in relative entropy, weighted by words) to using every document
once while each source's expected words meet its target.  The dual of that
problem is convex with one multiplier per source; Newton steps solve it, each
summing over the corpus in Spark.  A document's rate is the exponential of its
source's multiplier, and rates become whole copies: the part after the point
decides by a hash which documents get one copy more, and a few documents of
fitting sizes settle what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import WORD, read_table, settle

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
STEPS = 40
#: Hash bins in which the border between documents with and without an extra copy is sought.
BINS = 4096
SEED = 17


def target_words(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per ``source`` its ``source_size`` and ``target``: weighted shares of all words, none above ``most`` times its size.

    What a capped source leaves is shared anew by weight.  In ascending order
    of cap per weight, the capped sources come first, so one pass of running
    sums finds the common level of the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = sizes.withColumn("_w", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    weighed = weighed.withColumn("_cap", F.lit(most) * F.col("source_size"))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0))) / F.sum("_w").over(onwards)
    found = weighed.withColumn("_level", level)
    free = F.when(F.col("_level") * F.col("_w") <= F.col("_cap"), F.col("_level"))
    common = F.first(free, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    share = F.least(F.col("_cap").cast("double"), F.coalesce(common * F.col("_w"), F.col("_cap").cast("double")))
    return found.select("source", "source_size", share.alias("target"))


def multipliers(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to ``targets`` the dual multiplier ``tilt`` of each source (null where it has no words).

    ``cells`` counts the corpus's ``words`` by ``source`` and ``size``.  The
    logarithm of the words a source yields is matched to that of its target,
    which makes Newton's steps safe from any start.
    """
    state = targets.where("target > 0").select("source", "target", F.lit(0.0).alias("tilt"))
    for _ in range(STEPS):
        off = F.sum(F.col("words") * F.exp("tilt")) / F.first("target")
        stepped = _match(cells, state, "inner").groupBy("source").agg(
            F.first("target").alias("target"), (F.first("tilt") - F.log(off)).alias("tilt"), F.abs(off - 1).alias("_off")
        )
        stepped = settle(stepped, "tilts")
        worst = stepped.agg(F.max("_off")).first()[0] or 0.0
        state = stepped.drop("_off")
        if worst < 1e-9:
            break
    return _match(targets, state.select("source", "tilt"))


def _match(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join ``right``, one row per source, to ``left``; null is a source like others."""
    return left.join(right.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")), how).drop("_s")


def _sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` with ``source``, ``size`` (words) and ``_key``: the id, or without one a hash of the text."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    return docs.select(*columns, "source", key.alias("_key"), words.alias("size"))


def _draw() -> Column:
    """A document's place between 0 and 1, the same in every run."""
    return F.pmod(F.xxhash64(F.lit(SEED), "_key", "size"), F.lit(1 << 40)) / float(1 << 40)


def _bin() -> Column:
    return F.floor(_draw() * BINS).cast("int")


def copy_rules(sized: DataFrame, rated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What turns rates into whole copies such that each source's words come close to its target.

    The first table holds per source the copies that all its documents get and
    the last bin that gets one more; the second the single documents to change.
    """
    whole = F.floor(F.coalesce(F.exp("tilt"), F.lit(0.0)) + 1e-9)
    wanted = rated.select("source", "target", whole.alias("_whole"), (F.col("target") - whole * F.col("source_size")).alias("_more"))
    up_to = Window.partitionBy("source").orderBy("_bin")
    bins = sized.groupBy("source", _bin().alias("_bin")).agg(F.sum("size").alias("_words")).withColumn("_sum", F.sum("_words").over(up_to))
    border = _match(bins, wanted, "inner").groupBy("source").agg(
        F.coalesce(F.max(F.when(F.col("_sum") <= F.col("_more"), F.col("_bin"))), F.lit(-1)).alias("_border")
    )
    borders = settle(_match(wanted.drop("_more"), border), "borders")
    return borders, settle(_corrections(_rough(sized, borders)), "corrections")


def _rough(sized: DataFrame, borders: DataFrame) -> DataFrame:
    extra = (_bin() <= F.col("_border")).cast("int")
    return _match(sized, borders).withColumn("copies", (F.col("_whole") + extra).cast("int")).drop("_whole", "_border")


def with_copies(sized: DataFrame, borders: DataFrame, changes: DataFrame) -> DataFrame:
    """Add whole ``copies`` to each row of ``sized``; they follow from its source, key and size alone."""
    changed = _rough(sized, borders).join(
        changes, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_key") == F.col("_id")) & (F.col("size") == F.col("_size")), "left"
    )
    return changed.withColumn("copies", F.col("copies") + F.coalesce("_change", F.lit(0))).select(*sized.columns, "copies")


def _corrections(rough: DataFrame) -> DataFrame:
    """Documents to take once more or once less, so that each source's leftover shrinks.

    One document per source, size class and direction is a candidate.  From
    large to small, each is used if that brings the source nearer its target.
    """
    lack = rough.groupBy("source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_lack"))
    ways = F.explode(F.array_compact(F.array(
        F.when(F.col("copies") < MOST_COPIES, F.lit(1)), F.when(F.col("copies") > 0, F.lit(-1)))))
    options = rough.where("size > 0").select("source", "_key", "size", ways.alias("way"))
    one = options.groupBy("source", F.floor(F.log2("size") * 8).alias("_class"), "way").agg(
        F.min_by(F.struct("size", F.col("_key").alias("id"), "way"), F.struct(F.xxhash64("_key"), "_key")).alias("c")
    )
    listed = _match(one.groupBy("source").agg(F.sort_array(F.collect_list("c"), asc=False).alias("cs")), lack)
    start = F.struct(F.col("_lack").cast("double").alias("lack"), F.expr("cast(array() as array<struct<size:bigint,id:bigint,way:int>>)").alias("used"))

    def use(state: Column, c: Column) -> Column:
        left = state["lack"] - c["size"] * c["way"]
        fresh = ~F.exists(state["used"], lambda u: u["id"] == c["id"])
        better = fresh & (F.abs(left) < F.abs(state["lack"]))
        return F.struct(
            F.when(better, left).otherwise(state["lack"]).alias("lack"),
            F.when(better, F.concat(state["used"], F.array(c))).otherwise(state["used"]).alias("used"),
        )

    used = listed.select("source", F.explode(F.aggregate("cs", start, use)["used"]).alias("u"))
    return used.select(
        F.col("source").alias("_s"), F.col("u.id").alias("_id"), F.col("u.size").alias("_size"), F.col("u.way").alias("_change")
    )


def _balance(sized: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sources' targets for ``sized``, and the two tables of its copy rules."""
    targets = settle(target_words(sized), "targets")
    cells = settle(sized.groupBy("source", "size").agg(F.sum("size").alias("words")), "cells")
    return targets, *copy_rules(sized, settle(multipliers(cells, targets), "rates"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """Copies of each row of ``docs`` (``doc_id``, ``text``, ``source``) that a mix by source weights takes.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of the source) and ``copies`` (0 to 3).  A null source is a
    source of its own, ordered last.  Null, empty and blank texts have size 0.
    Rows that share id, source and size get the same number of copies; among
    rows without an id, those that share text and source do.
    """
    sized = settle(_sized(docs, "doc_id"), "sizes")
    targets, borders, changes = _balance(sized)
    return _match(with_copies(sized, borders, changes), targets).select("doc_id", "source", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row, with or without an id, as often as it has copies."""
    _, borders, changes = _balance(settle(_sized(docs), "sizes"))
    taken = with_copies(_sized(docs, F.struct(*docs.columns).alias("_row")), borders, changes).where("copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
