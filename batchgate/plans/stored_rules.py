"""Configured rules tested on the rows that are already stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.config import Rule
from batchgate.operators.rules import can_evaluate, dialect
from batchgate.sources.tables import TARGETS, LoadFolder

COUNTS = "rule_id int, n_rows long, n_broken long"


def count_breaches(stored: DataFrame, rules: list[Rule], lookups: dict[str, DataFrame]) -> DataFrame:
    """``rule_id``, ``n_rows`` and ``n_broken`` of evaluable ``rules`` over all rows of ``stored``.

    All rules without a lookup table share one scan.  With one, a row breaks
    the rule if the condition is false for any lookup row, and counts once.
    """
    o = stored.alias("o")
    alone = [r for r in rules if not r.join_table]
    # SQL functions cannot run inside an aggregate, so the flags are projected first.
    flags = o.select(*[F.expr(f"NOT ({dialect(r.condition)})").alias(f"r{r.rule_id}") for r in alone], F.lit(1).alias("_row"))
    totals = flags.agg(F.count("_row").alias("n_rows"), *[F.count_if(f"r{r.rule_id}").alias(f"r{r.rule_id}") for r in alone])
    each = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"r{r.rule_id}").alias("n_broken")) for r in alone]
    parts = [totals.select("n_rows", F.inline(F.array(*each))).select("rule_id", "n_rows", "n_broken")] if each else []
    for r in (r for r in rules if r.join_table):
        broken = o.join(lookups[r.join_table].alias("t"), F.expr(f"NOT ({dialect(r.condition)})"), "left_semi")
        counted = broken.agg(F.count("*").alias("n_broken"))
        parts.append(totals.select("n_rows").join(counted).select(F.lit(r.rule_id).alias("rule_id"), "n_rows", "n_broken"))
    return reduce(DataFrame.unionByName, parts) if parts else stored.sparkSession.createDataFrame([], COUNTS)


def stored_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured rule, the stored rows that would break it; null where the stored text columns cannot answer."""
    src = LoadFolder(spark, folder)
    lookups = src.lookups()
    listed, counts = [], []
    for name, spec in TARGETS.items():
        stored = src.target(name).select(*spec.attributes)
        rules = [r for r in src.rules if r.target_table_name == name]
        able = [r for r in rules if can_evaluate(spark, spec.attributes, r, lookups)]
        listed += [(r.rule_id, r.code, name, r in able) for r in rules]
        counts.append(count_breaches(stored, able, lookups))
        size = stored.agg(F.count("*").alias("n_rows"))
        unable = spark.createDataFrame([(r.rule_id,) for r in rules if r not in able], "rule_id int")
        counts.append(unable.join(F.broadcast(size)).select("rule_id", "n_rows", F.lit(None).cast("long").alias("n_broken")))
    rules = spark.createDataFrame(listed, "rule_id int, code string, table_name string, evaluable boolean")
    return rules.join(reduce(DataFrame.unionByName, counts), "rule_id").select(*rules.columns, "n_rows", "n_broken")
