"""Rule evaluation and reports.

Rules are SQL conditions over the staged text columns of a record (aliased
``o``; a lookup row is ``t``).  A record breaks a rule only when the condition
is FALSE; NULL passes.  Each rule is one filter over the stored batch, which
reads only the columns it names: a single expression of all rules is too long
for the JVM to compile and runs several times slower.  Rules
joined with a lookup table run as one join each; conditions of the form
``NOT (t.k = o.k AND ...)`` plan as equi-joins.  A large lookup table whose
rows each concern a range of numbers is given as a ``RangeLookup``.

Dialect: ``is_given_type(value, type)`` tests the loader's type grammar, and
``try_cast(x AS double)`` reads ``x`` by the grammar's real type (null unless
it is a real), so numeric rules and the ``format`` rules agree.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.config import Destination, Rule
from batchgate.operators.keys import first_ids
from batchgate.operators.ranges import RangeLookup, join_ranges

# The value may hold calls nested two deep, such as try_cast(trim(lower(height)) AS double).
_VALUE = r"(?:[^()]|\((?:[^()]|\([^()]*\))*\))+?"
Lookup = DataFrame | RangeLookup
_TRY_CAST_REAL = re.compile(rf"try_cast\s*\(\s*({_VALUE})\s+AS\s+(?:double|float|real)\s*\)", re.IGNORECASE)


def dialect(condition: str) -> str:
    """The condition in Spark SQL, with ``try_cast(x AS double)`` read by the real grammar."""
    return _TRY_CAST_REAL.sub(lambda m: f"as_real({m.group(1)})", condition)


@dataclass(frozen=True)
class ApplicableRule:
    dest_id: int
    rule: Rule
    evaluable: bool

    @property
    def rule_id(self) -> int:
        return self.rule.rule_id


def can_evaluate(spark: SparkSession, columns: Sequence[str], rule: Rule, lookups: Mapping[str, Lookup]) -> bool:
    """Whether the rule's lookup table is known and its condition names only ``columns`` and the lookup's."""
    if rule.join_table is not None and rule.join_table not in lookups:
        return False
    # Failed analyses are expected here; keep them out of the error log.
    quiet = logging.getLogger("SQLQueryContextLogger")
    level = quiet.level
    quiet.setLevel(logging.CRITICAL)
    try:
        return _analyzes_quietly(spark, columns, rule, lookups)
    finally:
        quiet.setLevel(level)


def _analyzes_quietly(spark: SparkSession, columns: Sequence[str], rule: Rule, lookups: Mapping[str, Lookup]) -> bool:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    o = spark.createDataFrame([], schema).alias("o")
    try:
        if rule.join_table:
            lookup = lookups[rule.join_table]
            t = lookup.table if isinstance(lookup, RangeLookup) else lookup
            empty_t = spark.createDataFrame([], t.schema).alias("t")
            o.join(empty_t, F.expr(dialect(rule.condition)), "inner").schema
        else:
            o.select(F.expr(dialect(rule.condition)).alias("c")).schema
        return True
    except AnalysisException:
        return False


def applicable_rules(
    spark: SparkSession,
    destinations: Sequence[Destination],
    rules: Sequence[Rule],
    lookups: Mapping[str, Lookup],
    staged_columns: Mapping[int, Sequence[str]] | None = None,
) -> list[ApplicableRule]:
    """Rules in scope of each destination, and whether each can be evaluated there.

    A rule can be evaluated when every batch column it names is staged for the
    destination and its lookup table, if any, is known.  This is decided by
    Spark's analyzer over an empty relation holding exactly the staged columns.
    """
    cache: dict[tuple, bool] = {}
    out = []
    for d in destinations:
        cols = tuple(staged_columns[d.dest_id]) if staged_columns else d.staged_columns
        for r in rules:
            if not r.applies_to(d):
                continue
            k = (tuple(sorted(cols)), r.condition, r.join_table)
            if k not in cache:
                cache[k] = can_evaluate(spark, cols, r, lookups)
            out.append(ApplicableRule(d.dest_id, r, cache[k]))
    return out


def applicable_rules_frame(spark: SparkSession, applicable: Sequence[ApplicableRule]) -> DataFrame:
    rows = [(a.dest_id, a.rule_id, a.rule.code, a.rule.criteria_type, a.rule.shown_text, a.evaluable) for a in applicable]
    schema = "dest_id int, rule_id int, code string, criteria_type string, shown_text string, evaluable boolean"
    return spark.createDataFrame(rows, schema)


def _dests_by_rule(applicable: Sequence[ApplicableRule], join: bool) -> dict[int, tuple[Rule, list[int]]]:
    out: dict[int, tuple[Rule, list[int]]] = {}
    for a in applicable:
        if not a.evaluable or (a.rule.join_table is not None) != join:
            continue
        out.setdefault(a.rule_id, (a.rule, []))[1].append(a.dest_id)
    return dict(sorted(out.items()))


def failure_rows(
    staged: DataFrame,
    applicable: Sequence[ApplicableRule],
    id_value,
    lookups: Mapping[str, Lookup],
    key: Sequence[str] = ("upload_id", "row_no"),
) -> DataFrame:
    """One row per (record, rule) the record breaks: ``key``, rule_id, code, id_value, n_pairs.

    ``staged`` holds ``dest_id``, ``key`` and the staged text columns.  Every
    rule reads it, so it should be a stored table.
    ``id_value`` is the Column naming the record in reports.  Without a lookup
    table, ``n_pairs`` is 1; with one, it counts the lookup rows the record
    fails against.
    """
    base = staged.withColumn("_id_value", id_value).alias("o")
    key_cols = [F.col(f"o.{k}").alias(k) for k in key]
    codes = {a.rule_id: a.rule.code for a in applicable}
    code_of = F.element_at(F.create_map(*[x for rid, c in codes.items() for x in (F.lit(rid), F.lit(c))]), F.col("rule_id")) if codes else F.lit(None).cast("string")

    parts = []
    for rid, (rule, dests) in _dests_by_rule(applicable, join=False).items():
        broken = base.filter(F.col("o.dest_id").isin(dests) & ~F.expr(f"({dialect(rule.condition)})"))
        parts.append(broken.select(*key_cols, F.lit(rid).alias("rule_id"), F.col("o._id_value").alias("id_value"), F.lit(1).cast("long").alias("n_pairs")))
    for rid, (rule, dests) in _dests_by_rule(applicable, join=True).items():
        lookup, broken = lookups[rule.join_table], F.expr(f"NOT ({dialect(rule.condition)})")
        own = base.filter(F.col("o.dest_id").isin(dests))
        pairs = join_ranges(own, lookup, broken) if isinstance(lookup, RangeLookup) else own.join(lookup.alias("t"), broken, "inner")
        parts.append(
            pairs.groupBy(*key_cols, F.col("o._id_value").alias("id_value"))
            .agg(F.count(F.lit(1)).alias("n_pairs"))
            .select(*key, F.lit(rid).alias("rule_id"), "id_value", "n_pairs")
        )
    schema = T.StructType(
        [T.StructField(k, staged.schema[k].dataType) for k in key]
        + [T.StructField("rule_id", T.IntegerType()), T.StructField("id_value", T.StringType()), T.StructField("n_pairs", T.LongType())]
    )
    if not parts:
        out = staged.sparkSession.createDataFrame([], schema)
    else:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    return out.select(*key, F.col("rule_id").cast("int").alias("rule_id"), code_of.alias("code"), "id_value", F.col("n_pairs").cast("long").alias("n_pairs"))


def failure_counts(failures: DataFrame, group: Sequence[str], pairs: bool = False, max_ids: int | None = None) -> DataFrame:
    """Per ``group`` and rule: nb_lines (failing records) and ids (non-null, sorted, repeats kept).

    ``max_ids`` keeps only the first ids of each list, so that no task holds a
    whole list; the counts stay exact.

    With ``pairs`` the ids hold one entry per failing lookup pair and nb_pairs
    is added.  Lists are built with partial aggregation; strings sort by code
    point because Spark compares their UTF-8 bytes.
    """
    if max_ids is not None:
        by = [*group, "rule_id", "code"]
        listed = failure_counts(first_ids(failures.withColumn("n_pairs", F.least("n_pairs", F.lit(max_ids))), by, "id_value", max_ids), group, pairs)
        counts = failures.groupBy(*by).agg(F.sum("n_pairs").cast("long").alias("nb_pairs"), F.count(F.lit(1)).alias("nb_lines"))
        ids = F.coalesce(F.slice("ids", 1, max_ids), F.array().cast("array<string>")).alias("ids")
        out = counts.join(listed.select(*by, "ids"), by, "left")
        return out.select(*by, *(["nb_pairs"] if pairs else []), "nb_lines", ids)
    ids = F.when(F.col("id_value").isNotNull(), F.array_repeat(F.col("id_value"), F.col("n_pairs").cast("int"))) if pairs else None
    aggs = [F.count(F.lit(1)).alias("nb_lines")]
    if pairs:
        aggs = [F.sum("n_pairs").cast("long").alias("nb_pairs")] + aggs + [F.array_sort(F.flatten(F.collect_list(ids))).alias("ids")]
    else:
        aggs.append(F.array_sort(F.collect_list("id_value")).alias("ids"))
    return failures.groupBy(*group, "rule_id", "code").agg(*aggs)


def rule_report(
    failures: DataFrame,
    applicable_frame: DataFrame,
    batches: DataFrame,
    on_rule_error: str = "report",
    max_ids: int | None = None,
) -> DataFrame:
    """Per batch and applicable rule that is broken or cannot be evaluated.

    ``batches`` holds (upload_id, dest_id) of the batches to report on.
    Broken rules carry nb_lines and the sorted ids; rules that cannot be
    evaluated carry status ``error`` and null counts; with ``on_rule_error``
    set to ``skip`` they are left out, so they refuse no upload.  ``max_ids``
    bounds the lists of ids.
    """
    if on_rule_error not in ("report", "skip"):
        raise ValueError(f"on_rule_error is 'report' or 'skip', not {on_rule_error!r}")
    counts = failure_counts(failures, ["upload_id"], max_ids=max_ids).drop("code")
    ar = F.broadcast(applicable_frame)
    broken = (
        counts.join(batches.select("upload_id", "dest_id"), "upload_id")
        .join(ar.filter("evaluable"), ["dest_id", "rule_id"])
        .select("upload_id", "rule_id", "criteria_type", "code", "shown_text", F.lit("broken").alias("status"), F.col("nb_lines").cast("long").alias("nb_lines"), "ids")
    )
    if on_rule_error == "skip":
        return broken
    errors = batches.select("upload_id", "dest_id").join(ar.filter(~F.col("evaluable")), "dest_id").select(
        "upload_id", "rule_id", "criteria_type", "code", "shown_text", F.lit("error").alias("status"),
        F.lit(None).cast("long").alias("nb_lines"), F.lit(None).cast("array<string>").alias("ids"),
    )
    return broken.unionByName(errors)
