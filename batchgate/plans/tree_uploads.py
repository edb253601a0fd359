"""Jobs over pre-split tree uploads: cleaning, staging, geometry, profiles and rules.

Each public function takes ``(spark, folder)``, reads the folder's tables and
returns a DataFrame.  :class:`TreeBatch` holds the shared derivations so a job
that needs several of them builds each plan once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.geometry import geometry_input_present
from batchgate.functions.grammar import conforms
from batchgate.operators import rules as R
from batchgate.operators.staging import (
    attach_destination,
    by_destination,
    distinct_records,
    normalize_cells,
    stage_columns,
    staged_geometry,
)
from batchgate.session import materialize
from batchgate.sources.tables import TARGETS, TREE_UPLOAD_CELLS, LoadFolder

TREE_CELLS = TARGETS["trees"].cells

# Declared type of each tree upload cell column.
DECLARED_TYPES = {
    "longitude": "real",
    "latitude": "real",
    "id_csv": "integer",
    "genus": "text",
    "height": "integer",
    "leaf_type": "text",
    "tree_code": "text",
    "wkt": "wkt",
}


class TreeBatch:
    """Shared derivations over ``tree_upload_rows`` of one folder."""

    def __init__(self, spark: SparkSession, folder: str | LoadFolder):
        self.src = folder if isinstance(folder, LoadFolder) else LoadFolder(spark, folder)
        self.spark = self.src.spark

    @cached_property
    def tree_destinations(self):
        return [d for d in self.src.destinations if d.table_name == "trees"]

    @cached_property
    def normalized(self) -> DataFrame:
        rows = self.src.table("tree_upload_rows")
        return normalize_cells(distinct_records(rows), TREE_UPLOAD_CELLS)

    @cached_property
    def attached(self) -> DataFrame:
        """Normalized records of tree destinations, with their ``dest_id``."""
        return attach_destination(self.normalized, self.src.uploads(), self.tree_destinations, "trees")

    @cached_property
    def staged(self) -> DataFrame:
        staged = stage_columns(self.attached, self.tree_destinations, TREE_CELLS)
        return staged.select("upload_id", "row_no", "dest_id", *TREE_CELLS)

    @cached_property
    def lookups(self):
        return self.src.lookups()

    @cached_property
    def applicable(self) -> list[R.ApplicableRule]:
        return R.applicable_rules(self.spark, self.tree_destinations, self.src.rules, self.lookups)

    def id_value(self):
        return by_destination(self.tree_destinations, lambda d: F.col(d.unique_id_field))

    @cached_property
    def failures(self) -> DataFrame:
        return R.failure_rows(materialize(self.staged), self.applicable, self.id_value(), self.lookups)

    def batches(self) -> DataFrame:
        return self.staged.select("upload_id", "dest_id").distinct()

    def built_geometry(self) -> Column:
        """The geometry of a staged record, by the source and SRID of its destination."""
        return staged_geometry(self.tree_destinations)

    def geometry(self) -> DataFrame:
        src = by_destination(self.tree_destinations, lambda d: F.lit(d.geometry_source))
        return self.staged.select(
            "upload_id", "row_no", "dest_id", self.built_geometry().alias("geom"),
            geometry_input_present(src, F.col("longitude"), F.col("latitude"), F.col("wkt")).alias("has_input"),
            src.alias("geometry_source"),
        )


def normalize_upload_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every tree upload record once, with each cell trimmed of spaces and empty or ``NULL`` text made null."""
    return TreeBatch(spark, folder).normalized.select("upload_id", "row_no", *TREE_UPLOAD_CELLS)


def stage_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each normalized record with only the columns its destination stages; the rest null."""
    return TreeBatch(spark, folder).staged


def applicable_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination, the rules in its scope, the text shown for each, and whether it can be evaluated."""
    src = LoadFolder(spark, folder)
    lookups = src.lookups()
    ar = R.applicable_rules(spark, src.destinations, src.rules, lookups)
    return R.applicable_rules_frame(spark, ar)


def rule_failure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged tree record that breaks an applicable, evaluable rule: one row per record and rule."""
    return TreeBatch(spark, folder).failures


def _criteria_failures(spark: SparkSession, folder: str, criteria: str) -> DataFrame:
    tb = TreeBatch(spark, folder)
    keep = [a.rule_id for a in tb.applicable if a.rule.criteria_type == criteria and a.rule.join_table is None]
    f = tb.failures.filter(F.col("rule_id").isin(keep))
    return R.failure_counts(f, ["upload_id"]).select("upload_id", "rule_id", "code", F.col("nb_lines").cast("long"), "ids")


def not_null_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload and not_null rule: failing records and their sorted ids."""
    return _criteria_failures(spark, folder, "not_null")


def format_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload and format rule: failing records and their sorted ids."""
    return _criteria_failures(spark, folder, "format")


def valid_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload and row-level valid rule: failing records and their sorted ids."""
    return _criteria_failures(spark, folder, "valid")


def cross_table_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload and lookup-joined rule: failing pairs, records in them, and one id per pair."""
    tb = TreeBatch(spark, folder)
    keep = [a.rule_id for a in tb.applicable if a.rule.join_table is not None]
    f = tb.failures.filter(F.col("rule_id").isin(keep))
    return R.failure_counts(f, ["upload_id"], pairs=True).select(
        "upload_id", "rule_id", "code", "nb_pairs", F.col("nb_lines").cast("long"), "ids"
    )


def tree_rule_report(tb: TreeBatch) -> DataFrame:
    return R.rule_report(tb.failures, R.applicable_rules_frame(tb.spark, tb.applicable), tb.batches())


def rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload, each applicable rule that is broken (with count and ids) or cannot be evaluated."""
    return tree_rule_report(TreeBatch(spark, folder))


def rule_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination and rule: uploads where it is broken or in error, and failing records in all."""
    tb = TreeBatch(spark, folder)
    rep = tree_rule_report(tb).join(tb.batches(), "upload_id")
    return rep.groupBy("dest_id", "rule_id", "code").agg(
        F.count(F.when(F.col("status") == "broken", 1)).alias("n_broken_uploads"),
        F.count(F.when(F.col("status") == "error", 1)).alias("n_error_uploads"),
        F.coalesce(F.sum(F.when(F.col("status") == "broken", F.col("nb_lines"))), F.lit(0)).cast("long").alias("nb_lines"),
    )


def type_conformance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload and cell column: non-null cells and those not of the column's declared type."""
    n = TreeBatch(spark, folder).normalized
    # SQL functions cannot run inside a generator, so the flags are projected first.
    flags = n.select("upload_id", *[(~conforms(F.col(c), t)).alias(f"bad_{c}") for c, t in DECLARED_TYPES.items()], *DECLARED_TYPES)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("type_name"), F.col(c).isNotNull().alias("present"), F.col(f"bad_{c}").alias("bad"))
                for c, t in DECLARED_TYPES.items()
            ]
        )
    )
    return (
        flags.select("upload_id", stack.alias("c"))
        .groupBy("upload_id", "c.column_name", "c.type_name")
        .agg(F.count(F.when(F.col("c.present"), 1)).alias("n_values"), F.count(F.when(F.col("c.bad"), 1)).alias("n_bad"))
    )


def upload_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload and cell column: records, nulls, distinct values and the longest value in code points."""
    n = TreeBatch(spark, folder).normalized
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in TREE_UPLOAD_CELLS]))
    cells = n.select("upload_id", stack.alias("c")).select("upload_id", "c.column_name", "c.v")
    # Distinct counting is a two-level aggregate, so a hot upload spreads over its distinct values.
    per_value = cells.groupBy("upload_id", "column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("upload_id", "column_name").agg(
        F.sum("n").cast("long").alias("n_records"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("v").alias("n_distinct"),
        F.max(F.char_length("v")).cast("int").alias("max_chars"),
    )


def build_upload_geometry(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged tree record's geometry from its coordinates or WKT; null when unusable."""
    return TreeBatch(spark, folder).geometry().select("upload_id", "row_no", "geom")


def geometry_validity_by_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload with a geometry source: records whose geometry was built, had no input, or unusable input."""
    g = TreeBatch(spark, folder).geometry().filter(F.col("geometry_source").isin("lonlat", "wkt"))
    return g.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("geom").alias("n_built"),
        F.count(F.when(~F.col("has_input"), 1)).alias("n_no_input"),
        F.count(F.when(F.col("has_input") & F.col("geom").isNull(), 1)).alias("n_invalid"),
    )


def cast_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: records, and records with a target-field value that does not cast to the stored column type."""
    from batchgate.operators.casting import cast_failures

    tb = TreeBatch(spark, folder)
    target = tb.src.target("trees")
    flags = cast_failures(tb.staged, tb.tree_destinations, target.schema)
    return flags.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.count(F.when(F.col("cast_failed"), 1)).alias("n_cast_failures")
    )
