"""Checks of the upload log and of the load configuration, run before any load.

Each public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.config import CRITERIA_TYPES, GEOMETRY_SOURCES, IMPORT_TYPES, SEPARATORS
from batchgate.functions.times import micros
from batchgate.operators import rules as R
from batchgate.sources.tables import TARGETS, LoadFolder

def _problems(*flags) -> F.Column:
    """Sorted names of the problems whose condition holds."""
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags])))


def late_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads received after uploads that were submitted later, with how many overtook each.

    Upload v overtakes u when it was submitted later but received earlier.
    Pairs are counted without being built: of two different numbers, the
    smaller has a 0 at the highest bit where they differ, and both agree above
    it.  So every pair with v received earlier meets in exactly one group of
    (bit, digits above it), v with a 0 and u with a 1 there, and a running
    count by submission time within the group gives u's share.
    """
    log = LoadFolder(spark, folder).uploads().select("upload_id", "submitted_at", "received_at")
    timed = log.select("*", micros(F.col("submitted_at")).alias("sent"), micros(F.col("received_at")).alias("got"))
    span = timed.agg(F.min("got").alias("low"), F.max("got").alias("high")).first()
    bits = ((span.high or 0) - (span.low or 0)).bit_length()
    after = F.col("got") - F.lit(span.low or 0)
    spread = timed.withColumn("after", after).join(spark.range(bits).select(F.col("id").cast("int").alias("bit")))
    digit = F.expr("shiftright(after, bit) & 1")
    later = Window.partitionBy("bit", F.expr("shiftright(after, bit + 1)")).orderBy(-F.col("sent")).rangeBetween(Window.unboundedPreceding, -1)
    overtaken = (
        spread.withColumn("one", digit)
        .withColumn("n", F.count(F.when(F.col("one") == 0, 1)).over(later))
        .filter("one = 1")
        .groupBy("upload_id", "submitted_at", "received_at", "sent", "got")
        .agg(F.sum("n").alias("n_overtaken"))
        .filter("n_overtaken > 0")
    )
    delay = F.floor((F.col("got") - F.col("sent")) / 1_000_000).cast("long")
    return overtaken.select("upload_id", "submitted_at", "received_at", delay.alias("delay_seconds"), "n_overtaken")


def repeated_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tree upload records delivered more than once, with their number of copies."""
    rows = LoadFolder(spark, folder).table("tree_upload_rows")
    return (
        rows.groupBy("upload_id", "row_no")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def upload_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged upload: its number of log rows and the problems of its metadata.

    Log rows of one upload are identical copies, so any row's values stand
    for all of them.
    """
    src = LoadFolder(spark, folder)
    known = [d.dest_id for d in src.destinations]
    log = src.table("upload_log").groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_log_rows"),
        F.first("dest_id").alias("dest_id"),
        F.first("separator").alias("separator"),
        F.first("login", ignorenulls=True).alias("login"),
        F.first("action", ignorenulls=True).alias("action"),
    )
    problems = _problems(
        ("no_destination", ~F.coalesce(F.col("dest_id").isin(known), F.lit(False))),
        ("bad_separator", ~F.coalesce(F.col("separator").isin(list(SEPARATORS)), F.lit(False))),
        ("no_login", F.col("login").isNull()),
        ("unknown_action", ~F.coalesce(F.col("action").isin("import", "check"), F.lit(False))),
        ("retried", F.col("n_log_rows") > 1),
    )
    return log.select("upload_id", F.col("n_log_rows").cast("long"), problems.alias("problems"))


def validate_load_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Per destination: whether its configuration can drive a load, and the problems if not."""
    src = LoadFolder(spark, folder)
    columns = {name: src.target(name).columns for name in TARGETS}
    cfg = src.table("load_targets")
    table = F.col("table_name")
    target_cols = F.when(table == "trees", F.array(*map(F.lit, columns["trees"]))).when(
        table == "footways", F.array(*map(F.lit, columns["footways"]))
    )
    known_table = table.isin(list(TARGETS))
    key_outside = F.exists(F.col("duplicate_check_fields"), lambda k: ~F.array_contains(F.col("target_fields"), k))
    unknown_field = F.exists(F.col("target_fields"), lambda f: ~F.array_contains(target_cols, f))
    problems = _problems(
        ("bad_import_type", ~F.col("import_type").isin(list(IMPORT_TYPES))),
        ("bad_geometry_source", ~F.col("geometry_source").isin(list(GEOMETRY_SOURCES))),
        ("unknown_table", ~known_table),
        ("key_outside_target_fields", F.col("import_type").isin("insert", "upsert") & key_outside),
        ("unknown_target_field", known_table & unknown_field),
        ("id_not_in_target", known_table & (F.col("import_type") == "update") & ~F.array_contains(target_cols, F.col("unique_id_field"))),
    )
    return cfg.select("dest_id", problems.alias("problems")).select(
        F.col("dest_id").cast("int"), (F.size("problems") == 0).alias("ok"), "problems"
    )


def validate_load_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: whether its configuration is usable, and the problems if not.

    Reach and evaluability come from matching each rule with the destinations
    (both fixed-size configuration) and analysing its condition once.
    """
    src = LoadFolder(spark, folder)
    lookups = src.lookups()
    applicable = R.applicable_rules(spark, src.destinations, src.rules, lookups)
    reach = R.applicable_rules_frame(spark, applicable).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_dests"), F.count(F.when(~F.col("evaluable"), 1)).alias("n_not_evaluable")
    )
    rules = src.table("load_rules")
    per_code = rules.groupBy("target_table_schema", "target_table_name", "code").agg(F.count(F.lit(1)).alias("n_code"))
    j = rules.join(per_code, ["target_table_schema", "target_table_name", "code"]).join(reach, "rule_id", "left")
    problems = _problems(
        ("bad_criteria_type", ~F.col("criteria_type").isin(list(CRITERIA_TYPES))),
        ("repeated_code", F.col("n_code") > 1),
        ("unknown_join_table", F.col("join_table").isNotNull() & ~F.col("join_table").isin(list(lookups))),
        ("no_destination", F.coalesce(F.col("n_dests"), F.lit(0)) == 0),
        ("not_evaluable", F.coalesce(F.col("n_not_evaluable"), F.lit(0)) > 0),
    )
    return j.select(F.col("rule_id").cast("int"), problems.alias("problems")).select(
        "rule_id", (F.size("problems") == 0).alias("ok"), "problems"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the log checks return.
LATE_UPLOADS_SQL = """
WITH log AS (SELECT DISTINCT upload_id, submitted_at, received_at FROM upload_log)
SELECT u.upload_id, u.submitted_at, u.received_at,
       CAST(floor((epoch_us(u.received_at) - epoch_us(u.submitted_at)) / 1000000) AS BIGINT) AS delay_seconds,
       count(*) AS n_overtaken
FROM log u JOIN log v ON v.submitted_at > u.submitted_at AND v.received_at < u.received_at
GROUP BY ALL
"""

REPEATED_UPLOAD_ROWS_SQL = """
SELECT upload_id, row_no, count(*) AS n_copies
FROM tree_upload_rows GROUP BY upload_id, row_no HAVING count(*) > 1
"""

UPLOAD_LOG_VALIDATION_SQL = """
WITH g AS (
  SELECT upload_id, count(*) AS n_log_rows, any_value(dest_id) AS dest_id, any_value(separator) AS separator,
         any_value(login) AS login, any_value(action) AS action
  FROM upload_log GROUP BY upload_id
)
SELECT upload_id, n_log_rows,
       list_sort(list_filter([
         CASE WHEN dest_id IS NULL OR dest_id NOT IN (SELECT dest_id FROM load_targets) THEN 'no_destination' END,
         CASE WHEN separator IS NULL OR separator NOT IN (',', ';', chr(9), '|') THEN 'bad_separator' END,
         CASE WHEN login IS NULL THEN 'no_login' END,
         CASE WHEN action IS NULL OR action NOT IN ('import', 'check') THEN 'unknown_action' END,
         CASE WHEN n_log_rows > 1 THEN 'retried' END
       ], lambda x: x IS NOT NULL)) AS problems
FROM g
"""
