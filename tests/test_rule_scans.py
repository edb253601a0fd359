"""Rules read no more than they need.  All records are made up."""

from pyspark.sql import functions as F

from batchgate.config import Rule
from batchgate.operators.rules import ApplicableRule, failure_rows
from batchgate.session import materialize


def test_each_rule_reads_only_the_columns_it_names(spark):
    records = [("u", 1, 1, "x", None), ("u", 2, 1, None, None), ("u", 3, 2, None, "y")]
    staged = materialize(spark.createDataFrame(records, "upload_id string, row_no long, dest_id int, first string, second string"))

    def rule(number, column, dest):
        return ApplicableRule(dest, Rule(number, "town", "t", None, None, "not_null", f"c{number}", "l", None, f"{column} IS NOT NULL", None), True)

    failures = failure_rows(staged, [rule(1, "first", 1), rule(2, "second", 1), rule(2, "second", 2)], F.col("row_no").cast("string"), {})
    assert sorted((r.row_no, r.rule_id) for r in failures.collect()) == [(1, 2), (2, 1), (2, 2)]
    scans = [line for line in failures._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in line]
    assert scans and not any("first:" in s and "second:" in s for s in scans)
