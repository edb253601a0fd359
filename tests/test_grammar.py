"""The type grammar against hand-picked values, including edge cases."""

import pytest
from pyspark.sql import functions as F

from batchgate.functions.grammar import conforms
from batchgate.operators.rules import dialect

CASES = [
    ("integer", "12", True), ("integer", "-3", True), ("integer", "12m", False), ("integer", "1.5", False),
    ("integer", " 12", False), ("integer", None, True), ("integer", "", True), ("integer", "١٢", False),
    ("real", "1.5", True), ("real", "1e3", True), ("real", ".5", True), ("real", "5.", True), ("real", "1,5", False),
    ("real", "NaN", True), ("real", "-Infinity", True), ("real", "abc", False),
    ("boolean", "yes", True), ("boolean", "TRUE", True), ("boolean", "o", False), ("boolean", "of", True), ("boolean", "2", False),
    ("date", "2024-02-29", True), ("date", "2023-02-29", False), ("date", "20240131", True), ("date", "13/01/2024", False),
    ("time", "23:59", True), ("time", "24:00", True), ("time", "25:00", False),
    ("timestamp", "2024-05-01 10:00:00", True), ("timestamp", "2024-05-01T10:00Z", True), ("timestamp", "2024-05-01 x", False),
    ("uuid", "a0eebc99-9c0b-4ef8-bb6d-6bb9bd380a11", True), ("uuid", "{a0eebc999c0b4ef8bb6d6bb9bd380a11}", True), ("uuid", "a0eebc99", False),
    ("wkt", "POINT(4.8 45.7)", True), ("wkt", "POINT (4.8 45.7)", True), ("wkt", "POINT(4.8)", False),
    ("wkt", "LINESTRING(4.8 45.7, 4.81 45.71)", True), ("wkt", "LINESTRING(4.8 45.7)", False), ("wkt", "POINT EMPTY", True),
    ("text", "anything at all", True),
]


@pytest.mark.parametrize("type_name", sorted({c[0] for c in CASES}))
def test_conforms(spark, type_name):
    rows = [(v, e) for t, v, e in CASES if t == type_name]
    df = spark.createDataFrame(rows, "value string, expected boolean")
    got = df.select("value", "expected", conforms(F.col("value"), type_name).alias("got")).collect()
    wrong = [(r.value, r.expected, r.got) for r in got if r.got != r.expected]
    assert not wrong


def test_sql_function_matches_column_function(spark):
    rows = [(t, v) for t, v, _ in CASES]
    df = spark.createDataFrame(rows, "type_name string, value string")
    df.createOrReplaceTempView("grammar_cases")
    got = spark.sql("SELECT type_name, value, is_given_type(value, type_name) AS ok FROM grammar_cases").collect()
    expected = {(t, v): e for t, v, e in CASES}
    assert all(r.ok == expected[(r.type_name, r.value)] for r in got)


def test_rule_conditions_read_reals_by_the_grammar_whatever_the_value():
    assert dialect("try_cast(trim(lower(o.height)) AS double) > 3") == "as_real(trim(lower(o.height))) > 3"
    assert dialect("try_cast(a AS double) < try_cast(b as REAL)") == "as_real(a) < as_real(b)"
    assert dialect("try_cast(a AS int) = 1") == "try_cast(a AS int) = 1"
