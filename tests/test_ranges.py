"""Joins of values with ranges, against a comparison of all pairs over made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from batchgate.config import Destination, Rule
from batchgate.operators.ranges import RangeLookup, join_ranges
from batchgate.operators.rules import applicable_rules, failure_rows

INF, NAN = float("inf"), float("nan")


def made_up_rows():
    rng = random.Random(5)
    scales = [1e-300, 1e-9, 1.0, 1e6, 1e15, 1e300]
    values = [rng.uniform(-1, 1) * s for s in scales for _ in range(20)] + [0.0, -0.0, 8.0, 8.0, None, NAN, INF]
    ranges = []
    for s in scales:
        for _ in range(15):
            low = rng.uniform(-1, 1) * s
            ranges.append((low, low + rng.choice([0, 1e-6, 1, 3]) * s))
    ranges += [(v, v) for v in values[:40]] + [(8.0, 8.0), (0.0, 8.0), (-INF, 1.0), (2.0, INF), (5.0, 1.0), (None, 3.0), (1.0, None), (NAN, 2.0), (1.0, NAN)]
    return list(enumerate(values)), [(i, *r) for i, r in enumerate(ranges)]


def test_ranges_hold_the_values_that_a_comparison_finds(spark):
    values, ranges = made_up_rows()
    lookup = RangeLookup(spark.createDataFrame(ranges, "r long, low double, high double"), "o.x", "t.low", "t.high")
    got = [tuple(r) for r in join_ranges(spark.createDataFrame(values, "i long, x double"), lookup).select("i", "r").collect()]
    finite = [(i, x) for i, x in values if x is not None and abs(x) < INF]
    want = {(i, r) for i, x in finite for r, low, high in ranges if None not in (low, high) and low <= x <= high}
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


@pytest.mark.parametrize("values, ranges", [([], [(1.0, 2.0)]), ([1.0], []), ([None], [(1.0, 2.0)])])
def test_nothing_to_join(spark, values, ranges):
    table = spark.createDataFrame(ranges, "low double, high double")
    assert join_ranges(spark.createDataFrame([(v,) for v in values], "x double"), RangeLookup(table, "o.x", "t.low", "t.high")).count() == 0


def test_rule_against_a_large_range_table_needs_no_nested_loop(spark):
    """A house number must not lie in a range reserved for another street."""
    dest = Destination(1, "town", "houses", "r", "p", "insert", ("street", "number"), "none", "number", ("number",))
    rule = Rule(7, "town", "houses", None, None, "valid", "reserved", "Reserved", None,
                "NOT (try_cast(o.number AS double) BETWEEN t.first AND t.last AND o.street <> t.street)", "reserved")
    reserved = spark.createDataFrame([("Mill", 10 * i, 10 * i + 4) for i in range(500)] + [("Oak", 3, 3)], "street string, first int, last int")
    rows = [("u", 1, 1, "Mill", "12"), ("u", 2, 1, "Oak", "12"), ("u", 3, 1, "Oak", "19"), ("u", 4, 1, "Elm", "3"), ("u", 5, 1, "Elm", "x"), ("u", 6, 1, "Elm", None)]
    staged = spark.createDataFrame(rows, "upload_id string, row_no long, dest_id int, street string, number string")
    found = []
    for lookup in (RangeLookup(reserved, "as_real(o.number)", "t.first", "t.last"), reserved):
        lookups = {"reserved": lookup}
        applicable = applicable_rules(spark, [dest], [rule], lookups)
        failures = failure_rows(staged, applicable, F.col("number"), lookups)
        found.append(sorted((r.row_no, r.n_pairs) for r in failures.collect()))
        plan = failures._jdf.queryExecution().executedPlan().toString()
        assert ("NestedLoop" in plan or "Cartesian" in plan) == (lookup is reserved)
    assert found == [[(2, 1), (4, 2)]] * 2
