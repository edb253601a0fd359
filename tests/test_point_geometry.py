"""Points built from the texts of a longitude and a latitude, or from WKT.  All texts are made up."""

from pyspark.sql import functions as F

from batchgate.functions.geometry import lonlat_geometry, wkt_geometry


def test_a_point_needs_two_finite_numbers_and_reads_each_at_most_twice(spark):
    texts = spark.createDataFrame([("4.8", "45.5"), ("nan", "45.5"), ("4.8", "-inf"), (None, "45.5"), ("4.8", "north")], "x string, y string")
    points = texts.select(lonlat_geometry(F.col("x"), F.col("y"), 4326).alias("g"))
    found = [r.g for r in points.collect()]
    assert found[0].coords == [[[[4.8, 45.5]]]] and found[1:] == [None] * 4
    # Each reading of a text matches it once with the pattern of special values.
    assert points._jdf.queryExecution().optimizedPlan().toString().count("nan|infinity|inf") <= 4


def test_plain_points_read_like_all_other_texts(spark):
    texts = ["POINT(4.8 45.5)", "point ( +48e-1  45.50 )", "POINT Z(4.8 45.5 1)", "POINT EMPTY", "POINT(4.8)", "POINT(4.8 45.5) ", None]
    found = [r.g for r in spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1).select(wkt_geometry(F.col("t"), 4326).alias("g")).collect()]
    assert [g and (g.kind, g.srid, g.coords) for g in found] == [
        ("POINT", 4326, [[[[4.8, 45.5]]]]), ("POINT", 4326, [[[[4.8, 45.5]]]]), ("POINT", 4326, [[[[4.8, 45.5, 1.0]]]]), ("POINT", 4326, []), None, None, None,
    ]
    # The general way through JSON is left to the texts that are no plain point.
    plan = spark.createDataFrame([("",)], "t string").select(wkt_geometry(F.col("t"), 4326))._jdf.queryExecution().analyzed().toString()
    assert "CASE WHEN RLIKE(t" in plan
