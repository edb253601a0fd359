"""Records that were delivered more than once.  All records are made up."""

from pyspark.sql import functions as F

from batchgate.operators.staging import distinct_records


def test_only_records_delivered_again_are_moved(spark):
    once = spark.range(0, 400, 1, 4).select(F.lit("u").alias("upload_id"), F.col("id").alias("row_no"), F.spark_partition_id().alias("part"))
    copies = once.where("row_no < 3")
    found = distinct_records(once.unionByName(copies).unionByName(copies)).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.row_no for r in found) == list(range(400))
    assert all(r.now == r.part for r in found if r.row_no >= 3)
