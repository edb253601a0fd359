"""The lines of large text files, numbered while many tasks read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.session import materialize
from batchgate.sources.delimited import with_quotes


def numbered_lines(spark: SparkSession, folder: str, name: Column, separator: Column) -> DataFrame:
    """Every line of the files in ``folder``: ``upload_id``, ``line_no`` from 1, ``line``, ``separator`` and its quote transitions.

    ``name`` and ``separator`` are made of the file's path (``_metadata.file_path``)
    or the folder's partition columns; each file has a name of its own.  Only line feeds end lines.
    A file may be stored in pieces, which share its name and follow each other in order of their paths.

    Spark reads a large file in ranges.  A line's number is the count of lines in
    earlier ranges and its place in its own.  Lines are stored as they are read,
    since another reading may cut the ranges elsewhere.
    """
    text = spark.read.option("lineSep", "\n").text(folder)
    read = text.select(
        name.cast("string").alias("upload_id"), separator.alias("separator"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_range"),
        F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line"),
    )
    rows = materialize(with_quotes(read))
    ranges = rows.groupBy("upload_id", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("upload_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    place = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return rows.join(ranges, ["upload_id", "_range"]).select("upload_id", place.alias("line_no"), "line", "separator", "_out0", "_out1", "_blank")
