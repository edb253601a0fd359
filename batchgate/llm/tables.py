"""Reading a corpus folder, and tables that are computed once and then read many times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.session import new_location

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read: a lost
    executor costs a re-read, and an expensive column is computed only once.
    """
    spark = df.sparkSession
    location = new_location(spark, name)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def ranked(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place in the whole ``order``, from 1; equal rows get places of their own.

    Spark sorts the rows over all tasks.  A row's place is the number of rows in
    earlier parts of the order and its place in its own part.
    """
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    placed = settle(numbered.orderBy(*order, "_row").drop("_row").withColumn("_place", F.monotonically_increasing_id()), "order")
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part of the order.
    starts = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(name, place).drop("_part", "_place", "_before")
