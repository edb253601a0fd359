"""Storing a target's new state, and undoing one load by its provenance stamp.

A new state is always written to a new location, never over the table being
read.  The write goes to a hidden staging folder beside the final location
and is renamed into place only after Spark's job commit, so a reader sees
the whole table or nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.session import new_location
from batchgate.sources.tables import TARGETS, LoadFolder


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _qualified(spark: SparkSession, location: str) -> str:
    path, fs = _hadoop_path(spark, location)
    return str(fs.makeQualified(path)).rstrip("/")


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet at the new ``location``, all or nothing, and return it read back.

    Refused when ``location`` exists, or lies inside or around a folder that ``df`` reads.
    """
    spark = df.sparkSession
    dest = _qualified(spark, location)
    for folder in {file.rpartition("/")[0] for file in df.inputFiles()}:
        s = _qualified(spark, folder)
        if s == dest or s.startswith(dest + "/") or dest.startswith(s + "/"):
            raise ValueError(f"refusing to write {location}: the data being written is read from there")
    path, fs = _hadoop_path(spark, dest)
    if fs.exists(path):
        raise ValueError(f"refusing to write {location}: it already exists")
    parent = path.getParent()
    staging = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, f".{path.getName()}.staging-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(str(staging))
    if not fs.rename(staging, path):
        raise RuntimeError(f"could not move the written table into {location}")
    return spark.read.parquet(dest)


def is_stored(spark: SparkSession, location: str) -> bool:
    """Whether there is a table at ``location``."""
    path, fs = _hadoop_path(spark, location)
    return fs.exists(path)


def stored(spark: SparkSession, location: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``location``, which ``make`` gives if it is not there yet.

    A job that keeps each of its steps this way goes on, after a stop, with the first step it had not finished.
    """
    return spark.read.parquet(location) if is_stored(spark, location) else write_table(make(), location)


def write_tree_stock(spark: SparkSession, folder: str) -> DataFrame:
    """tree_stock stored at a new location of the work folder and read back unchanged."""
    stock = LoadFolder(spark, folder).target("trees")
    return write_table(stock, new_location(spark, TARGETS["trees"].stored_as))


def most_stamped_load(stock: DataFrame) -> DataFrame:
    """One row: the load (import_temp_table) stamped on the most rows; ties go to the smallest name."""
    loads = (
        stock.select(F.col("import_metadata.import_temp_table").alias("load"))
        .filter(F.col("load").isNotNull())
        .groupBy("load")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return loads.orderBy(F.col("n").desc(), F.col("load").asc()).limit(1).select("load")


def without_inserts_of(stock: DataFrame, load: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows kept, rows the load only updated): the rows it inserted go, rows it rewrote stay.

    ``load`` is a one-row frame naming the load, joined as a broadcast.
    """
    stamp = F.col("import_metadata")
    tagged = stock.join(F.broadcast(load), stamp["import_temp_table"] == F.col("load"), "left")
    inserted = F.col("load").isNotNull() & (stamp["action"] == "I")
    kept = tagged.filter(~F.coalesce(inserted, F.lit(False))).select(*stock.columns)
    updated = tagged.filter(F.col("load").isNotNull() & (stamp["action"] == "U")).select(*stock.columns)
    return kept, updated


def rollback_upload(spark: SparkSession, folder: str) -> DataFrame:
    """tree_stock without the rows the most stamped load inserted, written to a new location.

    The rows that load only updated are kept, and reported in a side table
    beside the new state.
    """
    stock = LoadFolder(spark, folder).target("trees")
    kept, updated = without_inserts_of(stock, most_stamped_load(stock))
    location = new_location(spark, "tree_stock-rollback")
    write_table(updated, location + "-kept-updates")
    return write_table(kept, location)


# Reference SQL (DuckDB) for the rows kept by the rollback of the most stamped load.
ROLLBACK_UPLOAD_SQL = """
WITH b AS (
  SELECT import_metadata.import_temp_table AS load, count(*) AS n FROM tree_stock
  WHERE import_metadata.import_temp_table IS NOT NULL GROUP BY 1 ORDER BY n DESC, load LIMIT 1
)
SELECT s.* FROM tree_stock s
WHERE NOT coalesce(s.import_metadata.import_temp_table = (SELECT load FROM b) AND s.import_metadata.action = 'I', false)
"""

# Reference SQL (DuckDB): the stored trees read back unchanged.
WRITE_TREE_STOCK_SQL = "SELECT * FROM tree_stock"
