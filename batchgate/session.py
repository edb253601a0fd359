"""Session helpers: a local session for tests and scripts, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from batchgate.functions.grammar import register_sql_functions


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("batchgate")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Register the loader's SQL functions on a session (idempotent)."""
    register_sql_functions(spark)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local-mode session without that setting gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="batchgate-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing location under the work folder."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared work folder and read it back.

    Used for intermediates that several later steps read: the plan of each
    reader starts from the written files and reads only the columns it needs,
    and a lost executor costs a re-read, not a recompute.
    """
    location = new_location(df.sparkSession, "step")
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
