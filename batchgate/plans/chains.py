"""Which uploads must wait for which in the ordered replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators.ordering import earliest_rounds
from batchgate.operators.staging import by_destination
from batchgate.plans.loads import LoadRun
from batchgate.plans.replay import replayed
from batchgate.session import materialize


def replay_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Per replayed upload, its earliest possible round, the upload it waits for and the smallest id they share."""
    run = LoadRun(spark, folder)
    table = by_destination(run.dests, lambda d: F.lit(d.table_name))
    judged = replayed(spark, folder).outcomes.where(F.col("status").isin("imported", "duplicates", "missing_ids"))
    uploads = materialize(judged.select("upload_id", "seq", table.alias("table_name"), (F.col("status") == "imported").alias("writes")))
    ids = run.staged.select("upload_id", F.coalesce(run.id_value(), F.lit("")).alias("key")).join(uploads, "upload_id")
    found = earliest_rounds(ids.select("seq", "table_name", "key", "writes"))
    names = uploads.select(F.col("seq").alias("after"), F.col("upload_id").alias("waits_for"))
    out = uploads.join(found, "seq", "left").join(names, "after", "left")
    return out.select("upload_id", "seq", "table_name", F.coalesce("round", F.lit(1)).alias("round"), "waits_for", "cut_key")
