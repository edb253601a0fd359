"""The order of dependent work: which uploads must wait for which, and how long the chains are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchgate.session import materialize


def earliest_rounds(ids: DataFrame) -> DataFrame:
    """``seq``, ``round``, ``after`` and ``cut_key`` of each upload.

    ``ids`` holds ``seq``, ``table_name``, ``key`` and whether the upload
    ``writes``.  An upload waits for every earlier writer of a key it has.  The
    writers of one key wait for each other, so the last one before the upload
    has the highest round of them, and one link per upload and key is enough.
    """
    before = Window.partitionBy("table_name", "key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("writes"), F.col("seq"))).over(before)
    linked = ids.distinct().withColumn("after", last).where("after is not null")
    links = materialize(linked.groupBy("seq", "after").agg(F.min("key").alias("cut_key")))
    # An upload is in round k + 1 or later if it waits for one in round k or later.
    later = [links.select("seq").distinct()]
    while later[-1].limit(1).count():
        later.append(materialize(links.join(later[-1].withColumnRenamed("seq", "after"), "after", "left_semi").select("seq").distinct()))
    waiting = reduce(DataFrame.unionAll, later).groupBy("seq").agg(F.count("*").alias("_n"))
    rounds = ids.select("seq").distinct().join(waiting, "seq", "left").select("seq", (F.coalesce("_n", F.lit(0)) + 1).cast("int").alias("round"))
    rounds = materialize(rounds)
    cause = links.join(rounds.toDF("after", "_round"), "after").groupBy("seq").agg(F.max_by(F.struct("after", "cut_key"), F.struct("_round", "after")).alias("c"))
    return rounds.join(cause, "seq", "left").select("seq", "round", "c.after", "c.cut_key")
