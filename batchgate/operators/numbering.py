"""Dense numbering inside groups without a single-task window.

Ranks are built from two small aggregates: records are cut into blocks of at
most ``block`` consecutive positions, each block is numbered by a window over
that block alone, and block offsets come from a prefix sum over the per-block
counts.  A group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def number_within(df: DataFrame, group: Sequence[str], position: str, name: str = "rank", block: int = DEFAULT_BLOCK, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 1-based rank of the integer ``position`` within ``group``; ``ties`` order equal positions."""
    group = list(group)
    with_block = df.withColumn("_block", F.floor(F.col(position) / F.lit(block)).cast("long"))
    local = with_block.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_block").orderBy(position, *ties))
    )
    sizes = with_block.groupBy(*group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return local.join(offsets, [*group, "_block"]).withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_block", "_local", "_offset"
    )


def offsets_by_order(counts: DataFrame, order: str, count: str, name: str = "offset", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``name`` = the sum of ``count`` over all rows with a smaller ``order`` (a distinct integer)."""

    def before(by: str, value: str, *within: str):
        rows = Window.partitionBy(*within).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(rows), F.lit(0))

    blocked = counts.withColumn("_block", F.floor(F.col(order) / block).cast("long"))
    blocks = blocked.groupBy("_block").agg(F.sum(count).alias("_sum")).select("_block", before("_block", "_sum").alias("_before"))
    inside = blocked.withColumn("_inside", before(order, count, "_block"))
    return inside.join(blocks, "_block").withColumn(name, (F.col("_before") + F.col("_inside")).cast("long")).drop("_block", "_before", "_inside")
