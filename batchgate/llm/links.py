"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.tables import settle


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones, or the smaller ones and the node) at its smallest neighbour."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if large else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = both.join(least, "a")
    if large:
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each linked ``node`` reaches over ``edges`` (integers ``a``, ``b``).

    Rows with a null end and loops link nothing; nodes without links, and the
    roots themselves, have no row.  Each round shortens paths by about half;
    the rounds end when the links are stars.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = settle(ordered.where("a > b").distinct(), "links")
    # The rounds are done when no node has two links and no root has a link of its own.
    while now.groupBy("a").count().where("count > 1").union(
        now.select("a").join(now.select(F.col("b").alias("a")), "a", "left_semi").select("a", F.lit(0).alias("count"))
    ).limit(1).count():
        now = settle(_star(_star(now, large=True), large=False), "links")
    return now.toDF("node", "root")
