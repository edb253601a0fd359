"""Quick estimates over tree uploads, for dashboards that need no exact count.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  The
estimates run as single aggregations with small, fixed-size buffers per group,
so a very large upload costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.grammar import conforms
from batchgate.operators.keys import no_null_part
from batchgate.plans.tree_uploads import TreeBatch

# The distinct-count sketch has 2^14 registers, a relative standard deviation
# of 0.8%; 5% stays six away.  It holds a small upload's few values as they
# are, so many uploads in one task need little memory.
DISTINCT_LOG_REGISTERS = 14
# Rank accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 1000


def distinct_sketch(column: str) -> Column:
    """A group's distinct values of ``column`` as a sketch that grows with their number, up to its registers."""
    return F.hll_sketch_agg(column, DISTINCT_LOG_REGISTERS)


def approx_distinct_codes_per_upload(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload: exact record count and an estimate of its distinct non-null tree codes."""
    n = TreeBatch(spark, folder).normalized
    return n.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.hll_sketch_estimate(distinct_sketch("tree_code")).cast("double").alias("est_codes"),
    )


def approx_height_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per genus: count of integer heights and estimated median and 90th percentile."""
    n = TreeBatch(spark, folder).normalized
    h = n.filter(F.col("genus").isNotNull() & F.col("height").isNotNull() & conforms(F.col("height"), "integer"))
    q = F.percentile_approx(F.col("height").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        h.groupBy("genus")
        .agg(F.count(F.lit(1)).alias("n_heights"), q.alias("q"))
        .select("genus", F.col("n_heights").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def approx_existing_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload: estimated share of records whose business key is already stored.

    Keys are compared by a 64-bit hash of their parts, so the join shuffles
    eight bytes per key instead of the texts.  A hash collision can only make
    a new key look stored, never the reverse, so the estimate never
    undercounts and overcounts with negligible probability.
    """
    tb = TreeBatch(spark, folder)
    staged = tb.staged
    parts = []
    for d in tb.tree_destinations:
        fields = list(d.duplicate_check_fields)
        rec = staged.filter(F.col("dest_id") == d.dest_id)
        key = F.array(*[F.col(f).cast("string") for f in fields])
        rec = rec.select("upload_id", "row_no", F.when(no_null_part(key), F.xxhash64(key)).alias("_h"))
        stored = (
            tb.src.target("trees")
            .select(F.array(*[F.col(f).cast("string") for f in fields]).alias("_k"))
            .filter(no_null_part(F.col("_k")))
            .select(F.xxhash64("_k").alias("_h"))
            .distinct()
            .withColumn("_stored", F.lit(True))
        )
        parts.append(rec.join(stored, "_h", "left"))
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.unionByName(p)
    return joined.groupBy("upload_id").agg(
        (F.count(F.when(F.col("_stored"), 1)) / F.count(F.lit(1))).cast("double").alias("est_share")
    )
