"""Shuffling a corpus into shards of equal row counts, in two passes.

The first pass scatters the rows by a seeded hash into buckets that fit in a
task's memory; the second shuffles each bucket (Fisher-Yates) and writes it.
The buckets' sizes give every row its place in the whole order, and the order
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from batchgate.llm.tables import read_table, settle
from batchgate.operators.numbering import number_within
from batchgate.session import new_location

SHARDS = 40
BUCKET_BYTES = 24_000_000
SEED = 23
#: Equal rows that stay together.
COPIES = 1000
#: What a row takes besides its text.
ROW_BYTES = 16


def row_bytes() -> Column:
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def _dealt(docs: DataFrame, buckets: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_mark`` and ``_bucket``, and the number of rows in each bucket.

    The bucket comes from a hash of the row.  Rows that are repeated very often
    are numbered, and every COPIES of them go to a bucket of their own choice;
    as they are equal, it does not matter which row gets which number.
    """
    marked = docs.withColumn("_mark", F.xxhash64(F.lit(seed), "doc_id", "text"))
    counts = settle(marked.groupBy("_mark").count().where(F.col("count") > COPIES), "repeated")
    if counts.limit(1).count():
        often = marked.join(counts.select("_mark"), "_mark").withColumn("_row", F.monotonically_increasing_id())
        often = settle(often, "often")  # stored, so that each row keeps its number
        # The upper bits of the row's number tell its input partition, so no group is larger than one.
        numbered = number_within(often, ["_mark"], "_row", "_copy", 1 << 33).withColumn("_copy", F.floor((F.col("_copy") - 1) / COPIES))
        once = marked.join(counts, "_mark", "left_anti").withColumn("_copy", F.lit(0).cast("long"))
        marked = once.unionByName(numbered.drop("_row"))
    else:
        marked = marked.withColumn("_copy", F.lit(0).cast("long"))
    spread = F.when(F.col("_copy") == 0, F.col("_mark")).otherwise(F.xxhash64("_mark", "_copy"))
    dealt = marked.withColumn("_bucket", F.pmod(spread, F.lit(buckets))).drop("_copy")
    return dealt, dealt.groupBy("_bucket").count()


def shuffled(docs: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any more columns) with ``shard`` and ``slot``, its place there from 0.

    The same rows get the same places in every run.  Null ids and texts are
    placed like others; repeated rows are placed one by one.  Columns of
    ``docs`` that are already named ``shard`` or ``slot`` are returned as
    ``given_shard`` and ``given_slot``.
    """
    docs = docs.withColumnsRenamed({c: f"given_{c}" for c in docs.columns if c in ("shard", "slot")})
    total = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(row_bytes()), F.lit(0)).alias("bytes")).first()
    buckets = max(1, -(-total.bytes // bucket_bytes))
    dealt, counts = _dealt(docs, buckets, seed)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One small row for each bucket of rows, so a fixed tiny share of the corpus.
    offsets = settle(counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")), "offsets")
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, _place long"

    def shuffle(rows: pa.Table) -> pa.Table:
        # Rows arrive in any order; sorted first, a repeated task gives the same result.
        rows = rows.take(pc.sort_indices(rows, [("_mark", "ascending"), ("doc_id", "ascending")]))
        order = np.random.default_rng([seed, rows["_bucket"][0].as_py()]).permutation(len(rows))
        place = pa.array(rows["_first"][0].as_py() + np.arange(len(rows)))
        return rows.take(pa.array(order)).drop_columns(["_mark", "_bucket", "_first"]).append_column("_place", place)

    scattered = dealt.join(offsets, "_bucket")
    ordered = scattered.select(*docs.columns, "_mark", "_bucket", "_first").groupBy("_bucket").applyInArrow(shuffle, schema)
    shard = F.floor(F.col("_place") * shards / F.lit(max(1, total.rows))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total.rows) / shards)
    return ordered.withColumn("shard", shard).withColumn("slot", (F.col("_place") - first).cast("long")).drop("_place")


def write_shards(docs: DataFrame, location: str, shards: int = SHARDS) -> None:
    """Write the shuffled ``docs`` to the new folder ``location``, one subfolder for each shard."""
    shuffled(docs, shards).write.partitionBy("shard").parquet(location)


def shard_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shards and list where each one lies."""
    docs = read_table(spark, folder, "documents")
    location = new_location(spark, "shards")
    write_shards(docs, location)
    written = spark.read.schema(StructType([*docs.schema, StructField("slot", LongType()), StructField("shard", IntegerType())])).parquet(location)
    return written.select(
        "doc_id", row_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
