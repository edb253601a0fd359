"""Exact deduplication by progressive refinement.

Documents are compared by ever finer keys: length and the hash of a short
prefix first, the hash of the whole content only where the coarse key repeats.
Which coarse keys repeat is remembered in a bitmap of fixed size, so it can be
broadcast at any corpus size; two keys that share a bit only cost one more
content hash.  Texts count as equal when they are identical after all ASCII
white space is deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.llm.tables import read_table, settle

PREFIX = 64
#: Bits of the broadcast bitmap: 8 MB, whatever the corpus.
BITS = 1 << 26


def squeezed(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), " \t\n\v\f\r", F.coalesce(text, F.lit("")))


def _coarse(docs: DataFrame) -> DataFrame:
    """Add ``_squeezed`` and the coarse key ``_bit`` (1 to BITS) made of its length and prefix."""
    docs = docs.withColumn("_squeezed", squeezed(F.col("text")))
    key = F.xxhash64(F.length("_squeezed"), F.substring("_squeezed", 1, PREFIX))
    return docs.withColumn("_bit", F.pmod(key, F.lit(BITS)) + 1)


def repeated_keys(docs: DataFrame) -> DataFrame:
    """Bitmap pieces (``_piece``, ``_bits``) of the coarse keys that more than one document has."""
    keys = _coarse(docs).groupBy("_bit").count().where("count > 1")
    return keys.groupBy(F.bitmap_bucket_number("_bit").alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_bits")
    )


def content_digests(docs: DataFrame, every: bool = False, carried: tuple[Column, ...] = ()) -> DataFrame:
    """Per document: ``doc_id``, ``n_chars`` and ``text_sha256``, null where the coarse key is unique.

    With ``every`` the unique documents get their digest too.  Columns
    ``carried`` along, made of those of ``docs``, come last.
    """
    held = [c.alias(f"_carried{i}") for i, c in enumerate(carried)]
    keyed = _coarse(docs.select("doc_id", "text", *held)).withColumn("_piece", F.bitmap_bucket_number("_bit"))
    place = F.bitmap_bit_position("_bit")
    octet = F.conv(F.hex(F.substring(F.col("_bits"), (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    repeated = F.coalesce(F.getbit(octet, (place % 8).cast("int")) == 1, F.lit(False))
    digest = F.sha2("_squeezed", 256)
    return keyed.join(F.broadcast(repeated_keys(docs)), "_piece", "left").select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        (digest if every else F.when(repeated, digest)).alias("text_sha256"),
        repeated.alias("repeated"),
        *[F.col(f"_carried{i}") for i in range(len(carried))],
    )


def exact_copies(docs: DataFrame, every_digest: bool = False) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``; more columns are ignored) by equal text, one row per row given.

    ``keep_id`` is the document that stays (longest original text, then
    smallest id), ``group_size`` the number of rows with that text, ``kept``
    whether this row stays.  Null and empty texts are equal.  Rows that share
    text and id are one document and stay or go together; a row without an id
    stays only if its whole group has none.
    """
    rows = settle(content_digests(docs, every_digest), "digests")
    best = F.max_by("doc_id", F.when(F.col("doc_id").isNotNull(), F.struct("n_chars", -F.col("doc_id"))))
    groups = rows.where("repeated").groupBy("text_sha256").agg(best.alias("_keep"), F.count("*").alias("_size"))
    #: Unique documents match no group; their own key spreads them over all tasks.
    key = F.when(F.col("repeated"), F.col("text_sha256")).otherwise(F.concat(F.lit("-"), F.hash("doc_id")))
    joined = rows.withColumn("_key", key).join(
        groups.withColumnRenamed("text_sha256", "_key"), "_key", "left"
    )
    keep = F.when(F.col("_size").isNotNull(), F.col("_keep")).otherwise(F.col("doc_id"))
    return joined.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    The longest original text stays, then the smallest id; a row without an id
    stays only if its whole group has none.  Of rows that share text and id,
    one stays.
    """
    digests = content_digests(docs, carried=(F.struct(*docs.columns),)).withColumnRenamed("_carried0", "_doc")
    # Stored once, each row keeps its number.
    rows = settle(digests.withColumn("_row", F.monotonically_increasing_id()), "rows")
    repeated = rows.where("repeated")
    rank = F.struct(F.col("doc_id").isNotNull(), "n_chars", -F.col("doc_id"), -F.col("_row"))
    stay = repeated.groupBy("text_sha256").agg(F.max_by("_row", rank).alias("_row")).select("_row")
    return rows.where("not repeated").select("_doc").union(repeated.join(stay, "_row", "left_semi").select("_doc")).select("_doc.*")


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the digest of its squeezed text."""
    return exact_copies(read_table(spark, folder, "documents"), every_digest=True)
