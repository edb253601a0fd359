"""Key checks: id uniqueness, target key uniqueness, repeated batch keys, duplicates and missing ids.

All are exact aggregates or semi/anti joins; nothing is approximated and no
key group is collected whole before it is reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorted_list(c: str) -> Column:
    return F.array_sort(F.collect_list(c))


def repeated_ids(records: DataFrame, id_col: Column, batch: str = "upload_id") -> DataFrame:
    """Per batch: ids held by more than one record (nulls ignored)."""
    ids = records.select(batch, id_col.alias("_id")).filter(F.col("_id").isNotNull())
    reps = ids.groupBy(batch, "_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return reps.groupBy(batch).agg(_sorted_list("_id").alias("offenders"))


def unique_id_check(records: DataFrame, id_col: Column, batches: DataFrame, batch: str = "upload_id") -> DataFrame:
    """Per batch: is_unique, n_offenders and the sorted offending ids (empty when unique)."""
    reps = repeated_ids(records, id_col, batch)
    out = batches.select(batch).distinct().join(reps, batch, "left")
    offenders = F.coalesce(F.col("offenders"), F.array().cast("array<string>"))
    return out.select(
        batch,
        (F.size(offenders) == 0).alias("is_unique"),
        F.size(offenders).cast("long").alias("n_offenders"),
        offenders.alias("offenders"),
    )


def key_array(fields: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("string") for f in fields])


def no_null_part(key: Column) -> Column:
    return F.forall(key, lambda x: x.isNotNull())


def target_key_repeats(target: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Business keys held by more than one target row, ignoring keys with a null part."""
    k = target.select(key_array(fields).alias("key_values")).filter(no_null_part(F.col("key_values")))
    return k.groupBy("key_values").agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows > 1")


def batch_key_repeats(records: DataFrame, key: Column, batch: str = "upload_id", position: str = "row_no") -> DataFrame:
    """Per batch: key values held by more than one record, with the count and first position."""
    k = records.select(batch, position, key.alias("key_values")).filter(no_null_part(F.col("key_values")))
    return (
        k.groupBy(batch, "key_values")
        .agg(F.count(F.lit(1)).alias("n_records"), F.min(position).alias(f"first_{position}"))
        .filter("n_records > 1")
    )


def coalesced_key(fields: Sequence[str], prefix: str = "") -> list[Column]:
    """Key parts as text with null read as the empty string (so null matches null)."""
    return [F.coalesce(F.col(f"{prefix}{f}").cast("string"), F.lit("")).alias(f"_k{i}") for i, f in enumerate(fields)]


def first_ids(rows: DataFrame, group: Sequence[str], id_col: str, max_ids: int) -> DataFrame:
    """The ``max_ids`` rows of each group whose id comes first as text; rows without an id are left out.

    Spark cuts each partition down to its own first rows before it shuffles
    them, so a group of any size sends few rows to one task.  It does so up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    place = F.row_number().over(Window.partitionBy(*group).orderBy(id_col))
    return rows.where(F.col(id_col).isNotNull()).withColumn("_place", place).where(F.col("_place") <= max_ids).drop("_place")


def id_list_summary(
    ids: DataFrame, batches: DataFrame, count_name: str, list_name: str, batch: str = "upload_id", max_ids: int | None = None
) -> DataFrame:
    """Per batch: distinct count of ``_id`` and the ids sorted and joined with ', ' (null when none).

    ``max_ids`` keeps only the first ids of each list; the count stays exact.
    """
    each = ids.select(batch, "_id").distinct()
    listed = F.array_join(_sorted_list("_id"), ", ").alias(list_name)
    if max_ids is None:
        per = each.groupBy(batch).agg(F.count(F.lit(1)).alias(count_name), listed)
    else:
        counts = each.groupBy(batch).agg(F.count(F.lit(1)).alias(count_name))
        per = counts.join(first_ids(each, [batch], "_id", max_ids).groupBy(batch).agg(listed), batch, "left")
    out = batches.select(batch).distinct().join(per, batch, "left")
    return out.select(batch, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), F.col(list_name))


def duplicate_ids(records: DataFrame, target: DataFrame, fields: Sequence[str], id_col: Column, batch: str = "upload_id") -> DataFrame:
    """Ids of records whose business key (null read as '') is already stored: (batch, _id)."""
    stored = target.select(*coalesced_key(fields)).distinct()
    rec = records.select(batch, id_col.alias("_id"), *coalesced_key(fields))
    keys = [f"_k{i}" for i in range(len(fields))]
    return rec.join(stored, keys, "left_semi").filter(F.col("_id").isNotNull()).select(batch, "_id")


def missing_ids(records: DataFrame, target: DataFrame, id_field: str, id_col: Column, batch: str = "upload_id") -> DataFrame:
    """Non-null record ids no target row holds in ``id_field`` (null stored values ignored)."""
    stored = target.select(F.col(id_field).cast("string").alias("_id")).filter(F.col("_id").isNotNull()).distinct()
    rec = records.select(batch, id_col.alias("_id")).filter(F.col("_id").isNotNull())
    return rec.join(stored, "_id", "left_anti").select(batch, "_id")
