"""All writes of an ordered log of accepted uploads, in one pass over its records.

Every stored or inserted row has a history: its state at the start, then one
event for each record that reaches it.  Sorted by upload, the state before an
event is, column by column, the last value that an earlier event wrote.  So
window functions fold all histories at once, however many uploads follow each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.config import Destination
from batchgate.operators import merge as M
from batchgate.operators.keys import key_array, no_null_part
from batchgate.operators.numbering import number_within, offsets_by_order
from batchgate.operators.staging import by_destination


def _row_name(key: Sequence[str], *otherwise: Column) -> Column:
    """What identifies a row: its business key, or itself if a part of the key is null."""
    whole = key_array(key)
    return F.when(no_null_part(whole), F.concat(F.array(F.lit("key")), whole)).otherwise(F.array(*[c.cast("string") for c in otherwise]))


def _new_rows(adding: DataFrame, stored: DataFrame, layout: M.Layout, base_key: int) -> DataFrame:
    """The rows that ``adding`` records bring: name, first record, id text and primary key, numbered by upload and record."""
    born = adding.join(stored.select("_name"), "_name", "left_anti").groupBy("_name").agg(F.min(F.struct("seq", "row_no", "_id")).alias("b"))
    ranked = number_within(born.select("_name", "b.*"), ["seq"], "row_no", "_rank")
    offsets = offsets_by_order(born.groupBy("b.seq").agg(F.count("*").alias("_n")), "seq", "_n", "_offset").drop("_n")
    key = (F.lit(base_key) + F.col("_offset") + F.col("_rank")).cast("long")
    return ranked.join(offsets, "seq").select("_name", "_id", F.col("seq").alias("_born"), F.col("row_no").alias("_born_row"), key.alias(layout.primary_key))


def ordered_writes(records: DataFrame, start: DataFrame, dests: Sequence[Destination], layout: M.Layout, id_field: str, base_key: int) -> DataFrame:
    """Rows that each upload writes: ``upload_id``, ``seq`` and the table's columns as they are after it.

    ``records`` are those of accepted uploads with typed values, ``seq`` and
    stamps; ``start`` are the stored rows they can reach.  All ``dests`` share
    one business key, which no update changes and which holds ``id_field``.
    New rows are numbered from ``base_key`` on.
    """
    key, fields = dests[0].duplicate_check_fields, [layout.geometry_column, *layout.attributes]
    primary, id_text = F.col(layout.primary_key), F.col(id_field).cast("string").alias("_id")
    updating = F.col("dest_id").isin([d.dest_id for d in dests if d.import_type == "update"])
    stored = start.withColumn("_name", _row_name(key, F.lit("stored"), primary)).withColumn("_id", id_text)
    adding = records.where(~updating).withColumn("_name", _row_name(key, F.lit("new"), F.col("seq"), F.col("row_no"))).withColumn("_id", id_text)
    new = _new_rows(adding, stored, layout, base_key)
    rows = stored.select("_name", "_id", F.lit(0).cast("long").alias("_born"), F.lit(0).cast("long").alias("_born_row"), layout.primary_key).unionByName(new)
    # An update reaches every row that has its id by then; other records reach the row of their key.
    matches = records.where(updating).withColumn("_id", id_text).join(rows, "_id").where("_born < seq").unionByName(adding.drop("_id").join(rows, "_name"))
    inserting = by_destination(dests, lambda d: F.lit(d.import_type == "insert"))
    first = (F.col("_born") == F.col("seq")) & (F.col("_born_row") == F.col("row_no"))
    events = matches.withColumn("_first", first).where(first | ~inserting)
    geometry = F.col("geom")

    def written(c: str) -> Column:
        """The value of ``c`` after an event in a struct; null if the event leaves it alone."""
        value = geometry if c == layout.geometry_column else F.col(c)

        def own(d: Destination) -> Column:
            if c == layout.geometry_column:
                return F.when(F.lit(d.geometry_source != "none") | F.col("_first"), F.struct(value.alias("v")))
            if c in d.target_fields:
                return F.struct(value.alias("v"))
            return F.when(F.col("_first"), F.struct(F.lit(None).cast(layout.type_of(c)).alias("v")))

        return by_destination(dests, own).alias(f"_to_{c}")

    given = ["upload_id", "seq", "dest_id", "_first", "_login", "_time", "_name", layout.primary_key]
    values = [geometry if c == layout.geometry_column else F.col(c) for c in fields]
    changes = events.select(*given, *[v.alias(f"_new_{c}") for c, v in zip(fields, values)], *map(written, fields))
    before = stored.select("_name", layout.primary_key, F.lit(0).cast("long").alias("seq"), *[F.struct(F.col(c).alias("v")).alias(f"_to_{c}") for c in fields])
    history = changes.unionByName(before, allowMissingColumns=True)
    earlier = Window.partitionBy("_name").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    folded = history.select(
        *given, *[F.col(f"_new_{c}").alias("geom" if c == layout.geometry_column else c) for c in fields],
        *[F.last(f"_to_{c}", ignorenulls=True).over(earlier)["v"].alias(f"s_{c}") for c in fields],
    ).where("seq > 0").withColumn(f"s_{layout.primary_key}", primary)
    changed = folded.where(F.col("_first") | (F.size(M.changed_columns(dests, layout)) > 0))
    action = F.when(F.col("_first"), "I").otherwise("U")
    meta = M.stamp(F.col("_login"), F.col("upload_id"), F.col("_time"), action)
    both = zip(layout.columns, M.inserted_row(dests, layout, primary, meta), M.rewritten_row(dests, layout, meta))
    return changed.select("upload_id", "seq", *[F.when(F.col("_first"), a).otherwise(b).alias(c) for c, a, b in both])
