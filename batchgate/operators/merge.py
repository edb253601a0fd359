"""Insert, update and upsert as joins that compute a target's new rows.

A merge never mutates storage: it returns the rows a batch writes (inserted
with action ``I``, rewritten with ``U``), and :func:`apply_written` folds them
into the target's new state.  Matched rows are rewritten only when some
written field differs null-safe, so repeating a merge writes nothing.
New surrogate keys are the target's largest key plus the record's rank
among the batch's inserted records, numbered without a single-task window.

Records carry ``upload_id``, ``row_no``, ``dest_id``, the target's cell
columns (text) and ``geom``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.config import Destination
from batchgate.functions.times import to_second
from batchgate.operators.keys import no_null_part
from batchgate.operators.numbering import number_within
from batchgate.operators.staging import by_destination

META = "import_metadata"
META_DDL = "struct<import_login:string,import_temp_table:string,import_time:timestamp_ntz,action:string>"


@dataclass(frozen=True)
class Layout:
    """Column layout of a target table."""

    primary_key: str
    geometry_column: str
    attributes: tuple[str, ...]
    #: Type of each attribute; text if none is given.
    types: tuple[str, ...] = ()

    def type_of(self, attribute: str) -> str:
        return self.types[self.attributes.index(attribute)] if self.types else "string"

    @property
    def columns(self) -> list[str]:
        return [self.primary_key, self.geometry_column, *self.attributes, META]


def stamp(login: Column, batch_id: Column, time: Column, action: str | Column) -> Column:
    """The provenance stamp: login, batch id, time to the second, and action."""
    act = F.lit(action) if isinstance(action, str) else action
    return F.struct(
        login.cast("string").alias("import_login"),
        batch_id.cast("string").alias("import_temp_table"),
        to_second(time).alias("import_time"),
        act.alias("action"),
    )


def stamps_of(uploads: DataFrame) -> DataFrame:
    """Per upload: login, upload id and received time to the second (action filled in by the merge)."""
    return uploads.select(
        "upload_id",
        F.col("login").cast("string").alias("_login"),
        to_second(F.col("received_at")).alias("_time"),
    )


def _key_groups(dests: Sequence[Destination], by_id: bool) -> dict[tuple[str, ...], list[int]]:
    out: dict[tuple[str, ...], list[int]] = {}
    for d in dests:
        k = (d.unique_id_field,) if by_id else tuple(d.duplicate_check_fields)
        out.setdefault(k, []).append(d.dest_id)
    return out


def match_stored(records: DataFrame, target: DataFrame, dests: Sequence[Destination], layout: Layout, by_id: bool) -> DataFrame:
    """Pairs of record and stored row: on the id field (``by_id``) or on the business key with no null part.

    Stored columns are prefixed ``s_``; record columns keep their names.
    Every stored row sharing the id or key matches.
    """
    stored = target.select(*[F.col(c).alias(f"s_{c}") for c in layout.columns])
    parts = []
    for fields, dest_ids in _key_groups(dests, by_id).items():
        rec = records.filter(F.col("dest_id").isin(dest_ids))
        rec = rec.filter(no_null_part(F.array(*[F.col(f).cast("string") for f in fields])))
        cond = [rec[f].cast("string") == stored[f"s_{f}"].cast("string") for f in fields]
        parts.append(rec.join(stored, cond, "inner"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def changed_columns(dests: Sequence[Destination], layout: Layout, null_safe: bool = True) -> Column:
    """Sorted names of the written columns that differ between record and stored row.

    A change to or from null counts, unless ``null_safe`` is false.
    """

    def differ(new: str, old: str) -> Column:
        return ~F.col(new).eqNullSafe(F.col(old)) if null_safe else F.col(new) != F.col(old)

    def per_dest(d: Destination) -> Column:
        flags = [F.when(differ(c, f"s_{c}"), F.lit(c)) for c in d.target_fields if c in layout.attributes]
        if d.geometry_source != "none":
            g = layout.geometry_column
            flags.append(F.when(differ("geom", f"s_{g}"), F.lit(g)))
        return F.array_sort(F.array_compact(F.array(*flags))) if flags else F.array().cast("array<string>")

    return by_destination(dests, per_dest)


def rewritten_row(dests: Sequence[Destination], layout: Layout, meta: Column) -> list[Column]:
    """Columns of a rewritten stored row: written fields from the record, the rest kept."""
    cols = [F.col(f"s_{layout.primary_key}").alias(layout.primary_key)]
    g = layout.geometry_column
    cols.append(by_destination(dests, lambda d: F.col("geom") if d.geometry_source != "none" else F.col(f"s_{g}")).alias(g))
    for c in layout.attributes:
        cols.append(by_destination(dests, lambda d, c=c: F.col(c) if c in d.target_fields else F.col(f"s_{c}")).cast(layout.type_of(c)).alias(c))
    cols.append(meta.alias(META))
    return cols


def inserted_row(dests: Sequence[Destination], layout: Layout, new_id: Column, meta: Column) -> list[Column]:
    """Columns of an inserted row: written fields from the record, other attributes null."""
    cols = [new_id.cast("long").alias(layout.primary_key), F.col("geom").alias(layout.geometry_column)]
    for c in layout.attributes:
        cols.append(by_destination(dests, lambda d, c=c: F.col(c) if c in d.target_fields else F.lit(None).cast(layout.type_of(c))).alias(c))
    cols.append(meta.alias(META))
    return cols


def max_key(target: DataFrame, layout: Layout) -> int:
    """The target's largest surrogate key (0 when empty): one scalar read by the driver."""
    v = target.agg(F.max(layout.primary_key)).first()[0]
    return int(v) if v is not None else 0


def first_per_key(records: DataFrame, dests: Sequence[Destination]) -> DataFrame:
    """Records that are first in their batch for their business key; keys with a null part all stay.

    The first position per key is found by aggregation, so a hot key is
    reduced map-side instead of being gathered into one window.
    """
    key = by_destination(dests, lambda d: F.array(*[F.col(f).cast("string") for f in d.duplicate_check_fields]))
    rec = records.withColumn("_key", key)
    full = rec.filter(no_null_part(F.col("_key")))
    firsts = full.groupBy("upload_id", "_key").agg(F.min("row_no").alias("row_no"))
    kept = full.join(firsts, ["upload_id", "_key", "row_no"], "left_semi")
    return kept.unionByName(rec.filter(~no_null_part(F.col("_key")))).drop("_key")


def _number_inserts(ins: DataFrame, base_key: int, dests, layout, stamps: DataFrame) -> DataFrame:
    ranked = number_within(ins, ["upload_id"], "row_no")
    withs = ranked.join(stamps, "upload_id", "left")
    meta = stamp(F.col("_login"), F.col("upload_id"), F.col("_time"), "I")
    return withs.select("upload_id", "row_no", *inserted_row(dests, layout, F.lit(base_key) + F.col("rank"), meta))


def insert_rows(records: DataFrame, target: DataFrame, dests: Sequence[Destination], layout: Layout, stamps: DataFrame, base_key: int | None = None) -> DataFrame:
    """Rows each insert batch adds alone: new business keys only, first record per key, null-part keys always."""
    base_key = max_key(target, layout) if base_key is None else base_key
    first = first_per_key(records, dests)
    stored_keys = []
    for fields, dest_ids in _key_groups(dests, by_id=False).items():
        part = first.filter(F.col("dest_id").isin(dest_ids))
        stored = target.select(*[F.col(f).alias(f"s_{f}") for f in fields])
        # Joined by column, not by one array, so that a target stored by its key stays where it is.
        cond = [part[f].cast("string") == stored[f"s_{f}"].cast("string") for f in fields]
        stored_keys.append(part.join(stored, cond, "left_anti"))
    ins = stored_keys[0]
    for p in stored_keys[1:]:
        ins = ins.unionByName(p)
    return _number_inserts(ins, base_key, dests, layout, stamps)


def update_rows(records: DataFrame, target: DataFrame, dests: Sequence[Destination], layout: Layout, stamps: DataFrame) -> DataFrame:
    """Stored rows each update batch rewrites alone: rows sharing a record's id, when something differs."""
    pairs = match_stored(records, target, dests, layout, by_id=True).withColumn("_changed", changed_columns(dests, layout))
    pairs = pairs.filter(F.size("_changed") > 0).join(stamps, "upload_id", "left")
    meta = stamp(F.col("_login"), F.col("upload_id"), F.col("_time"), "U")
    return pairs.select("upload_id", "row_no", *rewritten_row(dests, layout, meta))


def upsert_matches(records: DataFrame, target: DataFrame, dests: Sequence[Destination], layout: Layout) -> DataFrame:
    """Each record with every stored row of its business key, as :func:`match_stored` pairs them, or alone if there is none.

    ``_found`` tells which, and ``_differs`` whether a written field differs.
    """
    stored = target.select(*[F.col(c).alias(f"s_{c}") for c in layout.columns], F.lit(True).alias("_stored"))
    parts = []
    for fields, dest_ids in _key_groups(dests, by_id=False).items():
        rec = records.filter(F.col("dest_id").isin(dest_ids))
        cond = [rec[f].cast("string") == stored[f"s_{f}"].cast("string") for f in fields]
        parts.append(rec.join(stored, cond, "left"))
    found = reduce(DataFrame.unionByName, parts).withColumn("_found", F.col("_stored").isNotNull()).drop("_stored")
    return found.withColumn("_differs", F.col("_found") & (F.size(changed_columns(dests, layout)) > 0))


def upsert_rows(
    records: DataFrame, target: DataFrame, dests: Sequence[Destination], layout: Layout, stamps: DataFrame,
    base_key: int | None = None, matches: DataFrame | None = None,
) -> DataFrame:
    """Rows each upsert batch writes alone: inserts for new or null-part keys, rewrites for changed matches.

    ``matches`` are the :func:`upsert_matches` of the records, if the caller has stored them.
    """
    base_key = max_key(target, layout) if base_key is None else base_key
    matches = upsert_matches(records, target, dests, layout) if matches is None else matches
    meta_u = stamp(F.col("_login"), F.col("upload_id"), F.col("_time"), "U")
    updated = matches.filter("_differs").join(stamps, "upload_id", "left").select("upload_id", "row_no", *rewritten_row(dests, layout, meta_u))
    inserted = _number_inserts(matches.filter("not _found"), base_key, dests, layout, stamps)
    return inserted.unionByName(updated)


def apply_written(target: DataFrame, written: DataFrame, layout: Layout) -> DataFrame:
    """The target's new state: stored rows replaced by their rewrite, plus inserted rows."""
    cols = layout.columns
    w = written.select(*cols)
    kept = target.select(*cols).join(w.select(layout.primary_key), layout.primary_key, "left_anti")
    return kept.unionByName(w)
