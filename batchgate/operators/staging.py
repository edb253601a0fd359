"""Cleaning and staging of batch records.

A record is identified by its batch and position (``upload_id``, ``row_no``).
Copies of a record are identical, so they are collapsed once, here, and
counted once everywhere after.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.config import Destination
from batchgate.functions.geometry import GEOMETRY_TYPE, build_geometry
from batchgate.session import materialize

RECORD_KEY = ("upload_id", "row_no")


def normalize_cell(c: Column) -> Column:
    """Trim spaces (U+0020 only) at both ends; empty text and exactly ``NULL`` become null."""
    t = F.trim(c)
    return F.when((t == "") | (t == "NULL"), F.lit(None).cast("string")).otherwise(t)


def normalize_cells(df: DataFrame, cells: Iterable[str]) -> DataFrame:
    """Apply :func:`normalize_cell` to the given columns in one projection."""
    cells = set(cells)
    return df.select(*[normalize_cell(F.col(c)).alias(c) if c in cells else F.col(c) for c in df.columns])


def distinct_records(df: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """One row per record key; redelivered copies are identical and collapse.

    Few records are delivered again.  A hash of each key finds them first, so
    only they are moved and sorted, and all others stay where they are.
    """
    name = F.xxhash64(*key)
    again = df.groupBy(name.alias("_record")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_record")
    again, rows = materialize(again), df.withColumn("_record", name)
    repeated = rows.join(again, "_record", "left_semi").dropDuplicates(list(key))
    return rows.join(again, "_record", "left_anti").unionByName(repeated).drop("_record")


def attach_destination(records: DataFrame, uploads: DataFrame, destinations: Sequence[Destination], table_name: str | None) -> DataFrame:
    """Add each record's ``dest_id``; records of unknown or other-table destinations are left out."""
    dests = [d.dest_id for d in destinations if table_name is None or d.table_name == table_name]
    log = uploads.select("upload_id", "dest_id").filter(F.col("dest_id").isin(dests))
    return records.join(log, "upload_id", "inner")


def stage_columns(records: DataFrame, destinations: Sequence[Destination], cells: Sequence[str]) -> DataFrame:
    """Null every cell its record's destination does not stage; keep the others as they are.

    Destinations are plan literals, so this is one projection with no join.
    """
    out = []
    for c in cells:
        staged_by = [d.dest_id for d in destinations if c in d.staged_columns]
        value = F.col(c) if c in records.columns else F.lit(None).cast("string")
        out.append(F.when(F.col("dest_id").isin(staged_by), value).cast("string").alias(c))
    keep = [c for c in records.columns if c not in cells]
    return records.select(*keep, *out)


def by_destination(destinations: Sequence[Destination], value_of) -> Column:
    """A CASE over ``dest_id`` choosing ``value_of(dest)`` per destination."""
    expr = None
    for d in destinations:
        v = value_of(d)
        expr = F.when(F.col("dest_id") == d.dest_id, v) if expr is None else expr.when(F.col("dest_id") == d.dest_id, v)
    return expr if expr is not None else F.lit(None)


def staged_geometry(destinations: Sequence[Destination]) -> Column:
    """The geometry of a staged record, by the source and SRID of its destination."""
    alike: dict[tuple[str, int], list[int]] = {}
    for d in destinations:
        alike.setdefault((d.geometry_source, d.srid), []).append(d.dest_id)
    out = F.lit(None).cast(GEOMETRY_TYPE)
    for (source, srid), ids in alike.items():
        built = build_geometry(F.lit(source), F.col("longitude"), F.col("latitude"), F.col("wkt"), srid)
        out = F.when(F.col("dest_id").isin(ids), built).otherwise(out)
    return out
