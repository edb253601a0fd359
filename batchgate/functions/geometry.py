"""Geometries built from coordinates or WKT, as a plain Spark struct.

Spark has no WKT reader, so a geometry is
``struct<kind string, srid int, coords array<array<array<array<double>>>>>``
indexed as member shape, ring, vertex, ordinate (x = longitude).  Points and
lines are one member with one ring; polygons keep their rings in order.
The text is validated by the grammar's patterns, rewritten into JSON with
``regexp_replace`` and ``translate`` and read with ``from_json``: no Python
runs per row.  There is no reprojection and no range check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.functions.grammar import NUMBER, _lit

COORDS_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))
GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField("coords", COORDS_TYPE),
    ]
)
GEOMETRY_DDL = "struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>"

_P2 = f"({NUMBER}) ++({NUMBER})"
_P3 = f"({NUMBER}) ++({NUMBER}) ++({NUMBER})"
# A whole text that is one point, as the grammar has it, with its two numbers.
_POINT = r"(?i)\APOINT ?+\( *+" + _P2 + r" *+\)\z"
_Q2 = '["$1","$2"]'
_Q3 = '["$1","$2","$3"]'
_S4 = "array<array<array<array<string>>>>"
_S3 = "array<array<array<string>>>"


def coords_sql(v: str, kind: str) -> str:
    """SQL for the coordinates of WKT text ``v`` whose grammar kind is ``kind``.

    ``kind`` is the result of ``bg_wkt_kind`` (e.g. ``LINESTRING`` or
    ``POINTZ``); the text is assumed valid for it.
    """
    body = f"substr({v}, instr({v}, '('))"
    pts = f"(CASE WHEN {kind} LIKE '%Z' THEN regexp_replace({body}, {_lit(_P3)}, '{_Q3}') ELSE regexp_replace({body}, {_lit(_P2)}, '{_Q2}') END)"
    mpts = (
        f"(CASE WHEN {kind} LIKE '%Z' THEN regexp_replace({body}, {_lit(_P3)}, '[[{_Q3}]]') "
        f"ELSE regexp_replace({body}, {_lit(_P2)}, '[[{_Q2}]]') END)"
    )
    js = f"replace(translate({pts}, '()', '[]'), ' ', '')"
    mjs = f"concat('[', replace(translate({mpts}, '()', ''), ' ', ''), ']')"
    base = f"regexp_replace({kind}, 'Z$', '')"
    return (
        f"CAST(CASE WHEN {kind} IS NULL THEN NULL "
        f"WHEN {v} RLIKE r'(?i)EMPTY\\z' THEN CAST(array() AS {_S4}) "
        f"WHEN {base} IN ('POINT', 'LINESTRING') THEN from_json(concat('[[', {js}, ']]'), '{_S4}') "
        f"WHEN {base} = 'POLYGON' THEN from_json(concat('[', {js}, ']'), '{_S4}') "
        f"WHEN {base} = 'MULTIPOINT' THEN from_json({mjs}, '{_S4}') "
        f"WHEN {base} = 'MULTILINESTRING' THEN transform(from_json({js}, '{_S3}'), l -> array(l)) "
        f"ELSE from_json({js}, '{_S4}') END AS array<array<array<array<double>>>>)"
    )


def rings_closed_sql(coords: str) -> str:
    """SQL that is true when every ring's first vertex equals its last."""
    return f"forall({coords}, p -> forall(p, r -> element_at(r, 1) = element_at(r, -1)))"


def wkt_function_ddl() -> list[str]:
    """SQL functions: ``bg_wkt_coords`` and ``bg_is_wkt`` (structure plus ring closure)."""
    coords = coords_sql("value", "bg_wkt_kind(value)")
    closed = rings_closed_sql("bg_wkt_coords(value)")
    return [
        "CREATE OR REPLACE TEMPORARY FUNCTION bg_wkt_coords(value STRING) "
        f"RETURNS array<array<array<array<double>>>> RETURN {coords}",
        "CREATE OR REPLACE TEMPORARY FUNCTION bg_is_wkt(value STRING) RETURNS BOOLEAN RETURN "
        "bg_wkt_kind(value) IS NOT NULL AND (regexp_replace(bg_wkt_kind(value), 'Z$', '') NOT IN ('POLYGON', 'MULTIPOLYGON') "
        f"OR {closed})",
    ]


def _point(x: Column, y: Column, srid: Column | int) -> Column:
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    return F.struct(F.lit("POINT").alias("kind"), srid_col.cast("int").alias("srid"), F.array(F.array(F.array(F.array(x, y)))).alias("coords"))


def wkt_geometry(wkt: Column, srid: Column | int) -> Column:
    """Geometry struct from WKT text, or null when the text is not valid WKT.

    Plain points, by far the most texts of large uploads, are read without the general way through JSON.
    """
    x, y = (F.regexp_extract(wkt, _POINT, i).cast("double") for i in (1, 2))
    kind = F.call_function("bg_wkt_kind", wkt)
    return F.when(wkt.rlike(_POINT), _point(x, y, srid)).otherwise(_wkt_from_kind(wkt, kind, srid))


def _wkt_from_kind(wkt: Column, kind: Column, srid: Column | int) -> Column:
    srid_col = srid if isinstance(srid, Column) else F.lit(srid)
    coords = F.call_function("bg_wkt_coords", wkt)
    base = F.regexp_replace(kind, "Z$", "")
    valid = kind.isNotNull() & (~base.isin("POLYGON", "MULTIPOLYGON") | F.forall(coords, lambda p: F.forall(p, lambda r: F.element_at(r, 1) == F.element_at(r, -1))))
    return F.when(
        valid,
        F.struct(base.alias("kind"), srid_col.cast("int").alias("srid"), coords.alias("coords")),
    )


def lonlat_geometry(lon: Column, lat: Column, srid: Column | int, float32: bool = False) -> Column:
    """A point when both texts are finite reals by the grammar; otherwise null.

    ``float32`` rounds both numbers to single precision, about half a metre at
    these latitudes, to match tables whose coordinates were stored that way.
    """
    x = F.call_function("as_real", lon)
    y = F.call_function("as_real", lat)
    if float32:
        x, y = x.cast("float").cast("double"), y.cast("float").cast("double")
    # NaN counts as larger than infinity, and null is not smaller than anything.
    finite = (F.abs(x) < F.lit(float("inf"))) & (F.abs(y) < F.lit(float("inf")))
    return F.when(finite, _point(x, y, srid))


def geometry_input_present(source: Column, lon: Column, lat: Column, wkt: Column) -> Column:
    """True when some geometry input cell of the record is non-null."""
    return (
        F.when(source == "lonlat", lon.isNotNull() | lat.isNotNull())
        .when(source == "wkt", wkt.isNotNull())
        .otherwise(F.lit(False))
    )


def build_geometry(source: Column, lon: Column, lat: Column, wkt: Column, srid: Column | int) -> Column:
    """Geometry by the destination's source: ``lonlat``, ``wkt`` or ``none``."""
    return (
        F.when(source == "lonlat", lonlat_geometry(lon, lat, srid))
        .when(source == "wkt", wkt_geometry(wkt, srid))
        .otherwise(F.lit(None).cast(GEOMETRY_TYPE))
    )
