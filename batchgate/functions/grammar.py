"""The loader's type grammar, as Spark SQL.

One definition serves three uses: the ``is_given_type(value, type)`` SQL
function that rule conditions call, the per-column conformance profile, and
the cast that precedes a write.  Every test runs inside the JVM (``rlike`` and
casts), so it stays in whole-stage code generation.

A value is tested whole, with no trimming.  Null and the empty string pass
every type; an unknown type name passes.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number in the real and WKT grammars: sign, digits with an optional
# point (digits on at least one side), optional exponent.  Possessive
# quantifiers keep matching linear on long inputs.
NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
REAL_NUMBER_PATTERN = r"\A" + NUMBER + r"\z"
# Short decimals without an exponent; all of them are within the limits below.
PLAIN_NUMBER_PATTERN = r"\A[+-]?+[0-9]{1,15}+(?:\.[0-9]{0,15}+)?+\z"
# Special real values, any case.
REAL_SPECIAL_PATTERN = r"(?i)\A[+-]?(?:nan|infinity|inf)\z"
# Smallest normal and largest finite single-precision magnitudes.
REAL_MIN_NORMAL = "1.17549435e-38"
REAL_MAX = "3.4028235e38"

# Boolean words: true, yes, on, false, no, off and every unambiguous prefix of
# them ("o" alone is ambiguous), plus 1 and 0; any case.
BOOLEAN_WORDS = (
    "t", "tr", "tru", "true", "y", "ye", "yes", "on", "1",
    "f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0",
)
BOOLEAN_PATTERN = r"(?i)\A(?:" + "|".join(BOOLEAN_WORDS) + r")\z"

_HEX32 = r"[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
UUID_PATTERN = r"\A(?:\{" + _HEX32 + r"\}|" + _HEX32 + r")\z"

# Dates: Y-M-D, YYYYMMDD or M/D/Y.
DATE_YMD = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DATE_COMPACT = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
DATE_MDY = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_DATE_ANY = r"(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{8}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})"

# Times: H:M[:S[.f]] with hour up to 23, or 24:00[:00].
_TIME_BODY = r"(?:(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]+)?)?|24:00(?::00)?)"
TIME_PATTERN = r"\A" + _TIME_BODY + r"\z"
# Timestamps: a date, optionally a space or T and a time, optionally a zone
# (Z, or a sign with hours and minutes) that is ignored.
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
TIMESTAMP_PATTERN = r"\A(" + _DATE_ANY + r")(?:[ T]" + _TIME_BODY + r")?" + _ZONE + r"?\z"

# WKT shapes: kind name, optional Z, optional space before the parenthesis, or
# EMPTY.  Ordinates are numbers separated by spaces, points by commas; a line
# has at least two points and a ring at least four.
WKT_KINDS = ("POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON")


def _point(dims: int) -> str:
    return " ++".join([f"(?:{NUMBER})"] * dims)


def _wkt_bodies(dims: int) -> dict[str, str]:
    pt = _point(dims)
    line = r"\( *+" + pt + r" *+(?:, *+" + pt + r" *+)++\)"
    ring = r"\( *+" + pt + r" *+(?:, *+" + pt + r" *+){3,}+\)"
    poly = r"\( *+" + ring + r" *+(?:, *+" + ring + r" *+)*+\)"
    mpoint_member = r"(?:" + pt + r"|\( *+" + pt + r" *+\))"
    return {
        "POINT": r"\( *+" + pt + r" *+\)",
        "LINESTRING": line,
        "POLYGON": poly,
        "MULTIPOINT": r"\( *+" + mpoint_member + r" *+(?:, *+" + mpoint_member + r" *+)*+\)",
        "MULTILINESTRING": r"\( *+" + line + r" *+(?:, *+" + line + r" *+)*+\)",
        "MULTIPOLYGON": r"\( *+" + poly + r" *+(?:, *+" + poly + r" *+)*+\)",
    }


def wkt_shape_pattern(kind: str, dims: int) -> str:
    """Whole-text pattern of one WKT kind with 2 (no Z) or 3 (Z) ordinates."""
    z = r" ?+Z" if dims == 3 else ""
    body = _wkt_bodies(dims)[kind]
    return r"(?i)\A" + kind + z + r"(?: ?+" + body + r"| ++EMPTY)\z"


def _lit(pattern: str) -> str:
    """A Spark SQL raw string literal."""
    if "'" in pattern:
        raise ValueError("pattern must not hold a single quote")
    return "r'" + pattern + "'"


def _valid_day_sql(y: str, m: str, d: str) -> str:
    leap = f"(({y}) % 4 = 0 AND (({y}) % 100 <> 0 OR ({y}) % 400 = 0))"
    last = (
        f"CASE WHEN ({m}) IN (1, 3, 5, 7, 8, 10, 12) THEN 31 WHEN ({m}) IN (4, 6, 9, 11) THEN 30 "
        f"WHEN {leap} THEN 29 ELSE 28 END"
    )
    return f"(({y}) >= 1 AND ({m}) BETWEEN 1 AND 12 AND ({d}) BETWEEN 1 AND {last})"


def _date_sql(v: str) -> str:
    def grp(pattern: str, i: int) -> str:
        return f"CAST(regexp_extract({v}, {_lit(pattern)}, {i}) AS INT)"

    ymd = _valid_day_sql(grp(DATE_YMD, 1), grp(DATE_YMD, 2), grp(DATE_YMD, 3))
    compact = _valid_day_sql(grp(DATE_COMPACT, 1), grp(DATE_COMPACT, 2), grp(DATE_COMPACT, 3))
    mdy = _valid_day_sql(grp(DATE_MDY, 3), grp(DATE_MDY, 1), grp(DATE_MDY, 2))
    return (
        f"CASE WHEN {v} RLIKE {_lit(DATE_YMD)} THEN {ymd} "
        f"WHEN {v} RLIKE {_lit(DATE_COMPACT)} THEN {compact} "
        f"WHEN {v} RLIKE {_lit(DATE_MDY)} THEN {mdy} ELSE FALSE END"
    )


def _real_sql(v: str) -> str:
    mag = f"abs(try_cast({v} AS DOUBLE))"
    return (
        f"({v} RLIKE {_lit(PLAIN_NUMBER_PATTERN)} OR ({v} RLIKE {_lit(REAL_NUMBER_PATTERN)} AND ({mag} = 0 OR {mag} BETWEEN {REAL_MIN_NORMAL} AND {REAL_MAX})) "
        f"OR {v} RLIKE {_lit(REAL_SPECIAL_PATTERN)})"
    )


def _wkt_kind_sql(v: str) -> str:
    branches = []
    for kind in WKT_KINDS:
        for dims in (2, 3):
            branches.append(f"WHEN {v} RLIKE {_lit(wkt_shape_pattern(kind, dims))} THEN '{kind}{'Z' if dims == 3 else ''}'")
    return "CASE " + " ".join(branches) + " END"


# SQL functions registered on every session.  Bodies are generated from the
# patterns above, so the profile, the rules and the casts share one grammar.
def _function_ddl() -> list[str]:
    v = "value"
    integer = f"({v} RLIKE {_lit(INTEGER_PATTERN)} AND try_cast({v} AS INT) IS NOT NULL)"
    real = _real_sql(v)
    timestamp_date = f"regexp_extract({v}, {_lit(TIMESTAMP_PATTERN)}, 1)"
    ts = f"({v} RLIKE {_lit(TIMESTAMP_PATTERN)} AND bg_is_date({timestamp_date}))"
    return [
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_integer(value STRING) RETURNS BOOLEAN RETURN {integer}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_real(value STRING) RETURNS BOOLEAN RETURN {real}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_date(value STRING) RETURNS BOOLEAN RETURN {_date_sql(v)}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_time(value STRING) RETURNS BOOLEAN RETURN {v} RLIKE {_lit(TIME_PATTERN)}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_timestamp(value STRING) RETURNS BOOLEAN RETURN {ts}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_boolean(value STRING) RETURNS BOOLEAN RETURN {v} RLIKE {_lit(BOOLEAN_PATTERN)}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_is_uuid(value STRING) RETURNS BOOLEAN RETURN {v} RLIKE {_lit(UUID_PATTERN)}",
        f"CREATE OR REPLACE TEMPORARY FUNCTION bg_wkt_kind(value STRING) RETURNS STRING RETURN {_wkt_kind_sql(v)}",
    ]


def _dispatch_ddl() -> str:
    return (
        "CREATE OR REPLACE TEMPORARY FUNCTION is_given_type(value STRING, type_name STRING) RETURNS BOOLEAN RETURN "
        "CASE WHEN value IS NULL OR value = '' THEN TRUE "
        "WHEN lower(type_name) = 'integer' THEN bg_is_integer(value) "
        "WHEN lower(type_name) = 'real' THEN bg_is_real(value) "
        "WHEN lower(type_name) = 'date' THEN bg_is_date(value) "
        "WHEN lower(type_name) = 'time' THEN bg_is_time(value) "
        "WHEN lower(type_name) = 'timestamp' THEN bg_is_timestamp(value) "
        "WHEN lower(type_name) = 'boolean' THEN bg_is_boolean(value) "
        "WHEN lower(type_name) = 'uuid' THEN bg_is_uuid(value) "
        "WHEN lower(type_name) = 'wkt' THEN bg_is_wkt(value) "
        "ELSE TRUE END"
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``is_given_type`` and its helpers as temporary SQL functions."""
    from batchgate.functions.geometry import wkt_function_ddl

    if spark.conf.get("batchgate.functions.registered", "false") == "true":
        try:
            spark.sql("SELECT is_given_type('1', 'integer')").collect()
            return
        except Exception:
            pass
    for ddl in _function_ddl():
        spark.sql(ddl)
    for ddl in wkt_function_ddl():
        spark.sql(ddl)
    spark.sql(_dispatch_ddl())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION as_real(value STRING) RETURNS DOUBLE RETURN "
        "CASE WHEN bg_is_real(value) THEN try_cast(value AS DOUBLE) END"
    )
    spark.conf.set("batchgate.functions.registered", "true")


TYPE_NAMES = ("date", "time", "timestamp", "integer", "real", "text", "boolean", "uuid", "wkt")


def conforms(value: Column, type_name: str) -> Column:
    """``is_given_type(value, type_name)`` as a Column (null and '' pass)."""
    return F.call_function("is_given_type", value, F.lit(type_name))
