"""Casting staged text to the target's column types, by column name.

A value casts when it reads as the column's type by the loader's grammar, so
a value that passes a ``format`` rule also casts.  One failing value cancels
its batch's import; the failures are counted with a plain aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.config import Destination
from batchgate.functions import grammar as G


def _date(text: Column) -> Column:
    """A day written Y-M-D, YYYYMMDD or M/D/Y."""
    text = F.regexp_replace(text, G.DATE_COMPACT, "$1-$2-$3")
    return F.regexp_replace(text, G.DATE_MDY, "$3-$1-$2").try_cast("date")


def _timestamp(text: Column) -> Column:
    """A day and perhaps a time; 24:00 is the next day's midnight, fractions round to microseconds, a zone is ignored."""
    clock = r"[ T]([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}(?:\.[0-9]+)?))?"
    hours, minutes = (F.coalesce(F.regexp_extract(text, clock, i).try_cast("int"), F.lit(0)) for i in (1, 2))
    seconds = F.coalesce(F.regexp_extract(text, clock, 3).try_cast("decimal(18,6)"), F.lit(0).cast("decimal(18,6)"))
    day = _date(F.regexp_extract(text, G.TIMESTAMP_PATTERN, 1))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes, seconds)


def _real(text: Column) -> Column:
    return F.when(text.rlike(r"(?i)\A[+-]?nan\z"), F.lit(float("nan"))).otherwise(text.try_cast("double"))


def cast_value(value: Column, to: T.DataType) -> tuple[Column, Column]:
    """(cast value, failed flag) for text ``value`` cast to ``to``; null casts to null."""
    if isinstance(to, T.StringType):
        return value, F.lit(False)
    if isinstance(to, T.IntegralType):
        reads, cast = value.rlike(G.INTEGER_PATTERN), value.try_cast(to)
    elif isinstance(to, (T.FloatType, T.DoubleType)):
        reads, cast = G.conforms(value, "real"), _real(value).cast(to)
    elif isinstance(to, T.BooleanType):
        reads, cast = G.conforms(value, "boolean"), F.lower(value).rlike(r"\A(?:t.*|y.*|on|1)\z")
    elif isinstance(to, T.DateType):
        reads, cast = G.conforms(value, "date"), _date(value)
    elif isinstance(to, (T.TimestampNTZType, T.TimestampType)):
        reads, cast = G.conforms(value, "timestamp"), _timestamp(value).cast(to)
    else:
        reads, cast = F.lit(True), value.try_cast(to)
    failed = value.isNotNull() & (~reads | cast.isNull())
    return F.when(~failed, cast), failed


def cast_failures(staged: DataFrame, destinations: Sequence[Destination], target_schema: T.StructType) -> DataFrame:
    """Each staged record with ``cast_failed``: some target field of its destination fails to cast."""
    fields = {f.name: f.dataType for f in target_schema.fields}
    flag = F.lit(False)
    for d in destinations:
        any_failed = F.lit(False)
        for c in d.target_fields:
            if c in fields and c in staged.columns:
                any_failed = any_failed | cast_value(F.col(c), fields[c])[1]
        flag = F.when(F.col("dest_id") == d.dest_id, any_failed).otherwise(flag)
    return staged.withColumn("cast_failed", flag)
