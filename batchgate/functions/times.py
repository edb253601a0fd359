"""Arithmetic on timestamps without a time zone, the same in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros(time: Column) -> Column:
    """Microseconds from 1970 on, as the clock shows them."""
    since = (time - F.lit("1970-01-01").cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
    return (since * 1_000_000).cast("long")


def to_second(time: Column) -> Column:
    """The time without its fraction of a second."""
    fraction = F.extract(F.lit("SECOND"), time) % 1
    return time - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), fraction)
