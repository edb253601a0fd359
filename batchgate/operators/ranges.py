"""Joins of values with the ranges that hold them, as an equi-join on cells of the number line.

A range goes to cells about as wide as itself, three at most, and a value looks
into its own cell of each width that occurs.  No value is compared with a range
that lies far away, however many ranges there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells are at least this many powers of two finer than the numbers, so that their indices are exact.
PRECISION = 50
#: The smallest power of two that a cell's width can have.
FINEST = -1000


@dataclass(frozen=True)
class RangeLookup:
    """A lookup table whose rows concern only the records whose ``value`` lies from ``low`` to ``high``.

    ``value`` is SQL over a record (aliased ``o``), ``low`` and ``high`` are SQL
    over a row of the table (aliased ``t``); all three are numbers.
    """

    table: DataFrame
    value: str
    low: str
    high: str


def _exponent(size: Column) -> Column:
    return F.when(size > 0, F.ceil(F.log2(size))).otherwise(FINEST)


def join_ranges(records: DataFrame, lookup: RangeLookup, condition: Column | None = None) -> DataFrame:
    """Pairs of a record (``o``) and a lookup row (``t``) whose range holds the record's value, both ends included.

    ``condition`` may narrow the pairs further.  Values and ends that are null
    or NaN take no part; infinite ends do.  The driver reads the smallest and
    largest value and the widths that occur, at most one for each power of two.
    """
    numbers = records.alias("o").withColumn("_value", F.expr(lookup.value).cast("double"))
    numbers = numbers.where(F.col("_value").isNotNull() & ~F.isnan("_value") & (F.abs("_value") < float("inf")))
    least, most = numbers.agg(F.min("_value"), F.max("_value")).first()
    ends = lookup.table.alias("t").withColumns({"_low": F.expr(lookup.low).cast("double"), "_high": F.expr(lookup.high).cast("double")})
    ends = ends.where("_low is not null and _high is not null and not isnan(_low) and not isnan(_high)")
    # Only the part of a range that values reach matters.
    ends = ends.withColumns({"_low": F.greatest("_low", F.lit(least)), "_high": F.least("_high", F.lit(most))})
    ends = ends.where(F.col("_low") <= F.col("_high"))
    finest = _exponent(F.greatest(F.abs("_low"), F.abs("_high"))) - PRECISION
    ends = ends.withColumn("_width", F.greatest(_exponent(F.col("_high") - F.col("_low")), finest, F.lit(FINEST)).cast("int"))
    widths = sorted(row[0] for row in ends.select("_width").distinct().collect())

    def cell(number: str, width: Column) -> Column:
        return F.floor(F.col(number) / F.pow(F.lit(2.0), width))

    held = ends.withColumn("_cell", F.explode(F.sequence(cell("_low", F.col("_width")), cell("_high", F.col("_width")))))
    sought = numbers.withColumn("_width_o", F.explode(F.array(*map(F.lit, widths)).cast("array<int>")))
    sought = sought.withColumn("_cell_o", cell("_value", F.col("_width_o")))
    meet = (F.col("_width_o") == F.col("_width")) & (F.col("_cell_o") == F.col("_cell")) & F.col("_value").between(F.col("_low"), F.col("_high"))
    pairs = sought.alias("o").join(held.alias("t"), meet if condition is None else meet & condition)
    return pairs.drop("_value", "_width_o", "_cell_o", "_low", "_high", "_width", "_cell")
