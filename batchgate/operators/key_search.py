"""Search for the smallest column sets that identify a row.

If a set of columns tells all rows apart, so does every larger set that holds
it.  Sets are therefore tried by size, and those that hold a known key are
skipped.  All sets of one size are counted by one aggregation with grouping
sets.  A clash among a few rows already proves that a set is no key, so only
sets that survive this are counted over the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are searched for a clash first.  The result does not depend on it.
FIRST_ROWS = 10_000


def _clashing(rows: DataFrame, sets: Sequence[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Those of ``sets`` in which two of ``rows`` hold equal values and no null."""
    columns = sorted({c for s in sets for c in s})
    # A grouping id has one bit for each column, the first column highest; 1 means that the set lacks the column.
    bit = {c: 1 << (len(columns) - 1 - i) for i, c in enumerate(columns)}
    by_id = {sum(bit[c] for c in columns if c not in s): s for s in sets}
    groups = rows.groupingSets([[F.col(c) for c in s] for s in sets], *[F.col(c) for c in columns]).agg(
        F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("_n")
    )
    whole = F.lit(True)
    for c in columns:
        whole &= F.col(c).isNotNull() | (F.col("_set").bitwiseAND(F.lit(bit[c])) != 0)
    found = groups.where((F.col("_n") > 1) & whole).select("_set").distinct()
    return {by_id[r["_set"]] for r in found.collect()}


def smallest_keys(table: DataFrame, columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Every set of ``columns`` that no two rows share and that holds no smaller such set.

    Rows with a null in the set clash with none.  Values compare as Spark
    groups them: text exactly, 0 equal to -0, NaN equal to NaN.  A table with
    fewer than two rows is identified by any single column.
    """
    names = sorted(columns)
    rows = table.select(*names)
    few = rows.limit(FIRST_ROWS)
    keys: list[tuple[str, ...]] = []
    for size in range(1, len(names) + 1):
        left = [s for s in combinations(names, size) if not any(set(k) <= set(s) for k in keys)]
        for part in (few, rows):
            clashing = _clashing(part, left) if left else set()
            left = [s for s in left if s not in clashing]
        keys += left
    return keys


def key_candidates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``key_columns`` and ``n_without_key`` (rows with a null in them) of each smallest key of ``table``."""
    keys = smallest_keys(table, columns)
    if not keys:
        return table.sparkSession.createDataFrame([], "key_columns array<string>, n_without_key long")
    missing = [F.count_if(F.greatest(*[F.col(c).isNull() for c in k], F.lit(False))) for k in keys]
    counts = table.agg(*[m.alias(f"k{i}") for i, m in enumerate(missing)])
    each = [F.struct(F.array(*[F.lit(c) for c in k]).alias("key_columns"), F.col(f"k{i}").alias("n_without_key")) for i, k in enumerate(keys)]
    return counts.select(F.inline(F.array(*each)))
