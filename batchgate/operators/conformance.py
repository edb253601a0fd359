"""Type conformance profiles: how many values of each column read as each type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.functions.grammar import conforms


def conformance_profile(df: DataFrame, types: Mapping[str, Sequence[str]], group: Sequence[str] = ()) -> DataFrame:
    """Per ``group``, text column and type name: non-null values (``n_values``) and those not of the type (``n_bad``).

    ``types`` maps each text column to the type names to test it against.
    The tests are projected first (SQL functions cannot run inside a
    generator), then one explode and one aggregation with map-side combine.
    """
    pairs = [(c, t) for c, ts in types.items() for t in ts]
    flags = df.select(
        *group,
        *[F.col(c).isNotNull().alias(f"_p{i}") for i, (c, _) in enumerate(pairs)],
        *[(~conforms(F.col(c), t)).alias(f"_b{i}") for i, (c, t) in enumerate(pairs)],
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("type_name"), F.col(f"_p{i}").alias("present"), F.col(f"_b{i}").alias("bad"))
                for i, (c, t) in enumerate(pairs)
            ]
        )
    )
    return (
        flags.select(*group, cells.alias("c"))
        .groupBy(*group, "c.column_name", "c.type_name")
        .agg(
            F.count(F.when(F.col("c.present"), 1)).cast("long").alias("n_values"),
            F.count(F.when(F.col("c.present") & F.col("c.bad"), 1)).cast("long").alias("n_bad"),
        )
    )
