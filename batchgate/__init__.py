"""Validated bulk loading on Spark.

Batches of delimited records are checked against declarative SQL rules and then
inserted, updated or upserted into a target table, all or nothing, with a
provenance stamp on every written row.  Every step is an ordinary DataFrame
operation; nothing passes whole through the Spark driver.
"""

__version__ = "0.1.0"
