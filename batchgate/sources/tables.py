"""Reading the stored tables of a load folder.

A folder holds one Parquet table per name.  Targets are stored under their
own names (the ``trees`` target as ``tree_stock``, ``footways`` as
``footway_stock``); :data:`TARGETS` describes each one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from batchgate.config import Destination, Rule, load_destinations, load_rules
from batchgate.session import prepare


@dataclass(frozen=True)
class TargetSpec:
    """A target table: where it is stored, its attribute columns and the cells an upload may carry."""

    table_name: str
    stored_as: str
    attributes: tuple[str, ...]
    cells: tuple[str, ...]


# The two targets of the town's loads and the upload cells that feed them.
TARGETS = {
    "trees": TargetSpec(
        "trees",
        "tree_stock",
        ("height", "leaf_type", "genus", "tree_code"),
        ("longitude", "latitude", "genus", "height", "leaf_type", "tree_code", "wkt"),
    ),
    "footways": TargetSpec(
        "footways",
        "footway_stock",
        ("highway", "name", "lit", "way_ref"),
        ("longitude", "latitude", "way_ref", "highway", "name", "lit", "wkt"),
    ),
}

# The cell columns of pre-split tree uploads, in stored order.
TREE_UPLOAD_CELLS = ("longitude", "latitude", "id_csv", "genus", "height", "leaf_type", "tree_code", "wkt")


class LoadFolder:
    """Lazily opened tables of one folder, plus the configuration read once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def target(self, table_name: str) -> DataFrame:
        return self.table(TARGETS[table_name].stored_as)

    @cached_property
    def destinations(self) -> list[Destination]:
        return load_destinations(self.table("load_targets"))

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.table("load_rules"))

    def lookups(self) -> dict[str, DataFrame]:
        """Lookup tables that rule conditions may name, registered as views."""
        genus = self.table("genus_list")
        genus.createOrReplaceTempView("genus_list")
        return {"genus_list": genus}

    def uploads(self) -> DataFrame:
        """One row per logged upload; retried log rows are identical copies."""
        return self.table("upload_log").dropDuplicates(["upload_id"])
