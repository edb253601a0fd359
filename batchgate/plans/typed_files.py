"""Importing delimited files into a configured table with typed columns.

``asset_targets`` names the table and how each kind of file loads into it; the
stored table itself gives the columns and their types.  ``lamp_files`` holds
whole files.  They are judged and applied in order of arrival, each against the
state that its predecessors left.

The replay of :mod:`batchgate.plans.replay` applies them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.config import Destination, Rule, load_destinations, load_rules
from batchgate.operators import merge as M
from batchgate.operators.casting import cast_value
from batchgate.operators.staging import normalize_cells
from batchgate.plans.loads import LoadRun
from batchgate.plans.replay import Replay
from batchgate.session import materialize, new_location
from batchgate.sources import delimited as D
from batchgate.sources.tables import LoadFolder


class FileFolder(LoadFolder):
    """A folder whose uploads are whole delimited files."""

    @cached_property
    def destinations(self) -> list[Destination]:
        return load_destinations(self.table("asset_targets"))

    @cached_property
    def rules(self) -> list[Rule]:
        return load_rules(self.table("asset_rules"))

    def lookups(self) -> dict[str, DataFrame]:
        return {}

    def target(self, table_name: str) -> DataFrame:
        """The stored table of a target: ``lamps`` is stored as ``lamp_stock``."""
        return self.table(f"{table_name.removesuffix('s')}_stock")

    def uploads(self) -> DataFrame:
        return self.table("lamp_files").drop("content").withColumn("action", F.lit("import"))


class FileRun(LoadRun):
    """The gates and merges for files of one target table, with keys and changes compared by cast values."""

    def __init__(self, spark: SparkSession, folder: str, table: str):
        super().__init__(spark, FileFolder(spark, folder))
        self.table_name = table
        first = self.dests[0]
        fixed = (first.primary_key, first.geometry_column, M.META)
        self.types = {f.name: f.dataType for f in self.target(table).schema if f.name not in fixed}
        names = tuple(self.types)
        self.layouts = {table: M.Layout(*fixed[:2], names, tuple(t.simpleString() for t in self.types.values()))}
        self.cells = tuple(dict.fromkeys(["longitude", "latitude", "wkt", *names, *(c for d in self.dests for c in d.staged_columns)]))

    @cached_property
    def dests(self) -> list[Destination]:
        return [d for d in self.src.destinations if d.table_name == self.table_name]

    @cached_property
    def upload_lines(self) -> DataFrame:
        lines = self.src.table("lamp_files").select("upload_id", F.posexplode(F.split("content", "\n")).alias("_at", "line"))
        return lines.select("upload_id", (F.col("_at") + 1).cast("long").alias("line_no"), "line")

    @cached_property
    def content(self) -> DataFrame:
        return materialize(normalize_cells(D.named_cells(self.raw_records, self.raw_headers, self.cells), self.cells))

    def _staged(self) -> DataFrame:
        return super()._staged().withColumn("_cast", F.struct(*[cast_value(F.col(c), t)[0].alias(c) for c, t in self.types.items()]))

    def _with(self, dests, value_of) -> DataFrame:
        rows = self.staged_of(dests)
        return rows.select(*[value_of(c).alias(c) if c in self.types else F.col(c) for c in rows.columns if c != "_cast"])

    def keyed_of(self, dests) -> DataFrame:
        """Values as the text of their cast; one that does not cast is marked, so that it equals no stored value."""

        def text(c: str) -> Column:
            own = F.col(c) if isinstance(self.types[c], T.StringType) else F.concat(F.lit("not cast: "), F.col(c))
            return F.coalesce(F.col(f"_cast.{c}").cast("string"), own)

        return self._with(dests, text)

    def typed_of(self, dests) -> DataFrame:
        return self._with(dests, lambda c: F.col(f"_cast.{c}"))


def import_files(spark: SparkSession, folder: str, table: str, location: str | None = None) -> Replay:
    """All files for ``table`` applied in order of arrival; a refused file changes nothing.

    Every step is stored under ``location`` (by default a new one); given again, a stopped import goes on there.
    """
    return Replay(FileRun(spark, folder, table), location or new_location(spark, f"import-{table}"))


def import_typed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored street lamps after every file was imported in order of arrival."""
    return import_files(spark, folder, "lamps").table("lamps")


def typed_import_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each lamp file's place in the order of arrival, its status and the numbers of lamps it wrote."""
    return import_files(spark, folder, "lamps").outcomes


def typed_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Every target-field cell of well-formed lamp files that does not read as its column's type."""
    run = FileRun(spark, folder, "lamps")
    sound = run.audit.where("ok").select("upload_id").join(run.malformed, "upload_id", "left_anti")
    cells = []
    for name, kind in run.types.items():
        dests = [d.dest_id for d in run.dests if name in d.target_fields]
        bad = F.col("dest_id").isin(dests) & F.col(name).isNotNull() & F.col(f"_cast.{name}").isNull()
        shown = kind.simpleString().removesuffix("_ntz")
        cells.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), F.lit(shown).alias("type_name"), F.col(name).alias("value"))))
    listed = run.staged.join(sound, "upload_id", "left_semi").select("upload_id", F.col("row_no").alias("record_no"), F.inline(F.array_compact(F.array(*cells))))
    return listed.select("upload_id", "record_no", "column_name", "type_name", "value")
