"""Importing uploads while the log and their contents arrive as streams.

Three streams land new log rows, cells and lines exactly once, in any order.
An upload waits there until its place in the order of arrival is certain and its
content is complete; then all uploads before the first that still waits are
released together and replayed against the state that earlier releases left.

Nothing that comes later can belong before a released upload: the log grows in
order of submission, and no upload is received before it is submitted.  So the
uploads received before the newest submission are all known.  Content is
complete when its positions have no gap and the log has gone on for ``settled``
since it arrived; after ``patience`` an upload is taken as it is.

A release first stores which uploads it holds, then every step of their replay.
A stream that was stopped goes on with the first missing table, on the same
location, and applies no upload twice.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.times import micros
from batchgate.plans.loads import LoadRun
from batchgate.plans.replay import Replay, version_of
from batchgate.plans.storage import is_stored, stored
from batchgate.session import work_dir
from batchgate.sources.tables import LoadFolder
from batchgate.streaming.reports import run_to_end, stream_table

#: The arriving tables and the column that numbers an upload's content from 1.
CONTENTS = {"tree_upload_rows": "row_no", "upload_lines": "line_no"}
LOG = "upload_log"


class LandedFolder(LoadFolder):
    """A load folder that shows only the uploads of ``log``, with the targets in a later state."""

    def __init__(self, spark: SparkSession, folder: str, landed: dict[str, DataFrame], log: DataFrame, targets: dict[str, DataFrame]):
        super().__init__(spark, folder)
        self.landed, self.log, self.targets = landed, log, targets

    def table(self, name: str) -> DataFrame:
        if name == LOG:
            return self.log
        if name in CONTENTS:
            return self.landed[name].join(self.log.select("upload_id"), "upload_id", "left_semi")
        return super().table(name)

    def target(self, table_name: str) -> DataFrame:
        return self.targets[table_name] if table_name in self.targets else super().target(table_name)


class ImportStream:
    """The imports of a folder whose log and contents still grow, with everything applied kept under ``location``."""

    def __init__(
        self, spark: SparkSession, folder: str, location: str,
        settled: timedelta = timedelta(hours=1), patience: timedelta = timedelta(days=7),
    ):
        self.spark, self.folder, self.location = spark, folder.rstrip("/"), location.rstrip("/")
        self.settled, self.patience = settled, patience
        self.source = LoadFolder(spark, folder)
        self.releases: list[Replay] = []
        while is_stored(spark, f"{self._release(len(self.releases) + 1)}/log"):
            self._apply()

    def _release(self, number: int) -> str:
        return f"{self.location}/release-{number:06d}"

    @cached_property
    def schemas(self) -> dict:
        return {name: self.source.table(name).schema for name in (LOG, *CONTENTS)}

    def land(self) -> None:
        """Take in all files that are new since the last time, each row exactly once."""
        for name, schema in self.schemas.items():
            rows = stream_table(self.spark, self.folder, name, schema)
            run_to_end(rows.writeStream.format("parquet").option("path", f"{self.location}/landed/{name}"), f"{self.location}/checkpoint/{name}")

    def _landed(self, name: str) -> DataFrame:
        path = f"{self.location}/landed/{name}"
        if not is_stored(self.spark, path):
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(path)

    def waiting(self) -> DataFrame:
        """Landed uploads that no release holds yet, one row each."""
        log = self._landed(LOG).dropDuplicates(["upload_id"])
        for n in range(1, len(self.releases) + 1):
            log = log.join(self.spark.read.parquet(f"{self._release(n)}/log").select("upload_id"), "upload_id", "left_anti")
        return log

    def _ready(self, waiting: DataFrame) -> DataFrame:
        """The uploads of ``waiting`` that come before the first one that must still wait."""
        whole = None
        for name, position in CONTENTS.items():
            rows = self._landed(name).join(waiting.select("upload_id"), "upload_id", "left_semi")
            counted = rows.groupBy("upload_id").agg((F.count_distinct(position) == F.max(position)).alias("whole"))
            whole = counted if whole is None else whole.unionByName(counted)
        newest = self._landed(LOG).agg(F.max(micros(F.col("submitted_at")))).first()[0] or 0
        at, seconds = micros(F.col("received_at")), 1_000_000
        soon = at >= newest - int(self.settled.total_seconds() * seconds)
        partial = ~F.coalesce("whole", F.lit(False)) & (at >= newest - int(self.patience.total_seconds() * seconds))
        held = waiting.join(whole, "upload_id", "left").where(soon | partial).agg(F.min(at)).first()[0]
        return waiting if held is None else waiting.where(at < held)

    def release(self, ended: bool = False) -> bool:
        """Apply the uploads that need not wait any more, or all if the streams have ``ended``; False if there are none."""
        waiting = self.waiting()
        ready = waiting if ended else self._ready(waiting)
        if not ready.limit(1).count():
            return False
        stored(self.spark, f"{self._release(len(self.releases) + 1)}/log", lambda: ready)
        self._apply()
        return True

    def _apply(self) -> None:
        place = self._release(len(self.releases) + 1)
        log = self.spark.read.parquet(f"{place}/log")
        landed = {name: self._landed(name) for name in CONTENTS}
        run = LoadRun(self.spark, LandedFolder(self.spark, self.folder, landed, log, self.tables()))
        before = self.outcomes().agg(F.max("seq")).first()[0] or 0
        replay = Replay(run, f"{place}/replay", before)
        for name in run.layouts:
            replay.table(name)
        replay.outcomes.count()
        self.releases.append(replay)

    def tables(self) -> dict[str, DataFrame]:
        """The targets after the last release; none before the first."""
        return {name: self.releases[-1].table(name) for name in self.releases[-1].run.layouts} if self.releases else {}

    def table(self, name: str) -> DataFrame:
        """The rows of one target as they are now."""
        return self.tables().get(name, self.source.target(name))

    def outcomes(self) -> DataFrame:
        """One row for each applied import upload: place in the order of arrival, status, numbers of written rows."""
        out = self.spark.createDataFrame([], "upload_id string, seq long, dest_id int, status string, inserted long, updated long")
        for replay in self.releases:
            out = out.unionByName(replay.outcomes)
        return out


def streamed(spark: SparkSession, folder: str) -> ImportStream:
    """The folder's present files taken in as streams to their end, stopped and started again on the way."""
    location = f"{work_dir(spark).rstrip('/')}/stream-{version_of(spark, folder)}"
    first = ImportStream(spark, folder, location)
    first.land()
    first.release()
    again = ImportStream(spark, folder, location)
    again.land()
    again.release(ended=True)
    return again


def stream_upload_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after every upload was imported from the streams of log rows and contents."""
    return streamed(spark, folder).table("trees")


def stream_upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each import upload's place, status and numbers of written rows, as the streams brought it."""
    return streamed(spark, folder).outcomes()
