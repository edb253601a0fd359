"""Ordered replay of uploads: every import applied in order of arrival against the state its predecessors left.

Uploads are not applied one by one.  Whether an upload is accepted depends, of
all stored rows, only on which keys exist, so a table of keys decides all
verdicts first (:mod:`batchgate.operators.existence`).  Then one pass over the
records of the accepted uploads gives every row as each upload left it
(:mod:`batchgate.operators.fold`).  Row data is read equally often however many
uploads follow each other.

Where a table's keys have no field in common, or an import may change a stored
key, keys alone cannot decide.  The uploads of such a table are applied in turn.

Every step is a table under the replay's location, written whole or not at
all.  Run again on the same location, a stopped replay goes on with the first
missing table, and applies nothing twice.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.functions.times import micros
from batchgate.operators import existence
from batchgate.operators import merge as M
from batchgate.operators.fold import ordered_writes
from batchgate.operators.numbering import number_within, offsets_by_order
from batchgate.plans.loads import LoadRun, written_counts
from batchgate.plans.storage import stored, write_table
from batchgate.session import new_location, work_dir
from batchgate.sources.tables import TARGETS

#: Bits of a new row's provisional id that hold its rank within its upload.
RANK_BITS = 32
#: Microseconds of the log that are numbered together.
HOUR = 3_600_000_000
#: Part of a stored replay's name; another number makes stored results of earlier logic unused.
REVISION = 2


class Replay:
    """The imports of ``run`` applied in order of arrival, with every step stored under ``location``.

    The uploads are numbered from ``after`` + 1 on.
    """

    def __init__(self, run: LoadRun, location: str, after: int = 0):
        self.run, self.spark, self.location, self.after = run, run.spark, location.rstrip("/"), after
        self._written: dict[str, DataFrame | None] = {}

    def _stored(self, name: str, make) -> DataFrame:
        return stored(self.spark, f"{self.location}/{name}", make)

    @cached_property
    def plan(self) -> DataFrame:
        """Each import upload: its place in order of arrival, and what no stored row decides."""
        return self._stored("plan", self._plan)

    def _plan(self) -> DataFrame:
        run = self.run
        imports = run.uploads.where("action = 'import'").select("upload_id", micros(F.col("received_at")).alias("_at"))
        seq = number_within(imports, [], "_at", "seq", HOUR, ties=["upload_id"]).drop("_at").withColumn("seq", F.col("seq") + self.after)
        return run.fixed_status(run.checks).join(seq, "upload_id")

    def _open(self, table: str) -> DataFrame:
        """Uploads for ``table`` that only stored rows can still refuse."""
        ids = [d.dest_id for d in self.run.dests_for(table)]
        writes = ~F.col("cast_failed") & ~F.col("wrong_kind") & ~F.col("batch_key_repeats")
        return self.plan.where(F.col("dest_id").isin(ids) & F.col("fixed_status").isNull()).withColumn("writes", writes)

    def _reachable(self, table: str) -> DataFrame:
        """The stored rows that an upload can look up."""
        start, field = self.run.target(table), self.run.shared_field(table)
        if field is None:
            return start

        def value(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_key", F.coalesce(F.col(field).cast("string"), F.lit("")))

        sought = value(self.run.keyed_of(self.run.dests_for(table))).select("_key").distinct()
        return value(start).join(sought, "_key", "left_semi").drop("_key")

    def written(self, table: str) -> DataFrame | None:
        """All rows written to ``table``: ``upload_id``, ``seq`` and the row as the upload left it; None without open uploads."""
        if table not in self._written:
            some = self._open(table).limit(1).count() > 0
            in_turn = self.run.shared_field(table) is None
            self._written[table] = (self._in_turn(table) if in_turn else self._at_once(table)) if some else None
        return self._written[table]

    def verdicts(self, table: str) -> DataFrame:
        """``upload_id``, ``seq`` and ``status`` of the open uploads for ``table``, decided by keys alone."""
        run, dests, open_ = self.run, self.run.dests_for(table), self._open(table)
        key, field = dests[0].duplicate_check_fields, run.shared_field(table)

        def keep(name, make):
            return self._stored(f"{table}-{name}", make)

        def claimed():
            return existence.key_claims(run.keyed_of(dests).join(open_.select("upload_id", "seq", "writes"), "upload_id"), dests, key, field)

        def judged():
            claims = keep("claims", claimed)
            first = existence.first_seen(claims, existence.stored_tokens(run.target(table), key, field), keep)
            # No import makes a key repeat, so the start decides for all uploads whether one does.
            at = run.at({}, open_, dests, run.target_key_blocked)
            at.gate_facts = existence.gate_facts(claims, first).join(open_.select("seq", "upload_id"), "seq").drop("seq")
            return at.judged(open_).select("upload_id", "seq", "status")

        return keep("verdicts", judged)

    def _at_once(self, table: str) -> DataFrame:
        run, dests, layout = self.run, self.run.dests_for(table), self.run.layouts[table]
        accepted = self.verdicts(table).where("status = 'imported'").select("upload_id", "seq")

        def rows():
            records = run.typed_of(dests).join(accepted, "upload_id").join(run.stamps(), "upload_id")
            return ordered_writes(records, self._reachable(table), dests, layout, run.shared_field(table), M.max_key(run.target(table), layout))

        return self._stored(f"{table}-written", rows)

    def _in_turn(self, table: str) -> DataFrame:
        """Apply one upload after another; each step stores only the rows it wrote."""
        run, layout, start = self.run, self.run.layouts[table], self.run.target(table)
        base_key = M.max_key(start, layout)
        key, new = F.col(layout.primary_key), F.col(f"{M.META}.action") == "I"
        nothing = start.where(F.lit(False)).select(F.lit("").alias("upload_id"), *layout.columns, F.lit(0).cast("long").alias("seq"))
        state, parts = start, [nothing]
        for upload in self._open(table).select("seq", "dest_id").orderBy("seq").toLocalIterator():
            n, dests = upload.seq, [d for d in run.dests if d.dest_id == upload.dest_id]
            ready = self._open(table).where(F.col("seq") == n)

            def verdict(state=state, ready=ready, dests=dests):
                return run.at({table: state}, ready, dests).judged(ready).select("upload_id", "seq", "status")

            accepted = self._stored(f"{table}-verdicts/upload-{n:09d}", verdict).where("status = 'imported'")
            if not accepted.limit(1).count():
                continue

            def rows(state=state, accepted=accepted, dests=dests, n=n):
                out = run.at({table: state}, accepted, dests).written(table, base_key).withColumn("seq", F.lit(n).cast("long"))
                provisional = F.when(new, key + F.shiftleft("seq", RANK_BITS)).otherwise(key)
                return out.withColumn(layout.primary_key, provisional)

            parts.append(self._stored(f"{table}-written/upload-{n:09d}", rows))
            state = self._with_written(start, reduce(DataFrame.unionByName, parts), layout)
        return self._numbered(reduce(DataFrame.unionByName, parts), table)

    @staticmethod
    def _with_written(start: DataFrame, written: DataFrame, layout: M.Layout) -> DataFrame:
        """``start`` with each written row as its last upload left it."""
        newest = written.groupBy(layout.primary_key).agg(F.max_by(F.struct(*layout.columns), "seq").alias("_row"))
        kept = start.join(written.select(layout.primary_key), layout.primary_key, "left_anti").select(*layout.columns)
        return kept.unionByName(newest.select("_row.*"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Each import upload's place, status and numbers of written rows."""
        return self._stored("outcomes", self._outcomes)

    def _outcomes(self) -> DataFrame:
        written = {t: w for t in self.run.layouts if (w := self.written(t)) is not None}
        out = self.plan.select("upload_id", "seq", F.col("dest_id").cast("int"), "fixed_status")
        if written:
            in_turn = {t: "/upload-*" if self.run.shared_field(t) is None else "" for t in written}
            verdicts = [self.spark.read.parquet(f"{self.location}/{t}-verdicts{parts}").drop("seq") for t, parts in in_turn.items()]
            counts = written_counts(reduce(DataFrame.unionByName, [w.select("upload_id", f"{M.META}.action") for w in written.values()]))
            out = out.join(reduce(DataFrame.unionByName, verdicts), "upload_id", "left").join(counts, "upload_id", "left")
        else:
            out = out.select("*", F.lit(None).cast("string").alias("status"), F.lit(0).alias("_i"), F.lit(0).alias("_u"))
        return out.select(
            "upload_id", "seq", "dest_id", F.coalesce("fixed_status", "status").alias("status"),
            F.coalesce("_i", F.lit(0)).cast("long").alias("inserted"), F.coalesce("_u", F.lit(0)).cast("long").alias("updated"),
        )

    def _numbered(self, rows: DataFrame, table: str) -> DataFrame:
        """``rows`` with provisional ids made consecutive in order of arrival."""
        layout = self.run.layouts[table]
        base_key = M.max_key(self.run.target(table), layout)
        inserts = rows.where(f"{M.META}.action = 'I'").groupBy(F.col("seq").alias("_by")).agg(F.count("*").alias("_n"))
        offsets = offsets_by_order(inserts, "_by", "_n", "_offset").drop("_n")
        key = F.col(layout.primary_key)
        beyond = key - base_key
        rank = beyond.bitwiseAND(F.lit((1 << RANK_BITS) - 1))
        by = F.when(beyond > 0, F.shiftright(beyond, RANK_BITS))
        joined = rows.withColumn("_by", by).join(offsets, "_by", "left")
        return joined.withColumn(layout.primary_key, F.when(beyond > 0, base_key + F.col("_offset") + rank).otherwise(key)).drop("_by", "_offset")

    def table(self, table: str) -> DataFrame:
        """The rows of ``table`` after the last upload."""
        return self._stored(table, lambda: self._final(table))

    def _final(self, table: str) -> DataFrame:
        start, written, layout = self.run.target(table), self.written(table), self.run.layouts[table]
        if written is None:
            return start
        return self._with_written(start, written, layout)

    @cached_property
    def affected(self) -> DataFrame:
        """Each row that an upload inserted (I) or rewrote (U): upload_id, table_name, id, action."""
        return self._stored("affected", self._affected)

    def _affected(self) -> DataFrame:
        parts = [self.spark.createDataFrame([], "upload_id string, table_name string, id long, action string")]
        for table, layout in self.run.layouts.items():
            if self.written(table) is not None:
                parts.append(self.written(table).select("upload_id", F.lit(table).alias("table_name"), F.col(layout.primary_key).alias("id"), f"{M.META}.action"))
        return reduce(DataFrame.unionByName, parts)


def version_of(spark: SparkSession, folder: str) -> str:
    """A name for the present files of the replay's input tables."""
    tables = ["load_targets", "load_rules", "genus_list", "upload_log", "tree_upload_rows", "upload_lines"]
    total = 0
    for name in [*tables, *(t.stored_as for t in TARGETS.values())]:
        files = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        ).distinct()
        total = (total * 31 + (files.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0)) % (1 << 64)
    return f"{REVISION}-{total:016x}"


def replayed(spark: SparkSession, folder: str) -> Replay:
    """The replay of ``folder``'s present files, stored in the work folder.

    A finished replay is read from its tables, a stopped one goes on where it
    stopped, and changed input files begin a new one.
    """
    return Replay(LoadRun(spark, folder), f"{work_dir(spark).rstrip('/')}/replay-{version_of(spark, folder)}")


def replay_upload_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees after every import upload was applied in arrival order."""
    return replayed(spark, folder).table("trees")


def import_footway_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stored footways after every import upload, raw footway files included, was applied in arrival order."""
    return replayed(spark, folder).table("footways")


def replay_upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each import upload's position, status and written row counts as judged during the ordered replay."""
    return replayed(spark, folder).outcomes


def replay_affected_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The target rows each applied upload inserted or rewrote during the replay."""
    return replayed(spark, folder).affected


def versions(replay: Replay, table: str) -> DataFrame:
    """Every state that each row of ``table`` had during the replay, numbered from 1, and what set it from when to when.

    The state at the start has no upload, action or beginning; the last state has no end.
    """
    layout = replay.run.layouts[table]
    received = replay.run.uploads.select("upload_id", F.col("received_at").alias("valid_from"))
    states = replay.run.target(table).withColumn("seq", F.lit(0).cast("long"))
    written = replay.written(table)
    if written is not None:
        written = written.join(received, "upload_id").withColumn("action", F.col(f"{M.META}.action"))
        states = states.unionByName(written, allowMissingColumns=True)
    else:
        states = states.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("upload_id", "string"), ("action", "string"), ("valid_from", "timestamp_ntz"))])
    history = Window.partitionBy(layout.primary_key).orderBy("seq")
    return states.select(
        layout.primary_key, F.row_number().over(history).alias("version"), "upload_id", "action", "valid_from",
        F.lead("valid_from").over(history).alias("valid_to"), layout.geometry_column, *layout.attributes,
    )


def tree_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each stored tree had during the ordered replay, written as a table."""
    return write_table(versions(replayed(spark, folder), "trees"), new_location(spark, "tree-versions"))


def login_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per login: uploads sent, checked, imported and refused, and the rows they wrote in the replay."""
    uploads = LoadRun(spark, folder).uploads.select("upload_id", "login", "action")
    o = replayed(spark, folder).outcomes.select("upload_id", "status", "inserted", "updated")
    j = uploads.join(o, "upload_id", "left")
    is_import = F.coalesce(F.col("action") == "import", F.lit(False))
    return j.groupBy("login").agg(
        F.count(F.lit(1)).cast("long").alias("n_uploads"),
        F.count(F.when(~is_import, 1)).cast("long").alias("n_checks"),
        F.count(F.when(is_import & (F.col("status") == "imported"), 1)).cast("long").alias("n_imported"),
        F.count(F.when(is_import & (F.col("status") != "imported"), 1)).cast("long").alias("n_refused"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("inserted"),
        F.coalesce(F.sum("updated"), F.lit(0)).cast("long").alias("updated"),
    )
