"""The check and import actions over every logged upload, pre-split or raw.

:class:`LoadRun` unifies both kinds of content into one record frame
(``upload_id``, ``row_no``, one text column per known cell), so structure
checks, staging, rules, key gates and merges are each one plan over all
uploads of all destinations, never a loop over uploads.
"""

from __future__ import annotations

import copy
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.config import SEPARATORS, Destination
from batchgate.operators import keys as K
from batchgate.operators import merge as M
from batchgate.operators import rules as R
from batchgate.operators.casting import cast_failures
from batchgate.operators.staging import by_destination, distinct_records, normalize_cells, stage_columns, staged_geometry
from batchgate.plans.storage import write_table
from batchgate.session import materialize, new_location
from batchgate.sources import delimited as D
from batchgate.sources.tables import TREE_UPLOAD_CELLS, LoadFolder

# Every cell an upload may carry, across both targets.
ALL_CELLS = ("longitude", "latitude", "genus", "height", "leaf_type", "tree_code", "wkt", "way_ref", "highway", "name", "lit")
LAYOUTS = {
    "trees": M.Layout("id", "geom", ("height", "leaf_type", "genus", "tree_code")),
    "footways": M.Layout("id", "geom", ("highway", "name", "lit", "way_ref")),
}


def written_counts(rows: DataFrame) -> DataFrame:
    """Per upload: how many rows it inserted (``_i``) and rewrote (``_u``)."""
    return rows.groupBy("upload_id").agg(F.count_if(F.col("action") == "I").alias("_i"), F.count_if(F.col("action") == "U").alias("_u"))


class LoadRun:
    """Shared derivations for the check and import actions of one folder."""

    cells: tuple[str, ...] = ALL_CELLS
    layouts: dict[str, M.Layout] = LAYOUTS

    def __init__(self, spark: SparkSession, folder: str | LoadFolder):
        self.src = folder if isinstance(folder, LoadFolder) else LoadFolder(spark, folder)
        self.spark = self.src.spark
        self.state: dict[str, DataFrame] = {}
        self.blocked: dict[int, bool] = {}
        self.only: DataFrame | None = None

    def at(self, state: dict[str, DataFrame], only: DataFrame, dests: list[Destination], blocked: dict[int, bool] | None = None) -> LoadRun:
        """This run for the uploads ``only`` of the destinations ``dests``, with some targets in another state.

        ``blocked`` says for some destinations whether their target repeats a key.
        """
        run = copy.copy(self)
        for name in ("target_key_blocked", "gate_facts"):
            run.__dict__.pop(name, None)
        run.state, run.only, run.dests, run.blocked = state, only, dests, blocked or {}
        return run

    # -- configuration -------------------------------------------------
    @cached_property
    def dests(self) -> list[Destination]:
        return self.src.destinations

    def dests_for(self, table: str | None = None, import_type: str | None = None) -> list[Destination]:
        return [d for d in self.dests if (table is None or d.table_name == table) and (import_type is None or d.import_type == import_type)]

    @cached_property
    def uploads(self) -> DataFrame:
        return self.src.uploads()

    @cached_property
    def lookups(self):
        return self.src.lookups()

    @cached_property
    def applicable(self) -> list[R.ApplicableRule]:
        return R.applicable_rules(self.spark, self.dests, self.src.rules, self.lookups)

    # -- raw files -----------------------------------------------------
    @cached_property
    def upload_lines(self) -> DataFrame:
        return self.src.table("upload_lines")

    @cached_property
    def parsed(self) -> DataFrame:
        """The records of raw files, headers included; stored, since headers, data and checks all read them."""
        return materialize(D.parse_records(D.lines_with_separator(self.upload_lines, self.uploads)))

    @cached_property
    def raw_headers(self) -> DataFrame:
        return D.header_records(self.parsed)

    @cached_property
    def raw_records(self) -> DataFrame:
        return D.data_records(self.parsed)

    @cached_property
    def malformed(self) -> DataFrame:
        return D.malformed_records(self.raw_records, self.raw_headers)

    @cached_property
    def audit(self) -> DataFrame:
        ids = self.upload_lines.select("upload_id").distinct()
        log = self.uploads.select("upload_id", "dest_id", "separator")
        base = ids.join(log, "upload_id", "left").join(self.raw_headers.select("upload_id", "header"), "upload_id", "left")
        known = [d.dest_id for d in self.dests]
        required = by_destination(self.dests, lambda d: F.array(*[F.lit(x) for x in dict.fromkeys((d.unique_id_field, *d.geometry_inputs, *d.target_fields))]))
        id_col = by_destination(self.dests, lambda d: F.lit(d.unique_id_field))
        geo = by_destination(self.dests, lambda d: F.array(*[F.lit(x) for x in d.geometry_inputs]) if d.geometry_inputs else F.array().cast("array<string>"))
        targets = by_destination(self.dests, lambda d: F.array(*[F.lit(x) for x in d.target_fields]))
        h = F.col("header")

        def has(names):
            return F.forall(names, lambda x: F.array_contains(h, x))

        no_dest = F.col("dest_id").isNull() | ~F.col("dest_id").isin(known)
        error = (
            F.when(no_dest, "no_destination")
            .when(~F.col("separator").isin(list(SEPARATORS)), "bad_separator")
            .when(h.isNull(), "no_header")
            .when(F.size(F.array_distinct(h)) < F.size(h), "repeated_column")
            .when(~F.array_contains(h, id_col), "missing_id_column")
            .when(~has(geo), "missing_geometry_columns")
            .when(~has(targets), "missing_target_fields")
        )
        req = F.when(no_dest, F.array().cast("array<string>")).otherwise(required)
        missing = F.when(h.isNotNull(), F.array_sort(F.filter(req, lambda x: ~F.array_contains(h, x))))
        extra = F.when(h.isNotNull(), F.filter(h, lambda x: ~F.array_contains(req, x)))
        out = base.select("upload_id", error.alias("error"), h.alias("header"), missing.alias("missing"), extra.alias("extra"))
        return out.select("upload_id", F.col("error").isNull().alias("ok"), "error", "header", "missing", "extra")

    # -- unified records -------------------------------------------------
    @cached_property
    def content(self) -> DataFrame:
        """Normalized records of every upload: pre-split cells and parsed raw files alike."""
        cells = distinct_records(self.src.table("tree_upload_rows"))
        tree = cells.select("upload_id", "row_no", *[F.col(c) if c in TREE_UPLOAD_CELLS else F.lit(None).cast("string").alias(c) for c in ALL_CELLS], F.lit("cells").alias("source"))
        return normalize_cells(tree, ALL_CELLS).unionByName(self.file_content)

    @cached_property
    def file_content(self) -> DataFrame:
        """Normalized records of raw files alone; stored, so that the long expressions of staging do not repeat the parsing."""
        raw = D.named_cells(self.raw_records, self.raw_headers, ALL_CELLS).withColumn("source", F.lit("file"))
        return materialize(normalize_cells(raw, ALL_CELLS))

    @cached_property
    def staged(self) -> DataFrame:
        """Records of uploads with a known destination, staged for it, with their geometry."""
        return materialize(self._staged())

    def _staged(self) -> DataFrame:
        log = self.uploads.select("upload_id", "dest_id").filter(F.col("dest_id").isin([d.dest_id for d in self.dests]))
        rec = self.content.join(log, "upload_id")
        return stage_columns(rec, self.dests, self.cells).withColumn("geom", staged_geometry(self.dests))

    def id_value(self):
        return by_destination(self.dests, lambda d: F.col(d.unique_id_field))

    def key_value(self):
        return by_destination(self.dests, lambda d: F.array(*[F.col(f) for f in d.duplicate_check_fields]))

    @cached_property
    def failures(self) -> DataFrame:
        return R.failure_rows(self.staged.drop("geom"), self.applicable, self.id_value(), self.lookups)

    def batches(self) -> DataFrame:
        """(upload_id, dest_id) of every upload with a known destination."""
        return self.uploads.select("upload_id", "dest_id").filter(F.col("dest_id").isin([d.dest_id for d in self.dests]))

    @cached_property
    def report(self) -> DataFrame:
        return R.rule_report(self.failures, R.applicable_rules_frame(self.spark, self.applicable), self.batches())

    # -- check action ----------------------------------------------------
    @cached_property
    def checks(self) -> DataFrame:
        """One row per upload: the first failing check (or ``checked``) and rule counts."""
        up = self.uploads.select("upload_id", "dest_id", "separator", "action", "login")
        known = [d.dest_id for d in self.dests]
        bad_structure = self.audit.filter(~F.col("ok")).select("upload_id").withColumn("_bad_structure", F.lit(True))
        malformed = self.malformed.select("upload_id").distinct().withColumn("_malformed", F.lit(True))
        ids = K.repeated_ids(self.staged, self.id_value()).select("upload_id").withColumn("_id_repeat", F.lit(True))
        n = self.content.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_n"))
        rep = self.report.groupBy("upload_id").agg(
            F.count(F.when(F.col("status") == "broken", 1)).alias("_broken"),
            F.count(F.when(F.col("status") == "error", 1)).alias("_errors"),
        )
        j = up
        for side in (bad_structure, malformed, ids, n, rep):
            j = j.join(side, "upload_id", "left")
        status = (
            F.when(~F.col("dest_id").isin(known), "no_destination")
            .when(~F.col("separator").isin(list(SEPARATORS)), "bad_separator")
            .when(F.coalesce("_bad_structure", F.lit(False)), "structure")
            .when(F.coalesce("_malformed", F.lit(False)), "malformed")
            .when(F.coalesce("_id_repeat", F.lit(False)), "id_not_unique")
            .otherwise("checked")
        )
        checked = status == "checked"
        broken = F.when(checked, F.coalesce("_broken", F.lit(0))).otherwise(0).cast("int")
        errors = F.when(checked, F.coalesce("_errors", F.lit(0))).otherwise(0).cast("int")
        out = j.select(
            "upload_id", "dest_id", "action", "login", status.alias("status"),
            F.coalesce("_n", F.lit(0)).cast("long").alias("n_records"),
            broken.alias("broken_rules"), errors.alias("rule_errors"),
        ).withColumn("valid", (F.col("status") == "checked") & (F.col("broken_rules") == 0) & (F.col("rule_errors") == 0))
        return materialize(out)

    # -- import gates ----------------------------------------------------
    def target(self, table: str) -> DataFrame:
        return self.state[table] if table in self.state else self.src.target(table)

    def shared_field(self, table: str) -> str | None:
        """A field that every lookup of stored rows of ``table`` compares, if no import can make a key repeat there.

        Uploads whose records differ in it cannot affect each other.
        """
        dests = self.dests_for(table)
        keys = {d.duplicate_check_fields for d in dests}
        if len(keys) != 1:
            return None
        key = keys.pop()
        updates = self.dests_for(table, "update")
        names = {d.unique_id_field for d in updates} or {key[0]}
        moves = any((set(key) - names) & set(d.target_fields) for d in updates)
        return names.pop() if len(names) == 1 and names <= set(key) and not moves else None

    @cached_property
    def target_key_blocked(self) -> dict[int, bool]:
        """Per destination: whether its target already repeats a business key (a small count on the driver)."""
        out: dict[tuple, bool] = {}
        res = {}
        for d in self.dests:
            k = (d.table_name, d.duplicate_check_fields)
            if d.dest_id in self.blocked:
                out[k] = self.blocked[d.dest_id]
            if k not in out:
                out[k] = K.target_key_repeats(self.target(d.table_name), d.duplicate_check_fields).limit(1).count() > 0
            res[d.dest_id] = out[k]
        return res

    def _per_table(self, make) -> DataFrame | None:
        parts = []
        for table in self.layouts:
            dests = self.dests_for(table)
            if dests:
                p = make(table, dests)
                if p is not None:
                    parts.append(p)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def staged_of(self, dests) -> DataFrame:
        rows = self.staged.filter(F.col("dest_id").isin([d.dest_id for d in dests]))
        return rows if self.only is None else rows.join(self.only.select("upload_id"), "upload_id", "left_semi")

    def keyed_of(self, dests) -> DataFrame:
        """Staged records whose keys and ids are written as the target's text form of them."""
        return self.staged_of(dests)

    def typed_of(self, dests) -> DataFrame:
        """Staged records with the values that a merge stores."""
        return self.staged_of(dests)

    @cached_property
    def fixed_facts(self) -> DataFrame:
        """Per upload: whether a cast fails, a geometry is of the wrong kind, or a key repeats; the target's rows do not matter."""

        def cast(table, dests):
            f = cast_failures(self.staged_of(dests), dests, self.target(table).schema)
            return f.filter("cast_failed").select("upload_id").distinct()

        kind = by_destination(self.dests, lambda d: F.lit(d.geometry_kind))
        wrong = self.staged.filter(F.col("geom").isNotNull() & (F.col("geom.kind") != kind)).select("upload_id").distinct()
        merging = [d for d in self.dests if d.import_type != "insert"]
        key = by_destination(merging, lambda d: F.array(*[F.col(f) for f in ([d.unique_id_field] if d.import_type == "update" else d.duplicate_check_fields)]))
        reps = K.batch_key_repeats(self.keyed_of(merging), key).select("upload_id").distinct() if merging else None
        return materialize(self._flagged({"_cast": self._per_table(cast), "_wrong_kind": wrong, "_batch_key": reps}))

    def _flagged(self, sides: dict[str, DataFrame | None]) -> DataFrame:
        """Each upload with one flag per name: whether that frame lists it."""
        base = (self.batches() if self.only is None else self.only).select("upload_id")
        for name, side in sides.items():
            if side is None:
                base = base.withColumn(name, F.lit(False))
            else:
                base = base.join(side.withColumn(name, F.lit(True)), "upload_id", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))
        return base

    @cached_property
    def gate_facts(self) -> DataFrame:
        """Per upload: whether the target already holds one of its keys, or lacks one of its ids."""

        def dup(table, dests):
            by_key: dict[tuple, list[Destination]] = {}
            for d in dests:
                if d.import_type == "insert":
                    by_key.setdefault(d.duplicate_check_fields, []).append(d)
            parts = [K.duplicate_ids(self.keyed_of(ds), self.target(table), key, by_destination(ds, lambda d: F.col(d.unique_id_field))) for key, ds in by_key.items()]
            return reduce(DataFrame.unionByName, parts) if parts else None

        def miss(table, dests):
            by_id: dict[str, list[Destination]] = {}
            for d in dests:
                if d.import_type == "update":
                    by_id.setdefault(d.unique_id_field, []).append(d)
            parts = [K.missing_ids(self.keyed_of(ds), self.target(table), field, F.col(field)) for field, ds in by_id.items()]
            return reduce(DataFrame.unionByName, parts) if parts else None

        found = {"_dups": self._per_table(dup), "_missing": self._per_table(miss)}
        return self._flagged({n: None if x is None else x.select("upload_id").distinct() for n, x in found.items()})

    def stamps(self) -> DataFrame:
        return M.stamps_of(self.uploads)

    def written(self, table: str, base_key: int | None = None) -> DataFrame | None:
        """Rows that each upload writes to ``table`` in its present state: upload_id and the table's columns.

        New rows are numbered from ``base_key`` on, by default the table's largest key.
        """
        layout, target, parts = self.layouts[table], self.target(table), []
        for kind, rows_of in (("insert", M.insert_rows), ("update", M.update_rows), ("upsert", M.upsert_rows)):
            dests = self.dests_for(table, kind)
            if dests:
                base = {} if kind == "update" else {"base_key": base_key}
                parts.append(rows_of(self.typed_of(dests), target, dests, layout, self.stamps(), **base).select("upload_id", *layout.columns))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def fixed_status(self, checks: DataFrame) -> DataFrame:
        """Import uploads with the first refusing gate, and later facts, that no stored row decides."""
        imports = checks.filter(F.col("action") == "import")
        j = imports.join(self.fixed_facts, "upload_id", "left")
        itype = by_destination(self.dests, lambda d: F.lit(d.import_type))
        bad_config = by_destination(self.dests, lambda d: F.lit(d.import_type in ("insert", "upsert") and not d.key_within_target_fields))

        def g(c):
            return F.coalesce(F.col(c), F.lit(False))

        status = (
            F.when(F.col("status") != "checked", F.col("status"))
            .when(F.col("rule_errors") > 0, "rule_error")
            .when(F.col("broken_rules") > 0, "rules_failed")
            .when(F.col("login").isNull(), "no_login")
            .when(bad_config, "bad_config")
        )
        return j.select(
            "upload_id", "dest_id", itype.alias("import_type"), status.alias("fixed_status"),
            g("_cast").alias("cast_failed"), g("_wrong_kind").alias("wrong_kind"), g("_batch_key").alias("batch_key_repeats"),
        )

    def judged(self, fixed: DataFrame) -> DataFrame:
        """Import uploads with the fixed status ``fixed`` and their status against this run's targets."""
        key_blocked = by_destination(self.dests, lambda d: F.lit(self.target_key_blocked[d.dest_id]))
        status = (
            F.when(F.col("fixed_status").isNotNull(), F.col("fixed_status"))
            .when(key_blocked, "target_key_not_unique")
            .when((F.col("import_type") == "insert") & F.col("_dups"), "duplicates")
            .when((F.col("import_type") == "update") & F.col("_missing"), "missing_ids")
            .when(F.col("cast_failed"), "cast_failed")
            .when(F.col("wrong_kind"), "wrong_kind")
            .when((F.col("import_type") != "insert") & F.col("batch_key_repeats"), "batch_key_not_unique")
            .otherwise("imported")
        )
        return fixed.join(self.gate_facts, "upload_id", "left").withColumn("status", status).drop("_dups", "_missing")

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every import upload judged alone against the starting targets."""
        judged = materialize(self.judged(self.fixed_status(self.checks)))
        accepted = self.at({}, judged.filter(F.col("status") == "imported"), self.dests)
        rows = [w.select("upload_id", f"{M.META}.action") for w in map(accepted.written, self.layouts) if w is not None]
        if rows:
            counts = written_counts(reduce(DataFrame.unionByName, rows))
        else:
            counts = judged.select("upload_id", F.lit(0).alias("_i"), F.lit(0).alias("_u"))
        out = judged.join(counts, "upload_id", "left")
        return out.select(
            "upload_id", "dest_id", "import_type", "status",
            F.coalesce("_i", F.lit(0)).cast("long").alias("inserted"),
            F.coalesce("_u", F.lit(0)).cast("long").alias("updated"),
        )

    # -- footway files -------------------------------------------------
    def clean_files(self, table: str) -> DataFrame:
        """Raw uploads of ``table`` that pass the header audit and have no malformed record."""
        ids = [d.dest_id for d in self.dests_for(table)]
        ok = self.audit.filter("ok").select("upload_id")
        return (
            self.uploads.filter(F.col("dest_id").isin(ids)).select("upload_id", "dest_id")
            .join(ok, "upload_id", "left_semi")
            .join(self.malformed.select("upload_id"), "upload_id", "left_anti")
        )

    def file_staged(self, table: str) -> DataFrame:
        return self.staged.filter(F.col("source") == "file").join(self.clean_files(table).select("upload_id"), "upload_id", "left_semi")


# -- jobs ------------------------------------------------------------------

def read_upload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw uploaded files parsed into records of text cells, honouring each upload's separator and quotes."""
    run = LoadRun(spark, folder)
    return D.read_upload_files(run.upload_lines, run.uploads)


def audit_upload_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw file's header against its destination: verdict, first error, missing and extra names."""
    return LoadRun(spark, folder).audit


def malformed_upload_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of raw files whose field count differs from the header's, and header-only files."""
    return LoadRun(spark, folder).malformed


def upload_header_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files grouped by separator and exact header, so each group can be read together."""
    run = LoadRun(spark, folder)
    h = run.audit.filter(F.col("header").isNotNull()).select("upload_id", "header")
    log = run.uploads.select("upload_id", "separator")
    return h.join(log, "upload_id").groupBy("separator", "header").agg(
        F.count(F.lit(1)).alias("n_uploads"), F.array_sort(F.collect_list("upload_id")).alias("upload_ids")
    )


def check_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The check action on every upload: structure, staging, id uniqueness and rule report; writes no target.

    The rule report behind the counts is kept as a side table in the work folder.
    """
    run = LoadRun(spark, folder)
    run.report = write_table(run.report, new_location(spark, "check-rule-report"))
    return run.checks.select("upload_id", "dest_id", "status", "n_records", "broken_rules", "rule_errors", "valid")


def upload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every import upload judged alone against the starting targets: refusing gate or rows written."""
    return LoadRun(spark, folder).outcomes


def outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Import uploads per destination and outcome, with the rows they would write."""
    o = LoadRun(spark, folder).outcomes
    return o.groupBy("dest_id", "status").agg(
        F.count(F.lit(1)).alias("n_uploads"), F.sum("inserted").cast("long").alias("inserted"), F.sum("updated").cast("long").alias("updated")
    )


def quarantine_refused_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of refused pre-split tree uploads, with the refusal and the rules it breaks; written as a table."""
    run = LoadRun(spark, folder)
    refused = run.outcomes.filter(F.col("status") != "imported").select("upload_id", "status")
    rec = run.content.filter(F.col("source") == "cells").select("upload_id", "row_no").join(refused, "upload_id")
    codes = run.failures.groupBy("upload_id", "row_no").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    out = rec.join(codes, ["upload_id", "row_no"], "left").select(
        "upload_id", "row_no", "status", F.coalesce(F.col("codes"), F.array().cast("array<string>")).alias("codes")
    )
    path = new_location(spark, "quarantine")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _footway_files(spark: SparkSession, folder: str) -> LoadRun:
    """A run over raw footway files that never reads the pre-split tree uploads."""
    run = LoadRun(spark, folder)
    run.dests = run.dests_for("footways")
    run.content = run.file_content
    return run


def footway_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Broken and unevaluable rules of clean raw footway files, as the tree rule report gives them."""
    run = _footway_files(spark, folder)
    clean = run.clean_files("footways")
    f = run.failures.join(clean.select("upload_id"), "upload_id", "left_semi")
    return R.rule_report(f, R.applicable_rules_frame(spark, run.applicable), clean)


def footway_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Id uniqueness, duplicate and missing-id counts of clean raw footway files against footway_stock."""
    run = _footway_files(spark, folder)
    clean = run.clean_files("footways")
    st = run.file_staged("footways")
    target = run.target("footways")
    uniq = K.unique_id_check(st, F.col("way_ref"), clean)
    dup = K.id_list_summary(K.duplicate_ids(st, target, ("way_ref",), F.col("way_ref")), clean, "duplicate_count", "_d")
    miss = K.id_list_summary(K.missing_ids(st, target, "way_ref", F.col("way_ref")), clean, "missing_count", "_m")
    return uniq.select("upload_id", "is_unique").join(dup.drop("_d"), "upload_id").join(miss.drop("_m"), "upload_id")


def footway_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each clean raw footway upsert file would write alone to footway_stock."""
    run = _footway_files(spark, folder)
    dests = run.dests_for("footways", "upsert")
    st = run.file_staged("footways").filter(F.col("dest_id").isin([d.dest_id for d in dests]))
    reps = K.repeated_ids(st, F.col("way_ref")).select("upload_id")
    st = st.join(reps, "upload_id", "left_anti")
    rows = M.upsert_rows(st, run.target("footways"), dests, LAYOUTS["footways"], run.stamps())
    return rows.select("upload_id", F.col("row_no").alias("record_no"), *LAYOUTS["footways"].columns)


def wrong_geometry_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose valid WKT is of another kind than the destination's geometry column accepts."""
    run = LoadRun(spark, folder)
    wkt_dests = run.dests = [d for d in run.dests if d.geometry_source == "wkt"]
    ids = [d.dest_id for d in wkt_dests]
    clean_raw = run.audit.filter("ok").select("upload_id")
    foot_dests = [d.dest_id for d in run.dests_for("footways")]
    st = run.staged.filter(F.col("dest_id").isin(ids))
    cells = st.filter(F.col("source") == "cells")
    raw = st.filter((F.col("source") == "file") & F.col("dest_id").isin(foot_dests)).join(clean_raw, "upload_id", "left_semi")
    kind = by_destination(wkt_dests, lambda d: F.lit(d.geometry_kind))
    both = cells.unionByName(raw)
    return both.filter(F.col("geom").isNotNull() & (F.col("geom.kind") != kind)).select(
        "upload_id", "row_no", F.col("geom.kind").alias("kind"), kind.alias("expected")
    )
