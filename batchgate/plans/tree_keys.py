"""Key checks, change detection and per-upload merges of tree uploads against ``tree_stock``.

Each upload is judged or applied alone against the stored table as given.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.functions.times import to_second
from batchgate.operators import keys as K
from batchgate.operators import merge as M
from batchgate.operators.key_search import key_candidates
from batchgate.operators.nearby import nearest_within
from batchgate.operators.staging import by_destination, stage_columns
from batchgate.plans.tree_uploads import TREE_CELLS, TreeBatch
from batchgate.session import materialize
from batchgate.sources.tables import LoadFolder

TREE_LAYOUT = M.Layout("id", "geom", ("height", "leaf_type", "genus", "tree_code"))
FOOTWAY_LAYOUT = M.Layout("id", "geom", ("highway", "name", "lit", "way_ref"))
#: A new tree this close to a stored one is probably the same tree.
NEARBY_METRES = 5.0


class TreeLoads(TreeBatch):
    """Tree uploads with their geometry, stamps and the stored trees."""

    @cached_property
    def target(self) -> DataFrame:
        return self.src.target("trees")

    @cached_property
    def records(self) -> DataFrame:
        """Staged records with their built geometry."""
        return self.staged.withColumn("geom", self.built_geometry())

    def dests_of(self, import_type: str):
        return [d for d in self.tree_destinations if d.import_type == import_type]

    def records_of(self, import_type: str) -> DataFrame:
        ids = [d.dest_id for d in self.dests_of(import_type)]
        return self.records.filter(F.col("dest_id").isin(ids))

    def stamps(self) -> DataFrame:
        return M.stamps_of(self.src.uploads())

    def key_value(self):
        return by_destination(self.tree_destinations, lambda d: F.array(*[F.col(f) for f in d.duplicate_check_fields]))

    @cached_property
    def unique_ids(self) -> DataFrame:
        return K.unique_id_check(self.staged, self.id_value(), self.batches())

    @cached_property
    def key_repeats(self) -> DataFrame:
        return K.batch_key_repeats(self.staged, self.key_value())

    def merged(self, import_type: str) -> DataFrame:
        dests = self.dests_of(import_type)
        if not dests:
            return self.spark.createDataFrame([], "upload_id string, row_no bigint").join(self.target.limit(0), F.lit(False))
        rec = self.records_of(import_type)
        if import_type == "insert":
            return M.insert_rows(rec, self.target, dests, TREE_LAYOUT, self.stamps())
        if import_type == "update":
            rec = rec.join(self.unique_ids.filter("is_unique").select("upload_id"), "upload_id", "left_semi")
            return M.update_rows(rec, self.target, dests, TREE_LAYOUT, self.stamps())
        return M.upsert_rows(rec, self.target, dests, TREE_LAYOUT, self.stamps(), matches=self.upsert_matches)

    @cached_property
    def upsert_matches(self) -> DataFrame:
        """Records of upsert uploads that repeat no key, with their stored rows; stored, since inserts and rewrites both read them."""
        rec = self.records_of("upsert").select("upload_id", "row_no", "dest_id", "geom", *TREE_LAYOUT.attributes)
        repeats = K.batch_key_repeats(rec, self.key_value()).select("upload_id").distinct()
        return materialize(M.upsert_matches(rec.join(repeats, "upload_id", "left_anti"), self.target, self.dests_of("upsert"), TREE_LAYOUT))

    def changed(self) -> DataFrame:
        parts = []
        for by_id, types in ((True, ("update",)), (False, ("insert", "upsert"))):
            dests = [d for d in self.tree_destinations if d.import_type in types]
            if not dests:
                continue
            rec = self.records.filter(F.col("dest_id").isin([d.dest_id for d in dests]))
            pairs = M.match_stored(rec, self.target, dests, TREE_LAYOUT, by_id=by_id)
            parts.append(pairs.select("upload_id", "row_no", F.col("s_id").alias("id"), M.changed_columns(dests, TREE_LAYOUT).alias("changed")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.filter(F.size("changed") > 0)


def unique_id_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload: whether an id occurs in two records, and which ids do."""
    return TreeLoads(spark, folder).unique_ids


def batch_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys repeated inside one tree upload, with their count and first row."""
    return TreeLoads(spark, folder).key_repeats


def target_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys held by more than one stored row, per target table."""
    src = LoadFolder(spark, folder)
    parts = []
    for name in ("trees", "footways"):
        dests = [d for d in src.destinations if d.table_name == name]
        for fields in sorted({d.duplicate_check_fields for d in dests}):
            reps = K.target_key_repeats(src.target(name), fields)
            parts.append(reps.select(F.lit(name).alias("table_name"), "key_values", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def target_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest column sets that identify a stored row, to choose a destination's business key.

    A key that two stored rows share blocks every import into the table.
    """
    src = LoadFolder(spark, folder)
    parts = []
    for name, stored_as in (("trees", "tree_stock"), ("footways", "footway_stock"), ("lamps", "lamp_stock")):
        table = src.table(stored_as)
        columns = [c for c in table.columns if c not in ("id", "geom", M.META)]
        parts.append(key_candidates(table, columns).select(F.lit(name).alias("table_name"), "key_columns", "n_without_key"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_upload_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload: ids of records whose business key (null read as empty) is already stored."""
    tl = TreeLoads(spark, folder)
    parts = []
    for fields in sorted({d.duplicate_check_fields for d in tl.tree_destinations}):
        ids = [d.dest_id for d in tl.tree_destinations if d.duplicate_check_fields == fields]
        rec = tl.staged.filter(F.col("dest_id").isin(ids))
        parts.append(K.duplicate_ids(rec, tl.target, fields, tl.id_value()))
    dup = parts[0]
    for p in parts[1:]:
        dup = dup.unionByName(p)
    return K.id_list_summary(dup, tl.batches(), "duplicate_count", "duplicate_ids")


def missing_upload_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload: ids that no stored tree holds in the id column."""
    tl = TreeLoads(spark, folder)
    parts = []
    for field in sorted({d.unique_id_field for d in tl.tree_destinations}):
        ids = [d.dest_id for d in tl.tree_destinations if d.unique_id_field == field]
        rec = tl.staged.filter(F.col("dest_id").isin(ids))
        parts.append(K.missing_ids(rec, tl.target, field, F.col(field)))
    miss = parts[0]
    for p in parts[1:]:
        miss = miss.unionByName(p)
    return K.id_list_summary(miss, tl.batches(), "missing_count", "missing_ids")


def changed_upload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees an upload would change, with the names of the differing columns."""
    return TreeLoads(spark, folder).changed()


def column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree upload and column: matched stored rows the upload would change in that column."""
    ch = TreeLoads(spark, folder).changed()
    return ch.select("upload_id", F.explode("changed").alias("column_name")).groupBy("upload_id", "column_name").agg(
        F.count(F.lit(1)).alias("n_changed")
    )


def code_genus_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Upload records whose tree code is stored only under other genera."""
    tl = TreeLoads(spark, folder)
    dests = [d.dest_id for d in tl.tree_destinations]
    rec = tl.normalized.join(tl.src.uploads().select("upload_id", "dest_id").filter(F.col("dest_id").isin(dests)), "upload_id")
    rec = rec.filter(F.col("tree_code").isNotNull()).select("upload_id", "row_no", "tree_code", "genus")
    stored = tl.target.filter(F.col("tree_code").isNotNull()).groupBy("tree_code").agg(
        F.array_sort(F.collect_set("genus")).alias("stored_genera"),
        F.max(F.col("genus").isNull().cast("int")).alias("_has_null"),
    )
    j = rec.join(stored, "tree_code")
    same = F.when(F.col("genus").isNull(), F.col("_has_null") == 1).otherwise(F.array_contains("stored_genera", F.col("genus")))
    return j.filter(~same).select("upload_id", "row_no", "tree_code", "genus", "stored_genera")


def _point(geom: str) -> list:
    """``lon`` and ``lat`` of a point geometry; null for other kinds and for empty points."""
    vertex = F.when(F.col(f"{geom}.kind") == "POINT", F.try_element_at(F.flatten(F.flatten(f"{geom}.coords")), F.lit(1)))
    return [F.try_element_at(vertex, F.lit(i)).alias(name) for i, name in ((1, "lon"), (2, "lat"))]


def nearby_stored_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded trees with a new business key at most five metres from a stored tree.

    Such a record is probably a tree that is stored already under another code,
    which no key check can see.  One row per record, with the nearest stored tree.
    """
    tl = TreeLoads(spark, folder)
    coded = tl.attached.withColumn("code", F.col("tree_code"))
    records = stage_columns(coded, tl.tree_destinations, TREE_CELLS).withColumn("geom", tl.built_geometry())
    parts = []
    for fields in sorted({d.duplicate_check_fields for d in tl.tree_destinations}):
        ids = [d.dest_id for d in tl.tree_destinations if d.duplicate_check_fields == fields]
        own = records.where(F.col("dest_id").isin(ids)).select("upload_id", "row_no", "code", *_point("geom"), *fields)
        stored = tl.target.select(*fields).dropna().distinct()
        parts.append(own.join(stored, list(fields), "left_anti").select("upload_id", "row_no", "code", "lon", "lat"))
    # Stored once: the search and the last join both read it, and filters on it would repeat the parsing of geometries.
    new = materialize(reduce(DataFrame.unionByName, parts)).dropna(subset=["lon", "lat"])
    stored = tl.target.select(F.col("id").alias("place_id"), *_point("geom"))
    return new.join(nearest_within(new, stored, NEARBY_METRES), ["lon", "lat"]).select(
        "upload_id", "row_no", F.col("code").alias("tree_code"), "distance_m", F.col("place_id").alias("stored_id")
    )


def _with_upload_columns(df: DataFrame) -> DataFrame:
    return df.select("upload_id", "row_no", *TREE_LAYOUT.columns)


def merge_insert_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each insert upload would add alone: new business keys, first record per key, numbered ids."""
    return _with_upload_columns(TreeLoads(spark, folder).merged("insert"))


def merge_update_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows each update upload would rewrite alone, with their new values and stamp."""
    return _with_upload_columns(TreeLoads(spark, folder).merged("update"))


def merge_upsert_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each upsert upload would write alone: inserts (I) and changed rewrites (U)."""
    return _with_upload_columns(TreeLoads(spark, folder).merged("upsert"))


def upsert_replay_noop(spark: SparkSession, folder: str) -> DataFrame:
    """Per upsert upload: rows written by a first application and by a second one on its result.

    The second application of upload u runs against u's own new state: the
    stored rows u did not write plus the rows u wrote.
    """
    tl = TreeLoads(spark, folder)
    dests = tl.dests_of("upsert")
    first = materialize(tl.merged("upsert"))
    first_counts = first.groupBy("upload_id").agg(F.count(F.lit(1)).alias("first_written"))
    if not dests:
        return first_counts.withColumn("second_written", F.lit(0).cast("long"))
    matches = tl.upsert_matches
    own = first.select("upload_id", *[F.col(c).alias(f"s_{c}") for c in TREE_LAYOUT.columns])
    kept = matches.filter("_found").join(own.select("upload_id", "s_id"), ["upload_id", "s_id"], "left_anti")
    pairs = [kept.select("upload_id", "row_no", "s_id", "_differs")]
    records = matches.select("upload_id", "row_no", "dest_id", "geom", *TREE_LAYOUT.attributes).dropDuplicates(["upload_id", "row_no"])
    for fields, dest_ids in M._key_groups(dests, by_id=False).items():
        r = records.filter(F.col("dest_id").isin(dest_ids))
        o = own.withColumnRenamed("upload_id", "_u")
        cond = [r["upload_id"] == o["_u"]] + [r[f] == o[f"s_{f}"] for f in fields]
        differs = F.size(M.changed_columns(dests, TREE_LAYOUT)) > 0
        pairs.append(r.join(o, cond).select("upload_id", "row_no", "s_id", differs.alias("_differs")))
    pairs = materialize(reduce(DataFrame.unionByName, pairs))
    rewrites = pairs.filter("_differs").groupBy("upload_id").agg(F.countDistinct("s_id").alias("_u"))
    alone = records.select("upload_id", "row_no").join(pairs.select("upload_id", "row_no"), ["upload_id", "row_no"], "left_anti")
    inserts = alone.groupBy("upload_id").agg(F.count(F.lit(1)).alias("_i"))
    out = first_counts.join(rewrites, "upload_id", "left").join(inserts, "upload_id", "left")
    return out.select(
        "upload_id",
        F.col("first_written").cast("long"),
        (F.coalesce(F.col("_u"), F.lit(0)) + F.coalesce(F.col("_i"), F.lit(0))).cast("long").alias("second_written"),
    )


def stamp_upload_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Per import upload: the stamp its written rows will carry (login, upload id, time to the second)."""
    up = LoadFolder(spark, folder).uploads().filter(F.col("action") == "import")
    return up.select(
        "upload_id",
        F.col("login").alias("import_login"),
        F.col("upload_id").alias("import_temp_table"),
        to_second(F.col("received_at")).alias("import_time"),
    )


def provenance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stored trees grouped by stamp: load, action and login, with row counts and first and last time."""
    t = LoadFolder(spark, folder).target("trees")
    m = F.col("import_metadata")
    return t.groupBy(
        m.getField("import_temp_table").alias("import_temp_table"),
        m.getField("action").alias("action"),
        m.getField("import_login").alias("import_login"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(m.getField("import_time")).alias("first_time"),
        F.max(m.getField("import_time")).alias("last_time"),
    )
