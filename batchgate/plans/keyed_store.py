"""A target stored in buckets by its business key, so that a load does not shuffle the stored rows.

Each bucket holds the rows of some keys.  A load sends its own records to the
buckets and reads the stored rows where they are.  No two stored rows share a
key when the table is made, and each load keeps it so: an insert brings new keys
only, and a rewrite leaves the key as it is.  The table is therefore counted
once, not before every load.  Rows without a whole key match no record; they lie
apart, so that they do not crowd one bucket.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.config import Destination
from batchgate.operators import merge as M
from batchgate.operators.keys import batch_key_repeats, key_array, no_null_part, target_key_repeats
from batchgate.plans.tree_keys import TREE_LAYOUT, TreeLoads
from batchgate.session import materialize, new_location

#: Few enough for small tables; large ones need more, since one task reads a bucket.
BUCKETS = 64


class RepeatedKey(ValueError):
    """Two rows share a business key where none may."""


@dataclass(frozen=True)
class KeyedTable:
    """One state of a stored target; a load gives the next one and leaves this one as it is."""

    keyed: DataFrame
    loose: DataFrame
    fields: tuple[str, ...]
    layout: M.Layout
    buckets: int
    #: The largest surrogate key so far; new rows are numbered from here.
    top: int

    @classmethod
    def create(cls, target: DataFrame, fields: tuple[str, ...], layout: M.Layout, buckets: int = BUCKETS) -> KeyedTable:
        """Store ``target`` by the text columns ``fields``; refused if two of its rows share a key.

        A bucket should fit in one task's memory: choose ``buckets`` for the size that the table will reach.
        """
        if not target_key_repeats(target, fields).isEmpty():
            raise RepeatedKey(f"stored rows share a key of {', '.join(fields)}")
        whole = no_null_part(key_array(fields))
        rows = target.select(*layout.columns)
        keyed = _in_buckets(rows.where(whole).repartition(buckets, *fields), fields, buckets)
        return cls(keyed, materialize(rows.where(~whole)), tuple(fields), layout, buckets, M.max_key(target, layout))

    @property
    def rows(self) -> DataFrame:
        return self.keyed.unionByName(self.loose)

    def written_by(self, records: DataFrame, dest: Destination, stamps: DataFrame) -> DataFrame:
        """The rows that one batch of ``records`` inserts (I) or rewrites (U)."""
        if dest.import_type not in ("insert", "upsert") or tuple(dest.duplicate_check_fields) != self.fields:
            raise ValueError(f"destination {dest.dest_id} does not find stored rows by {', '.join(self.fields)}")
        if dest.import_type == "insert":
            return M.insert_rows(records, self.keyed, [dest], self.layout, stamps, self.top)
        if not batch_key_repeats(records, key_array(self.fields)).isEmpty():
            raise RepeatedKey(f"records of an upsert share a key of {', '.join(self.fields)}")
        return M.upsert_rows(records, self.keyed, [dest], self.layout, stamps, self.top)

    def load(self, records: DataFrame, dest: Destination, stamps: DataFrame) -> KeyedTable:
        """The table after one batch of ``records``."""
        written = materialize(self.written_by(records, dest, stamps).select(*self.layout.columns))
        whole = no_null_part(key_array(self.fields))
        kept = self.keyed.join(written.select(*self.fields), list(self.fields), "left_anti").select(*self.layout.columns)
        added = written.where(whole).repartition(self.buckets, *self.fields)
        keyed = _in_buckets(kept.unionByName(added), self.fields, self.buckets)
        loose = materialize(self.loose.unionByName(written.where(~whole)))
        return replace(self, keyed=keyed, loose=loose, top=max(self.top, M.max_key(written, self.layout)))


def _in_buckets(rows: DataFrame, fields: tuple[str, ...], buckets: int) -> DataFrame:
    """``rows`` written in buckets to the shared work folder; the catalog entry tells Spark how they lie."""
    location = new_location(rows.sparkSession, "keyed")
    name = location.rpartition("/")[2].replace("-", "_")
    rows.write.bucketBy(buckets, *fields).option("path", location).saveAsTable(name)
    return rows.sparkSession.table(name)


def load_largest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """The stored trees after the largest upload of each destination that finds trees by the business key.

    The uploads are applied one after another, in order of destination, to a
    table stored by key.  An upsert that repeats a key inside its file is passed
    over for the next largest.  If stored trees share a key, no load is possible
    and the trees come back as they are.
    """
    tl = TreeLoads(spark, folder)
    dests = [d for d in tl.tree_destinations if d.import_type in ("insert", "upsert")]
    if not dests:
        return tl.target
    fields = dests[0].duplicate_check_fields
    dests = [d for d in dests if d.duplicate_check_fields == fields]
    try:
        table = KeyedTable.create(tl.target, fields, TREE_LAYOUT)
    except RepeatedKey:
        return tl.target
    imports = tl.src.uploads().where(F.col("action") == "import").select("upload_id")
    records = materialize(tl.records.where(F.col("dest_id").isin([d.dest_id for d in dests])).join(imports, "upload_id", "left_semi"))
    upserts = [d.dest_id for d in dests if d.import_type == "upsert"]
    repeating = batch_key_repeats(records.where(F.col("dest_id").isin(upserts)), key_array(fields)).select("upload_id").distinct()
    sizes = records.groupBy("dest_id", "upload_id").count().join(repeating, "upload_id", "left_anti")
    place = F.row_number().over(Window.partitionBy("dest_id").orderBy(F.desc("count"), "upload_id"))
    largest = {r.dest_id: r.upload_id for r in sizes.withColumn("place", place).where("place = 1").collect()}
    for dest in dests:
        if dest.dest_id in largest:
            table = table.load(records.where(F.col("upload_id") == largest[dest.dest_id]), dest, tl.stamps())
    return table.rows
