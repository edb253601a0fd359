"""Loads into a table stored by key give what the plain merges give, without moving stored rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up import GEOMETRY, META

from batchgate.config import Destination
from batchgate.operators import merge as M
from batchgate.operators.keys import target_key_repeats
from batchgate.plans import keyed_store
from batchgate.plans.tree_keys import TREE_LAYOUT
from batchgate.session import materialize

KEY = ("genus", "tree_code")
FIELDS = ("height", "genus", "tree_code")
INSERT = Destination(1, "town", "trees", "r", "p", "insert", FIELDS, "none", "tree_code", KEY)
UPSERT = Destination(2, "town", "trees", "r", "p", "upsert", FIELDS, "none", "tree_code", KEY)
STOCK = f"id long, geom {GEOMETRY}, height string, leaf_type string, genus string, tree_code string, import_metadata {META}"
RECORD = f"upload_id string, row_no long, dest_id int, height string, leaf_type string, genus string, tree_code string, geom {GEOMETRY}"


def stock(spark, *more):
    rows = [(i, None, str(i % 7), "broad", "Acer", f"a{i}", None) for i in range(1, 41)]
    return spark.createDataFrame([*rows, (41, None, "3", None, None, "a1", None), (42, None, "3", None, None, "a1", None), *more], STOCK)


def batch(spark, dest, rows):
    """Made-up records (height, genus, code) of one upload."""
    return spark.createDataFrame([(f"u{dest.dest_id}", i, dest.dest_id, h, None, g, c, None) for i, (h, g, c) in enumerate(rows, 1)], RECORD)


def stamps(spark):
    day = dt.datetime(2024, 5, 1)
    return M.stamps_of(spark.createDataFrame([("u1", "ann", day), ("u2", "bob", day)], "upload_id string, login string, received_at timestamp_ntz"))


def state(df):
    return sorted((r.id, r.height, r.leaf_type, r.genus, r.tree_code, r.import_metadata and r.import_metadata.action) for r in df.collect())


def test_loads_equal_plain_merges_and_keep_keys_apart(spark):
    uploads = [
        (UPSERT, [("99", "Acer", "a1"), ("2", "Acer", "a2"), ("5", "Tilia", "t1"), ("6", None, "a1")]),
        (INSERT, [("1", "Acer", "a3"), ("8", "Tilia", "t2"), ("9", "Tilia", "t2"), ("5", "Tilia", "t1"), ("7", "Ulmus", None)]),
        (UPSERT, [("98", "Acer", "a1"), ("1", "Tilia", "t2")]),
    ]
    table, plain = keyed_store.KeyedTable.create(stock(spark), KEY, TREE_LAYOUT, buckets=4), stock(spark)
    for dest, rows in uploads:
        merge = M.insert_rows if dest is INSERT else M.upsert_rows
        written = materialize(merge(batch(spark, dest, rows), plain, [dest], TREE_LAYOUT, stamps(spark)))
        plain = materialize(M.apply_written(plain, written, TREE_LAYOUT))
        table = table.load(batch(spark, dest, rows), dest, stamps(spark))
        assert state(table.rows) == state(plain)
        assert target_key_repeats(table.rows, KEY).isEmpty()
    last = {(r[3], r[4]): r for r in state(table.rows) if r[3]}
    assert last["Acer", "a1"] == (1, "98", "broad", "Acer", "a1", "U") and last["Acer", "a2"][5] is None
    assert last["Tilia", "t2"] == (45, "1", None, "Tilia", "t2", "U") and last["Ulmus", None][1] == "7"
    assert len(state(table.rows)) == 42 + 2 + 2


def moved_columns(df):
    """Columns of the stored side that an exchange of the plan sorts rows by."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan, [line for line in plan.splitlines() if "Exchange" in line and ("s_genus" in line or "s_tree_code" in line)]


@pytest.mark.parametrize("dest", [INSERT, UPSERT], ids=["insert", "upsert"])
def test_stored_rows_are_not_shuffled(spark, dest):
    table = keyed_store.KeyedTable.create(stock(spark), KEY, TREE_LAYOUT, buckets=16)
    records = batch(spark, dest, [("1", "Acer", "a1")])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan, moved = moved_columns(table.written_by(records, dest, stamps(spark)))
        assert "SortMergeJoin" in plan and "Bucketed: true" in plan and not moved
        plain = M.upsert_rows(batch(spark, UPSERT, [("1", "Acer", "a1")]), stock(spark), [UPSERT], TREE_LAYOUT, stamps(spark))
        assert moved_columns(plain)[1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_refusals(spark):
    with pytest.raises(keyed_store.RepeatedKey):
        keyed_store.KeyedTable.create(stock(spark, (43, None, None, None, "Acer", "a1", None)), KEY, TREE_LAYOUT, buckets=4)
    table = keyed_store.KeyedTable.create(stock(spark), KEY, TREE_LAYOUT, buckets=4)
    with pytest.raises(keyed_store.RepeatedKey):
        table.load(batch(spark, UPSERT, [("1", "Acer", "x"), ("2", "Acer", "x")]), UPSERT, stamps(spark))
    with pytest.raises(ValueError):
        table.load(batch(spark, UPSERT, []), Destination(3, "town", "trees", "r", "p", "update", FIELDS, "none", "tree_code", KEY), stamps(spark))


def test_largest_uploads_of_odd_rows(spark, odd):
    got = keyed_store.load_largest_uploads(spark, odd)
    stored = spark.read.parquet(f"{odd}/tree_stock.parquet")
    assert got.columns == TREE_LAYOUT.columns
    assert stored.join(got, "id", "left_anti").isEmpty() and got.groupBy("id").count().where("count > 1").isEmpty()
    assert got.where(F.col("import_metadata.import_temp_table").startswith("up")).count() > 0
