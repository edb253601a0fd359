"""Imports from growing streams equal the replay of the whole log, on uploads made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up import CELLS, LOG, write_log

from batchgate.plans import loads, replay, storage
from batchgate.streaming.imports import ImportStream

# (upload, destination: 1 inserts and 2 updates, genus, height, tree code); received in this order.
UPLOADS = [
    ("a1", 1, "Tilia", "1", "a"), ("a2", 2, None, "2", "a"), ("b1", 1, "Acer", "1", "b"), ("a3", 1, "Tilia", "9", "a"),
    ("b2", 2, None, "4", "b"), ("c1", 1, "Acer", "5", "c"), ("late", 2, None, "7", "a"), ("c2", 2, None, "6", "c"),
]


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_streamed_imports_equal_the_ordered_replay(spark, tmp_path, monkeypatch):
    whole = write_log(spark, f"{tmp_path}/whole", UPLOADS)
    done = replay.Replay(loads.LoadRun(spark, whole), f"{tmp_path}/replay")
    log = {r.upload_id: r for r in spark.read.parquet(f"{whole}/upload_log.parquet").collect()}
    cells = {r.upload_id: r for r in spark.read.parquet(f"{whole}/tree_upload_rows.parquet").collect()}
    growing = write_log(spark, f"{tmp_path}/growing", [])

    def arrive(names, contents):
        rows = []
        for n in names:
            submitted = log[n].received_at - dt.timedelta(hours=5 if n == "late" else 0)
            rows.append((n, log[n].dest_id, "import", log[n].login, ",", log[n].received_at, submitted, "t.csv"))
        spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{growing}/upload_log.parquet")
        spark.createDataFrame([tuple(cells[n]) for n in contents], CELLS).coalesce(1).write.mode("append").parquet(f"{growing}/tree_upload_rows.parquet")

    def stream():
        return ImportStream(spark, growing, f"{tmp_path}/stream", settled=dt.timedelta(0))

    arrive(["a1", "late", "a2"], ["a2"])  # a1 has no content yet, so nothing may pass it
    s = stream()
    s.land()
    assert not s.release() and s.waiting().count() == 3
    arrive(["b1", "a1", "a3"], ["a1", "late", "b1", "a1"])  # a log row and a record come twice
    s.land()
    # Stopped in the middle of the release, then started again.
    write = storage.write_table

    def stopping(df, path):
        if path.endswith("trees-verdicts"):
            raise InterruptedError(path)
        return write(df, path)

    monkeypatch.setattr(storage, "write_table", stopping)
    with pytest.raises(InterruptedError):
        s.release()
    monkeypatch.undo()
    s = stream()
    assert [r.upload_id for r in s.outcomes().orderBy("seq").collect()] == ["a1", "a2", "b1"]
    arrive(["b2", "c1", "c2", "a1"], ["a3", "b2", "c1", "c2", "a1"])
    s.land()
    assert s.release(ended=True) and not s.release(ended=True)
    again = stream()
    for found in (s, again):
        assert _rows(found.outcomes()) == _rows(done.outcomes)
        assert _rows(found.table("trees")) == _rows(done.table("trees"))
        assert _rows(found.table("footways")) == _rows(done.table("footways"))
    assert done.table("trees").where(F.col("tree_code") == "a").first().height == "7"
