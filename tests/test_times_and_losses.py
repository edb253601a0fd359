"""Times without a zone, and overtaking uploads, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from batchgate.functions.times import micros, to_second
from batchgate.plans import audits


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz'2024-03-31 02:30:15.123456' t").select(to_second(F.col("t")), micros(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2024, 3, 31, 2, 30, 15)
    assert row[1] == (dt.datetime(2024, 3, 31, 2, 30, 15, 123456) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def test_late_uploads_include_those_received_before_they_were_submitted(spark, tmp_path):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 30, 12)
    log = [
        (f"u{i}", start + dt.timedelta(minutes=rng.randrange(300)), start + dt.timedelta(minutes=rng.randrange(300))) for i in range(120)
    ]
    spark.createDataFrame(log, "upload_id string, submitted_at timestamp_ntz, received_at timestamp_ntz").selectExpr(
        "*", "1 as dest_id", "'import' as action", "'a' as login", "',' as separator", "'f' as file_name"
    ).write.parquet(f"{tmp_path}/upload_log.parquet")
    got = {r.upload_id: (r.n_overtaken, r.delay_seconds) for r in audits.late_uploads(spark, str(tmp_path)).collect()}
    want = {u: (sum(s2 > s and r2 < r for _, s2, r2 in log), int((r - s).total_seconds())) for u, s, r in log}
    assert got == {u: x for u, x in want.items() if x[0]}
    assert any(r < s for _, s, r in log)
