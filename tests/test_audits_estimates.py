"""Log checks against brute force on built rows, and the estimates against exact counts."""

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from batchgate.plans import audits, estimates, tree_uploads


def _log_folder(spark):
    t = dt.datetime(2024, 5, 1, 8, 0, 0)
    h = dt.timedelta(hours=1)
    # Made-up log: u2 and u3 overtake u1, u4 is a retried copy row, u5 arrives days late.
    rows = [
        ("u1", t, t + 5 * h), ("u2", t + h, t + 2 * h), ("u3", t + 2 * h, t + 3 * h),
        ("u4", t + 3 * h, t + 3 * h), ("u4", t + 3 * h, t + 3 * h), ("u5", t + 4 * h, t + 80 * h),
        ("u6", t + 6 * h, t + 7 * h), ("u7", t + 70 * h, t + 70 * h + dt.timedelta(seconds=1)),
    ]
    schema = "upload_id string, submitted_at timestamp_ntz, received_at timestamp_ntz"
    folder = tempfile.mkdtemp(prefix="log-")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/upload_log.parquet")
    return folder, rows


def test_late_uploads_match_brute_force(spark):
    folder, rows = _log_folder(spark)
    log = {r[0]: r for r in rows}.values()
    want = {}
    for u in log:
        n = sum(1 for v in log if v[1] > u[1] and v[2] < u[2])
        if n:
            want[u[0]] = (int((u[2] - u[1]).total_seconds()), n)
    got = {r.upload_id: (r.delay_seconds, r.n_overtaken) for r in audits.late_uploads(spark, folder).collect()}
    assert got == want
    assert got["u1"][1] == 3 and got["u5"][1] == 2


def test_approx_distinct_codes_within_five_percent(spark, small):
    n = tree_uploads.normalize_upload_cells(spark, small)
    exact = n.groupBy("upload_id").agg(F.countDistinct("tree_code").alias("exact"), F.count(F.lit(1)).alias("n"))
    est = estimates.approx_distinct_codes_per_upload(spark, small)
    j = est.join(exact, "upload_id").collect()
    assert j and all(abs(r.est_codes - r.exact) <= 0.05 * r.exact and r.n_records == r.n for r in j)


def test_distinct_sketch_of_a_small_upload_is_small(spark):
    sizes = spark.range(20).selectExpr("id % 2 AS upload", "string(id) AS code").groupBy("upload").agg(F.length(estimates.distinct_sketch("code")).alias("n"))
    assert all(r.n < 500 for r in sizes.collect())


def test_approx_height_quantiles_rank_error(spark, small):
    got = {r.genus: r for r in estimates.approx_height_quantiles(spark, small).collect()}
    rows = tree_uploads.normalize_upload_cells(spark, small).select("genus", "height").collect()
    by = {}
    for r in rows:
        # The grammar's integer: optional sign and ASCII digits, within 32 bits.
        if r.genus is None or r.height is None or not re.fullmatch(r"[+-]?[0-9]+", r.height):
            continue
        if -(2**31) <= int(r.height) < 2**31:
            by.setdefault(r.genus, []).append(float(int(r.height)))
    for genus, hs in by.items():
        g = got[genus]
        n = len(hs)
        assert g.n_heights == n
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            below = sum(1 for x in hs if x < v)
            at_most = sum(1 for x in hs if x <= v)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_existing_key_share_is_never_below_exact(spark, small):
    tb = tree_uploads.TreeBatch(spark, small)
    stored = {tuple(r) for r in tb.src.target("trees").select("genus", "tree_code").collect()}
    recs = tb.staged.collect()
    fields = {x.dest_id: x.duplicate_check_fields for x in tb.tree_destinations}
    assert all(f == ("genus", "tree_code") for f in fields.values())
    exact = {}
    for r in recs:
        key = (r.genus, r.tree_code)
        hit = r.genus is not None and r.tree_code is not None and key in stored
        a, b = exact.get(r.upload_id, (0, 0))
        exact[r.upload_id] = (a + hit, b + 1)
    got = {r.upload_id: r.est_share for r in estimates.approx_existing_key_share(spark, small).collect()}
    assert set(got) == set(exact)
    for u, (hits, n) in exact.items():
        s = hits / n
        assert s <= got[u] + 1e-12 and got[u] <= s + 0.01


def test_configuration_checks_run_on_odd_rows(spark, odd):
    t = audits.validate_load_targets(spark, odd).collect()
    r = audits.validate_load_rules(spark, odd).collect()
    assert t and all(x.ok == (len(x.problems) == 0) for x in t)
    assert r and all(x.ok == (len(x.problems) == 0) for x in r)
