"""The ordered replay at once equals applying the uploads strictly one at a time, also after stops."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from made_up import write_log

from batchgate.operators import existence
from batchgate.plans import loads, replay, storage
from batchgate.session import materialize


class OneByOne(loads.LoadRun):
    """Uploads that all wait for their predecessor, the plain definition of the replay."""

    def shared_field(self, table):
        return None


def _rows(df):
    return sorted(map(repr, df.collect()))


def _results(done):
    return [_rows(x) for x in (done.outcomes, done.affected, done.table("trees"), done.table("footways"))]


def test_all_at_once_equals_one_at_a_time(spark, small, tmp_path):
    fast = replay.replayed(spark, small)
    slow = replay.Replay(OneByOne(spark, small), f"{tmp_path}/slow")
    assert _results(fast) == _results(slow)


def test_refused_uploads_write_nothing_and_ids_stay_unique(spark, small):
    r = replay.replayed(spark, small)
    refused = r.outcomes.filter(F.col("status") != "imported").select("upload_id")
    assert r.affected.join(refused, "upload_id", "left_semi").count() == 0
    assert r.table("trees").groupBy("id").count().filter("count > 1").count() == 0
    seqs = [x.seq for x in r.outcomes.select("seq").collect()]
    assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_login_summary_adds_up(spark, small):
    s = replay.login_outcome_summary(spark, small).collect()
    o = replay.replayed(spark, small).outcomes
    assert sum(x.n_imported + x.n_refused for x in s) == o.count()
    assert all(x.n_uploads == x.n_checks + x.n_imported + x.n_refused for x in s)


# Made-up inserts (1) and updates (2) in two unrelated chains, interleaved, and a key with a null part that comes twice.
UPLOADS = [
    ("a1", 1, "Tilia", "1", "a"), ("b1", 1, "Acer", "1", "b"), ("a2", 2, None, "2", "a"), ("n1", 1, None, "5", "n"),
    ("b2", 2, None, "2", "b"), ("n2", 1, None, "6", "n"), ("a3", 2, None, "3", "a"), ("b3", 2, None, "x", "c"),
]


@pytest.fixture(scope="module")
def chains(spark, tmp_path_factory):
    return write_log(spark, str(tmp_path_factory.mktemp("chains")), UPLOADS)


def test_chains_are_judged_and_applied_in_order(spark, chains, tmp_path):
    done = replay.Replay(loads.LoadRun(spark, chains), f"{tmp_path}/run")
    status = {r.upload_id: (r.seq, r.status, r.inserted, r.updated) for r in done.outcomes.collect()}
    assert status == {
        "a1": (1, "imported", 1, 0), "b1": (2, "imported", 1, 0), "a2": (3, "imported", 0, 1), "n1": (4, "imported", 1, 0),
        "b2": (5, "imported", 0, 1), "n2": (6, "duplicates", 0, 0), "a3": (7, "imported", 0, 1), "b3": (8, "missing_ids", 0, 0),
    }
    assert {r.id: (r.tree_code, r.height) for r in done.table("trees").collect()} == {7: ("u", "9"), 8: ("a", "3"), 9: ("b", "2"), 10: ("n", "5")}


def test_every_state_of_a_tree_is_kept(spark, chains, small):
    rows = {(r.tree_code, r.version): r for r in replay.tree_versions(spark, chains).collect()}
    hour = {u: dt.datetime(2024, 5, 1, i) for i, (u, *_) in enumerate(UPLOADS)}
    shown = {k: (r.height, r.upload_id, r.action, r.valid_from, r.valid_to) for k, r in rows.items()}
    assert shown == {
        ("u", 1): ("9", None, None, None, None),
        ("a", 1): ("1", "a1", "I", hour["a1"], hour["a2"]), ("a", 2): ("2", "a2", "U", hour["a2"], hour["a3"]), ("a", 3): ("3", "a3", "U", hour["a3"], None),
        ("b", 1): ("1", "b1", "I", hour["b1"], hour["b2"]), ("b", 2): ("2", "b2", "U", hour["b2"], None),
        ("n", 1): ("5", "n1", "I", hour["n1"], None),
    }
    kept = replay.tree_versions(spark, small)
    values = ["id", "geom", "height", "leaf_type", "genus", "tree_code"]
    assert _rows(kept.where("valid_to is null").select(values)) == _rows(replay.replay_upload_log(spark, small).select(values))
    wrote = replay.replay_affected_keys(spark, small).where("table_name = 'trees'").select("upload_id", "id", "action")
    assert _rows(kept.where("upload_id is not null").select("upload_id", "id", "action")) == _rows(wrote)


def test_replay_resumes_after_a_stop_at_each_table_write(spark, chains, tmp_path, monkeypatch):
    whole = _results(replay.Replay(loads.LoadRun(spark, chains), f"{tmp_path}/whole"))
    write, written = storage.write_table, []

    def stopping(df, path):
        if path not in written:
            written.append(path)
            raise InterruptedError(path)
        return write(df, path)

    monkeypatch.setattr(storage, "write_table", stopping)
    run = loads.LoadRun(spark, chains)
    while True:
        try:
            again = _results(replay.Replay(run, f"{tmp_path}/stopped"))
            break
        except InterruptedError:
            pass
    assert again == whole
    assert len(written) == len(set(written)) > 10


def test_long_chains_need_no_more_steps_than_short_ones(spark, tmp_path):
    steps = []
    for n in (5, 50):
        log = [("u000", 1, "Tilia", "0", "a")] + [(f"u{i:03d}", 2, None, str(i % 7), "a") for i in range(1, n)]
        done = replay.Replay(loads.LoadRun(spark, write_log(spark, f"{tmp_path}/log{n}", log)), f"{tmp_path}/run{n}")
        tree = {r.tree_code: r for r in done.table("trees").collect()}["a"]
        assert (tree.height, tree.import_metadata.import_temp_table) == (str((n - 1) % 7), f"u{n - 1:03d}")
        assert done.outcomes.where("status = 'imported' and inserted + updated = 1").count() == n
        steps.append(len(list((tmp_path / f"run{n}").iterdir())))
    assert steps[0] == steps[1]


def test_key_verdicts_equal_a_plain_loop(spark):
    rng = random.Random(9)
    stored, rows, want = {"k0", "k1"}, [], {}
    there = set(stored)
    for seq in range(1, 250):
        kind, writes = rng.choice(["insert", "insert", "insert", "update", "upsert"]), rng.random() < 0.9
        keys = {f"k{rng.randrange(160)}" for _ in range(rng.randrange(1, 4))}
        rows += [(seq, kind, [k], kind != "upsert", writes and kind != "update") for k in keys]
        want[seq] = (kind == "insert" and bool(keys & there), kind == "update" and not keys <= there)
        if writes and kind != "update" and not want[seq][0]:
            there |= keys
    schema = "seq long, kind string, token array<string>, asks boolean, brings boolean"
    claims = spark.createDataFrame(rows, schema).where("asks or brings").cache()
    first = existence.first_seen(claims, spark.createDataFrame([([k],) for k in stored], "token array<string>"), lambda name, make: materialize(make()))
    found = {r.seq: (r._dups, r._missing) for r in existence.gate_facts(claims, first).collect()}
    assert all(found.get(seq, (False, False)) == w for seq, w in want.items())
