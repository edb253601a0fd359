"""Every gate and merge on made-up uploads, with results worked out by hand."""

import datetime as dt
import random

import pytest

from made_up import CELLS, GEOMETRY, LOG, META, RULES, TARGETS, write_tables

from batchgate.plans import chains, loads, replay, stored_rules, tree_keys, tree_uploads

START = dt.datetime(2024, 3, 31, 2, 30, 15, 250000)
HERE = ("4.8", "45.7")

# name: destination, login, records of (longitude, latitude, genus, height, leaf_type, tree_code, wkt),
# outcome alone (status, inserted, updated) and, where it differs, in the ordered replay.
TREES = {
    "u01": (1, "ann", [(*HERE, " Tilia ", "12", None, "new1", None)], ("imported", 1, 0)),
    "u02": (1, "ann", [("x", "45.7", None, "NULL", None, "z9", None)], ("imported", 1, 0)),
    "u03": (1, "ann", [(*HERE, "", "3", None, "z9", None)], ("imported", 1, 0), ("duplicates", 0, 0)),
    "u04": (2, "ann", [(None, None, None, "11", None, "a1", None), (None, None, None, "7", None, "c3", None)], ("imported", 0, 1)),
    "u05": (2, "ann", [(None, None, None, "11", None, "nope", None)], ("missing_ids", 0, 0)),
    "u06": (3, "ann", [(None, None, "Acer", "7", None, "c3", "POINT(4.8 45.7)"), (None, None, "Acer", "8", None, "d4", None)], ("imported", 1, 1)),
    "u07": (3, "ann", [(None, None, "Acer", "7", None, "e5", "LINESTRING(4.8 45.7, 4.9 45.7)")], ("wrong_kind", 0, 0)),
    "u08": (5, "ann", [(None, None, None, "7", None, "e5", None)], ("bad_config", 0, 0)),
    "u09": (1, "ann", [(*HERE, "Tilia", "50", None, "e5", None)], ("rules_failed", 0, 0)),
    "u10": (6, "ann", [(*HERE, "Tilia", "5", None, "e5", None)], ("rule_error", 0, 0)),
    "u11": (1, None, [(*HERE, "Tilia", "5", None, "e5", None)], ("no_login", 0, 0)),
    "u12": (1, "ann", [(*HERE, "Tilia", "5", None, "e5", None), (*HERE, "Acer", "5", None, "e5", None)], ("id_not_unique", 0, 0)),
    "u13": (7, "ann", [(None, None, "Salix", "5", None, "f1", None), (None, None, "Salix", "5", None, "f2", None)], ("batch_key_not_unique", 0, 0), ("target_key_not_unique", 0, 0)),  # u06 left two maples
    "u14": (1, "ann", [(*HERE, "Quercus", "5", None, "a1", None)], ("duplicates", 0, 0)),
    "u15": (8, "ann", [(None, None, None, None, "broad", "f3", None)], ("target_key_not_unique", 0, 0)),
    "u16": (2, "ann", [(None, None, None, "13", None, "new1", None)], ("missing_ids", 0, 0), ("imported", 0, 1)),
    "u17": (99, "ann", [(*HERE, "Tilia", "5", None, "e5", None)], ("no_destination", 0, 0)),
    "u18": (1, "ann", [(*HERE, "Acer", "25", None, "e6", None)], ("rules_failed", 0, 0)),
}
FILES = {
    "v01": (4, ["way_ref,name,wkt", 'F1,"Mill', 'Lane","LINESTRING(4.8 45.7, 4.9 45.7)"'], ("imported", 1, 0)),
    "v02": (4, ["way_ref,name", "F1,Mill"], ("structure", 0, 0)),
    "v03": (4, ["way_ref,name,wkt", "F1,Mill"], ("malformed", 0, 0)),
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("town"))

    def target(dest, kind, fields, source, key, project="all", table="trees", one="tree_code", shape="POINT"):
        return (dest, "town", table, "green", project, kind, fields, source, one, key, "id", "geom", shape, 4326)

    def rule(n, kind, code, condition, project=None, lookup=None):
        return (n, "town", "trees", "green", project, kind, code, code, None, condition, lookup)

    log, cells = [], []
    for name, (dest, login, records, *_) in TREES.items():
        log.append((name, dest, "import", login, ",", START + dt.timedelta(minutes=len(log)), START, "t.csv"))
        rows = [(name, n, *r[:2], str(n), *r[2:]) for n, r in enumerate(records, 1)]
        cells += rows + rows[:1]  # the first record is delivered twice
    log += [(name, dest, "import", "ann", ",", START + dt.timedelta(hours=9), START, "f.csv") for name, (dest, *_) in FILES.items()]
    old = ("old", "past", dt.datetime(2023, 1, 1), "I")
    write_tables(spark, folder, {
        "load_targets": ([
            target(1, "insert", ["genus", "height", "tree_code"], "lonlat", ["genus", "tree_code"]),
            target(2, "update", ["height"], "none", ["genus", "tree_code"]),
            target(3, "upsert", ["genus", "height", "tree_code"], "wkt", ["tree_code"]),
            target(4, "upsert", ["way_ref", "name"], "wkt", ["way_ref"], table="footways", one="way_ref", shape="LINESTRING"),
            target(5, "insert", ["height"], "none", ["tree_code"], "bare"),
            target(6, "insert", ["genus", "height", "tree_code"], "lonlat", ["tree_code"], "crowns"),
            target(7, "upsert", ["genus", "height", "tree_code"], "none", ["genus"]),
            target(8, "insert", ["leaf_type", "tree_code"], "none", ["leaf_type"], "bare"),
        ], TARGETS),
        "load_rules": ([
            rule(1, "not_null", "code", "tree_code IS NOT NULL"),
            rule(2, "valid", "low", "height IS NULL OR try_cast(height AS double) < 30", "all"),
            rule(3, "valid", "crown", "crown > 1", "crowns"),
            rule(4, "valid", "genus_height", "NOT (t.genus = o.genus AND try_cast(o.height AS double) > t.max_height)", "all", "genus_list"),
        ], RULES),
        "genus_list": ([("Acer", "Sapindaceae", "broad", 20.0)], "genus string, family string, leaf_type string, max_height double"),
        "tree_stock": (
            [(1, None, "10", "broad", "Quercus", "a1", old), (2, None, "40", "broad", None, None, None), (9, None, "7", None, "Acer", "c3", old)],
            f"id long, geom {GEOMETRY}, height string, leaf_type string, genus string, tree_code string, import_metadata {META}",
        ),
        "footway_stock": ([(4, None, None, None, None, "F0", None)], f"id long, geom {GEOMETRY}, highway string, name string, lit string, way_ref string, import_metadata {META}"),
        "upload_log": (log + log[:2], LOG),
        "tree_upload_rows": (cells, CELLS),
        "upload_lines": ([(f, n, x) for f, (_, lines, _) in FILES.items() for n, x in enumerate(lines, 1)], "upload_id string, line_no long, line string"),
    })
    return folder


def test_each_upload_alone_meets_its_gate(spark, town):
    got = {r.upload_id: (r.status, r.inserted, r.updated) for r in loads.upload_outcomes(spark, town).collect()}
    assert got == {name: row[3] for name, row in TREES.items()} | {name: row[2] for name, row in FILES.items()}


def test_replay_sees_what_earlier_uploads_left(spark, town):
    done = replay.replayed(spark, town)
    got = {r.upload_id: (r.status, r.inserted, r.updated) for r in done.outcomes.collect()}
    assert got == {name: row[-1] for name, row in (TREES | FILES).items()}
    rows = {r.id: (r.genus, r.height, r.tree_code, r.import_metadata and r.import_metadata.import_temp_table) for r in done.table("trees").collect()}
    assert rows == {
        1: ("Quercus", "11", "a1", "u04"), 2: (None, "40", None, None), 9: ("Acer", "7", "c3", "u06"),
        10: ("Tilia", "13", "new1", "u16"), 11: (None, None, "z9", "u02"), 12: ("Acer", "8", "d4", "u06"),
    }
    ways = {r.id: (r.way_ref, r.name) for r in done.table("footways").collect()}
    assert ways == {4: ("F0", None), 5: ("F1", "Mill\nLane")}
    chained = {r.upload_id: (r.round, r.waits_for, r.cut_key) for r in chains.replay_rounds(spark, town).collect() if r.waits_for}
    assert chained == {"u03": (2, "u02", "z9"), "u06": (2, "u04", "c3"), "u14": (2, "u04", "a1"), "u16": (2, "u01", "new1")}


def test_merges_return_whole_rows(spark, town):
    second = START.replace(microsecond=0)
    new = {r.upload_id: r for r in tree_keys.merge_insert_uploads(spark, town).collect()}
    assert new["u01"].id == 10 and new["u01"].geom.coords == [[[[4.8, 45.7]]]] and new["u02"].geom is None
    assert tuple(new["u01"].import_metadata) == ("ann", "u01", second, "I") and "u14" not in new
    changed = {(r.upload_id, r.id): (r.height, r.genus, r.leaf_type, r.import_metadata.action) for r in tree_keys.merge_update_uploads(spark, town).collect()}
    assert changed == {("u04", 1): ("11", "Quercus", "broad", "U")}
    both = {(r.upload_id, r.id): (r.tree_code, r.import_metadata.action) for r in tree_keys.merge_upsert_uploads(spark, town).collect() if r.upload_id == "u06"}
    assert both == {("u06", 9): ("c3", "U"), ("u06", 10): ("d4", "I")}
    fields = {(r.upload_id, r.id): r.changed for r in tree_keys.changed_upload_rows(spark, town).collect() if r.upload_id in ("u04", "u06")}
    assert fields == {("u04", 1): ["height"], ("u06", 9): ["geom"]}


def test_headers_and_rules_name_what_fails(spark, town):
    audit = {r.upload_id: (r.ok, r.error, r.missing, r.extra) for r in loads.audit_upload_headers(spark, town).collect()}
    assert audit == {"v01": (True, None, [], []), "v02": (False, "missing_geometry_columns", ["wkt"], []), "v03": (True, None, [], [])}
    pairs = {(r.upload_id, r.code, r.nb_pairs, *r.ids) for r in tree_uploads.cross_table_rule_failures(spark, town).collect()}
    assert pairs == {("u18", "genus_height", 1, "e6")}
    stored = {r.code: (r.evaluable, r.n_rows, r.n_broken) for r in stored_rules.stored_rule_breaches(spark, town).collect()}
    assert stored == {"code": (True, 3, 1), "low": (True, 3, 1), "crown": (False, 3, None), "genus_height": (True, 3, 0)}


def test_earliest_rounds_match_their_definition(spark):
    rng = random.Random(5)
    has = {seq: {f"k{rng.randrange(12)}" for _ in range(rng.randrange(1, 4))} for seq in range(1, 31)}
    writes = {seq: rng.random() < 0.7 for seq in has}
    want = {}
    for seq, keys in has.items():
        earlier = [(want[v][0], v) for v in range(1, seq) if writes[v] and has[v] & keys]
        most, after = max(earlier, default=(0, None))
        want[seq] = (most + 1, after, min(has[after] & keys) if after else None)
    rows = [(seq, "trees", key, writes[seq]) for seq, keys in has.items() for key in keys]
    got = chains.earliest_rounds(spark.createDataFrame(rows, "seq long, table_name string, key string, writes boolean"))
    assert {r.seq: (r.round, r.after, r.cut_key) for r in got.collect()} == want


def test_upserts_read_records_and_stored_rows_once(spark, small):
    """Inserts, rewrites and the second application all start from one stored match, not from the uploads again."""
    for job in (tree_keys.merge_upsert_uploads, tree_keys.upsert_replay_noop):
        assert not [f for f in job(spark, small).inputFiles() if "tree_upload_rows" in f or "tree_stock" in f]
