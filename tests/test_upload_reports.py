"""Reports, checks and profiles over a few made-up uploads, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from made_up import CELLS, GEOMETRY, LOG, META, RULES, TARGETS, write_tables

from batchgate.functions.geometry import lonlat_geometry
from batchgate.operators import keys, merge, rules
from batchgate.plans import audits, loads, tree_keys, tree_uploads

START, PAST = dt.datetime(2024, 3, 31, 2, 30, 15, 250000), dt.datetime(2023, 1, 1)
POINT = ("POINT", 4326, [[[[4.8, 45.7]]]])
HEADER = "way_ref,name,wkt"


@pytest.fixture(scope="module")
def village(spark, tmp_path_factory):
    """Upload t1 has one clean record and three bad ones, t2 updates heights, f1 and f2 are footway files."""
    folder = str(tmp_path_factory.mktemp("village"))
    place = ("town", "green", "all")
    first = ("t1", 1, "4.8", "45.7", "1", " Tilia ", "12", None, "n1", None)
    write_tables(spark, folder, {
        "load_targets": ([
            (1, "town", "trees", *place[1:], "insert", ["genus", "height", "tree_code"], "lonlat", "tree_code", ["genus", "tree_code"], "id", "geom", "POINT", 4326),
            (2, "town", "trees", *place[1:], "update", ["height"], "none", "tree_code", ["tree_code"], "id", "geom", "POINT", 4326),
            (4, "town", "footways", *place[1:], "upsert", ["way_ref", "name"], "wkt", "way_ref", ["way_ref"], "id", "geom", "LINESTRING", 4326),
        ], TARGETS),
        "load_rules": ([
            (1, "town", "trees", "green", None, "not_null", "genus", "Genus", "Genus is missing", "genus IS NOT NULL", None),
            (2, "town", "trees", "green", None, "format", "whole", "Whole metres", "", "height IS NULL OR is_given_type(height, 'integer')", None),
            (3, "town", "trees", "green", None, "valid", "low", "Below 30 m", None, "try_cast(height AS double) < 30", None),
            (5, "town", "footways", "green", None, "not_null", "name", "Name", None, "name IS NOT NULL", None),
        ], RULES),
        "genus_list": ([], "genus string, family string, leaf_type string, max_height double"),
        "tree_stock": ([
            (1, None, "10", "broad", "Quercus", "a1", ("old", "past", PAST, "I")),
            (2, None, "40", None, "Acer", "b2", None), (3, None, "5", None, "Acer", "b2", None),
        ], f"id long, geom {GEOMETRY}, height string, leaf_type string, genus string, tree_code string, import_metadata {META}"),
        "footway_stock": ([(4, None, None, "Old", None, "F0", None)], f"id long, geom {GEOMETRY}, highway string, name string, lit string, way_ref string, import_metadata {META}"),
        "upload_log": ([(u, d, "import", "ann", ",", START, START, "a.csv") for u, d in (("t1", 1), ("t2", 2), ("f1", 4), ("f2", 4), ("f2", 4))], LOG),
        "tree_upload_rows": ([
            first, first,
            ("t1", 2, "x", "45.7", "2", "", "12m", None, "n2", None),
            ("t1", 3, None, None, "3", "Quercus", "50", None, "a1", None),
            ("t1", 4, "4.8", "45.7", "4", "Tilia", "7", None, "n1", None),
            ("t2", 1, None, None, None, None, "11", None, "a1", None),
            ("t2", 2, None, None, None, None, "9", None, "zz", None),
        ], CELLS),
        "upload_lines": ([(f, n, x) for f, lines in {
            "f1": [HEADER, 'F1,Mill Lane,"LINESTRING(4.8 45.7, 4.9 45.7)"', 'F0,,"LINESTRING(4.8 45.7, 4.9 45.7)"'],
            "f2": [HEADER, "F2,Path,POINT(4.8 45.7)"],
        }.items() for n, x in enumerate(lines, 1)], "upload_id string, line_no long, line string"),
    })
    return folder


def plain(value):
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def rows(df, *columns):
    got = [plain(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_staging_keeps_what_a_destination_uses(spark, village):
    staged = rows(tree_uploads.stage_upload_rows(spark, village))
    assert len(staged) == 6 and staged >= {
        ("t1", 1, 1, "4.8", "45.7", "Tilia", "12", None, "n1", None),
        ("t1", 2, 1, "x", "45.7", None, "12m", None, "n2", None),
        ("t2", 1, 2, None, None, None, "11", None, "a1", None),
    }
    assert rows(tree_uploads.cast_upload_rows(spark, village)) == {("t1", 4, 0), ("t2", 2, 0)}


def test_rules_name_the_records_that_break_them(spark, village):
    assert rows(tree_uploads.applicable_rules(spark, village)) == {
        (1, 1, "genus", "not_null", "Genus is missing", True), (2, 1, "genus", "not_null", "Genus is missing", False),
        (1, 2, "whole", "format", "Whole metres", True), (2, 2, "whole", "format", "Whole metres", True),
        (1, 3, "low", "valid", "Below 30 m", True), (2, 3, "low", "valid", "Below 30 m", True),
        (4, 5, "name", "not_null", "Name", True),
    }
    failing = {("t1", 1, "genus", "n2"), ("t1", 2, "whole", "n2"), ("t1", 3, "low", "a1")}
    assert rows(tree_uploads.rule_failure_rows(spark, village), "upload_id", "rule_id", "code", "id_value") == failing
    assert rows(tree_uploads.not_null_rule_failures(spark, village)) == {("t1", 1, "genus", 1, ("n2",))}
    assert rows(tree_uploads.format_rule_failures(spark, village)) == {("t1", 2, "whole", 1, ("n2",))}
    assert rows(tree_uploads.valid_rule_failures(spark, village)) == {("t1", 3, "low", 1, ("a1",))}
    broken = {
        ("t1", 1, "not_null", "genus", "Genus is missing", "broken", 1, ("n2",)),
        ("t1", 2, "format", "whole", "Whole metres", "broken", 1, ("n2",)),
        ("t1", 3, "valid", "low", "Below 30 m", "broken", 1, ("a1",)),
    }
    assert rows(tree_uploads.rule_report(spark, village)) == broken | {("t2", 1, "not_null", "genus", "Genus is missing", "error", None, None)}
    tb = tree_uploads.TreeBatch(spark, village)
    assert rows(rules.rule_report(tb.failures, rules.applicable_rules_frame(spark, tb.applicable), tb.batches(), on_rule_error="skip", max_ids=5)) == broken
    assert rows(tree_uploads.rule_failure_summary(spark, village)) == {(1, 1, "genus", 1, 0, 1), (1, 2, "whole", 1, 0, 1), (1, 3, "low", 1, 0, 1), (2, 1, "genus", 0, 1, 0)}


def test_profiles_count_records_once(spark, village):
    types = {r for r in rows(tree_uploads.type_conformance_profile(spark, village)) if r[0] == "t1"}
    assert {r[1]: r[3:] for r in types} == {
        "longitude": (3, 1), "latitude": (3, 0), "id_csv": (4, 0), "genus": (3, 0), "height": (4, 1), "leaf_type": (0, 0), "tree_code": (4, 0), "wkt": (0, 0),
    }
    profile = {r[1]: r[2:] for r in rows(tree_uploads.upload_column_profile(spark, village)) if r[0] == "t1"}
    assert profile["longitude"] == (4, 1, 2, 3) and profile["genus"] == (4, 1, 2, 7) and profile["leaf_type"] == (4, 4, 0, None)
    assert rows(audits.repeated_upload_rows(spark, village)) == {("t1", 1, 2)}
    assert rows(tree_uploads.build_upload_geometry(spark, village)) == {
        ("t1", 1, plain(POINT)), ("t1", 2, None), ("t1", 3, None), ("t1", 4, plain(POINT)), ("t2", 1, None), ("t2", 2, None),
    }
    assert rows(tree_uploads.geometry_validity_by_upload(spark, village)) == {("t1", 4, 2, 1, 1)}


def test_key_checks_name_ids(spark, village):
    assert rows(tree_keys.unique_id_check(spark, village)) == {("t1", False, 1, ("n1",)), ("t2", True, 0, ())}
    assert rows(tree_keys.batch_key_repeats(spark, village)) == {("t1", ("Tilia", "n1"), 2, 1)}
    assert rows(tree_keys.target_key_check(spark, village)) == {("trees", ("Acer", "b2"), 2), ("trees", ("b2",), 2)}
    assert rows(tree_keys.duplicate_upload_keys(spark, village)) == {("t1", 1, "a1"), ("t2", 1, "a1")}
    assert rows(tree_keys.missing_upload_ids(spark, village)) == {("t1", 2, "n1, n2"), ("t2", 1, "zz")}
    assert rows(tree_keys.changed_upload_rows(spark, village)) == {("t1", 3, 1, ("height",)), ("t2", 1, 1, ("height",))}
    assert rows(tree_keys.column_change_counts(spark, village)) == {("t1", "height", 1), ("t2", "height", 1)}
    assert rows(tree_keys.code_genus_conflicts(spark, village)) == {("t2", 1, "a1", None, ("Quercus",))}


def test_stamps_tell_who_wrote_a_row(spark, village):
    second = START.replace(microsecond=0)
    assert rows(tree_keys.stamp_upload_provenance(spark, village)) == {(u, "ann", u, second) for u in ("t1", "t2", "f1", "f2")}
    assert rows(tree_keys.provenance_summary(spark, village)) == {("past", "I", "old", 1, PAST, PAST), (None, None, None, 2, None, None)}


def test_footway_files_are_judged_like_trees(spark, village):
    assert rows(loads.upload_header_groups(spark, village)) == {(",", tuple(HEADER.split(",")), 2, ("f1", "f2"))}
    assert rows(loads.footway_rule_report(spark, village)) == {("f1", 5, "not_null", "name", "Name", "broken", 1, ("F0",))}
    assert rows(loads.footway_key_checks(spark, village)) == {("f1", True, 1, 1), ("f2", True, 0, 1)}
    written = rows(loads.footway_upsert(spark, village), "upload_id", "id", "way_ref", "name", "import_metadata.action")
    assert written == {("f1", 5, "F1", "Mill Lane", "I"), ("f1", 4, "F0", None, "U"), ("f2", 5, "F2", "Path", "I")}
    assert rows(loads.wrong_geometry_kind(spark, village), "upload_id", "kind", "expected") == {("f2", "POINT", "LINESTRING")}


def test_checks_and_outcomes_agree(spark, village):
    assert rows(loads.check_uploads(spark, village)) == {
        ("t1", 1, "id_not_unique", 4, 0, 0, False), ("t2", 2, "checked", 2, 0, 1, False),
        ("f1", 4, "checked", 2, 1, 0, False), ("f2", 4, "checked", 1, 0, 0, True),
    }
    assert rows(loads.outcome_summary(spark, village)) == {
        (1, "id_not_unique", 1, 0, 0), (2, "rule_error", 1, 0, 0), (4, "rules_failed", 1, 0, 0), (4, "wrong_kind", 1, 0, 0),
    }
    assert rows(loads.quarantine_refused_uploads(spark, village)) == {
        ("t1", 1, "id_not_unique", ()), ("t1", 2, "id_not_unique", ("genus", "whole")), ("t1", 3, "id_not_unique", ("low",)),
        ("t1", 4, "id_not_unique", ()), ("t2", 1, "rule_error", ()), ("t2", 2, "rule_error", ()),
    }


def test_capped_lists_keep_the_first_ids_and_exact_counts(spark):
    ids = [f"k{i % 700}" for i in range(3000)] + [None] * 5
    failures = spark.createDataFrame([("u", i, 1, "c", v, 2) for i, v in enumerate(ids)] + [("v", 1, 1, "c", None, 1)], "upload_id string, row_no long, rule_id int, code string, id_value string, n_pairs long")
    in_order = sorted(v for v in ids if v)
    capped = rules.failure_counts(failures, ["upload_id"], max_ids=7)
    assert rows(capped) == {("u", 1, "c", 3005, tuple(in_order[:7])), ("v", 1, "c", 1, ())}
    pairs = rules.failure_counts(failures.where("upload_id = 'u'"), ["upload_id"], pairs=True, max_ids=7)
    assert rows(pairs) == {("u", 1, "c", 6010, 3005, tuple(sorted(in_order * 2)[:7]))}
    listed = keys.id_list_summary(failures.where("id_value IS NOT NULL").select("upload_id", F.col("id_value").alias("_id")), failures.select("upload_id"), "n", "ids", max_ids=3)
    assert rows(listed) == {("u", 700, "k0, k1, k10"), ("v", 0, None)}
    plan = capped._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_options_for_tables_of_older_loaders(spark, village):
    tl = tree_keys.TreeLoads(spark, village)
    pair = spark.createDataFrame([(2, None, "7", None, "8", None), (2, "7", "8", None, None, None)], "dest_id int, height string, s_height string, geom string, s_geom string, x string")
    dests = tl.dests_of("update")
    for null_safe, want in ((True, [["height"], ["height"]]), (False, [[], ["height"]])):
        got = pair.select(merge.changed_columns(dests, tree_keys.TREE_LAYOUT, null_safe=null_safe).alias("c"))
        assert [r.c for r in got.collect()] == want
    point = spark.range(1).select(lonlat_geometry(F.lit("4.8"), F.lit("45.5"), 4326, float32=True).alias("g")).first().g
    assert point.coords == [[[[4.800000190734863, 45.5]]]]
