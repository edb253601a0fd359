"""Casts and imports into a table with typed columns, on made-up rows with results worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from made_up import GEOMETRY, META, RULES, TARGETS, write_tables

from batchgate.operators.casting import cast_value
from batchgate.plans import typed_files

CASTS = [
    ("bigint", {"007": 7, "+9000000000": 9000000000, "9223372036854775808": None, "1.0": None, " 1": None}),
    ("int", {"-5": -5, "2147483648": None, "1e3": None}),
    ("double", {".5": 0.5, "5.": 5.0, "1e3": 1000.0, "1e99": None, "5d": None, "-inf": -math.inf}),
    ("boolean", {"T": True, "ye": True, "On": True, "1": True, "of": False, "0": False, "o": None, "2": None}),
    ("date", {
        "2024-3-5": dt.date(2024, 3, 5), "20240229": dt.date(2024, 2, 29), "03/05/2024": dt.date(2024, 3, 5),
        "2023-02-29": None, "13/01/2024": None, "today": None,
    }),
    ("timestamp_ntz", {
        "2024-03-31": dt.datetime(2024, 3, 31), "2024-03-31T02:30:15.1234567+02:00": dt.datetime(2024, 3, 31, 2, 30, 15, 123457),
        "12/31/2024 24:00": dt.datetime(2025, 1, 1), "20240101 7:05Z": dt.datetime(2024, 1, 1, 7, 5), "2024-02-30 10:00": None,
    }),
    ("string", {" as it is ": " as it is "}),
]


@pytest.mark.parametrize(("kind", "cases"), CASTS, ids=[k for k, _ in CASTS])
def test_cast_values(spark, kind, cases):
    to = T.StructType.fromDDL(f"x {kind}")["x"].dataType
    value, failed = cast_value(F.col("v"), to)
    rows = spark.createDataFrame([(x,) for x in [*cases, None]], "v string").select("v", value.alias("value"), failed.alias("failed")).collect()
    assert {r.v: r.value for r in rows} == cases | {None: None}
    assert {r.v for r in rows if r.failed} == {x for x, want in cases.items() if want is None}


STOCK = f"""id long, geom {GEOMETRY}, lamp_no long, power_w int, installed_on date, is_led boolean,
    inspected_at timestamp_ntz, street string, import_metadata {META}"""
START = dt.datetime(2024, 3, 31, 2, 30, 15)
FULL = "lamp_no,power_w,installed_on,is_led,inspected_at,street,longitude,latitude"

# One made-up file per row: name, destination, login, separator, content, and its expected status, inserts and updates.
FILES = [
    ("a", 1, "ann", ",", f"﻿{FULL}\n007,+60,2020-1-2,yes,,Oak,4.8,45.7\n9000000000,40,3/5/2024,T,2024-03-31 24:00,\"Elm, \nEast\",4.9,45.7\n", "imported", 1, 1),
    ("b", 3, "ann", ";", "power_w;lamp_no\n70;+9000000000", "imported", 0, 1),
    ("c", 2, "ann", ",", "lamp_no,street\n09000000000,Elm", "duplicates", 0, 0),
    ("d", 2, "ann", "|", "lamp_no|street|remark\n12|Fir|new\n11|Ash|", "imported", 2, 0),
    ("e", 1, "ann", ",", f"{FULL}\n7,sixty,,,,,4.8,45.7", "cast_failed", 0, 0),
    ("f", 1, "ann", ",", f"{FULL}\n8,1,,,,,4.8,45.7\n08,2,,,,,4.8,45.7", "batch_key_not_unique", 0, 0),
    ("g", 3, "ann", ",", "lamp_no,power_w\n99,1", "missing_ids", 0, 0),
    ("h", 3, "ann", ",", "lamp_no,power_w\n7x,1", "missing_ids", 0, 0),
    ("i", 3, "ann", ",", "lamp_no,power_w\n7,61\n07,62", "batch_key_not_unique", 0, 0),
    ("j", 2, None, ",", "lamp_no,street\n20,Elm", "no_login", 0, 0),
    ("k", 2, "ann", ":", "lamp_no:street\n20:Elm", "bad_separator", 0, 0),
    ("l", 2, "ann", ",", "lamp_no\n20", "structure", 0, 0),
    ("m", 2, "ann", ",", "lamp_no,street\n20,Elm,more", "malformed", 0, 0),
    ("n", 2, "ann", ",", "lamp_no,street\n,Elm", "rules_failed", 0, 0),
    ("o", 2, "ann", ",", "lamp_no,street\n21,Elm\n21,Oak", "id_not_unique", 0, 0),
    ("p", 9, "ann", ",", "lamp_no,street\n20,Elm", "no_destination", 0, 0),
    ("q", 3, "ann", ",", "lamp_no,power_w\n007,60", "imported", 0, 0),
    ("r", 2, "ann", ",", "lamp_no,street\n13,Yew", "imported", 1, 0),
]


@pytest.fixture(scope="module")
def lamps(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lamps"))

    def table(name, rows, schema):
        write_tables(spark, folder, {name: (rows, schema)})

    key = ("lamp_no", ["lamp_no"], "id", "geom", "POINT", 4326)
    place = ("town", "lamps", "streets", "all")
    columns = ["lamp_no", "power_w", "installed_on", "is_led", "inspected_at", "street"]
    table("asset_targets", [
        (1, *place, "upsert", columns, "lonlat", *key),
        (2, *place, "insert", ["lamp_no", "street"], "none", *key),
        (3, *place, "update", ["power_w"], "none", *key),
    ], TARGETS)
    table("asset_rules", [(1, "town", "lamps", None, None, "not_null", "number", "Has a number", None, "lamp_no IS NOT NULL", None)], RULES)
    old = ("old", "past", dt.datetime(2023, 1, 1), "I")
    table("lamp_stock", [(5, None, 7, 50, None, False, None, "Oak", old), (3, None, None, 10, None, None, None, None, None)], STOCK)
    table(
        "lamp_files",
        [(name, f"{name}.csv", dest, login, sep, START + dt.timedelta(minutes=i), text) for i, (name, dest, login, sep, text, *_) in enumerate(FILES)],
        "upload_id string, file_name string, dest_id int, login string, separator string, received_at timestamp_ntz, content string",
    )
    return folder


def test_files_are_judged_and_applied_in_order_of_arrival(spark, lamps):
    done = typed_files.import_files(spark, lamps, "lamps")
    assert {r.upload_id: (r.status, r.inserted, r.updated) for r in done.outcomes.collect()} == {f[0]: f[5:] for f in FILES}
    rows = {r.id: r for r in done.table("lamps").collect()}
    plain = {i: (r.lamp_no, r.power_w, r.installed_on, r.is_led, r.inspected_at, r.street) for i, r in rows.items()}
    assert plain == {
        3: (None, 10, None, None, None, None),
        5: (7, 60, dt.date(2020, 1, 2), True, None, "Oak"),
        6: (9000000000, 70, dt.date(2024, 3, 5), True, dt.datetime(2024, 4, 1), "Elm, \nEast"),
        7: (12, None, None, None, None, "Fir"),
        8: (11, None, None, None, None, "Ash"),
        9: (13, None, None, None, None, "Yew"),
    }
    assert rows[5].geom.coords == [[[[4.8, 45.7]]]] and rows[6].geom.coords == [[[[4.9, 45.7]]]] and rows[7].geom is None
    assert rows[3].import_metadata is None
    assert tuple(rows[5].import_metadata) == ("ann", "a", START, "U")
    assert tuple(rows[6].import_metadata) == ("ann", "b", START + dt.timedelta(minutes=1), "U")
    assert tuple(rows[9].import_metadata) == ("ann", "r", START + dt.timedelta(minutes=17), "I")


def test_cells_that_do_not_cast_are_listed(spark, lamps):
    found = {tuple(r) for r in typed_files.typed_cast_failures(spark, lamps).collect()}
    assert found == {("e", 1, "power_w", "int", "sixty")}
