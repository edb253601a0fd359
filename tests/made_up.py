"""Schemas of the configuration and log tables, for tests that make up their rows."""

import datetime as dt

TARGETS = """dest_id int, table_schema string, table_name string, repository string, project string, import_type string,
    target_fields array<string>, geometry_source string, unique_id_field string, duplicate_check_fields array<string>,
    primary_key string, geometry_column string, geometry_kind string, srid int"""
RULES = """rule_id int, target_table_schema string, target_table_name string, repository string, project string,
    criteria_type string, code string, label string, description string, condition string, join_table string"""
GEOMETRY = "struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>"
META = "struct<import_login:string,import_temp_table:string,import_time:timestamp_ntz,action:string>"
LOG = """upload_id string, dest_id int, action string, login string, separator string, received_at timestamp_ntz,
    submitted_at timestamp_ntz, file_name string"""
CELLS = """upload_id string, row_no long, longitude string, latitude string, id_csv string, genus string, height string,
    leaf_type string, tree_code string, wkt string"""


def write_tables(spark, folder, tables):
    """Write each (rows, schema) as the Parquet table of its name."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def write_log(spark, folder, uploads):
    """A folder with the made-up ``uploads``, one record each, in order of arrival."""
    place, key = ("town", "trees", "green", "all"), ("tree_code", ["genus", "tree_code"], "id", "geom", "POINT", 4326)
    start = dt.datetime(2024, 5, 1)
    write_tables(spark, folder, {
        "load_targets": ([(1, *place, "insert", ["genus", "height", "tree_code"], "none", *key), (2, *place, "update", ["height"], "none", *key)], TARGETS),
        "load_rules": ([], RULES),
        "genus_list": ([], "genus string, family string, leaf_type string, max_height double"),
        "tree_stock": ([(7, None, "9", None, "Ulmus", "u", None)], f"id long, geom {GEOMETRY}, height string, leaf_type string, genus string, tree_code string, import_metadata {META}"),
        "footway_stock": ([], f"id long, geom {GEOMETRY}, highway string, name string, lit string, way_ref string, import_metadata {META}"),
        "upload_log": ([(u, d, "import", "ann", ",", start + dt.timedelta(hours=i), start, "t.csv") for i, (u, d, *_) in enumerate(uploads)], LOG),
        "tree_upload_rows": ([(u, 1, None, None, None, genus, height, None, code, None) for u, _, genus, height, code in uploads], CELLS),
        "upload_lines": ([], "upload_id string, line_no long, line string"),
    })
    return folder
