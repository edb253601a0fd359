"""Jobs over the small and the odd folders: they run, and their results hold together."""

import duckdb
import pytest
from pyspark.sql import functions as F

from batchgate.operators.keys import no_null_part
from batchgate.plans import loads, tree_keys, tree_uploads

RECORD, UPLOAD = ["upload_id", "row_no"], ["upload_id"]
#: Each job, and the columns that name one row of its result.
JOBS = {
    tree_uploads.normalize_upload_cells: RECORD, tree_uploads.stage_upload_rows: RECORD,
    tree_uploads.applicable_rules: ["dest_id", "rule_id"], tree_uploads.rule_failure_rows: [*RECORD, "rule_id"],
    tree_uploads.rule_report: [*UPLOAD, "rule_id"], tree_uploads.rule_failure_summary: ["dest_id", "rule_id"],
    tree_uploads.type_conformance_profile: [*UPLOAD, "column_name"], tree_uploads.upload_column_profile: [*UPLOAD, "column_name"],
    tree_uploads.build_upload_geometry: RECORD, tree_uploads.geometry_validity_by_upload: UPLOAD,
    tree_uploads.cast_upload_rows: UPLOAD, tree_keys.unique_id_check: UPLOAD,
    tree_keys.batch_key_repeats: [*UPLOAD, "key_values"], tree_keys.target_key_check: ["table_name", "key_values"],
    tree_keys.duplicate_upload_keys: UPLOAD, tree_keys.missing_upload_ids: UPLOAD,
    tree_keys.changed_upload_rows: [*RECORD, "id"], tree_keys.code_genus_conflicts: RECORD,
    tree_keys.merge_insert_uploads: RECORD, tree_keys.merge_update_uploads: [*UPLOAD, "id"],
    tree_keys.merge_upsert_uploads: [*UPLOAD, "id"], tree_keys.provenance_summary: ["import_temp_table", "action", "import_login"],
    loads.read_upload_files: [*UPLOAD, "record_no"], loads.audit_upload_headers: UPLOAD,
    loads.malformed_upload_records: [*UPLOAD, "record_no"], loads.upload_header_groups: ["separator", "header"],
    loads.check_uploads: UPLOAD, loads.upload_outcomes: UPLOAD,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_odd_rows_are_named_once(spark, odd, job):
    """Nulls, repeated rows and repeated keys in the tables never give two rows of one name."""
    per_name = job(spark, odd).groupBy(*JOBS[job]).count()
    n_names, most = per_name.agg(F.count("*"), F.max("count")).first()
    if job is tree_keys.target_key_check:
        assert n_names == 0  # no stored row of this folder repeats a business key
    else:
        assert n_names > 0 and most == 1


def test_normalized_cells_match_sql(spark, small):
    got = tree_uploads.normalize_upload_cells(spark, small)
    con = duckdb.connect()
    want = con.execute(
        f"""
        SELECT upload_id, row_no,
               CASE WHEN trim(genus, ' ') IN ('', 'NULL') THEN NULL ELSE trim(genus, ' ') END AS genus,
               CASE WHEN trim(height, ' ') IN ('', 'NULL') THEN NULL ELSE trim(height, ' ') END AS height
        FROM (SELECT DISTINCT ON (upload_id, row_no) * FROM '{small}/tree_upload_rows.parquet')
        ORDER BY upload_id, row_no
        """
    ).fetchall()
    rows = got.select("upload_id", "row_no", "genus", "height").orderBy("upload_id", "row_no").collect()
    assert [tuple(r) for r in rows] == want


def test_rule_report_lists_one_id_per_failing_record(spark, small):
    rep = tree_uploads.rule_report(spark, small).filter(F.col("status") == "broken")
    bad = rep.filter(F.size("ids") > F.col("nb_lines")).count()
    assert bad == 0
    assert rep.filter(F.col("nb_lines") <= 0).count() == 0


def test_upsert_second_application_writes_only_null_key_records(spark, small):
    """Equal rows are never rewritten; records with a null key part insert on every application."""
    tl = tree_keys.TreeLoads(spark, small)
    rec = tl.records_of("upsert").withColumn("_k", tl.key_value())
    null_keys = rec.filter(~no_null_part(F.col("_k"))).groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    noop = tree_keys.upsert_replay_noop(spark, small).join(null_keys, "upload_id", "left").collect()
    assert noop and all(r.second_written == (r.n or 0) for r in noop)


def test_changed_rows_name_changed_columns(spark, small):
    ch = tree_keys.changed_upload_rows(spark, small)
    assert ch.filter(F.size("changed") == 0).count() == 0


def test_outcomes_cover_every_import_upload(spark, small):
    out = loads.upload_outcomes(spark, small)
    con = duckdb.connect()
    n_imports = con.execute(
        f"""
        SELECT count(DISTINCT l.upload_id) FROM '{small}/upload_log.parquet' l
        JOIN '{small}/load_targets.parquet' t USING (dest_id)
        WHERE l.action = 'import'
        """
    ).fetchone()[0]
    assert out.count() == n_imports
    assert out.filter((F.col("status") != "imported") & ((F.col("inserted") > 0) | (F.col("updated") > 0))).count() == 0
