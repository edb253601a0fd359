"""Loading a folder of delimited files into a new table with typed columns.

Every file is judged by its header before its records are read.  Then all files
are parsed, cleaned and cast in one plan and written once.  A file with one
record that does not fit its header, or one value that does not read as its
column's type, is refused as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.operators.casting import cast_value
from batchgate.operators.staging import normalize_cell
from batchgate.plans.storage import write_table
from batchgate.session import materialize, new_location
from batchgate.sources import delimited as D


@dataclass(frozen=True)
class FolderLoad:
    """``rows`` of all accepted files, as written, and one row for each file in ``verdicts``."""

    rows: DataFrame
    verdicts: DataFrame


def file_headers(lines: DataFrame) -> DataFrame:
    """``upload_id`` and ``header`` of each file; of the long text column only the headers' lines are read."""
    last = D.record_lines(lines.drop("line")).where("rec_idx = 1").groupBy("upload_id").agg(F.max("line_no").alias("_last"))
    # One small row per file.  Broadcast, or all lines of a file would go to one task.
    own = lines.join(F.broadcast(last), "upload_id").where("line_no <= _last").drop("_last")
    return D.header_records(D.parse_records(own)).select("upload_id", "header")


def header_verdicts(headers: DataFrame, names: list[str]) -> DataFrame:
    """Per file its ``error`` (null: none) and the ``missing`` columns of ``names``; further columns do no harm."""
    h = F.col("header")
    missing = F.array_except(F.array(*map(F.lit, names)), h)
    error = F.when(F.size(F.array_distinct(h)) < F.size(h), "repeated_column").when(F.size(missing) > 0, "missing_column")
    return headers.select("upload_id", "header", error.alias("error"), missing.alias("missing"))


def load_files(lines: DataFrame, schema: T.StructType) -> FolderLoad:
    """Load the files of ``lines`` (as :func:`batchgate.sources.files.numbered_lines` gives them) into a new table.

    The table has ``upload_id``, ``record_no`` (from 1 in its file), ``first_line``
    (where the record starts; the header is in line 1) and the columns of
    ``schema``.  A verdict's ``status`` is ``loaded``, ``repeated_column``,
    ``missing_column``, ``malformed`` or ``cast_failed``.
    """
    names = schema.fieldNames()
    verdicts = materialize(header_verdicts(file_headers(lines), names))
    sound = verdicts.where("error is null").select("upload_id", "header")
    records = D.data_records(D.parse_records(lines.join(sound.select("upload_id"), "upload_id", "left_semi")))
    cells = D.named_cells(records, sound, names, keep=["first_line", (F.col("n_fields") != F.size("header")).alias("_malformed")])
    cast = {f.name: cast_value(normalize_cell(F.col(f"`{f.name}`")), f.dataType) for f in schema}
    failed = F.exists(F.array(*[bad for _, bad in cast.values()]), lambda bad: bad)
    fault = F.when(F.col("_malformed"), "malformed").when(failed, "cast_failed")
    typed = cells.select("upload_id", F.col("row_no").alias("record_no"), "first_line", *[value.alias(c) for c, (value, _) in cast.items()], fault.alias("_fault"))
    written = write_table(typed, new_location(lines.sparkSession, "loaded"))
    faults = materialize(written.where("_fault is not null").groupBy("upload_id").agg(F.max("_fault").alias("fault")))
    rows = written.drop("_fault")
    if faults.limit(1).count():
        rows = write_table(rows.join(faults, "upload_id", "left_anti"), new_location(lines.sparkSession, "loaded"))
    status = F.coalesce("error", "fault", F.lit("loaded"))
    return FolderLoad(rows, verdicts.join(faults, "upload_id", "left").select("upload_id", status.alias("status"), "missing"))
