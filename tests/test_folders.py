"""Loading a folder of delimited files that are read in pieces, on files made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.plans.folders import load_files
from batchgate.sources.files import numbered_lines

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType()), T.StructField("note", T.StringType())])
LONG = "".join(f'{n},2024-03-{n % 28 + 1:02d},"note {n}\nsays ""{n}"""\n' for n in range(400))
FILES = {
    "long.csv": "id,day,note\n" + LONG,
    "other.txt": "note;extra;id;day\n\n one ;x;+07;3/5/2024\nNULL;;8;\n",
    "lacking.csv": "id,note\n1,a\n",
    "twice.csv": "id,day,note,id\n1,,a,2\n",
    "wide.csv": "id,day,note\n1,,a\n2,,b,more\n",
    "typed.csv": "id,day,note\n1,2024-02-30,a\n2,,b\n",
    "empty.csv": "id,day,note\n",
}


@pytest.fixture
def small_pieces(spark):
    """Files are read in pieces of about a thousand bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "1000")
    yield
    for n, value in zip(names, before):
        spark.conf.set(n, value)


def test_files_are_judged_and_loaded(spark, tmp_path, small_pieces):
    for name, text in FILES.items():
        (tmp_path / name).write_text(text, newline="")
    name = F.element_at(F.split("_metadata.file_path", "/"), -1)
    lines = numbered_lines(spark, str(tmp_path), name, F.when(name == "other.txt", ";").otherwise(","))
    assert lines.groupBy("upload_id").agg(F.max("line_no")).where("upload_id = 'long.csv'").first()[1] == 801
    done = load_files(lines, SCHEMA)
    assert {r.upload_id: (r.status, r.missing) for r in done.verdicts.collect()} == {
        "long.csv": ("loaded", []), "other.txt": ("loaded", []), "lacking.csv": ("missing_column", ["day"]), "twice.csv": ("repeated_column", []),
        "wide.csv": ("malformed", []), "typed.csv": ("cast_failed", []), "empty.csv": ("loaded", []),
    }
    rows = {(r.upload_id, r.record_no): tuple(r)[2:] for r in done.rows.collect()}
    want = {("long.csv", n + 1): (2 * n + 2, n, dt.date(2024, 3, n % 28 + 1), f'note {n}\nsays "{n}"') for n in range(400)}
    want |= {("other.txt", 1): (3, 7, dt.date(2024, 3, 5), "one"), ("other.txt", 2): (4, 8, None, None)}
    assert rows == want


def test_lines_are_numbered_across_the_pieces_of_a_file(spark, tmp_path, small_pieces):
    for piece, lines in enumerate([range(300), range(300, 310), range(310, 900)]):
        folder = tmp_path / "file_no=4"
        folder.mkdir(exist_ok=True)
        (folder / f"part-{piece:05d}.txt").write_text("".join(f"line {n}\n" for n in lines))
    lines = numbered_lines(spark, str(tmp_path), F.col("file_no"), F.lit(","))
    assert sorted((r.line_no, r.line) for r in lines.collect()) == [(n + 1, f"line {n}") for n in range(900)]
