"""Raw file parsing against Python's csv module, and the write/read round trip."""

import csv
import io
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from batchgate.sources import delimited as D

# Made-up raw files: quoted separators, doubled quotes, a quoted line break,
# blank lines and a record with a field too many.
FILES = {
    "u1": (",", 'longitude,latitude,genus\n4.8,45.7,Acer\n"4,9",45.8,"Ti""lia"\n\n4.85,45.75,"Quer\ncus"\n4.86,45.76,Pinus,extra\n'),
    "u2": (";", 'way_ref;highway;name\nFW-1;footway;"Rue; du Lac"\nFW-2;path;\n'),
    "u3": ("\t", "a\tb\nx\t\n\ty\n"),
    "u4": ("|", 'a|b\n"p|q"|r\n'),
    "u5": (",", "a,b\n"),
}


def _frames(spark):
    lines, log = [], []
    for uid, (sep, text) in FILES.items():
        log.append((uid, sep))
        for i, line in enumerate(text.split("\n")[:-1], start=1):
            lines.append((uid, i, line))
    return (
        spark.createDataFrame(lines, "upload_id string, line_no long, line string"),
        spark.createDataFrame(log, "upload_id string, separator string"),
    )


def _expected(sep, text):
    rows = [r for r in csv.reader(io.StringIO(text), delimiter=sep, quotechar='"', doublequote=True, strict=False) if r]
    return rows[0], rows[1:]


def test_records_match_python_csv(spark):
    lines, log = _frames(spark)
    recs = D.read_upload_files(lines, log).collect()
    heads = {r.upload_id: list(r.header) for r in D.headers(lines, log).collect()}
    for uid, (sep, text) in FILES.items():
        header, body = _expected(sep, text)
        assert heads[uid] == header
        got = sorted((r.record_no, list(r.fields)) for r in recs if r.upload_id == uid)
        assert [f for _, f in got] == body
        assert [n for n, _ in got] == list(range(1, len(body) + 1))


def test_malformed_records(spark):
    lines, log = _frames(spark)
    bad = D.malformed_records(D.read_upload_files(lines, log), D.headers(lines, log)).collect()
    found = {(r.upload_id, r.record_no) for r in bad}
    # u1 record 4 has a field too many; u5 is header only (no record number).
    assert ("u1", 4) in found
    assert any(u == "u5" for u, _ in found)
    assert {u for u, _ in found} == {"u1", "u5"}


def test_write_read_round_trip(spark):
    rows = [("1", "a,b", 'say "hi"', None), ("2", "", "line\nbreak", "x")]
    df = spark.createDataFrame(rows, "id string, p string, q string, r string")
    for sep in (",", ";", "\t", "|"):
        path = tempfile.mkdtemp(prefix="roundtrip-") + "/out"
        D.write_batch(df, path, sep)
        back = D.read_batch(spark, path, sep, df.columns).drop("_corrupt_record")
        assert sorted(back.collect()) == sorted(df.collect())
        assert back.filter(F.col("id").isNull()).count() == 0


@pytest.mark.parametrize("block", [1, 2, 7])
def test_quoted_line_breaks_cross_the_edges_of_blocks(spark, block, monkeypatch):
    monkeypatch.setattr(D, "BLOCK_LINES", block)
    rng = random.Random(block)
    cells = ["x", "", 'say "hi"', "two\nlines", "a\n\n\nb,c", '"', ",", "\n"]
    files = {f"f{i}": [["id", "value"]] + [[str(n), rng.choice(cells)] for n in range(30)] for i in range(4)}
    lines = []
    for name, records in files.items():
        out = io.StringIO()
        csv.writer(out, lineterminator="\n").writerows(records)
        lines += [(name, n, line) for n, line in enumerate(out.getvalue().split("\n")[:-1], 1)]
    log = spark.createDataFrame([(name, ",") for name in files], "upload_id string, separator string")
    found = D.read_upload_files(spark.createDataFrame(lines, "upload_id string, line_no long, line string"), log).collect()
    for name, records in files.items():
        assert [r.fields for r in sorted((r for r in found if r.upload_id == name), key=lambda r: r.record_no)] == records[1:]
