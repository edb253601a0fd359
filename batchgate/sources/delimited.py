"""Delimited text: raw uploaded files held as lines, and delimited files on storage.

Raw files arrive as one row per physical line (``upload_id``, ``line_no``,
``line``).  A file of any size is parsed by many tasks:

1. Each line gets its quote transition: whether it ends inside a quoted field
   when entered outside quotes, and when entered inside one.  Both are
   whole-line regular expressions per separator, evaluated in the JVM.
2. Lines are taken in blocks.  Within a block, the state entering each line is
   the composition of the earlier transitions, worked out for both states in
   which the block can be entered.
3. A block as a whole is again a transition.  Composing these few rows tells how
   each block is entered, and how many records begin before it.
4. A line entered outside quotes and not blank starts a record.  Lines are
   grouped per record (a record rarely spans more than two lines), also across
   blocks, and its fields are cut with one ``regexp_extract_all``.

Field rules: a field starting with a double quote runs to the next lone quote
(``""`` stands for one quote) and may span lines; text after the closing quote
up to the separator is kept; other fields end at the separator.  Blank lines
outside quotes are skipped.  Nothing is trimmed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.config import SEPARATORS
from batchgate.session import materialize

#: Lines of a file that one task follows.
BLOCK_LINES = 20_000
BOM = "﻿"


def _sep_regex(sep: str) -> tuple[str, str]:
    """(pattern for the separator, its form inside a character class)."""
    if sep == "\t":
        return r"\t", r"\t"
    return re.escape(sep), "\\" + sep if sep in "|;," else sep


def field_pattern(sep: str) -> str:
    s, c = _sep_regex(sep)
    quoted = r'"(?:[^"]++|"")*+"(?:[^' + c + r'"][^' + c + r"]*+)?+"
    plain = r"[^" + c + r'"][^' + c + r"]*+"
    del s
    return r"(?:" + quoted + r"|" + plain + r"|)"


def ends_inside_from_outside(sep: str) -> str:
    s, _ = _sep_regex(sep)
    return r"(?s)\A(?:" + field_pattern(sep) + s + r')*+"(?:[^"]++|"")*+\z'


def ends_inside_from_inside(sep: str) -> str:
    s, c = _sep_regex(sep)
    closed = r'(?:[^"]++|"")*+"(?:[^' + c + r'"][^' + c + r"]*+)?+"
    return r'(?s)\A(?:(?:[^"]++|"")*+|' + closed + r"(?:" + s + field_pattern(sep) + r")*+" + s + r'"(?:[^"]++|"")*+)\z'


def _by_separator(sep_col: Column, make) -> Column:
    out = None
    for sep in SEPARATORS:
        v = make(sep)
        out = F.when(sep_col == sep, v) if out is None else out.when(sep_col == sep, v)
    return out


def _rlike(c: Column, pattern: str) -> Column:
    return c.rlike(pattern)


def with_quotes(lines: DataFrame) -> DataFrame:
    """Add how each line ends when entered outside (``_out0``) or inside quotes (``_out1``; 1: inside), and whether it is blank."""
    sep, line = F.col("separator"), F.col("line")
    outside = _by_separator(sep, lambda s: _rlike(line, ends_inside_from_outside(s))).cast("int")
    inside = _by_separator(sep, lambda s: _rlike(line, ends_inside_from_inside(s))).cast("int")
    return lines.select("*", outside.alias("_out0"), inside.alias("_out1"), (line == "").alias("_blank"))


def _entering(df: DataFrame, within: Sequence[str], order: str, outside: str, inside: str) -> DataFrame:
    """Add the state entering each row if its group is entered outside (``_in0``) or inside quotes (``_in1``).

    A row either forces a state, keeps it or flips it: the last forced state and the flips since decide.
    """
    before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    flips = F.sum((F.col(outside) > F.col(inside)).cast("int")).over(before)
    df = df.withColumn("_flips", F.coalesce(flips, F.lit(0)))
    forced = F.when(F.col(outside) == F.col(inside), F.struct(F.col(outside).alias("to"), F.col("_flips").alias("at")))
    df = df.withColumn("_forced", F.last(forced, ignorenulls=True).over(before))

    def state(start: int) -> Column:
        since = F.col("_flips") - F.coalesce(F.col("_forced.at"), F.lit(0))
        return ((F.coalesce(F.col("_forced.to"), F.lit(start)) + since) % 2).cast("int")

    return df.withColumn("_in0", state(0)).withColumn("_in1", state(1)).drop("_flips", "_forced")


def record_lines(lines: DataFrame) -> DataFrame:
    """Assign each non-blank physical line to its record.

    ``lines`` holds ``upload_id``, ``line_no``, ``line`` and ``separator``
    (one of the supported separators).  Returns the lines that belong to a
    record with ``rec_idx`` (1 = header), ``exit_inside`` (the line ends inside
    a quoted field).
    """
    if "_out0" not in lines.columns:
        lines = materialize(with_quotes(lines))
    place = ["upload_id", "_block"]
    df = _entering(lines.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES)), place, "line_no", "_out0", "_out1")
    upto = Window.partitionBy(*place).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    for entered in "01":
        outside = F.col(f"_in{entered}") == 0
        df = df.withColumn(f"_n{entered}", F.sum((outside & ~F.col("_blank")).cast("int")).over(upto))
        df = df.withColumn(f"_exit{entered}", F.when(outside, F.col("_out0")).otherwise(F.col("_out1")))
    ends = df.groupBy(*place).agg(F.max_by(F.struct("_exit0", "_exit1", "_n0", "_n1"), "line_no").alias("_end")).select(*place, "_end.*")
    earlier = Window.partitionBy("upload_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.sum(F.when(F.col("_in0") == 0, F.col("_n0")).otherwise(F.col("_n1"))).over(earlier)
    blocks = _entering(ends, ["upload_id"], "_block", "_exit0", "_exit1").select(*place, F.col("_in0").alias("_from"), F.coalesce(begun, F.lit(0)).alias("_before"))

    def found(name: str) -> Column:
        return F.when(F.col("_from") == 0, F.col(f"_{name}0")).otherwise(F.col(f"_{name}1"))

    numbered = df.join(blocks, place).withColumn("rec_idx", F.col("_before") + found("n")).withColumn("exit_inside", found("exit") == 1)
    return numbered.where(((found("in") == 1) | ~F.col("_blank")) & (F.col("rec_idx") > 0)).select(
        *[c for c in lines.columns if not c.startswith("_")], "rec_idx", "exit_inside"
    )


def split_fields(text: Column, sep_col: Column) -> Column:
    """Fields of one complete record text, quotes removed, nothing trimmed."""

    def cut(sep: str) -> Column:
        s, _ = _sep_regex(sep)
        return F.regexp_extract_all(F.concat(text, F.lit(sep)), F.lit(r"(?s)(" + field_pattern(sep) + r")" + s), 1)

    raw = _by_separator(sep_col, cut)

    def unquote(f: Column) -> Column:
        body = F.regexp_extract(f, r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z', 1)
        tail = F.regexp_extract(f, r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z', 2)
        return F.when(f.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(f)

    return F.transform(raw, unquote)


def parse_records(lines: DataFrame) -> DataFrame:
    """Records of raw files: ``upload_id``, ``rec_idx`` (1 = header), ``first_line``, ``fields``, ``separator``."""
    rl = record_lines(lines)
    grouped = rl.groupBy("upload_id", "rec_idx", "separator").agg(
        F.min("line_no").alias("first_line"),
        F.array_sort(F.collect_list(F.struct("line_no", "line", "exit_inside"))).alias("_parts"),
    )
    text = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    unclosed = F.element_at("_parts", -1)["exit_inside"]
    text = F.when(F.col("rec_idx") == 1, F.regexp_replace(text, "\\A" + BOM, "")).otherwise(text)
    text = F.when(unclosed, F.concat(text, F.lit('"'))).otherwise(text)
    return grouped.select("upload_id", "rec_idx", "separator", "first_line", split_fields(text, F.col("separator")).alias("fields"))


def lines_with_separator(upload_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Distinct lines of uploads whose logged separator is supported."""
    log = uploads.select("upload_id", "separator").filter(F.col("separator").isin(list(SEPARATORS)))
    return upload_lines.dropDuplicates(["upload_id", "line_no"]).join(log, "upload_id")


def data_records(parsed: DataFrame) -> DataFrame:
    """Data records of parsed files: upload_id, record_no (from 1), first_line, fields, n_fields."""
    return parsed.filter(F.col("rec_idx") > 1).select(
        "upload_id",
        (F.col("rec_idx") - 1).cast("long").alias("record_no"),
        F.col("first_line").cast("long"),
        "fields",
        F.size("fields").cast("int").alias("n_fields"),
    )


def header_records(parsed: DataFrame) -> DataFrame:
    """The header of every parsed file: upload_id, separator, header."""
    return parsed.filter(F.col("rec_idx") == 1).select("upload_id", "separator", F.col("fields").alias("header"))


def read_upload_files(upload_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Data records of raw files whose logged separator is supported."""
    return data_records(parse_records(lines_with_separator(upload_lines, uploads)))


def headers(upload_lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The parsed header of every raw file with a supported separator."""
    return header_records(parse_records(lines_with_separator(upload_lines, uploads)))


def malformed_records(records: DataFrame, header: DataFrame) -> DataFrame:
    """Records whose field count differs from the header's, and header-only files (nulls)."""
    h = header.select("upload_id", F.size("header").cast("int").alias("expected"))
    bad = records.join(h, "upload_id").filter(F.col("n_fields") != F.col("expected")).select(
        "upload_id", "record_no", "first_line", "n_fields", "expected"
    )
    empty = h.join(records.select("upload_id").distinct(), "upload_id", "left_anti").select(
        "upload_id",
        F.lit(None).cast("long").alias("record_no"),
        F.lit(None).cast("long").alias("first_line"),
        F.lit(None).cast("int").alias("n_fields"),
        "expected",
    )
    return bad.unionByName(empty)


def delimited_line(values: Sequence[Column], separator: str) -> Column:
    """One record as text: null is an empty cell, and cells that hold the separator, a quote or a line feed are quoted."""

    def cell(value: Column) -> Column:
        text = value.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(text.contains(separator) | text.contains('"') | text.contains("\n"), quoted).otherwise(text), F.lit(""))

    return F.concat_ws(separator, *map(cell, values))


def named_cells(records: DataFrame, header: DataFrame, cells: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Records with one text column per named cell, found by header name (absent: null), and the columns ``keep``."""
    j = records.join(header.select("upload_id", "header"), "upload_id")
    cols = []
    for c in cells:
        pos = F.array_position(F.col("header"), c)
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).cast("string").alias(c))
    return j.select("upload_id", F.col("record_no").alias("row_no"), *keep, *cols)


def read_batch(
    spark: SparkSession,
    paths: str | Sequence[str],
    separator: str,
    columns: Sequence[str],
    multi_line: bool = True,
) -> DataFrame:
    """Read delimited files with a header, every cell as text.

    Records whose field count differs from the header land in the
    ``_corrupt_record`` column (PERMISSIVE mode); the full parse is persisted
    by the caller before that column is inspected, as Spark requires.
    """
    if separator not in SEPARATORS:
        raise ValueError(f"unsupported separator {separator!r}")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [T.StructField("_corrupt_record", T.StringType())])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", separator)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(paths if isinstance(paths, str) else list(paths))
    )


def write_batch(df: DataFrame, path: str, separator: str) -> None:
    """Write a batch as delimited files with a header, quoting where needed and doubling quotes."""
    if separator not in SEPARATORS:
        raise ValueError(f"unsupported separator {separator!r}")
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("sep", separator)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .csv(path)
    )
