"""Delimited text: field splitting of landed lines, and CSV folders written and read back.

Landed extracts arrive as one row per line (file name, line number, text). Splitting is a
regular expression evaluated in the JVM: a field is either a double-quoted run, where '""'
stands for one quote and the separator may occur, or plain text up to the next separator.
Each line is split on its own, so the work spreads over all tasks whatever the file sizes; the
only per-file information, the header, is one small row per file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import trim_space
from starmart.operators.joins import lookup_join
from starmart.session import Workspace
from starmart.sources.tables import type_text_columns


def _field_pattern(sep: str) -> str:
    s = re.escape(sep)
    return rf'{s}("(?:[^"]++|"")*+"[^{s}]*|[^{s}]*)'


def split_fields(line: Column | str, sep: str = ";") -> Column:
    """Raw field texts of a delimited line, quotes still in place; '' gives no field."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(sep), c), F.lit(_field_pattern(sep)), 1)


def _record_pattern(sep: str) -> str:
    s = re.escape(sep)
    # Within a field a carriage return ends the record only before a line feed. Empty lines are no records.
    plain = rf"(?:[^{s}\r\n]|\r(?!\n))*+"
    field = rf'(?:"[^"]*+(?:""[^"]*+)*+"{plain}|{plain})'
    return rf"(?!\r?\n|\z){field}(?:{s}{field})*+"


def split_records(text: Column | str, sep: str = ";") -> Column:
    """Records of a whole delimited text, in order and as written; empty lines are left out.

    LF or CRLF ends a record, except inside a quoted field, which keeps its line breaks.
    """
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text, F.lit(_record_pattern(sep)), F.lit(0))


def first_record(text: Column | str, sep: str = ";") -> Column:
    """The first of :func:`split_records`, found without cutting the rest; '' when there is none."""
    return F.regexp_extract(F.col(text) if isinstance(text, str) else text, _record_pattern(sep), 0)


_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def unquote(field: Column) -> Column:
    """Text of one raw field: a quoted field loses its quotes and '""' becomes '"'.

    Only fields that start with a quote go through the regular expressions.
    """
    inner = F.regexp_extract(field, _QUOTED, 1)
    return (
        F.when(~field.startswith('"'), field)
        .when(
            field.rlike(r'^"(?:[^"]++|"")*+"'),
            F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.regexp_extract(field, _QUOTED, 2)),
        )
        .otherwise(field)
    )


def landed_headers(lines: DataFrame, sep: str = ";") -> DataFrame:
    """One row per file: ``file_name``, ``header_raw`` (fields as written), ``header`` (trimmed names),
    ``header_fields`` (their number). Line 1 of each file is its header."""
    raw = lines.where(F.col("line_no") == 1).select("file_name", split_fields("line", sep).alias("header_raw"))
    return raw.select(
        "file_name",
        "header_raw",
        F.transform("header_raw", lambda f: trim_space(unquote(f))).alias("header"),
        F.size("header_raw").cast("int").alias("header_fields"),
    )


def landed_data_lines(
    lines: DataFrame,
    headers: DataFrame,
    sep: str = ";",
    how: str = "inner",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Non-empty data lines (line_no above 1) split into fields, beside their file's header.

    Adds ``fields``, ``n_fields``, ``header``, ``header_fields`` and ``kept``: a line is kept when
    it has no more fields than its header; a shorter line is kept and later padded with NULL.
    ``carry`` names further line columns to keep.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select("file_name", "line_no", "line", *carry)
    data = data.withColumn("fields", split_fields("line", sep)).withColumn("n_fields", F.size("fields").cast("int"))
    joined = lookup_join(data, headers, ["file_name"], ["header", "header_fields"], null_safe=False, how=how)
    return joined.withColumn("kept", F.col("n_fields") <= F.col("header_fields"))


def fields_by_name(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Pick fields by header name: one text column per name, NULL past the end of a short line
    or when the file's header lacks the name.

    The line's fields are unquoted once, as an array, before picking; unquoting inside every
    picked column would repeat the work per column and grow the generated code past the size
    at which Spark stops compiling it.
    """
    values = df.withColumn("__values", F.transform("fields", unquote))
    cols = [F.col(k) for k in keep]
    for name in names:
        pos = F.array_position("header", F.lit(name)).cast("int")
        cols.append(F.when(pos > 0, F.try_element_at("__values", pos)).alias(name))
    return values.select(*cols)


# Options shared by the CSV writer and reader so that a folder reads back exactly as written.
CSV_DIALECT: dict[str, str] = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Rows of one part of a written folder. A part is read by a single task, since its cells may hold line breaks.
ROWS_PER_PART = 100_000


def write_csv(df: DataFrame, path: str, *, mode: str = "errorifexists", options: Mapping[str, str] | None = None) -> None:
    """Write a folder of comma-separated parts with a header; NULL is an empty field, '' is '""'.

    However many rows a task writes, no part gets more than ``ROWS_PER_PART``.
    """
    opts = {**CSV_DIALECT, "maxRecordsPerFile": str(ROWS_PER_PART), **(options or {})}
    df.write.mode(mode).options(**opts).csv(path)


# What the reader yields for a quoted empty field, so that '' and NULL stay apart: with an
# empty null marker the reader would turn both into NULL.
_EMPTY_MARK = "\u0000starmart:empty\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a folder written by :func:`write_csv` with declared column types.

    Header names must match the schema, quoted line breaks are allowed, a malformed row fails
    the job instead of being skipped, and '' reads back as '' while an empty field is NULL.
    """
    opts = {**CSV_DIALECT, "emptyValue": _EMPTY_MARK, "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false"}
    opts.update(options or {})
    df = spark.read.options(**opts).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )


#: Lines of a block that are kept together in one row while a file is read.
LINES_TOGETHER = 1_000


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring lines of a block as one text, with how many they are and how many have an odd number of quotes."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        files, blocks, places, lines = batch.columns
        changed = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(blocks[1:], blocks[:-1])).to_numpy(zero_copy_only=False)
        bounds = np.union1d(np.flatnonzero(changed) + 1, np.append(np.arange(0, n, LINES_TOGETHER), n))
        starts = bounds[:-1]
        columns = [column.take(pa.array(starts)) for column in (files, blocks, places)]
        odd = np.add.reduceat(_odd_quotes(lines), starts)
        yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(bounds)), pa.array(odd), _together(lines, bounds)], ["file_name", "block", "pos", "n", "odd_lines", "text"])


def _odd_quotes(lines: pa.Array) -> np.ndarray:
    """1 for each line with an odd number of quotes, else 0."""
    return pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64) & 1


def _together(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The lines from each bound up to the next as one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), lines), "\n")


def _stretches_and_places(work: Workspace, path: str) -> tuple[DataFrame, DataFrame]:
    """The lines of the files under ``path`` in stretches, and the place of each stretch in its file.

    The files are scanned once: lines are written with their block and their place in it, so what is
    worked out from the stretches always fits the lines, however the files were split. After a line with an
    odd number of quotes a quoted cell is open that was closed before, or the reverse. A stretch knows how
    many lines come before it, whether it starts and ends inside a quoted cell, and for one that starts
    inside, in which stretch (``opened_at``) that record begins. Only these numbers are put in order,
    never the lines.
    """
    scanned = work.spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    packed = scanned.mapInArrow(_stretches, "file_name string, block bigint, pos bigint, n bigint, odd_lines bigint, text string")
    lines = work.keep(packed, "lines", compression="zstd")
    earlier = Window.orderBy("file_name", "block", "pos").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file_name").orderBy("block", "pos")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    places = lines.select(
        "file_name",
        "block",
        "pos",
        "odd_lines",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"),
        (F.coalesce(F.sum("odd_lines").over(before), F.lit(0)) % 2).alias("starts_inside"),
        (F.sum("odd_lines").over(in_file.rowsBetween(Window.unboundedPreceding, 0)) % 2).alias("ends_inside"),
        F.lead("pos").over(in_file).isNull().alias("ends_file"),
    )
    # A record that is still open at a stretch's end began there, unless the whole stretch lies inside one cell.
    opens = F.when((F.col("ends_inside") == 1) & ((F.col("starts_inside") == 0) | (F.col("odd_lines") > 0)), F.col("pos"))
    placed = places.withColumn("opened_at", F.last(opens, ignorenulls=True).over(before))
    return lines, work.keep(placed.drop("block", "odd_lines"), "places")


def _ended(line: Column | str) -> Column:
    """A line or record without the carriage return of a CRLF line end."""
    return F.regexp_replace(line, r"\r\z", "")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``file_name``, ``line_no`` (1-based within its
    file), ``row_no`` (1-based across all files in name order) and ``line``.

    LF or CRLF ends a line. Files are read in blocks by many tasks, and a line's number is its stretch's
    offset plus its place in the stretch; offsets are prefix sums over one small row per stretch. Empty lines
    are kept and numbered, and a quoted cell holding a line break is split: see :func:`read_records`.
    """
    lines, places = _stretches_and_places(Workspace(spark, "delimited"), path)
    joined = lookup_join(lines, places, ["pos"], ["rows_before", "lines_before"], null_safe=False)
    each = joined.select("file_name", "lines_before", "rows_before", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    place = F.col("place") + 1
    return each.select("file_name", (F.col("lines_before") + place).alias("line_no"), (F.col("rows_before") + place).alias("row_no"), _ended("line").alias("line"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each stretch. One that runs over an end of it is a piece, with the stretch it began in as ``record``."""
    for batch in batches:
        for row in batch.to_pylist():
            lines = pa.array(row["text"].split("\n"), pa.string())
            odd = _odd_quotes(lines)
            after = (row["starts_inside"] + np.cumsum(odd)) & 1
            starts = np.union1d([0], np.flatnonzero(after == odd))  # outside a cell before the line
            record = [None] * len(starts)
            if after[-1]:
                record[-1] = row["pos"]
            if row["starts_inside"]:
                record[0] = row["opened_at"]
            columns = [pa.array([row["file_name"]] * len(starts)), pa.array(starts + row["lines_before"] + 1), pa.array(starts + row["rows_before"] + 1)]
            columns += [_together(lines, np.append(starts, len(lines))), pa.array(record, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["file_name", "line_no", "row_no", "line", "record"])


def read_records(spark: SparkSession, path: str, work: Workspace | None = None) -> DataFrame:
    """Like :func:`read_lines`, but a line break inside a quoted cell doesn't end the ``line``.

    ``line_no`` and ``row_no`` are those of the line on which a record starts; line breaks inside it are
    kept as they are. A quote opens a cell or closes it, also as part of a doubled one, so whether a line
    starts inside a cell follows from how many quotes come before it. Each stretch of lines counts its own,
    and a prefix sum tells each one how it starts, so it is cut into records where it stands: only records
    that run over its ends are brought together. A file whose last cell is never closed fails.
    The records are kept in ``work``, or in a workspace of their own.
    """
    work = work or Workspace(spark, "delimited")
    lines, places = _stretches_and_places(work, path)
    unclosed = places.where("ends_file and ends_inside = 1").select("file_name").first()
    if unclosed:
        raise ValueError(f"a quoted cell is never closed in {unclosed.file_name}")
    placed = lookup_join(lines.select("file_name", "pos", "text"), places, ["pos"], ["rows_before", "lines_before", "starts_inside", "opened_at"], null_safe=False)
    cut = placed.mapInArrow(_pieces, "file_name string, line_no bigint, row_no bigint, line string, record bigint")
    pieces = work.keep(cut, "records", compression="zstd")
    work.drop("lines", "places")
    columns = ["file_name", "line_no", "row_no", "line"]
    whole = pieces.where("record is null").select(*columns)
    return whole.unionByName(_joined(pieces.where("record is not null"), ["file_name", "record"]).select(*columns)).withColumn("line", _ended("line"))


def _joined(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per value of ``keys``: its lines in order as one text, with the numbers of the first."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    grouped = pieces.groupBy(*keys).agg(in_order.alias("lines"), F.min("line_no").alias("line_no"), F.min("row_no").alias("row_no"))
    return grouped.withColumn("line", F.array_join(F.transform("lines", lambda x: x["line"]), "\n")).drop("lines")


def read_delimited_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    *,
    sep: str = ";",
    order_column: str | None = "row_no",
    line_column: str | None = None,
    work: Workspace | None = None,
) -> DataFrame:
    """Read delimited files with a header into the declared ``columns``, found by header name.

    Files are shared among tasks in blocks, whatever their size, and quoted cells may hold line breaks.

    Header names are matched after removing surrounding white space, so column order may differ
    between files. A line with more fields than its header is skipped and a shorter one padded
    with NULL; cells are typed by declaration with missing-value tokens read as NULL. When
    ``order_column`` is declared but absent from the files, it is filled with the line's
    position across all files, which then serves as first-seen order. ``line_column`` adds the line
    of its file on which each record starts, as the first column. Fails up front, naming them, when a
    declared column is missing from any file's header.
    """
    lines = read_records(spark, path, work)
    heads = landed_headers(lines, sep)
    lacking = heads.select(
        *[F.sum(F.when(~F.array_contains("header", n), 1).otherwise(0)).alias(n) for n in columns]
    ).first()
    absent = {n for n in columns if lacking is not None and (lacking[n] or 0) > 0}
    fill_order = order_column in absent
    absent.discard(order_column)
    if absent:
        raise ValueError(f"delimited source {path} lacks column(s): {', '.join(sorted(absent))}")
    names = [c for c in columns if not (fill_order and c == order_column)]
    parsed = landed_data_lines(lines, heads, sep, carry=("row_no",))
    parsed = parsed.withColumnsRenamed({"line_no": "__line", "row_no": "__row"})
    picked = fields_by_name(parsed.where(F.col("kept")), names, keep=("__line", "__row"))
    typed = type_text_columns(picked, {n: columns[n] for n in names})
    if fill_order:
        typed = typed.withColumn(order_column, F.col("__row").cast(columns[order_column]))
    numbers = [F.col("__line").alias(line_column)] if line_column else []
    return typed.select(*numbers, *[F.col(f"`{n}`") for n in columns])
