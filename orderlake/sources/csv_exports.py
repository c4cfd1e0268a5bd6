"""Read and write complete CSV exports of any size.

Values may contain line breaks, which Spark's CSV reader supports only by reading each file in a
single task. This reader lets Spark split files at any line and then reassembles multi-line
records: a line with an odd number of quotes (a toggle) opens such a record, and the next toggle
closes it. Each line carries the count of preceding toggles, so it can be classified within its
partition, and only the lines of multi-line records (spans) are shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.execution import broadcast_if_small
from orderlake.functions.csv_text import (
    field_value,
    has_odd_quotes,
    count_delimiters,
    split_fields,
)
from orderlake.model import ROW_NO, Table
from orderlake.operators.cleaning import apply_defaults
from orderlake.sources.scratch import Scratch

# Prefix of every error message about a malformed export.
MALFORMED_MESSAGE = "Malformed export"

_SPLIT_KEY = ["file", "split_start"]
_SPAN_KEY = ["file", "span_no"]
_POSITION_COLUMNS = [ROW_NO, "file", "line_in_file"]
# Broadcast threshold, enough for about a million split offsets. Above it, the lines are shuffled.
_MAX_OFFSET_BYTES = 48 << 20


class MalformedExport(ValueError):
    """Raised when an export cannot be read as its target table."""


class _ExportLines(NamedTuple):
    """An export's lines, split into single-line records and lines of multi-line records."""

    whole: DataFrame
    in_spans: DataFrame


def write_export(
    staged: DataFrame, table: Table, folder: str, compression: str | None = None
) -> None:
    """Write staged rows to a new folder of CSV files that round-trip unchanged and in order.

    With a ``compression`` codec such as ``"gzip"``, each file is read by a single task.
    """
    ordered = staged.orderBy(ROW_NO).select(*table.columns)
    ordered.write.csv(
        folder,
        compression=compression,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, path: str, table: Table, scratch: Scratch | None = None
) -> DataFrame:
    """Read an export as staged rows, mapping fields by position and ignoring header names.

    ``path`` is a CSV file or a folder of CSV files, each with a header, read in natural sort order
    by name. ``row_no`` is the line on which a record starts, counted across all files. Any action
    on the result fails if a record has an unclosed quote, invalid UTF-8 or the wrong number of
    fields.
    """
    lines = _read_numbered_lines(spark, path, scratch or Scratch(spark))
    return _map_fields_to_columns(lines, table.columns, table.columns)


def read_export_by_header(
    spark: SparkSession,
    path: str,
    table: Table,
    load_time: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Like ``read_export``, but map fields by header name. All files must have the same header.

    Matching ignores case and surrounding spaces. Unknown columns are ignored, and missing columns
    get their declared defaults.
    """
    lines = _read_numbered_lines(spark, path, scratch or Scratch(spark))
    records = _assemble_records(lines, _find_multiline_spans(lines))
    names = F.transform(
        split_fields(F.col("text")), lambda f: F.lower(F.trim(field_value(f)))
    )
    headers = records.where("line_in_file = 1").select(names).distinct().take(2)
    if len(headers) > 1:
        raise MalformedExport(
            f"{MALFORMED_MESSAGE}: the files in {path} have different headers"
        )
    header = headers[0][0] if headers else table.columns
    staged = _map_fields_to_columns(
        lines, header, [column for column in table.columns if column in header]
    )
    try:
        return apply_defaults(staged, table, load_time).select(ROW_NO, *table.columns)
    except ValueError as error:
        raise MalformedExport(f"{MALFORMED_MESSAGE}: {error}") from error


def _read_numbered_lines(
    spark: SparkSession, path: str, scratch: Scratch
) -> _ExportLines:
    """Read each line with its position and, if it is part of a multi-line record, its ``span_no``.

    The lines are materialized first, because two scans may split a file at different offsets.
    Any lines of multi-line records are used twice, so they are also materialized separately.
    """
    lines = scratch.keep(_scan_lines(spark, path))
    offsets = scratch.keep(_compute_split_offsets(lines))
    positioned = lines.join(
        broadcast_if_small(offsets, _MAX_OFFSET_BYTES), _SPLIT_KEY
    ).selectExpr(
        "*",
        f"scan_no + to_row_no AS {ROW_NO}",
        "scan_no + to_line_in_file AS line_in_file",
        "toggles_scanned + to_toggles_before AS toggles_before",
    )
    starts_quoted = "(toggles_before % 2 = 1)"
    ends_record = f"{starts_quoted} = toggles AND line_in_file <= n_line_feeds"
    has_crlf = f"{ends_record} AND endswith(text, '\\r')"
    numbered = positioned.selectExpr(
        *_POSITION_COLUMNS,
        "toggles",
        f"{starts_quoted} AS starts_quoted",
        f"IF(toggles OR {starts_quoted}, toggles_before DIV 2, NULL) AS span_no",
        f"IF({has_crlf}, left(text, length(text) - 1), text) AS text",
    )
    single_line = numbered.where("span_no IS NULL")
    multiline = numbered.where("span_no IS NOT NULL")
    has_spans = not offsets.where("n_toggles > 0").isEmpty()
    return _ExportLines(
        single_line, scratch.keep(multiline) if has_spans else multiline.limit(0)
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with per-partition counts of the preceding lines and quote toggles."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("scan_no"),
        F.col("value").alias("text"),
        has_odd_quotes(F.col("value")).alias("toggles"),
    )
    # Each occurrence is an independent counter that increments only when its branch is evaluated.
    counter = "monotonically_increasing_id()"
    return lines.selectExpr(
        "*",
        f"IF(toggles, {counter} - shiftleft(bigint(spark_partition_id()), 33), scan_no - {counter})"
        " AS toggles_scanned",
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute per-split offsets that convert partition-level counts to file or export counts."""
    splits = lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        F.min("scan_no").alias("first_scan_no"),
        F.min("toggles_scanned").alias("first_toggles"),
        F.count("*").alias("n_lines"),
        F.count_if("toggles").alias("n_toggles"),
        F.sum(F.octet_length("text") + 1).alias("n_bytes"),
    )
    # These windows process one row per input split, not per line, so one partition is enough.
    splits = splits.coalesce(1)
    export_window = Window.orderBy(_natural_sort_key("file"), *_SPLIT_KEY)
    by_file = Window.partitionBy("file")
    file_window = by_file.orderBy("split_start")

    def sum_preceding(column: str, window) -> Column:
        return F.sum(column).over(window) - F.col(column)

    # The text reader strips the 3-byte BOM and does not report a missing final LF.
    lacks_final_lf = (F.col("file_size") - F.sum("n_bytes").over(by_file)).isin(-1, 2)
    return splits.select(
        *_SPLIT_KEY,
        "n_toggles",
        (sum_preceding("n_lines", export_window) + 1 - F.col("first_scan_no")).alias(
            "to_row_no"
        ),
        (sum_preceding("n_lines", file_window) + 1 - F.col("first_scan_no")).alias(
            "to_line_in_file"
        ),
        (sum_preceding("n_toggles", file_window) - F.col("first_toggles")).alias(
            "to_toggles_before"
        ),
        (F.sum("n_lines").over(by_file) - lacks_final_lf.cast("int")).alias(
            "n_line_feeds"
        ),
    )


def _find_multiline_spans(lines: _ExportLines) -> DataFrame:
    """Return each multi-line record's position and ``n_fields`` without collecting its lines."""
    n_fields = F.sum(count_delimiters(F.col("text"), F.col("starts_quoted"))) + 1
    spans = lines.in_spans.groupBy(*_SPAN_KEY).agg(
        F.min(ROW_NO).alias(ROW_NO),
        F.min("line_in_file").alias("line_in_file"),
        F.when(F.count_if("toggles") == 2, n_fields).alias("n_fields"),
    )
    return _assert_rows(spans, F.isnotnull("n_fields"), F.lit("a quote is left open"))


def _assemble_records(lines: _ExportLines, spans: DataFrame) -> DataFrame:
    """Union single-line records and reassembled ``spans``, each with its first line's position."""
    line_struct = F.struct(ROW_NO, "text").alias("piece")
    span_lines = lines.in_spans.select(*_SPAN_KEY, line_struct).join(spans, _SPAN_KEY)
    text = F.array_join(F.sort_array(F.collect_list("piece"))["text"], "\n")
    assembled = (
        span_lines.groupBy("span_no", *_POSITION_COLUMNS)
        .agg(text.alias("text"))
        .drop("span_no")
    )
    return lines.whole.select(*_POSITION_COLUMNS, "text").union(assembled)


def _map_fields_to_columns(
    lines: _ExportLines, field_names: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Parse data records into ``row_no`` and ``columns``, given ``field_names`` in file order.

    Field counts are checked first, so stray quotes fail before the lines between them are collected.
    """

    def assert_field_count(df: DataFrame, n_fields: Column) -> DataFrame:
        reason = F.format_string(f"%d fields instead of {len(field_names)}", n_fields)
        is_valid = (
            (F.col("line_in_file") == 1)
            | n_fields.isNull()
            | (n_fields == len(field_names))
        )
        return _assert_rows(df, is_valid, reason)

    spans = assert_field_count(_find_multiline_spans(lines), F.col("n_fields"))
    records = _assemble_records(lines, spans).where("line_in_file > 1")
    # Use a generator (explode) so the check below reuses the split instead of recomputing it.
    fields = F.explode(F.array(split_fields(F.col("text")))).alias("fields")
    df = _assert_rows(records, F.is_valid_utf8("text"), F.lit("no valid UTF-8")).select(
        "*", fields
    )
    return assert_field_count(df, F.size("fields")).select(
        ROW_NO,
        *(
            field_value(F.col("fields")[field_names.index(name)]).alias(name)
            for name in columns
        ),
    )


def _assert_rows(df: DataFrame, condition: Column, reason: Column) -> DataFrame:
    """Fail the job if any row violates ``condition``. Uses a filter so it cannot be pruned."""
    message = F.format_string(
        f"{MALFORMED_MESSAGE}: %s at line %d of %s", reason, "line_in_file", "file"
    )
    return df.where(F.assert_true(condition, message).isNull())


def _natural_sort_key(path_column: str) -> Column:
    """Return a natural sort key that orders ``part-9`` before ``part-10``."""
    padded = F.regexp_replace(path_column, "[0-9]+", "0" * 18 + "$0")
    return F.regexp_replace(padded, "0*([0-9]{18,})", "$1")
