"""Parse small CSV files delivered as table rows of ``file_id``, ``table_name`` and ``content``.

Each file is parsed and validated within a single row, so these jobs need no aggregation.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import repartition_if_small
from orderlake.functions.csv_text import (
    field_value,
    has_odd_quotes,
    split_fields,
    split_records,
)
from orderlake.functions.sql_text import sql_literal
from orderlake.model import Field
from orderlake.schema import TABLES
from orderlake.sources.landing import LandingZone

UNKNOWN_TABLE = "unknown_table"
EMPTY = "empty"
OPEN_QUOTE = "open_quote"
BAD_FIELD_COUNT = "bad_field_count"
OK = "ok"


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into one row, with a ``verdict`` on whether it can be read by position.

    The row also includes the declared ``columns``, the lowercased ``header`` names, and
    ``records``, the data records as arrays of raw, still-quoted fields.
    """
    content = F.coalesce("content", F.lit(""))
    tokenized = repartition_if_small(files, "file_id").select(
        "file_id",
        "table_name",
        "content",
        _declared_column_attribute(lambda field: field.name).alias("columns"),
        content.isin("", "\ufeff").alias("is_empty"),
        has_odd_quotes(content).alias("quote_open"),
        F.transform(split_records(content), split_fields).alias("lines"),
    )
    parsed = tokenized.withColumns(
        {
            "header": F.transform(
                F.get("lines", 0), lambda f: F.lower(F.trim(field_value(f)))
            ),
            "records": F.slice("lines", 2, F.size("lines")),
        }
    )
    verdict = (
        F.when(F.isnull("columns"), UNKNOWN_TABLE)
        .when(F.col("is_empty"), EMPTY)
        .when(F.col("quote_open"), OPEN_QUOTE)
        .when(F.exists("records", _field_count_mismatch("columns")), BAD_FIELD_COUNT)
        .otherwise(OK)
    )
    return parsed.withColumn("verdict", verdict).drop("is_empty", "quote_open", "lines")


def explode_records(parsed: DataFrame, is_valid: Column, *columns: str) -> DataFrame:
    """Explode valid files into rows of ``file_id``, ``*columns``, ``record_no`` and ``fields``."""
    records = parsed.select(
        "file_id", *columns, F.posexplode(F.when(is_valid, F.col("records")))
    )
    return records.selectExpr(
        "file_id", *columns, "pos + 1L AS record_no", "col AS fields"
    )


def check_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the delivered files before loading, returning one row per file.

    ``verdict`` indicates whether the file can be read by position. If the file could be split into
    records, the row also reports their count, the first one with the wrong number of fields, and
    whether the header is the ``same`` as declared, ``reordered`` or ``different``.
    """
    is_bad = _field_count_mismatch("columns")
    first_bad = F.array_position(F.transform("records", is_bad), True)
    metrics = {
        "n_records": F.size("records").cast("bigint"),
        "n_bad": F.size(F.filter("records", is_bad)).cast("bigint"),
        "first_bad": F.when(F.col("verdict") == BAD_FIELD_COUNT, first_bad),
        "header_match": F.when(F.col("header") == F.col("columns"), "same")
        .when(F.sort_array("header") == F.sort_array("columns"), "reordered")
        .otherwise("different"),
    }
    is_parseable = F.col("verdict").isin(OK, BAD_FIELD_COUNT)
    return parse_files(LandingZone(spark, folder).delivered_files()).select(
        "file_id",
        "verdict",
        *(F.when(is_parseable, metric).alias(name) for name, metric in metrics.items()),
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered files by column position, returning one row per raw field value.

    A single malformed record rejects the entire file, so files are never partially loaded.
    """
    parsed = parse_files(LandingZone(spark, folder).delivered_files())
    records = explode_records(parsed, F.col("verdict") == OK, "columns")
    fields = records.select(
        "file_id", "record_no", F.inline(F.arrays_zip("columns", "fields"))
    )
    return fields.select(
        "file_id",
        "record_no",
        F.col("columns").alias("column_name"),
        field_value(F.col("fields")).alias("field_value"),
    )


def read_exports_by_header(
    spark: SparkSession, folder: str, load_time: str = "2026-08-01 00:00:00"
) -> DataFrame:
    """Read the delivered files by header name, returning one row per record and column.

    This handles files with reordered or missing columns. A missing column takes its declared
    default and is marked ``defaulted``. The entire file is rejected if it lacks a column with no
    default, has an unclosed quote, or has a record whose field count differs from the header's.
    """
    bindings = F.zip_with(
        "columns",
        _declared_column_attribute(lambda field: field.default_text(load_time)),
        lambda name, default: F.struct(
            name.alias("column_name"),
            default.alias("default_text"),
            F.array_position("header", name).cast("int").alias("position"),
        ),
    )
    is_valid = (
        F.col("verdict").isin(OK, BAD_FIELD_COUNT)
        & F.forall(
            "bindings", lambda b: (b["position"] > 0) | b["default_text"].isNotNull()
        )
        & ~F.exists("records", _field_count_mismatch("header"))
    )

    def resolve_field(binding: Column) -> Column:
        defaulted = binding["position"] == 0
        source_value = field_value(F.get("fields", binding["position"] - 1))
        return F.struct(
            binding["column_name"].alias("column_name"),
            F.when(defaulted, binding["default_text"])
            .otherwise(source_value)
            .alias("field_value"),
            defaulted.alias("defaulted"),
        )

    parsed = parse_files(LandingZone(spark, folder).delivered_files()).withColumn(
        "bindings", bindings
    )
    records = explode_records(parsed, is_valid, "bindings")
    return records.select(
        "file_id", "record_no", F.inline(F.transform("bindings", resolve_field))
    )


def _declared_column_attribute(getter: Callable[[Field], str | None]) -> Column:
    """Return an array with one attribute per column of ``table_name``, or null if it is unknown."""
    branches = []
    for table in TABLES:
        literals = (
            "NULL" if value is None else sql_literal(value)
            for value in map(getter, table.fields)
        )
        branches.append(
            f"WHEN {sql_literal(table.name)} THEN array({', '.join(literals)})"
        )
    return F.expr(f"CASE table_name {' '.join(branches)} END")


def _field_count_mismatch(names_column: str) -> Callable[[Column], Column]:
    return lambda fields: F.size(fields) != F.size(names_column)
