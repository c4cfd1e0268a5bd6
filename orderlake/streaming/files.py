"""Streaming ingestion of delivered CSV files, staging each atomically and exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.execution import map_concurrently
from orderlake.functions.csv_text import field_value
from orderlake.functions.sql_text import sql_literal
from orderlake.model import Table
from orderlake.operators.joins import union_all
from orderlake.schema import TABLES
from orderlake.sources.delivered_files import EMPTY, OK, explode_records, parse_files
from orderlake.sources.landing import DELIVERED_FILES_SCHEMA, LandingZone
from orderlake.sources.layers import Draft, Layer, Snapshot
from orderlake.sources.scratch import Scratch, target_or_scratch
from orderlake.streaming.inbox import BACKFILL_BATCHES, read_backfill_stream
from orderlake.streaming.sinks import AVAILABLE_NOW, Trigger, await_all, write_batches

# One row per file. Rejected files retain their content so they can be fixed and resubmitted.
FILE_LOG = "file_log"
_FILE_LOG_SCHEMA = "file_id bigint, table_name string, verdict string, accepted boolean, content string"


def start_file_staging(
    files: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append well-formed files to the seven staging tables and log every file in ``file_log``.

    Fields are staged as strings. Each record keeps its ``file_id`` and ``record_no`` in the file.
    """
    schemas = {
        t.name: f"file_id bigint, record_no bigint, {t.text_schema}" for t in TABLES
    }
    layer.create({**schemas, FILE_LOG: _FILE_LOG_SCHEMA})
    return write_batches(files, layer, _stage_batch, trigger)


def staged_file_totals(snapshot: Snapshot) -> DataFrame:
    """Count accepted files, rejected files, staged records and null fields per table."""
    file_counts = (
        snapshot.table(FILE_LOG)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(accepted) AS n_files_accepted"),
            F.expr("count_if(NOT accepted) AS n_files_refused"),
        )
    )
    record_counts = union_all(
        snapshot.table(table.name).selectExpr(
            f"{sql_literal(table.name)} AS table_name",
            "count(*) AS n_records",
            " + ".join(f"count_if({name} IS NULL)" for name in table.columns)
            + " AS n_null_fields",
        )
        for table in TABLES
    )
    totals = record_counts.join(file_counts, "table_name", "left").fillna(0)
    return totals.select(*file_counts.columns, "n_records", "n_null_fields")


def stream_stage_export_files(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the delivered files into staging and return the totals for each table."""
    target = target_or_scratch(spark, target)
    path = LandingZone(spark, folder).delivered_files_path()
    files = read_backfill_stream(
        spark, path, DELIVERED_FILES_SCHEMA, f"{target}/inbox/files", batches
    )
    layer = Layer(spark, f"{target}/staged_files")
    await_all(start_file_staging(files, layer))
    return staged_file_totals(layer.snapshot())


def _stage_batch(files: DataFrame, draft: Draft) -> None:
    spark = draft.layer.spark
    with Scratch(spark) as scratch:
        is_accepted = F.col("verdict").isin(OK, EMPTY)
        rejected_content = F.when(~is_accepted, F.col("content"))
        parsed = scratch.keep(
            parse_files(files).withColumns(
                {"accepted": is_accepted, "content": rejected_content}
            )
        )
        dfs_by_table = {
            table.name: _extract_table_records(parsed, table) for table in TABLES
        }
        dfs_by_table[FILE_LOG] = parsed[
            ["file_id", "table_name", "verdict", "accepted", "content"]
        ]
        map_concurrently(
            spark, lambda name: draft.append(name, dfs_by_table[name]), dfs_by_table
        )


def _extract_table_records(parsed: DataFrame, table: Table) -> DataFrame:
    files = parsed.where(F.col("table_name") == table.name)
    records = explode_records(files, F.col("verdict") == OK)
    decoded = records.withColumn("fields", F.transform("fields", field_value))
    column_exprs = (
        f"fields[{i}] AS {column}" for i, column in enumerate(table.columns)
    )
    return decoded.selectExpr("file_id", "record_no", *column_exprs)
