"""Streaming sources over directories of Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from orderlake.execution import estimated_bytes, count_input_files
from orderlake.model import Table
from orderlake.sources.landing import LandingZone
from orderlake.sources.layers import Layer

# Minimum number of micro-batches in a backfill, provided there are enough rows.
BACKFILL_BATCHES = 3
# Input size limit per micro-batch. A backfill uses more batches if it would exceed this.
MAX_BATCH_BYTES = 8 << 30


def read_inbox(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files in ``folder`` with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


def read_backfill_stream(
    spark: SparkSession, path: str, schema: str, inbox_path: str, batches: int
) -> DataFrame:
    """Read a stored table as a stream of several micro-batches.

    A table with enough files is streamed in place. Otherwise it is first copied into more files
    in the layer at ``inbox_path``, so a restarted job reads the same files.
    """
    df = spark.read.schema(schema).parquet(path)
    if count_input_files(df) <= batches:
        layer = Layer(spark, inbox_path)
        if not layer.latest_version():
            draft = layer.draft()
            draft.write("rows", df, maxRecordsPerFile=math.ceil(df.count() / batches))
            draft.publish()
        snapshot = layer.snapshot()
        df = snapshot.table("rows")
        path = layer.path(*snapshot.tables["rows"].parts)
    batch_bytes = min(max(1, estimated_bytes(df) // batches), MAX_BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def backfill_export(
    spark: SparkSession, folder: str, table: Table, target: str, batches: int
) -> DataFrame:
    """Stream a table's export from the landing zone for a job that writes to ``target``."""
    path = LandingZone(spark, folder).export_path(table)
    return read_backfill_stream(
        spark, path, table.staging_schema, f"{target}/inbox/{table.name}", batches
    )
