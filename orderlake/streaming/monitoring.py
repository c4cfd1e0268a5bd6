"""Streaming data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.model import ROW_NO, Table
from orderlake.operators.fates import explode_violations, validate_rows
from orderlake.schema import ORDER_ITEMS
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import target_or_scratch
from orderlake.streaming.inbox import BACKFILL_BATCHES, backfill_export
from orderlake.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_overwrite_sink,
)

RULE_COUNTS = "rule_counts"


def start_rule_counts(
    staged: DataFrame, table: Table, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``rule_counts``: running violation counts per column and row-level rule.

    State is bounded to one entry per rule, however long the stream runs.
    """
    counts = (
        explode_violations(validate_rows(staged, table), ROW_NO)
        .groupBy("column_name", "rule_name")
        .agg(
            F.count("*").alias("n_violations"),
            F.min(ROW_NO).alias("first_row_no"),
            F.max(ROW_NO).alias("last_row_no"),
        )
    )
    return start_overwrite_sink(counts, layer, RULE_COUNTS, trigger)


def stream_item_rule_counts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the order items export and return violation counts per row-level rule."""
    target = target_or_scratch(spark, target)
    items = backfill_export(spark, folder, ORDER_ITEMS, target, batches)
    layer = Layer(spark, f"{target}/item_{RULE_COUNTS}")
    await_all(start_rule_counts(items, ORDER_ITEMS, layer))
    return layer.snapshot().table(RULE_COUNTS)
