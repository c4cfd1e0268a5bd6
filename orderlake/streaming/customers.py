"""Streaming deduplication of customers, keeping the first account per phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.model import ROW_NO, Table
from orderlake.operators.cleaning import filter_valid_rows
from orderlake.operators.fates import quarantine_name, quarantined_rows, validate_rows
from orderlake.schema import CUSTOMERS
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import target_or_scratch
from orderlake.streaming.inbox import BACKFILL_BATCHES, backfill_export
from orderlake.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    start_append_sink,
    await_all,
    start_upsert_sink,
)

PHONE_WINNERS = "phone_winners"


def start_phone_winners(
    customers: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``phone_winners``: the first valid record and duplicate count per phone number."""
    account = F.struct(ROW_NO, "customer_id", "full_name", "email")
    deduplicated = (
        filter_valid_rows(customers, CUSTOMERS)
        .groupBy("phone")
        .agg(
            F.min_by(account, ROW_NO).alias("first"),
            (F.count("*") - 1).alias("n_skipped"),
        )
        .select("phone", "first.*", "n_skipped")
    )
    return start_upsert_sink(deduplicated, layer, PHONE_WINNERS, ["phone"], trigger)


def start_quarantine(
    staged: DataFrame, table: Table, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append invalid incoming rows to the table's quarantine."""
    invalid = quarantined_rows(validate_rows(staged, table), table)
    return start_append_sink(invalid, layer, quarantine_name(table), trigger)


def stream_customer_dedupe(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the customers export, deduplicating by phone number and quarantining invalid rows."""
    target = target_or_scratch(spark, target)
    customers = backfill_export(spark, folder, CUSTOMERS, target, batches)
    dedupe_layer = Layer(spark, f"{target}/{PHONE_WINNERS}")
    quarantine_layer = Layer(spark, f"{target}/{quarantine_name(CUSTOMERS)}")
    await_all(
        start_phone_winners(customers, dedupe_layer),
        start_quarantine(customers, CUSTOMERS, quarantine_layer),
    )
    return dedupe_layer.snapshot().table(PHONE_WINNERS)
