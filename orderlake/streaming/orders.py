"""Streaming jobs that track each order's latest status and match deliveries to payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.execution import run_concurrently
from orderlake.model import ROW_NO
from orderlake.operators.cleaning import filter_valid_rows
from orderlake.operators.joins import semi_join, union_all
from orderlake.operators.pairs import many_to_many_join
from orderlake.schema import PAYMENTS, STATUS_HISTORY
from orderlake.sources.layers import Draft, Layer, schema_ddl
from orderlake.sources.scratch import Scratch, target_or_scratch
from orderlake.streaming.inbox import BACKFILL_BATCHES, backfill_export
from orderlake.streaming.ledgers import build_key_range_filter, sort_by_key
from orderlake.streaming.sinks import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    start_upsert_sink,
    write_batches,
)

LATEST_STATUS = "latest_order_status"
PAID_DELIVERIES = "paid_deliveries"
_PAID_DELIVERIES_SCHEMA = "order_id bigint, status_history_id bigint, payment_id bigint"
# Ledger of all distinct deliveries and approved payments seen so far.
_EVENTS = "events_seen"


def start_latest_status(
    history: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``latest_order_status``, with one row per order.

    Changes are ranked by latest timestamp, then highest ID, then lowest ``row_no``,
    so a late-arriving change never overwrites a newer one.
    """
    change = F.struct("status", "changed_at", "changed_by", "reason")
    sort_key = F.struct("changed_at", "status_history_id", F.bitwise_not(ROW_NO))
    latest = (
        filter_valid_rows(history, STATUS_HISTORY)
        .groupBy("order_id")
        .agg(F.max_by(change, sort_key).alias("latest"))
        .select("order_id", "latest.*")
    )
    return start_upsert_sink(latest, layer, LATEST_STATUS, ["order_id"], trigger)


def start_paid_deliveries(
    history: DataFrame,
    payments: DataFrame,
    layer: Layer,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join deliveries to approved payments by order and append each pair to ``paid_deliveries``.

    Either side may arrive first, with unbounded delay. Both are stored in a table because a
    stream-stream join would keep all state for a hot order key in one partition.
    """
    deliveries = filter_valid_rows(history, STATUS_HISTORY).where(
        "status = 'delivered'"
    )
    approvals = filter_valid_rows(payments, PAYMENTS).where(
        "payment_status = 'approved'"
    )
    events = union_all(
        [
            deliveries.selectExpr(
                "order_id", "false AS is_payment", "status_history_id AS id"
            ),
            approvals.selectExpr("order_id", "true AS is_payment", "payment_id AS id"),
        ]
    )
    layer.create(
        {_EVENTS: schema_ddl(events), PAID_DELIVERIES: _PAID_DELIVERIES_SCHEMA}
    )
    return write_batches(events, layer, _match_batch, trigger)


def stream_latest_order_status(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the status history into a table of each order's latest status."""
    target = target_or_scratch(spark, target)
    history = backfill_export(spark, folder, STATUS_HISTORY, target, batches)
    layer = Layer(spark, f"{target}/{LATEST_STATUS}")
    await_all(start_latest_status(history, layer))
    return layer.snapshot().table(LATEST_STATUS)


def stream_delivered_with_payment(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the status history and payments, and return the distinct delivery-payment pairs."""
    target = target_or_scratch(spark, target)
    history = backfill_export(spark, folder, STATUS_HISTORY, target, batches)
    payments = backfill_export(spark, folder, PAYMENTS, target, batches)
    layer = Layer(spark, f"{target}/{PAID_DELIVERIES}")
    await_all(start_paid_deliveries(history, payments, layer))
    return layer.snapshot().table(PAID_DELIVERIES)


def _match_batch(batch: DataFrame, draft: Draft) -> None:
    spark = draft.layer.spark
    with Scratch(spark) as scratch:
        incoming = scratch.keep(batch)
        candidates = draft.table(_EVENTS).where(
            build_key_range_filter(incoming, "order_id")
        )
        existing = semi_join(candidates, incoming[["order_id"]].distinct(), "order_id")
        combined = incoming.selectExpr("*", "true AS is_new").union(
            existing.selectExpr("*", "false")
        )
        events = scratch.keep(
            combined.groupBy(*incoming.columns).agg(
                F.bool_and("is_new").alias("is_new")
            )
        )
        new_events = sort_by_key(events.where("is_new").drop("is_new"), "order_id")
        run_concurrently(
            spark,
            lambda: draft.append(_EVENTS, new_events),
            lambda: draft.append(PAID_DELIVERIES, _find_new_matches(events)),
        )


def _find_new_matches(events: DataFrame) -> DataFrame:
    """Join each order's new deliveries to all its payments, and existing ones only to new payments."""
    deliveries = events.where("NOT is_payment").selectExpr(
        "order_id",
        "id AS status_history_id",
        "explode(IF(is_new, array(false, true), array(true))) AS new_payment",
    )
    approvals = events.where("is_payment").selectExpr(
        "order_id", "id AS payment_id", "is_new AS new_payment"
    )
    return many_to_many_join(deliveries, approvals, ["order_id", "new_payment"]).drop(
        "new_payment"
    )
