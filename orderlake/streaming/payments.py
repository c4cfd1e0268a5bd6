"""Streaming jobs that load and aggregate payments, deduplicated by payment ID.

The row with the lowest ``row_no`` is kept for each ID. If it arrives after another row with the
same ID, it supersedes that row, and the superseded row's effects are reversed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.execution import run_concurrently
from orderlake.functions.money import to_money_total
from orderlake.model import RAW, ROW_NO
from orderlake.operators.cleaning import converted_value, filter_valid_rows
from orderlake.operators.fates import (
    is_loaded,
    quarantine_name,
    quarantine_schema,
    quarantined_rows,
    reject_as_duplicates,
    validate_rows,
)
from orderlake.operators.joins import union_all
from orderlake.plans.migration import (
    core_layer,
    lineage_ledger_name,
    write_missing_tables,
)
from orderlake.schema import CUSTOMERS, ORDERS, PAYMENTS
from orderlake.shop import open_shop
from orderlake.sources.layers import Draft, Layer, Snapshot, schema_ddl
from orderlake.sources.scratch import Scratch, target_or_scratch
from orderlake.streaming.inbox import BACKFILL_BATCHES, backfill_export
from orderlake.streaming.ledgers import build_key_range_filter, sort_by_key
from orderlake.streaming.sinks import AVAILABLE_NOW, Trigger, await_all, write_batches

DAILY_TOTALS = "daily_payment_totals"
_DAILY_TOTALS_KEY = ["payment_date", "currency", "payment_status"]
_DAILY_TOTALS_SCHEMA = (
    "payment_date date, currency string, payment_status string,"
    " n_payments bigint, total decimal(38,2)"
)
_PAYMENT_KEY = PAYMENTS.key
# Maps each payment ID to the row currently counted in the totals.
_COUNTED_LEDGER = "counted_payments"
# Maps each loaded payment ID to its source row in staging.
_LINEAGE_LEDGER = lineage_ledger_name(PAYMENTS)
# Payments in core that predate the stream get the lowest possible row_no, so are never superseded.
_EXISTING_ROW_EXPRS = (
    f"{-(2**63)}L AS {ROW_NO}",
    f"CAST(NULL AS struct<{PAYMENTS.text_schema}>) AS {RAW}",
)


def start_payment_load(
    payments: DataFrame, core: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert incoming payments into a warehouse's ``core`` layer and quarantine rejected rows.

    Both tables always match a batch load of the pre-existing payments followed by the rows
    received so far. Order references are validated against the same core layer.
    """
    core.create(
        {
            PAYMENTS.name: PAYMENTS.core_schema,
            quarantine_name(PAYMENTS): quarantine_schema(PAYMENTS),
        }
    )
    return write_batches(payments, core, _load_batch, trigger)


def start_daily_totals(
    payments: DataFrame, layer: Layer, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``daily_payment_totals``: valid payments aggregated by date, currency and status.

    Each batch adds its new payments to the stored totals for their dates, however late they are.
    """
    valid = (
        filter_valid_rows(payments, PAYMENTS)
        .withColumn("payment_date", F.col("payment_datetime").cast("date"))
        .select(_PAYMENT_KEY, ROW_NO, *_DAILY_TOTALS_KEY, "amount")
    )
    layer.create(
        {DAILY_TOTALS: _DAILY_TOTALS_SCHEMA, _COUNTED_LEDGER: schema_ddl(valid)}
    )
    return write_batches(valid, layer, _update_daily_totals, trigger)


def stream_load_payments(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the payments export into the core layer of ``target`` and return the payments table.

    If the customers or orders table is missing, it is first loaded from its full export.
    """
    target = target_or_scratch(spark, target)
    core = core_layer(spark, target)
    _, payments = run_concurrently(
        spark,
        lambda: write_missing_tables(open_shop(spark, folder), core, CUSTOMERS, ORDERS),
        lambda: backfill_export(spark, folder, PAYMENTS, target, batches),
    )
    await_all(start_payment_load(payments, core))
    return core.snapshot().table(PAYMENTS.name)


def stream_daily_payment_totals(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Stream the payments export into daily totals, including payments with no loaded order."""
    target = target_or_scratch(spark, target)
    payments = backfill_export(spark, folder, PAYMENTS, target, batches)
    layer = Layer(spark, f"{target}/{DAILY_TOTALS}")
    await_all(start_daily_totals(payments, layer))
    return layer.snapshot().table(DAILY_TOTALS)


class _KeyResolution(NamedTuple):
    """Rows to upsert (``won``), duplicates (``lost``) and superseded stored rows (``ousted``)."""

    won: DataFrame
    lost: DataFrame
    ousted: DataFrame


def _resolve_duplicate_ids(
    incoming: DataFrame, snapshot: Snapshot, ledger_name: str, scratch: Scratch
) -> _KeyResolution:
    """Deduplicate IDs within the batch and against the ledger, scanning only their key ranges."""
    candidates = incoming.groupBy(_PAYMENT_KEY).agg(F.min(ROW_NO).alias(ROW_NO))
    range_filter = build_key_range_filter(incoming, _PAYMENT_KEY)
    existing = snapshot.lookup(ledger_name, candidates.select(_PAYMENT_KEY)).where(
        range_filter
    )
    existing_keys = existing.selectExpr(_PAYMENT_KEY, f"{ROW_NO} AS held_by")
    upsert_keys = scratch.keep(
        candidates.join(existing_keys, _PAYMENT_KEY, "left").where(
            f"held_by IS NULL OR {ROW_NO} < held_by"
        )
    )
    return _KeyResolution(
        won=sort_by_key(incoming.join(upsert_keys, ROW_NO, "left_semi"), _PAYMENT_KEY),
        lost=incoming.join(upsert_keys, ROW_NO, "left_anti"),
        ousted=snapshot.lookup(
            ledger_name, upsert_keys.where("held_by IS NOT NULL").select(_PAYMENT_KEY)
        ).where(range_filter),
    )


def _load_batch(batch: DataFrame, draft: Draft) -> None:
    spark = draft.layer.spark
    # Semi-join on the batch's order IDs so a small batch does not shuffle the whole orders table.
    order_ids = batch.select(
        converted_value(PAYMENTS, ORDERS.key).alias(ORDERS.key)
    ).distinct()
    parent_keys = (
        draft.table(ORDERS.name)
        .select(ORDERS.key)
        .join(order_ids, ORDERS.key, "left_semi")
    )
    if _LINEAGE_LEDGER not in draft.tables:
        existing = draft.table(PAYMENTS.name).selectExpr(
            _PAYMENT_KEY, *_EXISTING_ROW_EXPRS
        )
        draft.write(_LINEAGE_LEDGER, existing.orderBy(_PAYMENT_KEY))
    with Scratch(spark) as scratch:
        validated = scratch.keep(validate_rows(batch, PAYMENTS, parent_keys))
        resolution = _resolve_duplicate_ids(
            validated.where(is_loaded()), draft, _LINEAGE_LEDGER, scratch
        )
        duplicates = (
            reject_as_duplicates(df, PAYMENTS)
            for df in (resolution.lost, resolution.ousted)
        )
        quarantined = union_all(
            quarantined_rows(df, PAYMENTS) for df in (validated, *duplicates)
        )
        run_concurrently(
            spark,
            lambda: draft.upsert(
                PAYMENTS.name, resolution.won.select(*PAYMENTS.columns), [_PAYMENT_KEY]
            ),
            lambda: draft.upsert(
                _LINEAGE_LEDGER,
                resolution.won.select(_PAYMENT_KEY, ROW_NO, RAW),
                [_PAYMENT_KEY],
            ),
            lambda: draft.append(quarantine_name(PAYMENTS), quarantined),
        )


def _update_daily_totals(batch: DataFrame, draft: Draft) -> None:
    def to_deltas(payments: DataFrame, sign: int) -> DataFrame:
        return payments.selectExpr(
            *_DAILY_TOTALS_KEY, f"{sign} AS n_payments", f"{sign} * amount AS total"
        )

    spark = draft.layer.spark
    with Scratch(spark) as scratch:
        resolution = _resolve_duplicate_ids(
            scratch.keep(batch), draft, _COUNTED_LEDGER, scratch
        )
        inputs = [
            draft.table(DAILY_TOTALS),
            to_deltas(resolution.won, 1),
            to_deltas(resolution.ousted, -1),
        ]
        agg_exprs = F.sum("n_payments").alias("n_payments"), to_money_total(
            F.sum("total")
        ).alias("total")
        totals = (
            union_all(inputs)
            .groupBy(*_DAILY_TOTALS_KEY)
            .agg(*agg_exprs)
            .where("n_payments > 0")
        )
        run_concurrently(
            spark,
            lambda: draft.upsert(_COUNTED_LEDGER, resolution.won, [_PAYMENT_KEY]),
            lambda: draft.write(DAILY_TOTALS, totals),
        )
