"""Update core tables incrementally, without a full reload.

Each operation writes only inserted or updated rows and publishes them atomically with any
quarantined rows. Deliveries are identified by a content fingerprint, so replaying one is a no-op.
Tables missing from the ``target`` warehouse are first initialized from the full exports.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.conversions import TIMESTAMP_NTZ
from orderlake.functions.times import format_timestamp
from orderlake.model import ROW_NO, Field, Table
from orderlake.operators.dedupe import first_per_key
from orderlake.operators.fates import (
    core_rows,
    is_loaded,
    classify_rows,
    quarantined_rows,
    validate_rows,
)
from orderlake.operators.joins import mark_matched
from orderlake.plans.arrangement import publish_core
from orderlake.plans.migration import (
    core_layer,
    delivery_ledger_name,
    write_missing_tables,
)
from orderlake.schema import CUSTOMERS, ORDERS, STATUS_HISTORY
from orderlake.shop import Source, open_shop
from orderlake.sources.landing import LandingZone
from orderlake.sources.layers import Draft, Layer
from orderlake.sources.scratch import Scratch


def delivery_quarantine_name(table: Table) -> str:
    """Return the name of the table that holds quarantined rows, tagged by ``delivery``."""
    return f"{table.name}_delivery_quarantine"


def insert_rows(
    layer: Layer, table: Table, delivery_df: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Insert staged rows into a table using the full-load rules and return the inserted rows.

    Existing rows take precedence over incoming rows and are never modified.
    """
    draft = layer.draft()
    fingerprint = _fingerprint(delivery_df)
    if _was_applied(draft, table, fingerprint):
        return draft.table(table.name).limit(0)
    existing_dfs = {t: draft.table(t.name) for t in (table, *table.depends_on)}
    with Scratch(layer.spark) as scratch:
        classified_df = scratch.keep(
            classify_rows(delivery_df, table, existing_dfs, zone)
        )
        inserted_df = draft.append(table.name, core_rows(classified_df, table))
        _publish_delivery(
            draft, table, fingerprint, quarantined_rows(classified_df, table)
        )
    return inserted_df


def merge_orders(layer: Layer, delivery_df: DataFrame) -> DataFrame:
    """Upsert staged orders and return the written rows with their ``outcome``.

    The last valid row for each order is its new version. Only ``inserted`` and ``updated`` orders
    are written; unchanged orders are skipped.
    """
    draft = layer.draft()
    fingerprint = _fingerprint(delivery_df)
    if _was_applied(draft, ORDERS, fingerprint):
        return (
            draft.table(ORDERS.name).withColumn("outcome", F.lit("unchanged")).limit(0)
        )
    with Scratch(layer.spark) as scratch:
        validated_df = scratch.keep(
            validate_rows(delivery_df, ORDERS, draft.table(CUSTOMERS.name))
        )
        existing_df = draft.lookup(
            ORDERS.name, validated_df.select(ORDERS.key).distinct()
        )
        changes_df = (
            _join_stored_version(validated_df, existing_df, "left")
            .where("new IS DISTINCT FROM old")
            .selectExpr("new.*", "IF(old IS NULL, 'inserted', 'updated') AS outcome")
        )
        upserted_df = draft.upsert(ORDERS.name, changes_df, [ORDERS.key])
        _publish_delivery(
            draft, ORDERS, fingerprint, quarantined_rows(validated_df, ORDERS)
        )
    return upserted_df


def repair_statuses(layer: Layer, history_df: DataFrame) -> DataFrame:
    """Update each order's status to match its latest history row and return the repairs.

    The repairs are also written to the layer's ``status_repairs`` table.
    """
    draft = layer.draft()
    orders_df = draft.table(ORDERS.name)
    latest_first = [F.desc("changed_at"), F.desc("status_history_id")]
    latest_df = first_per_key(history_df, ["order_id"], latest_first)
    stale_df = orders_df.join(latest_df, "order_id").where(
        F.col("current_status") != F.col("status")
    )
    audit_df = stale_df.selectExpr(
        "order_id",
        "current_status AS old_status",
        "status AS new_status",
        "status_history_id",
        "changed_at",
    )
    draft.write("status_repairs", audit_df)
    repairs_df = draft.table("status_repairs")
    updated_df = orders_df.join(repairs_df, "order_id").withColumn(
        "current_status", F.col("new_status")
    )
    draft.upsert(ORDERS.name, updated_df.select(*ORDERS.columns), [ORDERS.key])
    publish_core(draft)
    return repairs_df


def append_new_customers(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Insert the next customers export into core, skipping phone numbers that already exist.

    Returns the full updated table, with ``inserted`` set to true for the new rows.
    """
    layer = core_layer(spark, target)
    write_missing_tables(open_shop(spark, folder), layer, CUSTOMERS)
    inserted_df = insert_rows(
        layer, CUSTOMERS, LandingZone(spark, folder).next_export(CUSTOMERS)
    )
    return mark_matched(
        layer.snapshot().table(CUSTOMERS.name), inserted_df, CUSTOMERS.key, "inserted"
    )


def upsert_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the next orders export into core.

    Returns the full updated table, with each order's ``outcome`` set to ``inserted``, ``updated``
    or ``unchanged``.
    """
    layer = core_layer(spark, target)
    write_missing_tables(open_shop(spark, folder), layer, CUSTOMERS, ORDERS)
    upserted_df = merge_orders(layer, LandingZone(spark, folder).next_export(ORDERS))
    orders_df = layer.snapshot().table(ORDERS.name)
    outcomes_df = orders_df.join(
        upserted_df.select("order_id", "outcome"), "order_id", "left"
    )
    return outcomes_df.fillna({"outcome": "unchanged"})


def order_field_changes(
    spark: SparkSession, folder: str, core: str | None = None
) -> DataFrame:
    """Diff the next orders export against existing orders: one row per order and changed column.

    Values are compared after type conversion, ignoring formatting, and returned as strings.
    Existing orders come from the ``core`` warehouse if given, otherwise from the full exports.
    """
    shop = open_shop(spark, core or folder)
    validated_df = validate_rows(
        LandingZone(spark, folder).next_export(ORDERS), ORDERS, shop.core(CUSTOMERS)
    )
    versions_df = _join_stored_version(validated_df, shop.core(ORDERS), "inner")
    comparisons = (
        F.struct(
            F.lit(field.name).alias("field_name"),
            _as_text("old", field).alias("old_value"),
            _as_text("new", field).alias("new_value"),
        )
        for field in ORDERS.fields[1:]
    )
    fields_df = versions_df.select("order_id", F.inline(F.array(*comparisons)))
    return fields_df.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def sync_status_from_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconcile stored order statuses with the status history and return the repairs."""
    layer = core_layer(spark, target)
    shop = write_missing_tables(open_shop(spark, source), layer, ORDERS)
    return repair_statuses(layer, shop.core(STATUS_HISTORY))


def _fingerprint(delivery_df: DataFrame) -> str:
    """Compute a content fingerprint for a delivery, independent of its physical layout."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    n_rows, checksum = delivery_df.agg(F.count("*"), F.bit_xor(row_hash)).first()
    return f"{n_rows}-{(checksum or 0) % 2**64:016x}"


def _was_applied(draft: Draft, table: Table, fingerprint: str) -> bool:
    if (ledger := delivery_ledger_name(table)) not in draft.tables:
        return False
    return not draft.table(ledger).where(F.col("delivery") == fingerprint).isEmpty()


def _publish_delivery(
    draft: Draft, table: Table, fingerprint: str, quarantined_df: DataFrame
) -> None:
    """Publish a draft together with the delivery's ledger entry and quarantined rows."""
    entry_df = draft.layer.spark.range(1).select(
        F.lit(draft.version).alias("core_version")
    )
    additions = {
        delivery_ledger_name(table): entry_df,
        delivery_quarantine_name(table): quarantined_df,
    }
    for name, df in additions.items():
        write = draft.append if name in draft.tables else draft.write
        write(name, df.withColumn("delivery", F.lit(fingerprint)))
    publish_core(draft)


def _join_stored_version(
    validated_df: DataFrame, orders_df: DataFrame, how: str
) -> DataFrame:
    """Join the last valid incoming row (``new``) to the stored row (``old``) on ``order_id``."""
    row_struct = F.struct(*ORDERS.columns)
    latest_df = first_per_key(
        validated_df.where(is_loaded()), ["order_id"], [F.desc(ROW_NO)]
    )
    existing_df = orders_df.select("order_id", row_struct.alias("old"))
    return latest_df.select("order_id", row_struct.alias("new")).join(
        existing_df, "order_id", how
    )


def _as_text(struct_col: str, field: Field) -> Column:
    value = F.col(struct_col)[field.name]
    return (
        format_timestamp(value)
        if field.conversion is TIMESTAMP_NTZ
        else value.cast("string")
    )
