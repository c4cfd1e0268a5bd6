"""Single-table load jobs.

Each job replaces one core table and its quarantine in the ``target`` warehouse and returns the
stored table. Existing dependent tables are revalidated and published in the same commit to
preserve referential integrity. Like a full load, this overwrites any changes merged into them
since they were last loaded.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlake.model import Table
from orderlake.plans.arrangement import publish_core
from orderlake.plans.migration import write_independent_tables
from orderlake.schema import (
    CUSTOMERS,
    LOAD_LEVELS,
    ORDER_AUDIT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STATUS_HISTORY,
    TABLES,
)
from orderlake.shop import Shop, Source, Warehouse, open_shop
from orderlake.sources.layers import Layer, Snapshot
from orderlake.sources.scratch import target_or_scratch


def load_with_dependents(shop: Shop, table: Table, layer: Layer) -> Snapshot:
    """Validate and publish a table and its existing dependents from the shop's staging data.

    Parent tables are read from the layer, falling back to the shop for any that are missing.
    """
    draft = layer.draft()
    existing = [other for other in TABLES if other.name in draft.tables]
    shop = shop.with_stored({other: draft.table(other.name) for other in existing})
    for level in LOAD_LEVELS:
        to_load = [t for t in level if t in (table, *existing) and table in t.lineage]
        shop = write_independent_tables(shop, to_load, draft)
        draft.notes |= shop.origin_notes(draft, to_load)
    return publish_core(draft)


def replace_export(
    warehouse: Warehouse, table: Table, staged_df: DataFrame
) -> Snapshot:
    """Stage a new export of one table in a published warehouse, and load it with its dependents.

    Readers see the previous staging snapshot until the new core is published.
    """
    warehouse.staging.replace(table.name, staged_df)
    return load_with_dependents(
        _with_latest_export(warehouse, table), table, warehouse.core
    )


def load_table(
    spark: SparkSession,
    source: Source,
    table: Table,
    target: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Load a table from the latest staging version of ``source`` and return the stored table.

    If ``target`` has a staging layer, the export is staged there too, and dependent tables are
    revalidated using the staged rows they were last loaded from.
    """
    shop = open_shop(spark, source, newest_staging=True)
    warehouse = Warehouse(spark, target_or_scratch(spark, target))
    if latest_version := warehouse.staging.latest_version():
        if shop.staging_version(table, warehouse.core) != latest_version:
            warehouse.staging.replace(table.name, shop.staged(table))
        shop = _with_latest_export(warehouse, table)
    shop = replace(shop, zone=zone or shop.zone)
    return load_with_dependents(shop, table, warehouse.core).table(table.name)


def _with_latest_export(warehouse: Warehouse, table: Table) -> Shop:
    current_shop = warehouse.shop()
    staging = {**current_shop.staging, table: warehouse.staging.snapshot()}
    return Shop.from_snapshots(staging, zone=current_shop.zone)


def load_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the first valid customer per phone, excluding duplicates of an earlier id or email."""
    return load_table(spark, source, CUSTOMERS, target)


def load_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load valid products, excluding those whose id or SKU duplicates an earlier valid row."""
    return load_table(spark, source, PRODUCTS, target)


def load_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the first valid order for each id, dropping those whose customer did not load."""
    return load_table(spark, source, ORDERS, target)


def load_order_items(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the valid line items of loaded orders, rejecting those whose product did not load."""
    return load_table(spark, source, ORDER_ITEMS, target)


def load_payments(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the valid payments of loaded orders, dropping amounts that round to zero or less."""
    return load_table(spark, source, PAYMENTS, target)


def load_order_status_history(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    zone: str | None = None,
) -> DataFrame:
    """Load the valid status changes of loaded orders.

    Local timestamps are interpreted in ``zone``, which defaults to the source's time zone (UTC
    unless configured otherwise).
    """
    return load_table(spark, source, STATUS_HISTORY, target, zone)


def load_order_audit(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the valid audit records of loaded orders."""
    return load_table(spark, source, ORDER_AUDIT, target)
