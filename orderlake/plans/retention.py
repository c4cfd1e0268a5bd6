"""Archive expired soft-deleted records from core while preserving referential integrity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.functions.times import wall_clock
from orderlake.model import Table
from orderlake.operators.joins import semi_join, anti_join, union_all
from orderlake.plans.arrangement import publish_core
from orderlake.plans.migration import core_layer, write_missing_tables
from orderlake.plans.totals import id_sum
from orderlake.schema import (
    CUSTOMERS,
    ORDER_CHILDREN,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from orderlake.shop import Source, open_shop
from orderlake.sources.layers import Draft, Layer, Snapshot, StoredTable

# Tables whose referencing rows must be purged before a customer or product can be.
_REFERENCED_BY = {CUSTOMERS: ORDERS, PRODUCTS: ORDER_ITEMS}


def archive_name(table: Table) -> str:
    """Return the name of the archive table that holds all rows purged from a core table."""
    return f"{table.name}_archive"


def purge(layer: Layer, cutoff: str) -> Snapshot:
    """Archive rows soft-deleted before ``cutoff`` and publish core and archive atomically.

    Purging an order cascades to its child rows. A customer or product is purged only if no
    remaining order or item references it. Tables with nothing to purge are not rewritten.
    """
    snapshot = layer.snapshot()
    draft = Draft(snapshot)
    for table in TABLES:
        draft.tables.setdefault(archive_name(table), StoredTable(table.core_schema))
    expired_orders_df = draft.table(ORDERS.name).where(_is_expired(ORDERS, cutoff))

    def archive_expired_rows(table: Table) -> None:
        df = draft.table(table.name)
        if table in _REFERENCED_BY:
            referenced_ids_df = (
                draft.table(_REFERENCED_BY[table].name).select(table.key).distinct()
            )
            purge_df = anti_join(
                df.where(_is_expired(table, cutoff)), referenced_ids_df, table.key
            )
        else:
            purge_df = (
                expired_orders_df
                if table is ORDERS
                else semi_join(df, expired_orders_df, ORDERS.key)
            )
        if not purge_df.isEmpty():
            archived_df = draft.append(archive_name(table), purge_df)
            draft.write(table.name, anti_join(df, archived_df, table.key))

    for level in ((ORDERS, *ORDER_CHILDREN), _REFERENCED_BY):
        map_concurrently(layer.spark, archive_expired_rows, level)
    return snapshot if draft.tables == snapshot.tables else publish_core(draft)


def purge_soft_deleted(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2026-06-01 00:00:00",
) -> DataFrame:
    """Move records soft-deleted before ``cutoff`` from core to its archive.

    Returns the row count and id sum by table and ``outcome``: ``purged`` for archived rows,
    ``held`` for expired rows that are still referenced, and ``kept`` for the rest. Tables missing
    from the ``target`` warehouse are first initialized from ``source``.
    """
    layer = core_layer(spark, target)
    write_missing_tables(open_shop(spark, source), layer, *TABLES)
    snapshot = purge(layer, cutoff)
    outcomes_df = union_all(
        snapshot.table(name).select(
            F.lit(table.name).alias("table_name"),
            outcome.alias("outcome"),
            F.col(table.key).alias("id"),
        )
        for table in TABLES
        for name, outcome in (
            (table.name, F.when(_is_expired(table, cutoff), "held").otherwise("kept")),
            (archive_name(table), F.lit("purged")),
        )
    )
    aggregations = F.count("*").alias("n_rows"), id_sum(F.col("id"))
    return outcomes_df.groupBy("table_name", "outcome").agg(*aggregations)


def _is_expired(table: Table, cutoff: str) -> Column:
    if "deleted_at" not in table.columns:
        return F.lit(False)
    return F.col("deleted_at") < wall_clock(cutoff)
