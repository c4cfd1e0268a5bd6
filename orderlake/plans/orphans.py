"""Recover orders orphaned when their customer was dropped for a duplicate phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.model import Table
from orderlake.operators.cleaning import converted_value, filter_valid_rows
from orderlake.operators.dedupe import first_per_key
from orderlake.operators.fates import FATE, quarantine_name
from orderlake.operators.id_sets import IdSet
from orderlake.operators.joins import semi_join, anti_join, splittable_join
from orderlake.plans.arrangement import publish_core
from orderlake.plans.migration import lineage_ledger_name
from orderlake.plans.refresh import publish_shop
from orderlake.plans.totals import with_child_counts
from orderlake.schema import CUSTOMERS, ORDER_CHILDREN, ORDERS
from orderlake.shop import Source, Warehouse, open_shop
from orderlake.sources.layers import Snapshot
from orderlake.sources.scratch import COMPACT_CODEC, Scratch, target_or_scratch


def find_surviving_accounts(core: Snapshot) -> DataFrame:
    """Map each ``customer_id`` dropped by phone deduplication to its surviving ``owner_id``.

    The owner must match the id's first dropped record on phone and case-insensitive name.
    """
    customers_df = core.table(CUSTOMERS.name)
    duplicates_df = core.table(quarantine_name(CUSTOMERS)).where(
        F.col(FATE) == "repeated_phone"
    )
    missing_df = anti_join(
        filter_valid_rows(duplicates_df, CUSTOMERS), customers_df, CUSTOMERS.key
    )
    join_key_exprs = ["phone", "lower(full_name) AS name"]
    dropped_df = first_per_key(missing_df, [CUSTOMERS.key]).where("full_name != ''")
    return splittable_join(
        dropped_df.selectExpr("customer_id", *join_key_exprs),
        customers_df.selectExpr("customer_id AS owner_id", *join_key_exprs),
        ["phone", "name"],
    ).select("customer_id", "owner_id")


def reassign_orphan_orders(warehouse: Warehouse) -> DataFrame:
    """Reassign orphaned staged orders to surviving accounts and insert them with their child rows.

    Existing rows are never modified, and ids already in core are skipped. All inserts are
    published atomically. Returns the inserted orders with their inserted child row counts.
    """
    shop = warehouse.shop()
    draft = warehouse.core.draft()
    scratch = Scratch(shop.spark, COMPACT_CODEC)

    def get_valid_rows(table: Table, parent_ids: IdSet) -> DataFrame:
        """Return valid staged rows for ``parent_ids``, filtering before conversion or shuffle."""
        staged_df = shop.staged(table)
        add_flag = parent_ids.marker(
            staged_df, converted_value(table, table.parent.key), scratch
        )
        return filter_valid_rows(
            add_flag(staged_df, "_wanted").where("_wanted"), table, shop.zone
        )

    def insert(table: Table, candidates_df: DataFrame, *extra_cols: str) -> DataFrame:
        existing_ids = IdSet.of(draft.table(table.name), F.col(table.key), scratch)
        new_df = first_per_key(
            existing_ids.without(candidates_df, F.col(table.key)), [table.key]
        )
        if table.lookup:
            new_df = semi_join(new_df, draft.table(table.lookup.name), table.lookup.key)
        # The streaming lineage ledger would lack these ids; it is rebuilt from core on next use.
        draft.tables.pop(lineage_ledger_name(table), None)
        return draft.append(table.name, new_df.select(*table.columns, *extra_cols))

    with scratch:
        owners_df = scratch.keep(find_surviving_accounts(draft))
        orphans_df = get_valid_rows(
            ORDERS, IdSet.of(owners_df, F.col("customer_id"), scratch)
        )
        reassigned_df = splittable_join(
            orphans_df, owners_df, "customer_id"
        ).withColumns(
            {
                "skipped_customer_id": F.col("customer_id"),
                "customer_id": F.col("owner_id"),
            }
        )
        orders_df = insert(ORDERS, reassigned_df, "skipped_customer_id")
        inserted_ids = IdSet.of(orders_df, F.col(ORDERS.key), scratch)
        child_dfs = map_concurrently(
            shop.spark,
            lambda child: insert(child, get_valid_rows(child, inserted_ids)),
            ORDER_CHILDREN,
        )
    if not orders_df.isEmpty():
        publish_core(draft)
    recovered_df = orders_df.select("order_id", "skipped_customer_id", "customer_id")
    return with_child_counts(
        recovered_df, dict(zip(ORDER_CHILDREN, child_dfs, strict=True))
    )


def recover_orphan_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reassign orders orphaned by phone deduplication to the same customer's surviving account.

    Runs ``reassign_orphan_orders`` on the ``target`` warehouse. If it has no staging snapshot yet,
    ``source`` is published to it first.
    """
    warehouse = Warehouse(spark, target_or_scratch(spark, target))
    if not warehouse.staging.latest_version():
        publish_shop(open_shop(spark, source), warehouse)
    return reassign_orphan_orders(warehouse)
