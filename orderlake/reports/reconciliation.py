"""Reports on staged rows missing from core. Each returns raw text, one row per staged row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import Table
from orderlake.operators.cleaning import converted_value
from orderlake.operators.joins import anti_join, null_aware_anti_join
from orderlake.schema import CUSTOMERS, ORDER_AUDIT, ORDERS, PAYMENTS
from orderlake.shop import Shop, Source, open_shop

# Core tables in which these reports look up staged IDs.
LOOKUP_TABLES = (CUSTOMERS, ORDER_AUDIT)


def rejected_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ID and phone of staged customers whose ID is not in core.

    Rows with a null or unparseable ID are included only if core has no customers.
    """
    shop = open_shop(spark, source)
    staged = _staged_with_id(shop, CUSTOMERS, "customer_id")
    return null_aware_anti_join(staged, _loaded_ids(shop, CUSTOMERS), "id").select(
        "customer_id", "phone"
    )


def orphan_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged orders whose customer ID is null, unparseable or not in core."""
    shop = open_shop(spark, source)
    staged = _staged_with_id(shop, ORDERS, "customer_id")
    orphans = _exclude_loaded_rows(staged, shop, CUSTOMERS)
    return orphans.select("order_id", "customer_id")


def rejected_audits(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged audit records whose ID is not in core, regardless of rejection reason."""
    shop = open_shop(spark, source)
    staged = _staged_with_id(shop, ORDER_AUDIT, "audit_id")
    rejected = _exclude_loaded_rows(staged, shop, ORDER_AUDIT)
    return rejected.select("audit_id", "old_value", "new_value")


def zero_amount_payments(
    spark: SparkSession, source: Source, include_negative: bool = False
) -> DataFrame:
    """Return staged payments that round to 0.00. The load drops these and negative payments."""
    amount = converted_value(PAYMENTS, "amount")
    amount_filter = amount <= 0 if include_negative else amount == 0
    return (
        open_shop(spark, source)
        .staged(PAYMENTS)
        .where(amount_filter)
        .select("payment_id", "amount")
    )


def _staged_with_id(shop: Shop, table: Table, column: str) -> DataFrame:
    return shop.staged(table).withColumn("id", converted_value(table, column))


def _loaded_ids(shop: Shop, table: Table) -> DataFrame:
    return shop.core(table).select(table.key).toDF("id")


def _exclude_loaded_rows(df: DataFrame, shop: Shop, table: Table) -> DataFrame:
    """Anti-join to a core table on ``id``, using its ID set if available to avoid a shuffle."""
    if table in shop.id_sets:
        return shop.id_sets[table].without(df, F.col("id"))
    return anti_join(df, _loaded_ids(shop, table), "id")
