"""Data quality checks for inconsistencies that the declared rules do not or cannot prevent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sql_text import anchor_pattern
from orderlake.model import Table
from orderlake.operators.cleaning import convert_rows
from orderlake.schema import (
    CUSTOMERS,
    ORDERS,
    PAYMENTS,
    REVERSED_STATUSES,
    SOFT_DELETE,
    STATUS_HISTORY,
)
from orderlake.shop import Shop, Source, open_shop

# Phone number ranges that are assigned to a carrier.
ASSIGNED_PHONE_PATTERN = r"\+5959[6-9][0-9]{7}"


def stale_status_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct orders that have an approved payment but are still in ``created`` status."""
    shop = open_shop(spark, source)
    if PAYMENTS not in shop.stored:
        # Deriving payments from staging already joins them to orders, so reuse that join.
        paid = shop.core(PAYMENTS, ORDERS).where("payment_status = 'approved'")
        paid_orders = paid.select("order_id", "orders.current_status").distinct()
    else:
        paid = (
            shop.core(PAYMENTS)
            .where("payment_status = 'approved'")[["order_id"]]
            .distinct()
        )
        paid_orders = shop.core(ORDERS).join(paid, "order_id", "left_semi")
    return paid_orders.where("current_status = 'created'").select(
        "order_id", "current_status"
    )


def unassigned_phone_numbers(
    spark: SparkSession, source: Source, pattern: str = ASSIGNED_PHONE_PATTERN
) -> DataFrame:
    """Return customers whose phone number is well formed but not in any carrier's range."""
    customers = open_shop(spark, source).core(CUSTOMERS)
    is_assigned = F.col("phone").rlike(anchor_pattern(pattern))
    return customers.where(~is_assigned).select("customer_id", "full_name", "phone")


def order_soft_delete_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged orders that are active with ``deleted_at`` set, or inactive without it."""
    return _soft_delete_conflicts(open_shop(spark, source), ORDERS)


def customer_soft_delete_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return staged customers that are active with ``deleted_at`` set, or inactive without it."""
    return _soft_delete_conflicts(open_shop(spark, source), CUSTOMERS)


def missing_status_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancellations and refunds with a null reason, which the reason rule allows."""
    history = open_shop(spark, source).core(STATUS_HISTORY)
    missing_reason = F.col("status").isin(*REVERSED_STATUSES) & F.isnull("reason")
    return history.where(missing_reason).select(
        "status_history_id", "order_id", "status", "reason"
    )


def _soft_delete_conflicts(shop: Shop, table: Table) -> DataFrame:
    """Return rows that violate the soft-delete rule. Reads staging because core rejects them."""
    columns = [table.key, "is_active", "deleted_at"]
    return (
        convert_rows(shop.staged(table), table, columns)
        .where(SOFT_DELETE.broken)
        .select(*columns)
    )
