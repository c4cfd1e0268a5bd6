"""Cross-record consistency checks on loaded data that has passed validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import to_money_total
from orderlake.functions.times import seconds_between, to_utc_ntz
from orderlake.model import Table
from orderlake.operators.joins import union_all
from orderlake.operators.sequences import Lag, SlicedWindow
from orderlake.schema import (
    CUSTOMERS,
    ORDER_AUDIT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STATUS_HISTORY,
)
from orderlake.shop import Source, open_shop


def order_total_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total is not the sum of their loaded line items, with the difference."""
    shop = open_shop(spark, source).keeping(ORDERS)
    item_totals = (
        shop.core(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(F.count("*").alias("n_items"), F.sum("line_total").alias("items_total"))
    )
    difference = F.col("order_total") - F.coalesce("items_total", F.lit(0))
    return (
        shop.core(ORDERS)
        .join(item_totals, "order_id", "left")
        .where(difference != 0)
        .select(
            "order_id",
            "currency",
            "order_total",
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            to_money_total(F.col("items_total")).alias("items_total"),
            to_money_total(difference).alias("difference"),
        )
    )


def order_payment_balances(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each order with its approved payments as unpaid, underpaid, settled or overpaid.

    No currency conversion is applied: payments in a different currency from the order are counted
    but excluded from the totals.
    """
    shop = open_shop(spark, source).keeping(ORDERS)
    same_currency = F.col("currency") == F.col("orders.currency")

    def sum_payments(status: str) -> Column:
        return F.sum(
            F.when(same_currency & (F.col("payment_status") == status), F.col("amount"))
        )

    payment_totals = (
        shop.core(PAYMENTS, ORDERS)
        .groupBy("order_id")
        .agg(
            sum_payments("approved").alias("approved"),
            sum_payments("refunded").alias("refunded"),
            F.count_if(~same_currency).alias("n_other_currency"),
        )
    )
    balance = F.col("order_total") - F.coalesce("approved", F.lit(0))
    settlement = (
        F.when(balance == 0, "settled")
        .when(balance < 0, "overpaid")
        .when(F.isnull("approved"), "unpaid")
        .otherwise("underpaid")
    )
    return (
        shop.core(ORDERS)
        .join(payment_totals, "order_id", "left")
        .select(
            "order_id",
            "currency",
            "order_total",
            to_money_total(F.col("approved")).alias("approved_total"),
            to_money_total(F.col("refunded")).alias("refunded_total"),
            F.coalesce("n_other_currency", F.lit(0)).alias("n_other_currency"),
            to_money_total(balance).alias("balance"),
            settlement.alias("settlement"),
        )
    )


def double_charges(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Return approved payments that duplicate one made at most ``within_seconds`` earlier.

    Duplicates have the same order, method, currency and amount.
    """
    keys = ["order_id", "method", "currency", "amount"]
    sort_cols = ["payment_datetime", "payment_id"]
    approved_df = (
        open_shop(spark, source).core(PAYMENTS).where("payment_status = 'approved'")
    )
    charges = SlicedWindow.of(
        approved_df.select(*keys, *sort_cols), keys, sort_cols
    ).annotate(previous=Lag(F.struct(*sort_cols)))
    gap = seconds_between(F.col("previous.payment_datetime"), F.col("payment_datetime"))
    return charges.rows.where(gap <= within_seconds).select(
        "payment_id",
        "order_id",
        "amount",
        "currency",
        F.col("previous.payment_id").alias("previous_payment_id"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def audit_chain_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Return audit records whose old value differs from the previous new value of that field.

    Each indicates an intermediate change that was not recorded or not loaded.
    """
    audits = open_shop(spark, source).core(ORDER_AUDIT).drop("changed_by")
    edits = SlicedWindow.of(
        audits, ["order_id", "field_name"], ["changed_at", "audit_id"]
    ).annotate(
        previous_audit_id=Lag(F.col("audit_id")),
        previous_new_value=Lag(F.col("new_value")),
    )
    return edits.rows.where("old_value != previous_new_value").select(
        "audit_id",
        "order_id",
        "field_name",
        "old_value",
        "previous_audit_id",
        "previous_new_value",
    )


def activity_outside_lifetime(spark: SparkSession, source: Source) -> DataFrame:
    """Return records dated before creation or after deletion of their customer, product or order.

    Line items have no event time, so the order's timestamp is checked against the product.
    """
    shop = open_shop(spark, source).keeping(CUSTOMERS, ORDERS)
    checks = [
        (ORDERS, shop.core(ORDERS, CUSTOMERS), F.col("order_datetime"), CUSTOMERS),
        (
            ORDER_ITEMS,
            shop.core(ORDER_ITEMS, ORDERS, PRODUCTS),
            _start_time(ORDERS),
            PRODUCTS,
        ),
        (PAYMENTS, shop.core(PAYMENTS, ORDERS), F.col("payment_datetime"), ORDERS),
        (
            STATUS_HISTORY,
            shop.core(STATUS_HISTORY, ORDERS),
            to_utc_ntz("changed_at"),
            ORDERS,
        ),
        (ORDER_AUDIT, shop.core(ORDER_AUDIT, ORDERS), F.col("changed_at"), ORDERS),
    ]
    return union_all(_outside_lifetime(*check) for check in checks)


def _outside_lifetime(
    table: Table, df: DataFrame, event_time: Column, parent: Table
) -> DataFrame:
    before_creation = event_time < _start_time(parent)
    return df.where(
        before_creation | (event_time > F.col(parent.name)["deleted_at"])
    ).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("record_id"),
        F.col(parent.key).alias("referenced_id"),
        event_time.alias("event_time"),
        F.when(before_creation, "before_creation")
        .otherwise("after_deletion")
        .alias("problem"),
    )


def _start_time(table: Table) -> Column:
    return F.col(table.name)["order_datetime" if table is ORDERS else "created_at"]
