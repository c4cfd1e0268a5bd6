"""Common business queries on the loaded data.

Results are unordered, preserve duplicate rows and include soft-deleted records. Filter values are
bound as typed literals and are never interpolated into SQL.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sql_text import anchor_pattern
from orderlake.functions.times import wall_clock
from orderlake.model import ROW_NO
from orderlake.operators.cleaning import converted_value
from orderlake.operators.joins import splittable_join
from orderlake.operators.pairs import repeat_rows
from orderlake.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    STATUS_HISTORY,
)
from orderlake.shop import Source, open_shop
from orderlake.sources.landing import LandingZone

# Phone number pattern of the default carrier for customers_by_carrier.
CARRIER_PHONE_PATTERN = r"\+59596[0-9]{7}"


def high_value_lines(
    spark: SparkSession, source: Source, above: Decimal = Decimal(1000)
) -> DataFrame:
    """Return the order id and line total of line items worth strictly more than ``above``."""
    items = open_shop(spark, source).core(ORDER_ITEMS)
    return items.where(F.col("line_total") > above).select("order_id", "line_total")


def orders_by_status_channel(
    spark: SparkSession, source: Source, status: str = "paid", channel: str = "mobile"
) -> DataFrame:
    """Return orders with the given current ``status`` and ``channel``."""
    orders = open_shop(spark, source).core(ORDERS)
    condition = (F.col("current_status") == status) & (F.col("channel") == channel)
    return orders.where(condition).select("order_id", "channel", "current_status")


def delivered_with_approved_payment(
    spark: SparkSession,
    source: Source,
    status: str = "delivered",
    payment_status: str = "approved",
) -> DataFrame:
    """Return one row per pair of a delivery and an approved payment for the same order.

    The returned payment columns are identical within an order, so payments are counted per order
    and each delivery is repeated that many times, avoiding a many-to-many join.
    """
    shop = open_shop(spark, source)
    deliveries = shop.core(STATUS_HISTORY).where(F.col("status") == status)
    payments = shop.core(PAYMENTS).where(F.col("payment_status") == payment_status)
    payment_counts = payments.groupBy("order_id", "payment_status").count()
    delivery_events = deliveries.select("status_history_id", "order_id", "status")
    joined_df = shop.join_on_order(
        delivery_events, payment_counts, STATUS_HISTORY, PAYMENTS
    )
    return repeat_rows(joined_df, "count", "copy_no").drop("count", "copy_no")


def products_by_brand(
    spark: SparkSession, source: Source, brand: str = "Nova"
) -> DataFrame:
    """The products of one brand. Case matters."""
    products = open_shop(spark, source).core(PRODUCTS)
    return products.where(F.col("brand") == brand).select(
        "product_id", "product_name", "brand"
    )


def customers_by_carrier(
    spark: SparkSession, source: Source, pattern: str = CARRIER_PHONE_PATTERN
) -> DataFrame:
    """Return the name and phone of customers whose number fully matches a carrier's ``pattern``."""
    customers = open_shop(spark, source).core(CUSTOMERS)
    return customers.where(F.col("phone").rlike(anchor_pattern(pattern))).select(
        "full_name", "phone"
    )


def orders_by_city(
    spark: SparkSession, source: Source, city: str = "Ciudad del Este"
) -> DataFrame:
    """Return orders placed by customers in ``city`` (exact match)."""
    orders = open_shop(spark, source).core(ORDERS, CUSTOMERS)
    return orders.select("order_id", "customer_id", "customers.city").where(
        F.col("city") == city
    )


def customers_created_before(
    spark: SparkSession, source: Source, cutoff: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Return customers created strictly before the local timestamp ``cutoff``."""
    customers = open_shop(spark, source).core(CUSTOMERS)
    before_cutoff = F.col("created_at") < wall_clock(cutoff)
    return customers.where(before_cutoff).select("full_name", "created_at")


def discount_price_mismatches(
    spark: SparkSession, source: Source, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return line items whose price differs from the discounted list price by over ``tolerance``.

    The unit price should already include the discount. The comparison uses exact decimals.
    """
    items = (
        open_shop(spark, source)
        .core(ORDER_ITEMS, PRODUCTS)
        .withColumn("list_price", F.col("products.unit_price"))
        .select(
            "order_item_id", "product_id", "list_price", "discount_rate", "unit_price"
        )
    )
    expected_price = F.col("list_price") * (1 - F.col("discount_rate"))
    return items.where(F.abs(F.col("unit_price") - expected_price) > tolerance)


def small_payments_by_city(
    spark: SparkSession,
    source: Source,
    below: Decimal = Decimal(50),
    status: str = "approved",
    city: str = "Luque",
) -> DataFrame:
    """Return payments in ``status`` of strictly less than ``below`` from customers in ``city``."""
    return (
        open_shop(spark, source)
        .core(PAYMENTS, CUSTOMERS)
        .where((F.col("amount") < below) & (F.col("payment_status") == status))
        .where(F.col("customers.city") == city)
        .select("payment_id", "customers.customer_id", "amount")
    )


def find_by_email(searches: DataFrame, customers: DataFrame) -> DataFrame:
    """Normalize each search's ``email`` with the core cleaning rules and left join to customers."""
    normalized_df = searches.withColumn("email", converted_value(CUSTOMERS, "email"))
    accounts = customers.select("email", "customer_id", "full_name", "is_active")
    return splittable_join(normalized_df, accounts, "email", "left")


def lookup_customers_by_email(
    spark: SparkSession, folder: str, core: str | None = None
) -> DataFrame:
    """Match each row of the next customers export to a core customer by case-insensitive email.

    Customers are read from the ``core`` warehouse if given, or else from the folder's full export.
    """
    searches = LandingZone(spark, folder).next_export(CUSTOMERS).select(ROW_NO, "email")
    return find_by_email(searches, open_shop(spark, core or folder).core(CUSTOMERS))
