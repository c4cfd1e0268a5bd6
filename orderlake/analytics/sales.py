"""Sales analytics: revenue, product margins, customer order history and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import to_money_total
from orderlake.functions.times import format_month
from orderlake.operators.dedupe import top_per_key
from orderlake.operators.joins import semi_join, splittable_join
from orderlake.operators.pairs import frequent_pairs
from orderlake.operators.sequences import Lag, RunningSum, SlicedWindow
from orderlake.schema import ORDER_ITEMS, ORDERS, PRODUCTS, REVERSED_STATUSES
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.scratch import materialize

# Sentinel for a rolled-up dimension in subtotal rows. Real values are never uppercase.
ALL = "ALL"


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by currency, month, channel and category, with subtotals marked ``ALL``.

    Cancelled and refunded orders are excluded, and amounts are never summed across currencies.
    Order and customer counts are exact. A plain rollup with two distinct counts would expand each
    line into twelve rows, so lines are pre-aggregated per order and then per customer.
    """
    group_keys = ["currency", "order_month", "channel", "category"]
    order_totals_df = (
        _get_sold_lines(open_shop(spark, source))
        .select(
            "order_id",
            "orders.customer_id",
            "orders.currency",
            format_month(F.col("orders.order_datetime")).alias("order_month"),
            "orders.channel",
            F.explode(F.array("products.category", F.lit(ALL))).alias("category"),
            "quantity",
            "line_total",
        )
        .groupBy("order_id", "customer_id", *group_keys)
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    )
    # Whole-order totals feed all three rollup levels; per-category totals only the finest grain.
    max_level = F.when(F.col("category") == ALL, 2).otherwise(0)
    customer_totals_df = (
        order_totals_df.withColumn("level", F.explode(F.sequence(F.lit(0), max_level)))
        .withColumn("channel", F.expr(f"IF(level >= 1, '{ALL}', channel)"))
        .withColumn("order_month", F.expr(f"IF(level >= 2, '{ALL}', order_month)"))
        .groupBy("customer_id", *group_keys)
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return customer_totals_df.groupBy(*group_keys).agg(
        F.sum("n_orders").alias("n_orders"),
        F.count("*").alias("n_customers"),
        F.sum("units").alias("units"),
        to_money_total(F.sum("revenue")).alias("revenue"),
    )


def top_products_by_margin(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products per category by margin (revenue minus catalogue cost).

    Cancelled and refunded orders are excluded. Costs have no currency, so order currency is ignored.
    """
    sales_df = (
        _get_sold_lines(open_shop(spark, source))
        .groupBy(
            "product_id", "products.category", "products.sku", "products.unit_cost"
        )
        .agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
        .withColumn("margin", F.expr("revenue - units * unit_cost"))
    )
    return top_per_key(
        sales_df, ["category"], [F.desc("margin"), "product_id"], limit
    ).select(
        "category",
        "rank_no",
        "product_id",
        "sku",
        "units",
        to_money_total(F.col("revenue")).alias("revenue"),
        to_money_total(F.col("margin")).alias("margin"),
    )


def customer_order_sequence(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's orders chronologically.

    Each row also has the calendar days since the previous order and the customer's running total
    in the order's currency.
    """
    orders_df = open_shop(spark, source).core(ORDERS)
    orders_df = orders_df.select(
        "order_id", "customer_id", "order_datetime", "currency", "order_total"
    )
    order_date = F.col("order_datetime").cast("date")
    history = (
        SlicedWindow.of(orders_df, ["customer_id"], ["order_datetime", "order_id"])
        .annotate(order_no=RunningSum(F.lit(1)), previous_day=Lag(order_date))
        .annotate(within=["currency"], running_total=RunningSum(F.col("order_total")))
    )
    return history.rows.select(
        "order_id",
        "customer_id",
        "order_no",
        F.datediff(order_date, "previous_day").alias("days_since_previous"),
        "currency",
        to_money_total(F.col("running_total")).alias("running_total"),
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders of any status or size.

    ``lift`` is the ratio of observed co-occurrence to that expected for independent products.
    """
    items_df = open_shop(spark, source).core(ORDER_ITEMS)
    basket_items_df = materialize(
        items_df.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_sizes_df = materialize(
        basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    )
    frequent_items_df = materialize(
        basket_items_df.groupBy("item").count().where(F.col("count") >= min_orders)
    )
    candidates_df = splittable_join(
        semi_join(basket_items_df, frequent_items_df, "item"), basket_sizes_df, "basket"
    )

    pairs_df = frequent_pairs(materialize(candidates_df), min_orders)
    for side in "ab":
        pairs_df = splittable_join(
            pairs_df, frequent_items_df.toDF(side, f"n_{side}"), side
        )
    return pairs_df.selectExpr(
        "a AS product_id_a",
        "b AS product_id_b",
        "n_both",
        "n_a",
        "n_b",
        f"double(n_both) * {basket_sizes_df.count()} / (double(n_a) * n_b) AS lift",
    )


def _get_sold_lines(shop: Shop) -> DataFrame:
    """Return order lines joined to orders and products, excluding cancelled and refunded orders."""
    lines_df = shop.core(ORDER_ITEMS, ORDERS, PRODUCTS)
    return lines_df.where(~F.col("orders.current_status").isin(*REVERSED_STATUSES))
