"""Audit the rows excluded from a load, the reasons, and the impact on dependent records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.functions.money import to_money_total
from orderlake.functions.sql_text import anchor_pattern, sql_literal
from orderlake.model import RAW, ROW_NO, Table
from orderlake.operators.cleaning import (
    convert_rows,
    converted_value,
    filter_valid_rows,
)
from orderlake.operators.dedupe import find_duplicate_key_rows
from orderlake.operators.fates import (
    FATE,
    VIOLATIONS,
    explode_violations,
    is_loaded,
    is_rejected,
)
from orderlake.operators.joins import semi_join, anti_join, splittable_join, union_all
from orderlake.schema import (
    CHILD_COUNTS,
    CURRENCY_FORMAT,
    CUSTOMERS,
    LOAD_LEVELS,
    ORDER_CHILDREN,
    ORDERS,
    PAYMENTS,
)
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.scratch import COMPACT_CODEC, Scratch, materialize


def build_row_audit(shop: Shop, condition: Column | None = None) -> DataFrame:
    """Return ``table_name``, ``row_no``, ``raw_id``, outcome and violations for every staged row.

    ``condition`` optionally filters the rows on load outcome and violations. Each table is
    validated once. Parent tables are materialized for reuse by their children; parent rows that
    are filtered out retain only their id and outcome.
    """
    scratch = Scratch(shop.spark, COMPACT_CODEC)
    is_included = F.lit(True) if condition is None else condition

    def audit_table(table: Table) -> DataFrame:
        audit_df = shop.judged(table, scratch).select(
            F.lit(table.name).alias("table_name"),
            F.when(is_included, F.col(ROW_NO)).alias(ROW_NO),
            F.when(is_included, F.col(RAW)[table.key]).alias("raw_id"),
            F.col(table.key).alias("id"),
            FATE,
            VIOLATIONS,
        )
        if table in ORDER_CHILDREN:
            # The generator blocks predicate pushdown, which would duplicate every rule
            # expression in a filter on the outcome.
            return audit_df.selectExpr("inline(array(struct(*)))")
        return scratch.keep(audit_df)

    audits = {}
    for level in LOAD_LEVELS:
        shop = shop.with_shared_parents(scratch, level)
        audits.update(
            zip(level, map_concurrently(shop.spark, audit_table, level), strict=True)
        )
        loaded_ids = {
            t: audits[t].where(is_loaded()).selectExpr(f"id AS {t.key}") for t in level
        }
        shop = shop.with_stored(loaded_ids)
    return union_all(audits.values()).where(is_included).drop("id")


def unloaded_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return every staged row that is not loaded into core, with its load outcome.

    ``refused`` flags rows that would abort a strict load. The returned rows and the core rows
    together account for all of staging.
    """
    unloaded_df = build_row_audit(open_shop(spark, source), ~is_loaded())
    return unloaded_df.withColumn("refused", is_rejected()).drop(VIOLATIONS)


def load_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Return every violation that would abort a strict load, by table, row, column and rule.

    This is a dry run that publishes nothing. The result is empty if and only if the load would
    succeed.
    """
    rejected_df = build_row_audit(open_shop(spark, source), is_rejected())
    return explode_violations(rejected_df, "table_name", ROW_NO)


def phone_conflict_winners(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each valid customer record dropped by phone deduplication with the retained record."""
    valid_df = filter_valid_rows(open_shop(spark, source).staged(CUSTOMERS), CUSTOMERS)
    retained_id = F.min_by("customer_id", ROW_NO).alias("kept_customer_id")
    return (
        find_duplicate_key_rows(valid_df, "phone", retained_id)
        .withColumnRenamed("first_row_no", "kept_row_no")
        .where(F.col(ROW_NO) != F.col("kept_row_no"))
        .select(
            ROW_NO,
            "customer_id",
            "phone",
            "kept_row_no",
            "kept_customer_id",
            "n_sharing",
        )
    )


def skipped_customer_losses(spark: SparkSession, source: Source) -> DataFrame:
    """Count the orders and child records dropped with each customer skipped for a duplicate phone.

    Customers and orders whose id was loaded from another row are excluded. Child counts cover all
    staged records, including invalid ones.
    """
    shop = open_shop(spark, source)
    outcomes = materialize(shop.judged(CUSTOMERS).select("customer_id", FATE))
    skipped_ids = (
        outcomes.where(F.col(FATE) == "repeated_phone").select("customer_id").distinct()
    )
    lost_customers = skipped_ids.join(
        outcomes.where(is_loaded()), "customer_id", "left_anti"
    )

    orders = convert_rows(shop.staged(ORDERS), ORDERS, ["order_id", "customer_id"])
    affected_df = semi_join(
        orders.select("order_id", "customer_id"), lost_customers, "customer_id"
    )
    lost_orders = materialize(
        anti_join(affected_df.dropna().distinct(), shop.core(ORDERS), "order_id")
    )

    count_cols = list(CHILD_COUNTS.values())
    losses = (
        splittable_join(
            lost_orders, _staged_child_counts(shop, lost_orders), "order_id", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("n_orders"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )
    return lost_customers.join(losses, "customer_id", "left").fillna(
        0, ["n_orders", *count_cols]
    )


def money_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum staged order totals and payment amounts by currency and load outcome.

    The result shows the amount loaded and the amount excluded for each reason. Currency codes
    that are not three uppercase letters are reported as ``unknown``.
    """
    shop = open_shop(spark, source)
    is_valid_currency = F.col("currency").rlike(anchor_pattern(CURRENCY_FORMAT))

    def get_amounts(table: Table, column: str, shop: Shop) -> DataFrame:
        return shop.judged(table).select(
            "order_id",
            F.lit(table.name).alias("table_name"),
            F.when(is_valid_currency, F.col("currency"))
            .otherwise("unknown")
            .alias("currency"),
            FATE,
            F.col(column).alias("value"),
        )

    orders = materialize(get_amounts(ORDERS, "order_total", shop))
    payments = get_amounts(
        PAYMENTS, "amount", shop.with_stored({ORDERS: orders.where(is_loaded())})
    )
    amounts = orders.union(payments)
    return amounts.groupBy("table_name", "currency", FATE).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("value")).alias("n_without_value"),
        to_money_total(F.sum("value")).alias("total"),
    )


def _staged_child_counts(shop: Shop, orders: DataFrame) -> DataFrame:
    """Count staged rows per child table for the given orders, omitting orders with no children."""
    children = union_all(
        shop.staged(child).select(
            converted_value(child, "order_id").alias("order_id"),
            F.lit(child_no).alias("child_no"),
        )
        for child_no, child in enumerate(CHILD_COUNTS)
    )
    count_exprs = (
        F.count_if(F.col("child_no") == child_no).alias(count_col)
        for child_no, count_col in enumerate(CHILD_COUNTS.values())
    )
    return semi_join(children, orders, "order_id").groupBy("order_id").agg(*count_exprs)
