"""Run common reports on the bucketed core layer, before and after merging an export into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.joins import union_all
from orderlake.plans.arrangement import enable_core_bucketing
from orderlake.plans.merges import merge_orders
from orderlake.plans.migration import write_missing_tables
from orderlake.plans.totals import id_sum
from orderlake.reports import business, integrity
from orderlake.schema import CUSTOMERS, ORDERS, PAYMENTS, STATUS_HISTORY
from orderlake.shop import Shop, Warehouse, open_shop
from orderlake.sources.landing import LandingZone
from orderlake.sources.scratch import target_or_scratch

# Reports that join on order ID or filter by status, mapped to the ID column to sum.
SERVED_REPORTS = {
    business.orders_by_status_channel: "order_id",
    integrity.stale_status_orders: "order_id",
    business.delivered_with_approved_payment: "order_id",
    business.small_payments_by_city: "payment_id",
}


def serve_reports_from_layouts(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket core, merge in the next orders export, and summarize four reports on both versions.

    Returns each report's row count and ID sum for the ``loaded`` and ``merged`` phases. Tables
    missing from the ``target`` warehouse are first loaded from the full exports.
    """
    warehouse = Warehouse(spark, target_or_scratch(spark, target))
    tables = (CUSTOMERS, ORDERS, PAYMENTS, STATUS_HISTORY)
    write_missing_tables(open_shop(spark, folder), warehouse.core, *tables)
    enable_core_bucketing(warehouse.core, buckets)
    pre_merge_totals = _report_totals(warehouse.shop(), "loaded")
    merge_orders(warehouse.core, LandingZone(spark, folder).next_export(ORDERS))
    return pre_merge_totals.union(_report_totals(warehouse.shop(), "merged"))


def _report_totals(shop: Shop, phase: str) -> DataFrame:
    return union_all(
        report(shop.spark, shop).select(
            F.lit(phase).alias("phase"),
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("n_rows"),
            id_sum(F.col(id_column)),
        )
        for report, id_column in SERVED_REPORTS.items()
    )
