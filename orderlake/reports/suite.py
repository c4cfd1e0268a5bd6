"""Running all standing reports against one load and storing their results."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.operators.joins import union_all
from orderlake.plans.refresh import publish_shop
from orderlake.reports import business, integrity, reconciliation
from orderlake.schema import TABLES
from orderlake.shop import Shop, Source, Warehouse, open_shop
from orderlake.sources.layers import Layer, Snapshot
from orderlake.sources.scratch import COMPACT_CODEC, Scratch, target_or_scratch

REPORTS = (
    business.high_value_lines,
    business.orders_by_status_channel,
    business.delivered_with_approved_payment,
    business.products_by_brand,
    business.customers_by_carrier,
    business.orders_by_city,
    business.customers_created_before,
    business.discount_price_mismatches,
    business.small_payments_by_city,
    reconciliation.rejected_customers,
    reconciliation.orphan_orders,
    reconciliation.rejected_audits,
    reconciliation.zero_amount_payments,
    integrity.stale_status_orders,
    integrity.unassigned_phone_numbers,
    integrity.order_soft_delete_conflicts,
    integrity.customer_soft_delete_conflicts,
    integrity.missing_status_reasons,
)


def publish_reports(
    shop: Shop,
    layer: Layer,
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> Snapshot:
    """Publish every report as a table of its own name, all together.

    ``parameters`` overrides filter values by report: ``{"orders_by_city": {"city": "Luque"}}``.
    """
    parameters = parameters or {}
    if unknown := parameters.keys() - {report.__name__ for report in REPORTS}:
        raise ValueError(f"No such report: {', '.join(sorted(unknown))}")
    draft = layer.draft()

    def store(source: Shop, report: Callable[..., DataFrame]) -> None:
        name = report.__name__
        draft.write(name, report(shop.spark, source, **parameters.get(name, {})))

    with Scratch(shop.spark, COMPACT_CODEC) as scratch:
        with_ids = shop.with_id_sets(scratch, *reconciliation.LOOKUP_TABLES)
        map_concurrently(shop.spark, partial(store, with_ids), REPORTS)
    return draft.publish()


def run_report_suite(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    parameters: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Store all eighteen reports in ``<target>/reports`` and count the rows of each.

    A source that is not loaded yet is first published to ``target``, so that all reports see the
    same load and none has to clean the exports again.
    """
    target = target_or_scratch(spark, target)
    shop = open_shop(spark, source)
    if set(shop.stored) != set(TABLES):
        shop = publish_shop(shop, Warehouse(spark, target))
    results = publish_reports(shop, Layer(spark, f"{target}/reports"), parameters)
    return union_all(
        results.table(name).select(
            F.lit(name).alias("report"), F.count("*").alias("n_rows")
        )
        for name in (report.__name__ for report in REPORTS)
    )
