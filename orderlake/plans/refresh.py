"""Run a full refresh: stage the CSV exports, validate them and publish them to core."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.migration import load_core
from orderlake.plans.staging import publish_staging, stage_exports
from orderlake.plans.totals import core_totals, row_counts
from orderlake.shop import Shop, Warehouse
from orderlake.sources.layers import Snapshot


def refresh_warehouse(
    spark: SparkSession,
    exports_dir: str,
    target: str,
    strict: bool = True,
    by_header: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Fully reload the ``target`` warehouse from the seven CSV exports in ``exports_dir``.

    Returns each table's staged row count, loaded row count and id sum, read from the warehouse.
    Raises MalformedExport or, if ``strict``, LoadCancelled; the previous load then stays visible.
    """
    warehouse = Warehouse(spark, target)
    staging = stage_exports(warehouse.staging, exports_dir, by_header)
    core = _load_staged(staging, warehouse, strict, zone)
    totals_df = core_totals(core).withColumnRenamed("n_visible", "n_loaded")
    return row_counts(staging, "n_staged").join(totals_df, "table_name")


def publish_shop(shop: Shop, warehouse: Warehouse, strict: bool = False) -> Shop:
    """Copy a shop's staged rows into a warehouse, load them and return the published dataset."""
    staging = publish_staging(warehouse.staging, shop.staged)
    core = _load_staged(staging, warehouse, strict, shop.zone)
    return Shop.from_snapshots(staging, core, shop.zone)


def _load_staged(
    staging: Snapshot, warehouse: Warehouse, strict: bool, zone: str
) -> Snapshot:
    shop = Shop.from_snapshots(staging, zone=zone)
    return load_core(shop, warehouse.core, strict)
