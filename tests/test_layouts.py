"""Tests that storage layouts preserve core data, avoid join shuffles and enable data skipping."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.execution import session_settings
from orderlake.plans.layouts import (
    PARTITION_LAYOUTS,
    layout_by_key,
    publish_partitioned_tables,
)
from orderlake.reports import business, integrity
from orderlake.reports.served import serve_reports_from_layouts
from orderlake.schema import ORDER_STATUSES, ORDERS, PAYMENTS, STATUS_HISTORY
from orderlake.shop import open_shop
from orderlake.sources.layers import Layer
from tests.exports import customer, order, payment, status_change, write_landing
from tests.helpers import (
    NO_BROADCAST_CONF,
    get_executed_plan,
    sum_plan_metric,
    collect_rows,
)

ORDER_LAYOUT, HISTORY_LAYOUT, _ = PARTITION_LAYOUTS
EDGE_CASE_STATUSES = ["", "hold/fraud=50%", "paid\t", "en revisión", "other", "null"]


def test_bucketed_tables_join_without_shuffle_after_catalog_reset(
    spark, warehouse, tmp_path
):
    with session_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            layout_by_key(spark, warehouse, str(tmp_path), buckets=8)
        )
    # Child rows are counted per input split, so only the counts are shuffled to the order buckets.
    assert (plan.count("Exchange"), plan.count("Bucketed: true")) == (1, 1)

    for table in spark.catalog.listTables():
        if not table.isTemporary:
            spark.sql(f"DROP TABLE {table.name}")
    snapshot = Layer(spark, str(tmp_path / "by_order")).snapshot()
    orders_df = snapshot.table(ORDERS.name)
    payments_df = snapshot.table(PAYMENTS.name)
    assert "Exchange" not in get_executed_plan(
        orders_df.join(payments_df.hint("merge"), "order_id")
    )
    assert collect_rows(payments_df) == collect_rows(
        open_shop(spark, warehouse).core(PAYMENTS)
    )


def test_reports_automatically_use_core_layouts_after_merge(spark, sample, tmp_path):
    serve_reports_from_layouts(spark, sample, str(tmp_path), buckets=4)
    shop = open_shop(spark, str(tmp_path))
    with session_settings(spark, NO_BROADCAST_CONF):
        assert "Exchange" not in get_executed_plan(
            integrity.stale_status_orders(spark, shop)
        )
        delivered_df = business.delivered_with_approved_payment(spark, shop)
        assert sum_plan_metric(delivered_df, "shuffleRecordsWritten") == 0
        plan = get_executed_plan(business.small_payments_by_city(spark, shop))
        assert not re.search("Exchange .*order_id", plan)
    rows_scanned = sum_plan_metric(
        business.orders_by_status_channel(spark, shop), "numOutputRows", "Scan"
    )
    is_prunable = F.col("current_status").isin(*set(ORDER_STATUSES) - {"paid"})
    assert 0 < rows_scanned <= shop.core(ORDERS).where(~is_prunable).count()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("layouts")
    timestamps = [
        "2025-01-31 23:59:59.999999",
        "2025-02-01 00:00:00",
        "2025-03-01 00:00:00",
    ]
    landing_dir = write_landing(
        root / "landing",
        customers=[customer(1)],
        orders=[order(n, order_datetime=ts) for n, ts in enumerate(timestamps, 1)]
        + [
            order(n, current_status=status)
            for n, status in enumerate(EDGE_CASE_STATUSES, 10)
        ],
        order_status_history=[
            status_change(n, changed_at=ts) for n, ts in enumerate(timestamps, 1)
        ],
        payments=[payment(1)],
    )
    return publish_partitioned_tables(
        open_shop(spark, landing_dir), Layer(spark, str(root / "by_filter"))
    )


def test_edge_case_statuses_round_trip_through_partitioned_layout(stored):
    for order_id, status in enumerate(EDGE_CASE_STATUSES, 10):
        orders_df = ORDER_LAYOUT.read(stored, status=status)
        assert list(collect_rows(orders_df, "order_id", "current_status")) == [
            (order_id, status)
        ]


@pytest.mark.parametrize(
    "layout", [ORDER_LAYOUT, HISTORY_LAYOUT], ids=["orders", "history"]
)
def test_time_range_filter_prunes_month_partitions(stored, layout):
    february_df = layout.read(stored, since="2025-02-01", until="2025-03-01")
    assert list(collect_rows(february_df, layout.table.key)) == [(2,)]
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(february_df)


def test_timestamps_have_parquet_min_max_statistics(stored):
    column_index = STATUS_HISTORY.columns.index("changed_at")
    for file_uri in stored.table(STATUS_HISTORY.name).inputFiles():
        column_metadata = (
            pq.read_metadata(urlparse(file_uri).path).row_group(0).column(column_index)
        )
        assert column_metadata.statistics.has_min_max
