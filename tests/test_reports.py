"""Tests for report boundary conditions and parameters."""

from collections import Counter
from decimal import Decimal

import pytest

from orderlake.quality.consistency import double_charges
from orderlake.reports import business, integrity, reconciliation
from orderlake.reports.ad_hoc import run_query
from orderlake.reports.suite import publish_reports
from orderlake.schema import TABLES
from orderlake.shop import open_shop
from orderlake.sources.layers import Layer
from tests.exports import (
    customer,
    item,
    order,
    payment,
    product,
    status_change,
    write_landing,
)
from tests.helpers import collect_as_dict, collect_rows

# Synthetic SQL injection payload.
SQL_INJECTION_CITY = "x' OR '1'='1"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    def make_item(item_id, price):
        return item(item_id, quantity=1, unit_price=price, line_total=price)

    landing_dir = write_landing(
        tmp_path_factory.mktemp("reports"),
        customers=[
            customer(1),
            customer(2, city=SQL_INJECTION_CITY),
            customer(3, customer_id=None),
        ],
        products=[product(1)],
        orders=[order(1, current_status="created"), order(2, customer_id=2)],
        order_items=[
            make_item(n, p)
            for n, p in enumerate(["90.01", "90.02", "89.98", "1000"], 1)
        ],
        payments=[
            payment(1, payment_datetime="2025-01-01 11:00:00"),
            payment(2, payment_datetime="2025-01-01 11:10:00"),
            payment(3, payment_datetime="2025-01-01 11:20:00.000001"),
            payment(4, amount="49.995"),
            payment(5, amount="-0.004"),
            payment(6, amount="-1"),
        ],
        order_status_history=[status_change(1), status_change(2)],
    )
    return open_shop(spark, landing_dir).keeping(*TABLES)


def test_thresholds_are_strict_and_exact(spark, shop):
    assert business.high_value_lines(spark, shop).isEmpty()
    assert business.high_value_lines(spark, shop, above=Decimal("999.999")).count() == 1
    mismatches_df = business.discount_price_mismatches(spark, shop)
    assert set(collect_rows(mismatches_df, "order_item_id")) == {(2,), (3,), (4,)}
    small_payments_df = business.small_payments_by_city(spark, shop)
    assert set(collect_rows(small_payments_df, "payment_id")) == {(1,), (2,), (3,)}


def test_double_charge_window_has_microsecond_precision(spark, shop):
    assert collect_as_dict(
        double_charges(spark, shop), "payment_id", "gap_seconds"
    ) == {2: 600}


def test_delivery_payment_join_fans_out_but_stale_orders_are_distinct(spark, shop):
    joined_df = business.delivered_with_approved_payment(spark, shop)
    assert collect_rows(joined_df, "status_history_id") == Counter({(1,): 4, (2,): 4})
    assert collect_rows(integrity.stale_status_orders(spark, shop)) == Counter(
        [(1, "created")]
    )


def test_negative_payments_are_listed_on_request(spark, shop):
    def collect_report(**parameters):
        return set(
            collect_rows(reconciliation.zero_amount_payments(spark, shop, **parameters))
        )

    assert collect_report() == {("5", "-0.004")}
    assert collect_report(include_negative=True) == {("5", "-0.004"), ("6", "-1")}


def test_parameters_are_safe_from_sql_injection(spark, shop):
    report_df = business.orders_by_city(spark, shop, city=SQL_INJECTION_CITY)
    query_df = run_query(
        shop, "SELECT * FROM core_customers WHERE city = :city", city=SQL_INJECTION_CITY
    )
    assert (
        list(collect_rows(report_df, "customer_id"))
        == list(collect_rows(query_df, "customer_id"))
        == [(2,)]
    )


def test_null_id_customers_are_reported_as_rejected_only_when_core_is_empty(
    spark, shop, tmp_path
):
    assert reconciliation.rejected_customers(spark, shop).isEmpty()
    invalid_rows = [customer(1, customer_id=None), customer(2, city=None)]
    rejected_df = reconciliation.rejected_customers(
        spark, write_landing(tmp_path, customers=invalid_rows)
    )
    assert set(collect_rows(rejected_df, "customer_id")) == {(None,), ("2",)}


def test_parameters_for_unknown_report_raise_error(spark, shop, tmp_path):
    with pytest.raises(ValueError, match="orders_by_town"):
        publish_reports(shop, Layer(spark, str(tmp_path)), {"orders_by_town": {}})
