"""Tests for classifying rows as loaded, dropped or rejected. The invalid values are synthetic."""

from collections import Counter

import pytest

from orderlake.functions.conversions import ID, UPPER
from orderlake.model import Field, Table
from orderlake.operators.cleaning import apply_defaults
from orderlake.operators.fates import classify_rows
from orderlake.quality.accounting import build_row_audit
from orderlake.schema import CUSTOMERS, ORDER_ITEMS, PRODUCTS, STATUS_HISTORY, TABLES
from orderlake.shop import open_shop
from tests.exports import (
    audit,
    customer,
    item,
    order,
    payment,
    product,
    status_change,
    write_landing,
)
from tests.helpers import create_df, collect_as_dict, collect_rows

FIRST_CUSTOMER = customer(1)

# (record, expected outcome, expected violations) tuples for each table, in export order.
CASES = {
    "customers": [
        (FIRST_CUSTOMER, "loaded", ""),
        (customer(9), "loaded", ""),
        (customer(2, phone=f" {customer(9)['phone']} "), "repeated_phone", ""),
        (FIRST_CUSTOMER, "repeated_phone", ""),
        (
            customer(3, phone=FIRST_CUSTOMER["phone"], segment="gold"),
            "invalid",
            "segment:domain",
        ),
        (
            customer(4, email=FIRST_CUSTOMER["email"].upper()),
            "repeated_key",
            "email:unique",
        ),
        (customer(5, phone=customer(4)["phone"]), "repeated_phone", ""),
        (customer(6, customer_id=4), "repeated_key", "customer_id:primary_key"),
        (
            customer(7, customer_id=" 007 ", is_active="2", city="", deleted_at=" "),
            "loaded",
            "",
        ),
        (
            customer(10, is_active="true"),
            "invalid",
            "is_active:cast,is_active:not_null",
        ),
        (customer(10, full_name="🌿" * 100), "loaded", ""),
        (customer(11, full_name="x" * 101), "invalid", "full_name:max_length"),
        (customer(12, email="no-at-sign"), "invalid", "email:pattern"),
        (customer(13, phone="+595800000000"), "invalid", "phone:pattern"),
        (customer(14, is_active="0"), "invalid", "deleted_at:soft_delete"),
        (customer(15, deleted_at="\t"), "invalid", "deleted_at:cast"),
        (customer(16, city=None), "invalid", "city:not_null"),
    ],
    "products": [
        (product(1, is_active="on"), "loaded", ""),
        (product(2, sku=product(1)["sku"]), "repeated_key", "sku:unique"),
        (product(1), "repeated_key", "product_id:primary_key,sku:unique"),
        (product(3, sku="sku-0000000003"), "invalid", "sku:pattern"),
        (product(4, product_name="lamp"), "invalid", "product_name:pattern"),
        (product(5, category="home & garden"), "invalid", "category:pattern"),
        (product(6, brand="Nova\n"), "invalid", "brand:pattern"),
        (product(7, unit_price="-1"), "invalid", "unit_price:range"),
        (product(8, unit_cost="0.004"), "invalid", "unit_cost:range"),
        (product(9, is_active=None), "invalid", "is_active:not_null"),
        (product(10, deleted_at="2025-01-01"), "invalid", "deleted_at:soft_delete"),
    ],
    "orders": [
        (order(1), "loaded", ""),
        (
            order(2, customer_id="+7", current_status="anything", order_total="0"),
            "loaded",
            "",
        ),
        (order(3, customer_id=2, order_datetime="never"), "orphan", ""),
        (order(4, customer_id=None), "orphan", ""),
        (order(5, customer_id="x", channel="fax"), "invalid", "customer_id:cast"),
        (order(6, channel="fax"), "invalid", "channel:domain"),
        (order(6), "loaded", ""),
        (order("06"), "repeated_key", "order_id:primary_key"),
        (order(7, currency="U$"), "invalid", "currency:pattern"),
        (order(8, is_active="no"), "invalid", "deleted_at:soft_delete"),
        (order(9, order_total="-0.005"), "invalid", "order_total:range"),
    ],
    "order_items": [
        (item(1), "loaded", ""),
        (item(2, order_id=3), "orphan", ""),
        (item(3, product_id=2), "unknown_product", "product_id:foreign_key"),
        (item(3), "repeated_key", "order_item_id:primary_key"),
        (
            item(4, quantity=-2, unit_price=-90),
            "invalid",
            "quantity:range,unit_price:range",
        ),
        (item(5, discount_rate="0.9996"), "invalid", "discount_rate:range"),
        (item(6, discount_rate=None), "invalid", "discount_rate:not_null"),
        (item(7, line_total="162.00"), "invalid", "line_total:line_total"),
        (
            item(8, quantity=2**31 - 1, unit_price="9e7"),
            "invalid",
            "line_total:line_total",
        ),
    ],
    "payments": [
        (payment(1, amount="0.005"), "loaded", ""),
        (payment(2, amount="0.004", method="barter"), "no_amount", ""),
        (payment(3, amount=None), "no_amount", ""),
        (payment(4, order_id=3, amount="-1"), "orphan", ""),
        (
            payment(5, order_id=3, amount="NaN", method="barter"),
            "invalid",
            "amount:cast",
        ),
        (payment(6, method="barter"), "invalid", "method:domain"),
        (payment(7, payment_status="approved\t"), "invalid", "payment_status:domain"),
        (
            payment(8, currency="EURO"),
            "invalid",
            "currency:max_length,currency:pattern",
        ),
    ],
    "order_status_history": [
        (status_change(1, status="Cancelled", reason="  "), "loaded", ""),
        (status_change(2, status="refunded", reason="return"), "loaded", ""),
        (
            status_change(3, status="refunded", reason="Return"),
            "invalid",
            "reason:status_reason",
        ),
        (
            status_change(4, status="paid", reason="return"),
            "invalid",
            "reason:status_reason",
        ),
        (status_change(5, status=None, reason="return"), "invalid", "status:not_null"),
        (status_change(6, status="lost"), "invalid", "status:domain"),
        (status_change(7, changed_by="support"), "invalid", "changed_by:domain"),
    ],
    "order_audit": [
        (audit(1, old_value=" ab12cd "), "loaded", ""),
        (audit(2, field_name="colour"), "invalid", "field_name:domain"),
        (audit(3, old_value="AB-123"), "invalid", "old_value:pattern"),
        (audit(4, new_value=""), "invalid", "new_value:pattern"),
        (audit(5, changed_by="user"), "invalid", "changed_by:domain"),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    exports = {
        name: [record for record, _, _ in cases] for name, cases in CASES.items()
    }
    return open_shop(spark, write_landing(tmp_path_factory.mktemp("cases"), **exports))


@pytest.fixture(scope="module")
def ledger(shop):
    return sorted(
        collect_rows(
            build_row_audit(shop), "table_name", "row_no", "fate", "violations"
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_each_row_has_expected_outcome_and_violations(ledger, name):
    actual = [
        (outcome, violations)
        for table, _, outcome, violations in ledger
        if table == name
    ]
    assert actual == [(outcome, violations) for _, outcome, violations in CASES[name]]


@pytest.mark.parametrize(
    "table", [CUSTOMERS, PRODUCTS, ORDER_ITEMS], ids=lambda table: table.name
)
def test_derived_core_contains_exactly_the_loaded_rows(shop, table):
    loaded = [record for record, outcome, _ in CASES[table.name] if outcome == "loaded"]
    assert collect_rows(shop.core(table), table.key) == Counter(
        (int(r[table.key]),) for r in loaded
    )


def test_all_rules_are_declared():
    rule_counts = Counter(
        rule.name for table in TABLES for rule in table.rules if rule.name != "cast"
    )
    assert rule_counts == {
        "not_null": 51,
        "max_length": 21,
        "pattern": 10,
        "domain": 8,
        "range": 7,
        "soft_delete": 3,
        "line_total": 1,
        "status_reason": 1,
    }


def test_classify_rows_supports_custom_tables(spark):
    depots = Table(
        "depots", (Field("id", ID), Field("code", UPPER, allowed=("A'B", "C\\D")))
    )
    rows = [(1, "1", "a'b"), (2, "01", "c\\d"), (3, "3", "x")]
    classified_df = classify_rows(
        create_df(spark, rows, "row_no", "id", "code"), depots, {}
    )
    assert collect_as_dict(classified_df, "row_no", "fate") == {
        1: "loaded",
        2: "repeated_key",
        3: "invalid",
    }


def test_defaults_fill_missing_columns_but_preserve_nulls(shop):
    items_df = shop.staged(ORDER_ITEMS)
    history_df = shop.staged(STATUS_HISTORY)
    assert collect_rows(
        apply_defaults(items_df, ORDER_ITEMS, "2026-08-01")
    ) == collect_rows(items_df)
    default_rate_df = apply_defaults(
        items_df.drop("discount_rate"), ORDER_ITEMS, "2026-08-01"
    )
    assert set(collect_rows(default_rate_df, "discount_rate")) == {("0",)}
    default_time_df = apply_defaults(
        history_df.drop("changed_at"), STATUS_HISTORY, "2026-08-01"
    )
    assert set(collect_rows(default_time_df, "changed_at")) == {("2026-08-01",)}
    with pytest.raises(ValueError, match="quantity"):
        apply_defaults(items_df.drop("quantity"), ORDER_ITEMS, "2026-08-01")
