"""Tests for quality checks and analytics jobs on small inputs with hand-computed results."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from orderlake.analytics import documents, edits, lifecycle, sales
from orderlake.operators import sequences
from orderlake.plans import merges
from orderlake.quality import accounting, checks, consistency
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
from tests.helpers import collect_rows

PLACED_AT = datetime(2025, 1, 1, 10)
ORDER_HEADER = (PLACED_AT, "paid", "PYG", 180, 1, "Person 1", "Luque")


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a job and collect its rows. Exports default to one customer, product and order."""

    def run(job, *args, **exports) -> Counter:
        defaults = {
            "customers": [customer(1)],
            "products": [product(1)],
            "orders": [order(1)],
        }
        return collect_rows(
            job(spark, write_landing(tmp_path, **defaults | exports), *args)
        )

    return run


def rows(*expected: tuple) -> Counter:
    return Counter(expected)


def line(number: int) -> tuple:
    return number, "SKU-0000000001", 2, 180


def test_primary_key_check_compares_parsed_values_and_ignores_unparseable_keys(
    result_of,
):
    ids = ["7", " 007 ", None, None, "7.0", "7.0", "8"]
    actual = result_of(
        checks.check_primary_key,
        payments=[payment(raw_id, amount="?") for raw_id in ids],
    )
    assert actual == rows(("payments", 1, 7, 2, 1), ("payments", 2, 7, 2, 1))


def test_unique_check_ignores_case_for_email_but_not_sku_and_includes_blanks(result_of):
    contacts = [("A@b.c", None), (" a@B.c ", None), (None, ""), (None, " ")]
    actual = result_of(
        checks.check_unique,
        customers=[customer(1, email=email, phone=phone) for email, phone in contacts],
        products=[product(1, sku="X"), product(2, sku="x")],
    )
    assert actual == rows(
        *(("customers", n, "email", "a@b.c", 2) for n in (1, 2)),
        *(("customers", n, "phone", "", 2) for n in (3, 4)),
    )


def test_foreign_key_check_accepts_any_staged_parent_and_reports_each_violation(
    result_of,
):
    actual = result_of(
        checks.check_foreign_key,
        customers=[customer(1, customer_id="01", email="invalid")],
        orders=[order(1), order(2, customer_id=None), order(3, customer_id="x")],
        order_items=[item(1), item(2, order_id=8, product_id=9)],
    )
    assert actual == rows(
        ("order_items", 2, "order_id", 8), ("order_items", 2, "product_id", 9)
    )


def test_skipped_customer_losses_count_distinct_orders_and_all_staged_child_rows(
    result_of,
):
    duplicates = [customer(n, phone=customer(1)["phone"]) for n in (1, 1, 2, 3, 4)]
    order_customer_ids = [(1, 1), (1, 2), (5, 2), (5, 2), (5, 3), (None, 2)]
    actual = result_of(
        accounting.skipped_customer_losses,
        customers=duplicates,
        orders=[
            order(order_id, customer_id=cust_id)
            for order_id, cust_id in order_customer_ids
        ],
        order_items=[item(1, order_id=5, quantity="?")] * 2,
        payments=[payment(1), payment(2, order_id=5)],
    )
    assert actual == rows((2, 1, 2, 1, 0, 0), (3, 1, 2, 1, 0, 0), (4, 0, 0, 0, 0, 0))


def test_control_totals_include_negative_and_unparseable_amounts(result_of):
    amounts = [
        ("1.005", "pyg"),
        ("-3", "PYG"),
        (None, "PYG"),
        ("?", "PYG"),
        ("5", "Gs"),
    ]
    payments = [
        payment(n, amount=amount, currency=currency)
        for n, (amount, currency) in enumerate(amounts)
    ]
    assert result_of(accounting.money_control_totals, payments=payments) == rows(
        ("orders", "PYG", "loaded", 1, 0, 180),
        ("payments", "PYG", "loaded", 1, 0, Decimal("1.01")),
        ("payments", "PYG", "no_amount", 2, 1, -3),
        ("payments", "PYG", "invalid", 1, 1, 0),
        ("payments", "unknown", "invalid", 1, 0, 5),
    )


def test_order_total_check_flags_one_cent_mismatch_and_excludes_rejected_items(
    result_of,
):
    actual = result_of(
        consistency.order_total_mismatches,
        orders=[
            order(1),
            order(2, order_total="179.99"),
            order(3),
            order(4, order_total=0),
        ],
        order_items=[item(1), item(2, order_id=2), item(3, order_id=3, product_id=9)],
    )
    assert actual == rows(
        (2, "PYG", Decimal("179.99"), 1, 180, Decimal("-0.01")),
        (3, "PYG", 180, 0, 0, 180),
    )


def test_balances_exclude_refunds_and_other_currencies(result_of):
    actual = result_of(
        consistency.order_payment_balances,
        orders=[order(1), order(2), order(3, order_total=0), order(4, order_total=0)],
        payments=[
            payment(1),
            payment(2, payment_status="refunded", amount=7),
            payment(3, order_id=2, currency="USD"),
            payment(4, order_id=4),
        ],
    )
    assert actual == rows(
        (1, "PYG", 180, 40, 7, 0, 140, "underpaid"),
        (2, "PYG", 180, 0, 0, 1, 180, "unpaid"),
        (3, "PYG", 0, 0, 0, 0, 0, "settled"),
        (4, "PYG", 0, 40, 0, 0, -40, "overpaid"),
    )


def test_audit_chains_partition_by_field_break_ties_by_id_and_skip_rejected_records(
    result_of,
):
    audit_records = [
        audit(2, old_value=" bbbbbb ", new_value="CCCCCC"),
        audit(1),
        audit(3, old_value="CCCCCC", new_value="DDDDDD", changed_by="nobody"),
        audit(4, old_value="DDDDDD"),
        audit(5, field_name="order_total"),
    ]
    actual = result_of(consistency.audit_chain_breaks, order_audit=audit_records)
    assert actual == rows((4, 1, "notes", "DDDDDD", 2, "CCCCCC"))


def test_reports_only_activity_strictly_outside_lifetime(result_of):
    actual = result_of(
        consistency.activity_outside_lifetime,
        customers=[customer(1, created_at=PLACED_AT)],
        products=[
            product(1, created_at="2025-06-01", is_active="no", deleted_at="2024-06-01")
        ],
        orders=[order(1, is_active="no", deleted_at="2025-01-02 09:00:00")],
        order_items=[item(5)],
        payments=[payment(6, payment_datetime="2025-01-01")],
        order_status_history=[status_change(7)],
        order_audit=[audit(8)],
    )
    assert actual == rows(
        ("order_items", 5, 1, PLACED_AT, "before_creation"),
        ("payments", 6, 1, datetime(2025, 1, 1), "before_creation"),
        ("order_audit", 8, 1, datetime(2025, 1, 3, 9), "after_deletion"),
    )


def test_field_changes_use_latest_valid_version_and_compare_normalized_values(
    result_of,
):
    updated_order = order(
        1, channel=" MOBILE", order_total="5", is_active="off", deleted_at="2025-02-03"
    )
    batch = [order(1, channel="web"), updated_order, order(1, channel="fax"), order(2)]
    assert result_of(merges.order_field_changes, orders_next=batch) == rows(
        (1, "order_total", "180.00", "5.00"),
        (1, "is_active", "true", "false"),
        (1, "deleted_at", None, "2025-02-03 00:00:00.000000"),
    )


def test_rollup_subtotals_sum_revenue_and_count_distinct_orders(result_of):
    actual = result_of(
        sales.revenue_rollup,
        products=[product(1), product(2, category="toys")],
        orders=[order(1), order(2, current_status="Refunded"), order(3)],
        order_items=[item(1), item(2, product_id=2), item(3, order_id=2)],
    )
    assert actual == rows(
        *(
            ("PYG", "2025-01", "mobile", category, 1, 1, 2, 180)
            for category in ("home", "toys")
        ),
        ("PYG", "2025-01", "mobile", "ALL", 1, 1, 4, 360),
        ("PYG", "2025-01", "ALL", "ALL", 1, 1, 4, 360),
        ("PYG", "ALL", "ALL", "ALL", 1, 1, 4, 360),
    )


def test_audit_replay_reverts_only_changes_after_as_of_time(result_of):
    as_of = datetime(2026, 1, 1)
    actual = result_of(
        lifecycle.replay_order_audit,
        orders=[
            order(1, is_active="0", deleted_at="2026-03-01"),
            order(2, order_datetime="2026-01-02"),
        ],
        order_audit=[
            audit(1, changed_at=as_of),
            audit(
                3, field_name="order_total", old_value="SECOND", changed_at="2026-02-01"
            ),
            audit(
                2, field_name="order_total", old_value="FIRST1", changed_at="2026-02-01"
            ),
        ],
    )
    assert actual == rows(
        (1, as_of, 1, PLACED_AT, True, None, None, "BBBBBB", "FIRST1", None, 2)
    )


def test_edit_replay_restores_values_using_field_specific_rules(result_of):
    def make_edit(number, field, old, new, year=2026, **overrides):
        values = {"field_name": field, "old_value": old, "new_value": new}
        return audit(number, changed_at=f"{year}-03-01", **values, **overrides)

    edit_log = [
        make_edit(1, "order_total", "-1", "5"),
        make_edit(2, " Order_Total ", "1e2", "150"),
        make_edit(3, "order_total", "150", "180"),
        make_edit(4, "current_status", " CREATED ", ""),
        make_edit(5, "notes", None, "fragile", year=2025),
        make_edit(6, "notes", " ", "urgent"),
        make_edit(7, "shipping_address", None, " Calle 1 ", year=2025, order_id=2),
        make_edit(7, "shipping_address", "sent again", None, order_id=2),
        make_edit(8, "current_status", "paid", "packed", year=2025, order_id=2),
        make_edit(9, "customer_phone", "+595971234567", "+595980000001", order_id=2),
    ]
    actual = result_of(
        edits.replay_order_edits, orders=[order(1), order(2)], order_edits=edit_log
    )
    assert actual == rows(
        (1, "created", "+595980000001", None, 100, None, 4),
        (2, "paid", "+595971234567", None, 180, "Calle 1", 1),
    )


def test_skewed_order_is_sorted_across_slices_into_single_document(
    result_of, monkeypatch
):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 20)
    monkeypatch.setattr(documents, "SORTED_PAGE_SIZE", 7)
    actual = result_of(
        documents.order_documents,
        orders=[order(1), order(2)],
        order_items=[item(n * 7 % 300) for n in range(300)],
        payments=[payment(10), payment(9, payment_status="rejected")],
    )
    expected_payments = ((9, "rejected", 40, "PYG"), (10, "approved", 40, "PYG"))
    assert actual == rows(
        (1, *ORDER_HEADER, tuple(map(line, range(300))), expected_payments),
        (2, *ORDER_HEADER, (), ()),
    )


def test_pages_repeat_order_header_and_paginate_arrays_independently(result_of):
    actual = result_of(
        documents.order_document_pages,
        None,
        2,
        orders=[order(1), order(2)],
        order_items=[item(3), item(1), item(2)],
        payments=[payment(9)],
    )
    assert actual == rows(
        (1, 1, *ORDER_HEADER, (line(1), line(2)), ((9, "approved", 40, "PYG"),)),
        (1, 2, *ORDER_HEADER, (line(3),), ()),
        (2, 1, *ORDER_HEADER, (), ()),
    )
