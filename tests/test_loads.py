"""Loads are atomic, resumable and idempotent."""

from dataclasses import replace
from decimal import Decimal

import pytest

from orderlake.plans import merges
from orderlake.plans.migration import (
    LoadCancelled,
    core_layer,
    load_core,
    migrate_staging_to_core,
)
from orderlake.plans.staging import publish_staging
from orderlake.plans.table_loads import load_customers
from orderlake.plans.totals import row_counts
from orderlake.schema import CUSTOMERS, ORDER_CHILDREN, ORDERS, PAYMENTS, TABLES
from orderlake.shop import Warehouse, open_shop
from tests.exports import (
    audit,
    customer,
    minimal_exports,
    order,
    status_change,
    write_landing,
)
from tests.helpers import collect_as_dict, collect_rows

MINIMAL_ROW_COUNTS = {table.name: 1 for table in TABLES}


def get_snapshot_row_counts(layer) -> dict[str, int]:
    return collect_as_dict(row_counts(layer.snapshot(), "n"), "table_name", "n")


def test_invalid_row_preserves_core_and_valid_load_replaces_it(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, warehouse_dir)

    def stage(name, **overrides):
        landing_dir = write_landing(tmp_path / name, **minimal_exports() | overrides)
        publish_staging(warehouse.staging, open_shop(spark, landing_dir).staged)

    stage("good")
    load_core(warehouse.shop(newest_staging=True), warehouse.core)

    stage("bad", payments=[], order_audit=[audit(1), audit(2, order_id=" x ")])
    with pytest.raises(LoadCancelled) as exc_info:
        load_core(warehouse.shop(newest_staging=True), warehouse.core)
    assert exc_info.value.counts == {("order_audit", "order_id", "cast"): 1}
    quarantine_df = exc_info.value.attempt.table("order_audit_quarantine")
    assert list(collect_rows(quarantine_df, "row_no", "fate", "order_id")) == [
        (2, "invalid", " x ")
    ]
    assert get_snapshot_row_counts(warehouse.core) == MINIMAL_ROW_COUNTS
    assert open_shop(spark, warehouse_dir).staged(PAYMENTS).count() == 1

    stage("unpaid", payments=[])
    report_df = migrate_staging_to_core(spark, warehouse_dir, warehouse_dir)
    assert set(collect_rows(report_df, "published")) == {(True,)}
    assert get_snapshot_row_counts(warehouse.core) == MINIMAL_ROW_COUNTS | {
        "payments": 0
    }
    assert open_shop(spark, warehouse_dir).staged(PAYMENTS).isEmpty()


def test_resumed_load_skips_completed_tables(spark, tmp_path):
    shop = open_shop(spark, write_landing(tmp_path / "landing", **minimal_exports()))
    layer = core_layer(spark, str(tmp_path / "warehouse"))

    def interrupt_after_orders(table):
        if table is ORDERS:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_core(shop, layer, on_written=interrupt_after_orders)
    assert set(get_snapshot_row_counts(layer).values()) == {0}

    tables_read_on_resume = set()

    def track_staged_read(table):
        tables_read_on_resume.add(table)
        return shop.staged(table)

    load_core(replace(shop, staged=track_staged_read), layer)
    assert tables_read_on_resume == set(ORDER_CHILDREN)
    assert get_snapshot_row_counts(layer) == MINIMAL_ROW_COUNTS


def test_fingerprint_changes_when_exports_change(spark, tmp_path):
    shop = open_shop(spark, write_landing(tmp_path, **minimal_exports()))
    original_fingerprint = shop.fingerprint()
    assert shop.fingerprint() == original_fingerprint
    write_landing(tmp_path, customers=[customer(2)])
    assert shop.fingerprint() != original_fingerprint


def test_append_new_customers_preserves_existing_rows_and_is_idempotent(
    spark, tmp_path
):
    incoming_customers = [
        customer(2, phone=customer(1)["phone"]),
        customer(3, email=customer(1)["email"]),
        customer(4, customer_id=3),
        customer(5),
        customer(6, phone=customer(5)["phone"]),
        customer(7, segment=None),
    ]
    landing_dir = write_landing(
        tmp_path / "landing", customers=[customer(1)], customers_next=incoming_customers
    )
    warehouse_dir = str(tmp_path / "warehouse")
    load_customers(spark, landing_dir, warehouse_dir)

    first_run_df = merges.append_new_customers(spark, landing_dir, warehouse_dir)
    assert collect_as_dict(first_run_df, "customer_id", "inserted") == {
        1: False,
        5: True,
    }
    snapshot = core_layer(spark, warehouse_dir).snapshot()
    quarantine_df = snapshot.table(merges.delivery_quarantine_name(CUSTOMERS))
    assert collect_as_dict(quarantine_df, "row_no", "fate") == {
        1: "repeated_phone",
        2: "repeated_key",
        3: "repeated_key",
        5: "repeated_phone",
        6: "invalid",
    }
    second_run_df = merges.append_new_customers(spark, landing_dir, warehouse_dir)
    assert collect_as_dict(second_run_df, "customer_id", "inserted") == {
        1: False,
        5: False,
    }


def test_upsert_orders_applies_latest_valid_version_and_is_idempotent(spark, tmp_path):
    existing_orders = [
        order(1, is_active="0", deleted_at="2025-02-01"),
        order(2),
        order(3),
    ]
    incoming_orders = [
        order(1, order_total="1"),
        order(1, order_total="2"),
        order(1, order_total="-3"),
        order(2, order_total="1.8e2", channel=" MOBILE "),
        order(4),
        order(5, customer_id=99),
    ]
    landing_dir = write_landing(
        tmp_path / "landing",
        customers=[customer(1)],
        orders=existing_orders,
        orders_next=incoming_orders,
    )
    warehouse_dir = str(tmp_path / "warehouse")

    first_run_df = merges.upsert_orders(spark, landing_dir, warehouse_dir)
    assert sorted(
        collect_rows(first_run_df, "order_id", "outcome", "order_total", "deleted_at")
    ) == [
        (1, "updated", Decimal(2), None),
        (2, "unchanged", Decimal(180), None),
        (3, "unchanged", Decimal(180), None),
        (4, "inserted", Decimal(180), None),
    ]
    second_run_df = merges.upsert_orders(spark, landing_dir, warehouse_dir)
    assert set(collect_rows(second_run_df, "outcome")) == {("unchanged",)}
    assert collect_rows(second_run_df.drop("outcome")) == collect_rows(
        first_run_df.drop("outcome")
    )


def test_sync_status_from_history_updates_only_status_and_is_idempotent(
    spark, tmp_path
):
    landing_dir = write_landing(
        tmp_path / "landing",
        customers=[customer(1)],
        orders=[order(1), order(2)],
        order_status_history=[status_change(8, status="packed"), status_change(7)],
    )
    warehouse_dir = str(tmp_path / "warehouse")
    status_updates_df = merges.sync_status_from_history(
        spark, landing_dir, warehouse_dir
    )
    assert list(
        collect_rows(status_updates_df, "order_id", "old_status", "new_status")
    ) == [(1, "paid", "packed")]
    orders_df = open_shop(spark, warehouse_dir).core(ORDERS)
    assert collect_as_dict(orders_df, "order_id", "current_status") == {
        1: "packed",
        2: "paid",
    }
    assert merges.sync_status_from_history(spark, landing_dir, warehouse_dir).isEmpty()
