"""Tests that a published warehouse stays consistent across all write operations."""

import pytest

from orderlake.plans import merges
from orderlake.plans.orphans import recover_orphan_orders
from orderlake.plans.recovery import restart_interrupted_refresh
from orderlake.plans.refresh import publish_shop
from orderlake.plans.retention import archive_name, purge_soft_deleted
from orderlake.plans.staging import publish_staging
from orderlake.plans.table_loads import load_customers, load_orders, replace_export
from orderlake.plans.totals import core_changes
from orderlake.reports.reconciliation import orphan_orders, rejected_customers
from orderlake.schema import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, TABLES
from orderlake.shop import Warehouse, open_shop
from tests.exports import (
    audit,
    customer,
    item,
    minimal_exports,
    order,
    payment,
    product,
    write_landing,
)
from tests.helpers import collect_as_dict, collect_rows


class WarehouseHarness:
    """Test warehouse with helpers to write landing directories that default to one row per table."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.root = str(base_dir / "warehouse")
        self.warehouse = Warehouse(spark, self.root)

    def landing(self, name, **overrides) -> str:
        return write_landing(self.folder / name, **minimal_exports() | overrides)

    def publish(self, **overrides):
        publish_shop(
            open_shop(self.spark, self.landing("first", **overrides)), self.warehouse
        )
        return self.warehouse.core.snapshot()

    def ids(self, table, column=None) -> list[int]:
        df = self.warehouse.shop().core(table)
        return sorted(
            key for (key,) in collect_rows(df, column or table.key).elements()
        )

    def assert_keys_hold(self):
        ids = {table: self.ids(table) for table in TABLES}
        for table in TABLES:
            assert len(set(ids[table])) == len(ids[table])
            assert all(
                set(self.ids(table, parent.key)) <= set(ids[parent])
                for parent in table.depends_on
            )


@pytest.fixture
def site(spark, tmp_path):
    return WarehouseHarness(spark, tmp_path)


def deleted(make_record, record_id, deleted_at, **overrides):
    return make_record(record_id, is_active="0", deleted_at=deleted_at, **overrides)


def test_loading_restaged_table_revalidates_dependents(spark, site):
    site.publish(
        orders=[order(1), order(2, customer_id=2)],
        payments=[payment(1), payment(2, order_id=2)],
    )
    landing_dir = site.landing(
        "second", customers=[customer(2), customer(3)], products=[], orders=[]
    )
    publish_staging(site.warehouse.staging, open_shop(spark, landing_dir).staged)

    load_customers(spark, site.root, site.root)
    assert [site.ids(t) for t in (CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)] == [
        [2, 3],
        [1],
        [2],
        [2],
    ]
    site.assert_keys_hold()
    assert rejected_customers(spark, site.root).isEmpty()
    assert list(collect_rows(orphan_orders(spark, site.root))) == [("1", "1")]
    referenced_file = site.warehouse.shop().staged(PRODUCTS).inputFiles()[0]
    unused_dirs = site.warehouse.unused_folders()
    assert not any(path.rpartition("/")[2] in referenced_file for path in unused_dirs)


def test_replace_export_affects_only_dependents_and_is_idempotent(spark, site):
    items = [item(1), item(2, product_id=2)]
    snapshots = [site.publish(products=[product(1), product(3)], order_items=items)]
    landing_dir = site.landing("second", products=[product(2), product(3, brand="Sol")])
    export_df = open_shop(spark, landing_dir).staged(PRODUCTS)
    snapshots += [replace_export(site.warehouse, PRODUCTS, export_df) for _ in range(2)]
    first_diff, rerun_diff = (
        collect_rows(core_changes(*snapshots[n : n + 2])) for n in range(2)
    )
    assert sorted(row for row in first_diff if any(row[2:5])) == [
        ("order_items", 1, 1, 1, 0, 2),
        ("products", 2, 1, 1, 1, 5),
    ]
    assert {row[2:5] for row in rerun_diff} == {(0, 0, 0)}
    assert snapshots[0].tables["orders"] == snapshots[2].tables["orders"]


def test_restart_publishes_latest_staging_version(spark, site):
    site.publish()
    landing_dir = site.landing("second", orders=[order(7)])
    publish_staging(site.warehouse.staging, open_shop(spark, landing_dir).staged)
    result_df = restart_interrupted_refresh(spark, site.root, site.root).where(
        "table_name = 'orders'"
    )
    assert collect_as_dict(result_df, "phase", "id_sum") == {
        "stopped": 1,
        "restarted": 7,
        "repeated": 7,
    }


@pytest.mark.parametrize(
    ("job", "table", "make"),
    [
        (merges.append_new_customers, CUSTOMERS, customer),
        (merges.upsert_orders, ORDERS, order),
    ],
)
def test_quarantine_accumulates_across_batches_and_replay_is_noop(
    spark, site, job, table, make
):
    first_dir, second_dir = (
        site.landing(
            str(n), **{f"{table.name}_next": [make(n), make(n + 1, is_active="?")]}
        )
        for n in (10, 20)
    )
    for landing_dir in (first_dir, second_dir):
        job(spark, landing_dir, site.root)
    version = site.warehouse.core.latest_version()
    job(spark, first_dir, site.root)
    snapshot = site.warehouse.core.snapshot()
    assert snapshot.version == version and site.ids(table) == [1, 10, 20]
    quarantine_df = snapshot.table(merges.delivery_quarantine_name(table))
    assert collect_rows(quarantine_df, table.key, "fate") == {
        ("11", "invalid"): 1,
        ("21", "invalid"): 1,
    }
    assert len(collect_rows(quarantine_df, "delivery")) == 2


def test_batch_can_be_reapplied_after_table_reload(spark, site):
    landing_dir = site.landing("first", orders_next=[order(2)])
    upsert_step = (merges.upsert_orders, [1, 2])
    for job, expected_ids in (upsert_step, (load_orders, [1]), upsert_step):
        job(spark, landing_dir, site.root)
        assert site.ids(ORDERS) == expected_ids


def test_purge_archives_orders_with_children_retains_referenced_rows_and_loses_no_data(
    spark, site
):
    before = site.publish(
        customers=[
            deleted(customer, 1, "2026-01-01"),
            deleted(customer, 2, "2026-01-01"),
        ],
        products=[
            deleted(product, 1, "2026-01-01"),
            deleted(product, 2, "2026-01-01"),
            product(3),
        ],
        orders=[
            deleted(order, 1, "2026-05-31"),
            deleted(order, 2, "2026-06-01", customer_id=2),
        ],
        order_items=[item(1), item(2, order_id=2, product_id=2)],
    )
    outcomes = collect_rows(purge_soft_deleted(spark, site.root, site.root))
    assert set(outcomes) == {(table.name, "purged", 1, 1) for table in TABLES} | {
        ("customers", "held", 1, 2),
        ("products", "held", 1, 2),
        ("products", "kept", 1, 3),
        ("orders", "kept", 1, 2),
        ("order_items", "kept", 1, 2),
    }
    site.assert_keys_hold()
    assert collect_rows(purge_soft_deleted(spark, site.root, site.root)) == outcomes
    assert site.warehouse.core.latest_version() == before.version + 1

    purge_soft_deleted(spark, site.root, site.root, cutoff="2027-01-01")
    after = site.warehouse.core.snapshot()
    assert site.ids(PRODUCTS) == [3]
    for table in TABLES:
        combined_df = after.table(table.name).union(after.table(archive_name(table)))
        assert collect_rows(combined_df) == collect_rows(before.table(table.name))


def test_orphan_recovery_reassigns_orders_to_matching_customer_and_is_idempotent(
    spark, site
):
    def make_duplicate(customer_id, name):
        return customer(customer_id, phone=customer(1)["phone"], full_name=name)

    site.publish(
        customers=[
            customer(1),
            make_duplicate(2, "PERSON 1"),
            make_duplicate(3, "Someone Else"),
            make_duplicate(3, "Person 1"),
        ],
        orders=[
            order(n, customer_id=cust_id)
            for n, cust_id in ((1, 1), (1, 2), (2, 2), (2, 2), (3, 3))
        ],
        order_items=[item(1), item(2, order_id=2, product_id=9)]
        + [item(n, order_id=2) for n in (1, 2, 3)],
        payments=[payment(2, order_id=2, amount=0), *[payment(3, order_id=2)] * 2],
        order_audit=[audit(1, order_id=3)],
    )
    recovered_df = recover_orphan_orders(spark, site.root, site.root)
    assert collect_rows(recovered_df) == {(2, 2, 1, 1, 1, 0, 0): 1}
    assert (site.ids(ORDERS), site.ids(PAYMENTS)) == ([1, 2], [3])
    site.assert_keys_hold()
    version = site.warehouse.core.latest_version()
    assert recover_orphan_orders(spark, site.root, site.root).isEmpty()
    assert site.warehouse.core.latest_version() == version
