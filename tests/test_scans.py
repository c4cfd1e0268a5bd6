"""Tests that loads avoid redundant input scans. Invalid values are synthetic test data."""

from unittest.mock import patch

import pytest

from orderlake.operators import id_sets
from orderlake.operators.fates import core_rows, quarantine_name, quarantined_rows
from orderlake.operators.id_sets import IdSet
from orderlake.plans.migration import core_layer, write_independent_tables
from orderlake.plans.table_loads import load_with_dependents
from orderlake.quality.accounting import unloaded_rows
from orderlake.schema import (
    CUSTOMERS,
    ORDER_CHILDREN,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from orderlake.shop import open_shop
from orderlake.sources.scratch import Scratch
from tests.exports import (
    customer,
    item,
    minimal_exports,
    payment,
    product,
    write_landing,
)
from tests.helpers import collect_as_dict, collect_rows, get_scanned_paths

CONFLICTING_EXPORTS = {
    "customers": [
        customer(1, segment="unheard of"),
        customer(1),
        customer(2, phone=customer(1)["phone"]),
        customer(3, email=customer(1)["email"].upper()),
        customer(4, customer_id=" 1 "),
        customer(5, customer_id=None),
        customer(6, email=None, phone=None),
        customer(7),
        {},
    ],
    "order_items": [
        item(1, order_id=99),
        item(1, product_id=99),
        item(1),
        item(100, row_no=4),
        item(100, row_no=4),
        item(200, product_id=99),
        item(300),
        item(None),
        item(400, order_id=None),
        {},
    ],
}


def write_draft(shop, *tables):
    draft = core_layer(shop.spark, None).draft()
    write_independent_tables(shop, tables, draft)
    return draft


def with_parent_tables(shop):
    parent_dfs = {t: shop.spark.range(1, 2).toDF(t.key) for t in (ORDERS, PRODUCTS)}
    return shop.with_stored(parent_dfs)


@pytest.mark.parametrize(
    "ids", [[], [1, 2, 3], [1, 2, 1]], ids=["empty", "unique", "repeated"]
)
def test_load_scans_export_once_for_keys_and_once_for_rows(spark, tmp_path, ids):
    shop = open_shop(spark, write_landing(tmp_path, products=list(map(product, ids))))
    draft = core_layer(spark, None).draft()
    paths = get_scanned_paths(lambda: write_independent_tables(shop, [PRODUCTS], draft))
    assert sum("raw_products" in path for path in paths) == 2
    assert collect_rows(draft.table("products"), "product_id") == {(n,): 1 for n in ids}
    assert draft.table(quarantine_name(PRODUCTS)).count() == len(ids) - len(set(ids))


@pytest.mark.parametrize(
    "blocks", [id_sets.MAX_BROADCAST_BLOCKS, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize(
    "table", [CUSTOMERS, ORDER_ITEMS], ids=lambda table: table.name
)
def test_deferring_conflicting_rows_does_not_change_output(
    spark, tmp_path, monkeypatch, table, blocks
):
    shop = with_parent_tables(
        open_shop(spark, write_landing(tmp_path, **CONFLICTING_EXPORTS))
    )
    with Scratch(spark) as scratch:
        expected_df = scratch.keep(shop.judged(table, scratch))
        monkeypatch.setattr(id_sets, "MAX_BROADCAST_BLOCKS", blocks)
        draft = write_draft(shop, table)
        assert collect_rows(draft.table(table.name)) == collect_rows(
            core_rows(expected_df, table)
        )
        quarantine_df = draft.table(quarantine_name(table))
        assert collect_rows(quarantine_df) == collect_rows(
            quarantined_rows(expected_df, table)
        )


def test_upsert_replaces_both_deferred_and_regular_rows(spark, tmp_path):
    products = [product(1), product(1), product(2), product(2), product(3), product(4)]
    draft = write_draft(
        open_shop(spark, write_landing(tmp_path, products=products)), PRODUCTS
    )
    updates_df = (
        draft.table("products")
        .where("product_id IN (2, 3)")
        .replace("Nova", "Sol", "brand")
    )
    draft.upsert("products", updates_df, ["product_id"])
    brands = collect_as_dict(draft.table("products"), "product_id", "brand")
    assert brands == {1: "Nova", 2: "Sol", 3: "Sol", 4: "Nova"}


def test_child_tables_share_one_scan_of_reloaded_order_ids(spark, tmp_path):
    layer = core_layer(spark, None)
    layer.create({table.name: table.core_schema for table in ORDER_CHILDREN})
    payments = [payment(1), payment(2, order_id=None), payment(3, order_id=99)]
    shop = open_shop(
        spark, write_landing(tmp_path, **minimal_exports() | {"payments": payments})
    )
    with Scratch(spark) as scratch:
        ids = {CUSTOMERS: 1, PRODUCTS: 1, ORDERS: 99}
        stored_dfs = {
            table: spark.range(n, n + 1).toDF(table.key) for table, n in ids.items()
        }
        stale_shop = shop.with_stored(stored_dfs).with_id_sets(scratch, ORDERS)
        paths = get_scanned_paths(
            lambda: load_with_dependents(stale_shop, ORDERS, layer)
        )
    core = layer.snapshot()
    assert sum(path.endswith(core.tables["orders"].parts[0]) for path in paths) == 1
    assert all(
        collect_rows(core.table(t.name), t.key) == {(1,): 1} for t in ORDER_CHILDREN
    )
    load_statuses = collect_as_dict(
        core.table(quarantine_name(PAYMENTS)), "payment_id", "fate"
    )
    assert load_statuses == {"2": "orphan", "3": "orphan"}


def test_dry_run_builds_order_id_set_once_even_when_empty(spark, tmp_path):
    landing_dir = write_landing(tmp_path, **minimal_exports() | {"orders": []})
    with patch.object(IdSet, "of", wraps=IdSet.of) as id_set_spy:
        load_statuses = collect_as_dict(
            unloaded_rows(spark, landing_dir), "table_name", "fate"
        )
    assert [call.args[0].columns for call in id_set_spy.call_args_list].count(
        ["order_id"]
    ) == 1
    assert load_statuses == {table.name: "orphan" for table in ORDER_CHILDREN}
