"""Tests that jobs over full exports process most rows without shuffling them."""

import pytest
from pyspark.sql import functions as F

from orderlake.execution import session_settings
from orderlake.operators import id_sets
from orderlake.operators.dedupe import mark_stored_repeats
from orderlake.plans import migration, orphans, recovery
from orderlake.quality import accounting, checks
from orderlake.reports import suite
from orderlake.schema import PRODUCTS
from orderlake.shop import open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import Scratch
from tests.exports import (
    audit,
    minimal_exports,
    order,
    product,
    write_landing,
    write_large_status_history,
)
from tests.helpers import (
    NO_BROADCAST_CONF,
    collect_as_dict,
    sum_plan_metric,
    collect_rows,
    count_shuffled_rows,
)

N_ROWS = 4_000
JOBS = [
    recovery.restart_interrupted_refresh,
    suite.run_report_suite,
    orphans.recover_orphan_orders,
    accounting.unloaded_rows,
    migration.migrate_staging_to_core,
    migration.migrate_with_quarantine,
    checks.check_foreign_key,
    accounting.load_violations,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_rows_with_unique_keys_are_not_shuffled(spark, tmp_path, job):
    landing_dir = write_large_status_history(tmp_path, N_ROWS)
    assert count_shuffled_rows(spark, lambda: job(spark, landing_dir)) < N_ROWS / 4


def test_flags_duplicates_without_shuffle(spark):
    with session_settings(spark, NO_BROADCAST_CONF), Scratch(spark) as scratch:
        df = scratch.keep(
            spark.range(N_ROWS).selectExpr("id AS row_no", "id div 2 AS key")
        )
        flagged_df = mark_stored_repeats(df, F.col("key"), "repeat", scratch)
        assert collect_as_dict(flagged_df, "row_no", "repeat") == {
            n: n % 2 == 1 for n in range(N_ROWS)
        }
        assert sum_plan_metric(flagged_df, "shuffleRecordsWritten") == 0


def test_report_suite_finds_rejected_rows_without_shuffling_valid_rows(spark, tmp_path):
    audits = [audit(0, order_id=99), *map(audit, range(1, N_ROWS))]
    landing_dir = write_landing(
        tmp_path / "landing", **minimal_exports() | {"order_audit": audits}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        count_shuffled_rows(
            spark, lambda: suite.run_report_suite(spark, landing_dir, warehouse_dir)
        )
        < N_ROWS / 4
    )
    rejected_df = (
        Layer(spark, f"{warehouse_dir}/reports").snapshot().table("rejected_audits")
    )
    assert collect_as_dict(rejected_df, "audit_id", "old_value") == {"0": "AAAAAA"}


@pytest.fixture
def ids_stored_as_text(spark, tmp_path, monkeypatch):
    """Return a function that runs a job and returns the raw IDs written to scratch space.

    The input has three synthetic orders: one valid, one orphaned and one invalid.
    """
    orders = [order(1), order(2, customer_id=99), order(3, channel="pigeon")]
    landing_dir = write_landing(tmp_path, **minimal_exports() | {"orders": orders})
    original_keep, raw_ids = Scratch.keep, set()

    def keep_and_record_ids(scratch, df):
        materialized_df = original_keep(scratch, df)
        if "raw_id" in materialized_df.columns:
            raw_ids.update(row.raw_id for row in materialized_df.collect())
        return materialized_df

    def run_job(job):
        job(spark, landing_dir)
        return raw_ids - {None}

    monkeypatch.setattr(Scratch, "keep", keep_and_record_ids)
    return run_job


def test_unloaded_rows_stores_no_raw_text_for_loaded_rows(ids_stored_as_text):
    assert ids_stored_as_text(accounting.unloaded_rows) == {"2", "3"}


def test_load_violations_stores_no_raw_text_for_loaded_or_dropped_rows(
    ids_stored_as_text,
):
    assert ids_stored_as_text(accounting.load_violations) == {"3"}


def test_writes_each_row_as_either_typed_values_or_raw_text(spark, tmp_path):
    draft = Layer(spark, str(tmp_path)).draft()
    df = spark.range(2).selectExpr("id AS value", "string(id) AS text")
    unmatched_df = draft.write_matching("numbers", df, F.col("value") == 0, ["value"])
    written_df = spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True)
    assert collect_rows(written_df) == {(0, None): 1, (None, "1"): 1}
    assert (collect_rows(draft.table("numbers")), collect_rows(unmatched_df)) == (
        {(0,): 1},
        {("1",): 1},
    )


def test_many_duplicate_string_keys_do_not_trigger_extra_full_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_BLOCKS", 100)
    n_skus = N_ROWS - 200
    products = [product(n, sku=f"SKU-{n % n_skus:010d}") for n in range(N_ROWS)]
    shop = open_shop(spark, write_landing(tmp_path, products=products))
    with Scratch(spark) as scratch:
        assert (
            count_shuffled_rows(spark, lambda: shop.judged(PRODUCTS, scratch))
            < 2 * N_ROWS
        )
        load_statuses = collect_as_dict(
            shop.judged(PRODUCTS, scratch), "product_id", "fate"
        )
    assert load_statuses == {
        n: "loaded" if n < n_skus else "repeated_key" for n in range(N_ROWS)
    }
