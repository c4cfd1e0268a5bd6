"""Tests that streams match batch results despite out-of-order rows and crashes between micro-batches."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from orderlake.plans.refresh import publish_shop
from orderlake.reports.business import small_payments_by_city
from orderlake.schema import CUSTOMERS, ORDER_ITEMS, PAYMENTS, STATUS_HISTORY
from orderlake.shop import Warehouse, open_shop
from orderlake.sources.landing import DELIVERED_FILES_SCHEMA
from orderlake.sources.layers import Draft, Layer
from orderlake.streaming import customers, files, monitoring, orders, payments
from orderlake.streaming.inbox import read_inbox
from orderlake.streaming.ledgers import build_key_range_filter, sort_by_key
from orderlake.streaming.monitoring import stream_item_rule_counts
from orderlake.streaming.sinks import LAST_BATCH, await_all
from tests.exports import (
    customer,
    item,
    minimal_exports,
    order,
    payment,
    status_change,
    write_landing,
    write_staged,
)
from tests.helpers import (
    assert_matches_sql,
    sum_plan_metric,
    collect_rows,
    fetch_sql_rows,
)

CONTENTS = ["", "1,,3,4,5,6,7\n" * 2, "1,2", '1,2,3,4,5,6,"7']


def generate_random_exports() -> dict[str, list[dict]]:
    """Generate exports with few distinct IDs, phones and times, so most rows conflict across batches."""
    rng = random.Random(14)

    def random_timestamp():
        return f"2025-0{rng.randint(1, 3)}-01 23:30:00"

    def random_payment():
        return payment(
            rng.randint(1, 25),
            order_id=rng.randint(1, 7),
            payment_datetime=random_timestamp(),
            payment_status=rng.choice(["approved", "approved", "pending", "lost"]),
            amount=rng.randint(0, 9),
            currency=rng.choice("ABCDEF") * 3,
        )

    def random_status_change():
        status = rng.choice(["delivered", "paid", "packed", "lost"])
        history_id = rng.randint(1, 6)
        order_id = rng.randint(1, 7)
        return status_change(
            history_id, order_id=order_id, changed_at=random_timestamp(), status=status
        )

    def random_customer(customer_id):
        phone = customer(rng.randint(2, 12))["phone"]
        return customer(
            customer_id, phone=phone, segment=rng.choice(["vip", "vip", None])
        )

    return {
        "customers": [customer(1), *map(random_customer, range(2, 60))],
        "orders": [order(n) for n in range(1, 7)],
        "payments": [random_payment() for _ in range(120)],
        "order_status_history": [random_status_change() for _ in range(120)],
        "order_items": [
            item(n, quantity=rng.choice([2, 2, 0, "x", None])) for n in range(60)
        ],
        "files": [
            (
                rng.choice(["payments", "order_items", "nothing"]),
                "h\n" + rng.choice(CONTENTS),
            )
            for _ in range(30)
        ],
    }


EXPORTS = generate_random_exports()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("streams"), **EXPORTS)


@pytest.fixture
def rough_ride(spark, folder, tmp_path, monkeypatch):
    """Run a job on three out-of-order batches, injecting a crash before one publish and after another.

    Passing None as a table selects the delivered CSV files.
    """
    original_publish = Draft.publish

    def crash_before_publish(draft, **metadata):
        raise InterruptedError

    def crash_after_publish(draft, **metadata):
        original_publish(draft, **metadata)
        raise InterruptedError

    def read_stream(table):
        schema = table.staging_schema if table else DELIVERED_FILES_SCHEMA
        return read_inbox(
            spark, str(tmp_path / (table.name if table else "files")), schema, 1
        )

    def write_batch(table, batch_id):
        if table is None:
            (tmp_path / "files").mkdir(exist_ok=True)
            all_files = pq.read_table(f"{folder}/export_files.parquet")
            pq.write_table(
                all_files[2 - batch_id :: 3], tmp_path / "files" / f"{batch_id}.parquet"
            )
            return
        records = [r | {"row_no": n} for n, r in enumerate(EXPORTS[table.name], 1)]
        random.Random(15).shuffle(records)
        write_staged(
            tmp_path / table.name / f"{batch_id}.parquet", table, records[batch_id::3]
        )

    def run(start_job, *tables):
        layer = Layer(spark, str(tmp_path / "result"))

        def process_available():
            await_all(start_job(*map(read_stream, tables), layer))

        for batch_id, crash in enumerate(
            [None, crash_before_publish, crash_after_publish]
        ):
            for table in tables:
                write_batch(table, batch_id)
            if crash is None:
                process_available()
                continue
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Draft, "publish", crash)
                process_available()
        process_available()
        assert layer.snapshot().notes[LAST_BATCH] == 2
        return layer.snapshot()

    return run


def test_deduplication_keeps_first_account_per_phone(rough_ride, folder):
    snapshot = rough_ride(customers.start_phone_winners, CUSTOMERS)
    deduplicated_df = snapshot.table(customers.PHONE_WINNERS)
    assert_matches_sql(deduplicated_df, customers.stream_customer_dedupe, folder)


def test_invalid_rows_are_quarantined_once(rough_ride):
    def start_job(stream_df, layer):
        return customers.start_quarantine(stream_df, CUSTOMERS, layer)

    quarantine_df = rough_ride(start_job, CUSTOMERS).table("customers_quarantine")
    expected = Counter(
        (n,) for n, r in enumerate(EXPORTS["customers"], 1) if not r["segment"]
    )
    assert collect_rows(quarantine_df, "row_no") == expected


def test_latest_status_matches_sql(rough_ride, folder):
    latest_df = rough_ride(orders.start_latest_status, STATUS_HISTORY).table(
        orders.LATEST_STATUS
    )
    assert_matches_sql(latest_df, orders.stream_latest_order_status, folder)


def test_deliveries_are_joined_to_payments_once(rough_ride, folder):
    snapshot = rough_ride(orders.start_paid_deliveries, STATUS_HISTORY, PAYMENTS)
    joined_df = snapshot.table(orders.PAID_DELIVERIES)
    assert_matches_sql(joined_df, orders.stream_delivered_with_payment, folder)


def test_daily_totals_retract_superseded_payments(rough_ride, folder):
    totals_df = rough_ride(payments.start_daily_totals, PAYMENTS).table(
        payments.DAILY_TOTALS
    )
    assert_matches_sql(totals_df, payments.stream_daily_payment_totals, folder)


def test_rule_counts_survive_crashes(rough_ride, folder):
    def start_job(stream_df, layer):
        return monitoring.start_rule_counts(stream_df, ORDER_ITEMS, layer)

    snapshot = rough_ride(start_job, ORDER_ITEMS)
    assert_matches_sql(
        snapshot.table(monitoring.RULE_COUNTS), stream_item_rule_counts, folder
    )


def test_each_file_is_staged_once(rough_ride, folder):
    snapshot = rough_ride(files.start_file_staging, None)
    totals_df = files.staged_file_totals(snapshot)
    assert_matches_sql(totals_df, files.stream_stage_export_files, folder)
    assert collect_rows(snapshot.table(files.FILE_LOG), "file_id") == {
        (n,): 1 for n in range(1, 31)
    }


def test_reports_include_streamed_payments_and_duplicate_ids_do_not_overwrite(
    spark, tmp_path
):
    root = str(tmp_path / "warehouse")
    exports = minimal_exports() | {"payments": [payment(1, row_no=9)]}
    landing_dir = write_landing(tmp_path / "first", **exports)
    publish_shop(open_shop(spark, landing_dir), Warehouse(spark, root))
    incoming = [payment(1, amount=1), payment(2, amount=2), payment(3, order_id=8)]
    payments.stream_load_payments(
        spark, write_landing(tmp_path / "next", payments=incoming), root
    )
    assert sorted(collect_rows(small_payments_by_city(spark, root))) == [
        (1, 1, 40),
        (2, 1, 2),
    ]
    quarantine_df = Warehouse(spark, root).core.snapshot().table("payments_quarantine")
    assert collect_rows(quarantine_df, "row_no", "fate") == {
        (1, "repeated_key"): 1,
        (3, "orphan"): 1,
    }


def test_small_batch_lookup_skips_most_of_state_table(spark, tmp_path):
    draft = Layer(spark, str(tmp_path)).draft()
    draft.write("ledger", spark.range(100_000, numPartitions=50))
    draft.upsert("ledger", sort_by_key(spark.range(100_000, 120_000), "id"), ["id"])
    batch_df = spark.range(119_000, 121_000).union(spark.range(777, 778))
    matched_df = draft.lookup("ledger", batch_df).where(
        build_key_range_filter(batch_df, "id")
    )
    assert matched_df.count() == 1_001
    assert sum_plan_metric(matched_df, "numOutputRows", "Scan") < 10_000


def test_backfill_runs_multiple_batches_and_rerun_is_noop(spark, tmp_path):
    items = [item(n, discount_rate="2") for n in range(10)]
    folder = write_landing(tmp_path / "landing", order_items=items)
    for _ in range(2):
        counts_df = stream_item_rule_counts(spark, folder, str(tmp_path))
        assert list(collect_rows(counts_df)) == [("discount_rate", "range", 10, 1, 10)]
        assert (
            Layer(spark, str(tmp_path / "item_rule_counts"))
            .snapshot()
            .notes[LAST_BATCH]
            == 2
        )
