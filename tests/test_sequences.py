"""Tests that window functions over sliced groups match a sequential pass over each full group."""

import math
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from orderlake.analytics.lifecycle import (
    order_status_periods,
    status_at_payment,
    status_transition_times,
)
from orderlake.analytics.sales import customer_order_sequence
from orderlake.execution import session_settings
from orderlake.operators import sequences
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.sequences import (
    Lead,
    GroupSum,
    LastNonNull,
    Lag,
    RunningSum,
    SlicedWindow,
)
from tests.exports import customer, order, payment, status_change, write_landing
from tests.helpers import assert_matches_sql, create_df, collect_rows


@pytest.fixture(autouse=True)
def tiny_slices(monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 10)


def random_skewed_key(rng: random.Random) -> int:
    return 1 if rng.random() < 0.6 else rng.randint(2, 40)


def test_window_measures_are_correct_across_slice_boundaries(spark):
    rng = random.Random(5)
    rows = [
        (
            random_skewed_key(rng),
            rng.randint(0, 2),
            n,
            rng.randint(-5, 5),
            n if rng.random() < 0.01 else None,
        )
        for n in range(2_000)
    ]
    expected = []
    for _, members in groupby(sorted(rows), lambda row: row[0]):
        group = list(members)
        ids = [None, *(row[2] for row in group), None]
        values = [row[3] for row in group]
        last_non_null = None
        for n, row in enumerate(group):
            last_non_null = last_non_null if row[4] is None else row[4]
            expected.append(
                (
                    row[2],
                    ids[n],
                    ids[n + 2],
                    last_non_null,
                    sum(values[: n + 1]),
                    sum(values),
                )
            )

    df = create_df(spark, rows, "key", "time", "id", "value", "rare")
    measures = {
        "previous": Lag(F.col("id")),
        "following": Lead(F.col("id")),
        "latest": LastNonNull(F.col("rare")),
        "running": RunningSum(F.col("value")),
        "total": GroupSum(F.col("value")),
    }
    window = SlicedWindow.of(df, ["key"], ["time", "id"])
    assert sorted(
        collect_rows(window.annotate(**measures).rows, "id", *measures)
    ) == sorted(expected)
    assert max(collect_rows(window._rows, "key", "_slice").values()) < len(rows) / 6


def test_slice_lookup_compiles_without_codegen_fallback_at_max_slices(
    spark, monkeypatch
):
    monkeypatch.setattr(
        sequences, "shuffle_width", lambda session: sequences.MAX_SLICES
    )
    df = spark.range(10 * sequences.MAX_SLICES).selectExpr(
        "0 AS key", "id div 7 AS time", "id"
    )
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        numbered = SlicedWindow.of(df, ["key"], ["time", "id"]).annotate(
            n=RunningSum(F.lit(1))
        )
        assert numbered.rows.where("n != id + 1").isEmpty()


def test_percentiles_are_exact(spark):
    rng = random.Random(6)
    rows = [(random_skewed_key(rng), rng.randint(0, 2_000)) for _ in range(1_500)]
    percentiles = {"p50": 50, "p90": 90, "p100": 100}
    expected = []
    for key, group in groupby(sorted(rows), lambda row: row[0]):
        values = [value for _, value in group]
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    histogram_df = (
        create_df(spark, rows, "key", "value").groupBy("key", "value").count()
    )
    assert (
        sorted(
            collect_rows(exact_percentiles(histogram_df, ["key"], "value", percentiles))
        )
        == expected
    )


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    """Write exports skewed to one customer and one order, with tied timestamps around a DST change."""
    rng = random.Random(7)

    def random_timestamp():
        return f"2025-03-{rng.randint(8, 10):02d} 0{rng.randint(1, 3)}:30:00"

    def random_status():
        return rng.choices(["paid", "packed"], [30, 1])[0]

    ids = range(1, 800)
    return write_landing(
        tmp_path_factory.mktemp("skewed"),
        customers=[customer(n) for n in range(1, 41)],
        orders=[
            order(
                n,
                customer_id=random_skewed_key(rng),
                order_datetime=random_timestamp(),
                currency=rng.choice("AB") * 3,
            )
            for n in ids
        ],
        payments=[
            payment(
                n, order_id=random_skewed_key(rng), payment_datetime=random_timestamp()
            )
            for n in ids
        ],
        order_status_history=[
            status_change(
                n,
                order_id=random_skewed_key(rng),
                changed_at=random_timestamp(),
                status=random_status(),
            )
            for n in ids
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        customer_order_sequence,
        order_status_periods,
        status_at_payment,
        status_transition_times,
    ],
)
def test_jobs_match_sql_when_hot_key_is_sliced(spark, skewed, job):
    assert_matches_sql(job(spark, skewed), job, skewed)
