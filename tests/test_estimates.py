"""Tests that approximate profiling results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from orderlake.operators.frequent import frequent_values
from orderlake.quality import profiles
from tests.exports import customer, write_landing
from tests.helpers import create_df, collect_rows, fetch_sql_rows


@pytest.mark.parametrize("landing", ["large_sample", "awkward"], indirect=True)
def test_distinct_counts_are_within_three_percent(spark, landing):
    query = """SELECT table_name, column_name, count(text), count(DISTINCT text)
        FROM cells GROUP BY ALL"""
    exact = sorted(fetch_sql_rows(landing, query))
    estimated = sorted(collect_rows(profiles.approx_column_cardinality(spark, landing)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, approx_count), (*_, exact_count) in zip(estimated, exact, strict=True):
        assert abs(approx_count - exact_count) <= 0.03 * exact_count


def test_cardinality_counts_empty_strings_and_ignores_nulls(spark, tmp_path):
    landing_dir = write_landing(tmp_path, customers=[customer(1, city="")])
    estimated = set(
        collect_rows(profiles.approx_column_cardinality(spark, landing_dir))
    )
    assert len(estimated) == 55
    assert {("customers", "city", 1, 1), ("customers", "deleted_at", 0, 0)} <= estimated
    assert ("orders", "order_id", 0, 0) in estimated


@pytest.mark.parametrize("landing", ["large_sample", "awkward"], indirect=True)
def test_amount_quantiles_are_observed_values_within_rank_tolerance(spark, landing):
    query = """SELECT (currency, method), list(amount ORDER BY amount) FROM core_payments
        WHERE payment_status = 'approved' GROUP BY currency, method"""
    amounts_by_group = dict(fetch_sql_rows(landing, query))
    estimated = collect_rows(profiles.approx_amount_quantiles(spark, landing))
    assert estimated.total() == 4 * len(amounts_by_group)
    for currency, method, pct, n, amount in estimated:
        amounts = amounts_by_group[currency, method]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * pct / 100 <= max_rank + 0.001 * n + 1


def test_frequent_values_includes_value_exactly_at_threshold(spark):
    values = [-1] * 100 + [-2] * 49 + [None] * 500 + list(range(9_851))
    frequent_df = frequent_values(
        create_df(spark, [(value,) for value in values], "id"), "id", 0.01
    )
    assert list(collect_rows(frequent_df)) == [(-1, 100, 10_000)]


@pytest.mark.parametrize("landing", ["sample", "awkward"], indirect=True)
def test_finds_all_hot_keys_with_exact_counts(spark, landing):
    query = """SELECT table_name, column_name, read_id(text) AS id FROM cells
        JOIN declared_columns USING (table_name, column_name)
        WHERE column_no > 1 AND ends_with(column_name, '_id') AND id IS NOT NULL"""
    counts = Counter(fetch_sql_rows(landing, query))
    totals = Counter(key[:2] for key in counts.elements())

    def get_exact_hot_keys(min_share):
        return {
            (*k, n, totals[k[:2]])
            for k, n in counts.items()
            if n >= min_share * totals[k[:2]]
        }

    hot_keys = set(collect_rows(profiles.approx_hot_foreign_keys(spark, landing)))
    assert set() < get_exact_hot_keys(0.01) <= hot_keys <= get_exact_hot_keys(0.005)
