"""Tests for the recommendation pipeline steps, using synthetic purchases."""

import random

import pytest

from orderlake.learning import recommendations
from orderlake.learning.recommendations import (
    best_sellers,
    compute_affinities,
    product_tastes,
    recommend,
)
from orderlake.sources.scratch import Scratch
from tests.helpers import create_df, collect_rows, count_shuffled_rows

PURCHASES_BY_CUSTOMER = {
    cust_id: random.Random(cust_id).sample(range(200), 10 + cust_id % 21)
    for cust_id in range(100)
}


@pytest.fixture(scope="module")
def scratch(spark):
    with Scratch(spark) as scratch_space:
        yield scratch_space


@pytest.fixture(scope="module")
def purchases(spark, scratch):
    rows = [
        (cust_id, product_id, True)
        for cust_id, products in PURCHASES_BY_CUSTOMER.items()
        for product_id in products
    ]
    return scratch.keep(
        create_df(spark, rows, "customer_id", "product_id", "is_active")
    )


def test_voting_iteration_has_bounded_shuffle_volume(spark, purchases, scratch):
    shuffled_rows = count_shuffled_rows(
        spark, lambda: product_tastes(purchases, 1, scratch)
    )
    assert shuffled_rows < 7 * purchases.count()


def test_skew_handling_does_not_change_product_clusters(
    purchases, scratch, monkeypatch
):
    expected = collect_rows(product_tastes(purchases, 1, scratch))
    monkeypatch.setattr(recommendations, "CROWD", 12)
    assert collect_rows(product_tastes(purchases, 1, scratch)) == expected


def test_recommendations_match_brute_force_scoring(purchases, scratch, monkeypatch):
    monkeypatch.setattr(recommendations, "PAGE", 3)
    clusters_df = scratch.keep(product_tastes(purchases, 1, scratch))
    best_sellers_df, affinities_df = map(
        scratch.keep,
        [best_sellers(clusters_df), compute_affinities(purchases, clusters_df)],
    )
    candidates_df = affinities_df.join(best_sellers_df, "chart").selectExpr(
        "*", "-affinity * share AS lack"
    )
    rankings = {cust_id: {} for cust_id in PURCHASES_BY_CUSTOMER}
    for candidate in candidates_df.orderBy("lack", "product_id").collect():
        if candidate.product_id not in PURCHASES_BY_CUSTOMER[candidate.customer_id]:
            rankings[candidate.customer_id].setdefault(candidate.product_id)
    expected = [
        (cust_id, *entry)
        for cust_id in rankings
        for entry in enumerate(list(rankings[cust_id])[:10], 1)
    ]
    ranked_df = recommend(purchases, affinities_df, best_sellers_df, 10, scratch)
    assert sorted(collect_rows(ranked_df).elements()) == expected
