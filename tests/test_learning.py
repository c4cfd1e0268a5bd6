"""Tests for the ML models, evaluated on held-out data."""

import random
from collections import Counter, defaultdict
from itertools import islice

import pytest
from pyspark.sql import functions as F

from orderlake.learning.anomalies import (
    ORDER_METRICS,
    PAYMENT_METRICS,
    flag_unusual_records,
)
from orderlake.learning.recommendations import recommend_products
from orderlake.learning.rejections import predict_payment_rejection
from orderlake.learning.segments import predict_customer_segment
from orderlake.schema import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SEGMENTS,
)
from orderlake.shop import open_shop
from orderlake.sources.layers import Layer
from tests.exports import customer, item, order, payment, product, write_landing
from tests.helpers import collect_as_dict, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def shop(spark, large_sample):
    tables = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
    return open_shop(spark, large_sample).keeping(*tables)


def replace_column(shop, table, column, sql_expr):
    return shop.with_stored(
        {table: shop.core(table).withColumn(column, F.expr(sql_expr))}
    )


def test_rejection_model_meets_minimum_auc(spark, shop):
    scores_pdf = predict_payment_rejection(spark, shop).toPandas()
    assert scores_pdf.score.between(0, 1).all()
    n_positive = scores_pdf.rejected.sum()
    n_negative = (~scores_pdf.rejected).sum()
    rank_sum = scores_pdf.score.rank()[scores_pdf.rejected].sum()
    auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert auc >= 0.68


def test_holdout_labels_do_not_leak_into_scores(spark, warehouse):
    shop = open_shop(spark, warehouse)
    is_holdout = "year(payment_datetime) >= 2026 AND payment_status != 'pending'"
    relabelled_shop = replace_column(
        shop,
        PAYMENTS,
        "payment_status",
        f"IF({is_holdout}, 'rejected', payment_status)",
    )
    scores, relabelled_scores = (
        collect_as_dict(predict_payment_rejection(spark, source), "payment_id", "score")
        for source in (shop, relabelled_shop)
    )
    assert relabelled_scores == pytest.approx(scores, abs=1e-4)


def test_scores_are_constant_when_training_data_has_no_rejections(spark, warehouse):
    all_approved_shop = replace_column(
        open_shop(spark, warehouse), PAYMENTS, "payment_status", "'approved'"
    )
    assert (
        len(collect_rows(predict_payment_rejection(spark, all_approved_shop), "score"))
        == 1
    )


def test_segment_model_meets_minimum_macro_recall(spark, shop):
    predictions = predict_customer_segment(spark, shop).toPandas()
    recalls = (
        (predictions.segment == predictions.predicted_segment)
        .groupby(predictions.segment)
        .mean()
    )
    assert len(recalls) == 4 and recalls.mean() >= 0.55


def test_predicts_only_segments_seen_in_training(spark, warehouse):
    shop = open_shop(spark, warehouse)
    all_vip_df = predict_customer_segment(
        spark, replace_column(shop, CUSTOMERS, "segment", "'vip'")
    )
    assert set(collect_rows(all_vip_df, "predicted_segment")) == {("vip",)}
    untrained_df = predict_customer_segment(spark, shop, cutoff="1900-01-01")
    assert set(collect_rows(untrained_df, "predicted_segment")) == {(None,)}


def test_predictions_cover_all_holdout_records_on_edge_case_data(spark, awkward):
    shop = open_shop(spark, awkward).keeping(CUSTOMERS, ORDERS)
    scores = collect_rows(predict_payment_rejection(spark, shop))
    payments_query = """SELECT payment_id, payment_status = 'rejected' FROM core_payments
        WHERE payment_status <> 'pending' AND year(payment_datetime) >= 2026"""
    assert sorted(row[:2] for row in scores.elements()) == sorted(
        fetch_sql_rows(awkward, payments_query)
    )
    assert all(0 <= score <= 1 for _, _, score in scores)

    predictions = collect_rows(predict_customer_segment(spark, shop))
    customers_query = """SELECT DISTINCT customer_id, segment
        FROM core_customers JOIN core_orders USING (customer_id) JOIN core_items USING (order_id)
        WHERE created_at >= '2025-07-01'"""
    assert sorted(row[:2] for row in predictions.elements()) == sorted(
        fetch_sql_rows(awkward, customers_query)
    )
    assert all(segment in SEGMENTS for _, _, segment in predictions)


def test_recommendations_outperform_popularity_baseline(spark, shop, large_sample):
    query = """SELECT DISTINCT customer_id, product_id, year(order_datetime) < 2026, p.is_active
        FROM core_items JOIN core_orders USING (order_id) JOIN core_products p USING (product_id)"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = Counter()
    for customer_id, product_id, is_train, is_active in fetch_sql_rows(
        large_sample, query
    ):
        (train if is_train else holdout)[customer_id].add(product_id)
        if is_train and is_active:
            buyer_counts[product_id] += 1
    recommendations = defaultdict(dict)
    for customer_id, rank_no, product_id in collect_rows(
        recommend_products(spark, shop)
    ).elements():
        recommendations[customer_id][product_id] = rank_no

    assert recommendations.keys() == train.keys()
    for customer_id, ranks in recommendations.items():
        assert sorted(ranks.values()) == list(range(1, 11))
        assert all(
            product_id in buyer_counts and product_id not in train[customer_id]
            for product_id in ranks
        )

    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    def recommend_popular(customer_id):
        return islice(
            (
                product_id
                for product_id in best_sellers
                if product_id not in train[customer_id]
            ),
            10,
        )

    hits = sum(
        not holdout[customer_id].isdisjoint(recommendations[customer_id])
        for customer_id in train
    )
    baseline_hits = sum(
        not holdout[customer_id].isdisjoint(recommend_popular(customer_id))
        for customer_id in train
    )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_use_oldest_purchase_in_large_history(spark, tmp_path):
    # Buyers of product 1 also buy product 2. Product 3 is more popular but has different buyers.
    baskets = {n: [1, 2] for n in range(2, 12)} | {n: [3] for n in range(12, 60)}
    baskets |= {n: [n] for n in range(60, 3_000)} | {1: [1, *range(60, 3_000)]}
    purchases = [
        (customer_id, product_id)
        for customer_id, basket in baskets.items()
        for product_id in basket
    ]
    landing_dir = write_landing(
        tmp_path,
        customers=[customer(customer_id) for customer_id in baskets],
        products=[product(n) for n in range(1, 3_000)],
        orders=[order(customer_id, customer_id=customer_id) for customer_id in baskets],
        order_items=[
            item(n, order_id=customer_id, product_id=product_id)
            for n, (customer_id, product_id) in enumerate(purchases)
        ],
    )
    assert (1, 1, 2) in collect_rows(recommend_products(spark, landing_dir))


def test_small_catalog_yields_fewer_recommendations(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        customers=[customer(1), customer(2)],
        products=[
            product(1),
            product(2),
            product(3, is_active="0", deleted_at="2025-06-01"),
        ],
        orders=[order(1), order(2, customer_id=2)],
        order_items=[*(item(n, product_id=n) for n in (1, 2, 3)), item(4, order_id=2)],
    )
    assert list(collect_rows(recommend_products(spark, landing_dir))) == [(2, 1, 2)]


def test_flags_exactly_the_injected_anomalies(spark, tmp_path):
    rng = random.Random(13)
    quantities = {n: rng.randint(1, 4) for n in range(1, 201)} | {7: 500}
    totals = {n: 90 * quantity for n, quantity in quantities.items()}
    landing_dir = write_landing(
        tmp_path,
        customers=[customer(1)],
        products=[product(1)],
        orders=[order(n, order_total=total) for n, total in totals.items()],
        order_items=[
            item(n, order_id=n, quantity=quantities[n], line_total=totals[n])
            for n in totals
        ],
        payments=[
            payment(n, order_id=n, amount=amount)
            for n, amount in (totals | {9: "0.9"}).items()
        ],
    )
    anomalies = collect_rows(
        flag_unusual_records(spark, landing_dir), "table_name", "record_id", "measure"
    )
    assert set(anomalies) == {
        ("orders", 7, "order_total"),
        ("orders", 7, "largest_quantity"),
        ("payments", 7, "amount"),
        ("payments", 9, "amount"),
        ("payments", 9, "amount_to_order"),
    }


def test_scores_all_records_including_singleton_groups_and_zero_totals(spark, tmp_path):
    order_ids = range(1, 601)
    outliers = [
        payment(601, amount=99_999_999),
        payment(602, amount=99_999_999, currency="USD"),
    ]
    landing_dir = write_landing(
        tmp_path,
        customers=[customer(1)],
        products=[product(1)],
        orders=[order(n, order_total=0 if n == 5 else 180) for n in order_ids],
        order_items=[item(n, order_id=n) for n in order_ids if n != 6],
        payments=[*(payment(n, order_id=n, amount=180) for n in order_ids), *outliers],
    )
    anomalies_df = flag_unusual_records(spark, landing_dir, str(tmp_path))
    assert set(collect_rows(anomalies_df, "record_id", "measure")) == {
        *(
            (5, metric)
            for metric in ("order_total", "total_to_lines", "amount_to_order")
        ),
        (6, "total_to_lines"),
        *((n, metric) for n in (601, 602) for metric in ("amount", "amount_to_order")),
        (602, "currency_share"),
    }
    scores_df = (
        Layer(spark, str(tmp_path / "norms"))
        .snapshot()
        .table("scores")
        .dropna(subset="score")
    )
    assert collect_rows(scores_df, "table_name") == {
        ("orders",): 600 * len(ORDER_METRICS),
        ("payments",): 602 * len(PAYMENT_METRICS),
    }
