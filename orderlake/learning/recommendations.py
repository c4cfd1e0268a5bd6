"""Recommend best sellers from the product communities that a customer buys from.

A community (the ``taste`` column) is a set of products bought by the same customers. Communities
are detected by label propagation on the bipartite customer-product graph (Barber and Clark, 2009).
Each purchase contributes a vote in every round and purchases are never self-joined, so the cost is
linear even for a customer who bought every product.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.times import wall_clock
from orderlake.operators.dedupe import first_per_key, top_per_key
from orderlake.operators.joins import mark_matched, splittable_join, union_all
from orderlake.operators.pairs import repeat_rows
from orderlake.operators.sequences import GroupSum, RunningSum, SlicedWindow
from orderlake.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import COMPACT_CODEC, Scratch, target_or_scratch

# A community is scored by its votes in excess of those expected at this multiple of its global
# odds, which prevents the whole catalogue from collapsing into one community.
RESOLUTION = 10
# Skew threshold: votes for a customer or product with more purchases are aggregated across tasks.
CROWD = 20_000
# Best-seller rankings are joined in pages of this many entries.
PAGE = 16

# Decimal sums are independent of order, which keeps the model deterministic.
_WEIGHT_TYPE = "decimal(9,6)"
# Votes are summed as integer millionths, which is as exact as decimals and cheaper.
_FIXED_POINT_SCALE = 1_000_000


def get_purchases_before(shop: Shop, cutoff: str) -> DataFrame:
    """Return the distinct customer-product pairs from orders placed before ``cutoff``."""
    return (
        shop.core(ORDER_ITEMS, ORDERS, PRODUCTS)
        .where(F.col("orders.order_datetime") < wall_clock(cutoff))
        .select("orders.customer_id", "product_id", "products.is_active")
        .distinct()
    )


def product_tastes(purchases: DataFrame, rounds: int, scratch: Scratch) -> DataFrame:
    """Return each product's community label (``taste``), membership ``weight`` and ``n_purchases``.

    Community labels are product ids.
    """
    counts = purchases.groupBy("product_id", "is_active").agg(
        F.count("*").alias("n_purchases")
    )
    purchase_counts = scratch.keep(counts)
    products = purchase_counts.withColumns(
        {
            "taste": F.col("product_id"),
            "weight": F.expr("ln(n_purchases + 2)").cast(_WEIGHT_TYPE),
        }
    )
    customer_splits = _split_by_skew(purchases, "customer_id", scratch)
    product_splits = _split_by_skew(purchases, "product_id", scratch)
    for _ in range(rounds):
        customers = scratch.keep(
            _propagate_labels(customer_splits, products, "product_id", "customer_id")
        )
        products = scratch.keep(
            _propagate_labels(product_splits, customers, "customer_id", "product_id")
        )
    return products.select("product_id", "taste", "weight").join(
        purchase_counts, "product_id"
    )


def _split_by_skew(
    purchases: DataFrame, key: str, scratch: Scratch
) -> dict[bool, DataFrame]:
    """Split purchases by whether their ``key`` is skewed, i.e. has more than ``CROWD`` rows."""
    skewed_keys = scratch.keep(
        purchases.groupBy(key).count().where(F.col("count") > CROWD)
    )
    if skewed_keys.isEmpty():
        return {False: purchases}
    flagged_df = scratch.keep(mark_matched(purchases, skewed_keys, key, "crowded"))
    return {
        is_skewed: flagged_df.where(F.col("crowded") == is_skewed)
        for is_skewed in (False, True)
    }


def _propagate_labels(
    purchases: Mapping[bool, DataFrame],
    src_nodes: DataFrame,
    src_key: str,
    dst_key: str,
) -> DataFrame:
    """Assign each destination node the most overrepresented label among its neighbours.

    The new weight reflects how far the label's votes exceed the expected share. Votes are shuffled
    once by ``dst_key``, then aggregated and ranked within each partition. Votes for skewed keys are
    aggregated across many tasks instead.
    """
    vote_volume = F.sum(F.col("weight") * F.col("n_purchases")).cast("double")
    other_volume = src_nodes.agg(vote_volume).scalar() - F.col("own")
    expected_shares = (
        src_nodes.groupBy("taste")
        .agg(vote_volume.alias("own"))
        .select(
            "taste",
            (F.col("own") / (F.col("own") + other_volume / RESOLUTION)).alias("hurdle"),
        )
    )
    src_labels = splittable_join(src_nodes, expected_shares, "taste").selectExpr(
        src_key, "taste", "hurdle", f"bigint(weight * {_FIXED_POINT_SCALE}) AS units"
    )
    total_exprs = {"all_votes": F.sum("votes"), "n_purchases": F.sum("n")}
    excess_votes = F.col("votes") / _FIXED_POINT_SCALE - F.col(
        "all_votes"
    ) / _FIXED_POINT_SCALE * F.col("hurdle")
    weight = F.greatest(
        excess_votes / ((F.col("all_votes") + _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE),
        F.lit(1e-6),
    ).cast(_WEIGHT_TYPE)

    def select_labels(is_skewed: bool) -> DataFrame:
        edges = splittable_join(purchases[is_skewed], src_labels, src_key)
        votes = (
            (edges if is_skewed else edges.repartition(dst_key))
            .groupBy(dst_key, "taste")
            .agg(
                *map(
                    F.expr,
                    ["sum(units) AS votes", "count(*) AS n", "max(hurdle) AS hurdle"],
                )
            )
        )
        if is_skewed:
            totals = votes.groupBy(dst_key).agg(
                *(expr.alias(name) for name, expr in total_exprs.items())
            )
            votes_with_totals = splittable_join(votes, totals, dst_key)
        else:
            window = Window.partitionBy(dst_key)
            votes_with_totals = votes.withColumns(
                {name: expr.over(window) for name, expr in total_exprs.items()}
            )
        best_labels = first_per_key(
            votes_with_totals, [dst_key], [excess_votes.desc(), F.xxhash64("taste")]
        )
        return best_labels.select(
            dst_key, "taste", weight.alias("weight"), "n_purchases"
        )

    return union_all(map(select_labels, purchases))


def best_sellers(communities: DataFrame) -> DataFrame:
    """Return each active product's rank (``place``) and ``share`` of purchases per ranking.

    There is one ranking (``chart``) for each community, and a global one named ``all``.
    """
    entries = communities.where("is_active").selectExpr(
        "explode(array(string(taste), 'all')) AS chart",
        "-n_purchases AS lack",
        "product_id",
    )
    window = SlicedWindow.of(entries, ["chart"], ["lack", "product_id"])
    ranked_df = window.annotate(
        place=RunningSum(F.lit(1)), total=GroupSum(F.col("lack"))
    ).rows
    return ranked_df.selectExpr("chart", "place", "product_id", "lack / total AS share")


def compute_affinities(purchases: DataFrame, communities: DataFrame) -> DataFrame:
    """Return each customer's ``affinity`` and ``n_owned`` for every ranking they bought from."""
    return (
        splittable_join(
            purchases, communities[["product_id", "taste", "weight"]], "product_id"
        )
        .selectExpr(
            "customer_id", "weight", "explode(array(string(taste), 'all')) AS chart"
        )
        .groupBy("customer_id", "chart")
        .agg(
            F.expr("IF(chart = 'all', 1, sum(weight)) AS affinity"),
            F.expr("count(*) AS n_owned"),
        )
    )


def recommend(
    purchases: DataFrame,
    affinities: DataFrame,
    rankings: DataFrame,
    limit: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each customer's top ``limit`` unpurchased products, scored by affinity times share.

    Only the first ``limit + n_owned`` entries of each ranking can reach the result. Those entries
    from a single ranking already supply ``limit`` unpurchased products, so candidates that score
    below the last of them are pruned before the final ranking.
    """
    depths = affinities.withColumn("depth", F.col("n_owned") + limit)
    score_thresholds = (
        splittable_join(
            depths, rankings.withColumnRenamed("place", "depth"), ["chart", "depth"]
        )
        .groupBy("customer_id")
        .agg(F.expr("max(affinity * share) AS lowest"))
    )
    search_bounds = splittable_join(
        depths, score_thresholds, "customer_id", "left"
    ).selectExpr(
        "customer_id", "chart", "depth", "double(affinity) AS affinity", "lowest"
    )
    search_bounds = scratch.keep(search_bounds).withColumn(
        "n_pages", F.ceil(F.col("depth") / PAGE)
    )
    pages = rankings.groupBy("chart", F.ceil(F.col("place") / PAGE).alias("page")).agg(
        F.expr("collect_list(struct(place, product_id, share)) AS entries")
    )
    candidates = (
        splittable_join(
            repeat_rows(search_bounds, "n_pages", "page"), pages, ["chart", "page"]
        )
        .selectExpr("customer_id", "depth", "affinity", "lowest", "inline(entries)")
        .where("place <= depth AND (lowest IS NULL OR affinity * share >= lowest)")
    )
    join_keys = ["customer_id", "product_id"]
    scores = candidates.groupBy(join_keys).agg(F.expr("max(affinity * share) AS score"))
    unpurchased_df = scores.join(purchases, join_keys, "left_anti")
    ranked_df = top_per_key(
        unpurchased_df, ["customer_id"], [F.desc("score"), "product_id"], limit
    )
    return ranked_df.select("customer_id", "rank_no", "product_id")


def recommend_products(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2026-01-01 00:00:00",
    limit: int = 10,
    rounds: int = 4,
) -> DataFrame:
    """Recommend the active products that each customer is most likely to buy next.

    Only orders before ``cutoff`` are used. The model and the ``recommendations`` table are
    published in ``<target>/recommendations``.
    """
    draft = Layer(spark, f"{target_or_scratch(spark, target)}/recommendations").draft()
    with Scratch(spark, COMPACT_CODEC) as scratch:
        purchases = scratch.keep(get_purchases_before(open_shop(spark, source), cutoff))
        draft.write("product_tastes", product_tastes(purchases, rounds, scratch))
        communities = draft.table("product_tastes")
        draft.write("best_sellers", best_sellers(communities))
        affinities = scratch.keep(compute_affinities(purchases, communities))
        recommendations = recommend(
            purchases, affinities, draft.table("best_sellers"), limit, scratch
        )
        draft.write("recommendations", recommendations)
    return draft.publish().table("recommendations")
