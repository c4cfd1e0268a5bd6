"""Detect orders and payments that pass validation but are outliers within their peer group.

Every order and payment is scored on each of its metrics. Amounts and counts vary multiplicatively,
so values are compared on a log scale, shifted to allow zero. Baselines use percentiles, which are
robust to outliers. The smaller a peer group, the more its baseline is shrunk toward the global
baseline; the rarity of the peer group is scored as a separate metric.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sql_text import sql_literal
from orderlake.model import Table
from orderlake.operators.joins import splittable_join
from orderlake.schema import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import Scratch, target_or_scratch


class Metric(NamedTuple):
    """SQL expressions for a metric's value and peer group, and the shift applied before the log."""

    value: str
    peers: str
    shift: float = 0.01


# This metric's value expression is a placeholder: it is scored on the peer group's share of records.
RARITY_METRIC = "currency_share"
_MARKET_PEER_GROUP = "concat_ws('/', customers.segment, currency)"
_CURRENCY_PEER_GROUP = "concat_ws('/', currency, orders.currency)"
ORDER_METRICS = {
    "order_total": Metric("order_total", _MARKET_PEER_GROUP),
    "n_lines": Metric("n_lines", "customers.segment", shift=1),
    "largest_quantity": Metric("largest_quantity", "customers.segment", shift=1),
    "total_to_lines": Metric(
        "double(order_total + 0.01) / (lines_total + 0.01)", "channel"
    ),
    RARITY_METRIC: Metric("0", "currency"),
}
PAYMENT_METRICS = {
    "amount": Metric("amount", _MARKET_PEER_GROUP),
    "amount_to_order": Metric(
        "double(amount + 0.01) / (orders.order_total + 0.01)", _CURRENCY_PEER_GROUP
    ),
    RARITY_METRIC: Metric("0", _CURRENCY_PEER_GROUP),
}

# Weight of the global baseline in a peer group's baseline, as an equivalent number of records.
PRIOR_SAMPLE_SIZE = 30
# Values are binned on a log scale with this many bins per factor of e.
BINS_PER_LOG_UNIT = 100
# Minimum spread, in bins, so that small deviations in a near-constant group are not flagged.
MIN_SPREAD = 50
# The 95th percentile of a normal distribution, in standard deviations.
_Z_95 = 1.645

_METRIC_KEY = ["table_name", "measure"]
_PEER_GROUP_KEY = [*_METRIC_KEY, "peer_group"]


def compute_metrics(shop: Shop) -> DataFrame:
    """Return one row per metric for each order and payment, with its log-scale bin in ``step``."""
    shop = shop.keeping(CUSTOMERS, ORDERS)
    line_stats = (
        shop.core(ORDER_ITEMS)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.max("quantity").alias("largest_quantity"),
            F.sum("line_total").alias("lines_total"),
        )
    )
    orders = (
        shop.core(ORDERS, CUSTOMERS)
        .join(line_stats, "order_id", "left")
        .fillna(0, line_stats.columns)
    )
    metrics_df = _compute_table_metrics(orders, ORDERS, ORDER_METRICS).union(
        _compute_table_metrics(
            shop.core(PAYMENTS, ORDERS, CUSTOMERS), PAYMENTS, PAYMENT_METRICS
        )
    )
    return metrics_df.selectExpr(
        "*", f"floor(ln(value + shift) * {BINS_PER_LOG_UNIT}) AS step"
    )


def fit_baselines(metrics_df: DataFrame) -> DataFrame:
    """Compute the ``share``, median bin, and lower and upper spread per metric and peer group.

    Exact percentiles need little memory because there are only a few thousand bins. When a small
    group's median differs from the global median, the uncertainty widens its spread.
    """

    def compute_percentiles(keys: list[str], name: str) -> DataFrame:
        percentiles = F.percentile("step", [0.05, 0.5, 0.95])
        return metrics_df.groupBy(*keys).agg(
            F.count("*").alias(f"n_{name}"), percentiles.alias(name)
        )

    def build_spread_sql(width: str) -> str:
        return f"greatest(sqrt(pow(({width}) / {_Z_95}, 2) + doubt), {MIN_SPREAD})"

    return (
        splittable_join(
            compute_percentiles(_PEER_GROUP_KEY, "own"),
            compute_percentiles(_METRIC_KEY, "broad"),
            _METRIC_KEY,
        )
        .selectExpr("*", f"n_own / (n_own + {PRIOR_SAMPLE_SIZE}) AS trust")
        .selectExpr(
            "*",
            "zip_with(own, broad, (a, b) -> b + trust * (a - b)) AS at",
            "trust * (1 - trust) * pow(own[1] - broad[1], 2) AS doubt",
        )
        .selectExpr(
            *_PEER_GROUP_KEY,
            "n_own / n_broad AS share",
            "at[1] AS median",
            f"{build_spread_sql('at[1] - at[0]')} AS spread_below",
            f"{build_spread_sql('at[2] - at[1]')} AS spread_above",
        )
    )


def score_records(metrics_df: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each metric value with its ``typical_value`` and anomaly ``score``.

    The score is a robust z-score, negative for values below the median. For the rarity metric, it
    is the negative z at which the normal density falls to the group's share of its peak.
    """
    is_rarity_metric = f"measure = {sql_literal(RARITY_METRIC)}"
    z_score = "(step - median) / IF(step < median, spread_below, spread_above)"
    return splittable_join(metrics_df, baselines, _PEER_GROUP_KEY).selectExpr(
        "table_name",
        "record_id",
        "measure",
        "peer_group",
        f"IF({is_rarity_metric}, share, value) AS value",
        f"IF({is_rarity_metric}, NULL, round(exp(median / {BINS_PER_LOG_UNIT}) - shift, 2)) AS typical_value",
        f"IF({is_rarity_metric}, -sqrt(-2 * ln(share)), {z_score}) AS score",
    )


def flag_unusual_records(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    threshold: float = 3.5,
) -> DataFrame:
    """Return one row per anomalous metric of an order or payment, with the supporting values.

    These are the rows of ``score_records`` whose absolute score exceeds ``threshold``. The
    baselines (table ``norms``) and all ``scores`` are published in ``<target>/norms``.
    """
    draft = Layer(spark, f"{target_or_scratch(spark, target)}/norms").draft()
    with Scratch(spark) as scratch:
        metrics_df = scratch.keep(compute_metrics(open_shop(spark, source)))
        draft.write("norms", fit_baselines(metrics_df))
        draft.write("scores", score_records(metrics_df, draft.table("norms")))
    return draft.publish().table("scores").where(F.abs("score") > threshold)


def _compute_table_metrics(
    df: DataFrame, table: Table, metrics: dict[str, Metric]
) -> DataFrame:
    metric_structs = ", ".join(
        f"({sql_literal(name)} AS measure, {peer_group} AS peer_group,"
        f" double({value}) AS value, double({shift}) AS shift)"
        for name, (value, peer_group, shift) in metrics.items()
    )
    return df.selectExpr(
        f"{sql_literal(table.name)} AS table_name",
        f"{table.key} AS record_id",
        f"inline(array({metric_structs}))",
    )
