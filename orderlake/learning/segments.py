"""Predict a customer's segment from their purchase behaviour."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import wall_clock
from orderlake.learning.store import load_model, publish_model
from orderlake.schema import CHANNELS, CUSTOMERS, ORDER_ITEMS, ORDERS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import Scratch, materialize, target_or_scratch

# Aggregates over a customer's order lines. Most are averages, because newer accounts have a shorter
# purchase history than those in the training set.
FEATURES = {
    "log_lines": "ln(count(*))",
    "log_quantity": "avg(ln(quantity))",
    "log_price": "avg(ln(unit_price))",
    "mean_discount": "double(avg(discount_rate))",
    "top_discount": "double(max(discount_rate))",
    "discounted_share": "avg(int(discount_rate > 0))",
    **{
        f"{channel}_share": f"avg(int(orders.channel = '{channel}'))"
        for channel in CHANNELS
    },
    **{
        f"uses_{channel}": f"max(int(orders.channel = '{channel}'))"
        for channel in CHANNELS
    },
}


def build_customer_profiles(shop: Shop) -> DataFrame:
    """Return ``segment``, ``created_at`` and the features of each customer with an order line."""
    return (
        shop.core(ORDER_ITEMS, ORDERS, CUSTOMERS)
        .groupBy("customers.customer_id", "customers.segment", "customers.created_at")
        .agg(*(F.expr(expr).alias(name) for name, expr in FEATURES.items()))
    )


def fit_segment_model(profiles: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression with balanced class weights."""
    # Safe to collect: one row per segment, and the core layer allows only four segments.
    class_counts = dict(sorted(profiles.groupBy("segment").count().collect()))
    segments = list(class_counts)
    position = F.array_position(F.lit(segments), F.col("segment")).cast("int")
    class_weights = [
        sum(class_counts.values()) / (len(class_counts) * count)
        for count in class_counts.values()
    ]
    labelled_df = profiles.withColumns(
        {"label": position - 1, "weight": F.element_at(F.lit(class_weights), position)}
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            family="multinomial", weightCol="weight", regParam=0.001, tol=1e-4
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_segment", labels=segments
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def predict_customer_segment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2025-07-01 00:00:00",
) -> DataFrame:
    """Train on accounts created before ``cutoff`` and predict a segment for each newer account.

    The model is stored in ``<target>/segment_model``. Without training data, predictions are null.
    """
    with Scratch(spark) as scratch:
        profiles = scratch.keep(build_customer_profiles(open_shop(spark, source)))
        is_before_cutoff = F.col("created_at") < wall_clock(cutoff)
        train_df = profiles.where(is_before_cutoff)
        scoring_df = profiles.where(~is_before_cutoff)

        if train_df.isEmpty():
            predictions = scoring_df.withColumn(
                "predicted_segment", F.lit(None).cast("string")
            )
        else:
            layer = Layer(spark, f"{target_or_scratch(spark, target)}/segment_model")
            publish_model(layer, fit_segment_model(train_df))
            predictions = load_model(layer).transform(scoring_df)
        return materialize(
            predictions.select("customer_id", "segment", "predicted_segment")
        )
