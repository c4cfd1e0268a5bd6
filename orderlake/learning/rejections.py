"""Estimate the probability that a payment is rejected."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import wall_clock
from orderlake.learning.store import load_model, publish_model
from orderlake.schema import CUSTOMERS, ORDERS, PAYMENTS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer
from orderlake.sources.scratch import Scratch, materialize, target_or_scratch

# Features that are available before the payment's outcome is known.
FEATURES = {
    "method": "method",
    "currency": "currency",
    "log_amount": "ln(amount)",
    "quarter_of_day": "string(hour(payment_datetime) div 6)",
    "channel": "orders.channel",
    "segment": "customers.segment",
}


def get_labelled_payments(shop: Shop) -> DataFrame:
    """Return non-pending payments with their features and the ``rejected`` label."""
    payments = shop.core(PAYMENTS, ORDERS, CUSTOMERS).where(
        "payment_status != 'pending'"
    )
    return payments.selectExpr(
        "payment_id",
        "payment_datetime",
        "payment_status = 'rejected' AS rejected",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit_rejection_model(payments: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Features are hashed, so unseen currencies need no vocabulary."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=4096
    )
    regression = LogisticRegression(regParam=0.001, tol=1e-5)
    labelled_df = payments.withColumn("label", F.col("rejected").cast("double"))
    return Pipeline(stages=[hasher, regression]).fit(labelled_df)


def predict_payment_rejection(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    cutoff: str = "2026-01-01 00:00:00",
) -> DataFrame:
    """Train on payments before ``cutoff`` and give the rest a rejection ``score`` from 0 to 1.

    The model is stored in ``<target>/rejection_model``. If the training data lacks either class, no
    model is fitted and every payment gets the smoothed historical rejection rate.
    """
    with Scratch(spark) as scratch:
        payments = scratch.keep(get_labelled_payments(open_shop(spark, source)))
        is_before_cutoff = F.col("payment_datetime") < wall_clock(cutoff)
        train_df, scoring_df = payments.where(is_before_cutoff), payments.where(
            ~is_before_cutoff
        )

        n_rejected, n_train = train_df.agg(F.count_if("rejected"), F.count("*")).first()
        if n_rejected in (0, n_train):
            score = F.lit((n_rejected + 1) / (n_train + 2))
        else:
            layer = Layer(spark, f"{target_or_scratch(spark, target)}/rejection_model")
            publish_model(layer, fit_rejection_model(train_df))
            scoring_df, score = (
                load_model(layer).transform(scoring_df),
                vector_to_array("probability")[1],
            )
        return materialize(
            scoring_df.select("payment_id", "rejected", score.alias("score"))
        )
