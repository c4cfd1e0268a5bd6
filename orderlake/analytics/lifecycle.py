"""Order status transitions and point-in-time order state.

Status history is ordered by timestamp, with ties broken by id.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.times import seconds_between, to_utc_ntz, wall_clock
from orderlake.operators.percentiles import exact_percentiles
from orderlake.operators.sequences import (
    Lead,
    GroupSum,
    LastNonNull,
    Lag,
    RunningSum,
    SlicedWindow,
)
from orderlake.schema import (
    AUDITED_FIELDS,
    ORDER_AUDIT,
    ORDERS,
    PAYMENTS,
    STATUS_HISTORY,
)
from orderlake.shop import Source, open_shop

_CHRONOLOGICAL_ORDER = ["changed_at", "status_history_id"]


def order_status_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order status period, from ``valid_from`` to ``valid_to`` (SCD Type 2).

    Consecutive rows with the same status are merged into one period and counted in ``n_changes``.
    An order's latest period has a null ``valid_to``.
    """
    history_df = (
        open_shop(spark, source)
        .core(STATUS_HISTORY)
        .select("order_id", "status", *_CHRONOLOGICAL_ORDER)
    )
    one = F.lit(1)
    period_starts = (
        SlicedWindow.of(history_df, ["order_id"], _CHRONOLOGICAL_ORDER)
        .annotate(
            before=Lag(F.col("status")), change_no=RunningSum(one), n_all=GroupSum(one)
        )
        .where(~F.col("status").eqNullSafe(F.col("before")))
        .annotate(
            period_no=RunningSum(one),
            valid_to=Lead(F.col("changed_at")),
            next_change_no=Lead(F.col("change_no")),
        )
    )
    return period_starts.rows.selectExpr(
        "order_id",
        "int(period_no) AS period_no",
        "status",
        "changed_at AS valid_from",
        "valid_to",
        "coalesce(next_change_no, n_all + 1) - change_no AS n_changes",
    )


def status_at_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment with its order's status at payment time, or null if it had none yet.

    This as-of join unions status changes and payments into one timeline per order and forward-fills
    the latest change. A range join would pair every payment with every earlier change.
    """
    shop = open_shop(spark, source)
    changes_df = shop.core(STATUS_HISTORY).select(
        "order_id",
        to_utc_ntz("changed_at").alias("time"),
        F.lit(False).alias("is_payment"),
        F.col("status_history_id").alias("id"),
        "status",
    )
    payments_df = shop.core(PAYMENTS).selectExpr(
        "order_id",
        "payment_datetime AS time",
        "true AS is_payment",
        "payment_id AS id",
        "payment_status AS status",
    )
    timeline = SlicedWindow.of(
        changes_df.unionByName(payments_df), ["order_id"], ["time", "is_payment", "id"]
    ).annotate(
        change=LastNonNull(F.when(~F.col("is_payment"), F.struct("id", "status")))
    )
    return timeline.rows.where("is_payment").selectExpr(
        "id AS payment_id",
        "order_id",
        "status AS payment_status",
        "change.id AS status_history_id",
        "change.status AS order_status",
    )


def status_transition_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute status transition counts and durations per channel.

    Durations are in whole seconds, and their median and 90th percentile are exact.
    """
    history_df = (
        open_shop(spark, source)
        .core(STATUS_HISTORY, ORDERS)
        .withColumn("changed_at", to_utc_ntz("changed_at"))
        .selectExpr(
            "order_id", "orders.channel", "status AS to_status", *_CHRONOLOGICAL_ORDER
        )
    )
    group_keys = ["channel", "from_status", "to_status"]
    transitions = (
        SlicedWindow.of(history_df, ["order_id"], _CHRONOLOGICAL_ORDER)
        .annotate(from_status=Lag(F.col("to_status")), since=Lag(F.col("changed_at")))
        .where(F.isnotnull("since"))
        .annotate(within=group_keys, nth_in_order=RunningSum(F.lit(1)))
    )
    seconds = seconds_between(F.col("since"), F.col("changed_at")).cast("bigint")
    # Counting only an order's first transition per group gives distinct orders with no extra pass.
    histogram_df = transitions.rows.groupBy(*group_keys, seconds.alias("seconds")).agg(
        F.count("*").alias("count"),
        F.count_if(F.col("nth_in_order") == 1).alias("n_orders"),
    )
    return exact_percentiles(
        histogram_df,
        group_keys,
        "seconds",
        {"median_seconds": 50, "p90_seconds": 90, "max_seconds": 100},
        F.sum("count").alias("n_transitions"),
        F.sum("n_orders").alias("n_orders"),
    )


def replay_order_audit(
    spark: SparkSession, source: Source, as_of: str = "2026-01-01 00:00:00"
) -> DataFrame:
    """Reconstruct every order placed by ``as_of`` by rolling back all later edits.

    The audit trail stores opaque codes rather than the values in the orders table, so each audited
    field is returned as ``<field>_code``: the old value of its first edit after ``as_of``, falling
    back to the new value of its latest edit. The code is null if the field was never edited.
    ``was_active`` ignores soft deletes after ``as_of``.
    """
    shop = open_shop(spark, source).keeping(ORDERS)
    as_of_ts = wall_clock(as_of)
    is_later_edit = F.col("changed_at") > as_of_ts
    sort_key = F.struct("changed_at", "audit_id")

    def get_code_as_of(field: str) -> Column:
        matches_field = F.col("field_name") == field
        restored = F.min_by(
            "old_value", F.when(matches_field & is_later_edit, sort_key)
        )
        return F.coalesce(
            restored, F.max_by("new_value", F.when(matches_field, sort_key))
        )

    codes_df = (
        shop.core(ORDER_AUDIT)
        .groupBy("order_id")
        .agg(
            *(get_code_as_of(field).alias(f"{field}_code") for field in AUDITED_FIELDS),
            F.count_if(is_later_edit).alias("n_edits_undone"),
        )
    )
    was_active = F.isnull("deleted_at") | (F.col("deleted_at") > as_of_ts)
    orders_df = (
        shop.core(ORDERS)
        .where(F.col("order_datetime") <= as_of_ts)
        .withColumns({"as_of": as_of_ts, "was_active": was_active})
        .select("order_id", "as_of", "customer_id", "order_datetime", "was_active")
    )
    return orders_df.join(codes_df, "order_id", "left").fillna({"n_edits_undone": 0})
