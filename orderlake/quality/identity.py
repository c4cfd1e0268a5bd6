"""Entity resolution: find customer records that likely refer to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import ROW_NO
from orderlake.operators.cleaning import filter_valid_rows
from orderlake.operators.components import connected_components
from orderlake.operators.conflicts import find_blocked_rows
from orderlake.operators.dedupe import find_key_conflicts
from orderlake.operators.joins import splittable_join
from orderlake.operators.near_matches import find_pairs_within_one_edit
from orderlake.schema import CUSTOMERS
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.scratch import materialize


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group valid customer records that are transitively linked by a shared phone or email.

    Each record gets its group's size and the row number and id of the group's first record.
    """
    customers = _valid_keys(open_shop(spark, source))
    # Each shared value is one node, so a common placeholder phone does not inflate the graph.
    # Only records that share both their phone and their email can link two distinct nodes.
    edges = materialize(
        find_key_conflicts(customers, CUSTOMERS.alternate_keys)
        .groupBy(ROW_NO)
        .agg(F.min("first_row_no").alias("a"), F.max("first_row_no").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "a")
    linked = splittable_join(edges, components, "a", "left").join(customers, ROW_NO)
    members = linked.select(
        ROW_NO, "customer_id", F.coalesce("component", "a").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min(ROW_NO).alias("group_row_no"),
        F.min_by("customer_id", ROW_NO).alias("group_customer_id"),
        F.count("*").alias("group_size"),
    )
    group_assignments = splittable_join(
        members.drop("customer_id"), groups, "component"
    )
    return customers.join(group_assignments, ROW_NO, "left").select(
        ROW_NO,
        "customer_id",
        F.coalesce("group_row_no", ROW_NO).alias("group_row_no"),
        F.coalesce("group_customer_id", "customer_id").alias("group_customer_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def load_customers_skip_any_conflict(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the valid customers that would load if every id, phone or email conflict were skipped.

    Unlike in the regular load, skipped records do not block later ones and conflicts are never
    errors.
    """
    customers = _valid_keys(open_shop(spark, source))
    blocked_df = find_blocked_rows(
        customers, [CUSTOMERS.key, *CUSTOMERS.alternate_keys]
    )
    return customers.join(blocked_df, ROW_NO, "left").select(
        ROW_NO,
        "customer_id",
        F.isnull("blocked_by_row_no").alias("accepted"),
        "blocked_by_row_no",
    )


def similar_customer_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of core customers in the same city whose names are within edit distance 1.

    Matching is case-insensitive. These are likely duplicates that the phone and email keys miss.
    """
    customers = (
        open_shop(spark, source).core(CUSTOMERS).where("full_name != '' AND city != ''")
    )
    names = customers.selectExpr(
        "customer_id AS id", "lower(city) AS scope", "lower(full_name) AS text"
    )
    return find_pairs_within_one_edit(names).toDF(
        "customer_id_a", "customer_id_b", "distance"
    )


def _valid_keys(shop: Shop) -> DataFrame:
    valid_df = filter_valid_rows(shop.staged(CUSTOMERS), CUSTOMERS)
    return materialize(
        valid_df.select(ROW_NO, CUSTOMERS.key, *CUSTOMERS.alternate_keys)
    )
