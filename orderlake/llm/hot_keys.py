"""Skew-tolerant per-key operations that distribute hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, PandasCogroupedOps, Window
from pyspark.sql import functions as F

from orderlake.execution import shuffle_width
from orderlake.operators.joins import splittable_join


def number_rows_per_key(
    df: DataFrame, keys: Sequence[str], unique_col: str, output_col: str
) -> DataFrame:
    """Assign consecutive zero-based row numbers per key, in an arbitrary but deterministic order.

    Each key is salted into buckets. Each bucket is numbered independently, then offset by the row
    count of the preceding buckets. ``keys`` and ``unique_col`` must not contain nulls.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(unique_col), shuffle_width(df.sparkSession))
    )
    salted_keys = [*keys, "_salt"]
    running_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_salt"))
    offsets = (
        salted_df.groupBy(*salted_keys)
        .count()
        .select(*salted_keys, (running_count - F.col("count")).alias(output_col))
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*salted_keys).orderBy(unique_col)) - 1
    )
    return (
        salted_df.join(offsets, salted_keys)
        .withColumn(output_col, F.col(output_col) + local_index)
        .drop("_salt")
    )


def cogroup_in_blocks(
    requests: DataFrame,
    targets: DataFrame,
    key: str,
    salt_col: str,
    block_fraction: Column,
) -> PandasCogroupedOps:
    """Cogroup materialized requests with targets by key, in request blocks of bounded size.

    ``block_fraction`` is the fraction of a block that one request occupies. A key's targets must be
    bounded in size and are replicated to each of its blocks. Targets with no requests are dropped.
    """
    block_counts = requests.groupBy(key).agg(
        F.ceil(F.sum(block_fraction)).alias("n_blocks")
    )
    assigned_block = F.pmod(F.xxhash64(salt_col), "n_blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))

    def group_by_block(df: DataFrame, block: Column):
        blocked_df = (
            splittable_join(df, block_counts, key)
            .withColumn("block", block)
            .drop("n_blocks")
        )
        return blocked_df.groupBy(key, "block")

    return group_by_block(requests, assigned_block).cogroup(
        group_by_block(targets, all_blocks)
    )
