"""Bucket and partition a warehouse's core tables to speed up report joins and filters.

Orders and their child tables are co-bucketed by order id, and orders and payments are partitioned
by status. This is transparent to reports: joins between bucketed tables avoid a shuffle, and
status filters skip irrelevant files using file statistics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.execution import estimated_bytes, map_concurrently
from orderlake.model import Table
from orderlake.schema import (
    ORDER_CHILDREN,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_STATUSES,
    PAYMENTS,
)
from orderlake.sources.layers import PARTITION_COLUMN, Draft, Layer, Snapshot

# Target bucket size for the largest table, used to derive the default bucket count.
BUCKET_BYTES = 512 << 20
BUCKETED_TABLES = (ORDERS, *ORDER_CHILDREN)

# Snapshot metadata key that stores the bucket count when core bucketing is enabled.
_BUCKET_COUNT_KEY = "order_buckets"
_STATUS_PARTITIONS = {
    ORDERS: ("current_status", ORDER_STATUSES),
    PAYMENTS: ("payment_status", PAYMENT_STATUSES),
}


def default_bucket_count(scans: list[DataFrame]) -> int:
    """Derive a bucket count from the largest table's size and the default parallelism."""
    spark = scans[0].sparkSession
    max_table_bytes = max(map(estimated_bytes, scans))
    n_buckets = max(
        spark.sparkContext.defaultParallelism, max_table_bytes // BUCKET_BYTES
    )
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def write_bucketed_table(
    draft: Draft, table: Table, df: DataFrame, buckets: int
) -> None:
    """Overwrite a table in buckets. Unknown statuses share a partition to limit partition count."""
    if table in _STATUS_PARTITIONS:
        status_col, statuses = _STATUS_PARTITIONS[table]
        partition = F.when(
            F.col(status_col).isin(*statuses), F.col(status_col)
        ).otherwise("other")
        df = df.withColumn(PARTITION_COLUMN, partition)
    # One task per bucket, except that a bucket skewed by a hot order is split across tasks.
    rebalanced_df = df.hint("rebalance", buckets, F.col(ORDERS.key))
    draft.write_bucketed(table.name, rebalanced_df, ORDERS.key, buckets)


def enable_core_bucketing(layer: Layer, buckets: int | None = None) -> Snapshot:
    """Enable bucketing for a core layer. Subsequent loads and merges preserve the layout."""
    draft = layer.draft()
    scans = [
        draft.table(table.name)
        for table in BUCKETED_TABLES
        if table.name in draft.tables
    ]
    return publish_core(
        draft, **{_BUCKET_COUNT_KEY: buckets or default_bucket_count(scans)}
    )


def publish_core(draft: Draft, **notes) -> Snapshot:
    """Publish a core draft, first rebucketing the modified tables if bucketing is enabled."""
    if buckets := (draft.notes | notes).get(_BUCKET_COUNT_KEY):
        existing_tables = (
            table for table in BUCKETED_TABLES if table.name in draft.tables
        )
        map_concurrently(
            draft.layer.spark,
            lambda table: write_bucketed_table(
                draft, table, draft.table(table.name), buckets
            ),
            [
                table
                for table in existing_tables
                if draft.tables[table.name].buckets != buckets
            ],
        )
    return draft.publish(**notes)
