"""Write bucketed and partitioned copies of core tables so joins and filters process less data.

To apply similar optimizations to core itself for the standard reports, see ``arrangement.py``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import session_settings, shuffle_width, map_concurrently
from orderlake.functions.times import format_month, utc_instant, to_utc_ntz, wall_clock
from orderlake.model import Table
from orderlake.operators.joins import union_all
from orderlake.plans.arrangement import (
    BUCKETED_TABLES,
    default_bucket_count,
    write_bucketed_table,
)
from orderlake.plans.totals import id_sum, with_child_counts
from orderlake.schema import (
    ORDER_CHILDREN,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_STATUSES,
    PAYMENTS,
    STATUS_HISTORY,
)
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.layers import Layer, Snapshot
from orderlake.sources.scratch import target_or_scratch

# Spark's default timestamp encoding (INT96) has no statistics for predicate pushdown.
_TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def publish_bucketed_tables(
    shop: Shop, layer: Layer, buckets: int | None = None
) -> Snapshot:
    """Publish orders and their four child tables, co-bucketed and sorted by ``order_id``.

    Joins and aggregations on ``order_id`` across the snapshot's tables need no shuffle.
    """
    buckets = buckets or default_bucket_count(
        [shop.stored.get(t) or shop.staged(t) for t in BUCKETED_TABLES]
    )
    draft = layer.draft()

    def write(table: Table) -> None:
        write_bucketed_table(draft, table, shop.core(table), buckets)

    write(ORDERS)
    shop = shop.with_stored({ORDERS: draft.table(ORDERS.name)})
    map_concurrently(shop.spark, write, ORDER_CHILDREN)
    return draft.publish()


def layout_by_key(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write orders and their child tables to ``<target>/by_order``, bucketed by order id.

    Returns each order with its row counts in the four child tables. These are read by file split
    rather than by bucket, so a hot order is counted across many tasks without shuffling child rows.
    """
    layer = Layer(spark, f"{target_or_scratch(spark, target)}/by_order")
    snapshot = publish_bucketed_tables(open_shop(spark, source), layer, buckets)
    orders_df = snapshot.table(ORDERS.name).select("order_id", "customer_id")
    child_dfs = {
        child: snapshot.table(child.name, by_bucket=False) for child in ORDER_CHILDREN
    }
    return with_child_counts(orders_df, child_dfs)


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning of a table by the UTC month of its ``time`` column and by its ``status`` column.

    Partition values are derived, and the source columns stay in the data files, so any status
    string is preserved. Statuses not in ``known`` share one partition to bound the partition count.
    Each file covers a narrow range of both columns, so even filters that do not use the partition
    columns can skip files using file statistics.
    """

    table: Table
    time: str | None = None
    status: str | None = None
    known: Sequence[str] = ()

    def filter_values(self) -> dict[str, Column]:
        """Map each filter column to its month or status expression."""
        values = {}
        if self.time:
            values[self.time] = format_month(
                to_utc_ntz(self.time) if self._zoned else F.col(self.time)
            )
        if self.status:
            values[self.status] = F.col(self.status)
        return values

    def folders(self) -> dict[str, Column]:
        """Map each partition column to the expression that derives it."""
        partition_exprs = {}
        if self.time:
            partition_exprs["month"] = self.filter_values()[self.time]
        if self.status:
            partition_exprs["status_group"] = self._status_group(F.col(self.status))
        return partition_exprs

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add partition columns, then range-partition evenly regardless of skew and sort."""
        sort_cols = [
            *self.folders(),
            *filter(None, [self.status, self.time]),
            self.table.key,
        ]
        df = df.withColumns(self.folders())
        repartitioned_df = df.repartitionByRange(
            shuffle_width(df.sparkSession), *sort_cols
        )
        return repartitioned_df.sortWithinPartitions(*sort_cols)

    def read(
        self,
        snapshot: Snapshot,
        since: str | None = None,
        until: str | None = None,
        status: str | None = None,
    ) -> DataFrame:
        """Read the rows in the UTC range ``[since, until)`` that have the given ``status``.

        Partitions that cannot contain matching rows are pruned.
        """
        df = snapshot.table(self.table.name)
        parse_bound = utc_instant if self._zoned else wall_clock
        if since is not None:
            df = df.where(F.col("month") >= format_month(wall_clock(since)))
            df = df.where(F.col(self.time) >= parse_bound(since))
        if until is not None:
            df = df.where(F.col("month") <= format_month(wall_clock(until)))
            df = df.where(F.col(self.time) < parse_bound(until))
        if status is not None:
            df = df.where(F.col("status_group") == self._status_group(F.lit(status)))
            df = df.where(F.col(self.status) == status)
        return df.select(*self.table.columns)

    @property
    def _zoned(self) -> bool:
        return self.time is not None and self.table.field(self.time).conversion.zoned

    def _status_group(self, status: Column) -> Column:
        return F.when(status.isin(*self.known), status).otherwise("other")


PARTITION_LAYOUTS = (
    PartitionLayout(
        ORDERS, time="order_datetime", status="current_status", known=ORDER_STATUSES
    ),
    PartitionLayout(STATUS_HISTORY, time="changed_at"),
    PartitionLayout(PAYMENTS, status="payment_status", known=PAYMENT_STATUSES),
)


def publish_partitioned_tables(shop: Shop, layer: Layer) -> Snapshot:
    """Publish orders, status history and payments according to ``PARTITION_LAYOUTS``."""
    shop = shop.keeping(ORDERS)
    draft = layer.draft()

    def write(layout: PartitionLayout) -> None:
        df = layout.arrange(shop.core(layout.table))
        draft.write(layout.table.name, df, partitionBy=list(layout.folders()))

    with session_settings(shop.spark, _TIMESTAMP_PUSHDOWN_CONF):
        map_concurrently(shop.spark, write, PARTITION_LAYOUTS)
    return draft.publish()


def layout_for_filters(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Partition orders, history and payments by month and status into ``<target>/by_filter``.

    Returns the row count and id sum for each month and status in the written data.
    """
    layer = Layer(spark, f"{target_or_scratch(spark, target)}/by_filter")
    snapshot = publish_partitioned_tables(open_shop(spark, source), layer)
    filter_values_df = union_all(
        snapshot.table(layout.table.name).select(
            F.lit(layout.table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            value.alias("filter_value"),
            F.col(layout.table.key).alias("id"),
        )
        for layout in PARTITION_LAYOUTS
        for column, value in layout.filter_values().items()
    )
    return filter_values_df.groupBy("table_name", "column_name", "filter_value").agg(
        F.count("*").alias("n_rows"), id_sum(F.col("id"))
    )
