"""Control totals for reconciling a load against another load or its source."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.model import Table
from orderlake.operators.joins import union_all
from orderlake.schema import CHILD_COUNTS, TABLES
from orderlake.sources.layers import Snapshot


def id_sum(ids: Column) -> Column:
    """Return the exact sum of 64-bit ids, or 0 if there are none."""
    return F.coalesce(F.sum(ids.cast("decimal(38,0)")), F.lit(0)).alias("id_sum")


def row_counts(
    snapshot: Snapshot, count_col: str, tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Return each table's ``table_name`` and its row count in the column named by ``count_col``."""
    return union_all(
        snapshot.table(table.name).select(
            F.lit(table.name).alias("table_name"), F.count("*").alias(count_col)
        )
        for table in tables
    )


def core_totals(core: Snapshot) -> DataFrame:
    """Return ``table_name``, visible row count (``n_visible``) and ``id_sum`` per core table."""
    return union_all(
        core.table(table.name).select(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("n_visible"),
            id_sum(F.col(table.key)),
        )
        for table in TABLES
    )


def core_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count added, removed and changed rows per table, with the new ``n_loaded`` and ``id_sum``."""

    def diff_table(table: Table) -> DataFrame:
        # Use flat columns: a struct would add a header and a copy of the key to each shuffled row.
        old, new = (
            [f"{side}_{column}" for column in table.columns] for side in ("old", "new")
        )
        old_id, new_id = F.col(old[0]), F.col(new[0])
        old_df = before.table(table.name).select(*table.columns).toDF(*old)
        new_df = after.table(table.name).select(*table.columns).toDF(*new)
        is_unchanged = reduce(
            and_, (F.equal_null(*pair) for pair in zip(old, new, strict=True))
        )
        return old_df.join(new_df, old_id == new_id, "full").select(
            F.lit(table.name).alias("table_name"),
            F.count(new_id).alias("n_loaded"),
            F.count_if(old_id.isNull()).alias("n_added"),
            F.count_if(new_id.isNull()).alias("n_removed"),
            F.count_if((old_id == new_id) & ~is_unchanged).alias("n_changed"),
            id_sum(new_id),
        )

    return union_all(map(diff_table, TABLES))


def with_child_counts(
    orders: DataFrame, children: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add per-order row counts for each child table, using map-side partial aggregation."""
    tagged_df = union_all(
        child_df.select("order_id", F.lit(child.name).alias("child"))
        for child, child_df in children.items()
    )
    counts = tagged_df.groupBy("order_id").agg(
        *(
            F.count_if(F.col("child") == child.name).alias(CHILD_COUNTS[child])
            for child in children
        )
    )
    return orders.join(counts, "order_id", "left").fillna(0, counts.columns)
