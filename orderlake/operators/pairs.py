"""Many-to-many operators that distribute a hot key's output across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.execution import shuffle_width
from orderlake.operators.dedupe import top_per_key
from orderlake.operators.joins import splittable_join, union_all
from orderlake.sources.scratch import materialize

# Approximate number of rows from each side in one tile (unit of work).
TILE = 1_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row by its positive ``count_col``, numbering copies from 1 in ``index_col``.

    Only rows with more than ``TILE`` copies are shuffled, to distribute them across tasks.
    """
    low_fanout = df.where(F.col(count_col) <= TILE)
    high_fanout = df.where(F.col(count_col) > TILE)
    batches = high_fanout.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {count_col}, {TILE}L))")
    )
    repartitioned = batches.repartition(
        shuffle_width(df.sparkSession), *batches.columns
    )
    copy_index = F.expr(
        f"explode(sequence(_first, least({count_col}, _first + {TILE - 1})))"
    )
    all_batches = low_fanout.selectExpr("*", "1L AS _first").union(repartitioned)
    return all_batches.withColumn(index_col, copy_index).drop("_first")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_size_col: str,
    right_size_col: str,
) -> DataFrame:
    """Perform an inner join that distributes keys with many rows on both sides across tasks.

    Both sides are salted to split each key's cross product into independently joined tiles.
    ``left_size_col`` and ``right_size_col`` must be in ``on`` and hold the key's approximate row
    count on each side.
    """
    join_keys = [*on, "_tile_row", "_tile_column"]

    def count_tiles(size_col: str) -> Column:
        return F.ceil(F.col(size_col) / TILE)

    def assign_tiles(
        df: DataFrame,
        tile_col: str,
        size_col: str,
        other_tile_col: str,
        other_size_col: str,
    ) -> DataFrame:
        tiled = df.select(
            "*",
            F.pmod(F.xxhash64(*df.columns), count_tiles(size_col)).alias(tile_col),
            F.explode(F.sequence(F.lit(0), count_tiles(other_size_col) - 1)).alias(
                other_tile_col
            ),
        )
        # Use a fixed partition count; AQE would coalesce partitions based on their small input size.
        return tiled.repartition(shuffle_width(df.sparkSession), *join_keys)

    left = assign_tiles(
        left, "_tile_row", left_size_col, "_tile_column", right_size_col
    )
    right = assign_tiles(
        right, "_tile_column", right_size_col, "_tile_row", left_size_col
    )
    return left.join(right.hint("merge"), join_keys).drop("_tile_row", "_tile_column")


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the rows per join key, then run ``tiled_join``. Reads both inputs twice."""
    tagged_keys = left.selectExpr(*on, "true AS _left").union(
        right.selectExpr(*on, "false AS _left")
    )
    key_counts = (
        tagged_keys.groupBy(*on)
        .agg(
            F.expr("count_if(_left) AS _n_left"),
            F.expr("count_if(NOT _left) AS _n_right"),
        )
        .where("_n_left > 0 AND _n_right > 0")
    )
    left, right = (splittable_join(side, key_counts, on) for side in (left, right))
    return tiled_join(left, right, key_counts.columns, "_n_left", "_n_right").drop(
        "_n_left", "_n_right"
    )


def frequent_pairs(basket_items: DataFrame, min_count: int) -> DataFrame:
    """Return item pairs ``a < b`` that co-occur in at least ``min_count`` baskets, with ``n_both``.

    ``basket_items`` must have distinct ``basket`` and ``item`` rows with the basket's ``size``, and
    is read several times. Excluding any ``min_count - 1`` of an item's baskets still leaves a
    co-occurrence for each of its frequent pairs. Each item's largest baskets, if larger than
    ``TILE``, are therefore excluded from candidate generation and only probed for pairs found
    elsewhere. A very large basket then costs one lookup per candidate instead of quadratic work.
    This is the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity
    Joins in Data Cleaning" (2006).
    """
    oversized = basket_items.where(F.col("size") > TILE)
    if oversized.isEmpty():
        return _count_pairs(basket_items).where(F.col("n_both") >= min_count)

    key_cols = ["basket", "item"]
    largest_first = [F.desc("size"), F.desc("basket")]
    excluded = materialize(
        top_per_key(oversized, ["item"], largest_first, min_count - 1)[key_cols]
    )
    candidates = materialize(
        _count_pairs(basket_items.join(excluded, key_cols, "left_anti"))
    )

    def probe_excluded(
        item_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        """Return a row per pair and basket excluded for ``item_col`` that has the other item."""
        lookups = splittable_join(
            candidates, excluded.toDF("basket", item_col), item_col
        )
        join_keys = ["basket", other_col]
        matches = lookups.join(other_items.toDF(*join_keys), join_keys, "left_semi")
        return matches.select("a", "b", F.lit(1).alias("n_both"))

    retained = oversized[key_cols].join(excluded, key_cols, "left_anti")
    counts = union_all(
        [
            candidates,
            probe_excluded("a", "b", oversized[key_cols]),
            probe_excluded("b", "a", retained),
        ]
    )
    totals = counts.groupBy("a", "b").agg(F.sum("n_both").alias("n_both"))
    return totals.where(F.col("n_both") >= min_count)


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    left, right = (basket_items.withColumnRenamed("item", name) for name in "ab")
    pairs = tiled_join(left, right, ["basket", "size"], "size", "size").where("a < b")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("n_both"))
