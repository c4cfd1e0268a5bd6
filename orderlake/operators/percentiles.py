"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.sequences import GroupSum, RunningSum, SlicedWindow


def exact_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``aggregates`` and one percentile column per entry in ``percents`` for each group.

    ``histogram`` contains the ``count`` of each non-null value per group. Uses the nearest-rank
    method: of n values in ascending order, percentile p is at position ceiling(n * p / 100). Spark's
    built-in exact percentile would hold all of a group's distinct values in one task's memory.
    """
    cumulative = SlicedWindow.of(histogram, group_by, [value_col]).annotate(
        reached=RunningSum(F.col("count")), total=GroupSum(F.col("count"))
    )
    percentiles = (
        F.min(
            F.when(F.expr(f"100 * reached >= {percent} * total"), F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    )
    return cumulative.rows.groupBy(*group_by).agg(*aggregates, *percentiles)
