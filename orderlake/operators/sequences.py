"""Skew-tolerant window functions over ordered groups.

A standard window sorts each group in a single task. This module samples the data to detect
oversized groups and splits them into contiguous ranges called *slices*. Window functions run per
slice, and their results are combined with one-row aggregates of the other slices. Sampling only
determines the slice boundaries; every row is processed, and results are always exact.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlake.execution import requires_shuffle, shuffle_width
from orderlake.sources.scratch import materialize

# Groups of up to this many rows are not worth splitting.
MIN_SLICE_ROWS = 50_000
# Cap on the target slice count. Bounds the size of the sample and of the broadcast boundaries.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Slice index column. Null for groups that are not split.
_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure(ABC):
    """A window function that can be computed slice by slice."""

    value: Column

    @abstractmethod
    def in_slice(self, row_window: WindowSpec) -> Column:
        """Compute the partial result within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice into the value needed by the other slices."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried over from the other slices' summaries."""

    def combine(self, partial_result: Column, carryover: Column) -> Column:
        """Combine the partial result and carryover into the result for the whole group."""
        return F.coalesce(partial_result, carryover)


class Lag(WindowMeasure):
    """The previous row's value. The value must be non-null; wrap nullable values in a struct."""

    def in_slice(self, row_window):
        return F.lag(self.value).over(row_window)

    def summary(self, sort_key):
        return F.max_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return F.lag(summary).over(slice_window)


class Lead(WindowMeasure):
    """The next row's value. The value must be non-null."""

    def in_slice(self, row_window):
        return F.lead(self.value).over(row_window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return F.lead(summary).over(slice_window)


class LastNonNull(WindowMeasure):
    """The last non-null value up to and including the current row (forward fill)."""

    def in_slice(self, row_window):
        return F.last(self.value, ignorenulls=True).over(
            _cumulative_window(row_window, 0)
        )

    def summary(self, sort_key):
        return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def carried(self, summary, slice_window):
        return F.last(summary, ignorenulls=True).over(
            _cumulative_window(slice_window, -1)
        )


class RunningSum(WindowMeasure):
    """The cumulative sum up to and including the current row. The value must be non-null."""

    def in_slice(self, row_window):
        return F.sum(self.value).over(_cumulative_window(row_window, 0))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(_cumulative_window(slice_window, -1))

    def combine(self, partial_result, carryover):
        return partial_result + F.coalesce(carryover, F.lit(0))


class GroupSum(RunningSum):
    """The sum over the whole group. The value must be non-null."""

    def in_slice(self, row_window):
        return F.sum(self.value).over(
            _cumulative_window(row_window, Window.unboundedFollowing)
        )

    def carried(self, summary, slice_window):
        return (
            F.sum(summary).over(
                _cumulative_window(slice_window, Window.unboundedFollowing)
            )
            - summary
        )


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant window. Create it with ``of``, add measures, then read ``rows``."""

    _rows: DataFrame
    _group_by: Sequence[str]
    _order_by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> SlicedWindow:
        """Detect and split oversized groups, materializing the input first if it needs a shuffle.

        The ``group_by`` and ``order_by`` columns must be non-null and together form a unique key.
        """
        df = materialize(df) if requires_shuffle(df) else df
        return cls(_with_slices(df, group_by, order_by), group_by, order_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all measures added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows. Measures added afterwards only see the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def annotate(
        self, within: Sequence[str] = (), **measures: WindowMeasure
    ) -> SlicedWindow:
        """Add one column per measure, partitioned by the group keys and any ``within`` columns."""
        group_keys = [*self._group_by, *within]
        if _SLICE not in self._rows.columns:
            window = Window.partitionBy(*group_keys).orderBy(*self._order_by)
            results = {
                name: measure.in_slice(window) for name, measure in measures.items()
            }
            return replace(self, _rows=self._rows.withColumns(results))

        window = Window.partitionBy(*group_keys, _SLICE).orderBy(*self._order_by)
        partial_results = {
            name: measure.in_slice(window) for name, measure in measures.items()
        }
        results = {
            name: measure.combine(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        df = self._rows.withColumns(partial_results)
        df = df.join(self._carried(group_keys, measures), [*group_keys, _SLICE], "left")
        return replace(self, _rows=df.withColumns(results).drop("_carried"))

    def _carried(
        self, group_keys: list[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        """Compute the carryover from the other slices for each slice of a split group."""
        sort_key = F.struct(*self._order_by)
        summaries_df = (
            self._rows.where(F.isnotnull(_SLICE))
            .groupBy(*group_keys, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*group_keys).orderBy(_SLICE)
        carryovers = (
            m.carried(F.col(name), window).alias(name) for name, m in measures.items()
        )
        return summaries_df.select(
            *group_keys, _SLICE, F.struct(*carryovers).alias("_carried")
        )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _with_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a slice index column, or return ``df`` unchanged if no group needs splitting."""
    n_rows = df.count()
    n_slices = min(
        2 * shuffle_width(df.sparkSession), MAX_SLICES, n_rows // MIN_SLICE_ROWS
    )
    if n_slices < 2:
        return df

    n_samples = n_slices * SAMPLES_PER_SLICE
    sort_key = F.struct(*order_by)
    sample_df = df.sample(min(1.0, n_samples / n_rows), seed=0).limit(2 * n_samples)
    sample_no = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    boundaries_df = materialize(
        sample_df.withColumn("_sample_no", sample_no)
        .where(F.col("_sample_no") % SAMPLES_PER_SLICE == 0)
        .groupBy(*group_by)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    if boundaries_df.isEmpty():
        return df

    # A row's slice index is the number of boundaries at or before it, found by binary search. The
    # search is unrolled to stay in codegen, which avoids copying the boundaries for each row.
    sliced_df = df.join(F.broadcast(boundaries_df), list(group_by), "left")
    sliced_df = sliced_df.withColumn(_SLICE, F.when(F.isnotnull("_cuts"), 0))
    for bit in reversed(range((2 * n_slices).bit_length())):
        candidate = F.col(_SLICE) + (1 << bit)
        can_advance = F.get("_cuts", candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE, F.when(can_advance, candidate).otherwise(F.col(_SLICE))
        )
    # explode acts as an optimizer barrier: it stops filter pushdown from inlining the search steps.
    return sliced_df.withColumn(_SLICE, F.explode(F.array(_SLICE))).drop("_cuts")
