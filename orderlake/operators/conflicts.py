"""Parallel equivalent of a row-by-row ``INSERT ... ON CONFLICT DO NOTHING`` on several unique keys.

Each iteration accepts the rows that are earliest on all their keys and skips the rows that conflict
with them. This resolves hot keys and short dependency chains. However, a skipped row blocks no
other row, so chains can be arbitrarily long, and an iteration resolves only one end. Once an
iteration fails to halve the pending conflicts, the rest are split into connected components, which
are processed in parallel, each in row order. Large components are split into consecutive blocks,
each replayed once.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.execution import shuffle_width
from orderlake.model import ROW_NO
from orderlake.operators.components import connected_components
from orderlake.operators.dedupe import find_key_conflicts
from orderlake.operators.joins import anti_join, splittable_join, union_all
from orderlake.operators.sequences import RunningSum, SlicedWindow
from orderlake.sources.scratch import Scratch, materialize

# Maximum number of rows per component that a task holds in memory.
BLOCK_ROWS = 200_000

# A duplicate value is identified by its key index and the first row that contains it.
# A "claim" pairs a row number with one such conflict key.
_CONFLICT_KEY = ["key_no", "first_row_no"]
_CONFLICT_COLUMNS = [ROW_NO, *_CONFLICT_KEY]


def find_blocked_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_no`` and ``blocked_by_row_no`` of each skipped row.

    A row is accepted unless an earlier accepted row has the same value in one of ``keys``.
    ``blocked_by_row_no`` identifies the first such row.
    """
    with Scratch(df.sparkSession) as scratch:
        pending = claims = scratch.keep(find_key_conflicts(df, keys))
        accepted_dfs, pending_counts = [claims.limit(0)], [float("inf"), claims.count()]
        while 0 < pending_counts[-1] <= pending_counts[-2] / 2:
            accepted_dfs.append(scratch.keep(_select_winning_rows(pending)))
            pending = scratch.keep(_drop_blocked_rows(pending, accepted_dfs[-1]))
            pending_counts.append(pending.count())
        if pending_counts[-1]:
            accepted_dfs += _resolve_conflicts_by_block(
                _assign_blocks(pending, scratch), scratch
            )

        key_holders = union_all(accepted_dfs).withColumnRenamed(ROW_NO, "holder")
        conflicts = splittable_join(claims, key_holders, _CONFLICT_KEY).where(
            f"holder != {ROW_NO}"
        )
        return materialize(
            conflicts.groupBy(ROW_NO).agg(F.min("holder").alias("blocked_by_row_no"))
        )


def _with_earliest_row_no(claims: DataFrame) -> DataFrame:
    earliest_per_key = claims.groupBy(*_CONFLICT_KEY).agg(
        F.min(ROW_NO).alias("earliest")
    )
    return splittable_join(claims, earliest_per_key, _CONFLICT_KEY)


def _select_winning_rows(claims: DataFrame) -> DataFrame:
    """Return the claims of rows that are earliest on all their conflict keys."""
    return anti_join(
        claims, _with_earliest_row_no(claims).where(f"earliest < {ROW_NO}"), ROW_NO
    )


def _drop_blocked_rows(claims: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the claims of rows that share no conflict key with ``accepted``."""
    blocked = splittable_join(
        claims, accepted[_CONFLICT_KEY], _CONFLICT_KEY, "left_semi"
    )
    return anti_join(claims, blocked, ROW_NO)


def _assign_blocks(claims: DataFrame, scratch: Scratch) -> DataFrame:
    """Add each row's ``component`` and ``block``, and each conflict key's ``last_block``."""
    edges = _with_earliest_row_no(claims).selectExpr(f"{ROW_NO} AS a", "earliest AS b")
    components = connected_components(edges).withColumnRenamed("node", ROW_NO)
    nodes = claims.select(ROW_NO).distinct().join(components, ROW_NO, "left")
    nodes = nodes.withColumn("component", F.coalesce("component", ROW_NO))
    numbered = (
        SlicedWindow.of(nodes, ["component"], [ROW_NO])
        .annotate(n=RunningSum(F.lit(1)))
        .rows
    )
    with_blocks = claims.join(
        numbered.selectExpr("*", f"(n - 1) DIV {BLOCK_ROWS} AS block"), ROW_NO
    )
    last_blocks = with_blocks.groupBy(*_CONFLICT_KEY).agg(
        F.max("block").alias("last_block")
    )
    # Sort before writing so that each pass reads only its own block.
    return scratch.keep(
        splittable_join(with_blocks, last_blocks, _CONFLICT_KEY).orderBy(
            "block", ROW_NO
        )
    )


def _resolve_conflicts_by_block(
    claims: DataFrame, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield each block's accepted claims, carrying forward the keys that recur in later blocks."""
    (last_block,) = claims.agg(F.max("block")).first()
    carried_keys = claims.select(*_CONFLICT_KEY, "last_block").limit(0)
    for block in range(last_block + 1):
        accepted = scratch.keep(
            _replay(
                _drop_blocked_rows(claims.where(F.col("block") == block), carried_keys)
            )
        )
        yield accepted[_CONFLICT_COLUMNS]
        if block < last_block:
            accepted_keys = carried_keys.union(accepted[carried_keys.columns])
            carried_keys = scratch.keep(
                accepted_keys.where(F.col("last_block") > block)
            )


def _replay(claims: DataFrame) -> DataFrame:
    """Simulate sequential inserts within each component and return the accepted claims."""
    claims = claims.select("component", *_CONFLICT_COLUMNS, "last_block")
    column_names = claims.columns

    # Nested so that it is pickled by value and executors do not need this package installed.
    def simulate_inserts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record for batch in batches for record in zip(*batch.to_pydict().values())
        )
        for _, component_records in groupby(records, itemgetter(0)):
            accepted = {}
            for _, row_records in groupby(component_records, itemgetter(1)):
                row_claims = {record[2:4]: record for record in row_records}
                if not any(conflict_key in accepted for conflict_key in row_claims):
                    accepted |= row_claims
            yield pa.record_batch(
                list(map(pa.array, zip(*accepted.values()))), names=column_names
            )

    partitioned = claims.repartition(shuffle_width(claims.sparkSession), "component")
    return partitioned.sortWithinPartitions("component", ROW_NO).mapInArrow(
        simulate_inserts, claims.schema
    )
