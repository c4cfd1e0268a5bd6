"""Ledger tables that track every key a stream has seen, with read cost that scales with the batch.

Each write is sorted by key, so adjacent rows in a file cover a narrow key range. A batch filters
on the ranges containing its keys, and Parquet skips the rest using min/max statistics. IDs
increase over time, so a batch reads the tail of a ledger plus a few ranges for late-arriving rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of key ranges in a scan filter.
MAX_RANGES = 64

_PREFIX_SHIFTS = range(0, 64, 4)


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate covering all keys in ``df`` as tightly as ``MAX_RANGES`` ranges allow.

    Keys are grouped by the longest bit prefix whose estimated group count is within the limit.
    """
    counts = df.agg(
        *(F.approx_count_distinct(F.shiftright(key, n), 0.1) for n in _PREFIX_SHIFTS)
    )
    shift = next(
        n for n, count in zip(_PREFIX_SHIFTS, counts.first()) if count <= MAX_RANGES
    )
    ranges = df.groupBy(F.shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    predicates = (f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in ranges)
    return F.expr(" OR ".join(predicates) or "false")


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort rows by ``key`` within each partition before writing them to a ledger."""
    return df.sortWithinPartitions(key)
