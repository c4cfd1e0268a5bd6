"""Skew-resistant deduplication. No operator here shuffles all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.model import ROW_NO
from orderlake.operators.id_sets import IdSet
from orderlake.operators.joins import splittable_join
from orderlake.sources.scratch import Scratch

# Number of salt buckets per key, which also caps the rows per key compared in the second stage.
SALTS = 65_536


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, reducing the data sent for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = (ROW_NO,)
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order_by``."""
    return top_per_key(rows, keys, order_by, 1, "_position").drop("_position")


def mark_repeats(rows: DataFrame, key: Column, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` that is true if an earlier row has the same non-null key.

    All rows are kept, so no limit can be applied before the shuffle. To avoid skew, rows are first
    ranked within salt buckets, and only the first row of each bucket is ranked across the key.
    """
    is_first = f"row_number() OVER (PARTITION BY _key, _salt ORDER BY {ROW_NO}) = 1"
    salted = rows.withColumns(
        {"_key": key, "_salt": F.expr(f"pmod(hash({ROW_NO}), {SALTS})")}
    )
    first_rows_unsalted = salted.withColumn(
        "_salt", F.expr(f"IF(_key IS NOT NULL AND {is_first}, NULL, _salt)")
    )
    is_duplicate = F.expr(f"_key IS NOT NULL AND NOT (_salt IS NULL AND {is_first})")
    return first_rows_unsalted.withColumn(flag, is_duplicate).drop("_key", "_salt")


def mark_stored_repeats(
    rows: DataFrame, key: Column, flag: str, scratch: Scratch
) -> DataFrame:
    """Flag duplicates like ``mark_repeats``, but shuffle only the key and row number.

    ``rows`` must be cheap to read twice. Duplicate row numbers are stored as bitmaps, which stay
    compact enough to broadcast regardless of the duplicate rate.
    """
    keyed = rows.select(ROW_NO, key.alias("_key")).where("_key IS NOT NULL")
    duplicates = find_duplicate_key_rows(keyed, "_key").where(
        f"{ROW_NO} > first_row_no"
    )
    return IdSet.of(duplicates, F.col(ROW_NO), scratch).mark(rows, F.col(ROW_NO), flag)


def find_duplicate_keys(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return one row per non-null key that occurs more than once.

    The result includes ``n_sharing``, ``first_row_no`` and any additional ``aggregates``.
    """
    return (
        rows.groupBy(key)
        .agg(
            F.count(key).alias("n_sharing"),
            F.min(ROW_NO).alias("first_row_no"),
            *aggregates,
        )
        .where("n_sharing > 1")
    )


def find_duplicate_key_rows(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return all rows with a duplicate key, joined with the output of ``find_duplicate_keys``."""
    return splittable_join(rows, find_duplicate_keys(rows, key, *aggregates), key)


def find_key_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one record per row and key column whose value also occurs in another row.

    The columns are ``row_no``, the key's index ``key_no``, and the value's ``first_row_no``.
    """
    key_values = F.array(*(F.col(key).cast("string") for key in keys))
    exploded = rows.select(ROW_NO, F.posexplode(key_values).alias("key_no", "value"))
    keyed = exploded.withColumn("claim", F.expr("concat(key_no, ':', value)"))
    conflicts = find_duplicate_key_rows(keyed, "claim")
    return conflicts.selectExpr(ROW_NO, "bigint(key_no) AS key_no", "first_row_no")
