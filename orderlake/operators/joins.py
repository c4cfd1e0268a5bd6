"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sql_text import quoted


def splittable_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can split.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Deduplicating or aggregating an input on the join
    key silently disables this optimization. Joining on ``greatest(key, key)``, which equals the key
    but does not count as the same partitioning, meets both conditions. Spark can still broadcast a
    small input. The result keeps the left side's key columns.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = " AND ".join(
        f"{_rekey_expr(key)} = {_rekey_expr(alias)}"
        for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def _rekey_expr(column: str) -> str:
    return f"greatest({quoted(column)}, {quoted(column)})"


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key exists in ``other``. Rows with a null key are dropped."""
    return splittable_join(df, other.select(key), key, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key does not exist in ``other``. Rows with a null key are kept."""
    return splittable_join(df, other.select(key), key, "left_anti")


def null_aware_anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter with SQL ``key NOT IN (other)`` semantics. ``other`` must not contain null keys.

    Rows with a null key are returned only if ``other`` is empty. Spark's built-in ``NOT IN``
    broadcasts ``other`` regardless of its size.
    """
    return anti_join(df, other, key).where(F.isnotnull(key) | ~other.exists())


def mark_matched(df: DataFrame, other: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column ``flag`` for key matches in ``other``, whose keys must be unique."""
    lookup = other.select(key, F.lit(True).alias(flag))
    return splittable_join(df, lookup, key, "left").withColumn(flag, F.isnotnull(flag))


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
