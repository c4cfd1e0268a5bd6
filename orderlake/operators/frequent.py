"""Find a column's most frequent values (heavy hitters) without shuffling the full column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return values whose relative frequency reaches ``support``, with their ``count``.

    Nulls are ignored, and ``n_values`` is the total non-null count. The first scan builds a sketch
    of at most ``2 / support`` candidates with no false negatives; the second counts only those.
    Values down to 75% of ``support`` are kept so that rounding cannot drop one on the threshold.
    """
    values = df.select(column).where(F.isnotnull(column))
    sketch = values.stat.freqItems([column], support / 2)
    candidates = sketch.select(F.explode(sketch.columns[0]).alias("candidate"))
    counts = (
        values.join(
            F.broadcast(candidates), F.col(column) == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias(column))
        .count()
    )
    # ``counts`` has one row per candidate, plus one null-keyed row for all other values.
    counts_with_total = counts.agg(
        F.collect_list(F.struct(column, "count")).alias("counts"),
        F.sum("count").alias("n_values"),
    )
    is_frequent = F.isnotnull(column) & (
        F.col("count") >= 0.75 * support * F.col("n_values")
    )
    return counts_with_total.select(F.inline("counts"), "n_values").where(is_frequent)
