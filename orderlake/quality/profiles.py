"""Data profiling for exports: exact and approximate column statistics."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import repartition_if_small
from orderlake.functions.sql_text import sql_literal
from orderlake.model import ROW_NO, Table
from orderlake.operators.cleaning import convert_rows
from orderlake.operators.frequent import frequent_values
from orderlake.operators.joins import union_all
from orderlake.schema import PAYMENTS, TABLES
from orderlake.shop import Shop, Source, open_shop

# Distinct counts use HyperLogLog sketches with 2**14 registers, for a standard error below 1%.
SKETCH_BITS = 14


def staging_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an exact profile of the raw values in every staged column.

    Reports null, blank, padded and distinct counts, the maximum length and the most frequent
    value. All metrics are derived from a single count per distinct value.
    """
    shop = open_shop(spark, source)
    columns = [(table, column) for table in TABLES for column in table.columns]
    unpivoted_df = union_all(
        repartition_if_small(shop.staged(table), ROW_NO)
        .select(F.posexplode(F.array(*table.columns)))
        .selectExpr(
            f"pos + {columns.index((table, table.key))} AS column_id", "col AS value"
        )
        for table in TABLES
    )
    profiles = (
        unpivoted_df.groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS n_null"),
            F.expr("sum(count) FILTER (WHERE trim(value) = '') AS n_blank"),
            F.expr(
                "sum(count) FILTER (WHERE trim(value) NOT IN ('', value)) AS n_padded"
            ),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_chars"),
            F.expr(
                "min((-count, value)) FILTER (WHERE value IS NOT NULL).value AS top_value"
            ),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
        )
    )
    # Left join from the declared columns so that columns of empty tables still get a row.
    names = ", ".join(
        f"({sql_literal(table.name)}, {sql_literal(column)})"
        for table, column in columns
    )
    columns_df = spark.sql(f"SELECT posexplode(array({names}))").selectExpr(
        "pos AS column_id", "col.col1 AS table_name", "col.col2 AS column_name"
    )
    count_cols = ["n_rows", "n_null", "n_blank", "n_padded", "n_distinct", "top_count"]
    return (
        columns_df.join(profiles, "column_id", "left")
        .drop("column_id")
        .fillna(0, count_cols)
    )


def staged_text_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, nulls, empty strings and characters in each staged column.

    These control totals verify that text was transferred intact, without shuffling the rows.
    """

    def build_totals_sql(table: Table, column: str) -> str:
        return f"""
            {table.columns.index(column) + 1} AS column_no,
            count(*) AS n_rows,
            count(*) - count({column}) AS n_null,
            count_if({column} = '') AS n_empty,
            coalesce(sum(length({column})), 0) AS n_chars"""

    return _aggregate_per_column(open_shop(spark, source), build_totals_sql)


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Return the non-null count and approximate distinct count of each staged column.

    Scans the data once and shuffles only fixed-size sketches.
    """

    def build_cardinality_sql(table: Table, column: str) -> str:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"count({column}) AS n_values, hll_sketch_estimate({sketch}) AS approx_distinct"

    return _aggregate_per_column(open_shop(spark, source), build_cardinality_sql)


def approx_amount_quantiles(
    spark: SparkSession,
    source: Source,
    percents: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of approved payment amounts per currency and method, to set thresholds.

    Each result is an observed amount with a rank error of at most the group size divided by
    ``accuracy``.
    """
    approved_df = (
        open_shop(spark, source).core(PAYMENTS).where("payment_status = 'approved'")
    )
    group_stats = approved_df.groupBy("currency", "method").agg(
        F.count("*").alias("n_payments"),
        F.percentile_approx("amount", [pct / 100 for pct in percents], accuracy).alias(
            "amounts"
        ),
    )
    percentile_pairs = F.arrays_zip(F.lit(list(percents)), "amounts")
    exploded_df = group_stats.select(
        "*", F.inline(percentile_pairs).alias("pct", "amount")
    )
    return exploded_df.select("currency", "method", "pct", "n_payments", "amount")


def approx_hot_foreign_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Return foreign key values that account for at least ``share`` of a staged column.

    These hot keys cause join skew. Keys slightly below the threshold may also be included.
    """
    shop = open_shop(spark, source)
    return union_all(
        frequent_values(
            convert_rows(shop.staged(table), table, [parent.key]), parent.key, share
        ).select(
            F.lit(table.name).alias("table_name"),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("key_value"),
            F.col("count").alias("approx_count"),
            "n_values",
        )
        for table in TABLES
        for parent in table.depends_on
    )


def _aggregate_per_column(
    shop: Shop, agg_sql: Callable[[Table, str], str]
) -> DataFrame:
    """Return one row per staged column, with the SQL aggregates that ``agg_sql`` builds for it."""

    def aggregate_table(table: Table) -> DataFrame:
        structs_sql = ", ".join(
            f"struct({sql_literal(column)} AS column_name, {agg_sql(table, column)})"
            for column in table.columns
        )
        agg_df = shop.staged(table).selectExpr(f"array({structs_sql}) AS columns")
        return agg_df.selectExpr(
            f"{sql_literal(table.name)} AS table_name", "inline(columns)"
        )

    return union_all(map(aggregate_table, TABLES))
