"""Test helpers for comparing results and inspecting query plans."""

from collections import Counter
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderlake import crosscheck
from orderlake.execution import requires_shuffle, session_settings
from orderlake.sources.layers import Draft
from orderlake.sources.scratch import Scratch

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def plain(value):
    """Normalize a value to tuples, naive UTC datetimes and rounded floats for comparison."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return Counter(map(plain, selected_df.toArrow().to_pylist()))


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    pairs = list(collect_rows(df, key, value).elements())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def create_df(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    table = pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows])
    return spark.createDataFrame(table).repartition(3)


def run_duckdb_statement(landing_dir: str, statement: str) -> tuple[list[str], Counter]:
    """Run a DuckDB statement against a landing directory and return column names and rows."""
    with duckdb.connect() as connection:
        for path in [
            *Path(landing_dir).glob("raw_*.parquet"),
            Path(landing_dir, "export_files.parquet"),
        ]:
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return result.columns, Counter(map(plain, result.fetchall()))


def fetch_sql_rows(landing_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may reference the load steps."""
    return list(
        run_duckdb_statement(landing_dir, crosscheck.expand_query(query))[1].elements()
    )


def assert_matches_sql(result_df: DataFrame, job: Callable, landing_dir: str) -> int:
    """Assert that a result matches the job's reference SQL and return the row count."""
    columns, expected = run_duckdb_statement(landing_dir, crosscheck.statement(job))
    actual = collect_rows(result_df)
    assert result_df.columns == columns
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (unexpected[:3], missing[:3]) == ([], [])
    return actual.total()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def sum_plan_metric(df: DataFrame, metric: str, node_prefix: str = "") -> int:
    """Execute a DataFrame and sum a metric over nodes whose name starts with ``node_prefix``."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        is_match = node.nodeName().startswith(node_prefix) and node.metrics().contains(
            metric
        )
        value = node.metrics().apply(metric).value() if is_match else 0
        return value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Count rows shuffled for all DataFrames a job stores or returns, with auto-broadcast off."""
    counts = []
    original_keep = Scratch.keep
    original_write_part = Draft._write_part

    def record_shuffle(df: DataFrame) -> DataFrame:
        if requires_shuffle(df):
            counts.append(sum_plan_metric(df, "shuffleRecordsWritten"))
        return df

    def write_part_spy(draft: Draft, name: str, df: DataFrame, **options) -> str:
        return original_write_part(draft, name, record_shuffle(df), **options)

    with (
        session_settings(spark, NO_BROADCAST_CONF),
        patch.object(
            Scratch,
            "keep",
            lambda scratch, df: original_keep(scratch, record_shuffle(df)),
        ),
        patch.object(Draft, "_write_part", write_part_spy),
    ):
        record_shuffle(job())
    return sum(counts)


def get_scanned_paths(job: Callable[[], object]) -> list[str]:
    """Return the path of each file scan in the plans of all DataFrames a job stores or returns."""
    paths = []
    original_keep = Scratch.keep
    original_write_part = Draft._write_part

    def record_scans(df: DataFrame) -> DataFrame:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                paths.append(leaf.relation().location().rootPaths().mkString(" "))
        return df

    def write_part_spy(draft: Draft, name: str, df: DataFrame, **options) -> str:
        return original_write_part(draft, name, record_scans(df), **options)

    with (
        patch.object(
            Scratch,
            "keep",
            lambda scratch, df: original_keep(scratch, record_scans(df)),
        ),
        patch.object(Draft, "_write_part", write_part_spy),
    ):
        if isinstance(result := job(), DataFrame):
            record_scans(result)
    return paths
