"""Helpers for concurrent execution, parallelism tuning and per-job session settings."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20
# Below this much compressed text, task startup takes longer than parsing.
_MIN_TASK_BYTES = 128 << 10


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, raising the first failure once all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently."""
    return run_concurrently(spark, *(partial(job, item) for item in items))


def shuffle_width(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame (total file size for a plain scan)."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def requires_shuffle(rows: DataFrame) -> bool:
    """Return whether the physical plan has an exchange, which makes recomputation expensive."""
    return "Exchange" in rows._jdf.queryExecution().executedPlan().toString()


def broadcast_if_small(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its files total at most ``max_bytes``."""
    return df.hint("broadcast") if estimated_bytes(df) <= max_bytes else df


def repartition_if_small(rows: DataFrame, partition_key: str) -> DataFrame:
    """Repartition an input with too few splits so that expensive parsing uses the idle cores.

    An input already large enough to occupy half of the cores is returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimated_bytes(rows)
    n_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    n_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        rows.repartition(n_partitions, partition_key)
        if n_partitions > 2 * n_splits
        else rows
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings that have no equivalent reader or writer option."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
