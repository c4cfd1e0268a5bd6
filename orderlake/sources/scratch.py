"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# On order data, produces files about a third smaller than the default codec.
COMPACT_CODEC = "zstd"


class Scratch:
    """A private temporary directory under the shared ``spark.checkpoint.dir``.

    It is deleted when the application exits or, if used as a context manager, when the block does.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        base_dir = _get_checkpoint_dir(spark)
        self._folder = FileSystemClient(spark, base_dir).temporary_folder(
            base_dir, "orderlake"
        )
        self.path = self._folder.path

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back to truncate lineage and give Spark accurate size stats."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=self._compression)
        return self._spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in scratch storage until the application exits."""
    return Scratch(df.sparkSession).keep(df)


def target_or_scratch(spark: SparkSession, target: str | None) -> str:
    """Return a job's output path: ``target`` if set, or a new scratch directory for a trial run."""
    return target or Scratch(spark).path


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )
