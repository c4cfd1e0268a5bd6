"""SparkSession setup."""

from pyspark.sql import SparkSession

# Session settings do not affect results. The first three speed up joins on skewed keys.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loading seven tables generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session on ``cores`` local threads, or on the ``spark-submit`` master by default."""
    builder = SparkSession.builder.appName("orderlake")
    if cores:
        local_settings = {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
        }
        builder = builder.master(f"local[{cores}]").config(map=local_settings)
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()
