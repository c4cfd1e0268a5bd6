"""Atomically load all seven tables from staging into core."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import session_settings, map_concurrently
from orderlake.model import Table
from orderlake.operators.cleaning import converted_value
from orderlake.operators.fates import (
    FATE,
    LOADED,
    VIOLATIONS,
    explode_violations,
    is_deferred,
    is_loaded,
    is_rejected,
    quarantine_name,
    quarantine_schema,
    quarantined_rows,
)
from orderlake.operators.joins import union_all
from orderlake.plans.arrangement import publish_core
from orderlake.plans.totals import id_sum, row_counts
from orderlake.schema import LOAD_LEVELS, TABLES
from orderlake.shop import Shop, Source, Warehouse, open_shop
from orderlake.sources.layers import Draft, Layer, Snapshot
from orderlake.sources.scratch import COMPACT_CODEC, Scratch, target_or_scratch

_log = logging.getLogger(__name__)

CORE_SCHEMAS = {
    **{table.name: table.core_schema for table in TABLES},
    **{quarantine_name(table): quarantine_schema(table) for table in TABLES},
}
# Lets a task write loaded and excluded rows concurrently, without first sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class LoadCancelled(Exception):
    """Raised when a strict load encounters rejected rows. Nothing is published.

    Attributes:
        counts: The number of violations by table, column and rule.
        attempt: The unpublished snapshot. Its quarantine tables contain the rejected rows.
    """

    def __init__(self, counts: Mapping[tuple[str, str, str], int], attempt: Snapshot):
        lines = (
            f"  {t}.{column} {rule}: {n}"
            for (t, column, rule), n in sorted(counts.items())
        )
        super().__init__(
            "\n".join(["Load cancelled; core is unchanged. Violations:", *lines])
        )
        self.counts = dict(counts)
        self.attempt = attempt


def core_layer(spark: SparkSession, target: str | None) -> Layer:
    """Return the core layer of the ``target`` warehouse, or of a new one in scratch space."""
    return Warehouse(spark, target_or_scratch(spark, target)).core


def delivery_ledger_name(table: Table) -> str:
    """Return the name of the ledger of deliveries applied since the table's last full load."""
    return f"{table.name}_deliveries"


def lineage_ledger_name(table: Table) -> str:
    """Return the name of the streaming ledger that maps each core id to its staged source row."""
    return f"{table.name}_origins"


def write_table(shop: Shop, table: Table, draft: Draft) -> None:
    """Overwrite a core table and its quarantine, unless an earlier attempt already wrote them.

    Rows are converted, classified and written in a single pass. Excluded rows retain their raw
    strings instead of converted values. Valid rows with potentially duplicate keys are deferred
    during that pass and deduplicated afterwards.
    """

    def write() -> None:
        with Scratch(shop.spark, COMPACT_CODEC) as scratch:
            source = shop.with_id_sets(scratch, *table.depends_on)
            classified_df = source.judged(table, scratch, hold_rivals=True)
            should_load = F.when(~is_deferred(), is_loaded())
            deduplicate = partial(source.settled, table, scratch)
            excluded_df = draft.write_matching(
                table.name, classified_df, should_load, table.columns, deduplicate
            )
        draft.write(quarantine_name(table), quarantined_rows(excluded_df, table))

    draft.step([table.name, quarantine_name(table)], write)
    # Overwriting the table invalidates its merge and streaming ledgers.
    for ledger in (delivery_ledger_name(table), lineage_ledger_name(table)):
        draft.tables.pop(ledger, None)


def write_independent_tables(shop: Shop, tables: Sequence[Table], draft: Draft) -> Shop:
    """Write mutually independent tables concurrently and return a dataset backed by them."""
    with session_settings(shop.spark, _CONCURRENT_WRITERS_CONF), Scratch(
        shop.spark, COMPACT_CODEC
    ) as scratch:
        shop = shop.with_shared_parents(scratch, tables)
        map_concurrently(shop.spark, partial(write_table, shop, draft=draft), tables)
    return shop.with_stored({table: draft.table(table.name) for table in tables})


def write_missing_tables(shop: Shop, layer: Layer, *tables: Table) -> Shop:
    """Write any ``tables`` missing from the layer and return a dataset that reads them from it."""
    draft = layer.draft()
    missing = [table for table in tables if table.name not in draft.tables]

    def write(source: Shop, table: Table) -> None:
        draft.write(table.name, source.core(table))

    for level in LOAD_LEVELS:
        map_concurrently(
            shop.spark, partial(write, shop), [t for t in level if t in missing]
        )
        shop = shop.with_stored({t: draft.table(t.name) for t in level if t in tables})
    if missing:
        publish_core(draft, **shop.origin_notes(draft, missing))
    return shop


def log_progress(table: Table) -> None:
    """Log that a table has been written."""
    _log.info("Wrote %s", table.name)


def load_core(
    shop: Shop,
    layer: Layer,
    strict: bool = True,
    on_written: Callable[[Table], None] = log_progress,
) -> Snapshot:
    """Overwrite core and its quarantine with the shop's staged rows, in dependency order.

    A ``strict`` load raises LoadCancelled if any row is rejected. An interrupted or cancelled load
    leaves its completed tables unpublished in the layer, and the next load of identical staged
    data resumes from them. ``on_written`` is called for each completed table.
    """
    layer.create(CORE_SCHEMAS)
    draft = layer.draft(_resume_key(shop))
    for level in LOAD_LEVELS:
        shop = write_independent_tables(shop, level, draft)
        for table in level:
            on_written(table)
    if strict and (counts := violation_counts(draft)):
        raise LoadCancelled(counts, draft)
    return publish_core(draft, **shop.origin_notes(draft))


def read_quarantine(core: Snapshot) -> DataFrame:
    """Return a load's quarantined rows as ``table_name``, ``fate``, ``violations`` and ``id``."""
    return union_all(
        core.table(quarantine_name(table)).select(
            "table_name",
            FATE,
            VIOLATIONS,
            converted_value(table, table.key).alias("id"),
        )
        for table in TABLES
    )


def violation_counts(core: Snapshot) -> dict[tuple[str, str, str], int]:
    """Count violations by table, column and rule. Collects at most one entry per rule."""
    violations_df = explode_violations(read_quarantine(core), "table_name")
    counts_df = violations_df.groupBy("table_name", "column_name", "rule_name").count()
    return {(table, column, rule): n for table, column, rule, n in counts_df.collect()}


def log_cancellation(cancelled: LoadCancelled) -> None:
    """Log a cancelled load with its violation counts per rule."""
    _log.warning("%s", cancelled)


def migrate_staging_to_core(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_cancelled: Callable[[LoadCancelled], None] = log_cancellation,
) -> DataFrame:
    """Run a strict load and return per-table row counts, whether or not it succeeds.

    Any rejected row cancels the entire load. In that case ``published`` is false, and
    ``on_cancelled`` is called with the exception, which holds the violation counts per rule.
    """
    shop = open_shop(spark, source, newest_staging=True)
    layer = core_layer(spark, target)
    try:
        attempt, published = load_core(shop, layer), True
    except LoadCancelled as cancelled:
        on_cancelled(cancelled)
        attempt, published = cancelled.attempt, False

    quarantine_counts_df = (
        read_quarantine(attempt)
        .groupBy("table_name")
        .agg(
            F.count_if(~is_rejected()).alias("n_dropped"),
            F.count_if(is_rejected()).alias("n_refused"),
        )
    )
    return (
        row_counts(attempt, "n_loaded")
        .join(row_counts(layer.snapshot(), "n_visible"), "table_name")
        .join(quarantine_counts_df, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            F.expr("n_loaded + n_dropped + n_refused").alias("n_staged"),
            "n_dropped",
            "n_refused",
            F.lit(published).alias("published"),
            "n_visible",
        )
    )


def migrate_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run a non-strict load that publishes valid rows and quarantines the rest.

    Returns the row count and id sum of the stored data by table and load outcome (``fate``).
    """
    shop = open_shop(spark, source, newest_staging=True)
    core = load_core(shop, core_layer(spark, target), strict=False)
    loaded_dfs = (
        core.table(table.name).select(
            F.lit(table.name).alias("table_name"),
            F.lit(LOADED).alias(FATE),
            F.col(table.key).alias("id"),
        )
        for table in TABLES
    )
    df = union_all([read_quarantine(core).drop(VIOLATIONS), *loaded_dfs])
    return df.groupBy("table_name", FATE).agg(
        F.count("*").alias("n_rows"), id_sum(F.col("id"))
    )


def _resume_key(shop: Shop) -> str | None:
    """Hash the input fingerprint and table definitions so only an identical load can resume."""
    if shop.fingerprint is None:
        return None
    definitions = [
        (
            [field.value_sql(shop.zone) for field in table.fields],
            table.rules,
            table.alternate_keys,
        )
        for table in TABLES
    ]
    return hashlib.sha256(f"{shop.fingerprint()} {definitions}".encode()).hexdigest()[
        :32
    ]
