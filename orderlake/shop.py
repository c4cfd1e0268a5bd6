"""Data access for jobs: the raw staging tables and the core tables derived from them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.model import Table
from orderlake.operators.fates import (
    classify_rows,
    filter_loadable_rows,
    resolve_deferred_rows,
)
from orderlake.operators.id_sets import IdSet
from orderlake.operators.joins import splittable_join
from orderlake.schema import LOAD_LEVELS, ORDERS, TABLES
from orderlake.sources.landing import LandingZone
from orderlake.sources.layers import Layer, Snapshot
from orderlake.sources.scratch import Scratch, materialize

# Core snapshot metadata keys for each table's source staging version and the load's time zone.
_STAGING_VERSIONS_KEY = "staging_versions"
_TIME_ZONE_KEY = "zone"


@dataclass(frozen=True)
class Shop:
    """The staging and core tables of a single load.

    A core table that is not in ``stored`` is derived from staging by the job that requests it.

    Attributes:
        staged: Returns the staged rows of a table.
        stored: Core tables that are already materialized.
        zone: Time zone used to interpret the status history's local timestamps.
        fingerprint: Returns a string that changes whenever the staged rows do, if available.
        staging: The published snapshot that each table's staged rows are read from, if any.
        by_order: Stored tables that are co-bucketed by order ID.
        id_sets: Precomputed sets of loaded IDs, for the tables that have one.
    """

    spark: SparkSession
    staged: Callable[[Table], DataFrame]
    stored: Mapping[Table, DataFrame] = field(default_factory=dict)
    zone: str = "UTC"
    fingerprint: Callable[[], str] | None = None
    staging: Mapping[Table, Snapshot] = field(default_factory=dict)
    by_order: frozenset[Table] = frozenset()
    id_sets: Mapping[Table, IdSet] = field(default_factory=dict)

    @classmethod
    def from_landing(cls, spark: SparkSession, folder: str, zone: str = "UTC") -> Shop:
        """Create a dataset from the exports in a landing folder."""
        landing = LandingZone(spark, folder)
        fingerprint = partial(landing.fingerprint, TABLES)
        return cls(spark, landing.export, zone=zone, fingerprint=fingerprint)

    @classmethod
    def from_snapshots(
        cls,
        staging: Snapshot | Mapping[Table, Snapshot],
        core: Snapshot | None = None,
        zone: str = "UTC",
    ) -> Shop:
        """Create a dataset from a staging snapshot (or one per table) and, optionally, its core."""
        sources = (
            dict.fromkeys(TABLES, staging) if isinstance(staging, Snapshot) else staging
        )
        stored = [table for table in TABLES if core and table.name in core.tables]
        return cls(
            sources[ORDERS].layer.spark,
            staged=lambda table: sources[table].table(table.name),
            stored={table: core.table(table.name) for table in stored},
            zone=zone,
            fingerprint=lambda: str(
                [list(sources[t].tables[t.name].parts) for t in TABLES]
            ),
            staging=sources,
            by_order=frozenset(
                t for t in stored if core.tables[t.name].bucket_by == ORDERS.key
            ),
        )

    def core(self, table: Table, *ancestors: Table) -> DataFrame:
        """Return the loaded, typed rows of a table.

        Each table in ``ancestors`` adds a struct column of the same name with the row reached
        through the foreign keys: ``core(PAYMENTS, CUSTOMERS)`` has ``customers.city``. When core is
        derived from staging, the joins that drop orphans supply these, so no extra join is needed.
        """
        if table not in self.stored:
            lookups = {
                parent: self._link(parent, ancestors) for parent in table.depends_on
            }
            return filter_loadable_rows(self.staged(table), table, lookups, self.zone)
        df = self.stored[table]
        for parent in table.depends_on:
            if parent.lineage.isdisjoint(ancestors):
                continue
            if self.by_order.issuperset((table, parent)):
                df = self._with_bucketed_order(df, table, ancestors)
            else:
                df = splittable_join(df, self._link(parent, ancestors), parent.key)
        return df

    def join_on_order(
        self, left: DataFrame, right: DataFrame, *tables: Table
    ) -> DataFrame:
        """Inner join on order ID, as a bucketed join if all source ``tables`` are co-bucketed."""
        if self.by_order.issuperset(tables):
            return left.join(right, ORDERS.key).select(
                *dict.fromkeys(left.columns + right.columns)
            )
        return splittable_join(left, right, ORDERS.key)

    def judged(
        self, table: Table, scratch: Scratch | None = None, hold_rivals: bool = False
    ) -> DataFrame:
        """Return every staged row, converted, with its load outcome from ``classify_rows``."""
        referenced = self._referenced(table, scratch)
        return classify_rows(
            self.staged(table), table, referenced, self.zone, scratch, hold_rivals
        )

    def settled(
        self, table: Table, scratch: Scratch, deferred_df: DataFrame
    ) -> DataFrame:
        """Assign load outcomes to rows deferred by ``judged``, using ``resolve_deferred_rows``."""
        return resolve_deferred_rows(
            deferred_df, table, self._referenced(table, scratch), scratch
        )

    def keeping(self, *tables: Table) -> Shop:
        """Return the dataset with these core tables materialized, for jobs that reuse them."""
        shop = self
        for level in LOAD_LEVELS:
            missing = [
                table for table in level if table in tables and table not in self.stored
            ]
            materialized = map_concurrently(self.spark, shop._materialize, missing)
            shop = shop.with_stored(dict(zip(missing, materialized, strict=True)))
        return shop

    def with_stored(self, tables: Mapping[Table, DataFrame]) -> Shop:
        """Return a copy that uses the given DataFrames as stored core tables."""
        stored = {**self.stored, **tables}
        return replace(
            self, stored=stored, by_order=self.by_order - set(tables), id_sets={}
        )

    def with_id_sets(self, scratch: Scratch, *tables: Table) -> Shop:
        """Return a copy with sets of these tables' loaded IDs, valid while ``scratch`` is open."""

        def build_id_set(table: Table) -> IdSet:
            return IdSet.of(self.core(table), F.col(table.key), scratch)

        missing = [table for table in tables if table not in self.id_sets]
        id_sets = dict(
            zip(
                missing,
                map_concurrently(self.spark, build_id_set, missing),
                strict=True,
            )
        )
        return replace(self, id_sets={**self.id_sets, **id_sets})

    def with_shared_parents(self, scratch: Scratch, tables: Iterable[Table]) -> Shop:
        """Apply ``with_id_sets`` to the dependencies shared by two or more of ``tables``."""
        ref_counts = Counter(parent for table in tables for parent in table.depends_on)
        return self.with_id_sets(
            scratch, *(parent for parent, n in ref_counts.items() if n > 1)
        )

    def staging_version(self, table: Table, core: Layer) -> int | None:
        """Return a table's staging version if it is staged in the same warehouse as ``core``."""
        snapshot = self.staging.get(table)
        same_warehouse = snapshot and dirname(snapshot.layer.root) == dirname(core.root)
        return snapshot.version if same_warehouse else None

    def origin_notes(self, core: Snapshot, tables: Iterable[Table] = TABLES) -> dict:
        """Build the lineage metadata that readers use to find each table's staging version."""
        versions = {
            table.name: self.staging_version(table, core.layer) for table in tables
        }
        recorded = core.notes.get(_STAGING_VERSIONS_KEY, {})
        return {_STAGING_VERSIONS_KEY: recorded | versions, _TIME_ZONE_KEY: self.zone}

    def _referenced(
        self, table: Table, scratch: Scratch | None
    ) -> dict[Table, DataFrame | IdSet]:
        """Return the core tables or ID sets for foreign key checks. ID sets require ``scratch``."""
        id_sets = self.id_sets if scratch else {}
        return {
            parent: id_sets.get(parent) or self.core(parent)
            for parent in table.depends_on
        }

    def _materialize(self, table: Table) -> DataFrame:
        return materialize(self.core(table))

    def _with_bucketed_order(
        self, df: DataFrame, table: Table, ancestors: tuple[Table, ...]
    ) -> DataFrame:
        """Join orders before customers, because the customer join does not preserve bucketing."""
        df = self.join_on_order(df, self._link(ORDERS, (ORDERS,)), table, ORDERS)
        if (parent := ORDERS.parent) in ancestors:
            keyed_df = df.withColumn(parent.key, F.col(ORDERS.name)[parent.key])
            joined_df = splittable_join(
                keyed_df, self._link(parent, ancestors), parent.key
            )
            df = joined_df.drop(parent.key)
        return df if ORDERS in ancestors else df.drop(ORDERS.name)

    def _link(self, table: Table, ancestors: tuple[Table, ...]) -> DataFrame:
        """Select a table's key and a struct per requested table in its lineage, itself included."""
        df = self.core(table, *ancestors)
        ancestor_columns = [
            column for column in df.columns if column not in table.columns
        ]
        if table in ancestors:
            ancestor_columns.append(
                f"struct({', '.join(table.columns)}) AS {table.name}"
            )
        return df.selectExpr(table.key, *ancestor_columns)


class Warehouse:
    """A folder with a ``staging`` and a ``core`` layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.staging = Layer(spark, f"{root}/staging")
        self.core = Layer(spark, f"{root}/core")

    def shop(self, newest_staging: bool = False) -> Shop:
        """Open the latest core snapshot with the staging version each table was loaded from.

        Uses the latest staging version if ``newest_staging`` is set or none was recorded.
        """
        core = self.core.snapshot()
        versions = self._staging_versions({} if newest_staging else core.notes)
        snapshots = {
            version: self.staging.snapshot(version)
            for version in set(versions.values())
        }
        staging = {table: snapshots[version] for table, version in versions.items()}
        return Shop.from_snapshots(staging, core, core.notes.get(_TIME_ZONE_KEY, "UTC"))

    def unused_folders(self) -> list[str]:
        """Return data folders not referenced by the latest load or any later version."""
        core = self.core.snapshot()
        oldest_staging = min(self._staging_versions(core.notes).values())
        return self.staging.unused_folders(oldest_staging) + self.core.unused_folders(
            core.version
        )

    def _staging_versions(self, metadata: dict) -> dict[Table, int]:
        recorded = metadata.get(_STAGING_VERSIONS_KEY, {})
        latest = self.staging.latest_version()
        return {table: recorded.get(table.name) or latest for table in TABLES}


# Job input: a warehouse folder, a landing folder or an existing Shop.
Source = str | Shop


def open_shop(
    spark: SparkSession, source: Source, newest_staging: bool = False
) -> Shop:
    """Resolve a job's ``source`` argument to a ``Shop``.

    Reports need the staging versions that core was loaded from; loads set ``newest_staging``.
    """
    if isinstance(source, Shop):
        return source
    warehouse = Warehouse(spark, source)
    if warehouse.staging.latest_version() or warehouse.core.latest_version():
        return warehouse.shop(newest_staging)
    return Shop.from_landing(spark, source)
