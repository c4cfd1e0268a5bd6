"""Versioned Parquet tables with atomic multi-table commits.

A *layer* is a directory of tables. Writers stage a *draft* in new directories under ``data/``,
then publish it by creating a manifest, ``versions/<number>.json``, that lists every table's
directories. Readers load the latest manifest once and get an immutable *snapshot*.
Nothing is overwritten or deleted, so a failed write cannot affect readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.sql_text import sql_literal, quoted
from orderlake.operators.dedupe import first_per_key
from orderlake.operators.joins import union_all
from orderlake.sources.files import FileSystemClient
from orderlake.sources.scratch import COMPACT_CODEC

# Compact a table's newest parts when an append or upsert exceeds this part count.
MAX_PARTS = 16
# Bucketed writes are partitioned by this column if it is present. It is hidden from readers.
PARTITION_COLUMN = "subfolder"
# The value Spark uses in a partition directory's name when the partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentPublish(RuntimeError):
    """Another writer published to the layer after this draft was created."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata. ``parts`` are data directories relative to the layer root, oldest first.

    If ``key`` is set, a row in a later part replaces the earlier row with the same key.
    """

    schema: str
    parts: Sequence[str] = ()
    key: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int | None = None
    has_folders: bool = False


class Snapshot:
    """A layer's tables as of one version. ``notes`` holds the writer's commit metadata."""

    def __init__(
        self, layer: Layer, version: int, tables: Mapping[str, StoredTable], notes: dict
    ):
        self.layer = layer
        self.version = version
        self.tables = dict(tables)
        self.notes = dict(notes)

    def table(self, name: str, by_bucket: bool = True) -> DataFrame:
        """Read a table. Disable ``by_bucket`` to split large buckets across multiple tasks."""
        if name not in self.tables:
            raise LookupError(f"{self.layer.root} has no table {name}")
        stored = self.tables[name]
        return (
            self._read_bucketed(stored)
            if stored.bucket_by and by_bucket
            else self._read(stored)
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Look up rows by the table's unique key, given distinct key values in ``keys``.

        Parts are filtered before deduplication, so looking up a few rows never shuffles the
        whole table.
        """
        stored = self.tables[name]
        matches = self._numbered(stored, stored.parts).join(
            keys, keys.columns, "left_semi"
        )
        return _latest_per_key(matches, keys.columns, len(stored.parts))

    def _read(self, stored: StoredTable) -> DataFrame:
        if not stored.key or len(stored.parts) < 2:
            return self._scan(stored.schema, stored.parts)
        base, *deltas = stored.parts
        changes = self._numbered(stored, deltas)
        unchanged = self._scan(stored.schema, [base]).join(
            changes, list(stored.key), "left_anti"
        )
        return _latest_per_key(changes, stored.key, len(deltas)).unionByName(unchanged)

    def _numbered(self, stored: StoredTable, parts: Sequence[str]) -> DataFrame:
        scans = [self._scan(stored.schema, [part]) for part in parts]
        scans = scans or [self._scan(stored.schema, [])]
        return union_all(
            scan.withColumn("_part", F.lit(i)) for i, scan in enumerate(scans)
        )

    def _scan(self, schema: str, parts: Sequence[str]) -> DataFrame:
        spark = self.layer.spark
        if not parts:
            return spark.range(0).selectExpr(
                f"inline(array(CAST(NULL AS struct<{schema}>)))"
            )
        reader = spark.read.schema(schema).option("recursiveFileLookup", len(parts) > 1)
        return reader.parquet(*map(self.layer.path, parts)).drop(PARTITION_COLUMN)

    def _read_bucketed(self, stored: StoredTable) -> DataFrame:
        """Read via the catalog, which Spark needs for bucketing. Register the table if missing."""
        (part,) = stored.parts
        spark = self.layer.spark
        name = _catalog_name(part)
        key = quoted(stored.bucket_by)
        if not spark.catalog.tableExists(name):
            partition_clause = (
                f"PARTITIONED BY ({PARTITION_COLUMN} string)"
                if stored.has_folders
                else ""
            )
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({stored.schema}) USING parquet {partition_clause}"
                f" CLUSTERED BY ({key}) SORTED BY ({key}) INTO {stored.buckets} BUCKETS"
                f" LOCATION {sql_literal(self.layer.path(part))}"
            )
            if partition_clause:
                spark.catalog.recoverPartitions(name)
        return spark.table(name).drop(PARTITION_COLUMN)


class Draft(Snapshot):
    """The uncommitted next version of a layer. Only the draft sees its writes until ``publish``.

    Unmodified tables are carried over. Different tables may be written from
    different threads.
    """

    def __init__(self, base: Snapshot, resume_key: str | None = None):
        super().__init__(base.layer, base.version + 1, base.tables, base.notes)
        self._folder = f"data/{self.version:012d}-{resume_key or uuid.uuid4().hex}"
        self._resumable = resume_key is not None

    def write(self, name: str, df: DataFrame, **options) -> None:
        """Overwrite a table. ``options``, such as ``partitionBy``, are passed to the writer."""
        part = self._write_part(name, df, **options)
        self.tables[name] = StoredTable(schema_ddl(df), [part])

    def write_matching(
        self,
        name: str,
        df: DataFrame,
        condition: Column,
        columns: Sequence[str],
        resolver: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``columns`` of the rows that match ``condition``.

        The remaining columns of the unmatched rows are written in the same pass and returned.
        Rows whose condition is null are written with all columns. If there are any, they are read
        back and passed to ``resolver``, whose output is partitioned the same way in their place.
        """
        matched_parts, unmatched_parts, null_parts = self._sort_out(
            name, df, condition, columns
        )
        if null_parts and resolver:
            resolved = resolver(self._scan(schema_ddl(df), null_parts))
            extra_matched, extra_unmatched, _ = self._sort_out(
                name, resolved, condition, columns
            )
            matched_parts = matched_parts + extra_matched
            unmatched_parts = unmatched_parts + extra_unmatched
        self.tables[name] = StoredTable(schema_ddl(df.select(*columns)), matched_parts)
        return self._scan(schema_ddl(df.drop(*columns)), unmatched_parts)

    def write_bucketed(self, name: str, df: DataFrame, key: str, buckets: int) -> None:
        """Overwrite a table, bucketed and sorted by ``key``."""
        part = self._new_part(name)
        partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []
        writer = df.write.partitionBy(partition_cols).bucketBy(buckets, key).sortBy(key)
        writer.saveAsTable(
            _catalog_name(part), format="parquet", path=self.layer.path(part)
        )
        schema = schema_ddl(df.drop(PARTITION_COLUMN))
        self.tables[name] = StoredTable(
            schema, [part], (), key, buckets, bool(partition_cols)
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table without rewriting it, and return them as stored.

        Columns outside the table's schema are returned too, but are hidden from readers. A
        bucketed table loses its bucketing.
        """
        return self._extend(name, self.tables[name], df)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Like ``append``, but each row replaces any existing row with the same key.

        Keys must be unique and non-null, both in the table and in ``df``.
        """
        return self._extend(name, replace(self.tables[name], key=list(key)), df)

    def step(self, names: Sequence[str], write_fn: Callable[[], None]) -> None:
        """Run ``write_fn`` to write these tables, unless a previous attempt completed the step."""
        marker_path = self.layer.path(f"{self._folder}/finished/{'+'.join(names)}.json")
        if self._resumable and self.layer.files.exists(marker_path):
            self.tables.update(
                _deserialize_tables(json.loads(self.layer.files.read_text(marker_path)))
            )
            return
        write_fn()
        if self._resumable:
            self.layer.files.create_text(marker_path, json.dumps(self._encoded(names)))

    def publish(self, **notes) -> Snapshot:
        """Commit the draft atomically and return the new snapshot."""
        self.notes.update(notes)
        manifest = json.dumps(
            {"tables": self._encoded(self.tables), "notes": self.notes}, indent=1
        )
        try:
            self.layer.files.create_text(
                self.layer.manifest_path(self.version), manifest
            )
        except FileExistsError as exc:
            raise ConcurrentPublish(
                f"{self.layer.root} has a version {self.version}"
            ) from exc
        return Snapshot(self.layer, self.version, self.tables, self.notes)

    def _encoded(self, names: Iterable[str]) -> dict[str, dict]:
        return {name: asdict(self.tables[name]) for name in names}

    def _sort_out(
        self, name: str, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> list[list[str]]:
        """Write rows partitioned by ``condition`` and return the true, false and null parts."""
        is_match = F.col("kept")
        is_null = F.isnull("kept")
        masked_cols = {
            c: F.when(is_null | (is_match == (c in columns)), df[c]) for c in df.columns
        }
        flagged = df.withColumn("kept", condition).withColumns(masked_cols)
        part = self._write_part(name, flagged, partitionBy="kept")
        partition_dirs = (
            f"{part}/kept={value}" for value in ("true", "false", _NULL_PARTITION)
        )
        return [
            [d] if self.layer.files.exists(self.layer.path(d)) else []
            for d in partition_dirs
        ]

    def _extend(self, name: str, stored: StoredTable, df: DataFrame) -> DataFrame:
        part = self._write_part(name, df)
        updated = StoredTable(stored.schema, [*stored.parts, part], stored.key)
        self.tables[name] = (
            self._compact(name, updated) if len(updated.parts) > MAX_PARTS else updated
        )
        return self._scan(schema_ddl(df), [part])

    def _compact(self, name: str, stored: StoredTable) -> StoredTable:
        """Merge the newest parts, skipping leading parts larger than all newer ones combined."""
        sizes = [self.layer.files.size(self.layer.path(part)) for part in stored.parts]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        df = self._read(replace(stored, parts=stored.parts[start:]))
        merged_part = self._write_part(
            name, df.orderBy(*stored.key) if stored.key else df
        )
        return replace(stored, parts=[*stored.parts[:start], merged_part])

    def _new_part(self, name: str) -> str:
        return f"{self._folder}/{name}_{uuid.uuid4().hex}"

    def _write_part(self, name: str, df: DataFrame, **options) -> str:
        part = self._new_part(name)
        writer = df.write.option("compression", COMPACT_CODEC)
        writer.save(self.layer.path(part), format="parquet", **options)
        return part


class Layer:
    """A versioned set of tables under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.absolute(root)

    def path(self, part: str) -> str:
        """Resolve a path relative to the layer root."""
        return f"{self.root}/{part}"

    def manifest_path(self, version: int) -> str:
        """Return a version's manifest path. The version is published once this file exists."""
        return self.path(f"versions/{version:012d}.json")

    def latest_version(self) -> int:
        """Return the latest published version number, or 0 if there is none."""
        name = self.files.last_name(self.path("versions/*.json"))
        return int(name.removesuffix(".json")) if name else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot of a published version, by default the latest."""
        if version is None:
            version = self.latest_version()
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.files.read_text(self.manifest_path(version)))
        return Snapshot(
            self, version, _deserialize_tables(manifest["tables"]), manifest["notes"]
        )

    def draft(self, resume_key: str | None = None) -> Draft:
        """Create a draft of the next version.

        Reusing the ``resume_key`` of an unpublished draft skips the steps that it already
        completed.
        """
        return Draft(self.snapshot(), resume_key)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite and publish one table, and return its rows as stored."""
        draft = self.draft()
        draft.write(name, df)
        return draft.publish().table(name)

    def create(
        self, schemas: Mapping[str, str], drop_existing: bool = False
    ) -> Snapshot:
        """Publish an empty table for each missing name in ``schemas``, using its DDL schema."""
        current = self.snapshot()
        if not drop_existing and schemas.keys() <= current.tables.keys():
            return current
        draft = Draft(current)
        empty_tables = {name: StoredTable(schema) for name, schema in schemas.items()}
        draft.tables = empty_tables if drop_existing else empty_tables | current.tables
        draft.notes = {} if drop_existing else draft.notes
        return draft.publish()

    def unused_folders(self, min_version: int) -> list[str]:
        """List the data directories not referenced by ``min_version`` or any later version.

        A retention job may delete them. Directories of newer drafts are never listed.
        """
        referenced = {
            part.split("/")[1]
            for stored in self.snapshot(min_version).tables.values()
            for part in stored.parts
        }
        return [
            self.path(f"data/{folder}")
            for folder in self.files.names(self.path("data/*"))
            if folder not in referenced and int(folder.partition("-")[0]) <= min_version
        ]


def schema_ddl(df: DataFrame) -> str:
    """Return a DataFrame's schema as a DDL string."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in df.dtypes)


def _latest_per_key(df: DataFrame, key: Sequence[str], n_parts: int) -> DataFrame:
    latest = first_per_key(df, key, [F.desc("_part")]) if n_parts > 1 else df
    return latest.drop("_part")


def _deserialize_tables(tables: Mapping[str, dict]) -> dict[str, StoredTable]:
    return {name: StoredTable(**stored) for name, stored in tables.items()}


def _catalog_name(part: str) -> str:
    return quoted(part.rpartition("/")[2])
