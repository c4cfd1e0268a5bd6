"""Load the staging layer, which stores every exported value as a raw string."""

import re
from collections.abc import Callable
from datetime import datetime, timezone

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from orderlake.execution import map_concurrently
from orderlake.model import Table
from orderlake.schema import TABLES
from orderlake.shop import Shop
from orderlake.sources.csv_exports import (
    MALFORMED_MESSAGE,
    MalformedExport,
    read_export,
    read_export_by_header,
    write_export,
)
from orderlake.sources.layers import Layer, Snapshot
from orderlake.sources.scratch import COMPACT_CODEC, Scratch

STAGING_SCHEMAS = {table.name: table.staging_schema for table in TABLES}


def publish_staging(layer: Layer, read_table: Callable[[Table], DataFrame]) -> Snapshot:
    """Atomically replace all seven staging tables. If any write fails, none is replaced."""
    layer.create(STAGING_SCHEMAS)
    draft = layer.draft()
    map_concurrently(
        layer.spark, lambda table: draft.write(table.name, read_table(table)), TABLES
    )
    return draft.publish()


def stage_exports(
    layer: Layer, folder: str, by_header: bool = False, load_time: str | None = None
) -> Snapshot:
    """Stage the seven exports ``<folder>/<table>.csv``, each a file or a folder of files.

    Fields are mapped by position unless ``by_header`` is set, in which case a missing
    ``changed_at`` is filled with ``load_time`` (default: the current UTC time). Raises
    MalformedExport and leaves the layer unchanged if any record cannot be parsed.
    """
    load_time = load_time or f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}"
    with Scratch(layer.spark, COMPACT_CODEC) as scratch:

        def read_table(table: Table) -> DataFrame:
            path = _export_path(folder, table)
            if by_header:
                return read_export_by_header(
                    layer.spark, path, table, load_time, scratch
                )
            return read_export(layer.spark, path, table, scratch)

        try:
            return publish_staging(layer, read_table)
        except (PySparkException, Py4JJavaError) as exc:
            if match := re.search(
                rf"{MALFORMED_MESSAGE}: .* at line \d+ of \S+", str(exc)
            ):
                raise MalformedExport(match.group()) from exc
            raise


def export_staging(shop: Shop, folder: str, compression: str | None = None) -> None:
    """Write the staged tables back out as the seven CSV exports that ``stage_exports`` reads."""

    def write_table(table: Table) -> None:
        write_export(
            shop.staged(table), table, _export_path(folder, table), compression
        )

    map_concurrently(shop.spark, write_table, TABLES)


def _export_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.csv"
