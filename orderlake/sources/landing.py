"""Readers for the landing zone, where an upstream system stages exports as Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.model import Table

DELIVERED_FILES_SCHEMA = "file_id bigint, table_name string, content string"


class LandingZone:
    """Reads the following datasets, each a Parquet file or directory in the landing zone:

    - ``raw_<table>.parquet``: a full export, with ``row_no`` and all other columns as strings;
    - ``raw_<table>_next.parquet``: a subsequent export of the same table;
    - ``raw_order_edits.parquet``: a change log like the audit trail, but with actual field values;
    - ``export_files.parquet``: small unparsed CSV files, one per row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def export_path(self, table: Table) -> str:
        """Return the path to a table's full export."""
        return f"{self._folder}/raw_{table.name}.parquet"

    def delivered_files_path(self) -> str:
        """Return the path to the unparsed CSV files."""
        return f"{self._folder}/export_files.parquet"

    def export(self, table: Table) -> DataFrame:
        """Read the staged rows of a table's full export."""
        return self._spark.read.schema(table.staging_schema).parquet(
            self.export_path(table)
        )

    def next_export(self, table: Table) -> DataFrame:
        """Read the staged rows of a table's subsequent export."""
        path = f"{self._folder}/raw_{table.name}_next.parquet"
        return self._spark.read.schema(table.staging_schema).parquet(path)

    def delivered_files(self) -> DataFrame:
        """Read the unparsed CSV files, one per row."""
        return self._spark.read.schema(DELIVERED_FILES_SCHEMA).parquet(
            self.delivered_files_path()
        )

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Hash the export files' paths, sizes and modification times without reading content."""
        paths = [self.export_path(table) for table in tables]
        files = self._spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        (digest,) = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return str(digest)
