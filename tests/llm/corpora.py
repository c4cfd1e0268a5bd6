"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.helpers import plain

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str, *extra_cols: str
) -> DataFrame:
    """Create a multi-partition DataFrame, adding dummy ``extra_cols`` to test name collisions."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    dummy_cols = {
        name: F.lit("clash") for name in (*extra_cols, "odd.name") if extra_cols
    }
    return (
        spark.createDataFrame(table, struct_type).repartition(3).withColumns(dummy_cols)
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_cols: str) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    doc_rows = [
        (doc_id, text, "en", "web", text and len(text) or None) for doc_id, text in rows
    ]
    return create_df(spark, doc_rows, DOCUMENTS_SCHEMA, *extra_cols)


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text with one sentence per line."""
    tokens = words(rng, n_words)
    return "\n".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def run_duckdb_statement(corpus_dir: str, statement: str) -> tuple[list[str], Counter]:
    """Run a DuckDB statement against a corpus directory and return column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(corpus_dir, name)}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, Counter(map(plain, result.fetchall()))
