"""Data quality checks: one job per constraint type, returning the staged values that violate it.

Unlike a load, the checks evaluate every staged row without filtering first, so they report all
violations in an export at once. Each reads and converts only the columns its rules reference. Pass
``tables`` to check a subset of the exports.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.execution import map_concurrently
from orderlake.functions.sql_text import sql_literal
from orderlake.model import RAW, ROW_NO, Field, Table
from orderlake.operators.cleaning import convert_rows, converted_value
from orderlake.operators.dedupe import find_duplicate_key_rows
from orderlake.operators.id_sets import IdSet
from orderlake.operators.joins import union_all
from orderlake.schema import (
    LINE_TOTAL,
    ORDER_ITEMS,
    SOFT_DELETE,
    STATUS_HISTORY,
    STATUS_REASON,
    TABLES,
)
from orderlake.shop import Shop, Source, open_shop
from orderlake.sources.scratch import COMPACT_CODEC, Scratch

Tables = Iterable[Table]


def check_castable(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return raw values that cannot be cast to their column's type."""
    return _column_violations(
        open_shop(spark, source),
        tables,
        "cast",
        lambda f: f"{RAW}.{f.name} AS raw_value",
    )


def check_not_null(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return required values that are null after casting, marked ``missing`` or ``unreadable``."""
    return _column_violations(
        open_shop(spark, source),
        tables,
        "not_null",
        lambda f: f"IF({RAW}.{f.name} IS NULL, 'missing', 'unreadable') AS cause",
    )


def check_max_length(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Report cleaned strings that exceed their column's maximum length in characters."""
    return _column_violations(
        open_shop(spark, source),
        tables,
        "max_length",
        lambda f: f"length({f.name}) AS n_chars, {f.max_length} AS max_chars",
    )


def check_pattern(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return cleaned strings that do not match their column's pattern."""
    return _column_violations(
        open_shop(spark, source), tables, "pattern", lambda f: f"{f.name} AS bad_value"
    )


def check_domain(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return cleaned strings that are not among their column's allowed values."""
    return _column_violations(
        open_shop(spark, source), tables, "domain", lambda f: f"{f.name} AS bad_value"
    )


def check_range(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return numeric values that are outside their column's range after rounding."""
    return _column_violations(
        open_shop(spark, source),
        tables,
        "range",
        lambda f: f"CAST({f.name} AS DECIMAL(13, 3)) AS bad_value",
    )


def check_soft_delete(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return rows that are active with a deletion timestamp, or inactive without one."""
    shop = open_shop(spark, source)
    return union_all(
        convert_rows(shop.staged(table), table, ["is_active", "deleted_at"])
        .where(SOFT_DELETE.broken)
        .selectExpr(
            _table_name(table),
            ROW_NO,
            "IF(is_active, 'active_with_time', 'inactive_without_time') AS problem",
        )
        for table in tables
        if SOFT_DELETE in table.checks
    )


def check_line_total(spark: SparkSession, source: Source) -> DataFrame:
    """Return line items whose total is not positive, or is not exactly price times quantity."""
    columns = ["order_item_id", "quantity", "unit_price", "line_total"]
    items = convert_rows(
        open_shop(spark, source).staged(ORDER_ITEMS), ORDER_ITEMS, columns
    )
    return items.where(LINE_TOTAL.broken).selectExpr(
        ROW_NO, *columns, "unit_price * quantity AS expected_total"
    )


def check_status_reason(spark: SparkSession, source: Source) -> DataFrame:
    """Return status changes with an unknown reason, or with a reason on a non-reversal status."""
    columns = ["status_history_id", "status", "reason"]
    history = convert_rows(
        open_shop(spark, source).staged(STATUS_HISTORY), STATUS_HISTORY, columns
    )
    return history.where(STATUS_REASON.broken).select(ROW_NO, *columns)


def check_primary_key(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return rows with a duplicate primary key after casting, including the first occurrence."""
    shop = open_shop(spark, source)
    return union_all(
        find_duplicate_key_rows(
            _key_values(shop, table, table.key), "key_value"
        ).selectExpr(
            _table_name(table), ROW_NO, "key_value", "n_sharing", "first_row_no"
        )
        for table in tables
    )


def check_unique(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return rows with a duplicate email, phone or SKU, including the first occurrence."""
    shop = open_shop(spark, source)
    return union_all(
        find_duplicate_key_rows(
            _key_values(shop, table, column), "key_value"
        ).selectExpr(
            _table_name(table), ROW_NO, _column_name(column), "key_value", "n_sharing"
        )
        for table in tables
        for column in table.alternate_keys
    )


def check_foreign_key(
    spark: SparkSession, source: Source, tables: Tables = TABLES
) -> DataFrame:
    """Return foreign keys that match no staged customer, product or order, valid or invalid."""
    shop = open_shop(spark, source)
    scratch = Scratch(spark, COMPACT_CODEC)
    references = [(table, parent) for table in tables for parent in table.depends_on]
    parents = list({parent for _, parent in references})

    def build_id_set(table: Table) -> IdSet:
        return IdSet.of(shop.staged(table), converted_value(table, table.key), scratch)

    parent_ids = dict(
        zip(parents, map_concurrently(spark, build_id_set, parents), strict=True)
    )

    def find_orphans(table: Table, parent: Table) -> DataFrame:
        fk_df = convert_rows(shop.staged(table), table, [parent.key]).where(
            F.isnotnull(parent.key)
        )
        return (
            parent_ids[parent]
            .without(fk_df, F.col(parent.key))
            .selectExpr(
                _table_name(table),
                ROW_NO,
                _column_name(parent.key),
                f"{parent.key} AS missing_id",
            )
        )

    return union_all(find_orphans(table, parent) for table, parent in references)


def _column_violations(
    shop: Shop, tables: Tables, rule_name: str, detail_sql: Callable[[Field], str]
) -> DataFrame:
    """Return table, row, column and ``detail_sql`` output for each violation of ``rule_name``."""

    def find_violations(table: Table) -> DataFrame:
        rules = table.rules_named(rule_name)
        checks_sql = ", ".join(
            f"IF({rule.broken},"
            f" struct({_column_name(rule.column)}, {detail_sql(table.field(rule.column))}), NULL)"
            for rule in rules
        )
        return (
            convert_rows(shop.staged(table), table, [rule.column for rule in rules])
            .where(" OR ".join(rule.broken for rule in rules))
            .selectExpr(
                _table_name(table),
                ROW_NO,
                f"inline(array_compact(array({checks_sql})))",
            )
        )

    return union_all(
        find_violations(table) for table in tables if table.rules_named(rule_name)
    )


def _key_values(shop: Shop, table: Table, column: str) -> DataFrame:
    return shop.staged(table).select(
        ROW_NO, converted_value(table, column).alias("key_value")
    )


def _table_name(table: Table) -> str:
    return f"{sql_literal(table.name)} AS table_name"


def _column_name(column: str) -> str:
    return f"{sql_literal(column)} AS column_name"
