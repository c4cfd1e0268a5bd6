"""Convert staged strings to typed columns and filter out rows that fail validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.execution import repartition_if_small
from orderlake.functions.sql_text import quoted
from orderlake.model import RAW, ROW_NO, Table


def converted_value(table: Table, column: str) -> Column:
    """Return a staged column converted to its declared type."""
    return F.expr(table.field(column).value_sql())


def convert_rows(
    staged: DataFrame,
    table: Table,
    columns: Sequence[str] | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Convert each staged row to ``row_no``, the original strings in ``raw``, and typed columns.

    A single-row generator acts as an optimizer barrier. With a plain projection, Catalyst would
    inline each conversion into every rule that references it and parse the same text repeatedly.
    The barrier also prevents column pruning, so pass ``columns`` if only some are needed.
    """
    if columns is None:
        staged = repartition_if_small(staged, ROW_NO)
    names = columns or table.columns
    converted = staged.selectExpr(
        ROW_NO,
        f"struct({', '.join(map(quoted, names))}) AS {RAW}",
        *(f"{table.field(name).value_sql(zone)} AS {quoted(name)}" for name in names),
    )
    return converted.selectExpr("inline(array(struct(*)))")


def filter_valid_rows(staged: DataFrame, table: Table, zone: str = "UTC") -> DataFrame:
    """Return ``row_no`` and the typed columns of rows that pass all rules. Supports streaming."""
    is_valid = " AND ".join(f"NOT {rule.broken}" for rule in table.rules)
    return convert_rows(staged, table, zone=zone).where(is_valid).drop(RAW)


def apply_defaults(staged: DataFrame, table: Table, load_time: str) -> DataFrame:
    """Add the declared columns missing from ``staged``, filled with their defaults.

    Nulls in existing columns are preserved. Raises ValueError if a missing column has no default.
    """
    defaults = {
        field.name: field.default_text(load_time)
        for field in table.fields
        if field.name not in staged.columns
    }
    required = [name for name, default in defaults.items() if default is None]
    if required:
        raise ValueError(
            f"{table.name} lacks columns that have no default: {', '.join(required)}"
        )
    return staged.withColumns(
        {name: F.lit(default) for name, default in defaults.items()}
    )
