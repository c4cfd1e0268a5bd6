"""Quoting and escaping helpers for Spark SQL generated from table definitions."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column or table name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(sql_literal(value) for value in values)


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire value. Unlike ``$``, this rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def full_match_sql(value_sql: str, pattern: str) -> str:
    """Return a SQL predicate that is true if the entire value matches the pattern."""
    return f"{value_sql} RLIKE {sql_literal(anchor_pattern(pattern))}"
