"""TIMESTAMP_NTZ and TIMESTAMP conversions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.sql_text import quoted

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def ntz_to_utc_timestamp_sql(ntz_sql: str) -> str:
    """Return SQL that converts a TIMESTAMP_NTZ expression, interpreted as UTC, to TIMESTAMP."""
    return f"timestamp_micros(({ntz_sql} - {_EPOCH}) div {_MICROSECOND})"


def wall_clock(text: str) -> Column:
    """Parse an ISO timestamp into a TIMESTAMP_NTZ literal. Raises ValueError if invalid."""
    return F.expr(_timestamp_ntz_literal(text))


def utc_instant(text: str) -> Column:
    """Parse an ISO timestamp in UTC into a TIMESTAMP literal. Raises ValueError if invalid."""
    return F.expr(ntz_to_utc_timestamp_sql(_timestamp_ntz_literal(text)))


def to_utc_ntz(column: str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC."""
    return F.expr(f"{_EPOCH} + unix_micros({quoted(column)}) * {_MICROSECOND}")


def format_month(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ column as ``YYYY-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def format_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ column as ``YYYY-MM-DD HH:MM:SS.ffffff``.

    ``date_format`` would apply the session time zone and shift timestamps that fall in a DST gap.
    """
    text = timestamp.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(F.substring(text, 1, 19), F.lit("."), fraction)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two TIMESTAMP_NTZ columns."""
    return (end - start).cast("decimal(18,6)")


def _timestamp_ntz_literal(text: str) -> str:
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(text).replace(tzinfo=None)}'"
