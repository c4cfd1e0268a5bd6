"""Column expressions for parsing the CSV dialect of the exports.

Fields are comma-delimited, and records end with LF or CRLF. Any ``"`` opens or closes a quoted
section, in which ``""`` is an escaped quote and commas and line endings are literal. Backslashes
and a lone CR are always literal. An empty field is null, ``""`` is the empty string, and a blank
line is a record with one null field. Spark's CSV reader differs on most of these points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on input of any length.
_RECORD_PATTERN = r'\G(?!\z)((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'
_FIELD_PATTERN = r'\G((?:[^",]++|"[^"]*+")*+),'
_QUOTED_SECTION_PATTERN = r'"((?:[^"]++|"")*+)"'


def has_odd_quotes(text: Column) -> Column:
    """Return whether the text has an odd number of quotes, which toggles the quoting state."""
    n_quotes = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    return n_quotes.bitwiseAND(1) == 1


def count_delimiters(line: Column, starts_quoted: Column) -> Column:
    """Count the unquoted commas in one line of a record."""
    prefixed_line = F.concat(F.when(starts_quoted, '"').otherwise(""), line)
    return F.length(F.regexp_replace(prefixed_line, r'"[^"]*+"?|[^",]++', ""))


def split_records(content: Column) -> Column:
    """Split a file's content into records, stripping record terminators and any leading BOM."""
    return F.regexp_extract_all(
        F.regexp_replace(content, r"\A\ufeff", ""), F.lit(_RECORD_PATTERN)
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their original quoting."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``. An unquoted empty field becomes null."""
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_SECTION_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('"'), unquoted).when(field != "", field)
