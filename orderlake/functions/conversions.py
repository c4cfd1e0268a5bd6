"""Conversions from staged strings to typed values.

Nulls are preserved, and invalid input becomes null instead of failing the job. Spark's built-in
casts are more lenient than the export format (``'2024-03'`` as a timestamp, control characters
around a number), so each cast is guarded by a regex. Regex matching is slower than casting, so
common number formats take a fast path with cheaper checks.
"""

from collections.abc import Callable
from dataclasses import dataclass

from orderlake.functions.sql_text import sql_literal, sql_literals, full_match_sql
from orderlake.functions.times import ntz_to_utc_timestamp_sql

_WHITESPACE = " \t\n\v\f\r"
_INTEGER_PATTERN = r"\s*+[+-]?\d++\s*+"
_MANTISSA_PATTERN = r"\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = _MANTISSA_PATTERN + r"\s*+"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++\s*+"
_NON_ZERO_MANTISSA_PATTERN = r"\A[^1-9eE]*+[1-9][^eE]*+[eE]"

# An ISO date with an optional time of day. The capture group excludes the offset, which is ignored.
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A\s*+((?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?|(?=\s*+\z)))"
    r"(?:Z|[+-]\d\d(?::\d\d)?)?\s*+\z"
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("1", "on", "t", "tr", "tru", "true", "y", "ye", "yes")
FALSE_VALUES = ("0", "of", "off", "f", "fa", "fal", "fals", "false", "n", "no")


@dataclass(frozen=True)
class Conversion:
    """A target type and a function that builds the SQL to parse a string into it.

    ``zoned`` marks local timestamps that are interpreted in the load's time zone and stored as
    instants.
    """

    sql_type: str
    read: Callable[[str], str]
    zoned: bool = False

    @property
    def can_fail(self) -> bool:
        """Whether parsing can fail for some input."""
        return self.sql_type != "string"

    def sql(self, text: str, zone: str = "UTC") -> str:
        """Return SQL that converts the SQL expression ``text`` to the target type."""
        value_sql = self.read(text)
        if not self.zoned:
            return value_sql
        if zone != "UTC":
            value_sql = f"convert_timezone({sql_literal(zone)}, 'UTC', {value_sql})"
        return ntz_to_utc_timestamp_sql(value_sql)


def integer(sql_type: str) -> Conversion:
    """Build a conversion for optionally signed ASCII integers within the range of ``sql_type``."""

    def build_cast_sql(text: str) -> str:
        is_castable = (
            f"{_has_digit_ends(text)} OR {full_match_sql(text, _INTEGER_PATTERN)}"
        )
        return f"IF({is_castable}, try_cast({text} AS {sql_type}), NULL)"

    return Conversion(sql_type, build_cast_sql)


def decimal(precision: int, scale: int) -> Conversion:
    """Build a conversion for decimals in plain or scientific notation.

    Values are rounded half away from zero before the range check.
    """
    sql_type = f"decimal({precision},{scale})"

    def build_cast_sql(text: str) -> str:
        is_fast_path = (
            f"{_has_digit_ends(text)} AND octet_length({text}) = length({text})"
            f" AND NOT contains({text}, 'e') AND NOT contains({text}, 'E')"
        )
        # Spark rejects '0e99', and expands an extreme exponent digit by digit or overflows on it.
        # Such numbers are either zero or out of range, which can be determined without casting.
        exponent = f"regexp_extract({text}, {sql_literal(_NON_ZERO_MANTISSA_PATTERN + '[+-]?([0-9]++)')})"
        number = f"""CASE
            WHEN {is_fast_path} OR {full_match_sql(text, _PLAIN_NUMBER_PATTERN)} THEN {text}
            WHEN NOT {full_match_sql(text, _SCIENTIFIC_NUMBER_PATTERN)} THEN NULL
            WHEN try_cast({exponent} AS INT) <= length({text}) + {precision} THEN {text}
            WHEN NOT {text} RLIKE {sql_literal(_NON_ZERO_MANTISSA_PATTERN + "[^-]")} THEN '0'
        END"""
        return f"try_cast({number} AS {sql_type})"

    return Conversion(sql_type, build_cast_sql)


def _has_digit_ends(text: str) -> str:
    """Return SQL checking that text starts and ends with ASCII digits, so a cast trims nothing."""
    return f"({text} >= '0' AND {text} < ':' AND contains('0123456789', substr({text}, -1)))"


def _parse_boolean(text: str) -> str:
    normalized = f"lower(btrim({text}, {sql_literal(_WHITESPACE)}))"
    return f"""CASE
        WHEN {normalized} IN ({sql_literals(TRUE_VALUES)}) THEN true
        WHEN {normalized} IN ({sql_literals(FALSE_VALUES)}) THEN false
    END"""


def _parse_timestamp_ntz(text: str) -> str:
    local_time = (
        f"nullif(regexp_extract({text}, {sql_literal(_LOCAL_TIMESTAMP_PATTERN)}), '')"
    )
    return f"try_cast({local_time} AS TIMESTAMP_NTZ)"


TRIMMED = Conversion("string", lambda text: f"trim({text})")
LOWER = Conversion("string", lambda text: f"lower(trim({text}))")
UPPER = Conversion("string", lambda text: f"upper(trim({text}))")
ID = integer("bigint")
INT = integer("int")
MONEY = decimal(10, 2)
RATE = decimal(4, 3)
BOOLEAN = Conversion("boolean", _parse_boolean)
BIT = Conversion("boolean", lambda text: f"{INT.read(text)} != 0")
TIMESTAMP_NTZ = Conversion("timestamp_ntz", _parse_timestamp_ntz)
TIMESTAMP = Conversion("timestamp", _parse_timestamp_ntz, zoned=True)
