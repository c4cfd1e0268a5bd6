"""DuckDB reference queries for cross-checking the results of the Spark jobs.

Each job's query is in ``<job>.sql`` next to its module. It reads views named after the tables of a
landing folder (``raw_orders``, ...) and may use the steps in ``load_steps.sql``. The queries share
no logic or declarations with the Spark code.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_TRUE_PATTERN = "1|on|t(r(ue?)?)?|y(es?)?"
_FALSE_PATTERN = "0|off?|f(a(l(se?)?)?)?|no?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"


def _build_cast_macro(pattern: str, sql_type: str) -> str:
    return f"TRY_CAST(regexp_extract(@, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1) AS {sql_type})"


def _build_decimal_cast_macro(precision: int, scale: int) -> str:
    """Build a cast via a wide decimal, since DuckDB checks the range before applying an exponent."""
    wide_cast = _build_cast_macro(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", "DECIMAL(38, 18)"
    )
    return f"TRY_CAST(round({wide_cast}, {scale}) AS DECIMAL({precision}, {scale}))"


# Macros that a reference query can apply to a column, e.g. ``read_id(order_id)``.
CAST_MACROS = {
    "read_id": _build_cast_macro(r"[+-]?\d+", "BIGINT"),
    "read_int": _build_cast_macro(r"[+-]?\d+", "INTEGER"),
    "read_money": _build_decimal_cast_macro(10, 2),
    "read_rate": _build_decimal_cast_macro(4, 3),
    "read_flag": (
        f"CASE WHEN regexp_full_match(lower(@), '{_WHITESPACE_PATTERN}({_TRUE_PATTERN}){_WHITESPACE_PATTERN}') THEN true"
        f" WHEN regexp_full_match(lower(@), '{_WHITESPACE_PATTERN}({_FALSE_PATTERN}){_WHITESPACE_PATTERN}') THEN false END"
    ),
    "read_time": (
        rf"CASE WHEN regexp_full_match(@, '{_WHITESPACE_PATTERN}{_DATE_PATTERN}({_TIME_PATTERN}(Z|[+-]\d\d(:\d\d)?)?)?"
        f"{_WHITESPACE_PATTERN}') AND NOT regexp_matches(@, '^{_WHITESPACE_PATTERN}0000')"
        f" THEN TRY_CAST(left(regexp_extract(@, '{_DATE_PATTERN}({_TIME_PATTERN})?'), 26) AS TIMESTAMP) END"
    ),
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(CAST_MACROS)})\(([\w.]+)\)")


def get_sql_path(job: Callable) -> Path:
    """Return the path to a job's reference query. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def statement(job: Callable) -> str:
    """Return the expanded reference query for a job run with its default parameters."""
    return expand_query(get_sql_path(job).read_text(encoding="utf-8"))


def expand_query(query: str) -> str:
    """Prepend the load steps to a query and expand all cast macros."""
    load_steps = Path(__file__).with_name("load_steps.sql").read_text(encoding="utf-8")
    full_query = f"{load_steps}\nSELECT * FROM (\n{query}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: CAST_MACROS[match[1]].replace("@", match[2]), full_query
    )
