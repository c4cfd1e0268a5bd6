"""Expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.sql_text import quoted


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so that their names cannot collide with temporary columns."""
    return F.struct(*map(quoted, df.columns))


def unwrap_struct(df: DataFrame, struct_col: str, **new_columns: Column) -> DataFrame:
    """Undo ``as_struct`` and add ``new_columns``, replacing any columns with the same names."""
    names = df.schema[struct_col].dataType.names
    retained_columns = (
        F.col(struct_col)[name].alias(name)
        for name in names
        if name.lower() not in new_columns
    )
    return df.select(
        *retained_columns, *(value.alias(name) for name, value in new_columns.items())
    )


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any columns with the same names.

    The struct is passed through ``explode`` so that downstream filters and projections do not
    re-evaluate it.
    """
    packed_df = df.select(
        as_struct(df).alias("row"), F.explode(F.array(fields)).alias("added")
    )
    names = packed_df.schema["added"].dataType.names
    return unwrap_struct(
        packed_df, "row", **{name: F.col("added")[name] for name in names}
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def split_characters(text: Column) -> Column:
    """Split a string into an array of characters."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def cumulative_sum(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array, using a scan that doubles its stride."""
    steps = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
    strides = F.transform(steps, lambda step: F.pow(2, step).cast("int"))
    return F.aggregate(
        strides,
        numbers,
        lambda sums, stride: F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        ),
    )


def split_on_matches(text: Column, pattern: str) -> Column:
    """Split text into a struct of n regex matches (``values``) and n + 1 surrounding ``gaps``."""

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern)).otherwise(
            F.array(text)
        )
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0), with_gaps
    )


def get_matches(segments: Column) -> Column:
    """Return the ``value`` and zero-based ``start`` of each match from ``split_on_matches``."""
    values = segments["values"]
    gaps = segments["gaps"]
    ends = cumulative_sum(
        F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value))
    )
    return F.transform(
        ends,
        lambda end, i: F.struct(
            values[i].alias("value"),
            (end - F.length(values[i])).alias("start"),
        ),
    )


def get_match_contexts(segments: Column, context_chars: int) -> Column:
    """Return up to ``context_chars`` characters ``before`` and ``after`` each match.

    Contexts can span neighbouring matches, which must all be non-empty. They are built from the
    adjacent gaps and matches, because taking a substring would scan the full text from the start.
    """
    values = segments["values"]
    gaps = segments["gaps"]
    width = F.lit(context_chars)
    tails = F.transform(
        values, lambda value, i: F.right(F.concat(gaps[i], value), width)
    )
    heads = F.transform(
        values, lambda value, i: F.left(F.concat(value, gaps[i + 1]), width)
    )

    def build_context(fragments: Column, i: Column) -> Column:
        n_preceding = F.least(i, width)
        preceding = F.slice(fragments["tails"], i - n_preceding + 1, n_preceding)
        following = F.slice(fragments["heads"], i + 2, width)
        return F.struct(
            F.right(F.concat_ws("", preceding, gaps[i]), width).alias("before"),
            F.left(F.concat_ws("", gaps[i + 1], following), width).alias("after"),
        )

    return let(
        F.struct(tails.alias("tails"), heads.alias("heads")),
        lambda fragments: F.transform(values, lambda _, i: build_context(fragments, i)),
    )


def replace_matches(segments: Column, replacements: Column) -> Column:
    """Reassemble split text with one replacement per match. Null text stays null."""
    parts = F.zip_with(
        segments["gaps"], replacements, lambda gap, value: F.concat_ws("", gap, value)
    )
    return F.when(segments["gaps"][0].isNotNull(), F.array_join(parts, ""))
