"""Test rows for membership in a large ID set without shuffling them.

A set is a table of bitmaps built by aggregation, with one row per non-empty block of 2,048
consecutive IDs. Sequential IDs and row numbers take under two bits each, so a set of hundreds of
millions can still be broadcast. Any 64-bit IDs are supported, but sparse IDs need more blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.model import ROW_NO
from orderlake.operators.joins import splittable_join
from orderlake.sources.scratch import Scratch

# A block takes at most about 400 bytes, so no broadcast exceeds about 64 MB.
MAX_BROADCAST_BLOCKS = 160_000

# A function that adds a boolean column with the given name to a DataFrame.
Marker = Callable[[DataFrame, str], DataFrame]

_BIT_MASK_SQL = "shiftleft(1L, int(_id & 63))"


class IdSet:
    """An exact set of non-null 64-bit IDs, stored as bitmaps in scratch space."""

    def __init__(self, words: DataFrame, scratch: Scratch):
        blocks = words.groupBy(F.expr("shiftright(word, 5) AS _block")).agg(
            F.expr(
                "map_from_entries(collect_list(struct(tinyint(word & 31), bits))) AS _words"
            )
        )
        self._blocks = scratch.keep(blocks)
        self._is_small = self._blocks.count() <= MAX_BROADCAST_BLOCKS

    @classmethod
    def of(cls, df: DataFrame, ids: Column, scratch: Scratch) -> IdSet:
        """Build a set of the IDs that occur in ``df``."""
        return cls(_words(df, ids), scratch)

    @classmethod
    def possibly_repeated(cls, df: DataFrame, ids: Column, scratch: Scratch) -> IdSet:
        """Build a superset of the IDs that occur more than once.

        IDs that occur an even number of times cancel out under XOR. If one duplicate of each does
        not account for a bitmap word's row count, all IDs present in that word are included. An ID
        that occurs three or more times can therefore add up to 63 false positives.
        """
        words = _words(
            df, ids, F.expr(f"bit_xor({_BIT_MASK_SQL}) AS odd"), F.expr("count(*) AS n")
        )
        even_bits = "bits & ~odd"
        duplicate_count = "n - bit_count(bits)"
        duplicate_words = words.where(f"{duplicate_count} > 0").selectExpr(
            "word",
            f"IF({duplicate_count} = bit_count({even_bits}), {even_bits}, bits) AS bits",
        )
        return cls(duplicate_words, scratch)

    def mark(self, df: DataFrame, ids: Column, flag: str) -> DataFrame:
        """Add a boolean column ``flag`` that is true if the row's ID is in the set.

        The rows are shuffled only if the set is too large to broadcast.
        """
        keyed = df.withColumn("_id", ids.cast("bigint"))
        keyed = keyed.withColumn("_block", F.shiftright("_id", 11))
        blocks = self._blocks.hint("broadcast") if self._is_small else self._blocks
        word_sql = "try_element_at(_words, tinyint(shiftright(_id, 6) & 31))"
        return (
            splittable_join(keyed, blocks, "_block", "left")
            .withColumn(flag, F.expr(f"(({word_sql} & {_BIT_MASK_SQL}) != 0) IS TRUE"))
            .drop("_id", "_block", "_words")
        )

    def without(self, df: DataFrame, ids: Column) -> DataFrame:
        """Return the rows whose ID is not in the set. Rows with a null ID are kept."""
        return self.mark(df, ids, "_member").where("NOT _member").drop("_member")

    def marker(self, source: DataFrame, ids: Column, scratch: Scratch) -> Marker:
        """Build a membership marker for wide rows whose ``row_no`` and ID come from ``source``.

        If the set is too large to broadcast, only IDs and row numbers are shuffled for the join.
        The wide rows are then matched on row numbers, which are dense even if the IDs are sparse.
        """
        if self._is_small:
            return lambda df, flag: self.mark(df, ids, flag)
        matched_row_nos = IdSet.of(
            self.mark(source, ids, "_in").where("_in"), F.col(ROW_NO), scratch
        )
        return lambda df, flag: matched_row_nos.mark(df, F.col(ROW_NO), flag)


def hashed_id(value: Column) -> Column:
    """Hash a value of any type to an ID. Collisions are possible.

    Hashed IDs are negative to avoid overlapping sequential IDs. Their range is bounded so that any
    set of them can be broadcast, leaving a quarter of the broadcast limit for other IDs.
    """
    num_blocks = max(1, MAX_BROADCAST_BLOCKS * 3 // 4)
    return -1 - F.pmod(F.xxhash64(value), F.lit(num_blocks << 11))


def _words(df: DataFrame, ids: Column, *aggregates: Column) -> DataFrame:
    """Aggregate IDs into one ``bits`` bitmap per ``word`` of 64 consecutive IDs."""
    # Drop nulls after grouping; filtering first would evaluate ``ids`` twice.
    return (
        df.select(ids.alias("_id"))
        .selectExpr("bigint(_id) AS _id")
        .groupBy(F.shiftright("_id", 6).alias("word"))
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits"), *aggregates)
        .where("bits IS NOT NULL")
    )
