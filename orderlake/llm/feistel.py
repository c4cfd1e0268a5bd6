"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression.

Uses an alternating Feistel network (Black and Rogaway, "Ciphers with arbitrary finite domains",
2002). Symbols at even positions form one half and those at odd positions the other. Each round adds
a keyed hash of one half to the other, modulo each symbol's radix. The output therefore stays in the
input domain, and distinct inputs never collide.
"""

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A keyed, format-preserving Feistel cipher. Set ``inverse`` to decrypt."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Apply the permutation selected by ``tweak`` to an array of integers, each below its radix."""
        tweaked_key = hashlib.sha256(f"{tweak}\0{self.key}".encode()).hexdigest()
        rounds = list(range(ROUNDS))[:: -1 if self.inverse else 1]

        def apply_rounds(radices: Column) -> Column:
            return F.aggregate(
                F.lit(rounds),
                symbols.cast("array<bigint>"),
                lambda state, round_no: self._round(
                    state, radices, round_no, tweaked_key
                ),
            )

        return let(radices, apply_rounds).cast("array<int>")

    def _round(
        self, state: Column, radices: Column, round_no: Column, tweaked_key: str
    ) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_no % 2).cast(
            "array<string>"
        )
        radix_strings = radices.cast("array<string>")
        seed = F.sha2(
            F.concat_ws(" ", F.lit(tweaked_key), round_no, radix_strings, fixed_half),
            256,
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            digest = F.sha2(F.concat_ws(" ", seed, index), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            shifted = F.pmod(
                symbol - shift if self.inverse else symbol + shift, radices[index]
            )
            return F.when(index % 2 == round_no % 2, shifted).otherwise(symbol)

        return let(
            seed,
            lambda s: F.transform(state, lambda symbol, i: shift_symbol(s, symbol, i)),
        )
