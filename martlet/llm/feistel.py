"""A keyed permutation of mixed-radix numbers, as a column expression.

Implements an alternating Feistel network, following Black and Rogaway, "Ciphers with Arbitrary
Finite Domains" (2002). The digits at even and odd positions form the two halves. Each round adds a
keyed SHA-256 hash of one half to the other, digit by digit; subtracting it inverts the round.
"""

from dataclasses import dataclass, field
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.llm.expressions import let

ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A permutation keyed by ``secret`` and ``domain``. Set ``inverse`` to invert it."""

    secret: str = field(repr=False)
    domain: str
    inverse: bool = False

    def permute(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to an array of ``digits``, each below its entry in ``radices``."""
        rounds = list(range(ROUNDS))[:: -1 if self.inverse else 1]
        return let(
            radices,
            lambda bases: F.aggregate(
                F.lit(rounds),
                digits.cast("array<bigint>"),
                lambda state, round_no: self._round(state, bases, round_no),
            ),
        )

    def _round(self, digits: Column, radices: Column, round_no: Column) -> Column:
        def in_target_half(pos: Column) -> Column:
            return pos % 2 == round_no % 2

        def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, pos), 256)
            shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
            shifted = F.pmod(
                digit - shift if self.inverse else digit + shift, radices[pos]
            )
            return F.when(in_target_half(pos), shifted).otherwise(digit)

        key = sha256(f"{self.domain}|{self.secret}".encode()).hexdigest()
        source_half = F.filter(digits, lambda _, pos: ~in_target_half(pos))
        hash_inputs = (array.cast("array<string>") for array in (radices, source_half))
        return let(
            F.sha2(F.concat_ws("|", F.lit(key), round_no, *hash_inputs), 256),
            lambda seed: F.transform(
                digits, lambda digit, pos: shift_digit(seed, digit, pos)
            ),
        )
