"""A keyed permutation of mixed-radix numbers, as a Spark SQL expression.

This is an alternating Feistel network (Black and Rogaway, 2002). The two halves are the digits at
even and odd indices. Each round adds a keyed SHA-256 of one half to every digit of the other,
modulo that digit's radix. Since every digit keeps its own radix, the output is always in the same
domain as the input and no cycle walking is needed.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    conv,
    lit,
    pmod,
    sha2,
    size,
    substring,
    transform,
    when,
)

from rxtrends.llm.expressions import let

ROUNDS = 10


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection over arrays that satisfy ``0 <= digits[i] < radices[i]``.

    Each ``key`` and ``tweak`` pair selects an independent permutation. Set ``inverse`` to undo it.
    """
    if not key:
        raise ValueError("The key must not be empty")
    key_digest = lit(hashlib.sha256(key.encode()).hexdigest())
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_number: Column) -> Column:
        def shift_digit(seed: Column, digit: Column, index: Column) -> Column:
            digest = sha2(concat_ws("|", seed, index), 256)
            shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
            shifted = pmod(digit + sign * shift, radices[index])
            return when(index % 2 == round_number % 2, shifted).otherwise(digit)

        other_half = F.filter(state, lambda _, index: index % 2 != round_number % 2)
        digit_strings = other_half.cast("array<string>")
        return let(
            concat_ws("|", key_digest, tweak, size(state), round_number, digit_strings),
            lambda seed: transform(
                state, lambda digit, index: shift_digit(seed, digit, index)
            ),
        )

    return aggregate(
        lit(list(range(ROUNDS))[::sign]), digits.cast("array<long>"), apply_round
    )
