"""A keyed permutation of mixed-radix numbers, implemented as a Spark expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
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

from creditroll.llm.expressions import let

ROUNDS = 10


def permute(digits: Column, radices: Column, key: str, inverse: bool = False) -> Column:
    """Apply a keyed bijection to an array of digits, each less than its radix. Set ``inverse`` to undo it.

    This is an alternating Feistel network. Each round keeps one half of the digits fixed and adds an offset to each
    digit of the other half, modulo its radix. Offsets are derived with SHA-256 from the key, the round number and the
    fixed half. Every digit stays below its radix, so every result is valid and no cycle walking is needed.
    """
    sign = -1 if inverse else 1

    def run_rounds(radix_values: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            return _apply_round(state, radix_values, round_index, key, sign)

        return aggregate(
            lit(list(range(ROUNDS))[::sign]), digits.cast("array<long>"), apply_round
        )

    return let(radices, run_rounds)


def _apply_round(
    digits: Column, radices: Column, round_index: Column, key: str, sign: int
) -> Column:
    def in_active_half(pos: Column) -> Column:
        return (2 * pos >= size(digits)) == (round_index % 2 == 0)

    def shift_digit(seed: Column, digit: Column, pos: Column) -> Column:
        offset = conv(
            substring(sha2(concat(seed, pos.cast("string")), 256), 1, 15), 16, 10
        ).cast("long")
        return when(
            in_active_half(pos), pmod(digit + sign * offset, radices[pos])
        ).otherwise(digit)

    fixed_half = F.filter(digits, lambda _, pos: ~in_active_half(pos)).cast(
        "array<string>"
    )
    inputs = concat_ws(
        ",",
        lit(key),
        round_index.cast("string"),
        size(digits).cast("string"),
        fixed_half,
    )
    return let(
        sha2(inputs, 256),
        lambda seed: transform(
            digits, lambda digit, pos: shift_digit(seed, digit, pos)
        ),
    )
