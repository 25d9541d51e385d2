"""Keyed permutations as Spark column expressions.

A Feistel round adds a keyed hash of one half of a value to the other half. This is invertible for any hash
function, so any number of rounds is a bijection on the domain.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

from feedloom.functions.control import let

_SHUFFLE_DOUBLE_ROUNDS = 3
_CIPHER_ROUNDS = 10


def permute_number(number: Column, n: int, seed: int) -> Column:
    """Map ``number`` through a seeded permutation of 0 to ``n - 1``.

    The Feistel network permutes a nearly square grid slightly larger than ``n``. An out-of-range result is
    permuted again until it is in range (cycle walking). Fewer than ``sqrt(n)`` cells are out of range, so few
    inputs need cycle walking, and none takes more steps than there are out-of-range cells.
    """
    width = math.isqrt(max(n - 1, 0)) + 1
    height = max(-(-n // width), 1)

    def apply_double_round(cell: Column, round_index: Column) -> Column:
        def add_hash(half: Column, other_half: Column, side: int, size: int) -> Column:
            return (
                half
                + pmod(
                    xxhash64(lit(seed), round_index, lit(side), other_half), lit(size)
                )
            ) % size

        row = call_function("div", cell, lit(width))
        col = cell % width
        return let(
            add_hash(row, col, 0, height),
            lambda new_row: new_row * width + add_hash(col, new_row, 1, width),
        )

    def permute(cell: Column) -> Column:
        return aggregate(
            sequence(lit(1), lit(_SHUFFLE_DOUBLE_ROUNDS)), cell, apply_double_round
        )

    def cycle_walk(start: Column) -> Column:
        steps = array_repeat(lit(0), width * height - n)
        return aggregate(
            steps, start, lambda cell, _: when(cell < n, cell).otherwise(permute(cell))
        )

    return let(
        permute(number.cast("bigint")),
        lambda cell: when(cell < n, cell).otherwise(cycle_walk(cell)),
    )


def permute_symbols(symbols: Column, radices: Column, key: Column) -> Column:
    """Apply format-preserving encryption to an array of integers, each below the radix at its position.

    The Feistel halves are the even and odd positions. The round function is SHA-256 of the key, the round number,
    the radices and the unchanged half. Element-wise modular addition keeps every value below its radix, at any length.
    """

    def encrypt(moduli: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def update(digest: Column, symbol: Column, position: Column) -> Column:
                shifted = (
                    symbol + pmod(xxhash64(digest, position), moduli[position])
                ) % moduli[position]
                return when((position + round_index) % 2 == 1, shifted).otherwise(
                    symbol
                )

            unchanged_half = F.filter(
                state, lambda _, position: (position + round_index) % 2 == 0
            )
            message = concat_ws(
                "|",
                key,
                *(
                    part.cast("string")
                    for part in (round_index, moduli, unchanged_half)
                ),
            )
            return let(
                sha2(message, 256),
                lambda digest: transform(state, lambda s, i: update(digest, s, i)),
            )

        return aggregate(
            sequence(lit(1), lit(_CIPHER_ROUNDS)),
            symbols.cast("array<bigint>"),
            apply_round,
        )

    return let(radices, encrypt)
