"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

Uses an alternating Feistel network with digit-wise addition, following Bellare, Ristenpart, Rogaway and
Stegers (2009), with keyed SHA-256 as the round function. This is not a certified cipher such as FF1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandtide.functions.evaluation import let

ROUNDS = 10


def place(value: Column, *ranges: tuple[int, int] | tuple[Column, Column]) -> Column:
    """Encode ``value`` as a mixed-radix digit in the first inclusive range containing it, or null if none does."""
    return F.coalesce(
        *(
            F.when(value.between(low, high), _place(value - low, low, high - low + 1))
            for low, high in ranges
        )
    )


def permute(
    places: Column, key: str, tweak: str | Column, *, inverse: bool = False
) -> Column:
    """Return the permuted values for an array of :func:`place` structs, or null if the array or any element is null.

    Each round adds a keyed hash of the remaining digits to every second digit. Subtraction reverses this, so
    numbers with the same ranges never collide. Each ``tweak`` selects an independent permutation.
    """

    def run_rounds(places: Column) -> Column:
        def apply_round(digits: Column, round_number: Column) -> Column:
            fixed_digits = F.filter(
                digits, lambda _, index: (index + round_number) % 2 == 1
            )
            hash_inputs = (
                round_number,
                _to_delimited_string(places["radix"]),
                _to_delimited_string(fixed_digits),
            )
            round_hash = F.sha2(
                F.concat_ws("|", F.lit(key), F.lit(tweak), *hash_inputs), 256
            )
            return let(
                round_hash,
                lambda round_hash: shift_digits(digits, round_number, round_hash),
            )

        def shift_digits(
            digits: Column, round_number: Column, round_hash: Column
        ) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                radix = places[index].radix
                shift = F.pmod(F.xxhash64(round_hash, index), radix).cast("int") * (
                    -1 if inverse else 1
                )
                return F.when(
                    (index + round_number) % 2 == 0, F.pmod(digit + shift, radix)
                ).otherwise(digit)

            return F.transform(digits, shift_digit)

        round_numbers = F.lit(sorted(range(ROUNDS), reverse=inverse))
        digits = F.aggregate(round_numbers, places["digit"], apply_round)
        is_valid = F.forall(places, lambda x: x.isNotNull())
        return F.when(
            is_valid, F.zip_with(digits, places["low"], lambda digit, low: digit + low)
        )

    return let(places, run_rounds)


def _place(digit: Column, low: int | Column, radix: int | Column) -> Column:
    return F.struct(
        digit.cast("int").alias("digit"),
        F.lit(low).alias("low"),
        F.lit(radix).alias("radix"),
    )


def _to_delimited_string(numbers: Column) -> Column:
    return F.array_join(numbers.cast("array<string>"), ",")
