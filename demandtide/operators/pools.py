"""Key sampling from a dimension of any size, with or without replacement."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.draws import RandomSampler
from demandtide.functions.evaluation import evaluate_once
from demandtide.operators.spread import add_row_numbers


@dataclass(frozen=True)
class KeyPool:
    """The keys of a dimension, numbered so that they can be sampled by an equi-join on a random index."""

    key: str
    numbered: DataFrame
    size: int

    @classmethod
    def of(cls, dimension: DataFrame, key: str) -> KeyPool:
        """Build a pool from the unique ``key`` column, assigning a 1-based ``idx`` in ascending key order."""
        return cls(key, *add_row_numbers(dimension.select(key), [key], "idx"))

    def draw(self, df: DataFrame, sampler: RandomSampler) -> DataFrame:
        """Sample a key for each row uniformly with replacement; the key is null if the pool is empty."""
        return self._look_up(df, sampler.integer(self.key, 1, max(self.size, 1)))

    def deal(
        self, df: DataFrame, sampler: RandomSampler, draw_index: Column
    ) -> DataFrame:
        """Sample without replacement, taking the key at the 0-based ``draw_index`` of a random permutation.

        Rows with the same ``sampler`` keys share one permutation, so their distinct indices get distinct
        keys. The permutation is never materialized: its cost scales with the row count, not the pool size.
        """
        indexed = df.withColumns(
            {"_deck": sampler.bits(self.key), "_place": draw_index}
        )
        for round_expr in _build_permutation_exprs(max(self.size, 1)):
            indexed = indexed.withColumn("_place", F.expr(round_expr))
        # Stop the optimizer from inlining every round into the join key, which would grow exponentially.
        return self._look_up(indexed, evaluate_once(F.col("_place") + 1)).drop(
            "_deck", "_place"
        )

    def _look_up(self, df: DataFrame, index: Column) -> DataFrame:
        return (
            df.withColumn("idx", index).join(self.numbered, "idx", "left").drop("idx")
        )


def _build_permutation_exprs(size: int) -> list[str]:
    """Build SQL expressions that, applied in order, permute ``_place`` over ``range(size)``, seeded by ``_deck``.

    Each round arranges the indices in a near-square grid, rotates each column by a random offset and
    transposes: a Feistel round on an arbitrary domain (Black and Rogaway, 2002). A random rotation of
    the whole range then mixes in the few indices outside the grid and makes every key equally likely.
    Small grids mix slowly, so they get more rounds.
    """
    height = min(size, max(2, math.isqrt(size)))
    width = size // height

    def build_round_expr(round_index: int) -> str:
        row = f"(_place div {width})"
        column = f"(_place % {width})"
        shifted_row = (
            f"({row} + (xxhash64(_deck, {round_index}, {column}) >>> 2)) % {height}"
        )
        transposed = f"if(_place < {height * width}, {column} * {height} + {shifted_row}, _place)"
        return f"({transposed} + (xxhash64(_deck, {round_index}) >>> 2)) % {size}"

    return [
        build_round_expr(round_index)
        for round_index in range(max(6, 48 // max(3, size.bit_length())))
    ]
