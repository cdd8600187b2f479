"""Deterministic random sampling based on row keys, independent of partitioning.

``rand(seed)`` returns different values when the data is repartitioned or a task is retried after
a shuffle. Hashing the seed, a label and the row's keys makes the values reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


class RandomSampler:
    """Generate random values for rows identified by ``keys``. Different labels give independent samples."""

    def __init__(self, seed: int, *keys: Column | str) -> None:
        self._seed = seed
        self._keys = keys

    def bits(self, label: str) -> Column:
        """Return 64 random bits as a bigint."""
        return F.xxhash64(F.lit(f"{self._seed}:{label}"), *self._keys)

    def uniform(self, label: str) -> Column:
        """Sample uniformly from [0, 1)."""
        return (
            F.shiftrightunsigned(self.bits(label), 64 - _MANTISSA_BITS)
            * 0.5**_MANTISSA_BITS
        )

    def integer(self, label: str, low: int, high: int) -> Column:
        """Sample a bigint uniformly from ``low`` to ``high``, inclusive."""
        return F.pmod(self.bits(label), high - low + 1) + low

    def normal(self, label: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
        radius = F.sqrt(F.log1p(-self.uniform(f"{label}:radius")) * -2)
        return radius * F.cos(self.uniform(f"{label}:angle") * math.tau)
