"""Numeric helpers for cases where Spark built-ins are imprecise or need several calls."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"


def rounded_quotient(total: str, count: str) -> Column:
    """Divide two integer SQL expressions, rounding to 2 decimal places with ties away from zero.

    Uses integer arithmetic because a floating-point quotient such as 201 / 200 falls just
    below the midpoint and would round the wrong way. ``count`` must be positive.
    """
    hundredths = f"(200 * ({total} % {count}) + if({total} < 0, -{count}, {count})) div (2 * {count})"
    return F.expr(f"double({total} div {count} + {hundredths} * 0.01)")


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def angle(position: Column, period: float) -> Column:
    """Convert a position within a cycle of length ``period`` to radians."""
    return position * math.tau / period


def id_bucket_start(id_col: str, least_bits: int) -> Column:
    """Return the lower bound of the range bucket containing each id. Buckets span at least ``2 ** least_bits`` ids.

    Above that minimum, bucket width grows with the id but stays under 1% of it, so even sparse ids need few buckets.
    """
    bits = f"greatest(length(bin({id_col})) - 8, {least_bits})"
    return F.expr(f"shiftleft(shiftright({id_col}, {bits}), {bits})")
