"""Helpers that prevent Spark from re-evaluating an expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in an optimization barrier so that downstream filters and joins don't recompute it.

    The optimizer inlines a column's expression into every predicate that references it, regardless
    of cost, but doesn't inline through a generator. Use at most once per ``select`` or ``withColumn``.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
