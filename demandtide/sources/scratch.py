"""Intermediate Parquet tables in the shared checkpoint directory.

Like a checkpoint, a scratch table truncates the lineage and survives executor loss. Unlike a checkpoint, it is
compressed, supports column pruning, and gives Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from demandtide.runtime import new_scratch_path, get_checkpoint_dir
from demandtide.sources.files import Files

Materializer = Callable[[DataFrame], DataFrame]

_scoped_materializer: ContextVar[Materializer | None] = ContextVar(
    "short_lived", default=None
)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a new table, kept after the run unless created within :func:`short_lived_tables`."""
    materialize = _scoped_materializer.get()
    return (
        materialize(rows)
        if materialize
        else _write_and_reload(rows, new_scratch_path(rows.sparkSession))
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like :func:`stored` whose tables are deleted when the block exits successfully."""
    checkpoint_dir = get_checkpoint_dir(spark)
    table_ids = itertools.count()
    with Files(spark, checkpoint_dir).staging_folder(checkpoint_dir) as staging_dir:
        yield lambda rows: _write_and_reload(rows, f"{staging_dir}/{next(table_ids)}")


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On successful exit, delete the tables that this thread created with :func:`stored` inside the block.

    Use it around operators whose results are written elsewhere before the block ends.
    """
    with scratch_tables(spark) as materialize:
        token = _scoped_materializer.set(materialize)
        try:
            yield
        finally:
            _scoped_materializer.reset(token)


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
