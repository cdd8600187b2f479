"""A job's output directory: its tables, exports, models and streaming checkpoints."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.runtime import new_scratch_path, map_concurrently
from demandtide.sources.files import Files
from demandtide.sources.tables import AppendTable, MergeTable, Table, TablePair

_VALID_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Warehouse:
    """Named outputs under ``root``, which defaults to a new directory on the cluster's shared storage.

    Reuse the same ``root`` to rerun, resume or continue a job.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        self.files = Files(spark, self.root)

    def path(self, *names: str) -> str:
        """Build a path under the root, validating each name to prevent path traversal."""
        for name in names:
            if not _VALID_NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} is not a plain name of letters, digits and _.-"
                )
        return "/".join([self.root, *names])

    def table(
        self, name: str, schema: str | None = None, partition: Column | None = None
    ) -> Table:
        """Return a table that is overwritten in full."""
        return Table(self.spark, self.files, self.path(name), schema, partition)

    def table_pair(
        self, name: str, is_accepted: Column, accepted_label: str, rejected_label: str
    ) -> TablePair:
        """Return two tables that are overwritten together, each stored at ``<name>/part=<label>``."""
        partition = F.when(is_accepted, accepted_label).otherwise(rejected_label)
        return TablePair(self.spark, self.files, self.path(name), partition=partition)

    def append_table(
        self, name: str, schema: str, partition: Column | None = None
    ) -> AppendTable:
        """Return an append-only table that is written in batches."""
        return AppendTable(self.spark, self.files, self.path(name), schema, partition)

    def merge_table(self, name: str, schema: str, partition: Column) -> MergeTable:
        """Return a keyed table that supports upserts and additive merges."""
        return MergeTable(self.spark, self.files, self.path(name), schema, partition)

    def replace_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite several tables concurrently and read each back."""
        return map_concurrently(
            self.spark, lambda name: self.table(name).replace(tables[name]), tables
        )


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the temporary view ``name`` from ``df`` and return it as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
