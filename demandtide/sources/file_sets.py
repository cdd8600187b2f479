"""File-level access to Parquet tables for change detection and incremental reads."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Renaming a file or overwriting it in place produces a new version.
_FILE_VERSION_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


@dataclass(frozen=True)
class FileSet:
    """A Parquet file or a directory of them, read recursively. Names starting with ``_`` or ``.`` are ignored."""

    spark: SparkSession
    path: str
    schema: str

    def listing(self) -> DataFrame:
        """List each file's ``version``, ``path`` and ``size`` without opening it. Fails if the directory is missing."""
        df = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return df.selectExpr(
            f"{_FILE_VERSION_EXPR} as version",
            "_metadata.file_path as path",
            "_metadata.file_size as size",
        )

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the given file versions and add a ``version`` column. Other files are pruned before scan planning."""
        df = self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )
        return df.withColumn("version", F.expr(_FILE_VERSION_EXPR)).filter(
            version_in(versions)
        )


def version_in(versions: Iterable[int]) -> Column:
    """Build an IN predicate on ``version``. Using a SQL string sends even a long list to the JVM in one call."""
    literals = ", ".join(f"{version}L" for version in versions)
    return F.expr(f"version in ({literals})" if literals else "false")
