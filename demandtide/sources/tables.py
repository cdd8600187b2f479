"""Output tables: plain Parquet directories that support overwrite, append and merge.

Parquet has no transactions, so writes are made idempotent instead. Appends and merges carry
a batch ID, and the table records each applied batch. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandtide.operators.joins import null_safe_join
from demandtide.runtime import map_concurrently
from demandtide.sources.files import Files

PARTITION_COLUMN = "part"
BATCH_COLUMN = "batch"


class ParquetFolder:
    """Base class for tables: a directory of Parquet files with a known schema.

    ``schema`` declares the columns; if omitted, it is taken from the data written. ``partition`` is a
    low-cardinality expression, such as the month of a date, used to partition the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Files,
        path: str,
        schema: str | None = None,
        partition: Column | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._files = files
        self._declared = StructType.fromDDL(schema) if schema else None
        self._partition = None
        if partition is not None:
            self._partition = F.coalesce(partition.cast("string"), F.lit("none"))
        parent, _, name = path.rpartition("/")
        self._schema_file = f"{parent}/_schemas/{name}.json"

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``partitions`` as returned by :meth:`partitions_of`."""
        return self._scan(self.path, partitions)

    def partitions_of(self, rows: DataFrame) -> list[str] | None:
        """Return the distinct partition values of ``rows``, or None if the table is unpartitioned."""
        if self._partition is None:
            return None
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def _schema(self) -> StructType:
        if self._declared is not None:
            return StructType(list(self._declared))
        saved_schema = self._files.read_record(self._schema_file)
        if not saved_schema:
            raise LookupError(f"no table has been written at {self.path}")
        return StructType.fromJson(saved_schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the declared schema and save the schema file, which marks the table as managed."""
        if self._files.exists(self.path) and not self._files.exists(self._schema_file):
            raise FileExistsError(
                f"{self.path} exists and is not a table of this library"
            )
        if self._declared is not None:
            rows = rows.select(*self._declared.names).to(self._declared)
        schema = rows.schema.toNullable().json()
        if schema != self._files.read_text(self._schema_file):
            self._files.write_text(self._schema_file, schema)
        return rows

    def _write(
        self, rows: DataFrame, path: str, overwrite_mode: str = "static"
    ) -> None:
        writer = rows.write
        if self._partition is not None:
            writer = self._arrange(
                rows.withColumn(PARTITION_COLUMN, self._partition)
            ).write.partitionBy(PARTITION_COLUMN)
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            path, mode="overwrite"
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance to avoid small files while still splitting large partitions across tasks."""
        return rows.hint("rebalance", PARTITION_COLUMN)

    def _scan(
        self,
        path: str,
        partitions: Sequence[str] | None,
        **extra_partition_columns: str,
    ) -> DataFrame:
        schema = self._schema()
        for name, data_type in extra_partition_columns.items():
            schema.add(name, data_type)
        if not self._files.exists(path):
            return self._spark.range(0).limit(0).select().to(schema)
        if self._partition is None:
            return self._spark.read.schema(schema).parquet(path)
        rows = self._spark.read.schema(schema.add(PARTITION_COLUMN, "string")).parquet(
            path
        )
        if partitions is not None:
            rows = rows.filter(F.col(PARTITION_COLUMN).isin(list(partitions)))
        return rows.drop(PARTITION_COLUMN)

    def _has_applied(self, batch_id: int | str) -> bool:
        return self._files.exists(f"{self.path}/_applied/{batch_id}")

    def _mark_applied(self, batch_id: int | str) -> None:
        self._files.write_text(f"{self.path}/_applied/{batch_id}", "")


class Table(ParquetFolder):
    """A table that is overwritten in full."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Create or overwrite the table with ``rows`` and read it back."""
        self._write(self._conform(rows), self.path)
        return self.read()


class TablePair(Table):
    """Accepted and rejected rows, stored as two partitions written by a single job.

    The rows are computed once without caching, and both partitions are committed together.
    """

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Skip rebalancing: two files per task don't justify a shuffle."""
        return rows


class AppendTable(ParquetFolder):
    """An append-only table with one directory per numbered batch."""

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append a batch (the next ID by default) and read it back. Reusing an ID overwrites that batch."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        self._write(self._conform(rows), f"{self.path}/{BATCH_COLUMN}={batch_id}")
        self._mark_applied(batch_id)
        return self.read_batch(batch_id)

    def read_batch(
        self, batch_id: int, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        return self._scan(f"{self.path}/{BATCH_COLUMN}={batch_id}", partitions)

    def next_batch(self) -> int:
        """Return the ID following that of the last committed batch."""
        return (
            max(map(int, self._files.names_in(f"{self.path}/_applied")), default=-1) + 1
        )

    def read(
        self, partitions: Sequence[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table. ``before`` excludes that batch and later ones, so a retry doesn't see its own output."""
        rows = self._scan(self.path, partitions, **{BATCH_COLUMN: "long"})
        if before is not None:
            rows = rows.filter(F.col(BATCH_COLUMN) < before)
        return rows.drop(BATCH_COLUMN)


class AppendPair(AppendTable):
    """An append-only table with two partitions that can be read separately."""

    _arrange = TablePair._arrange


class MergeTable(Table):
    """A keyed table that merges changes by rewriting only the affected partitions.

    The partition must be derived from the key. Each merge is staged before it is published,
    so an interrupted publish is completed by the next merge.
    """

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | str | None = None,
        removes_rows: bool = False,
    ) -> None:
        """Write ``merge_fn(existing, changes)``, unless this batch has already been applied.

        ``changes`` must have one row per key. Without a ``batch_id``, they are always applied. Set ``removes_rows`` if
        ``merge_fn`` can leave a partition empty.
        """
        batch_id = uuid.uuid4().hex if batch_id is None else batch_id
        self._publish_pending()
        if self._has_applied(batch_id):
            return
        changes = self._conform(changes)
        if not self._files.exists(f"{self.path}/_applied"):
            self._write(changes, self.path)
            self._mark_applied(batch_id)
            return
        with self._files.staging_folder(f"{self.path}/_staged") as staging_dir:
            changes.write.parquet(f"{staging_dir}/changes")
            changes = self._spark.read.schema(changes.schema).parquet(
                f"{staging_dir}/changes"
            )
            affected_partitions = self.partitions_of(changes)
            merge_fn(self.read(affected_partitions), changes).write.parquet(
                f"{staging_dir}/merged"
            )
            pending = {"batch": batch_id, "folder": staging_dir.rpartition("/")[2]}
            if removes_rows:
                merged = self._spark.read.schema(changes.schema).parquet(
                    f"{staging_dir}/merged"
                )
                pending["emptied"] = sorted(
                    set(affected_partitions) - set(self.partitions_of(merged))
                )
            self._files.write_text(f"{self.path}/_pending", json.dumps(pending))
            self._publish_pending()

    def upsert(
        self,
        changes: DataFrame,
        key_columns: Sequence[str],
        batch_id: int | str | None = None,
    ) -> None:
        """Insert rows with new keys and replace rows with existing keys. Key matching is null-safe."""

        def upsert_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return null_safe_join(
                existing, updates, key_columns, "left_anti"
            ).unionByName(updates)

        self.merge(changes, upsert_rows, batch_id)

    def accumulate(
        self,
        changes: DataFrame,
        key_columns: Sequence[str],
        batch_id: int | str,
        count: str | None = None,
    ) -> None:
        """Add each non-key column of ``changes`` to the stored value.

        A row is deleted when signed deltas bring the column named by ``count`` to zero.
        """
        sum_exprs = [
            F.sum(name).alias(name)
            for name in changes.columns
            if name not in key_columns
        ]

        def add_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
            totals = existing.unionByName(deltas).groupBy(*key_columns).agg(*sum_exprs)
            return totals.filter(F.col(count) != 0) if count else totals

        self.merge(changes, add_deltas, batch_id, removes_rows=bool(count))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and reset the record of applied batches."""
        result = super().replace(rows)
        self._mark_applied("replaced")
        return result

    def _publish_pending(self) -> None:
        pending = self._files.read_record(f"{self.path}/_pending")
        if pending and not self._has_applied(pending["batch"]):
            merged_path = f"{self.path}/_staged/{pending['folder']}/merged"
            rows = self._spark.read.schema(self._schema()).parquet(merged_path)
            self._write(rows, self.path, "dynamic")
            emptied_dirs = [
                f"{self.path}/{PARTITION_COLUMN}={name}"
                for name in pending.get("emptied", ())
            ]
            map_concurrently(
                self._spark,
                lambda path: rows.limit(0).write.parquet(path, "overwrite"),
                emptied_dirs,
            )
            self._mark_applied(pending["batch"])
