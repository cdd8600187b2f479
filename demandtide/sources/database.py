"""Manage tables, views and functions in the Spark catalog, so that any SQL in the session can use them by name."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from demandtide.sources.warehouse import Warehouse

_IDENTIFIER = re.compile("[A-Za-z][A-Za-z0-9_]*")


class Database:
    """A database of Spark-managed tables in the session catalog, created if it doesn't exist.

    Without a metastore, the catalog lasts only as long as the session. Each new database therefore gets a unique
    directory under ``databases/`` in the warehouse, to avoid collisions with files left by earlier sessions.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.spark = warehouse.spark
        self.name = _quote_identifier(name)
        location = warehouse.files.qualified(
            warehouse.path("databases", f"{name}-{uuid.uuid4().hex}")
        )
        self.spark.sql(
            f"create database if not exists {self.name} location {to_sql_literal(location)}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table, view or function."""
        return f"{self.name}.{_quote_identifier(name)}"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.sql(f"select * from {self.qualified(name)}")

    def create(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        buckets: tuple[int, str] | None = None,
    ) -> None:
        """Create or replace a table from ``df``. ``buckets`` is the bucket count and the key to bucket and sort by."""
        writer = df.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
        if buckets:
            writer = writer.bucketBy(*buckets).sortBy(buckets[1])
        writer.saveAsTable(self.qualified(name))

    def declare(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> None:
        """Create an empty table with the given schema if it doesn't exist."""
        partitioning = (
            f"partitioned by ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"create table if not exists {self.qualified(name)} ({schema}) using parquet {partitioning}"
        )

    def refresh(self, name: str, df: DataFrame, **partition_spec: str) -> None:
        """Overwrite the data in an existing table or one of its partitions. Columns are matched by name."""
        columns = [
            column for column in self.read(name).columns if column not in partition_spec
        ]
        target = f"{self.qualified(name)} {_partition_clause(partition_spec)}"
        self.spark.sql(
            f"insert overwrite {target} select * from {{rows}}", rows=df.select(columns)
        )

    def drop(self, name: str) -> None:
        """Drop a table and its data if it exists."""
        self.spark.sql(f"drop table if exists {self.qualified(name)}")

    def drop_partition(self, name: str, **partition_spec: str) -> None:
        """Drop a table partition if it exists."""
        self.spark.sql(
            f"alter table {self.qualified(name)} drop if exists {_partition_clause(partition_spec)}"
        )

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. It stores the query text, so it survives dropping and recreating its tables."""
        self.spark.sql(f"create or replace view {self.qualified(name)} as {query}")

    def define_function(
        self, name: str, parameters: str, return_type: str, body: str
    ) -> None:
        """Create or replace a SQL UDF, which Spark inlines at each call site."""
        signature = f"{self.qualified(name)}({parameters}) returns {return_type}"
        self.spark.sql(f"create or replace function {signature} return {body}")


def to_sql_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _partition_clause(spec: dict[str, str]) -> str:
    assignments = ", ".join(
        f"{_quote_identifier(column)} = {to_sql_literal(value)}"
        for column, value in spec.items()
    )
    return f"partition ({assignments})" if spec else ""


def _quote_identifier(name: str) -> str:
    if not _IDENTIFIER.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain name of letters, digits and _")
    return f"`{name}`"
