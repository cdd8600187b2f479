"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from demandtide.sources.file_sets import FileSet
from demandtide.sources.files import Files

CASE_FEATURES = tuple(f"col_{number:02d}" for number in range(1, 11))

SCHEMAS = {
    "shop_orders": "order_id bigint, order_date date, agent_id bigint, client_id bigint",
    "order_lines": "product_id bigint, order_id bigint, quantity bigint, line_ts timestamp_ntz",
    "products": "product_id bigint, category string, description string",
    "shop_clients": "client_id bigint",
    "sales_agents": "agent_id bigint, store_id bigint",
    "day_requests": (
        "request_id bigint, sale_date string, n_orders bigint, lines_per_order bigint, "
        "quantity bigint"
    ),
    "model_settings": "set_name string, setting_name string, setting_value string",
    "labelled_cases": ", ".join(
        ["case_id bigint", *(f"{name} double" for name in CASE_FEATURES), "target int"]
    ),
    "export_lines": (
        "file_id bigint, line_no int, outlet_id bigint, layout string, "
        "exported_at timestamp_ntz, line_text string"
    ),
    "forecast_log": (
        "series_id bigint, model_name string, case_id date, actual bigint, prediction double"
    ),
}

# Approximate micro-batch size per core when processing a backlog.
STREAM_BYTES_PER_CORE = 512 * 1024 * 1024

# By default, Spark ignores newly arrived files whose modification time is over a week old.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inputs:
    """An input directory that stores each table as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a full table. The explicit schema avoids a schema inference job."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def sales(self) -> tuple[DataFrame, DataFrame]:
        """Read the orders and order lines."""
        return self.read("shop_orders"), self.read("order_lines")

    def files(self, name: str, path: str = "") -> FileSet:
        """Return the table as a :class:`FileSet`. ``path`` overrides the location but keeps the table's schema."""
        return FileSet(
            self.spark, path or f"{self.folder}/{name}.parquet", SCHEMAS[name]
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream that picks up new files as they arrive."""
        path = f"{self.folder}/{name}.parquet"
        if Files(self.spark, path).is_file(path):
            # The file stream source accepts a directory or a glob pattern, but not a plain file path.
            path = f"{self.folder}/{{{name}.parquet}}"
        batch_bytes = STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.schema(SCHEMAS[name]).parquet(path)
