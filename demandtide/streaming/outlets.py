"""Streaming job for the daily export files of franchise outlets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.dates import year_month
from demandtide.operators.quality import split_by_status
from demandtide.plans import loads
from demandtide.runtime import cached, run_concurrently
from demandtide.sources.csv_lines import validate_daily_lines
from demandtide.sources.inputs import Inputs
from demandtide.sources.warehouse import Warehouse
from demandtide.streaming.micro_batches import process_available_batches

MONTHLY_SCHEMA = "outlet_id bigint, year_month string, n_days bigint, quantity bigint, last_exported_at timestamp_ntz"


def stream_outlet_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``outlet_monthly_sales`` as daily files arrive.

    A revised day must replace its earlier value rather than add to it, so each batch is upserted
    into a daily table and the affected months are re-aggregated from that table.
    """
    warehouse = Warehouse(spark, output_dir)
    daily_table = loads.outlet_daily_table(warehouse, "live_outlet_days")
    monthly_table = warehouse.merge_table(
        "outlet_monthly_sales", MONTHLY_SCHEMA, F.substring("year_month", 1, 4)
    )
    quarantine_table = warehouse.append_table(
        "live_outlet_quarantine", loads.QUARANTINE_SCHEMA
    )

    def process_batch(export_lines: DataFrame, batch_id: int) -> None:
        with cached(validate_daily_lines(export_lines)) as validated_lines:
            valid_lines, invalid_lines = split_by_status(validated_lines)
            partitions, *_ = run_concurrently(
                spark,
                lambda: daily_table.partitions_of(valid_lines),
                lambda: loads.upsert_outlet_days(daily_table, valid_lines, batch_id),
                lambda: quarantine_table.append(invalid_lines, batch_id),
            )
            monthly_table.upsert(
                _aggregate_changed_months(daily_table.read(partitions), valid_lines),
                ["outlet_id", "year_month"],
                batch_id,
            )

    daily_lines = (
        Inputs(spark, data_dir).stream("export_lines").filter("layout = 'daily'")
    )
    process_available_batches(
        daily_lines, warehouse, "outlet_monthly_sales", process_batch
    )
    return monthly_table.read()


def _aggregate_changed_months(
    current_days: DataFrame, changed_days: DataFrame
) -> DataFrame:
    month = F.trunc("order_date", "month").alias("month")
    return (
        current_days.groupBy("outlet_id", month)
        .agg(
            F.count("*").alias("n_days"),
            F.sum("quantity").alias("quantity"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .join(
            changed_days.select("outlet_id", month).distinct(),
            ["outlet_id", "month"],
            "left_semi",
        )
        .withColumn("year_month", year_month("month"))
    )
