"""Row numbering, expansion and ranking that avoid skew and single-partition bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.runtime import checkpointed, get_shuffle_partitions

EXPLODE_CHUNK_SIZE = 10_000


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> tuple[DataFrame, int]:
    """Add the cumulative sum of ``value``, including the current row; also return the grand total.

    ``order_by`` must be unique. Each range partition is summed independently, and only its subtotal is
    collected to the driver. Range boundaries are sampled, so a checkpoint keeps them stable across actions.
    """
    partitioned_df = checkpointed(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    ordered_subtotals = (
        subtotals.get(index) or 0 for index in range(max(subtotals, default=0) + 1)
    )
    offsets = list(accumulate(ordered_subtotals, initial=0))
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    result_df = partitioned_df.withColumn(
        output_col, partition_offset + F.sum(value).over(running_window)
    )
    return result_df.drop("_range"), offsets[-1]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers; also return the row count. ``order_by`` must be unique."""
    return add_running_total(df, order_by, F.lit(1), output_col)


def repeat_rows(
    df: DataFrame,
    key: Sequence[str],
    times: Column,
    index_col: str,
    in_order: bool = False,
) -> DataFrame:
    """Repeat each row ``times`` times, with a 0-based ``index_col``; drop rows with a null or non-positive count.

    Rows are split into chunks and shuffled *before* they are fully exploded, so the shuffle is small and
    even one very large count is distributed across tasks. Spark estimates the result to be as small as
    the input, so keep it on the left side of outer joins, where it can't be broadcast.

    ``in_order`` range-partitions by key, which enables data skipping on the written files.
    This costs an extra pass over ``df``.
    """
    chunks = (
        df.withColumn("_times", times.cast("bigint"))
        .filter("_times > 0")
        .withColumn(
            "_from",
            F.expr(
                f"explode(sequence(0L, greatest(_times - 1, 0), {EXPLODE_CHUNK_SIZE}L))"
            ),
        )
    )
    repartition = chunks.repartitionByRange if in_order else chunks.repartition
    chunks = repartition(get_shuffle_partitions(df.sparkSession), *key, "_from")
    repeat_index = F.expr(
        f"explode(sequence(_from, least(_from + {EXPLODE_CHUNK_SIZE}, _times) - 1))"
    )
    return chunks.withColumn(index_col, repeat_index).drop("_times", "_from")


def explode_date_range(
    df: DataFrame, key: Sequence[str], start_date: Column, end_date: Column
) -> DataFrame:
    """Explode each row into one per ``order_date`` in the inclusive range, with a 0-based ``day_index``."""
    exploded_df = repeat_rows(df, key, F.datediff(end_date, start_date) + 1, "_index")
    index = F.col("_index").cast("int")
    return exploded_df.select(
        *df.columns, (start_date + index).alias("order_date"), index.alias("day_index")
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``position``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def get_latest_records(
    df: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the ``version_cols`` and ``value_cols`` of the record with the highest version for each key.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    latest = F.max(F.struct(*version_cols, *value_cols)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")
