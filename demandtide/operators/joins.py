"""Join helpers for skewed or null keys, and for joining small batches to large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.runtime import (
    estimate_num_partitions,
    is_broadcastable,
    get_shuffle_partitions,
)

# Sample fraction and minimum row count for hot key detection. Keys with fewer rows than the minimum
# are too small to cause straggler tasks.
HOT_KEY_SAMPLE, HOT_KEY_MIN_ROWS = 0.001, 50_000


def hot_keys(rows: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, with more rows than an average shuffle partition.

    There are always fewer hot keys than partitions. Reads only the key column. The output affects
    partitioning only, never query results.
    """
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), estimate_num_partitions(rows) or 0
    )
    counts = (
        rows.select(key)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("n"), F.grouping(key).alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("n"))
        .take(1 + n_partitions)
    )
    if not counts:
        return []
    total, *top_counts = counts
    rows_per_partition = total.n / n_partitions
    return [
        row[0]
        for row in top_counts
        if row.n > max(rows_per_partition, HOT_KEY_MIN_ROWS * HOT_KEY_SAMPLE)
    ]


def hot_keys_by_column(rows: DataFrame, *keys: str) -> dict[str, list]:
    """Return the :func:`hot_keys` of several columns of the same type in a single scan of ``rows``."""
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession), estimate_num_partitions(rows) or 0
    )
    sample_df = (
        rows.select(*keys)
        .sample(HOT_KEY_SAMPLE, seed=0)
        .unpivot([], keys, "key", "value")
    )
    counts_df = sample_df.groupingSets([["key", "value"], []], "key", "value").agg(
        F.count("*").alias("n")
    )
    # The grand total row has a null key and the largest count.
    top_counts = counts_df.orderBy(F.desc("n")).take(1 + len(keys) * n_partitions)
    rows_per_partition = (
        max((row.n for row in top_counts), default=0) / len(keys) / n_partitions
    )
    threshold = max(rows_per_partition, HOT_KEY_MIN_ROWS * HOT_KEY_SAMPLE)
    return {
        key: [row.value for row in top_counts if row.key == key and row.n > threshold]
        for key in keys
    }


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Inner or left join a possibly skewed fact table to a dimension with few rows per ``key``.

    Spark broadcasts a dimension under the session's broadcast threshold. For a larger one, hot keys are
    salted: their fact rows are spread across all partitions and their dimension rows are replicated. AQE
    skew handling alone isn't enough: it uses compressed sizes, so it misses skew from duplicate rows.

    Pass the ``hot`` keys if they are known, or if an extra scan of ``fact_df`` is too expensive.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(dim_df, key, how)
    if hot is None:
        hot = hot_keys(fact_df, key)
    if not hot:
        return partitioned_join(fact_df, dim_df, [key], how)
    is_hot = F.isnull(key) | F.col(key).isin(*hot)
    n_salts = F.when(
        is_hot,
        estimate_num_partitions(fact_df)
        or get_shuffle_partitions(fact_df.sparkSession),
    ).otherwise(1)
    return _salted_join(fact_df, dim_df, key, how, n_salts)


def partitioned_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on a non-skewed ``key``, scaling the partition count with the inputs to bound partition size."""
    if n_partitions := estimate_num_partitions(left, right):
        left = left.repartition(n_partitions, *key)
        right = right.repartition(n_partitions, *key)
    return left.join(right, list(key), how)


def sum_by_key(
    rows: DataFrame, key: str, subkey: str, source: DataFrame | None = None
) -> DataFrame:
    """Sum all other columns by ``key`` and ``subkey``, for data with nearly as many groups as rows.

    A large table is shuffled once, by ``key`` alone, into bounded-size partitions that downstream windows,
    aggregations and joins on that key reuse. Hot keys are pre-aggregated to one row per group. Pass ``source``
    to detect them from a DataFrame that has the same keys and is cheaper to scan.
    """

    def sum_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(key, subkey).agg(
            *(F.sum(name).alias(name) for name in df.drop(key, subkey).columns)
        )

    if not (n_partitions := estimate_num_partitions(rows)):
        return sum_groups(rows)
    if hot := hot_keys(rows if source is None else source, key):
        is_hot = F.coalesce(F.col(key).isin(hot), F.isnull(key))
        rows = rows.filter(~is_hot).unionByName(sum_groups(rows.filter(is_hot)))
    return sum_groups(rows.repartition(n_partitions, key))


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Inner or left equi-join, treating null keys as equal, as ``groupBy`` does."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def filter_to_key_range(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``table`` to the min/max ``key`` range of ``batch``, dropping rows that cannot match.

    Ids increase as orders are entered, so file statistics let the scan skip most files of a large
    table. A small table is returned unfiltered, as it isn't worth the extra scan of the batch.
    """
    if is_broadcastable(table):
        return table
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return table.filter(F.col(key).between(min_key, max_key))


def _salted_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str, n_salts: Column
) -> DataFrame:
    # Salt by input partition id: it spreads even exact duplicates and is stable across task retries.
    salted_df = fact_df.withColumn("_salt", F.spark_partition_id() % n_salts)
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return partitioned_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")
