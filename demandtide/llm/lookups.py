"""Key lookups and per-key aggregations that avoid single-partition bottlenecks and skew from hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.operators.joins import hot_keys
from demandtide.runtime import get_shuffle_partitions
from demandtide.sources.scratch import Materializer

# A Bloom filter has at most 2**20 rows of 64 bits, regardless of the number of keys.
FILTER_SLOT_BITS, FILTER_PROBES = 20, 3


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose ``key`` may be in ``keys_df``, using a broadcast Bloom filter to avoid shuffling ``df``.

    Follow with an exact join to remove false positives, whose rate rises beyond roughly ten million keys.
    ``how="anti"`` returns the complement: rows whose key is definitely not in ``keys_df``.
    """
    slot = F.pmod(F.xxhash64(key), 1 << FILTER_SLOT_BITS)
    probe_mask = F.lit(0).cast("bigint")
    for probe in range(FILTER_PROBES):
        bit = f"int(shiftright(xxhash64({key}), {FILTER_SLOT_BITS + 6 * probe}) & 63)"
        probe_mask = probe_mask.bitwiseOR(F.expr(f"shiftleft(1L, {bit})"))
    bloom = keys_df.groupBy(slot.alias("slot")).agg(F.bit_or(probe_mask).alias("bits"))
    return df.join(
        F.broadcast(bloom),
        [slot == bloom.slot, bloom.bits.bitwiseAND(probe_mask) == probe_mask],
        how,
    )


def materialize_with_salt(df: DataFrame, store: Materializer) -> DataFrame:
    """Materialize ``df`` with a ``salt`` derived from the partition id, so hot keys keep their current distribution."""
    return store(
        df.withColumn(
            "salt", F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
        )
    )


def with_group_aggregates(
    df: DataFrame, key: str, store: Materializer, **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row like a window function, using a salted join to avoid skew."""
    salted = materialize_with_salt(df, store)
    agg_columns = (aggregate.alias(name) for name, aggregate in aggregates.items())
    groups = salted.groupBy(key).agg(F.collect_set("salt").alias("salt"), *agg_columns)
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def with_frequency(df: DataFrame, key: str) -> DataFrame:
    """Add the ``frequency`` of each row's ``key`` in a single shuffle. The key must not be null.

    Rows with hot keys skip the shuffle and get their counts by a broadcast join. There are fewer hot keys than tasks.
    """
    hot_values = hot_keys(df, key)
    is_hot = F.col(key).isin(hot_values)
    non_hot_df = df.filter(~is_hot).withColumn(
        "frequency", F.count("*").over(Window.partitionBy(key))
    )
    if not hot_values:
        return non_hot_df
    hot_frequencies = (
        df.filter(is_hot).groupBy(key).agg(F.count("*").alias("frequency"))
    )
    return non_hot_df.unionByName(
        df.filter(is_hot).join(F.broadcast(hot_frequencies), key)
    )
