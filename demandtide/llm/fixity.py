"""Verify the integrity of WARC file replicas using Merkle trees.

Each file has one tree, with its records as leaves. Each internal node covers a byte range and hashes the child
nodes that start in that range, in offset order. Trees are small relative to the archive: build one where each
replica is stored, or keep the one built at ingestion, and compare only the trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtide.llm.warc import hash_records
from demandtide.runtime import new_scratch_path
from demandtide.sources.scratch import scratch_tables, stored

# Bytes covered by a node at each level. Level 0 holds the records, and the last level covers the entire file.
RANGE_BYTES = (1, 1 << 16, 1 << 21, 1 << 26, 1 << 62)
ROOT_LEVEL = len(RANGE_BYTES) - 1


def build_merkle_trees(records: DataFrame, path: str | None = None) -> DataFrame:
    """Build a Merkle tree per file from :func:`hash_records` output and write them to the new directory ``path``.

    Each node has a ``level``, ``file``, range start ``offset``, total record ``length`` and ``digest``. The table is
    partitioned by level, so comparing roots reads only one partition. Each digest also covers the node's level and
    its children's offsets, so a leaf cannot be mistaken for an internal node and moved records are detected.
    """
    spark = records.sparkSession
    path = path or new_scratch_path(spark)
    with scratch_tables(spark) as materialize:
        levels = [materialize(records).withColumn("level", F.lit(0))]
        for level in range(1, ROOT_LEVEL + 1):
            children = F.sort_array(F.collect_list(F.struct("offset", "digest")))
            serialized_children = F.transform(
                children, lambda child: F.concat_ws(":", child.offset, child.digest)
            )
            digest = F.sha2(
                F.concat_ws(",", F.lit(f"level {level}"), serialized_children), 256
            )
            siblings = levels[-1].groupBy("file", _range_start(level).alias("start"))
            ranges = siblings.agg(
                F.sum("length").alias("length"), digest.alias("digest")
            )
            levels.append(
                ranges.withColumnRenamed("start", "offset").withColumn(
                    "level", F.lit(level)
                )
            )
        nodes = reduce(
            lambda acc, level_df: acc.unionByName(level_df, allowMissingColumns=True),
            levels,
        )
        nodes.write.partitionBy("level").parquet(path)
    return spark.read.schema(nodes.schema).parquet(path)


def compare_roots(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return ``expected_root``, ``actual_root`` and ``intact`` for each ``file`` in either replica.

    A root is null if the file is missing from that replica.
    """
    pairs = _join_replicas(
        _filter_by_level(expected, ROOT_LEVEL), _filter_by_level(actual, ROOT_LEVEL)
    )
    roots = pairs.selectExpr(
        "file", "expected.digest as expected_root", "actual.digest as actual_root"
    )
    return roots.withColumn("intact", F.expr("expected_root <=> actual_root"))


def find_mismatched_records(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the records that differ between two sets of trees, descending only into mismatched nodes.

    Each row has the ``file``, the record's ``record_id`` and ``url``, its expected ``offset`` and ``length``, its
    ``actual_offset`` and ``actual_length``, and a ``finding``:

    - ``moved``: the content is intact but at a different offset, for example after an earlier insertion;
    - ``corrupt``: different content starts at the expected offset;
    - ``missing``: no record starts at the expected offset;
    - ``unexpected``: the record exists only in the actual replica.

    When a file contains identical records, those at unchanged offsets are intact. The rest are paired as ``moved``
    in offset order, so any surplus at the end is reported as lost or added.
    """
    with scratch_tables(expected.sparkSession) as materialize:
        mismatches = None
        for level in range(ROOT_LEVEL, -1, -1):
            sides = [_filter_by_level(tree, level) for tree in (expected, actual)]
            if mismatches is not None:
                parents = mismatches.select("file", F.col("offset").alias("parent"))
                sides = [
                    side.withColumn("parent", _range_start(level + 1)) for side in sides
                ]
                sides = [
                    side.join(parents, ["file", "parent"], "semi") for side in sides
                ]
            mismatches = materialize(
                _join_replicas(*sides).filter("not expected.digest <=> actual.digest")
            )
            if mismatches.isEmpty():
                break
        return stored(_pair_mismatched_records(mismatches))


def audit_replica(
    spark: SparkSession, primary_path: str, replica_path: str
) -> DataFrame:
    """Run :func:`find_mismatched_records` on two WARC directories. Identical ones, even if empty, yield no rows."""
    with scratch_tables(spark) as materialize:
        return find_mismatched_records(
            *(
                build_merkle_trees(hash_records(spark, path, store=materialize))
                for path in (primary_path, replica_path)
            )
        )


def _range_start(level: int) -> Column:
    return F.col("offset") - F.col("offset") % RANGE_BYTES[level]


def _filter_by_level(tree: DataFrame, level: int) -> DataFrame:
    return tree.filter(F.col("level") == level)


def _join_replicas(expected: DataFrame, actual: DataFrame) -> DataFrame:
    node = F.struct("offset", "length", "digest", "record_id", "url")
    join_keys = ["file", "offset"]
    return expected.select(*join_keys, node.alias("expected")).join(
        actual.select(*join_keys, node.alias("actual")), join_keys, "full"
    )


def _pair_mismatched_records(leaves: DataFrame) -> DataFrame:
    """Pair mismatched records from the two replicas by digest, falling back to offset."""
    records = leaves.unpivot("file", ["expected", "actual"], "side", "node").dropna(
        subset="node"
    )
    digest_window = Window.partitionBy("file", "node.digest")
    side_counts = [
        F.count_if(F.col("side") == side).over(digest_window)
        for side in ("expected", "actual")
    ]
    occurrence = F.row_number().over(
        Window.partitionBy("file", "node.digest", "side").orderBy("node.offset")
    )
    digest_key = F.when(
        occurrence <= F.least(*side_counts), F.concat_ws(":", "node.digest", occurrence)
    )
    pairs = (
        records.withColumn(
            "pairing", F.coalesce(digest_key, F.col("node.offset").cast("string"))
        )
        .groupBy("file", "pairing")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("node"))).alias(side)
                for side in ("expected", "actual")
            )
        )
    )
    return pairs.selectExpr(
        "file",
        """case when actual is null then 'missing' when expected is null then 'unexpected'
                when expected.digest = actual.digest then 'moved' else 'corrupt' end as finding""",
        "coalesce(expected, actual).record_id as record_id",
        "coalesce(expected, actual).url as url",
        "expected.offset",
        "expected.length",
        "actual.offset as actual_offset",
        "actual.length as actual_length",
    )
