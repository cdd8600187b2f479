"""One-vs-rest gradient boosting that trains all classes in shared passes over the data.

MLlib bins, caches and scans the rows again for each class, as objects of a few hundred bytes. Here they are binned
once, to one byte per value, and one Spark job per tree level sums the residuals of all classes. The driver collects
only those sums. Binning, loss and split selection follow MLlib's rules, and the result is a list of MLlib models.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import add, itemgetter
from typing import Any

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from demandtide.kernels.histograms import (
    BLOCK_SCHEMA,
    advanced,
    binned,
    first_block,
    residual_sums,
)
from demandtide.models.settings import TreeSettings
from demandtide.runtime import checkpointed

# MLlib's default bin count and its sample size for computing bin edges. Training still uses all rows.
N_BINS, EDGE_CASES = 32, 10_000

# Each tree level is a Spark job, so use one task per core unless the rows per task would fall outside these bounds.
MIN_TASK_CASES, MAX_TASK_CASES = 20_000, 2_000_000

# Maximum bins returned per task, at 24 bytes each. Deep trees take several passes per level to stay within it.
MAX_PASS_BINS = 250_000

# Maximum treeReduce fan-in: the number of task results merged by any one task or by the driver.
MERGE_WIDTH = 32

# Checkpoint interval for the margins, in rounds. It limits recomputation after an executor is lost.
CHECKPOINT_ROUNDS = 10


@dataclass
class _Node:
    """A tree node. A tree is a list of nodes, with a split's children at indices ``left`` and ``left + 1``."""

    depth: int = 0
    value: float = 0.0
    variance: float = math.inf
    gain: float = 0.0
    feature: int = 0
    cut: int = N_BINS
    left: int | None = None


def train_class_boosters(
    train_df: DataFrame, n_rows: int, n_classes: int, settings: TreeSettings, seed: int
) -> list[GBTClassificationModel]:
    """Train one booster for each zero-based ``label`` from an array of finite ``features``."""
    spark = train_df.sparkSession
    edges = _compute_bin_edges(train_df, n_rows, seed)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / MIN_TASK_CASES),
        n_cores * math.ceil(n_rows / n_cores / MAX_TASK_CASES),
    )
    binned_df = checkpointed(
        train_df.mapInArrow(partial(binned, edges), BLOCK_SCHEMA).repartition(n_tasks)
    )
    blocks = binned_df.rdd.zipWithUniqueId().map(partial(first_block, n_classes))
    persisted_rdds = []
    trees_by_round = []
    weights = [1.0] + [float(settings.eta)] * (settings.num_round - 1)
    try:
        for round_no, weight in enumerate(weights):
            persisted_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if round_no and round_no % CHECKPOINT_ROUNDS == 0:
                blocks.checkpoint()
            trees = _grow_trees(blocks, n_classes, edges, round_no, settings, seed)
            trees_by_round.append(trees)
            if round_no:
                persisted_rdds.pop(0).unpersist()
            margin_updates = [
                weight * np.array([node.value for node in tree]) for tree in trees
            ]
            blocks = blocks.map(
                partial(
                    advanced,
                    [_build_routing_arrays(tree) for tree in trees],
                    margin_updates,
                )
            )
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return [
        _to_mllib_model(spark, trees, weights, edges) for trees in zip(*trees_by_round)
    ]


def _compute_bin_edges(train_df: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Compute approximately equal-frequency bin edges for each feature, using midpoints between distinct values."""
    sampled_rows = (
        train_df.select("features")
        .sample(min(EDGE_CASES / n_rows, 1.0), seed)
        .collect()
    )
    edges = []
    for column in np.array([row.features for row in sampled_rows]).T:
        values, counts = np.unique(column, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > N_BINS:
            cumulative_counts = counts.cumsum().tolist()
            edge_indices = []
            for index in range(len(midpoints)):
                target_count = (len(edge_indices) + 1) * len(column) / N_BINS
                if abs(cumulative_counts[index] - target_count) < abs(
                    cumulative_counts[index + 1] - target_count
                ):
                    edge_indices.append(index)
            midpoints = midpoints[edge_indices]
        edges.append(midpoints)
    return edges


def _grow_trees(
    blocks: RDD,
    n_classes: int,
    edges: Sequence[np.ndarray],
    round_no: int,
    settings: TreeSettings,
    seed: int,
) -> list[list[_Node]]:
    """Grow one tree per class, level by level, for a single boosting round."""
    trees = [[_Node()] for _ in range(n_classes)]
    reduce_depth = max(math.ceil(math.log(blocks.getNumPartitions(), MERGE_WIDTH)), 1)
    for depth in range(settings.max_depth):
        impure_nodes = [
            (label, index)
            for label, tree in enumerate(trees)
            for index, node in enumerate(tree)
            if node.depth == depth and abs(node.variance) >= math.ulp(1)
        ]
        routes = [_build_routing_arrays(tree) for tree in trees]
        for node_batch in batched(
            impure_nodes, max(MAX_PASS_BINS // (N_BINS * len(edges)), 1)
        ):
            nodes_by_class = groupby(node_batch, itemgetter(0))
            requests = [
                (label, routes[label], [index for _, index in nodes])
                for label, nodes in nodes_by_class
            ]
            sums_rdd = blocks.mapPartitions(
                partial(
                    residual_sums, requests, N_BINS, round_no, settings.subsample, seed
                )
            )
            sums = sums_rdd.treeReduce(add, reduce_depth)
            for position, (label, index) in enumerate(node_batch):
                _split_node(trees[label], index, sums[:, :, position], settings)
    return trees


@np.errstate(divide="ignore", invalid="ignore")
def _split_node(
    tree: list[_Node], index: int, sums: np.ndarray, settings: TreeSettings
) -> None:
    """Apply the split with the largest variance reduction, if the settings allow any. Ties use the first candidate."""
    node, left = tree[index], sums.cumsum(axis=-1)
    totals = left[:, 0, -1]
    right = left[..., -1:] - left
    if not (n_rows := totals[0]):
        return
    if not node.depth:
        node.value, node.variance = totals[1] / n_rows, _variance(totals)
    gains = (
        node.variance
        - left[0] / n_rows * _variance(left)
        - right[0] / n_rows * _variance(right)
    )
    is_allowed = (
        np.minimum(left[0], right[0]) >= max(settings.min_child_weight, 1)
    ) & (gains >= settings.gamma)
    gains = np.where(is_allowed, gains, 0)
    feature, split_bin = divmod(int(gains.argmax()), N_BINS)
    if gains[feature, split_bin] > 0:
        node.gain, node.feature, node.cut, node.left = (
            gains[feature, split_bin] * n_rows,
            feature,
            split_bin,
            len(tree),
        )
        for child_sums in (left[:, feature, split_bin], right[:, feature, split_bin]):
            tree.append(
                _Node(
                    node.depth + 1, child_sums[1] / child_sums[0], _variance(child_sums)
                )
            )


def _variance(sums: np.ndarray) -> np.ndarray:
    count, total, sum_squares = sums
    return (sum_squares - total * total / count) / count


def _build_routing_arrays(tree: Sequence[_Node]) -> tuple:
    node_routes = [
        (node.feature, node.cut, node.left or index) for index, node in enumerate(tree)
    ]
    return tree[-1].depth, *map(np.array, zip(*node_routes))


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Sequence[_Node]],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Convert the trees to an MLlib model for scoring and saving. PySpark has no API for this, so call the JVM."""
    gateway = spark.sparkContext._gateway
    uid = f"gbtc_{uuid.uuid4().hex}"
    jvm = gateway.jvm.org.apache.spark
    leaf_cls = jvm.ml.tree.LeafNode
    internal_cls = jvm.ml.tree.InternalNode
    split_cls = jvm.ml.tree.ContinuousSplit
    tree_cls = jvm.ml.regression.DecisionTreeRegressionModel

    def to_java_array(element_type: Any, items: Sequence) -> Any:
        java_array = gateway.new_array(element_type, len(items))
        for index, item in enumerate(items):
            java_array[index] = item
        return java_array

    # MLlib weights each gain by its node's row count. These gains are already weighted, so use a count of 1.
    unit_stats = jvm.mllib.tree.impurity.VarianceCalculator(
        to_java_array(gateway.jvm.double, [1.0, 0.0, 0.0]), 1
    )

    def to_java_node(tree: Sequence[_Node], index: int) -> Any:
        node = tree[index]
        if node.left is None:
            return leaf_cls(float(node.value), float(node.variance), unit_stats)
        children = to_java_node(tree, node.left), to_java_node(tree, node.left + 1)
        split = split_cls(node.feature, float(edges[node.feature][node.cut]))
        return internal_cls(
            float(node.value),
            float(node.variance),
            float(node.gain),
            *children,
            split,
            unit_stats,
        )

    java_trees = to_java_array(
        tree_cls, [tree_cls(uid, to_java_node(tree, 0), len(edges)) for tree in trees]
    )
    model_cls = jvm.ml.classification.GBTClassificationModel
    return GBTClassificationModel(
        model_cls(
            uid, java_trees, to_java_array(gateway.jvm.double, weights), len(edges), 2
        )
    )
