"""Spark session setup and helpers for partitioning, checkpointing and concurrent job submission."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16

# A row group can't be split across tasks, and a Parquet file of this size usually has a single row group.
ROW_GROUP_BYTES = 32 * 1024 * 1024

# Narrow rows expand to over ten times their Parquet size when a task sorts or hashes them.
TASK_FILE_BYTES = 8 * 1024 * 1024

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each Column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and merge jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_shared_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("demandtide")
    builder = builder.config(map={**SESSION_DEFAULTS, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is only reliable for a plain file scan."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_num_partitions(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the largest source table of ``dfs``; return None if one per core is enough.

    By default, Spark caps shuffle partitions at the session setting and coalesces them by compressed size until
    each holds millions of narrow rows. A checkpointed source contributes its existing partition count.
    """
    spark, n_partitions = dfs[0].sparkSession, 0
    unknown_size = _get_sql_conf(spark).defaultSizeInBytes()
    for df in dfs:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRDD":
                n_partitions = max(n_partitions, leaf.rdd().getNumPartitions())
            elif (
                leaf.nodeName() == "LogicalRelation"
                and (size := leaf.relation().sizeInBytes()) < unknown_size
            ):
                n_partitions = max(n_partitions, math.ceil(size / TASK_FILE_BYTES))
    return (
        n_partitions if n_partitions > spark.sparkContext.defaultParallelism else None
    )


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Hash-partition ``rows`` by ``key``, using :func:`estimate_num_partitions` if a source table is large."""
    n_partitions = estimate_num_partitions(rows)
    return (
        rows.repartition(n_partitions, *key) if n_partitions else rows.repartition(*key)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts
    as long as the process.
    """
    context = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if not checkpoint_dir:
            if context.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="demandtide-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/demandtide-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def repartition_per_core(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame evenly across cores; Spark would otherwise coalesce it.

    Unlike round-robin, range partitioning on the unique ``key`` assigns a recomputed row to the same partition.
    """
    return rows.repartitionByRange(
        rows.sparkSession.sparkContext.defaultParallelism, *key
    )


def ensure_min_parallelism(scan: DataFrame, *key: str) -> DataFrame:
    """Repartition a scan ahead of expensive per-row work, but only if it would leave most cores idle."""
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(
        _get_sql_conf(scan.sparkSession).filesMaxPartitionBytes(), ROW_GROUP_BYTES
    )
    is_small_scan = (
        estimate_size_bytes(scan) * 2 <= n_cores * task_bytes
        and len(scan.inputFiles()) * 2 <= n_cores
    )
    return scan.repartition(n_cores, *key) if is_small_scan else scan


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid a Python task to read them."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for concurrent actions in a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item, submitting the Spark jobs concurrently, and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle."""
    return map_concurrently(spark, lambda action: action(), actions)


def _get_sql_conf(spark: SparkSession) -> Any:
    """Return the session's JVM ``SQLConf``, which exposes parsed settings with sizes in bytes."""
    return spark._jsparkSession.sessionState().conf()
