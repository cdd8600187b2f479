"""Read a directory of outlet CSV files as numbered lines."""

from __future__ import annotations

import math
import threading
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtide.operators.joins import join_dimension
from demandtide.runtime import ROW_GROUP_BYTES, estimate_size_bytes
from demandtide.sources.scratch import Materializer, stored

LAYOUTS = ("daily", "pivot", "predictions")

# Matches both daily/5/17.csv and the Hive-style layout=daily/outlet_id=5/file_id=17/part-0.txt that Spark writes.
EXPORT_PATH_PATTERN = f"/(?:layout=)?({'|'.join(LAYOUTS)})/(?:outlet_id=)?(-?[0-9]+)/(?:file_id=)?(-?[0-9]+)(?:[./][^/]*)?$"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def read_export_folder(
    spark: SparkSession, folder: str, store: Materializer = stored
) -> tuple[DataFrame, DataFrame]:
    """Return the lines (``export_lines`` columns plus ``path``, without ``exported_at``) and the skipped paths.

    A file is skipped if its layout, outlet ID and file ID can't be parsed from its path, or if a path that sorts
    later has the same values.

    Spark reads large files in byte-range splits whose boundaries depend on the cores available at the time. The files
    are therefore scanned exactly once and materialized with ``store``, tagging each line with its split offset.
    A line's number is its position in the split plus the line count of the preceding splits, so no lines are sorted.

    Layouts are materialized in sequence, so a filter on ``layout`` reads and numbers only that layout's lines.
    """
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    text_df = _scan_text_files(spark, folder, min_tasks)
    raw_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line_text"),
    )
    # Spark prunes files using the path filter, so each file is opened by only one of these scans.
    path_layout = _extract_layout(F.col("path"))
    scans = [
        raw_df.filter(path_layout == name).withColumn("layout", F.lit(name))
        for name in LAYOUTS
    ]
    scans.append(
        raw_df.filter(~path_layout.isin(*LAYOUTS)).withColumn("layout", F.lit(""))
    )
    # A single task reads each split sequentially, so IDs are consecutive within a split.
    scanned_df = reduce(DataFrame.union, scans).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    # Spark adds megabytes of open cost per file, so every few small files would get their own task and output file.
    n_tasks = max(min_tasks, math.ceil(estimate_size_bytes(text_df) / ROW_GROUP_BYTES))
    scanned_df = store(
        scanned_df.withColumn("range_hash", F.xxhash64("path", "offset")).coalesce(
            n_tasks
        )
    )
    path_cols = {
        name: F.nullif(
            F.regexp_extract("path", EXPORT_PATH_PATTERN, group), F.lit("")
        ).try_cast(dtype)
        for group, (name, dtype) in enumerate(
            {"layout": "string", "outlet_id": "long", "file_id": "long"}.items(), 1
        )
    }
    is_latest = F.col("path") == F.max("path").over(Window.partitionBy(*path_cols))
    lines_before = F.sum("n_lines").over(
        Window.partitionBy(*path_cols, "path").orderBy("offset")
    ) - F.col("n_lines")
    splits_df = stored(
        scanned_df.groupBy("path", "offset", "range_hash")
        .agg(F.count("*").alias("n_lines"), F.min("serial").alias("first_serial"))
        .withColumns(path_cols)
        .withColumn("shift", lines_before + 1 - F.col("first_serial"))
        .withColumn(
            "is_used", is_latest & F.isnotnull("outlet_id") & F.isnotnull("file_id")
        )
    )

    def number_lines(layout: str) -> DataFrame:
        # Join on the hash because paths are much longer than lines. The serial range check resolves hash collisions.
        layout_df = scanned_df.filter(F.col("layout") == layout).select(
            "line_text", "serial", "range_hash"
        )
        df = join_dimension(
            layout_df, splits_df.filter("is_used").drop("layout"), "range_hash", hot=[]
        )
        df = df.filter("serial - first_serial between 0 and n_lines - 1").withColumn(
            "layout", F.lit(layout)
        )
        return df.selectExpr(
            *path_cols, "int(serial + shift) as line_no", "line_text", "path"
        )

    return (
        reduce(DataFrame.union, map(number_lines, LAYOUTS)),
        splits_df.filter("not is_used").select("path").distinct(),
    )


def _extract_layout(path: Column) -> Column:
    """Extract the layout from a path matching ``EXPORT_PATH_PATTERN``. The regex is too slow to run on every line."""
    segments = (
        F.substring_index(F.substring_index(path, "/", -depth), "/", 1)
        for depth in (3, 4)
    )
    inner, outer = (F.substring_index(segment, "=", -1) for segment in segments)
    return F.when(inner.isin(*LAYOUTS), inner).otherwise(outer)


def _scan_text_files(
    spark: SparkSession, folder: str, max_listing_tasks: int
) -> DataFrame:
    """Read text files recursively. Only a session config stops Spark from running a listing task per subdirectory."""
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, min(max_listing_tasks, int(original_parallelism))
        )
        try:
            return spark.read.text(folder, recursiveFileLookup=True)
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)
