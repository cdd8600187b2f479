"""Batch jobs.

Each job takes a SparkSession and ``data_dir``, the directory of input tables, and returns a DataFrame.
Jobs that write take ``output_dir`` as their third argument, defaulting to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds DuckDB SQL reference implementations of the jobs
with exact results, as an independent check.
"""
