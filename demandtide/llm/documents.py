"""Shared helpers and conventions for document operators.

An operator takes rows with ``text``, plus an integer ``doc_id`` if it compares rows with each other.
It preserves all input rows and columns and adds its result columns. Result columns replace input columns
of the same name; no other name collisions are possible. Empty input produces an empty result.

A document is identified by the combination of its id and text. Rows that match on both are the same
document and get the same result. Null or reused ids receive no special treatment.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from demandtide.functions.evaluation import evaluate_once
from demandtide.llm.lookups import bloom_prefilter

# Words are delimited by the six ASCII whitespace characters, in both Spark regexes and bytes.split().
WORD_PATTERN = r"\S+"

BATCH_BYTES = 2 << 20


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def count_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def digest(text: Column) -> Column:
    """Return a 128-bit hash of the text. A 64-bit hash would collide across billions of texts."""
    return F.unhex(F.md5(text))


def document_key() -> Column:
    """Return a non-null key that identifies a document and sorts by id, nulls first."""
    # Match the type read back from storage; otherwise joins would add a cast and an extra shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(
        "struct<doc_id: bigint, version: bigint>"
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def map_texts(function: Callable[[str], Any], result_type: str) -> Column:
    """Apply ``function`` to each row's text using an Arrow UDF. Null text is passed as an empty string."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return map_text_batches(
        lambda texts: pa.array(map(function, texts.to_pylist()), arrow_type),
        result_type,
    )


def map_text_batches(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``function`` to batches of at most ``batch_bytes`` plus one text. Nulls are passed as empty strings."""

    @F.arrow_udf(result_type)
    def map_batches_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[batch_slice])
                for batch_slice in slice_by_bytes(texts, batch_bytes)
            ]
        )

    return map_batches_udf(F.make_valid_utf8(text_or_empty()))


def slice_by_bytes(values: pa.Array, n_bytes: int) -> list[slice]:
    """Split a string or binary array into slices of at most ``n_bytes`` plus one value."""
    slice_ids = np.cumsum(pc.binary_length(values), dtype=np.int64) // n_bytes
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(values)]
        )
    ]


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add each field of the struct ``results`` as a column. The struct is computed once per row."""
    struct_name = unique_column_name(docs, "results")
    return _flatten_struct(
        docs.withColumn(struct_name, evaluate_once(results)), struct_name
    )


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs``. ``results`` must be unique on ``doc``, its :func:`document_key` column."""
    join_key = unique_column_name(docs, "doc")
    struct_name = unique_column_name(docs, "results")
    packed = results.select(
        F.col("doc").alias(join_key),
        F.struct(*results.drop("doc").columns).alias(struct_name),
    )
    return _flatten_struct(
        docs.withColumn(join_key, document_key())
        .join(packed, join_key, "left")
        .drop(join_key),
        struct_name,
    )


def join_sparse_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Like :func:`join_results`, for sparse ``results``. A Bloom filter avoids shuffling most unmatched documents."""
    join_key = unique_column_name(docs, "doc")
    struct_name = unique_column_name(docs, "results")
    packed = results.select(
        F.col("doc").alias(join_key),
        F.struct(*results.drop("doc").columns).alias(struct_name),
    )
    candidates, unmatched = (
        bloom_prefilter(
            docs.withColumn(join_key, document_key()), packed, join_key, how
        )
        for how in ("semi", "anti")
    )
    return _flatten_struct(
        candidates.join(packed, join_key, "left")
        .drop(join_key)
        .union(unmatched.drop(join_key).select("*", F.lit(None))),
        struct_name,
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row for each ``doc`` in ``decisions`` where ``stays`` is true, and drop those where it is false.

    Documents without a decision pass through. A Bloom filter separates them out to avoid shuffling their text.
    """
    join_key = unique_column_name(docs, "doc")
    keyed = docs.withColumn(join_key, document_key())
    decisions = decisions.withColumnRenamed("doc", join_key)
    deduplicated = (
        bloom_prefilter(keyed, decisions, join_key)
        .dropDuplicates([join_key])
        .join(decisions.where("not stays"), join_key, "anti")
    )
    return (
        bloom_prefilter(keyed, decisions, join_key, "anti")
        .unionByName(deduplicated)
        .drop(join_key)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, prefixing ``name`` with underscores until it is unused in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: F.col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
