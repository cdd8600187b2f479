"""Build a training corpus from raw documents: clean, deduplicate, decontaminate and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Columns outside the ``documents`` schema are dropped. The first stage filters out null
text, nulls in other columns pass through, and empty input produces empty output. No stage truncates text,
regardless of length. Duplicate rows are processed identically until the near-duplicate stage keeps one of them,
and ties between documents are broken by lowest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.llm.decontamination import find_contamination
from demandtide.llm.documents import count_words
from demandtide.llm.jobs import SOURCE_WEIGHTS, read_table
from demandtide.llm.line_dedup import dedup_lines
from demandtide.llm.line_quality import MIN_WORDS, clean_lines
from demandtide.llm.mixing import Mixture, assign_cyclic_weights
from demandtide.llm.near_duplicates import drop_near_duplicates
from demandtide.runtime import new_scratch_path
from demandtide.sources.scratch import scratch_tables, short_lived_tables

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and noise, then drop documents that fail the quality rules or end up too short."""
    cleaned_docs = clean_lines(docs).filter(
        f"kept and n_words - n_lost_words >= {MIN_WORDS}"
    )
    return _recompute_n_chars(cleaned_docs.withColumn("text", F.col("clean_text")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, and drop documents shortened below ``MIN_WORDS``."""
    is_long_enough = (F.col("n_lines_removed") == 0) | (
        count_words(F.col("text")) >= MIN_WORDS
    )
    return _recompute_n_chars(dedup_lines(docs).filter(is_long_enough))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the lowest document id.

    The previous stage removes the lines that a near duplicate shares with its original, so documents are compared
    on both their current text and their original text in ``documents``.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), originals=read_table(spark, sf_dir, "documents")
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (
        find_contamination(docs, benchmark)
        .filter("not contaminated")
        .select(DOCUMENT_COLUMNS)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. ``copy`` numbers each document's rows."""
    return Mixture(assign_cyclic_weights(docs, SOURCE_WEIGHTS)).draw(
        docs.select(DOCUMENT_COLUMNS)
    )


STAGES = [
    ("quality_rules", keep_clean_text),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory.

    Only the final table is retained. Intermediate tables, including those written by operators, are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark)
    with scratch_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            with short_lived_tables(spark):
                docs = materialize(stage(spark, docs, sf_dir))
        with short_lived_tables(spark):
            STAGES[-1][1](spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )
