"""Deduplicate repeated runs of lines with a suffix array over line ids, keeping the first occurrence."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.llm.documents import (
    WORD_PATTERN,
    join_sparse_results,
    digest,
    document_key,
    with_struct_fields,
)
from demandtide.llm.lookups import materialize_with_salt
from demandtide.llm.suffix_array import (
    find_longest_previous_matches,
    rank_by_key,
    build_suffix_array,
)
from demandtide.operators.joins import join_dimension
from demandtide.sources.scratch import Materializer, scratch_tables, stored


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find the maximal runs of lines that occur earlier in the same document or in one with a lower id.

    Each row has the ``doc``, the run's zero-based ``first_line`` and its ``n_lines``, and the ``source_id`` and
    ``source_line`` of an earlier occurrence. Lines must match exactly. Blank lines are skipped: they neither
    count towards a run nor break it. Runs in a document may overlap, but none is contained in another.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = _find_repeated_lines(docs, store)
        matches = find_longest_previous_matches(
            *build_suffix_array(lines, store), store
        ).join(lines, "position")
        match_end = F.col("position") + F.col("length")
        is_continuation = match_end.eqNullSafe(
            F.lag(match_end).over(Window.partitionBy("end").orderBy("position"))
        )
        runs = matches.withColumn("continues", is_continuation).filter("not continues")
        sources = lines.selectExpr(
            "position as source", "doc.doc_id as source_id", "line as source_line"
        )
        maximal_runs = store(
            runs.selectExpr("doc", "line as first_line", "length as n_lines", "source")
        )
        return stored(join_dimension(maximal_runs, sources, "source").drop("source"))


def dedup_lines(docs: DataFrame, *, min_words: int = 1) -> DataFrame:
    """Remove the runs found by :func:`find_repeated_runs` from ``text``.

    By default only the first occurrence of each line is kept, however short. Raise ``min_words`` to keep runs
    with fewer words. Blank lines inside a removed run are also removed. Adds ``n_lines_removed``,
    ``n_words_removed`` and ``removed_runs``, which records the source of each run.

    Null and empty texts are unchanged, and a later duplicate of a whole document becomes empty. Documents and runs
    may have any length: each 16x increase in lines adds one ranking pass to the suffix sort. Duplicate rows count as
    one document and get the same result. Null ids sort first, and texts that share an id are ordered by hash.
    Output columns overwrite input columns of the same name, and empty input gives empty output.
    """

    @F.arrow_udf(
        "text string, n_lines_removed bigint, n_words_removed bigint, removed array<int>"
    )
    def delete_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [
            _delete_runs(text.as_py(), doc_runs.as_py(), min_words)
            for text, doc_runs in zip(texts, runs)
        ]
        count_fields = {"n_lines_removed": pa.int64(), "n_words_removed": pa.int64()}
        return pa.array(
            rows,
            pa.struct(
                {"text": pa.string(), **count_fields, "removed": pa.list_(pa.int32())}
            ),
        )

    run = F.struct("first_line", "n_lines", "source_id", "source_line")
    runs_by_doc = (
        find_repeated_runs(docs)
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(run)).alias("removed_runs"))
    )
    runs = F.coalesce("removed_runs", F.array())
    # Only serialize texts with a repeated run to the Python worker.
    deduped = delete_runs_udf(
        F.when(F.isnotnull("removed_runs"), F.make_valid_utf8("text")).otherwise(""),
        runs,
    )
    results = F.struct(
        F.when(deduped.n_lines_removed > 0, deduped.text)
        .otherwise(F.col("text"))
        .alias("text"),
        deduped.n_lines_removed.alias("n_lines_removed"),
        deduped.n_words_removed.alias("n_words_removed"),
        F.transform(deduped.removed, lambda run_index: runs[run_index]).alias(
            "removed_runs"
        ),
    )
    return with_struct_fields(join_sparse_results(docs, runs_by_doc), results)


def _find_repeated_lines(docs: DataFrame, store: Materializer) -> DataFrame:
    """Return the lines that occur more than once as sequences of line ids, with positions ordered by document and line.

    A unique line cannot be part of a repeat, so it only ends a sequence. This keeps most lines out of the suffix sort.
    """

    def hash_if_nonblank(text: Column, line_index: Column) -> Column:
        return F.when(
            text.rlike(WORD_PATTERN),
            F.struct(line_index.alias("line"), digest(text).alias("digest")),
        )

    line_hashes = F.array_compact(F.transform(F.split("text", "\n"), hash_if_nonblank))
    lines = (
        docs.select(document_key().alias("doc"), "text")
        .select("doc", F.posexplode(line_hashes).alias("place", "worded"))
        .select("doc", "place", "worded.*")
    )
    repeated = store(
        rank_by_key(materialize_with_salt(lines, store), "digest", min_count=2)
        .drop("digest")
        .distinct()
    )
    sorted_lines = repeated.repartitionByRange("doc").sortWithinPartitions(
        "doc", "place"
    )
    numbered = sorted_lines.withColumn("position", F.monotonically_increasing_id())
    sequence_window = Window.partitionBy("doc", F.col("position") - F.col("place"))
    return store(
        numbered.withColumn("end", F.max("position").over(sequence_window) + 1).drop(
            "place"
        )
    )


def _delete_runs(
    text: str, runs: list[dict], min_words: int
) -> tuple[str, int, int, list[int]]:
    """Delete runs of at least ``min_words`` words. Return the text, removed line and word counts, and removed run indices."""
    lines = text.split("\n")
    n_words = [len(line.encode().split()) for line in lines]
    word_offsets = list(accumulate(n_words, initial=0))
    nonblank_lines = [line for line, count in enumerate(n_words) if count]
    position_by_line = {line: position for position, line in enumerate(nonblank_lines)}
    removed_lines = set()
    removed_runs = []
    previous_stop = 0
    for run_index, run in enumerate(runs):
        start = run["first_line"]
        stop = nonblank_lines[position_by_line[start] + run["n_lines"] - 1] + 1
        if word_offsets[stop] - word_offsets[start] >= min_words:
            removed_lines.update(range(max(start, previous_stop), stop))
            removed_runs.append(run_index)
            previous_stop = stop
    remaining_text = "\n".join(
        content for line, content in enumerate(lines) if line not in removed_lines
    )
    return (
        remaining_text,
        len(removed_lines),
        sum(n_words[line] for line in removed_lines),
        removed_runs,
    )
