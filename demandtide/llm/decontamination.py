"""Finding benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Of the k-grams within each window of words, only the one with the least hash is kept as a fingerprint.
Two texts that share a window therefore share a fingerprint at the same place in it. Fingerprints are
joined, and each hit is extended word by word, so the result is exact. All of it is built-in functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.functions.evaluation import let
from demandtide.llm.documents import (
    join_results,
    common_prefix_length,
    count_words,
    document_key,
    text_or_empty,
)
from demandtide.llm.lookups import bloom_prefilter
from demandtide.operators.joins import join_dimension
from demandtide.sources.scratch import scratch_tables, stored

# ASCII letters and digits, and everything beyond ASCII. Only A to Z are folded to lower case.
TOKEN_PATTERN = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"

# Texts are cut into overlapping chunks, so that a place in a chunk fits in the lowest bits of a hash.
POSITION_BITS = 9
CHUNK_WORDS = 1 << POSITION_BITS


@dataclass(frozen=True)
class Winnowing:
    """Finds every shared run of ``window`` words. A shorter ``gram`` gives fewer fingerprints but more false hits."""

    window: int = 10
    gram: int = 6

    def __post_init__(self) -> None:
        if not 0 < self.gram <= self.window <= CHUNK_WORDS // 2:
            raise ValueError(f"need 0 < gram <= window <= {CHUNK_WORDS // 2}")


def find_shared_spans(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """The stretches of each document that are covered by windows of an item: ``doc``, ``item_id``, ``start``, ``end``.

    Places count words from 0, the end excluded. An item of fewer words than a window, but not none, is one window.
    The documents are read once and never shuffled: only fingerprints that pass a Bloom filter of the
    benchmark's leave the scan, each with the few words around it.
    """
    with scratch_tables(docs.sparkSession) as store:
        window = F.least(
            count_words(text_or_empty(), TOKEN_PATTERN), F.lit(winnowing.window)
        ).cast("int")
        items = benchmark.select("item_id", "text", window.alias("window")).filter(
            "window > 0"
        )
        # There are at most as many lengths of window as a full window has words.
        lengths = sorted(
            row.window for row in items.select("window").distinct().collect()
        ) or [winnowing.window]
        item_prints = _compute_fingerprints(
            items.select("item_id", "window", _split_into_chunks(winnowing)),
            winnowing,
            lengths,
        )
        renamed = {"window": "needed", "before": "item_before", "onward": "item_onward"}
        known = store(
            _with_context(item_prints, winnowing)
            .withColumnsRenamed(renamed)
            .drop("position")
            .distinct()
        )

        chunks = docs.select(document_key().alias("doc"), "text").select(
            "doc", _split_into_chunks(winnowing)
        )
        prints = _compute_fingerprints(
            chunks.withColumn("window", F.explode(F.lit(lengths))), winnowing, lengths
        )
        likely = store(
            _with_context(bloom_prefilter(prints, known, "fingerprint"), winnowing)
        )

        start = F.col("position") - common_prefix_length(
            F.reverse("before"), F.reverse("item_before")
        )
        end = F.col("position") + common_prefix_length(
            F.col("onward"), F.col("item_onward")
        )
        extended = join_dimension(likely, known, "fingerprint").withColumns(
            {"start": start, "end": end}
        )
        return stored(
            _merge_spans(extended.filter("end - start >= needed"), "doc", "item_id")
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add ``n_hit``, the words inside any window of a benchmark item, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. ``item_ids`` are sorted as strings, and ``spans`` are the
    stretches of hit words, each with ``start`` and ``end``. A null or empty text has no words, so it neither
    hits nor is hit. Repeated items count once, an item without an id hits but isn't listed, and an empty
    benchmark leaves every document clean. Texts of any length are searched whole. Repeated rows get the same
    result, and a null id is an id like any other.
    An input column named like a result is replaced, and an empty table stays empty.
    """
    spans = find_shared_spans(docs, benchmark, winnowing)
    items = spans.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")
    )
    covered = (
        _merge_spans(spans, "doc")
        .groupBy("doc")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
    return join_results(docs, covered.join(items, "doc")).withColumns(
        {
            "contaminated": F.isnotnull("n_hit"),
            "n_hit": F.coalesce("n_hit", F.lit(0)),
            "item_ids": F.coalesce("item_ids", F.array()),
            "spans": F.coalesce("spans", F.array()),
        }
    )


def _split_into_chunks(winnowing: Winnowing) -> Column:
    """Rows of ``offset`` and ``words``, such that each window of the text lies wholly in one of them."""
    stride = CHUNK_WORDS - winnowing.window + 1

    def cut(words: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(words), F.lit(stride))
        return F.transform(
            offsets,
            lambda at: F.struct(
                at.alias("offset"), F.slice(words, at + 1, CHUNK_WORDS).alias("words")
            ),
        )

    folded = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.inline(let(F.regexp_extract_all(folded, F.lit(TOKEN_PATTERN), 0), cut))


def _compute_fingerprints(
    chunks: DataFrame, winnowing: Winnowing, lengths: Sequence[int]
) -> DataFrame:
    """A row for each k-gram that has the least hash of some ``window``, with its ``fingerprint`` and ``place``."""
    marks = F.coalesce(
        *(
            F.when(F.col("window") == n, _window_min_hashes(n, min(n, winnowing.gram)))
            for n in lengths
        )
    )
    return chunks.withColumn("mark", F.explode(marks)).withColumns(
        {
            "fingerprint": F.shiftright("mark", POSITION_BITS),
            "place": F.pmod("mark", CHUNK_WORDS).cast("int"),
        }
    )


def _window_min_hashes(window: int, gram: int) -> Column:
    """The distinct window minima of ``words``. A hash has its place in the low bits, so the leftmost of equals wins."""
    words = F.col("words")

    def run(values: Column, start: Column, length: int) -> list[Column]:
        """Picking elements one by one is several times faster than ``slice``."""
        return [values[start], *(values[start + step] for step in range(1, length))]

    def starts(length: int) -> Column:
        return F.sequence(F.lit(0), F.size(words) - length)

    def mark(place: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(F.lit(window), *run(words, place, gram)), POSITION_BITS
            )
            + place
        )

    def minima(marks: Column) -> Column:
        return F.transform(
            starts(window), lambda start: F.least(*run(marks, start, window - gram + 1))
        )

    marks = F.transform(starts(gram), mark)
    return F.when(
        F.size(words) >= window,
        marks if gram == window else F.array_distinct(let(marks, minima)),
    )


def _with_context(prints: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Swap each fingerprint's chunk for the words ``before`` it and ``onward`` that a window over it can reach."""
    place = F.col("place")
    reach = F.least(place, F.greatest(F.col("window") - winnowing.gram, F.lit(0)))
    context = {
        "position": F.col("offset") + place,
        "before": F.slice("words", place - reach + 1, reach),
        "onward": F.slice("words", place + 1, F.col("window")),
    }
    return prints.withColumns(context).drop("words", "offset", "place", "mark")


def _merge_spans(spans: DataFrame, *by: str) -> DataFrame:
    """Join the spans of each group that overlap or touch."""
    in_order = Window.partitionBy(*by).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.select(*by, "start", "end", (F.col("start") > reached).alias("after_gap"))
        .withColumn("stretch", F.count_if("after_gap").over(in_order))
        .groupBy(*by, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )
