"""Exact Jaccard similarity self-join of documents on word shingles, using adaptive prefix filtering.

1. Identical shingle sets are deduplicated into one ``node``, identified by its first document.
2. A set whose prefix contains only unique shingles cannot match any other and is pruned. This removes most sets.
3. Each remaining set sorts its shared shingles by ascending frequency and extends its prefix while that lowers cost.
   Sets with the same size and list, such as templated pages, share a ``twins`` key and use one representative.
4. Sets with a given shingle in their base prefix are grouped under one of them, that shingle's ``pivot``. The first
   shingle shared by two similar sets therefore puts both in one pivot group, and their link is counted only there.
5. Each pivot group is split into blocks of bounded size. A task takes a *tile* (a pair of blocks), counts prefix
   matches, verifies the candidates, and returns one row per set. Pairs are never materialized.

Cost is linear in corpus size, even with many exact duplicates or equivalent sets, or a passage shared by all documents.
Only the remaining near duplicates of a text need pairwise comparisons, because every link is counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from demandtide.llm.components import connected_components
from demandtide.llm.documents import (
    join_results,
    document_key,
    map_texts,
    with_struct_fields,
)
from demandtide.llm.lookups import (
    bloom_prefilter,
    with_frequency,
    with_group_aggregates,
)
from demandtide.llm.prefix_filter import JaccardSimilarity, PrefixIndex
from demandtide.operators.joins import join_dimension
from demandtide.runtime import get_shuffle_partitions
from demandtide.sources.scratch import Materializer, scratch_tables, stored

TILE_KEY = ["pivot", "low", "high"]

# Per-set overhead, in shingles, added when sizing blocks. It bounds the number of small sets in a block.
SET_OVERHEAD = 200


def jaccard_components(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    *,
    block_shingles: int = 300_000,
) -> DataFrame:
    """Link all similar documents, and add ``n_shingles``, ``n_links`` and ``component_id``.

    ``n_links`` is the number of other similar documents, including exact duplicates. ``component_id`` is the
    minimum id in the document's connected component. ``block_shingles`` bounds the work per task and does not
    affect the result. Shingles are compared by 64-bit hashes.

    Null texts and texts without words have no shingles and no links. Texts are never truncated, and the
    similarity threshold is inclusive. Duplicate rows count as one document and get the same result. Null ids
    sort first. Output columns overwrite input columns of the same name, and empty input gives empty output.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    with scratch_tables(docs.sparkSession) as store:
        summaries = store(_summarize_sets(texts, similarity))
        distinct_sets = store(_deduplicate_sets(summaries))
        candidates = distinct_sets.where(
            f"100 * (size - n_own) >= {similarity.percent} * size and size > 0"
        )
        shingle_lists = store(
            _build_sorted_shingle_lists(texts, candidates, similarity, store)
        )
        representatives = store(_collapse_equivalent_sets(shingle_lists))
        tile_links = store(
            _join_tiles(
                _assign_tiles(representatives, block_shingles, store), similarity
            )
        )
        per_set = distinct_sets.join(
            _cluster_similar_sets(
                shingle_lists, representatives, tile_links, similarity, store
            ),
            "node",
            "left",
        ).selectExpr(
            "digest",
            "coalesce(root, node).doc_id as component_id",
            "coalesce(n_links, n_copies - 1) as n_links",
        )
        per_row = join_dimension(
            summaries.selectExpr("doc", "size as n_shingles", "digest"),
            per_set,
            "digest",
            "left",
        )
        return join_results(
            docs, stored(per_row.drop("digest")).dropDuplicates(["doc"])
        )


def _summarize_sets(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Assign each row a ``row`` id and compute its shingle set's ``size``, ``digest`` and sample (``witnesses``).

    A set cannot match any other if it has enough unique shingles to fill its prefix. The sample covers a hash
    range expected to contain about twice that many. Sampling avoids most of the largest shuffle and causes
    no false negatives: a set is kept unless its sample rules out a match.
    """
    max_sample_hash = min(
        2**64 * (2 * (100 - similarity.percent) + 1) // 100 - 2**63, 2**63 - 1
    )

    def summarize_text(text: str) -> tuple[int, bytes | None, np.ndarray]:
        shingles = similarity.shingles(text)
        digest = xxhash.xxh3_128_digest(shingles) if len(shingles) else None
        return len(shingles), digest, shingles[shingles <= max_sample_hash]

    summaries = with_struct_fields(
        texts,
        map_texts(
            summarize_text, "size bigint, digest binary, witnesses array<bigint>"
        ),
    ).drop("text")
    digest_or_doc_key = F.coalesce("digest", F.to_json("doc").cast("binary"))
    return summaries.withColumns(
        {"digest": digest_or_doc_key, "row": F.monotonically_increasing_id()}
    )


def _deduplicate_sets(summaries: DataFrame) -> DataFrame:
    """Return each distinct set's ``node``, ``n_copies`` and ``n_own`` (its number of sampled shingles in no other row)."""
    unique_counts = (
        summaries.select("row", F.explode("witnesses").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), F.count("*").alias("frequency"))
        .where("frequency = 1")
        .groupBy("row")
        .agg(F.count("*").alias("n_own"))
    )
    return (
        summaries.drop("witnesses")
        .join(unique_counts, "row", "left")
        .groupBy("digest", "size")
        .agg(
            F.min("doc").alias("node"),
            F.min("row").alias("row"),
            F.count_distinct("doc").alias("n_copies"),
            F.coalesce(F.max("n_own"), F.lit(0)).alias("n_own"),
        )
    )


def _build_sorted_shingle_lists(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: JaccardSimilarity,
    store: Materializer,
) -> DataFrame:
    """Return the sets that can still match, with their sorted shared ``shingles``, ``prefix`` length and ``n_matches``."""

    @F.arrow_udf("prefix bigint, n_matches bigint")
    def plan_prefixes(frequencies: pa.Array, sizes: pa.Array) -> pa.Array:
        plans = map(
            similarity.adaptive_prefix,
            (counts.values.to_numpy() for counts in frequencies),
            sizes.to_pylist(),
        )
        return pa.array(
            plans, pa.struct({"prefix": pa.int64(), "n_matches": pa.int64()})
        )

    candidates = candidates.select("row", "node", "size", "n_copies").hint(
        "shuffle_hash"
    )
    prefiltered = bloom_prefilter(
        texts.toDF("node", "text"), candidates, "node"
    ).dropDuplicates(["node"])
    shingles = map_texts(similarity.shingles, "array<bigint>").alias("shingles")
    shingle_sets = store(prefiltered.join(candidates, "node").select("row", shingles))
    shingle_lists = (
        with_frequency(
            shingle_sets.select("row", F.explode("shingles").alias("shingle")),
            "shingle",
        )
        .where("frequency > 1")
        # Repartition first to skip map-side aggregation, which doesn't reduce shuffle size for collect_list.
        .repartition(get_shuffle_partitions(texts.sparkSession), "row")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
                "ordered"
            )
        )
        .join(candidates, "row")
        .where(f"100L * size(ordered) >= {similarity.percent} * size")
    )
    with_prefixes = with_struct_fields(
        shingle_lists, plan_prefixes("ordered.frequency", "size")
    )
    shingles = F.col("ordered.shingle")
    equivalence_key = F.concat_ws(
        ":", F.xxhash64("size", shingles), F.xxhash64(shingles, "size")
    )
    derived_columns = {
        "shingles": shingles,
        "length": F.size(shingles).cast("bigint"),
        "twins": equivalence_key,
    }
    return with_prefixes.withColumns(derived_columns).drop("ordered")


def _collapse_equivalent_sets(shingle_lists: DataFrame) -> DataFrame:
    """Keep the first set per ``twins`` key and sum ``n_copies``. Any other set matches all of a group or none of it."""
    shared_columns = (
        F.first(name).alias(name)
        for name in ("size", "shingles", "prefix", "n_matches")
    )
    min_ids = (F.min(name).alias(name) for name in ("row", "node"))
    return shingle_lists.groupBy("twins").agg(
        *min_ids, *shared_columns, F.sum("n_copies").alias("n_copies")
    )


def _cluster_similar_sets(
    shingle_lists: DataFrame,
    representatives: DataFrame,
    tile_links: DataFrame,
    similarity: JaccardSimilarity,
    store: Materializer,
) -> DataFrame:
    """Return each ``node`` that is similar to another set, with its component ``root`` and ``n_links`` per document."""
    per_representative = (
        representatives.join(
            tile_links.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(
            connected_components(tile_links.select("node", "root"), store),
            "node",
            "left",
        )
        .selectExpr(
            "twins",
            "coalesce(root, node) as root",
            "n_copies as n_twins",
            "coalesce(n_links, 0) as n_others",
        )
    )
    matches_own_group = similarity.holds(F.col("length"), F.col("size"), F.col("size"))
    n_links = (
        F.col("n_others")
        + F.when(matches_own_group, F.col("n_twins")).otherwise(F.col("n_copies"))
        - 1
    )
    linked_sets = join_dimension(
        shingle_lists, per_representative, "twins", "left"
    ).where(matches_own_group | (F.col("n_others") > 0))
    return linked_sets.select("node", "root", n_links.alias("n_links"))


def _assign_tiles(
    shingle_lists: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Return one row per set and tile. ``reasons`` lists the shingles that put the set in that pivot group."""
    postings = shingle_lists.selectExpr(
        "row",
        "prefix",
        "size(shingles) as length",
        "explode(slice(shingles, 1, int(prefix))) as shingle",
    )
    # The set with the longest prefix is usually the pivot for all shingles of its near duplicates, so they form one group.
    with_pivots = with_group_aggregates(
        postings, "shingle", store, pivot=F.max(F.struct("prefix", "row"))["row"]
    )
    members = with_pivots.groupBy("pivot", "row", "length").agg(
        F.collect_list("shingle").alias("reasons")
    )
    n_blocks = F.least(
        F.ceil(F.sum(F.col("length") + SET_OVERHEAD) / block_shingles),
        F.ceil(F.count("*") / 2),
    )
    return (
        with_group_aggregates(
            members, "pivot", store, n_blocks=n_blocks, n_members=F.count("*")
        )
        .where("n_members > 1")
        .join(shingle_lists, "row")
        .withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(
            *TILE_KEY,
            "block",
            "node",
            "n_copies",
            "size",
            "shingles",
            "prefix",
            "n_matches",
            "reasons",
        )
    )


def _join_tiles(tiles: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return each tile's linked nodes, with their ``n_links`` and component ``root`` within that tile."""

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(
            (part for batch in batches for part in _split_by_tile(batch)), itemgetter(0)
        ):
            tile = (
                pa.Table.from_batches([chunk for _, chunk in parts])
                .combine_chunks()
                .to_batches()[0]
            )
            roots, n_links = _join_tile(tile, similarity)
            yield pa.record_batch(
                [tile["node"], tile["node"].take(roots), n_links], arrow_schema
            ).filter(n_links > 0)

    output_schema = tiles.selectExpr(
        "node", "node as root", "n_copies as n_links"
    ).schema
    arrow_schema = to_arrow_schema(output_schema)
    partitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *TILE_KEY
    )
    return partitioned.sortWithinPartitions(*TILE_KEY, "block", "node").mapInArrow(
        join_partition, output_schema
    )


def _split_by_tile(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    tile_keys = np.column_stack([batch[name].to_numpy() for name in TILE_KEY])
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(tile_keys, axis=0).any(axis=1)) + 1, len(batch)]
    ):
        yield tuple(tile_keys[start]), batch[start:stop]


def _join_tile(
    tile: pa.RecordBatch, similarity: JaccardSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Probe the high block with the low block. Return each row's root (lowest connected row index) and link count."""
    numeric_columns = (
        "block",
        "low",
        "high",
        "size",
        "n_copies",
        "prefix",
        "n_matches",
    )
    block, low, high, sizes, n_copies, prefixes, n_matches = (
        tile[name].to_numpy() for name in numeric_columns
    )
    lengths = pc.list_value_length(tile["shingles"]).to_numpy()
    index = PrefixIndex(
        tile["shingles"].flatten().to_numpy(), lengths, prefixes, block == high
    )
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probe in np.flatnonzero(block == low)[: len(tile) - 1]:
        candidates, first_matches = index.candidates(probe, n_matches[probe])
        passes_length_filter = similarity.holds(
            np.minimum(lengths[probe], lengths[candidates]),
            sizes[probe],
            sizes[candidates],
        )
        belongs_to_pivot = np.isin(
            first_matches, tile["reasons"][probe].values.to_numpy()
        )
        candidates = candidates[
            (candidates > probe) & passes_length_filter & belongs_to_pivot
        ]
        linked = candidates[
            similarity.holds(
                index.overlaps(probe, candidates), sizes[probe], sizes[candidates]
            )
        ]
        n_links[probe] += n_copies[linked].sum()
        n_links[linked] += n_copies[probe]
        is_merged_root = (
            np.bincount(roots[np.append(linked, probe)], minlength=len(tile)) > 0
        )
        roots[is_merged_root[roots]] = is_merged_root.argmax()
    return roots, n_links
