"""Cluster near-duplicate documents: generate candidates with Order MinHash and verify them with banded alignment.

Bucket sizes are not capped, and the pairs within a bucket are never materialized.

1. Exact duplicates collapse into one node, identified by their first document.
2. Texts that share a sketch are assigned to the most connected of them, the *pivot*. A pivot and its assigned
   texts form a *candidate group*, so every candidate pair falls within some group.
3. Each group is split into blocks of bounded size, and a task compares the texts of one block and the pivot.
   This fully resolves small groups, and any number of near duplicates of a single text.
4. In a multi-block group, *unmatched* members, which their block did not connect to the pivot, are also compared
   with all other blocks. Members with too many unique shingles to match any other text are pruned first, so a
   passage shared by many different texts also takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from demandtide.functions.evaluation import evaluate_once
from demandtide.llm.alignment import cluster_by_similarity
from demandtide.llm.components import connected_components
from demandtide.llm.documents import (
    join_results,
    digest,
    document_key,
    map_texts,
    apply_dedup_decisions,
    with_struct_fields,
)
from demandtide.llm.lookups import bloom_prefilter, with_group_aggregates
from demandtide.llm.order_minhash import OrderMinHash, occurrence_labelled
from demandtide.operators.spread import repeat_rows
from demandtide.runtime import get_shuffle_partitions
from demandtide.sources.scratch import Materializer, scratch_tables, stored

# Per-text overhead, in shingles, used when sizing blocks. It bounds the number of short texts in a block.
TEXT_OVERHEAD = 200

CURRENT, ORIGINAL = 0, 1


def near_duplicate_classes(
    docs: DataFrame,
    sketcher: OrderMinHash = OrderMinHash(),
    *,
    threshold: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Add ``class_id``, the minimum id among a document's exact and near duplicates, and ``is_first``.

    Two texts match if their shingle sequences align with an identity of at least ``threshold``. A cluster is a
    connected component of the matches, and ``is_first`` flags one document per cluster. ``block_shingles`` bounds
    the work per task and does not affect the result.

    A null text matches nothing. A text without words matches only its exact duplicates, and one with fewer than
    five words matches only texts with the same words. Texts are never truncated for sketching or alignment. Duplicate
    rows count as one document and get the same result. Null ids sort first, and ties on id are broken by a hash.
    Input columns with the same name as an output column are overwritten, and empty input produces empty output.
    """
    clusters = _cluster_documents(
        _add_document_keys(docs), sketcher, threshold, block_shingles
    )
    return join_results(
        docs,
        clusters.selectExpr("doc", "root.doc_id as class_id", "doc = root as is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    sketcher: OrderMinHash = OrderMinHash(),
    *,
    originals: DataFrame | None = None,
    threshold: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Keep one row for the first document of each cluster found by :func:`near_duplicate_classes`.

    Line deduplication removes the very content that near duplicates share, so pass ``originals`` if lines have been
    removed from ``docs``. A document is then also dropped if its original clusters with that of an earlier document in
    ``docs``. An original is a row with the document's id and all its lines; without one, only the current text is used.
    """
    keyed_docs = (
        _add_document_keys(docs)
        if originals is None
        else _add_document_keys(docs).union(_add_document_keys(originals, ORIGINAL))
    )
    clusters = _cluster_documents(keyed_docs, sketcher, threshold, block_shingles).toDF(
        "version", "root"
    )
    with scratch_tables(docs.sparkSession) as store:
        members = store(
            _build_document_versions(docs, originals)
            .join(clusters, "version")
            .drop("version")
            .distinct()
        )
        representatives = members.groupBy("root").agg(F.min("doc").alias("doc"))
        cluster_counts = members.selectExpr("doc", "n_rows", "1 as n_classes").union(
            representatives.selectExpr("doc", "0", "-1")
        )
        decisions = cluster_counts.groupBy("doc").agg(
            F.expr("sum(n_classes) = 0 as stays"), F.max("n_rows").alias("n_rows")
        )
        return apply_dedup_decisions(
            docs, stored(decisions.where("not stays or n_rows > 1").drop("n_rows"))
        )


def _add_document_keys(docs: DataFrame, edition: int = CURRENT) -> DataFrame:
    """Return each ``text`` with its ``edition`` and a ``doc`` key that differs between editions of a document."""
    key = document_key()
    if edition != CURRENT:
        key = key.withField("version", key.version.bitwiseXOR(edition))
    return docs.select(key.alias("doc"), "text", F.lit(edition).alias("edition"))


def _build_document_versions(docs: DataFrame, originals: DataFrame | None) -> DataFrame:
    """Return each ``doc`` and its ``n_rows`` once per ``version``: the document itself and its original, if any."""
    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(line)
    ).alias("lines")
    distinct_docs = (
        _add_document_keys(docs)
        .groupBy("doc", line_hashes)
        .agg(F.count("*").alias("n_rows"))
    )
    if originals is None:
        return distinct_docs.selectExpr("doc", "n_rows", "doc as version")
    originals_by_id = _add_document_keys(originals, ORIGINAL).select(
        "doc.doc_id", evaluate_once(F.struct("doc", line_hashes)).alias("original")
    )
    originals_by_id = originals_by_id.groupBy("doc_id").agg(
        F.min("original").alias("original")
    )
    original_key = F.when(
        F.size(F.array_except("lines", "original.lines")) == 0, F.col("original.doc")
    )
    versions = F.explode(F.array_compact(F.array("doc", original_key))).alias("version")
    return (
        distinct_docs.select("*", "doc.doc_id")
        .join(originals_by_id, "doc_id", "left")
        .select("doc", "n_rows", versions)
    )


def _cluster_documents(
    keyed_docs: DataFrame, sketcher: OrderMinHash, threshold: float, block_shingles: int
) -> DataFrame:
    """Map each ``doc`` to its ``root``, the first document in its cluster.

    Digests and sketches are salted with the edition; otherwise every document would be a candidate for its own original.
    """

    def sketch_text(text: str) -> tuple[int, np.ndarray]:
        shingles = sketcher.shingles(text)
        return len(shingles), sketcher.sketches(shingles)

    dedup_key = F.coalesce(digest(F.col("text")), F.to_json("doc").cast("binary"))
    dedup_key = F.concat(dedup_key, F.unhex(F.hex("edition")))
    sketched = with_struct_fields(
        keyed_docs.withColumn("digest", dedup_key),
        map_texts(sketch_text, "length int, sketches array<bigint>"),
    )
    with scratch_tables(keyed_docs.sparkSession) as store:
        doc_nodes = store(
            with_group_aggregates(
                sketched.drop("text"), "digest", store, node=F.min("doc")
            )
        )
        members = _assign_blocks(
            _build_candidate_groups(doc_nodes.where("doc = node"), store),
            block_shingles,
            store,
        )
        texts = bloom_prefilter(
            keyed_docs.selectExpr("doc as node", "text"), members, "node"
        ).dropDuplicates(["node"])
        member_texts = store(texts.join(members.hint("shuffle_hash"), "node"))

        edges, multi_block_members = store(
            _links(_build_intra_block_tiles(member_texts), sketcher, threshold)
        ), member_texts.where("n_blocks > 1")
        if not multi_block_members.isEmpty():
            flagged_members = _flag_unmatched_members(
                multi_block_members, edges, sketcher, threshold
            )
            edges = edges.union(
                _links(
                    _build_unmatched_tiles(flagged_members, block_shingles, store),
                    sketcher,
                    threshold,
                )
            )
        roots = connected_components(edges.select("node", "root"), store)

        # A node can have any number of exact duplicates, so propagate its root by aggregation to avoid a skewed join.
        docs_and_roots = doc_nodes.select("doc", "node").unionByName(
            roots, allowMissingColumns=True
        )
        clustered = with_group_aggregates(
            docs_and_roots, "node", store, linked_to=F.max("root")
        ).where("doc is not null")
        return stored(
            clustered.select("doc", F.coalesce("linked_to", "node").alias("root"))
        ).dropDuplicates(["doc"])


def _build_candidate_groups(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return each ``node`` that shares a sketch, with its ``length``, once per assigned ``pivot``."""
    postings = nodes.select(
        "node", "length", "edition", F.explode("sketches").alias("sketch")
    )
    postings = postings.selectExpr("node", "length", "sketch ^ edition as sketch")
    shared_postings = bloom_prefilter(
        postings, postings.groupBy("sketch").count().where("count > 1"), "sketch"
    )
    connectivity = (
        with_group_aggregates(shared_postings, "sketch", store, size=F.count("*"))
        .where("size > 1")
        .groupBy("node", "length")
        .agg(F.sum("size").alias("reach"), F.collect_set("sketch").alias("sketch"))
        .withColumn("sketch", F.explode("sketch"))
    )
    with_pivots = with_group_aggregates(
        connectivity, "sketch", store, pivot=F.max(F.struct("reach", "node"))["node"]
    )
    return with_pivots.select("pivot", "node", "length").distinct()


def _assign_blocks(
    members: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Hash-partition each candidate group into ``n_blocks`` blocks, and add its minimum length as ``shortest``."""
    n_blocks = _count_blocks(F.col("length"), block_shingles)
    with_stats = with_group_aggregates(
        members, "pivot", store, n_blocks=n_blocks, shortest=F.min("length")
    )
    return store(with_stats.withColumn("block", _block_id("n_blocks")))


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block for pairwise comparison of its members and the pivot, starting with the pivot."""
    pivots = repeat_rows(
        members.where("node = pivot"), ["pivot"], F.col("n_blocks"), "block"
    )
    tile_members = pivots.unionByName(members.where("node != pivot"))
    return tile_members.withColumns(
        {"tile": _tile_id("pivot", "block"), "turn": F.expr("int(node != pivot)")}
    )


def _flag_unmatched_members(
    members: DataFrame, edges: DataFrame, sketcher: OrderMinHash, threshold: float
) -> DataFrame:
    """Set ``is_stray`` on members that are not connected to their pivot but share enough shingles to match others."""
    # Identify members and groups by 64-bit hashes to keep the rows of this large shuffle narrow.
    member_id = F.xxhash64("tile", "node").alias("member")
    tile_members = members.withColumn("tile", _tile_id("pivot", "block")).select(
        "*", member_id
    )
    shingles = map_texts(
        lambda text: sketcher.shingles(text).view(np.int64), "array<bigint>"
    )
    member_stats = (
        tile_members.select(
            F.xxhash64("pivot").alias("place"),
            "member",
            F.explode(shingles).alias("shingle"),
        )
        .groupBy(F.xxhash64("place", "shingle"))
        .agg(
            F.min("member").alias("member"),
            F.max("member").alias("last"),
            F.count("*").alias("n_own"),
        )
        .where("member = last")
        .select("member", "n_own")
        .unionByName(
            edges.select(member_id, "is_apart", F.lit(0).alias("n_own")),
            allowMissingColumns=True,
        )
        .groupBy("member")
        .agg(F.sum("n_own").alias("n_own"), F.bool_or("is_apart").alias("is_apart"))
    )
    n_shared = F.col("length") - F.col("n_own")
    min_alignment_length = F.col("length") + F.greatest(
        F.col("shortest") - n_shared, F.lit(0)
    )
    can_match = n_shared + 1e-6 >= min_alignment_length * threshold
    return tile_members.join(member_stats.hint("shuffle_hash"), "member").withColumn(
        "is_stray", F.col("is_apart") & can_match
    )


def _build_unmatched_tiles(
    flagged_members: DataFrame, block_shingles: int, store: Materializer
) -> DataFrame:
    """Build a tile for each batch of unmatched members and each block in their group. Only the batch's texts are probes."""
    n_batches = _count_blocks(
        F.when(F.col("is_stray"), F.col("length")), block_shingles
    )
    unresolved_groups = with_group_aggregates(
        flagged_members, "pivot", store, n_parties=n_batches
    ).where("n_parties > 0")
    batch_id = F.when(F.col("is_stray"), _block_id("n_parties"))
    # Replicate each member to every batch (``party``) for its own block, and to every block for its own batch.
    blocks = F.when(F.col("party") == batch_id, _all_block_ids("n_blocks")).otherwise(
        F.array("block")
    )
    tile_members = unresolved_groups.withColumn(
        "party", F.explode(_all_block_ids("n_parties"))
    ).withColumn("block", F.explode(blocks))
    return tile_members.withColumns(
        {
            "tile": _tile_id("pivot", "party", "block"),
            "turn": F.when(F.col("party") == batch_id, 1),
        }
    )


def _links(tiles: DataFrame, sketcher: OrderMinHash, threshold: float) -> DataFrame:
    """Compare each probe (a text with a non-null ``turn``) with all other texts in its tile.

    ``root`` is the minimum ``node`` of each component in the tile; ``is_apart`` flags nodes not connected to its first node.
    """

    def cluster_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*batch.columns) for batch in batches)
        for _, tile_rows in groupby(rows, key=lambda row: row[0]):
            tile_ids, nodes, probe_order, texts = (
                [cell.as_py() for cell in column] for column in zip(*tile_rows)
            )
            shingles = list(map(sketcher.shingles, texts))
            n_probes = len(probe_order) - probe_order.count(None)
            labels = cluster_by_similarity(
                shingles, list(map(occurrence_labelled, shingles)), n_probes, threshold
            )
            nodes = pa.array(nodes, arrow_schema.field("node").type)
            sorted_indices = pc.array_sort_indices(
                nodes, null_placement="at_start"
            ).to_pylist()
            root_indices = {labels[index]: index for index in reversed(sorted_indices)}
            roots = nodes.take([root_indices[label] for label in labels])
            yield pa.record_batch(
                [tile_ids, nodes, roots, labels != labels[0]], arrow_schema
            )

    output_schema = tiles.selectExpr(
        "tile", "node", "node as root", "true as is_apart"
    ).schema
    arrow_schema = to_arrow_schema(output_schema)
    tile_members = tiles.select("tile", "node", "turn", F.make_valid_utf8("text"))
    repartitioned = tile_members.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return repartitioned.sortWithinPartitions(
        "tile", F.asc_nulls_last("turn")
    ).mapInArrow(cluster_tiles, output_schema)


def _tile_id(*key_cols: str) -> Column:
    """Hash the key columns into a tile id. Colliding tiles are processed together, so no edges are lost."""
    return F.xxhash64(*key_cols)


def _count_blocks(length: Column, block_shingles: int) -> Column:
    """Count the blocks needed for texts with a non-null ``length``, capped at one block per two texts."""
    return F.least(
        F.ceil(F.sum(length + TEXT_OVERHEAD) / block_shingles),
        F.ceil(F.count(length) / 2),
    )


def _block_id(count: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count))


def _all_block_ids(count: str) -> Column:
    return F.sequence(F.lit(0), F.col(count) - 1)
