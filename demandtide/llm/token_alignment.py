"""Align the output of two tokenizers by byte offset and count token ID co-occurrences in a corpus.

A text is split into *groups* at the token boundaries shared by tokenizers A and B. Each A token is *linked* to
every B token in its group. Most groups contain one token per side with identical bytes. These exact matches are
detected with an array lookup and counted in a dense vector indexed by A token ID. Only the remaining *irregular*
links are shuffled as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandtide.llm.arrays import (
    distinct,
    joined,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from demandtide.llm.documents import (
    join_results,
    slice_by_bytes,
    document_key,
    map_text_batches,
    with_struct_fields,
)
from demandtide.llm.tokenizer_pair import TokenizerPair
from demandtide.sources.scratch import Materializer, scratch_tables, stored

# Larger encoding batches benefit more from word deduplication. Links are computed in slices that fit the CPU cache.
ENCODING_BYTES, LINKING_BYTES = 4 << 20, 256 << 10

# A task flushes its irregular pair counts to Spark once it has buffered this many pairs.
PENDING_PAIRS = 1 << 20

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_DOC_SCHEMA = "doc struct<doc_id: bigint, version: bigint>"


@dataclass(frozen=True)
class TokenLinks:
    """Token links as parallel arrays: text index (``text``), link ``key`` and occurrence count (``times``)."""

    text: np.ndarray
    key: np.ndarray
    times: np.ndarray

    def once_per_text(self, n_texts: int) -> np.ndarray:
        """Return the keys in ascending order, deduplicated within each text."""
        return distinct(self.key * n_texts + self.text) // n_texts

    def summed(self, values: np.ndarray | int, n_texts: int) -> np.ndarray:
        """Sum ``values`` over the links of each text, weighted by occurrence count."""
        sums = np.zeros(n_texts, np.int64)
        np.add.at(sums, self.text, self.times * values)
        return sums


class TokenGroups:
    """Alignment groups for a slice of encoded documents. ``ids``, ``n_tokens`` and ``edges`` are (A, B) pairs.

    Each side's token IDs are concatenated. Its edges hold each group's start offset, followed by the final end offset.
    """

    def __init__(self, rows: pa.RecordBatch, tokenizers: TokenizerPair) -> None:
        self.docs = rows["doc"]
        self._tokenizers = tokenizers
        packed = (rows["a_ids"], rows["b_ids"])
        id_type = tokenizers.id_type
        self.ids = [
            np.frombuffer(b"".join(side.to_pylist()), id_type).astype(np.int64)
            for side in packed
        ]
        self.n_tokens = [
            pc.binary_length(side).to_numpy().astype(np.int64) // id_type.itemsize
            for side in packed
        ]
        byte_offsets = [
            lengths_to_offsets(lengths[ids])
            for lengths, ids in zip(tokenizers.token_lengths, self.ids)
        ]
        boundary_counts = np.zeros(byte_offsets[0][-1] + 1, np.uint8)
        for side in byte_offsets:
            boundary_counts[side] += 1
        self.edges = [
            np.flatnonzero(boundary_counts[side] == 2) for side in byte_offsets
        ]
        self.byte_edges = byte_offsets[0][self.edges[0]]
        self.n_groups = np.diff(
            np.searchsorted(self.edges[0], lengths_to_offsets(self.n_tokens[0]))
        )

    @cached_property
    def text(self) -> np.ndarray:
        """The document index of each group."""
        return owners(self.n_groups)

    def links(self) -> tuple[TokenLinks, TokenLinks]:
        """Return exact-match links keyed by A token ID, and irregular links keyed by ``a * n_ids + b``."""
        same_bytes = self._tokenizers.same_bytes
        first_a, first_b = (ids[edges[:-1]] for ids, edges in zip(self.ids, self.edges))
        # If the first tokens have identical bytes, they end at the same offset and make up the whole group.
        is_exact = same_bytes[first_a] == first_b
        irregular = np.flatnonzero(~is_exact)

        (a_group, a, a_counts), (b_group, b, b_counts) = (
            self._distinct_ids(side, irregular) for side in range(2)
        )
        n_b = np.bincount(b_group, minlength=len(irregular))
        left = owners(n_b[a_group])
        right = concat_ranges(lengths_to_offsets(n_b)[a_group], n_b[a_group])
        text_idx, a, b, counts = (
            self.text[irregular][a_group][left],
            a[left],
            b[right],
            a_counts[left] * b_counts[right],
        )

        # A multi-token group can also contain tokens with identical bytes, at different offsets.
        is_match = same_bytes[a] == b
        exact = (
            self.text[is_exact],
            first_a[is_exact],
            np.ones(len(first_a) - len(irregular), np.int64),
        )
        matches = TokenLinks(
            *(
                np.concatenate((base, extra[is_match]))
                for base, extra in zip(exact, (text_idx, a, counts))
            )
        )
        return matches, TokenLinks(
            text_idx[~is_match],
            (a * self._tokenizers.n_ids + b)[~is_match],
            counts[~is_match],
        )

    def as_text(self, id_strings: pa.Array) -> pa.Array:
        """Format each document as ``a1,a2|b1;a3|b2,b3``.

        ``id_strings`` has four entries per ID: suffixed with ``,``, ``|`` and ``;``, then without a suffix.
        """
        (a, b), (a_edges, b_edges) = self.ids, self.edges
        indices = np.empty(len(a) + len(b), np.int64)
        indices[concat_ranges(a_edges[:-1] + b_edges[:-1], np.diff(a_edges))] = 4 * a
        indices[concat_ranges(a_edges[1:] + b_edges[:-1], np.diff(b_edges))] = 4 * b
        doc_offsets = lengths_to_offsets(sum(self.n_tokens))
        indices[a_edges[1:] + b_edges[:-1] - 1] += 1
        indices[a_edges[1:] + b_edges[1:] - 1] += 2
        indices[doc_offsets[doc_offsets > 0] - 1] |= 3
        return joined(id_strings.take(indices), doc_offsets).view(pa.string())

    def _distinct_ids(
        self, side: int, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, ID and count of each distinct token per group.

        A long run of one character can form a single large group, but it has few distinct IDs.
        """
        sizes = np.diff(self.edges[side])[groups]
        n_ids = self._tokenizers.n_ids
        ids = self.ids[side][concat_ranges(self.edges[side][groups], sizes)]
        keys, counts = np.unique(owners(sizes) * n_ids + ids, return_counts=True)
        group_idx = keys // n_ids
        return group_idx, keys - group_idx * n_ids, counts


@dataclass(frozen=True)
class LinkCounts:
    """Document frequencies of linked token ID pairs.

    ``exact`` holds the count for each A token ID and its byte-identical B token in ``same_bytes``. ``irregular``
    holds all other pairs as ``a_id``, ``b_id`` and ``n_docs``. ``highest`` is the maximum count per A token ID.
    """

    same_bytes: np.ndarray
    exact: np.ndarray
    irregular: DataFrame
    highest: np.ndarray

    def table(self) -> DataFrame:
        """Return every linked ``a_id`` and ``b_id`` pair with its document frequency, ``n_docs``."""
        a_ids = np.flatnonzero(self.exact)
        exact_matches = pa.table(
            {"a_id": a_ids, "b_id": self.same_bytes[a_ids], "n_docs": self.exact[a_ids]}
        )
        return self.irregular.unionByName(
            self.irregular.sparkSession.createDataFrame(exact_matches)
        )


@dataclass(frozen=True)
class Alignment:
    """A corpus ``encoded`` by both tokenizers, one row per ``doc``, with a broadcast of the tokenizers' fields."""

    encoded: DataFrame
    tokenizers: Broadcast
    store: Materializer

    @classmethod
    def of(
        cls, docs: DataFrame, tokenizers: TokenizerPair, store: Materializer = stored
    ) -> Alignment:
        """Encode each text once with a leading space, materialize the IDs with ``store`` and deduplicate documents."""
        # Class definitions aren't serialized with a broadcast, so use plain values that load without this library.
        tokenizers_bc = docs.sparkSession.sparkContext.broadcast(vars(tokenizers))

        def encode(texts: pa.Array) -> pa.Array:
            token_ids = TokenizerPair(**tokenizers_bc.value).encode(texts)
            # Otherwise Arrow retains the memory of the freed word tables for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
            return pa.StructArray.from_arrays(token_ids, ["a_ids", "b_ids"])

        texts = docs.select(
            document_key().alias("doc"),
            "text",
            F.monotonically_increasing_id().alias("row"),
        )
        ids = map_text_batches(encode, "a_ids binary, b_ids binary", ENCODING_BYTES)
        encoded = store(with_struct_fields(texts, ids).drop("text"))
        first_rows = encoded.groupBy("doc").agg(
            F.min("row").alias("row"), F.count("*").alias("n_rows")
        )
        if not first_rows.where("n_rows > 1").isEmpty():
            encoded = store(encoded.join(first_rows, "row", "semi"))
        return cls(encoded.drop("row"), tokenizers_bc, store)

    def groups(self) -> DataFrame:
        """Return one row per group with ``doc``, ``start``, ``end``, ``a_ids`` and ``b_ids``.

        ``start`` and ``end`` are byte offsets into the space-prefixed text.
        """

        def build_group_batches(
            slices: Iterable[TokenGroups], tokenizers: TokenizerPair
        ) -> Iterator[list]:
            for groups in slices:
                origin = groups.byte_edges[lengths_to_offsets(groups.n_groups)][
                    groups.text
                ]
                ids = (
                    pa.ListArray.from_arrays(*side)
                    for side in zip(groups.edges, groups.ids)
                )
                yield [
                    groups.docs.take(groups.text),
                    groups.byte_edges[:-1] - origin,
                    groups.byte_edges[1:] - origin,
                    *ids,
                ]

        return self._mapped(
            build_group_batches,
            f"{_DOC_SCHEMA}, start bigint, end bigint, a_ids array<bigint>, b_ids array<bigint>",
        )

    def as_text(self) -> DataFrame:
        """Return each ``doc`` with its ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``, or empty if it has no tokens."""

        def format_groups(
            slices: Iterable[TokenGroups], tokenizers: TokenizerPair
        ) -> Iterator[list]:
            id_strings = pa.array(
                f"{token_id}{sep}"
                for token_id in range(tokenizers.n_ids)
                for sep in (",", "|", ";", "")
            )
            for groups in slices:
                yield [groups.docs, groups.as_text(id_strings)]

        return self._mapped(format_groups, f"{_DOC_SCHEMA}, groups string")

    def link_counts(self) -> LinkCounts:
        """Compute each link's document frequency. Only vocabulary-sized vectors are collected to the driver."""

        def count_partition(
            slices: Iterable[TokenGroups], tokenizers: TokenizerPair
        ) -> Iterator[list]:
            exact, pending = np.zeros(len(tokenizers.same_bytes), np.int64), [
                np.empty(0, np.int64)
            ]
            for groups in slices:
                exact_keys, irregular_keys = (
                    links.once_per_text(len(groups.docs)) for links in groups.links()
                )
                exact += np.bincount(exact_keys, minlength=len(exact))
                if sum(map(len, pending)) >= PENDING_PAIRS:
                    yield [
                        [None],
                        *(
                            [column]
                            for column in np.unique_counts(np.concatenate(pending))
                        ),
                    ]
                    pending = []
                pending.append(irregular_keys)
            yield [
                [exact],
                *([column] for column in np.unique_counts(np.concatenate(pending))),
            ]

        tokenizers = TokenizerPair(**self.tokenizers.value)
        partial_counts = self.store(
            self._mapped(
                count_partition,
                "exact array<bigint>, pair array<bigint>, n array<bigint>",
            )
        )
        irregular = self.store(
            partial_counts.select(F.inline(F.arrays_zip("pair", "n")))
            .groupBy("pair")
            .agg(F.sum("n").alias("n_docs"))
            .selectExpr(
                f"pair div {tokenizers.n_ids} as a_id",
                f"pair % {tokenizers.n_ids} as b_id",
                "n_docs",
            )
        )
        nonzero_counts = partial_counts.select(
            F.posexplode("exact").alias("a_id", "n")
        ).where("n > 0")
        exact = _to_dense_vector(
            nonzero_counts.groupBy("a_id").sum("n"), len(tokenizers.same_bytes)
        )
        highest = np.maximum(
            exact, _to_dense_vector(irregular.groupBy("a_id").max("n_docs"), len(exact))
        )
        return LinkCounts(tokenizers.same_bytes, exact, irregular, highest)

    def scores(
        self, counts: LinkCounts, *, broadcast_pairs: int = 1 << 20
    ) -> DataFrame:
        """Compute the :func:`score_links` metrics for each ``doc``. ``counts`` may come from another corpus.

        The ``broadcast_pairs`` most frequent irregular pairs use a broadcast lookup. The rest are joined to their
        counts, so the join has no hot keys. This setting doesn't affect the result.
        """
        n_ids = TokenizerPair(**self.tokenizers.value).n_ids
        irregular = counts.irregular.selectExpr(
            f"a_id * {n_ids} + b_id as pair", "n_docs"
        )
        fits_broadcast = irregular.count() <= broadcast_pairs
        top_pairs = (
            irregular
            if fits_broadcast
            else irregular.orderBy(F.desc("n_docs"), "pair").limit(broadcast_pairs)
        )
        top_pairs = top_pairs.toArrow().sort_by("pair")
        # Append a sentinel larger than any pair key to keep binary search results in bounds.
        lookup = np.append(top_pairs["pair"].to_numpy(), n_ids**2), np.append(
            top_pairs["n_docs"].to_numpy(), 0
        )
        counts_bc = irregular.sparkSession.sparkContext.broadcast(
            (counts.exact, counts.highest, *lookup)
        )

        def score_partition(
            slices: Iterable[TokenGroups], tokenizers: TokenizerPair
        ) -> Iterator[list]:
            return (_scored(groups, n_ids, *counts_bc.value) for groups in slices)

        metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
        unlisted_ddl = (
            "unlisted array<struct<pair: bigint, times: bigint, highest: bigint>>"
        )
        partial_scores = self._mapped(
            score_partition,
            ", ".join(
                [_DOC_SCHEMA, *(f"{name} bigint" for name in metric_cols), unlisted_ddl]
            ),
        )
        if fits_broadcast:
            return partial_scores.drop("unlisted")
        partial_scores = self.store(partial_scores)
        remaining_scores = (
            partial_scores.select("doc", F.inline("unlisted"))
            .join(irregular, "pair", "left")
            .selectExpr(
                "doc",
                "if(n_docs = highest, times, 0) as n_best",
                "n_docs * times as count_sum",
            )
        )
        all_scores = partial_scores.drop("unlisted").unionByName(
            remaining_scores, allowMissingColumns=True
        )
        return all_scores.groupBy("doc").agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )

    def _mapped(
        self,
        partition_fn: Callable[[Iterable[TokenGroups], TokenizerPair], Iterable[list]],
        columns: str,
    ) -> DataFrame:
        """Apply ``partition_fn`` to each partition's token groups. ``columns`` is the output schema in DDL format."""
        tokenizers_bc = self.tokenizers
        schema = to_arrow_schema(StructType.fromDDL(columns))

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizers = TokenizerPair(**tokenizers_bc.value)
            slices = (
                batch[part]
                for batch in batches
                for part in slice_by_bytes(batch["a_ids"], LINKING_BYTES)
            )
            for values in partition_fn(
                (TokenGroups(rows, tokenizers) for rows in slices), tokenizers
            ):
                yield pa.record_batch(values, schema)

        return self.encoded.mapInArrow(process_batches, columns)


def score_links(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add token counts (``n_a``, ``n_b``), ``n_groups``, ``n_links`` and link frequency scores to each document.

    A link's count is the number of documents in which its two IDs are linked. ``count_sum`` is the sum of these
    counts, and ``n_best`` is the number of links with the maximum count for their A token ID, including ties.

    Texts that are null, empty or can't be tokenized losslessly have no tokens and get zeros. Texts are never
    truncated. Duplicate rows count as one document and get the same result, and a null ID is treated as a regular
    ID. Input columns with the same name as an output column are replaced. Empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as store, small_batches(docs.sparkSession):
        alignment = Alignment.of(docs, tokenizers, store)
        return join_results(docs, stored(alignment.scores(alignment.link_counts())))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's Arrow batch size at ``ENCODING_BYTES``. Run alignments inside this context.

    Spark's default batches can reach 64 MB, and a task holds several off-heap copies of a batch and its result.
    """
    previous_value = spark.conf.get(BATCH_BYTES_CONF, None)
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(BATCH_BYTES_CONF, min(current_limit, ENCODING_BYTES))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(BATCH_BYTES_CONF)
        else:
            spark.conf.set(BATCH_BYTES_CONF, previous_value)


def _scored(
    groups: TokenGroups,
    n_ids: int,
    exact_counts: np.ndarray,
    highest: np.ndarray,
    pairs: np.ndarray,
    pair_counts: np.ndarray,
) -> list:
    """Return each document's partial scores from the given counts, plus its links missing from the lookup."""
    (exact, irregular), n_texts = groups.links(), len(groups.docs)
    keys = pa.array(irregular.key).dictionary_encode()
    indices = np.searchsorted(pairs, keys.dictionary.to_numpy())[
        keys.indices.to_numpy()
    ]
    in_lookup = pairs[indices] == irregular.key
    irregular_max = highest[irregular.key // n_ids]
    n_links = n_best = count_sum = 0
    link_sets = (exact, exact_counts[exact.key], highest[exact.key]), (
        irregular,
        pair_counts[indices] * in_lookup,
        irregular_max,
    )
    for links, counts, max_counts in link_sets:
        n_links += links.summed(1, n_texts)
        n_best += links.summed((counts == max_counts) & (counts > 0), n_texts)
        count_sum += links.summed(counts, n_texts)
    fields = {"pair": irregular.key, "times": irregular.times, "highest": irregular_max}
    lookup_misses = pa.record_batch(fields).filter(~in_lookup).to_struct_array()
    unlisted = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(irregular.text[~in_lookup], minlength=n_texts)),
        lookup_misses,
    )
    return [
        groups.docs,
        *groups.n_tokens,
        groups.n_groups,
        n_links,
        n_best,
        count_sum,
        unlisted,
    ]


def _to_dense_vector(values_by_id: DataFrame, length: int) -> np.ndarray:
    ids, values = (column.to_numpy() for column in values_by_id.toArrow().columns)
    vector = np.zeros(length, np.int64)
    vector[ids] = values
    return vector
