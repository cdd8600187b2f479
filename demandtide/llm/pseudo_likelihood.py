"""Score documents by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The output is factored by
word class (Goodman, 2001), so there are no out-of-vocabulary words:

    P(word | context) = P(word class | context) * P(word | word class)

The first factor is a :class:`WindowNetwork`. The second is a ratio of exact counts over the corpus.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED
from demandtide.llm import arrays
from demandtide.llm.documents import (
    join_results,
    slice_by_bytes,
    document_key,
    map_text_batches,
    text_or_empty,
    with_struct_fields,
)
from demandtide.llm.window_network import BOUNDARY, WindowNetwork, symbol_dtype
from demandtide.runtime import get_shuffle_partitions
from demandtide.sources.scratch import Materializer, scratch_tables, stored

FIRST_HASHED_CLASS = BOUNDARY + 1
SUFFIX_LENGTH = 2

# Maximum number of values a task averages, counted across all replicas of its weight block.
AVERAGING_BATCH_SIZE = 1 << 20

# Batch size limits in bytes for tokenizing text and scoring symbols. A batch may exceed its limit by one document.
TEXT_AT_ONCE, SCORED_AT_ONCE = 6 << 20, 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training by local gradient descent on shards, with weight averaging after each round.

    Each document belongs to one shard of about ``shard_words`` words, and each shard to one of an epoch's
    ``rounds``. Every word is masked in turn; a ``mask_rate`` below 1 trains on a random fraction of the words,
    resampled each epoch. Counts for the ``lexicon_words`` most frequent words are broadcast and the rest are
    joined, so that setting does not affect scores.
    """

    epochs: int = 1
    rounds: int = 4
    shard_words: int = 1_000_000
    mask_rate: float = 1.0
    learning_rate: float = 0.01
    lexicon_words: int = 1 << 17
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class EncodedTexts:
    """Per-text word classes (``symbols``), summed log counts and log class sizes, and out-of-lexicon words (``rare``).

    ``log_counts`` excludes the rare words. ``owners`` maps each word to the index of its text.
    """

    symbols: list[bytes]
    owners: np.ndarray
    log_counts: np.ndarray
    log_class_sizes: np.ndarray
    rare: pa.ListArray


@dataclass(frozen=True)
class Lexicon:
    """Maps words to classes: one per high-frequency word, and one per common suffix of the other words.

    The remaining suffixes are hashed into ``n_hashed`` classes, so that words from a rare language or script
    are still distinguishable as context.
    """

    words: pa.Array
    word_classes: np.ndarray
    log_counts: np.ndarray
    endings: pa.Array
    n_hashed: int
    class_sizes: np.ndarray

    @classmethod
    def of(
        cls, counts: DataFrame, n_classes: int, n_hashed: int, n_words: int
    ) -> Lexicon:
        """Build a lexicon from corpus counts (``word``, ``n``). Class sizes use add-one smoothing for unseen words."""
        top_words = (
            counts.orderBy(F.desc("n"), "word").limit(max(n_words, n_classes)).toArrow()
        )
        words = top_words["word"].combine_chunks()
        n = top_words["n"].to_numpy()
        n_singletons = min(n_classes // 2 - 1, len(words))
        suffix_counts = (
            counts.filter(~F.col("word").isin(words[:n_singletons].to_pylist()))
            .groupBy(F.right("word", F.lit(SUFFIX_LENGTH)).alias("ending"))
            .agg(F.sum("n").alias("n"))
        )
        top_suffixes = suffix_counts.orderBy(F.desc("n"), "ending").take(
            n_classes - n_singletons - n_hashed - FIRST_HASHED_CLASS
        )
        suffixes = pa.array([row.ending for row in top_suffixes], pa.string())
        rare_suffixes = suffix_counts.filter(
            ~F.col("ending").isin(suffixes.to_pylist())
        )
        bucket_counts = dict(
            rare_suffixes.groupBy(F.crc32("ending") % n_hashed)
            .agg(F.sum("n"))
            .collect()
        )
        sizes = [
            0,
            *(bucket_counts.get(i, 0) for i in range(n_hashed)),
            *(row.n for row in top_suffixes),
            *n[:n_singletons],
        ]
        classes = _classify_by_suffix(words, suffixes, n_hashed).astype(
            symbol_dtype(n_classes)
        )
        classes[:n_singletons] = range(len(sizes) - n_singletons, len(sizes))
        return cls(
            words,
            classes,
            np.log(n),
            suffixes,
            n_hashed,
            np.pad(sizes, (0, n_classes - len(sizes))) + 1,
        )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word)
        text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        word_ids = pc.index_in(words, self.words)
        known_ids = word_ids.drop_null().to_numpy()
        is_rare = word_ids.is_null().to_numpy(zero_copy_only=False)
        rare_words = words.filter(is_rare)
        classes = np.empty(len(words), self.word_classes.dtype)
        classes[~is_rare] = self.word_classes[known_ids]
        classes[is_rare] = _classify_by_suffix(rare_words, self.endings, self.n_hashed)
        offsets, rare_offsets = (
            np.searchsorted(ids, np.arange(len(texts) + 1))
            for ids in (text_ids, text_ids[is_rare])
        )
        return EncodedTexts(
            symbols=[
                classes[start:stop].tobytes() for start, stop in pairwise(offsets)
            ],
            owners=text_ids,
            log_counts=np.bincount(
                text_ids[~is_rare], self.log_counts[known_ids], len(texts)
            ),
            log_class_sizes=np.bincount(
                text_ids, np.log(self.class_sizes)[classes], len(texts)
            ),
            rare=pa.ListArray.from_arrays(rare_offsets, rare_words),
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained network, the broadcast fields of a :class:`Lexicon`, and the full table of word ``counts``."""

    network: WindowNetwork
    weights: np.ndarray
    lexicon: Broadcast
    counts: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        network: WindowNetwork | None = None,
        config: TrainingConfig = TrainingConfig(),
    ) -> MaskedLanguageModel:
        """Compute word counts and train on all of ``docs``. Rows are not deduplicated.

        Shard assignment, ordering and masking derive from document hashes, so the model is independent of
        partitioning and task retries. If the corpus has no words, the model stays untrained.
        Unless a ``network`` is given, the number of classes grows with the vocabulary.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            return cls._fitted(docs, network, config, materialize)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        network: WindowNetwork | None = None,
        config: TrainingConfig = TrainingConfig(),
    ) -> tuple[MaskedLanguageModel, DataFrame]:
        """:meth:`fit` a model and :meth:`score` the same ``docs`` with it, encoding each text only once."""
        with scratch_tables(docs.sparkSession) as materialize:
            model, encoded = cls._fitted(docs, network, config, materialize)
            return model, join_results(docs, model._scores(encoded))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens``, their summed conditional ``log_likelihood``, and the per-token ``perplexity``.

        Words not seen in training get a count of 1. Null or empty text has no tokens, a log-likelihood
        of 0 and a null perplexity. Texts are scored in batches of words and never truncated.
        Only out-of-lexicon words are joined to their counts, so the join has no hot keys.
        Duplicate rows get the same score, and a null id is treated like any other id.
        Existing columns with an output column's name are overwritten, and empty input gives empty output.
        """
        with scratch_tables(docs.sparkSession) as materialize:
            return join_results(
                docs, self._scores(materialize(_encode_documents(docs, self.lexicon)))
            )

    def write(self, path: str) -> dict[str, Any]:
        """Serialize for a ``ModelStore``. The lexicon is rebuilt from the counts, so only its sizes are saved."""
        self.counts.write.parquet(f"{path}/counts")
        sizes = {
            "lexicon_words": len(self.lexicon.value["words"]),
            "n_hashed": self.lexicon.value["n_hashed"],
        }
        return {
            "network": asdict(self.network),
            "weights": self.weights.tolist(),
            **sizes,
        }

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> MaskedLanguageModel:
        network = WindowNetwork(**metadata["network"])
        counts = spark.read.parquet(f"{path}/counts")
        # Models saved without n_hashed use a single class for all remaining suffixes.
        lexicon = Lexicon.of(
            counts,
            network.n_symbols,
            metadata.get("n_hashed", 1),
            metadata["lexicon_words"],
        )
        weights = np.array(metadata["weights"], np.float32)
        return cls(
            network, weights, spark.sparkContext.broadcast(vars(lexicon)), counts
        )

    @classmethod
    def _fitted(
        cls,
        docs: DataFrame,
        network: WindowNetwork | None,
        config: TrainingConfig,
        materialize: Materializer,
    ) -> tuple[MaskedLanguageModel, DataFrame]:
        """Fit a model and return it with the materialized :func:`_encode_documents` output it was trained on."""
        spark = docs.sparkSession
        counts = stored(word_counts(docs))
        network = network or WindowNetwork.for_vocabulary(counts.count())
        lexicon = Lexicon.of(
            counts, network.n_symbols, network.n_symbols // 4, config.lexicon_words
        )
        # Broadcasts don't serialize class definitions, so use plain values that deserialize without this library.
        broadcast_lexicon = spark.sparkContext.broadcast(vars(lexicon))

        shards_per_round = math.ceil(
            lexicon.class_sizes.sum() / config.shard_words / config.rounds
        )
        n_tasks = min(shards_per_round, get_shuffle_partitions(spark))
        encoded = materialize(_encode_documents(docs, broadcast_lexicon))
        with_sort_key = encoded.select(
            F.xxhash64(F.lit(config.seed), "doc").alias("order"), "symbols"
        )
        shards = with_sort_key.withColumn(
            "shard", F.pmod("order", shards_per_round * config.rounds)
        )
        weights = network.initial_weights(lexicon.class_sizes, config.seed)
        for step in range(config.epochs * config.rounds):
            round_shards = shards.filter(
                F.col("shard") % config.rounds == step % config.rounds
            )
            weights = _train_and_average(
                round_shards, n_tasks, network, weights, config, step
            )
        return cls(network, weights, broadcast_lexicon, counts), encoded

    def _scores(self, encoded: DataFrame) -> DataFrame:
        """Compute and materialize the scores for each ``doc`` in the :func:`_encode_documents` output."""
        network, weights = self.network, self.weights

        def sum_log_probs(texts: pa.Array) -> np.ndarray:
            n_tokens = (
                pc.binary_length(texts).to_numpy()
                // symbol_dtype(network.n_symbols).itemsize
            )
            token_log_probs = network.log_probabilities(
                weights, network.joined(texts.to_pylist())
            )
            return np.bincount(arrays.owners(n_tokens), token_log_probs, len(texts))

        @F.arrow_udf("double")
        def score_symbols(texts: pa.Array) -> pa.Array:
            sums = [
                sum_log_probs(texts[chunk])
                for chunk in slice_by_bytes(texts, SCORED_AT_ONCE)
            ]
            return pa.array(np.concatenate(sums, dtype=float))

        partial_scores = encoded.select(
            "doc", "n_tokens", (F.col("part") + score_symbols("symbols")).alias("part")
        )
        repeated_words = self.counts.filter("n > 1").hint("shuffle_hash")
        rare_counts = encoded.select("doc", F.explode("rare").alias("word")).join(
            repeated_words, "word"
        )
        scores = stored(
            partial_scores.unionByName(
                rare_counts.select("doc", F.log("n").alias("part")),
                allowMissingColumns=True,
            ).groupBy("doc")
            # Each duplicate of a document contributes all of its partial scores, so divide by the number of copies.
            .agg(
                F.max("n_tokens").alias("n_tokens"),
                (F.sum("part") / F.count("n_tokens")).alias("log_likelihood"),
            )
        )
        return scores.withColumn(
            "perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
        )


def word_counts(docs: DataFrame) -> DataFrame:
    """Return each ``word`` with its count ``n``. Pre-aggregates per batch to avoid a row per occurrence."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_AT_ONCE):
                counts = (
                    pc.ascii_split_whitespace(batch["text"][chunk])
                    .flatten()
                    .value_counts()
                )
                yield pa.record_batch(counts.flatten(), ["word", "n"])

    batch_counts = docs.select(
        F.make_valid_utf8(text_or_empty()).alias("text")
    ).mapInArrow(count_words, "word string, n long")
    return batch_counts.filter("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _encode_documents(docs: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Encode each row as ``doc``, ``symbols``, ``n_tokens``, ``rare`` words and the lexicon's score term ``part``."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        encoded = Lexicon(**lexicon.value).encode(texts)
        fields = {
            "symbols": encoded.symbols,
            "n_tokens": np.bincount(encoded.owners, minlength=len(texts)),
            "part": (encoded.log_counts - encoded.log_class_sizes).astype(float),
            "rare": encoded.rare,
        }
        return pa.record_batch(fields).to_struct_array()

    fields = map_text_batches(
        encode_batch,
        "symbols binary, n_tokens bigint, part double, rare array<string>",
        TEXT_AT_ONCE,
    )
    return with_struct_fields(
        docs.select(document_key().alias("doc"), "text"), fields
    ).drop("text")


def _classify_by_suffix(
    words: pa.Array, suffixes: pa.Array, n_hashed: int
) -> np.ndarray:
    word_suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
    suffix_ids = (
        pc.index_in(word_suffixes.dictionary, suffixes).fill_null(-1).to_numpy()
    )
    buckets = np.array(
        [
            zlib.crc32(suffix.encode()) % n_hashed
            for suffix in word_suffixes.dictionary.to_pylist()
        ],
        int,
    )
    return (
        FIRST_HASHED_CLASS + np.where(suffix_ids < 0, buckets, n_hashed + suffix_ids)
    )[word_suffixes.indices.to_numpy()]


def _train_and_average(
    shards: DataFrame,
    n_tasks: int,
    network: WindowNetwork,
    weights: np.ndarray,
    config: TrainingConfig,
    step: int,
) -> np.ndarray:
    """Train a replica of ``weights`` on each shard and average the replicas, weighted by masked word count.

    Shards are assigned to tasks round-robin. Each task sums its replicas locally and emits the sum in blocks.
    """
    learning_rate = config.learning_rate * (1 - step / (config.epochs * config.rounds))
    offsets = [
        *range(0, len(weights), max(AVERAGING_BATCH_SIZE // n_tasks, 1)),
        len(weights),
    ]

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_masked = np.zeros(len(weights)), 0
        for shard, texts in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            symbols = network.joined([text["symbols"] for text in texts])
            rng = np.random.default_rng([config.seed, step, shard])
            positions = rng.permutation(np.flatnonzero(symbols != BOUNDARY))
            masked = positions[: math.ceil(len(positions) * config.mask_rate)]
            weighted_sum += network.trained(
                weights, symbols, masked, learning_rate
            ) * np.float64(len(masked))
            n_masked += len(masked)
        if n_masked:
            blocks = pa.ListArray.from_arrays(offsets, weighted_sum)
            yield pa.record_batch(
                {
                    "start": offsets[:-1],
                    "n_masked": [n_masked] * len(blocks),
                    "total": blocks,
                }
            )

    def average_blocks(blocks: pa.Table) -> pa.Table:
        total = (
            pc.list_flatten(blocks["total"])
            .to_numpy()
            .reshape(len(blocks), -1)
            .sum(axis=0)
        )
        return pa.table(
            {
                "start": blocks["start"][:1],
                "weights": [total / pc.sum(blocks["n_masked"]).as_py()],
            }
        )

    partitioned = shards.repartitionById(
        n_tasks, F.expr(f"int(shard div {config.rounds} % {n_tasks})")
    )
    averaged = (
        partitioned.sortWithinPartitions("shard", "order")
        .mapInArrow(
            train_partition, "start bigint, n_masked bigint, total array<double>"
        )
        .groupBy("start")
        .applyInArrow(average_blocks, "start bigint, weights array<double>")
        .toArrow()
        .sort_by("start")
    )
    return (
        pc.list_flatten(averaged["weights"]).to_numpy().astype(np.float32)
        if len(averaged)
        else weights
    )
