"""Corpus jobs. Each applies one operator, with its production configuration, to a directory of Parquet tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
``benchmark`` has ``item_id`` and ``text``.
``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtide.llm.conversations import repair_conversations
from demandtide.llm.decontamination import TOKEN_PATTERN, find_contamination
from demandtide.llm.documents import join_results, count_words, text_or_empty
from demandtide.llm.fixity import audit_replica
from demandtide.llm.jaccard_join import jaccard_components
from demandtide.llm.language import BROADCAST_BYTES, LanguageProfiles
from demandtide.llm.line_dedup import dedup_lines
from demandtide.llm.line_quality import LINE_RULES, clean_lines, text_measures
from demandtide.llm.mixing import Mixture, assign_cyclic_weights
from demandtide.llm.near_duplicates import near_duplicate_classes
from demandtide.llm.prefix_filter import JaccardSimilarity
from demandtide.llm.pseudo_likelihood import MaskedLanguageModel
from demandtide.llm.pseudonyms import pseudonymize
from demandtide.llm.repair_search import EditCosts
from demandtide.llm.secret_scan import SIGNATURES, find_secrets, format_spans
from demandtide.llm.token_alignment import Alignment, small_batches
from demandtide.llm.tokenizer_pair import TokenizerPair
from demandtide.runtime import ensure_min_parallelism
from demandtide.sources.scratch import scratch_tables, stored

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

# Spark redacts the value of any config key containing "secret" wherever it lists the configuration.
PSEUDONYM_KEY_CONF = "spark.demandtide.pseudonym.secret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table whose first column is its id, repartitioning it if it is too small to use all cores."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_parallelism(table, table.columns[0])


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score how well it predicts each document."""
    _, scored = MaskedLanguageModel.fit_and_score(
        read_table(spark, data_dir, "documents")
    )
    return scored.select("doc_id", "n_tokens", "log_likelihood", "perplexity")


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and report whether it passes the quality filters and why."""
    cleaned = text_measures(clean_lines(read_table(spark, data_dir, "documents")))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removal_columns = [
        *(f"n_{rule}_lines" for rule in ("boilerplate", *LINE_RULES)),
        "n_lost_words",
    ]
    return cleaned.select(
        "doc_id", *metric_columns, "base_failed", "kept", *removal_columns, "clean_text"
    )


def replica_audit(
    spark: SparkSession, data_dir: str, *, replica: str = ""
) -> DataFrame:
    """Report the records that differ between the WARC files in ``replica`` and those in ``data_dir``."""
    if not replica:
        raise ValueError("name the folder of the replica")
    return audit_replica(spark, data_dir, replica)


def language_predictions(
    spark: SparkSession, data_dir: str, *, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Predict every document's language, training on 75% of the documents and holding out the rest for evaluation.

    ``broadcast_bytes`` limits the size of the broadcast model. Each language takes 16 KB.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    profiles = LanguageProfiles.fit(
        docs.filter("not held_out"), broadcast_bytes=broadcast_bytes
    )
    return profiles.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and list the matching benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    docs = read_table(spark, data_dir, "documents").withColumn(
        "n_words", count_words(text_or_empty(), TOKEN_PATTERN)
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "item_ids",
        "spans",
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, weights: tuple[float, ...] = SOURCE_WEIGHTS
) -> DataFrame:
    """Allocate a word budget of 150% of the corpus across documents, assigning weights to sources round-robin."""
    docs = read_table(spark, data_dir, "documents")
    return Mixture(assign_cyclic_weights(docs, weights)).allocate(docs)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    kinds = [signature.kind for signature in SIGNATURES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        (F.size("secrets") - F.size(filter_by_kind(*kinds)))
        .cast("bigint")
        .alias("n_entropy"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "is_first")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen runs of lines removed."""
    docs = dedup_lines(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "text", "n_lines_removed", "n_words_removed", "removed_runs"
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by pseudonyms.

    The key is read from the session config spark.demandtide.pseudonym.secret.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    docs = pseudonymize(
        read_table(spark, data_dir, "documents"), key or DEMO_PSEUDONYM_KEY
    )
    return docs.select("doc_id", "text", "n_replaced", "pseudonyms")


def jaccard_link_report(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: JaccardSimilarity = JaccardSimilarity(shingle_words=4, percent=85),
) -> DataFrame:
    """Link documents with at least 85% Jaccard similarity on four-word shingles, and report components and link counts."""
    linked = jaccard_components(read_table(spark, data_dir, "documents"), similarity)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def conversation_repair_report(
    spark: SparkSession, data_dir: str, *, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Count each conversation's violations, and report the minimum-cost edits that make it well formed."""
    return repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), costs
    ).report()


def repaired_conversations(
    spark: SparkSession, data_dir: str, *, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the turns of all conversations after applying the minimum-cost edits that make them well formed."""
    return repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), costs
    ).turns()


def token_alignment_report(
    spark: SparkSession,
    data_dir: str,
    *,
    byte_level_file: str = "byte_bpe_50k.json",
    sentencepiece_file: str = "piece_bpe_32k.model",
) -> DataFrame:
    """Align each document's tokens across two tokenizers, and score the alignment links by corpus frequency.

    Relative paths are resolved against the directory in the TOKENIZER_DIR environment variable.
    """
    tokenizer_dir = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""))
    docs = read_table(spark, data_dir, "documents")
    tokenizers = TokenizerPair.load(
        tokenizer_dir / byte_level_file, tokenizer_dir / sentencepiece_file
    )
    with scratch_tables(spark) as store, small_batches(spark):
        alignment = Alignment.of(docs, tokenizers, store)
        digests = alignment.as_text().selectExpr(
            "doc", "if(groups = '', '', sha2(groups, 256)) as groups_sha256"
        )
        results = stored(alignment.scores(alignment.link_counts()).join(digests, "doc"))
    return join_results(docs, results).select("doc_id", *results.drop("doc").columns)
