"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in functions.

If a source's target is 1.4 times its size, every document is included once. The remaining 0.4 is a
fixed-size sample, measured in words: documents are ranked by their random odds divided by their
inclusion odds, and selected in that order until the word budget is reached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtide.functions.draws import DEFAULT_SEED, RandomSampler
from demandtide.functions.evaluation import evaluate_once
from demandtide.llm.documents import count_words, text_or_empty
from demandtide.operators.joins import hot_keys, join_dimension
from demandtide.operators.spread import add_row_numbers
from demandtide.runtime import is_broadcastable
from demandtide.sources.scratch import Materializer, scratch_tables, stored

# Preferences are clamped to this range. Null and NaN map to the lower bound.
PREFERENCE_RANGE = (1e-12, 1e12)


def prefer_whole_documents(size: Column) -> Column:
    """Return log-scaled sampling odds: a 1,000-word text has about three times the odds of a 10-word fragment."""
    return F.log1p(size)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", F.isnull("source"))
    numbered, _ = add_row_numbers(sources, ["is_null", "source"], "number")
    weights = F.lit([float(weight) for weight in pattern])
    return numbered.select(
        "source",
        weights[((F.col("number") - 1) % len(pattern)).cast("int")].alias("weight"),
    )


@dataclass(frozen=True)
class Mixture:
    """A mixture of ``share`` times the total word count, allocated to sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed to the other
    sources by weight. ``preference`` computes a document's relative sampling odds within its source from its size
    and any of its columns. A source's sampled word count is within half a document of its target.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. A null or empty
    text has size 0 and is never selected. Sampling uses a hash of ``seed``, ``doc_id`` and size, so it is deterministic
    regardless of partitioning, and rows that tie on all of these are included or excluded together. Texts are never
    truncated. Extra input columns cannot cause name collisions, and empty input produces empty output.
    """

    weights: DataFrame
    share: float = 1.5
    max_copies: int = 2
    preference: Callable[[Column], Column] = prefer_whole_documents
    seed: int = DEFAULT_SEED

    def allocate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, ``taken`` words and ``copies``."""
        doc_stats = stored(self._measured(docs).drop("row"))
        with scratch_tables(docs.sparkSession) as store:
            allocated = self._with_copies(doc_stats, doc_stats, store)
        sampled_words = F.col("copies") * F.col("size")
        return allocated.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "copies",
            "source",
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the sampled mixture, with one row per allocated copy and a 1-based ``copy`` index."""
        doc_stats = self._measured(docs)
        with scratch_tables(docs.sparkSession) as store:
            allocated = self._with_copies(
                doc_stats, store(doc_stats.drop("row")), store
            )
        copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
        exploded = allocated.select("row", F.explode(copy_numbers).alias("copy"))
        return exploded.select(
            F.col("row").withField("copy", F.col("copy")).alias("row")
        ).select("row.*")

    def _measured(self, docs: DataFrame) -> DataFrame:
        size, (lower_bound, upper_bound) = F.col("size"), PREFERENCE_RANGE
        row = F.struct(*(docs[f"`{name.replace('`', '``')}`"] for name in docs.columns))
        with_size = docs.withColumn("row", row).withColumn(
            "size", evaluate_once(count_words(text_or_empty()))
        )
        preference = F.nanvl(self.preference(size).cast("double"), F.lit(lower_bound))
        uniform = F.greatest(
            RandomSampler(self.seed, "doc_id", size).uniform("mix"), F.lit(2.0**-54)
        )
        return with_size.select(
            "row",
            "doc_id",
            "source",
            "size",
            _source_key(),
            F.least(
                F.greatest(preference, F.lit(lower_bound)), F.lit(upper_bound)
            ).alias("preference"),
            (uniform / (1 - uniform)).alias("random_odds"),
        )

    def _with_copies(
        self, df: DataFrame, doc_stats: DataFrame, store: Materializer
    ) -> DataFrame:
        """Add ``copies`` to ``df``. ``doc_stats`` is a narrow projection of ``df`` that is cheap to rescan.

        To avoid sorting a whole source, the cutoff is located in a histogram of the ranks and then within a single
        bucket, and each row is compared with its source's cutoff. The log rank has a density of at most 1/4
        regardless of the preferences, so a source with n documents has at most about sqrt(n) / 4 per bucket.
        """
        quotas = store(self._quotas(doc_stats, store))
        skewed_keys = (
            [] if is_broadcastable(quotas) else hot_keys(doc_stats, "source_key")
        )
        ranked = join_dimension(
            doc_stats.filter("size > 0"), quotas, "source_key", hot=skewed_keys
        ).withColumn("rank", _pareto_rank())
        ranked = ranked.withColumn("bucket", F.floor(F.log("rank") * F.sqrt("n_docs")))
        cutoff_buckets = _find_sample_cutoffs(ranked, "bucket").drop("words")
        cutoff_ranks = _find_sample_cutoffs(
            ranked.drop("wanted").join(store(cutoff_buckets), ["source_key", "bucket"]),
            "rank",
        )
        cutoffs = cutoff_ranks.selectExpr(
            "source_key", "rank as cut", "wanted * 2 > words as cut_is_taken"
        )

        sampling_plan = stored(quotas.join(cutoffs, "source_key", "left"))
        rank, cutoff = _pareto_rank(), F.col("cut")
        is_sampled = (rank < cutoff) | ((rank == cutoff) & F.col("cut_is_taken"))
        copies = F.when(
            F.col("size") > 0, F.col("whole_copies") + is_sampled.cast("int")
        ).otherwise(0)
        return join_dimension(
            df, sampling_plan, "source_key", "left", skewed_keys
        ).withColumn("copies", copies)

    def _quotas(self, doc_stats: DataFrame, store: Materializer) -> DataFrame:
        """Compute each source's ``target``, guaranteed ``whole_copies`` and remaining word budget (``wanted``)."""
        weights = self.weights.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        totals = doc_stats.groupBy("source_key").agg(
            F.count("*").alias("n_docs"),
            F.sum("size").alias("source_size"),
            F.max("preference").alias("top_preference"),
        )
        weighted = totals.join(weights, "source_key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        sources = store(
            weighted.withColumn("cap", F.col("source_size") * self.max_copies)
        )
        target = F.least(
            F.col("weight") * self._words_per_weight(sources),
            F.col("cap").cast("double"),
        )
        target_words = F.round(target).cast("bigint")
        source_size = F.greatest("source_size", F.lit(1))
        whole_copies = F.floor(target_words / source_size).cast("int")
        return sources.withColumns(
            {
                "target": target,
                "whole_copies": whole_copies,
                "wanted": target_words % source_size,
            }
        )

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Compute words per unit weight, redistributing capped sources' excess until no more sources reach their cap."""
        words_per_weight, n_capped = 0.0, -1
        while True:
            is_capped = F.col("weight") * words_per_weight >= F.col("cap")
            stats = sources.agg(
                F.count_if(is_capped).alias("n_capped"),
                (
                    F.sum("source_size") * self.share
                    - F.sum(F.when(is_capped, F.col("cap")).otherwise(0))
                ).alias("words"),
                F.sum(F.when(~is_capped, F.col("weight"))).alias("weight"),
            ).first()
            if stats.n_capped == n_capped or not stats.weight:
                return words_per_weight
            words_per_weight = max(words_per_weight, stats.words / stats.weight)
            n_capped = stats.n_capped


def _source_key() -> Column:
    """Build a non-null join key from ``source``."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _pareto_rank() -> Column:
    """Divide the random odds by the inclusion odds: the odds of the source's sampling fraction, scaled by preference."""
    sampling_odds = (F.col("wanted") + 0.5) / (
        F.col("source_size") - F.col("wanted") + 0.5
    )
    return F.col("random_odds") / (
        sampling_odds * F.col("preference") / F.col("top_preference")
    )


def _find_sample_cutoffs(ranked: DataFrame, order_col: str) -> DataFrame:
    """Return each source's cutoff value of ``order_col``, with its ``words`` and the budget left for it (``wanted``)."""
    totals = ranked.groupBy("source_key", "wanted", order_col).agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy(order_col)
    ) - F.col("words")
    return totals.withColumn("wanted", F.col("wanted") - preceding_words).filter(
        "wanted >= 0 and wanted < words"
    )
