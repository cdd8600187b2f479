"""Language-independent boilerplate detection based on corpus statistics rather than keywords.

Headers, footers, and licence and cookie notices are short, recur across unrelated documents, and appear near the
start or end of a document. Position distinguishes them from common sentences, which can appear anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandtide.functions.evaluation import evaluate_once
from demandtide.llm.documents import WORD_PATTERN, join_results, document_key
from demandtide.operators.joins import join_dimension
from demandtide.sources.scratch import scratch_tables, stored

# Documents whose longest lines share a prefix of this length form a *family*, which groups exact duplicates and
# most near-duplicates. Each family counts once towards a line's frequency, regardless of its size.
FAMILY_CHARACTERS = 32


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying lines of at most ``max_characters`` as boilerplate.

    Lines are compared after normalizing case, punctuation and numbers. Every occurrence of a line is flagged if it
    appears in at least ``min_families`` document families, and at least ``min_edge_percent`` percent of those have
    it among their first or last ``edge_lines`` non-blank lines.
    """

    max_characters: int = 250
    min_families: int = 5
    edge_lines: int = 3
    min_edge_percent: int = 80

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``boilerplate_lines``, the zero-based line numbers, by counting short-line hashes over all documents."""
        with scratch_tables(docs.sparkSession) as materialize:
            occurrences = materialize(self._sightings(docs))
            family_lines = occurrences.groupBy("form", "family").agg(
                F.bool_or("at_edge").alias("at_edge")
            )
            n_families = F.count("*")
            n_at_edge = F.count_if("at_edge")
            is_boilerplate = (n_families >= self.min_families) & (
                100 * n_at_edge >= self.min_edge_percent * n_families
            )
            boilerplate = materialize(
                family_lines.groupBy("form")
                .agg(is_boilerplate.alias("is_proven"))
                .filter("is_proven")
            )
            line_numbers = F.sort_array(F.collect_set("number")).alias(
                "boilerplate_lines"
            )
            flagged = join_results(
                docs,
                stored(
                    join_dimension(occurrences, boilerplate, "form")
                    .groupBy("doc")
                    .agg(line_numbers)
                ),
            )
        return flagged.withColumn(
            "boilerplate_lines", F.coalesce("boilerplate_lines", F.array())
        )

    def _sightings(self, docs: DataFrame) -> DataFrame:
        """Return each short line's ``doc``, ``family``, ``number``, ``form`` (normalized hash) and ``at_edge`` flag."""

        def to_struct_if_nonblank(line: Column, line_number: Column) -> Column:
            fields = (
                F.length(line).alias("length"),
                line.alias("line"),
                line_number.alias("number"),
            )
            return F.when(line.rlike(WORD_PATTERN), F.struct(*fields))

        lines = evaluate_once(
            F.array_compact(F.transform(F.split("text", "\n"), to_struct_if_nonblank))
        )
        family_hash = F.xxhash64(
            F.left(F.array_max("lines")["line"], F.lit(FAMILY_CHARACTERS))
        )
        normalized_line = F.regexp_replace(
            F.lower(F.regexp_replace("line", r"[\s\p{P}\p{Z}]+", "")), r"\p{N}+", "0"
        )
        at_edge = (
            F.least("place", F.col("n_lines") - 1 - F.col("place")) < self.edge_lines
        )
        return (
            docs.select(document_key().alias("doc"), lines.alias("lines"))
            .withColumns({"family": family_hash, "n_lines": F.size("lines")})
            .select(
                "doc",
                "family",
                "n_lines",
                F.posexplode("lines").alias("place", "worded"),
            )
            .select("*", "worded.*")
            .filter(F.col("length") <= self.max_characters)
            .select(
                "doc",
                "family",
                "number",
                F.xxhash64(normalized_line).alias("form"),
                at_edge.alias("at_edge"),
            )
        )
