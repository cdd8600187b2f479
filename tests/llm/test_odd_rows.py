"""Test every operator and pipeline stage on nulls, duplicate rows, long texts, column collisions and empty tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandtide.llm.decontamination import find_contamination
from demandtide.llm.jaccard_join import jaccard_components
from demandtide.llm.language import LanguageProfiles
from demandtide.llm.line_dedup import dedup_lines
from demandtide.llm.line_quality import clean_lines, text_measures
from demandtide.llm.mixing import Mixture, assign_cyclic_weights
from demandtide.llm.near_duplicates import near_duplicate_classes
from demandtide.llm.pseudo_likelihood import MaskedLanguageModel
from demandtide.llm.pseudonyms import pseudonymize
from demandtide.llm.secret_scan import find_secrets
from demandtide.llm.token_alignment import score_links
from demandtide.runtime import create_small_df
from tests.llm.conftest import LEAKED_TEXT, EDGE_CASE_DOCUMENTS
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    generate_text,
    tokenizer_pair,
)

REPEATED_ID, REUSED_ID = 20, 21
ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *[(REPEATED_ID, generate_text(20, 40), "en", "web", 0)] * 3,
    (REUSED_ID, generate_text(21, 40), "en", "web", 0),
    (REUSED_ID, generate_text(22, 50), "en", "web", 0),
    (None, generate_text(23, 40), "en", "web", 0),
    (None, None, None, None, None),
]

# Input column names that collide with the operators' intermediate and output columns.
PASSTHROUGH_COLUMNS = "doc _doc Results _results row words window salt rank node line position source_key a.b".split()
OUTPUT_COLUMNS = "kept n_words Score secrets pseudonyms n_hit spans class_id removed_runs size copy n_tokens".split()
OUTPUT_COLUMNS += "n_shingles component_id N_Links n_a count_sum".split()

# Maps each name to (operator, expected output for null text).
OPERATORS = {
    "quality": (
        lambda docs: text_measures(clean_lines(docs)),
        {
            "clean_text": None,
            "n_words": 0,
            "word_chars": 0,
            "base_failed": True,
            "kept": False,
        },
    ),
    "secrets": (find_secrets, {"secrets": [], "redacted_text": None}),
    "pseudonyms": (
        lambda docs: pseudonymize(docs, "key"),
        {"text": None, "pseudonyms": [], "n_replaced": 0},
    ),
    "language": (
        lambda docs: LanguageProfiles.fit(docs).predict(docs),
        {"lang_pred": "und", "score": 0.0},
    ),
    "likelihood": (
        lambda docs: MaskedLanguageModel.fit(docs).score(docs),
        {"n_tokens": 0, "log_likelihood": 0.0, "perplexity": None},
    ),
    "likelihood_at_once": (
        lambda docs: MaskedLanguageModel.fit_and_score(docs)[1],
        {"n_tokens": 0, "log_likelihood": 0.0, "perplexity": None},
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs,
            create_small_df(docs.sparkSession, [(1, LEAKED_TEXT)], BENCHMARK_SCHEMA),
        ),
        {"n_hit": 0, "item_ids": [], "spans": [], "contaminated": False},
    ),
    "near_duplicates": (near_duplicate_classes, {"class_id": 2, "is_first": True}),
    "jaccard": (jaccard_components, {"n_shingles": 0, "component_id": 2, "n_links": 0}),
    "token_links": (
        lambda docs: score_links(docs, tokenizer_pair()),
        {"n_a": 0, "n_links": 0, "count_sum": 0},
    ),
    "lines": (dedup_lines, {"text": None, "n_lines_removed": 0, "removed_runs": []}),
    "mixing": (
        lambda docs: Mixture(assign_cyclic_weights(docs, [5, 2, 1])).allocate(docs),
        {"size": 0, "taken": 0},
    ),
}


@pytest.fixture
def awkward(spark):
    return create_small_df(spark, ROWS, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("x") for name in PASSTHROUGH_COLUMNS + OUTPUT_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows(awkward, name):
    operator, expected_for_null = OPERATORS[name]
    rows = [row.asDict() for row in operator(awkward).collect()]

    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    assert (
        next(row for row in rows if row["doc_id"] == 2).items()
        >= expected_for_null.items()
    )
    first, *duplicates = (row for row in rows if row["doc_id"] == REPEATED_ID)
    assert duplicates == [first, first]
    if name != "mixing":
        assert {row[column] for row in rows for column in PASSTHROUGH_COLUMNS} == {"x"}
        assert {row["text"] for row in rows if row["doc_id"] == REUSED_ID} == {
            generate_text(21, 40),
            generate_text(22, 50),
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_an_empty_table(spark, name):
    operator, expected_for_null = OPERATORS[name]
    result = operator(create_small_df(spark, [], DOCUMENTS_SCHEMA))
    assert result.collect() == [] and set(result.columns) >= set(expected_for_null)


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality_rules", [2, 3, 4, 8, 9, 10, None]),
        ("line_dedup", [5, 10]),
        ("near_dedup", [5, REPEATED_ID, REPEATED_ID]),
        ("decontamination", [6, 7, 9]),
    ],
)
def test_filtering_stage_removes_only_expected_rows(
    spark, awkward, odd_corpus, name, removed
):
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, awkward, odd_corpus)
    assert (
        filtered_df.schema.simpleString()
        == create_small_df(spark, [], DOCUMENTS_SCHEMA).schema.simpleString()
    )
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in ROWS
    ) - Counter(removed)


def test_mixing_stage_emits_at_most_two_copies_of_edge_case_rows(
    spark, awkward, odd_corpus
):
    mixed = corpus_pipeline.mix_sources(spark, awkward, odd_corpus).collect()
    assert {row.copy for row in mixed} == {1, 2}
    assert {row[:5] for row in mixed} <= {
        row for row in ROWS if row[1] and row[1].strip()
    }


def test_pipeline_returns_no_rows_for_empty_tables(spark, tmp_path):
    create_small_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
