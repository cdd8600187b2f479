"""Test helpers for generating synthetic documents and checking results."""

import os
import random
from functools import cache
from importlib import resources
from pathlib import Path

import duckdb

from demandtide.llm.tokenizer_pair import TokenizerPair
from demandtide.runtime import create_small_df
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(seed, n_words, syllables="ka lo mi nu ré ta shi vo ber dan el fo gu".split()):
    """Generate synthetic words. Sequences from different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(seed, n_words, words_per_line=12):
    """Generate synthetic text with one sentence per line."""
    generated_words = words(seed, n_words)
    return "\n".join(
        " ".join(generated_words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with IDs starting at 0."""
    return create_small_df(
        spark,
        [
            (doc_id, text, "en", "web", len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )


@cache
def tokenizer_pair():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    return TokenizerPair.load(
        tokenizer_dir / "byte_bpe_50k.json", tokenizer_dir / "piece_bpe_32k.model"
    )


def collect_sorted_by_id(result, *columns):
    """Collect ``columns`` ordered by ``doc_id``, as tuples or, for a single column, as scalars."""
    rows = result.orderBy("doc_id").select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def assert_matches_sql(result, query_name, data_dir):
    """Assert that the leading columns of ``result`` match the named reference query, run in DuckDB."""
    sql = (resources.files("demandtide.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.register(
                table,
                result.sparkSession.read.parquet(
                    f"{data_dir}/{table}.parquet"
                ).toArrow(),
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result.select(result.columns[: expected.num_columns]).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, tolerance=1e-6)


def assert_no_python_udfs(result):
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
