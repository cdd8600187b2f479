"""Edge-case documents shared by all operator tests."""

import pytest

from demandtide.runtime import create_small_df
from tests.llm.support import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, generate_text

LEAKED_TEXT = generate_text("leaked", 24)

# The password, access key and card number are fake test values.
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 60), "en", "web", 1),
    (2, None, "en", "web", None),
    (3, "", None, None, 0),
    (4, " \t\n\x0b\r\n", "en", "", 6),
    (5, generate_text(1, 60), None, "Web", -1),
    (
        6,
        f"{generate_text(6, 30)}\n{LEAKED_TEXT.upper()}\r\n{LEAKED_TEXT}",
        "de",
        "étoile",
        0,
    ),
    (7, f"{generate_text(7, 30_000)}\n{LEAKED_TEXT}", "en", None, 0),
    (
        8,
        "😀 PassWord: 'hunter22' Key\x00 AKIA"
        + "Q7" * 9
        + " pays with 4111 1111 1111 1111.",
        "fr",
        "𝔴eb",
        0,
    ),
    (9, "again " * 40, "en", "web", 240),
    (10, "a | b | c\na | b | c\n\n\n#1 <b>&</b>\na | b | c", "en", "ｗeb", 0),
    (-(2**63), generate_text(11, 25), "en", "web", 0),
]


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """A corpus directory with nulls in every non-ID column, empty and very long texts, and unusual characters."""
    corpus_dir = tmp_path_factory.mktemp("odd_corpus")
    benchmark_items = [
        (10, LEAKED_TEXT),
        (9, LEAKED_TEXT),
        (9, LEAKED_TEXT),
        (2, "Again, again!"),
        (3, None),
        (4, "?!"),
    ]
    create_small_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_small_df(spark, benchmark_items, BENCHMARK_SCHEMA).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)
