"""Test token alignment against a brute-force reference that encodes each full text and enumerates every link."""

import hashlib
import os
import re
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from demandtide.llm import jobs, token_alignment
from demandtide.llm.token_alignment import Alignment
from demandtide.llm.tokenizer_pair import TokenizerPair
from tests.llm.support import (
    collect_sorted_by_id,
    documents,
    generate_text,
    tokenizer_pair,
)
from tests.support import sql_conf, to_sorted_tuples

SCORE_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "  two  spaces ",
        "a \xa0 \xa0 b",
        "tab\t \tand\r\n\n line ",
        "it's 'll 12345 3.14",
    ],
    *[
        "has a ▁ in it",
        "<|endoftext|> <s>x</s> <unk> <0x41>",
        "😀 漢字かな नमस्ते ﬁ\x00",
        "abababab " * 3,
    ],
    *[
        "a" * 3000,
        "=" * 999 + " " * 500,
        generate_text(1, 3000),
        generate_text(1, 3000),
    ],
]


class ReferenceAligner:
    def __init__(self):
        tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
        self.a = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=str(tokenizer_dir / "piece_bpe_32k.model")
        )
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
        self.byte_of = dict(
            zip(
                alphabet,
                printable_bytes
                + [byte for byte in range(256) if byte not in printable_bytes],
            )
        )

    def piece_bytes(self, piece):
        byte_match = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    def groups(self, text):
        """Return the alignment groups as (start byte, end byte, A token IDs, B token IDs) tuples."""
        if not text:
            return []
        a_ids = self.a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = self.b.encode(text)
        a_bytes = [
            bytes(self.byte_of[char] for char in self.a.id_to_token(token_id))
            for token_id in a_ids
        ]
        b_bytes = [self.piece_bytes(self.b.id_to_piece(token_id)) for token_id in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return []
        offset_maps = [
            dict(zip(accumulate(map(len, token_bytes)), ids))
            for token_bytes, ids in ((a_bytes, a_ids), (b_bytes, b_ids))
        ]
        return [
            (
                start,
                end,
                *(
                    [
                        id_by_end[offset]
                        for offset in range(start + 1, end + 1)
                        if offset in id_by_end
                    ]
                    for id_by_end in offset_maps
                ),
            )
            for start, end in pairwise(
                [0, *sorted(offset_maps[0].keys() & offset_maps[1].keys())]
            )
        ]

    def links(self, text):
        return [
            link
            for _, _, a_ids, b_ids in self.groups(text)
            for link in product(a_ids, b_ids)
        ]

    def counts(self, texts):
        return Counter(link for text in texts for link in set(self.links(text)))

    def reports(self, texts, counts):
        max_counts = Counter()
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        for text in texts:
            groups, links = [group[2:] for group in self.groups(text)], self.links(text)
            serialized = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            yield (
                *(sum(len(group[side]) for group in groups) for side in range(2)),
                len(groups),
                len(links),
                sum(0 < counts[link] == max_counts[link[0]] for link in links),
                sum(counts[link] for link in links),
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab'st 1.é\n\t\xa0\x1f\x85 ▁　漢😀  ") | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, texts):
    for side, packed in enumerate(tokenizer_pair().encode(pa.array(texts)), 2):
        expected = [
            [token_id for group in plain.groups(text) for token_id in group[side]]
            for text in texts
        ]
        assert [
            np.frombuffer(ids, "<u2").tolist() for ids in packed.to_pylist()
        ] == expected


@pytest.mark.parametrize(
    "run",
    ["\n" * 1_200_000, "é" * 1_100_000, " " * 999, " " * 1000, " " * 2001],
    ids=len,
)
def test_long_character_run_matches_reference_encoding(plain, run):
    text = f"{run}x{run[:2001]}"
    a_ids, _ = tokenizer_pair().encode(pa.array([text]))
    assert (
        np.frombuffer(a_ids[0].as_py(), "<u2").tolist()
        == plain.a.encode(f" {text}").ids
    )


def test_rejects_tokenizer_that_modifies_text():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="not a plain byte-level"):
        TokenizerPair.load(
            tokenizer_dir / "word_bpe_49k.json", tokenizer_dir / "piece_bpe_32k.model"
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_corpus"])
def test_job_matches_brute_force_reference(spark, request, plain, tables):
    data_dir = request.getfixturevalue(tables)
    texts = collect_sorted_by_id(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "text"
    )
    report = collect_sorted_by_id(
        jobs.token_alignment_report(spark, data_dir), *SCORE_COLUMNS, "groups_sha256"
    )
    assert report == list(plain.reports(texts, plain.counts(texts)))


def test_edge_case_alignment_matches_reference_across_broadcast_limits(
    spark, plain, monkeypatch
):
    monkeypatch.setattr(token_alignment, "LINKING_BYTES", 40)
    monkeypatch.setattr(token_alignment, "PENDING_PAIRS", 3)
    alignment = Alignment.of(
        documents(spark, EDGE_CASE_TEXTS).coalesce(2), tokenizer_pair()
    )
    expected_groups = [
        (doc_id, *group)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        for group in plain.groups(text)
    ]
    assert (
        sorted(
            to_sorted_tuples(
                alignment.groups().selectExpr("doc.doc_id", "* except (doc)")
            )
        )
        == expected_groups
    )

    counts = alignment.link_counts()
    expected_counts = plain.counts(EDGE_CASE_TEXTS)
    assert sorted(to_sorted_tuples(counts.table())) == sorted(
        (*link, count) for link, count in expected_counts.items()
    )
    assert not any(
        counts.same_bytes[a_id] == b_id for a_id, b_id, _ in counts.irregular.collect()
    )
    for broadcast_pairs in (0, 20, 1 << 20):
        scores = alignment.scores(counts, broadcast_pairs=broadcast_pairs).selectExpr(
            "doc.doc_id", *SCORE_COLUMNS
        )
        assert collect_sorted_by_id(scores, *SCORE_COLUMNS) == [
            report[:-1] for report in plain.reports(EDGE_CASE_TEXTS, expected_counts)
        ]


def test_scores_corpus_with_link_counts_from_another_corpus(spark, plain):
    train_texts = [generate_text(1, 50), generate_text(2, 50)]
    eval_texts = [generate_text(3, 50), "Unseen zygomorphic 漢字"]
    counts = Alignment.of(documents(spark, train_texts), tokenizer_pair()).link_counts()
    scores = (
        Alignment.of(documents(spark, eval_texts), tokenizer_pair())
        .scores(counts)
        .selectExpr("doc.doc_id", *SCORE_COLUMNS)
    )
    assert collect_sorted_by_id(scores, *SCORE_COLUMNS) == [
        report[:-1] for report in plain.reports(eval_texts, plain.counts(train_texts))
    ]


def test_corpus_without_tokens_produces_empty_groups(spark):
    alignment = Alignment.of(documents(spark, [None, "", "▁"]), tokenizer_pair())
    assert [row.groups for row in alignment.as_text().collect()] == ["", "", ""]
    assert alignment.groups().isEmpty() and alignment.link_counts().table().isEmpty()


def test_job_limits_arrow_batch_size_and_preserves_session_config(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_of = Alignment.of
    batch_sizes = []

    def record_batch_sizes(docs, *args):
        sizes_df = docs.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n bigint",
        )
        batch_sizes.extend(row.n for row in sizes_df.collect())
        return original_of(docs, *args)

    monkeypatch.setattr(token_alignment, "ENCODING_BYTES", 10_000)
    monkeypatch.setattr(Alignment, "of", record_batch_sizes)
    docs = documents(spark, [generate_text(seed, 100) for seed in range(200)])
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    with sql_conf(spark, {conf_key: "50m"}):
        assert jobs.token_alignment_report(spark, str(tmp_path)).count() == 200
        assert spark.conf.get(conf_key) == "50m"
    assert max(batch_sizes) < 20_000 < sum(batch_sizes)
