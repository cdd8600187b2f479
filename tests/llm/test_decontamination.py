"""Test winnowing against a brute-force comparison of all windows."""

import random

import pytest

from demandtide.llm.decontamination import CHUNK_WORDS, Winnowing, find_contamination
from demandtide.runtime import create_small_df
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    words,
)
from tests.support import LARGE_DATA_CONF, sql_conf


def brute_force_overlap(text, items, window):
    doc_words = text.split()
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item_words = item.split()
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[start : start + width])
            for start in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words) - width + 1):
            if tuple(doc_words[start : start + width]) in windows:
                hit_positions.update(range(start, start + width))
                item_ids.add(str(item_id))
    return hit_positions, sorted(item_ids)


@pytest.mark.parametrize("winnowing", [Winnowing(), Winnowing(8, 2), Winnowing(9, 9)])
def test_hits_match_brute_force_on_small_vocabulary(spark, winnowing):
    rng = random.Random(3)
    texts = [
        " ".join(rng.choices("ab", k=count))
        for count in [*range(14), 60, 200, 3 * CHUNK_WORDS]
    ] + ["a " * 30]
    items = list(
        enumerate(
            [" ".join(rng.choices("ab", k=count)) for count in (5, 7, 9, 10, 11, 25)]
            + ["a " * 12],
            8,
        )
    )
    with sql_conf(spark, LARGE_DATA_CONF):
        result_df = find_contamination(
            documents(spark, texts),
            create_small_df(spark, items, BENCHMARK_SCHEMA),
            winnowing,
        )
        rows = collect_sorted_by_id(result_df, "n_hit", "spans", "item_ids")
    assert_no_python_udfs(result_df)
    for text, (n_hit, spans, item_ids) in zip(texts, rows, strict=True):
        hit_positions, expected_ids = brute_force_overlap(text, items, winnowing.window)
        assert (n_hit, item_ids) == (len(hit_positions), expected_ids)
        assert [position for span in spans for position in range(*span)] == sorted(
            hit_positions
        )


def test_detects_ten_word_but_not_nine_word_overlap_at_any_offset(spark):
    item_words = [f"w{i}" for i in range(2 * CHUNK_WORDS)]
    offsets = [0, 1, *range(CHUNK_WORDS - 22, CHUNK_WORDS + 3)]
    texts = [
        " ".join(words(offset, offset) + item_words[offset : offset + length])
        for length in (10, 9)
        for offset in offsets
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_small_df(spark, [(1, " ".join(item_words))], BENCHMARK_SCHEMA),
    )
    assert collect_sorted_by_id(result_df, "spans") == [
        [(offset, offset + 10)] for offset in offsets
    ] + [[]] * len(offsets)


def test_only_ascii_case_and_punctuation_are_ignored(spark):
    benchmark_df = create_small_df(spark, [(None, "Café au_lait")], BENCHMARK_SCHEMA)
    docs_df = documents(spark, ["a CAFé, AU\nlait!", "CAFÉ AU LAIT", "café au lait"])
    assert collect_sorted_by_id(
        find_contamination(docs_df, benchmark_df), "n_hit", "item_ids"
    ) == [(3, []), (0, []), (0, [])]
    assert not any(
        collect_sorted_by_id(
            find_contamination(docs_df, benchmark_df.limit(0)), "contaminated"
        )
    )
