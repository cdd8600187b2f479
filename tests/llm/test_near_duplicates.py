"""Test Order MinHash, banded alignment and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandtide.llm import near_duplicates
from demandtide.llm.alignment import is_similar
from demandtide.llm.components import connected_components
from demandtide.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from demandtide.llm.order_minhash import OrderMinHash
from demandtide.runtime import create_small_df
from demandtide.sources.scratch import stored
from tests.llm.support import collect_sorted_by_id, documents, generate_text, words
from tests.support import sql_conf

SKETCHER = OrderMinHash()


def lcs_similarity(left, right):
    """Compute longest common subsequence similarity using the full dynamic programming table."""
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for column, right_item in enumerate(right):
            row.append(
                prev_row[column] + 1
                if left_item == right_item
                else max(prev_row[column + 1], row[-1])
            )
    return row[-1] / (len(left) + len(right) - row[-1])


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def edited(tokens, seed, n_edits):
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randrange(2)] = [f"new{rng.randrange(10**6)}"]
    return tokens


def sketch_match_rate(left, right, sketcher):
    return np.mean(
        np.equal(
            *(
                sketcher.sketches(sketcher.shingles(" ".join(tokens)))
                for tokens in (left, right)
            )
        )
    )


@settings(deadline=None)
@given(
    *[st.lists(st.integers(0, 2), min_size=1, max_size=30)] * 2,
    st.sampled_from([0.25, 0.5, 0.8, 1.0]),
)
def test_banded_alignment_matches_full_lcs(left, right, threshold):
    assert is_similar(np.array(left), np.array(right), threshold) == (
        lcs_similarity(left, right) >= threshold
    )


def test_band_widens_for_large_shift():
    assert is_similar(np.arange(900), np.arange(100, 1000), 0.8)
    assert not is_similar(np.arange(900), np.arange(101, 1001), 0.8)


def test_sketches_are_sensitive_to_order_and_repetition():
    sketcher = OrderMinHash(n_sketches=400)
    tokens = words(1, 904)
    reordered = [
        word for start in range(800, -1, -100) for word in tokens[start : start + 104]
    ]
    assert sketch_match_rate(tokens, tokens[:724], sketcher) == pytest.approx(
        0.8**4, abs=0.08
    )
    assert sketch_match_rate(tokens, reordered, sketcher) < 0.03
    assert sketch_match_rate(tokens[:20] * 2, tokens[:20] * 10, sketcher) < 0.03


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(node, node + 1) for node in range(12)] + [
        (60, node) for node in range(30, 60)
    ]
    edges += [(rng.randrange(61, 140), rng.randrange(61, 140)) for _ in range(50)]
    roots = dict(
        connected_components(
            create_small_df(spark, edges, "one bigint, other bigint"), stored
        ).collect()
    )
    assert [
        roots.get(node, node) for node in range(140)
    ] == reference_connected_components(140, edges)


@pytest.mark.parametrize("block_shingles", [500_000, 1000])
def test_classes_match_all_pairs_alignment(spark, block_shingles):
    base, token_lists = words(1, 90), []
    for seed in range(12):
        variant = edited(base, seed, seed % 5)
        derived_variant = edited(variant, 100 + seed, 1)
        token_lists += [
            variant,
            derived_variant,
            edited(derived_variant, 200 + seed, 2),
        ]
    token_lists += [
        base[45:] + base[:45],
        words(2, 90),
        *(base[:60] + words(seed, 30) for seed in range(3, 8)),
    ]
    shingles = [
        list(zip(*(tokens[shift:] for shift in range(5)))) for tokens in token_lists
    ]
    edges = [
        pair
        for pair in combinations(range(len(token_lists)), 2)
        if lcs_similarity(*(shingles[node] for node in pair)) >= 0.8
    ]
    expected = reference_connected_components(len(token_lists), edges)
    assert 10 < len(set(expected)) < 30

    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        classes_df = near_duplicate_classes(
            documents(spark, map(" ".join, token_lists)), block_shingles=block_shingles
        )
    assert collect_sorted_by_id(classes_df, "class_id", "is_first") == [
        (label, label == node) for node, label in enumerate(expected)
    ]


def test_handles_short_punctuation_only_null_and_long_texts(spark):
    long_doc = words(1, 40_000)
    texts = [
        "Two words",
        "two, WORDS!",
        "two other words",
        "?!",
        "?!",
        "!?",
        None,
        None,
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            long_doc,
            edited(long_doc, 1, 300),
            long_doc[:20_000] + words(2, 20_000),
        )
    ]
    assert collect_sorted_by_id(
        near_duplicate_classes(documents(spark, texts)), "class_id"
    ) == [0, 0, 2, 3, 3, 5, 6, 7, 8, 8, 10]


def test_work_scales_linearly_with_large_groups_and_shared_passage(spark, monkeypatch):
    tile_row_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda tiles_df, *args: tile_row_counts.append(tiles_df.count())
        or original_links(tiles_df, *args),
    )
    base, passage = words(1, 200), words(2, 100)
    token_lists = [base] * 300 + [edited(base, seed, 1) for seed in range(300)]
    token_lists += [passage + words(seed, 40) for seed in range(3, 303)]
    classes_df = near_duplicate_classes(
        documents(spark, map(" ".join, token_lists)), block_shingles=4000
    )
    assert collect_sorted_by_id(classes_df, "class_id") == [0] * 600 + list(
        range(600, 900)
    )
    assert tile_row_counts[0] < 5 * 600 and tile_row_counts[1] == 0


def test_documents_with_removed_lines_are_also_compared_by_original_text(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    fragment = generate_text(3, 24)
    originals_df = documents(
        spark,
        [
            text,
            text,
            f"{text}\n{fragment}",
            text,
            other_text,
            f"{generate_text(4, 300)}\n{other_text}",
        ],
    )
    # Doc 0 is dropped, doc 2 is reduced to a fragment, doc 3 is unrelated to its original, and doc 5 now duplicates doc 4.
    docs_df = documents(
        spark, [None, text, fragment, generate_text(5, 30), other_text, other_text]
    ).filter("doc_id > 0")
    assert collect_sorted_by_id(
        drop_near_duplicates(docs_df, originals=originals_df), "doc_id"
    ) == [1, 3, 4]
