"""Tests for the window network and masked language model scoring."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from demandtide.llm.pseudo_likelihood import (
    Lexicon,
    MaskedLanguageModel,
    TrainingConfig,
    word_counts,
)
from demandtide.llm.window_network import Tiles, WindowNetwork, scatter_add_rows
from demandtide.sources.model_store import ModelStore
from demandtide.sources.warehouse import Warehouse
from tests.llm.support import collect_sorted_by_id, documents, generate_text, words
from tests.support import sql_conf

NETWORK = WindowNetwork(n_symbols=32, n_hidden=16)
TRAINING = TrainingConfig(
    rounds=3, shard_words=4000, mask_rate=1.0, learning_rate=0.03, lexicon_words=40
)


def generate_grammatical_text(seed):
    """Generate synthetic sentences in which every word except a random noun is predictable from its context."""
    return " ".join(f"the old {noun} sat down here ." for noun in words(seed, 30))


@pytest.fixture(scope="module")
def texts():
    return [generate_grammatical_text(seed) for seed in range(100)]


@pytest.fixture(scope="module")
def model(spark, texts):
    return MaskedLanguageModel.fit(documents(spark, texts), NETWORK, TRAINING)


def random_weights(network):
    return np.random.default_rng(0).normal(
        0, 0.5, len(network.initial_weights(np.ones(network.n_symbols), 0))
    )


@pytest.mark.parametrize("width", [3, 4])
@pytest.mark.parametrize("number_type", [np.float32, np.float64])
def test_scatter_add_accumulates_duplicate_indices(width, number_type):
    rng = np.random.default_rng(0)
    table, rows = (
        rng.normal(size=(n_rows, width)).astype(number_type) for n_rows in (5, 40)
    )
    targets = rng.integers(4, size=(3, 40))
    expected = table.copy()
    for indices in targets:
        for target, row in zip(indices, rows):
            expected[target] += row
    scatter_add_rows(table, targets, rows)
    assert np.array_equal(table, expected)


def test_tiles_separate_empty_full_and_overflowing_groups():
    sizes = [0, 1, 16, 0, 17, 40, 0]
    groups = np.repeat(np.arange(len(sizes)), sizes)
    tiles = Tiles(groups)
    rows = np.column_stack([np.ones(len(groups)), groups])
    assert np.array_equal(tiles.unseated(tiles.seated(rows)), rows)
    group_sums = tiles.summed(tiles.seated(rows), len(sizes)).sum(axis=1)
    assert group_sums.tolist() == [
        [size, size * group] for group, size in enumerate(sizes)
    ]


@pytest.mark.parametrize("network", [WindowNetwork(32, 2, 3), WindowNetwork(48, 2, 4)])
def test_gradient_matches_finite_differences(network):
    weights = random_weights(network)
    symbols = network.joined([b"\1\2\23\4\1\1", b"\2"])
    masked = np.flatnonzero(symbols)
    perturbations = np.eye(len(weights)) * 1e-6
    loss_diffs = [
        sum(
            network.log_probabilities(weights - delta, symbols)
            - network.log_probabilities(weights + delta, symbols)
        )
        for delta in perturbations
    ]
    assert network.gradient(weights, symbols, masked) == pytest.approx(
        np.array(loss_diffs) / 2e-6 / len(masked), abs=1e-6
    )


def test_word_counts_are_exact_across_batches(spark):
    texts = [
        None,
        "",
        " \t\n",
        " a\x0bb\x0ca\r\n",
        "a\xa0b \x1c wörd",
        generate_text(1, 500),
        generate_text(1, 500),
    ]
    expected = Counter(
        word.decode() for text in texts for word in (text or "").encode().split()
    )
    with sql_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert dict(word_counts(documents(spark, texts)).collect()) == expected


def test_fit_and_score_matches_separate_calls(spark, model, texts):
    docs = documents(spark, texts)
    refitted_model, scored_df = MaskedLanguageModel.fit_and_score(
        docs, NETWORK, TRAINING
    )
    assert refitted_model.weights == pytest.approx(model.weights, abs=1e-5)
    assert collect_sorted_by_id(scored_df, "log_likelihood") == pytest.approx(
        collect_sorted_by_id(model.score(docs), "log_likelihood")
    )


def test_scores_match_masking_one_word_at_a_time(spark, model, texts):
    counts = Counter(" ".join(texts).split())
    lexicon = Lexicon(**model.lexicon.value)

    def encode_classes(text):
        return lexicon.encode(pa.array([text])).symbols[0]

    class_sizes = Counter()
    for word, count in counts.items():
        class_sizes[encode_classes(word)[0]] += count
    embeddings, output_weights = np.split(model.weights.astype(float), [4 * 32 * 16])
    embeddings, output_weights = embeddings.reshape(4, 32, 16), output_weights.reshape(
        17, 34
    )

    def iter_word_log_probs(text):
        classes = [0, 0, *encode_classes(text), 0, 0]
        for position, word in enumerate(text.split(), 2):
            context = (
                classes[position - 2 : position] + classes[position + 1 : position + 3]
            )
            exp_logits = np.exp(
                np.r_[np.maximum(embeddings[range(4), context].sum(axis=0), 0), 1]
                @ output_weights
            )
            class_id = classes[position]
            group = classes[position] // 16
            class_prob = (
                exp_logits[32 + group]
                / exp_logits[32:].sum()
                * exp_logits[class_id]
                / exp_logits[16 * group : 16 * group + 16].sum()
            )
            yield math.log(
                class_prob * max(counts[word], 1) / (class_sizes[class_id] + 1)
            )

    eval_texts = [texts[0], "the", " never\x0bseen wörds\n", generate_text(1, 2500)]
    docs = documents(spark, eval_texts)
    expected = [
        (len(text.split()), pytest.approx(sum(iter_word_log_probs(text)), rel=1e-5))
        for text in eval_texts
    ]
    assert (
        collect_sorted_by_id(
            model.score(docs.union(docs)).distinct(), "n_tokens", "log_likelihood"
        )
        == expected
    )


def test_unseen_text_has_lower_perplexity_than_shuffled_text(spark, model):
    fluent = [generate_grammatical_text(seed) for seed in range(200, 210)]
    shuffled = [
        " ".join(random.Random(0).sample(text.split(), len(text.split())))
        for text in fluent
    ]
    perplexities = collect_sorted_by_id(
        model.score(documents(spark, fluent + shuffled)), "perplexity"
    )
    assert 3 * max(perplexities[:10]) < min(perplexities[10:])


def test_scores_are_invariant_to_partitioning_lexicon_size_and_save_load(
    spark, model, texts, output_dir
):
    docs = documents(spark, texts)
    store = ModelStore(Warehouse(spark, output_dir))
    store.save(
        "other",
        MaskedLanguageModel.fit(
            docs.repartition(3), NETWORK, replace(TRAINING, lexicon_words=10_000)
        ),
    )
    loaded_model = store.load("other", MaskedLanguageModel)
    assert collect_sorted_by_id(
        loaded_model.score(docs), "log_likelihood"
    ) == pytest.approx(
        collect_sorted_by_id(model.score(docs), "log_likelihood"), rel=1e-5
    )


def test_class_ids_exceed_one_byte_for_large_vocabulary(spark):
    text = " ".join(f"w{index}" for index in range(50_000))
    docs = documents(spark, [text])
    model = MaskedLanguageModel.fit(docs)
    lexicon = Lexicon(**model.lexicon.value)
    symbols = model.network.joined(lexicon.encode(pa.array([text])).symbols)[2:-2]
    assert symbols.max() > 255
    assert list(np.bincount(symbols, minlength=model.network.n_symbols) + 1) == list(
        lexicon.class_sizes
    )
    assert collect_sorted_by_id(model.score(docs), "n_tokens") == [50_000]


def test_word_order_affects_score_for_script_with_only_rare_suffixes(spark):
    sentence = "мы вчера долго читали новую книгу дома".split()
    corpus = [
        *(generate_text(seed, 300) for seed in range(100)),
        *[" ".join(sentence)] * 40,
    ]
    model = MaskedLanguageModel.fit(documents(spark, corpus), NETWORK, TRAINING)
    scored_df = model.score(
        documents(spark, [" ".join(sentence), " ".join(sorted(sentence))])
    )
    fluent_score, reordered_score = collect_sorted_by_id(scored_df, "log_likelihood")
    assert fluent_score > reordered_score + 1


def test_every_word_is_a_training_target(spark):
    class CountingNetwork(WindowNetwork):
        def trained(self, weights, symbols, masked, learning_rate):
            return np.full_like(weights, len(set(masked)))

    model = MaskedLanguageModel.fit(
        documents(spark, [generate_text(1, 200)]), CountingNetwork()
    )
    assert set(model.weights) == {200}


def test_trained_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    trained = MaskedLanguageModel.fit(docs.filter("doc_id % 4 != 0"))
    baseline = replace(
        trained,
        weights=trained.network.initial_weights(
            trained.lexicon.value["class_sizes"], 0
        ),
    )
    trained_scores, baseline_scores = (
        collect_sorted_by_id(lm.score(docs.filter("doc_id % 4 = 0")), "log_likelihood")
        for lm in (trained, baseline)
    )
    assert np.mean(np.greater(trained_scores, baseline_scores)) > 0.9
