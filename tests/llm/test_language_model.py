"""Test that counts are exact, probabilities sum to one, and context improves held-out scores."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from formtide.llm.language_model import ModelConfig, train_language_model
from formtide.llm.log_bilinear import LogBilinear, Scorer, compute_nce_gradient
from formtide.llm.texts import TextBlock
from formtide.llm.vocabulary import (
    N_SUFFIX_BUCKETS,
    Vocabulary,
    count_tokens,
    tokens_of,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, collect_records

SMALL_MODEL_SETTINGS = ModelConfig(
    own_tokens=60, common_tokens=200, warm_up_tokens=15_000, group_tokens=13_000
)
TRAINING_TEXTS = [
    *(prose(n, language=n % 2) for n in range(200)),
    *EDGE_CASE_TEXTS,
    "x" * 99 + " " + "x" * 99,
]


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def make_random_network():
    network = LogBilinear.untrained(np.arange(1, 8) / 28, width=3, seed=0)
    weights = np.random.default_rng(0).integers(-12, 13, network.weights.shape) / 16
    return replace(network, weights=weights)


def reference_scores(network, prev2, prev1):
    contexts, positions, outputs = network.parts()
    return outputs @ np.append(
        (np.concatenate(contexts[[prev2, prev1]]) @ positions)[:-1], 1
    )


def get_symbol_hierarchy(network):
    """Return the node IDs of all symbols, their parent classes and their grandparent families."""
    symbols = np.arange(len(network.noise))
    return symbols, network.parents[symbols], network.parents[network.parents[symbols]]


def reference_probabilities(network, prev2, prev1):
    masses = sum(
        np.bincount(nodes, network.noise, len(network.parents))
        for nodes in get_symbol_hierarchy(network)
    )
    probs = masses * np.exp(reference_scores(network, prev2, prev1))
    probs /= np.bincount(network.parents, probs)[network.parents]
    return math.prod(probs[nodes] for nodes in get_symbol_hierarchy(network))


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_TEXTS), SMALL_MODEL_SETTINGS)


def test_probabilities_match_reference_softmax():
    network = make_random_network()
    for prev2, prev1 in np.ndindex(5, 5):
        windows = np.array([(prev2, prev1, target) for target in range(7)])
        probs = network.noise * np.exp(Scorer(network).log_ratios(windows))
        assert probs == pytest.approx(
            reference_probabilities(network, prev2, prev1), rel=1e-5
        )
        assert probs.sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = make_random_network()
    noise = np.array([[0, 6, 6], [2, 3, 1]])
    windows = np.array([[0, 1, 2], [1, 1, 6], [4, 0, 2]])

    def compute_log_likelihood(step):
        perturbed = replace(network, weights=network.weights + step)
        total = 0.0
        for (prev2, prev1, target), negatives in zip(windows, noise[[0, 0, 1]]):
            for nodes in get_symbol_hierarchy(network):
                logits = reference_scores(perturbed, prev2, prev1)[nodes] - math.log(3)
                total -= (
                    np.logaddexp(0, -logits[target])
                    + np.logaddexp(0, logits[negatives]).sum()
                )
        return total

    steps = 1e-6 * np.eye(network.weights.size).reshape(-1, *network.weights.shape)
    expected = [
        (compute_log_likelihood(step) - compute_log_likelihood(-step)) / 2e-6
        for step in steps
    ]
    gradient, (rows, row_gradients) = 0 * network.weights, compute_nce_gradient(
        network, windows, noise
    )
    gradient[rows] = row_gradients
    assert gradient.ravel() == pytest.approx(expected, abs=1e-6)


def test_symbol_probabilities_match_smoothed_token_counts(model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    tokens = tokens_of(TextBlock.of(pa.array(list(counts))))
    windows = model.vocabulary.windows(tokens, model.vocabulary.ranks(tokens))
    masses = np.bincount(
        windows[tokens.offsets[:-1], 2], np.array(list(counts.values())) + 0.1
    )
    masses[:N_SUFFIX_BUCKETS] += 0.1
    assert model.vocabulary.unigram == pytest.approx(masses / masses.sum())
    assert (
        len(model.vocabulary.common) <= SMALL_MODEL_SETTINGS.common_tokens < len(counts)
    )


def test_base_scores_match_reference_including_rare_tokens(spark, model, tiny_hot_keys):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [*TRAINING_TEXTS[-12:], "ONE unseen É", prose(999, 20_000)]
    for text, row in zip(
        texts, collect_records(model.score(documents(spark, texts))), strict=True
    ):
        freqs = [counts[token] for token in reference_tokens(text)]
        assert (row["n_tokens"], row["n_known"]) == (len(freqs), sum(map(bool, freqs)))
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.1) / total) for c in freqs)
        )


def test_document_score_is_sum_of_token_log_probabilities(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokens(text)
    )
    masses = model.vocabulary.unigram * (
        counts.total() + 0.1 * (len(counts) + N_SUFFIX_BUCKETS)
    )
    top_tokens = model.vocabulary.common[: model.vocabulary.n_own].to_pylist()
    texts = [prose(999, 300), "unseen É words", None]
    for text, row in zip(
        texts, collect_records(model.score(documents(spark, texts))), strict=True
    ):
        symbols, expected = [len(masses)] * 2, 0.0
        for token in reference_tokens(text):
            bucket = zlib.crc32(token[-3:]) % N_SUFFIX_BUCKETS
            symbol = (
                N_SUFFIX_BUCKETS + top_tokens.index(token)
                if token in top_tokens
                else bucket
            )
            prob = reference_probabilities(model.network, *symbols[-2:])[symbol]
            expected += math.log10(prob * (counts[token] + 0.1) / masses[symbol])
            symbols.append(symbol)
        assert row["score"] == pytest.approx(
            expected, abs=0.005 * math.sqrt(row["n_tokens"])
        )


def test_training_is_independent_of_partitioning_and_row_order(spark, model):
    repartitioned_model = train_language_model(
        documents(spark, TRAINING_TEXTS).repartition(7), SMALL_MODEL_SETTINGS
    )
    assert np.array_equal(repartitioned_model.network.weights, model.network.weights)


def test_frequent_words_of_any_length_get_dedicated_symbols(spark):
    word_a = "a" * 5_000 + "end"
    word_b = "b" * 5_000 + "end"
    vocabulary = Vocabulary.of(
        count_tokens(documents(spark, [f"{word_a} {word_a} {word_b}"] * 2)), 9, 9
    )
    tokens = tokens_of(TextBlock.of(pa.array([f"{word_a} {word_b}"])))
    symbols = (
        vocabulary.windows(tokens, vocabulary.ranks(tokens))[:, 2] - N_SUFFIX_BUCKETS
    )
    assert symbols.tolist() == [0, 2, 1] and vocabulary.common.nbytes < 200


def test_context_improves_scores_on_held_out_texts(spark, model):
    words_a, words_b = (prose(1_000, 300, language).split() for language in (0, 1))
    interleaved = [word for pair in zip(words_a, words_b) for word in pair]
    docs = documents(spark, [" ".join(words_a + words_b), " ".join(interleaved)])
    fluent, mixed = collect_records(model.score(docs))
    assert fluent["base_score"] == pytest.approx(mixed["base_score"])
    assert (
        fluent["score"] - 0.1 * fluent["n_tokens"]
        > fluent["base_score"]
        > mixed["score"]
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    texts = [prose(5), "other", prose(5)]
    docs = documents(spark, texts, ids=[None, 1, None], score="a", serial="b", rare="c")
    _, first, second = collect_records(model.score(docs))
    assert (
        first == second
        and (first["serial"], first["rare"]) == ("b", "c")
        and first["score"] < 0
    )
    assert collect_records(model.score(documents(spark, []))) == []


@pytest.mark.parametrize("training", [[], [None]])
def test_model_trained_on_empty_corpus_can_score(spark, training):
    model = train_language_model(documents(spark, training), SMALL_MODEL_SETTINGS)
    (row,) = collect_records(model.score(documents(spark, ["a b"])))
    assert (row["n_tokens"], row["n_known"]) == (3, len(training)) and -20 < row[
        "score"
    ] < 0
