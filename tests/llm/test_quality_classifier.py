"""Tests for label model accuracy estimation and quality scoring of held-out documents."""

import math

import numpy as np
import pyarrow as pa
import pytest

from formtide.llm.quality_classifier import fit_quality_classifier
from formtide.llm.text_features import (
    compute_smoothed_lengths,
    hash_word_features,
    compute_quality_signals,
)
from formtide.llm.texts import TextBlock
from formtide.llm.weak_labels import (
    LabelingFunction,
    LabelModel,
    encode_votes,
    decode_votes,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, junk, prose, collect_records


def corpus(start_seed):
    clean = [prose(n, 30 + n % 300, n % 2) for n in range(start_seed, start_seed + 240)]
    return clean, [junk(n, 30 + n % 300) for n in range(start_seed, start_seed + 48)]


def get_keep_flags(classifier, docs_df):
    return [row["kept"] for row in collect_records(classifier.score(docs_df))]


@pytest.fixture(scope="module")
def classifier(spark):
    clean, corrupt = corpus(0)
    return fit_quality_classifier(
        documents(spark, [*clean, *corrupt, *EDGE_CASE_TEXTS])
    )


def test_computes_quality_signals_for_short_text():
    signals = compute_quality_signals(
        TextBlock.of(pa.array(["Ab cd.", "Ab | Ab | cd.", ""])).words()
    )
    assert {name: values[1] for name, values in signals.items()} == pytest.approx(
        {
            "n_words": 5,
            "letters": 6 / 9,
            "capitals": 2 / 6,
            "symbol_words": 2 / 5,
            "lettered_words": 3 / 5,
            "plain_words": 3 / 5,
            "sentence_ends": 1 / 5,
            "close_repeats": 2 / 5,
            "repeated_pairs": 1 / 5,
            "vocabulary": 3 / 5**0.7,
        }
    )
    assert not any(values[2] for values in signals.values())


def test_labeling_functions_vote_at_thresholds_and_abstain_between():
    labeling_functions = [
        LabelingFunction("x", good=0.75, bad=0.25),
        LabelingFunction("x", good=0.25, bad=0.75),
    ]
    signals = {"x": np.array([0.75, 0.5, 0.25, 1.0]), "n_words": np.array([5, 5, 5, 4])}
    votes = decode_votes(encode_votes(labeling_functions, signals), 2)
    assert votes.tolist() == [[1, -1], [0, 0], [-1, 1], [0, 0]]


def test_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.97, 0.9, 0.6, 0.6, 0.55])
    accuracy_on_bad = np.array([0.9, 0.85, 0.6, 0.7, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    is_good = true_labels[:, 0] == 1
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_good)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > majority_vote_accuracy + 0.03
    )


def test_classifies_held_out_documents_correctly(spark, classifier):
    clean, corrupt = corpus(1_000)
    assert all(
        get_keep_flags(
            classifier, documents(spark, [*clean, "Ta mon.", prose(0, 400_000)])
        )
    )
    assert np.mean(get_keep_flags(classifier, documents(spark, corrupt))) <= 0.05


def test_long_text_is_scored_without_truncation(spark, classifier):
    text = f"{prose(0, 5_000)} {junk(0, 50_000)}"
    assert get_keep_flags(classifier, documents(spark, [text])) == [False]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, corpus(0)[0])
    assert all(
        get_keep_flags(fit_quality_classifier(docs_df, max_training_texts=50), docs_df)
    )


def test_fit_ignores_row_order_duplicates_and_extra_columns(spark, classifier):
    clean, corrupt = corpus(0)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, *corrupt[:1] * 500, *corrupt, *clean],
        key=1,
        pattern="x",
    )
    assert (
        fit_quality_classifier(docs_df.repartition(3)).weights == classifier.weights
    ).all()


def test_handles_blank_texts_column_collisions_and_empty_input(spark):
    untrained_classifier = fit_quality_classifier(documents(spark, []))
    docs_df = documents(
        spark, [None, " ", "word", "word"], ids=[0, 1, None, None], score="a", kept=7
    )
    scored = [
        (row["score"], row["kept"])
        for row in collect_records(untrained_classifier.score(docs_df))
    ]
    assert scored == [(0.0, False), (0.0, False), (0.5, True), (0.5, True)]
    assert get_keep_flags(untrained_classifier, documents(spark, [])) == []


def reference_posteriors(rows):
    """Compute posteriors by row-wise expectation-maximisation with LabelModel's pseudocounts."""
    posteriors = [0.5 ** row.count(-1) for row in rows]
    for _ in range(300):
        joint_probs = []
        for label, weights in [
            (1, posteriors),
            (-1, [1 - posterior for posterior in posteriors]),
        ]:
            likelihoods = []
            for votes in zip(*rows):
                correct_weight = sum(
                    weight for weight, vote in zip(weights, votes) if vote == label
                )
                accuracy = (correct_weight + 3) / (
                    sum(w for w, vote in zip(weights, votes) if vote) + 4
                )
                likelihoods.append({label: accuracy, -label: 1 - accuracy, 0: 1})
            prior = (sum(weights) + 1) / (len(rows) + 2)
            joint_probs.append(
                [prior * math.prod(map(dict.get, likelihoods, row)) for row in rows]
            )
        posteriors = [good / (good + bad) for good, bad in zip(*joint_probs)]
    return posteriors


def test_label_model_matches_reference_expectation_maximisation():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([1, -1], (150, 1), p=[0.7, 0.3])
    votes = true_labels * rng.choice([1, 0, -1], (150, 5), p=[0.65, 0.2, 0.15])
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.posterior(votes) == pytest.approx(
        reference_posteriors(votes.tolist()), abs=1e-5
    )


def test_scores_match_per_document_reference(spark, classifier):
    texts = [prose(900), junk(901), "one", prose(902, 5_000), prose(900)]
    for text, row in zip(
        texts, collect_records(classifier.score(documents(spark, texts))), strict=True
    ):
        words = TextBlock.of(pa.array([text])).words()
        weight_sum = sum(
            classifier.weights[n] for n in hash_word_features(words, 1 << 18).flat
        )
        prior = classifier.label_model.good_share
        odds = (
            prior
            / (1 - prior)
            * math.exp(weight_sum / compute_smoothed_lengths(words)[0])
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))
