"""Train a quality classifier with weak supervision.

Heuristic labelling functions vote on every document, and a label model converts the votes into soft
labels that train a logistic regression on hashed word features. The classifier uses far more
features than the labelling functions, so it can score documents on which they abstain or disagree.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from formtide.llm.arrays import to_list_array, sigmoid, sum_by_range
from formtide.llm.tasks import to_utf8_bytes, with_text_columns
from formtide.llm.text_features import (
    compute_smoothed_lengths,
    compute_feature_frequencies,
    hash_word_features,
    compute_quality_signals,
)
from formtide.llm.texts import TextBlock
from formtide.llm.weak_labels import (
    MAX_LABELING_FUNCTIONS,
    PROSE_LABELING_FUNCTIONS,
    LabelModel,
    LabelingFunction,
    encode_votes,
    decode_votes,
)
from formtide.workspace import materialize

_STEPS = 150
_MOMENTUM = 0.95
_LEARNING_RATE = 2.0
_WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted label model and the linear classifier trained on its posteriors."""

    label_model: LabelModel
    weights: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability of good quality, and ``kept`` (``score >= threshold``).

        Null texts and texts with no words score 0. All words contribute equally, regardless of
        text length. Requires no shuffle. Existing ``score`` and ``kept`` columns are overwritten.
        """

        def score_block(texts: TextBlock) -> dict:
            words = texts.words()
            word_scores = self.weights[
                hash_word_features(words, len(self.weights))
            ].sum(axis=0)
            mean = sum_by_range(word_scores, words.offsets) / compute_smoothed_lengths(
                words
            )
            score = sigmoid(self.label_model.prior_log_odds() + mean) * (
                words.counts() > 0
            )
            return {"score": score, "kept": score >= threshold}

        return with_text_columns(
            docs, text_col, "score double, kept boolean", score_block
        )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabelingFunction] = PROSE_LABELING_FUNCTIONS,
    n_features: int = 1 << 18,
    max_training_texts: int = 6_000,
    max_training_words: int = 4_000_000,
    text_col: str = "text",
) -> QualityClassifier:
    """Fit the label model on all documents, and the classifier on a bounded sample.

    The sample contains the distinct texts with the smallest hashes, up to ``max_training_texts``
    texts and ``max_training_words`` words in total. Texts are deduplicated for both models, so a
    heavily duplicated text cannot be mistaken for a class. Texts on which every labelling function
    abstains, such as null and empty ones, are excluded; if none remain, the classifier scores any
    text with words as 0.5. Other columns and row order do not affect the result.
    """
    if not 0 < len(labellers) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"Give 1 to {MAX_LABELING_FUNCTIONS} labellers.")
    texts = docs.select(
        to_utf8_bytes(text_col).alias("text"),
        xxhash64(to_utf8_bytes(text_col)).alias("key"),
    )
    votes = materialize(_collect_votes(texts, labellers))
    patterns = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = LabelModel.fit(
        decode_votes(patterns["pattern"].to_numpy(), len(labellers)),
        patterns["count"].to_numpy(),
    )

    sample = _sample_smallest_keys(
        votes, max_training_texts, n_rows=sum(patterns["count"].to_pylist())
    )
    sample = sample.filter(
        _build_budget_mask(sample["n_words"].to_pylist(), max_training_words)
    )
    if not len(sample):
        return QualityClassifier(label_model, np.zeros(n_features))
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(sample.select(["key", "pattern"]))
    )
    examples = _extract_features(texts.join(sample_keys, "key").distinct(), n_features)
    targets = label_model.posterior(
        decode_votes(examples["pattern"].to_numpy(), len(labellers))
    )
    weights = _fit_weights(examples, targets, label_model.prior_log_odds(), n_features)
    return QualityClassifier(label_model, weights)


def _collect_votes(
    texts: DataFrame, labellers: Sequence[LabelingFunction]
) -> DataFrame:
    def compute_votes(block: TextBlock) -> dict:
        signals = compute_quality_signals(block.words())
        patterns = encode_votes(labellers, signals)
        has_vote = decode_votes(patterns, len(labellers)).any(axis=1)
        return {
            "pattern": patterns,
            "n_words": signals["n_words"],
            "has_vote": has_vote,
        }

    schema = "pattern long, n_words long, has_vote boolean"
    votes = with_text_columns(texts, "text", schema, compute_votes)
    return votes.where("has_vote").select("key", "pattern", "n_words").distinct()


def _sample_smallest_keys(votes: DataFrame, limit: int, n_rows: int) -> pa.Table:
    """Collect the rows with the smallest keys. Keys are uniform, so a loose prefilter is safe."""
    fraction = min(1.0, (2 * limit + 100) / max(n_rows, 1))
    candidates = votes.where(col("key") <= (2 * fraction - 1) * 2.0**63)
    return candidates.orderBy("key").limit(limit).toArrow()


def _build_budget_mask(sizes: list[int], budget: int) -> pa.Array:
    mask = []
    for size in sizes:
        mask.append(size <= budget)
        budget -= size * mask[-1]
    return pa.array(mask, pa.bool_())


def _extract_features(sampled: DataFrame, n_features: int) -> pa.Table:
    def compute_features(block: TextBlock) -> dict:
        features, freqs, offsets = compute_feature_frequencies(
            block.words(), n_features
        )
        return {
            "features": to_list_array(features, offsets),
            "shares": to_list_array(freqs, offsets),
        }

    examples = with_text_columns(
        sampled, "text", "features array<int>, shares array<float>", compute_features
    )
    return examples.drop("text").toArrow().sort_by("key")


def _fit_weights(
    examples: pa.Table, targets: np.ndarray, bias: float, n_features: int
) -> np.ndarray:
    """Minimise cross-entropy against soft targets using gradient descent with momentum."""
    feature_lists = examples["features"].combine_chunks()
    features = feature_lists.flatten().to_numpy().astype(np.intp)
    offsets = feature_lists.offsets.to_numpy()
    freqs = examples["shares"].combine_chunks().flatten().to_numpy()
    weights, velocity = np.zeros((2, n_features))
    for _ in range(_STEPS):
        scores = sigmoid(bias + sum_by_range(weights.take(features) * freqs, offsets))
        errors = np.repeat((scores - targets) / len(targets), np.diff(offsets))
        gradient = (
            np.bincount(features, errors * freqs, n_features) + _WEIGHT_DECAY * weights
        )
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * gradient
        weights = weights + velocity
    return weights
