"""Combine votes from noisy labeling functions into probabilistic labels, without ground truth.

Labeling functions overlap, so their accuracies can be estimated from their agreement rates. This
uses the Dawid-Skene (1979) model, fitted by expectation-maximization. It needs only the document
count for each vote pattern, and that table does not grow with the corpus.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from formtide.llm.arrays import sigmoid

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote pattern table at 3 ** 12 rows.
MAX_LABELING_FUNCTIONS = 12

# Pseudo-counts that keep estimates away from 0 and 1 and determine which class is "good".
_PRIOR_VOTES, _PRIOR_ACCURACY = 4.0, 0.75
_MAX_STEPS, _TOLERANCE = 500, 1e-7


@dataclass(frozen=True)
class LabelingFunction:
    """Votes on one signal using inclusive ``good`` and ``bad`` thresholds, abstaining in between.

    Either threshold may be the larger one. Abstains on texts with fewer than ``min_words`` words.
    """

    signal: str
    good: float
    bad: float
    min_words: int = 5

    def vote(self, signals: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for each text."""
        scaled_signal = (signals[self.signal] - self.bad) / (self.good - self.bad)
        conditions = [
            signals["n_words"] < self.min_words,
            scaled_signal >= 1,
            scaled_signal <= 0,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)


PROSE_LABELING_FUNCTIONS = (
    LabelingFunction("letters", good=0.90, bad=0.75),
    LabelingFunction("capitals", good=0.15, bad=0.50),
    LabelingFunction("symbol_words", good=0.03, bad=0.20),
    LabelingFunction("lettered_words", good=0.90, bad=0.70),
    LabelingFunction("plain_words", good=0.90, bad=0.70),
    LabelingFunction("sentence_ends", good=0.03, bad=0.01, min_words=50),
    LabelingFunction("close_repeats", good=0.08, bad=0.25, min_words=20),
    LabelingFunction("repeated_pairs", good=0.30, bad=0.65, min_words=20),
    LabelingFunction("vocabulary", good=1.80, bad=1.00, min_words=20),
)


def encode_votes(
    labelers: Sequence[LabelingFunction], signals: Mapping[str, np.ndarray]
) -> np.ndarray:
    """Encode each text's votes as one integer, with a base-3 digit per labeling function."""
    return sum((labeler.vote(signals) + 1) * 3**i for i, labeler in enumerate(labelers))


def decode_votes(patterns: np.ndarray, n_labelers: int) -> np.ndarray:
    """Decode each encoded pattern into a row of votes."""
    return patterns[:, None] // 3 ** np.arange(n_labelers) % 3 - 1


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each labeling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> Self:
        """Fit the model on distinct vote patterns, weighted by their text counts.

        Low-quality text usually fails only a few checks, so the initial posterior is halved for
        each ``BAD`` vote instead of being set by majority vote.
        """
        posterior = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                _estimate_accuracy(good_counts, votes, GOOD),
                _estimate_accuracy(bad_counts, votes, BAD),
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_log_ratio = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        log_likelihood_ratio = (votes == GOOD) @ good_log_ratio - (
            votes == BAD
        ) @ bad_log_ratio
        return sigmoid(self.prior_log_odds() + log_likelihood_ratio)

    def prior_log_odds(self) -> float:
        """Return the prior log-odds that a text is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))


def _estimate_accuracy(
    class_counts: np.ndarray, votes: np.ndarray, label: int
) -> np.ndarray:
    n_correct = class_counts @ (votes == label)
    n_votes = class_counts @ (votes != ABSTAIN)
    return (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES)
