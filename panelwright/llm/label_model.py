"""A weak-supervision label model that estimates rule accuracies from votes, without labels.

Each text is either good or bad. A rule that doesn't abstain has one accuracy on good texts and
another on bad ones, and is conditionally independent of the other rules (Dawid and Skene, 1979).
Per-class accuracies are needed because most rules detect one kind of low-quality text and vote
good on every other kind.

Votes alone can't distinguish a rule that is wrong about a whole corpus from a corpus that is all
bad. If there is no good text, the kind that triggers the fewest rules may be classified as good.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# The prior assumes rules are mostly correct. Its pseudo-count is this fraction of the corpus (at
# least 1). It keeps accuracies away from 0 and 1, and determines them in a single-class corpus.
_PRIOR_WEIGHT = 0.01
_PRIOR_ACCURACY = 0.8
_INITIAL_PARAMS = (0.8, 0.99, 0.3)
_TOLERANCE = 1e-9
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """Model parameters: the fraction of good texts and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_odds = F.lit(self.prior_log_odds())
        for rule_index, (good_weight, bad_weight) in enumerate(
            zip(*self.weights(), strict=True)
        ):
            vote = votes[rule_index]
            weight = F.when(vote == GOOD, float(good_weight)).when(
                vote == BAD, float(bad_weight)
            )
            log_odds += weight.otherwise(0.0)
        return 1 / (1 + F.exp(-log_odds))

    def prior_log_odds(self) -> float:
        """Return the prior log odds that a text is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds weights of each rule's good and bad votes.

        Weights are clipped at zero so that a vote never favours the opposite class, which prevents
        label switching.
        """
        acc_good = np.array(self.accuracy_on_good)
        acc_bad = np.array(self.accuracy_on_bad)
        good_weights = np.log(acc_good / (1 - acc_bad))
        bad_weights = np.log((1 - acc_good) / acc_bad)
        return np.maximum(good_weights, 0), np.minimum(bad_weights, 0)


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximisation from the number of texts per vote pattern."""
    patterns = sorted(pattern_counts)
    votes = np.array(patterns, int).reshape(len(patterns), num_rules)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    pseudo_count = max(_PRIOR_WEIGHT * counts.sum(), 1.0)

    def estimate_accuracy(
        weights: np.ndarray, correct: np.ndarray
    ) -> tuple[float, ...]:
        totals = weights @ (voted_good | voted_bad)
        return tuple(
            (
                (weights @ correct + pseudo_count * _PRIOR_ACCURACY)
                / (totals + pseudo_count)
            ).tolist()
        )

    good_share, acc_good, acc_bad = _INITIAL_PARAMS
    model = LabelModel(good_share, (acc_good,) * num_rules, (acc_bad,) * num_rules)
    posterior = np.full(len(counts), np.inf)
    for _ in range(_MAX_ITERATIONS):
        good_weights, bad_weights = model.weights()
        log_odds = (
            model.prior_log_odds() + voted_good @ good_weights + voted_bad @ bad_weights
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return model
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        model = LabelModel(
            float(
                (good_counts.sum() + pseudo_count * good_share)
                / (counts.sum() + pseudo_count)
            ),
            estimate_accuracy(good_counts, voted_good),
            estimate_accuracy(bad_counts, voted_bad),
        )
    raise RuntimeError("the label model didn't converge")
