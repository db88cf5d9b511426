"""Weak supervision: learning from labeler votes without ground-truth labels.

The input is a table of candidate counts for each pattern of votes and shape flags. Spark
aggregates it over the whole corpus, and its size depends only on the number of labelers and
flags.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TRUST, _TRUST_VOTES = 0.8, 10
_ACCURACY_RANGE = (0.55, 0.99)
_PRIOR_RANGE = (0.05, 0.95)
_MASKED_EXAMPLE_WEIGHT = 0.1
_L2_PENALTY = 0.01
_TOLERANCE = 1e-7
_MAX_ITERATIONS = 1000


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


@dataclass(frozen=True)
class LabelModel:
    """The positive class prior and each labeler's accuracy when it does not abstain."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes (1 yes, -1 no, 0 abstain)."""
        return _sigmoid(_logit(self.prior) + votes @ _logit(self.accuracies))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit a label model to vote patterns by expectation-maximization.

    Labelers are assumed to be independent and better than chance. Each accuracy is smoothed with
    pseudocounts, which determine the estimate for a labeler that never overlaps with another.
    """
    model = LabelModel(0.5, np.full(votes.shape[1], _TRUST))
    covered_counts = counts * votes.any(axis=1)
    for _ in range(_MAX_ITERATIONS):
        posterior = model.posterior(votes)
        expected_correct = (covered_counts * posterior) @ (votes > 0) + (
            covered_counts * (1 - posterior)
        ) @ (votes < 0)
        accuracies = (expected_correct + _TRUST * _TRUST_VOTES) / (
            covered_counts @ np.abs(votes) + _TRUST_VOTES
        )
        prior = np.clip(
            (covered_counts @ posterior + 1) / (covered_counts.sum() + 2), *_PRIOR_RANGE
        )
        model = LabelModel(float(prior), np.clip(accuracies, *_ACCURACY_RANGE))
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic model with weights for each labeler's yes and no votes and for each flag."""

    label_model: LabelModel
    bias: float
    yes: list[float]
    no: list[float]
    flags: list[float]


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit soft targets by Newton's method with step halving, L2-regularized to ``prior_weights``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = sample_weights @ (np.logaddexp(0, margins) - targets * margins)
        return log_loss + _L2_PENALTY / 2 * np.sum((weights - prior_weights) ** 2)

    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        fitted = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (fitted - targets)) + _L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (features.T * sample_weights * fitted * (1 - fitted)) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def train_span_classifier(
    votes: np.ndarray, flags: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Estimate labeler accuracies and train a classifier on the resulting soft labels.

    Each candidate with at least one vote is also included with its votes masked, so the classifier
    learns to rely on the flags when every labeler abstains. With no training candidates, it reduces
    to a majority vote.
    """
    model = fit_label_model(votes, counts)
    log_odds = _logit(model.accuracies)
    n_labelers = votes.shape[1]
    prior_weights = np.concatenate(
        [[_logit(model.prior)], log_odds, -log_odds, np.zeros(flags.shape[1])]
    )
    augmented_votes = np.vstack([votes, np.zeros_like(votes)])
    features = np.hstack(
        [
            np.ones((len(augmented_votes), 1)),
            augmented_votes > 0,
            augmented_votes < 0,
            np.vstack([flags, flags]),
        ]
    )
    covered_counts = counts * votes.any(axis=1)
    targets = np.tile(model.posterior(votes), 2)
    weights = _fit_logistic(
        features,
        targets,
        np.append(covered_counts, _MASKED_EXAMPLE_WEIGHT * covered_counts),
        prior_weights,
    )
    yes_weights, no_weights, flag_weights = np.split(
        weights[1:], [n_labelers, 2 * n_labelers]
    )
    return SpanClassifier(
        model,
        float(weights[0]),
        yes_weights.tolist(),
        no_weights.tolist(),
        flag_weights.tolist(),
    )
