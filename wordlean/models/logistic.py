"""Per-word sentiment weights from L2-regularized logistic regression.

Spark ML keeps all coefficients on one machine, which does not scale to large vocabularies. Here the
weights are a table and each gradient takes a join and two aggregations. The optimizer is memoryless
BFGS. Centring the features and scaling each by its current curvature lets it converge in a few passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordlean.functions.labels import POSITIVE
from wordlean.models.convergence import ConvergenceError
from wordlean.operators.bags import per_word, cache_word_bags
from wordlean.operators.blocks import Chunk, WordBlocks, word_blocks
from wordlean.operators.joins import LookupTable
from wordlean.operators.tweets import filter_labelled_tweets
from wordlean.session import pin, create_small_dataframe

# The intercept is treated as an unregularized word that appears in every tweet.
INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class _OptimizerState:
    """Per-word ``weight``, ``gradient`` and next search ``direction``, plus the objective value.

    ``excess`` is an upper bound on the optimality gap.
    """

    table: DataFrame
    objective: float
    excess: float


def _unless_intercept(value: Column | float, otherwise: Column | float = 0.0) -> Column:
    return F.when(F.col("word") != INTERCEPT, value).otherwise(otherwise)


def _compute_initial_sums(counts: DataFrame, rate: float) -> DataFrame:
    """Derive the ``_compute_sums_after_step`` sums for the optimal intercept-only model from counts."""
    n_tweets = F.col("n_tweets")
    return counts.withColumns(
        {
            "weight": _unless_intercept(0.0, otherwise=math.log(rate / (1 - rate))),
            "move": F.lit(0.0),
            "last_gradient": F.lit(0.0),
            "error": n_tweets * rate - F.col("n_positive"),
            "variance": n_tweets * rate * (1 - rate),
            "loss": n_tweets
            * -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate)),
        }
    )


def _compute_loss_terms(tweets: Chunk, weights: np.ndarray) -> np.ndarray:
    """Sum the error, variance and loss over each word's tweets."""
    margin = tweets.per_bag(weights)[:, 0]
    target = tweets.columns["target"].to_numpy()
    probability = np.exp(-np.logaddexp(0, -margin))
    variance = (probability * (1 - probability)).clip(1e-12)
    loss = np.logaddexp(0, margin) - target * margin
    return tweets.per_word(probability - target, variance, loss)


def _compute_sums_after_step(
    blocks: WordBlocks, state: _OptimizerState, step_size: float
) -> DataFrame:
    """Update the weights, then sum ``error``, ``variance`` and ``loss`` over each word's tweets."""
    weight_delta = step_size * F.col("direction")
    updated = state.table.select(
        "word",
        "n_tweets",
        (F.col("weight") + weight_delta).alias("weight"),
        weight_delta.alias("move"),
        F.col("gradient").alias("last_gradient"),
    )
    sums = blocks.per_word(
        updated.withColumn("vector", F.array("weight")), _compute_loss_terms, 3
    )
    sum_cols = {
        name: F.col("sums")[i] for i, name in enumerate(["error", "variance", "loss"])
    }
    return pin(sums.withColumns(sum_cols).drop("sums").join(updated, "word"))


def _evaluate_objective(sums: DataFrame, penalty: float) -> _OptimizerState:
    """Compute the objective, gradient and quasi-Newton direction from the per-word sums."""
    [totals] = sums.where(F.col("word") == INTERCEPT).collect()
    n_tweets = totals.n_tweets
    weight = _unless_intercept(F.col("weight"))
    weight_delta = F.col("move")
    gradient = F.col("error") / n_tweets + 2 * penalty * weight
    grad_delta = gradient - F.col("last_gradient")

    # Gradient and gradient delta for centred features, which are nearly independent of the intercept.
    mean = _unless_intercept(F.col("variance") / totals.variance)
    centred_grad = gradient - mean * (totals.error / n_tweets)
    centred_grad_delta = grad_delta - mean * (
        totals.error / n_tweets - totals.last_gradient
    )
    curvature = F.col("variance") / n_tweets * (1 - mean) + _unless_intercept(
        2 * penalty
    )
    min_curvature = _unless_intercept(
        2 * penalty, otherwise=F.least(curvature / 10, F.lit(2 * penalty))
    )
    terms = {
        "squares": weight * weight,
        "excess": centred_grad * centred_grad / (2 * min_curvature),
        "move_gradient": weight_delta * gradient,
        "move_change": weight_delta * grad_delta,
        "turn_turn": centred_grad_delta * centred_grad_delta / curvature,
        "turn_slope": centred_grad_delta * centred_grad / curvature,
        "mean_slope": mean * centred_grad / curvature,
        "mean_turn": mean * centred_grad_delta / curvature,
    }
    [dot_products] = sums.agg(
        *[F.sum(term).alias(name) for name, term in terms.items()]
    ).collect()

    scale, correction, momentum = 1.0, 0.0, 0.0
    if dot_products.move_change > 0:
        scale = dot_products.move_change / dot_products.turn_turn
        correction = dot_products.move_gradient / dot_products.move_change
        momentum = dot_products.turn_slope / dot_products.turn_turn - 2 * correction
    intercept_offset = _unless_intercept(
        0.0, otherwise=dot_products.mean_slope - correction * dot_products.mean_turn
    )
    direction = momentum * weight_delta - scale * (
        (centred_grad - correction * centred_grad_delta) / curvature - intercept_offset
    )
    table = sums.withColumns({"gradient": gradient, "direction": direction})
    return _OptimizerState(
        table,
        totals.loss / n_tweets + penalty * dot_products.squares,
        dot_products.excess,
    )


def _minimize(
    bags: DataFrame,
    counts: LookupTable,
    penalty: float,
    tolerance: float,
    max_passes: int,
) -> DataFrame:
    base_rate = counts.totals.n_positive / counts.totals.n_tweets
    state = _evaluate_objective(
        _compute_initial_sums(counts.entries, base_rate), penalty
    )
    step_size = 1.0
    n_passes = 0
    with word_blocks(bags.select("target", "words"), counts, 1) as blocks:
        while state.excess > tolerance * (state.objective - state.excess):
            if (n_passes := n_passes + 1) > max_passes:
                raise ConvergenceError(
                    f"the word weights had not converged after {max_passes} passes"
                )
            trial = _evaluate_objective(
                _compute_sums_after_step(blocks, state, step_size), penalty
            )
            state, step_size = (
                (trial, 1.0)
                if trial.objective < state.objective
                else (state, step_size / 3)
            )
    return state.table


def logistic_word_weights(
    tweets: DataFrame,
    min_tweets: int = 5,
    penalty: float = 0.0005,
    tolerance: float = 0.004,
    max_passes: int = 100,
) -> DataFrame:
    """Fit a ``weight`` for the intercept and for each word in at least ``min_tweets`` tweets.

    The objective is the mean log loss plus ``penalty`` times the sum of squared word weights. Raises
    ``ConvergenceError`` unless the relative optimality gap reaches ``tolerance`` in ``max_passes``.
    If either label is absent, there is nothing to learn and all weights are 0.
    """
    target = (F.col("label") == POSITIVE).cast("int").alias("target")
    with cache_word_bags(filter_labelled_tweets(tweets), target) as raw_bags:
        bags = raw_bags.withColumn(
            "words", F.concat("words", F.array(F.lit(INTERCEPT)))
        )
        is_feature = (F.col("n_tweets") >= min_tweets) | (F.col("word") == INTERCEPT)
        counts = LookupTable.of(
            per_word(bags, F.sum("target").alias("n_positive")).where(is_feature),
            n_tweets=F.max("n_tweets"),
            n_positive=F.max("n_positive"),
        )
        if counts.totals.n_tweets is None:
            schema = "word string, n_tweets bigint, weight double"
            weights = create_small_dataframe(
                tweets.sparkSession, [(INTERCEPT, 0, 0.0)], schema
            )
        elif 0 < counts.totals.n_positive < counts.totals.n_tweets:
            weights = _minimize(bags, counts, penalty, tolerance, max_passes)
        else:
            weights = counts.entries.withColumn("weight", F.lit(0.0))
    return weights.select("word", "n_tweets", "weight")
