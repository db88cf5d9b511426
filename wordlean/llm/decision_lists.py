"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples by greedily adding the condition with the highest
information gain, then pruned on the remaining third. The examples it covers are then removed.
This is the incremental reduced-error pruning of Fürnkranz and Widmer (1994) and Cohen (1995).
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordlean.llm.columns import case_when


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the predicate on values of the statistic."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE WHEN expression that returns the first matching rule as SQL text, or null."""

    def build_branch(rule: Rule) -> tuple[Column, str]:
        predicates = [condition.holds(F.col(condition.statistic)) for condition in rule]
        return reduce(operator.and_, predicates), " AND ".join(map(str, rule))

    return case_when(map(build_branch, rules), F.lit(None).cast("string"))


def coverage_mask(rule: Rule, examples: pd.DataFrame) -> np.ndarray:
    """Return a boolean mask of the examples that satisfy every condition of the rule."""
    masks = [
        condition.holds(examples[condition.statistic].to_numpy()) for condition in rule
    ]
    return reduce(operator.and_, masks, np.ones(len(examples), bool))


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint of ``low`` and ``high`` with few significant digits."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) < (high - low) / 4 and value < high
        ),
        low,
    )


def _best_condition(examples: pd.DataFrame, is_target: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by widest relative margin."""
    best, best_score = None, (1e-9, 0.0)
    for statistic, column in examples.items():
        values, bin_ids = np.unique(column.to_numpy(), return_inverse=True)
        if len(values) < 2:
            continue
        n_below = np.cumsum(np.bincount(bin_ids))[:-1]
        positives_below = np.cumsum(np.bincount(bin_ids, is_target))[:-1]
        sides = [
            (False, positives_below, n_below),
            (True, is_target.sum() - positives_below, len(bin_ids) - n_below),
        ]
        for above, positives, n_covered in sides:
            gains = positives * np.log(
                np.maximum(positives, 1) / n_covered / is_target.mean()
            )
            low, high = values[gains.argmax() :][:2].tolist()
            score = (gains.max(), (high - low) / (values[-1] - values[0]))
            if score > best_score:
                best = Condition(statistic, above, _rounded_midpoint(low, high))
                best_score = score
    return best


def _grow_rule(
    examples: pd.DataFrame, is_target: np.ndarray, max_conditions: int
) -> Rule:
    rule = ()
    while len(rule) < max_conditions and (
        condition := _best_condition(examples, is_target)
    ):
        rule += (condition,)
        covered = coverage_mask(rule, examples)
        examples = examples[covered]
        is_target = is_target[covered]
    return rule


def _precision(
    rule: Rule, examples: pd.DataFrame, is_target: np.ndarray, doubt: float = 0
) -> float:
    """Return the Laplace-smoothed precision minus ``doubt`` standard errors.

    The smoothed precision is 0.5 when the rule covers no examples.
    """
    labels = is_target[coverage_mask(rule, examples)]
    precision = (labels.sum() + 1) / (len(labels) + 2)
    return precision - doubt * np.sqrt(precision * (1 - precision) / (len(labels) + 2))


def _prune_rule(rule: Rule, examples: pd.DataFrame, is_target: np.ndarray) -> Rule:
    """Return the shortest rule prefix that is not significantly less precise than any other."""
    prefixes = [rule[: length + 1] for length in range(len(rule))]
    cutoff = max(
        [
            0.5,
            *(_precision(prefix, examples, is_target, doubt=2) for prefix in prefixes),
        ]
    )
    return next(
        (
            prefix
            for prefix in prefixes
            if _precision(prefix, examples, is_target) >= cutoff
        ),
        (),
    )


def learn_rules(
    examples: pd.DataFrame,
    is_target: np.ndarray,
    max_conditions: int = 4,
    min_support: int = 3,
) -> list[Rule]:
    """Learn rules that match the target examples and return them in evaluation order.

    Sequential covering stops at the first rule that is wrong more often than right, on the pruning
    set or on all remaining examples, or that covers fewer than ``min_support`` targets.
    """
    rules, rng = [], np.random.default_rng(0)
    while is_target.sum() >= min_support:
        prune_mask = np.zeros(len(examples), bool)
        prune_mask[np.lexsort([rng.random(len(examples)), ~is_target])[2::3]] = True
        grown_rule = _grow_rule(
            examples[~prune_mask], is_target[~prune_mask], max_conditions
        )
        rule = _prune_rule(grown_rule, examples[prune_mask], is_target[prune_mask])
        covered = coverage_mask(rule, examples)
        if (
            not rule
            or is_target[covered].sum() < min_support
            or is_target[covered].mean() <= 0.5
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        is_target = is_target[~covered]
    return rules
