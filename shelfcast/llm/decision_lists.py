"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the examples not covered by earlier
rules, then pruned to the prefix that scores best on the held-out third.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: pd.DataFrame | Mapping[str, Column]):
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


def _covers(rule: Sequence[Condition], features: pd.DataFrame | Mapping[str, Column]):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _find_best_condition(
    features: pd.DataFrame, is_target: np.ndarray
) -> Condition | None:
    """Return the condition with the highest positive FOIL gain, or None. Wider margins win ties."""
    best_condition, best_score = None, (0.0, np.inf)
    for name in features:
        values, inverse = np.unique(features[name], return_inverse=True)
        if len(values) < 2:
            continue
        n_below, n_pos_below = (
            np.cumsum(np.bincount(inverse, w))[:-1] for w in (None, is_target)
        )
        for above in (True, False):
            n_covered = len(is_target) - n_below if above else n_below
            n_pos = is_target.sum() - n_pos_below if above else n_pos_below
            gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_covered / is_target.mean())
            split = gains.argmax()
            score = (gains[split], (values[split + 1] - values[split]) / np.ptp(values))
            if score > best_score:
                threshold = float(values[split : split + 2].mean())
                best_condition = Condition(name, above, threshold)
                best_score = score
    return best_condition


def _grow_rule(
    features: pd.DataFrame, is_target: np.ndarray, max_conditions: int
) -> list[Condition]:
    rule = []
    while len(rule) < max_conditions and (
        condition := _find_best_condition(features, is_target)
    ):
        rule.append(condition)
        covered = condition.holds(features).to_numpy()
        features = features[covered]
        is_target = is_target[covered]
    return rule


def _net_coverage(
    rule: Sequence[Condition], features: pd.DataFrame, is_target: np.ndarray
) -> int:
    """Return the rule's true positive count minus its false positive count."""
    covered_labels = is_target[_covers(rule, features).to_numpy()]
    return 2 * covered_labels.sum() - len(covered_labels)


@dataclass(frozen=True)
class DecisionList:
    """Ordered conjunctive rules that predict the target class. The first matching rule applies."""

    rules: tuple[tuple[Condition, ...], ...]

    @classmethod
    def fit(
        cls,
        features: pd.DataFrame,
        is_target: np.ndarray,
        max_rules: int = 20,
        max_conditions: int = 4,
        min_net_coverage: int = 2,
    ) -> Self:
        """Learn rules until one fails on the pruning set or falls below `min_net_coverage`.

        Examples should be shuffled. The result has no rules unless both classes are present.
        """
        rules = []
        while len(rules) < max_rules and is_target.any():
            rank_in_class = np.where(
                is_target, np.cumsum(is_target), np.cumsum(~is_target)
            )
            prune_mask = rank_in_class % 3 == 0
            prune_set = features[prune_mask], is_target[prune_mask]
            full_rule = _grow_rule(
                features[~prune_mask], is_target[~prune_mask], max_conditions
            )
            prefixes = [tuple(full_rule[:end]) for end in range(1, len(full_rule) + 1)]
            scores = [_net_coverage(prefix, *prune_set) for prefix in prefixes]
            if not prefixes or max(scores) < 0:
                break
            rule = prefixes[np.argmax(scores)]
            if _net_coverage(rule, features, is_target) < min_net_coverage:
                break
            rules.append(rule)
            uncovered = ~_covers(rule, features).to_numpy()
            features = features[uncovered]
            is_target = is_target[uncovered]
        return cls(tuple(rules))

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule as text, or null."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " and ".join(map(str, rule))
            )
        return case_expr
