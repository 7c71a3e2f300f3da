"""Learn an ordered list of threshold rules using sequential covering with reduced-error pruning.

Implements IREP (Fürnkranz and Widmer, 1994): grow a rule on two thirds of the examples, prune it on the held-out
third, remove the examples it covers, and repeat.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(
        self, features: Mapping[str, Column] | pd.DataFrame
    ) -> Column | pd.Series:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null if none matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(features), str(rule))
        return case_expr


def learn_decision_list(
    features: pd.DataFrame, targets: np.ndarray, min_support: int = 3
) -> DecisionList:
    """Learn rules that predict the positive class.

    To limit overfitting, a rule must cover at least ``min_support`` positive examples per condition.
    """
    rules = []
    while rule := _learn_next_rule(features, targets, min_support):
        rules.append(rule)
        uncovered = ~rule.holds(features).to_numpy()
        features = features[uncovered]
        targets = targets[uncovered]
    return DecisionList(tuple(rules))


def _learn_next_rule(
    features: pd.DataFrame, targets: np.ndarray, min_support: int
) -> Rule | None:
    """Grow and prune a rule from each feature and return the most precise. If none qualifies, hold out the next fold."""
    folds = np.where(targets, np.cumsum(targets), np.cumsum(~targets)) % _NUM_FOLDS
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        precisions = {}
        for first_feature in features:
            conditions = _grow_rule(
                features[~held_out], targets[~held_out], first_feature
            )
            if rule := _prune_rule(conditions, features[held_out], targets[held_out]):
                covered_targets = targets[rule.holds(features)]
                if (
                    covered_targets.sum() >= min_support * len(rule.conditions)
                    and covered_targets.mean() > 0.5
                ):
                    precisions[rule] = covered_targets.sum() / (
                        len(covered_targets) + len(rule.conditions)
                    )
        if precisions:
            return max(precisions, key=precisions.get)
    return None


def _grow_rule(
    features: pd.DataFrame, targets: np.ndarray, first_feature: str
) -> tuple[Condition, ...]:
    """Starting with ``first_feature``, greedily add conditions until no negatives are covered or no split has any gain."""
    conditions = []
    while targets.any() and not targets.all():
        feature_names = features if conditions else [first_feature]
        splits = [
            split
            for name in feature_names
            for split in _find_best_splits(name, features[name].to_numpy(), targets)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features).to_numpy()
        features, targets = features[covered], targets[covered]
    return tuple(conditions)


def _prune_rule(
    conditions: tuple[Condition, ...], features: pd.DataFrame, targets: np.ndarray
) -> Rule | None:
    """Drop trailing conditions to maximise true positives minus false positives. Return None if no score is positive."""
    rules = [Rule(conditions[:length]) for length in range(1, len(conditions) + 1)]
    scores = [np.where(targets[rule.holds(features)], 1, -1).sum() for rule in rules]
    return rules[np.argmax(scores)] if max(scores, default=0) > 0 else None


def _find_best_splits(
    feature: str, values: np.ndarray, targets: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (FOIL gain, normalised margin for tie-breaking, condition)."""
    unique_values, codes = np.unique(values, return_inverse=True)
    rows_below = np.cumsum(np.bincount(codes))[:-1]
    positives_below = np.cumsum(np.bincount(codes, targets))[:-1]
    counts_by_side = {
        False: (rows_below, positives_below),
        True: (len(values) - rows_below, targets.sum() - positives_below),
    }
    splits = []
    for above, (row_counts, positive_counts) in (
        counts_by_side.items() if len(unique_values) > 1 else ()
    ):
        gains = positive_counts * np.log2(
            np.maximum(positive_counts, 1) / row_counts / targets.mean()
        )
        low, high = unique_values[gains.argmax() :][:2]
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(feature, above, float(low + high) / 2),
            )
        )
    return splits
