"""Decision lists learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, one condition at a time, until it covers no negative examples.
It is then pruned to the prefix that scores best on the held-out third. The examples it covers are removed, and
the next rule is learned from the rest.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MIN_EXAMPLES = 3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


class DecisionList(NamedTuple):
    """Ordered rules, each a conjunction of threshold conditions. A row that matches any rule is flagged."""

    rules: tuple[tuple[Condition, ...], ...]

    @classmethod
    def learn(
        cls, features: dict[str, np.ndarray], labels: np.ndarray, min_precision: float
    ) -> "DecisionList":
        """Learn rules for as long as they reach ``min_precision``. The examples must be in random order."""
        rules = []
        holdout_mask = np.arange(len(labels)) % 3 == 2
        uncovered = np.ones(len(labels), bool)
        while rule := _grow_rule(features, labels, uncovered & ~holdout_mask):
            rule = _prune_rule(rule, features, labels, uncovered & holdout_mask)
            covered = uncovered & _covers(rule, features)
            label_subsets = (labels[covered], labels[covered & holdout_mask])
            if covered.sum() < _MIN_EXAMPLES or any(
                subset.sum() < min_precision * len(subset) for subset in label_subsets
            ):
                break
            rules.append(rule)
            uncovered &= ~covered
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                and_,
                (condition.holds(F.col(condition.statistic)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def _covers(rule: Sequence[Condition], features: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.statistic]) for condition in rule)
    )


def _grow_rule(
    features: dict[str, np.ndarray], labels: np.ndarray, mask: np.ndarray
) -> tuple[Condition, ...]:
    rule = ()
    while labels[mask].any() and not labels[mask].all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], labels[mask])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        mask = mask & _covers([condition], features)
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the gain, normalized margin and condition of the split with the highest FOIL gain in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    cum_counts = np.cumsum(np.bincount(inverse))[:-1]
    splits = []
    for above, positives, counts in (
        (False, cum_positives, cum_counts),
        (True, labels.sum() - cum_positives, len(values) - cum_counts),
    ):
        gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
        low, high = unique_values[gains.argmax() :][:2].tolist()
        digits = 1 - int(np.floor(np.log10(high - low)))
        splits.append(
            (
                gains.max(),
                (high - low) / values.std(),
                Condition(name, above, round((low + high) / 2, digits)),
            )
        )
    return splits


def _prune_rule(
    rule: tuple[Condition, ...],
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    mask: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix of ``rule`` that maximizes accuracy on the rows selected by ``mask``."""

    def score_prefix(prefix: tuple[Condition, ...]) -> int:
        covered_labels = labels[mask & _covers(prefix, features)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max((rule[:size] for size in range(1, len(rule) + 1)), key=score_prefix)
