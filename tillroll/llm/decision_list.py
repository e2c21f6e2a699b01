"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

Based on Cohen, "Fast Effective Rule Induction" (1995).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray]

_PRUNE_EVERY = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test (`>` or `<=`) on a single statistic."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on arrays or Spark columns keyed by statistic name."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        """Evaluate the rule on arrays or Spark columns keyed by statistic name."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a `CASE` expression returning the first matching rule as a string, or null if none."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    statistics: Statistics,
    is_target: np.ndarray,
    min_precision: float,
    min_support: int,
) -> tuple[Rule, ...]:
    """Learn rules that match the target rows, fitting each on rows not covered by earlier rules.

    Each rule is grown on two thirds of those rows and pruned on the rest. Learning stops at the
    first rule that covers fewer than `min_support` targets, or whose precision is below
    `min_precision` on either all remaining rows or the pruning set.
    """
    rules = []
    remaining = np.ones(len(is_target), bool)
    while (remaining & is_target).any():
        prune_mask = np.zeros_like(remaining)
        for class_mask in (is_target, ~is_target):
            prune_mask[np.flatnonzero(remaining & class_mask)[1::_PRUNE_EVERY]] = True
        conditions = _grow_rule(statistics, is_target, remaining & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, statistics, is_target, prune_mask)
        covered = remaining & rule.holds(statistics)
        if np.count_nonzero(covered & is_target) < min_support or any(
            not mask.any() or is_target[mask].mean() < min_precision
            for mask in (covered, covered & prune_mask)
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return tuple(rules)


def _grow_rule(
    statistics: Statistics, is_target: np.ndarray, mask: np.ndarray
) -> list[Condition]:
    """Greedily add the best condition until no false positives remain or there is no gain."""
    conditions = []
    while (mask & is_target).any() and (mask & ~is_target).any():
        splits = [
            split
            for name, values in statistics.items()
            for split in _best_splits(name, values[mask], is_target[mask])
        ]
        gain, condition = max(splits, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        mask = mask & condition.holds(statistics)
    return conditions


def _best_splits(
    name: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the lower and upper bounds on one statistic that maximise FOIL gain."""
    order = np.argsort(values)
    values = values[order]
    cumulative_targets = np.cumsum(is_target[order])
    split_points = np.flatnonzero(np.diff(values))
    if not len(split_points):
        return []
    splits = []
    for above, true_positives, n_covered in (
        (
            True,
            cumulative_targets[-1] - cumulative_targets[split_points],
            len(values) - split_points - 1,
        ),
        (False, cumulative_targets[split_points], split_points + 1),
    ):
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / n_covered / is_target.mean()
        )
        best = split_points[gains.argmax()]
        splits.append(
            (gains.max(), Condition(name, above, float(values[best : best + 2].mean())))
        )
    return splits


def _prune_rule(
    conditions: list[Condition],
    statistics: Statistics,
    is_target: np.ndarray,
    mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix with the fewest errors on the rows selected by `mask`."""
    prefixes = [Rule(tuple(conditions[: n + 1])) for n in range(len(conditions))]
    return min(
        prefixes, key=lambda rule: (rule.holds(statistics) != is_target)[mask].sum()
    )
