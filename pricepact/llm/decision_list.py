"""Decision lists learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995).

Each rule is grown on two thirds of the examples, pruned on the remaining third, and appended to
the list. The examples it covers are removed before the next rule is learned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    limit: float

    def holds(self, statistics):
        """Evaluate the condition on a structured array or a mapping of Spark columns."""
        value = statistics[self.statistic]
        return value > self.limit if self.above else value < self.limit

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.limit:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds."""

    thresholds: tuple[Threshold, ...]

    def holds(self, statistics):
        return reduce(
            and_, (threshold.holds(statistics) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a CASE expression returning the text of the first matching rule, or null."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: np.ndarray,
    labels: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 2,
) -> list[Rule]:
    """Learn rules for the positive class from a structured array with one field per statistic.

    Learning stops when the next rule covers fewer than `min_support` positives, has precision
    below `min_precision`, or has more false positives than true positives on the holdout set.
    """
    rules = []
    while labels.sum() >= min_support:
        rank_in_class = np.where(labels, labels.cumsum(), (~labels).cumsum())
        holdout = rank_in_class % 3 == 0
        thresholds = _grow_rule(examples[~holdout], labels[~holdout])
        if not thresholds:
            break
        rule, score = _prune_rule(thresholds, examples[holdout], labels[holdout])
        covered = rule.holds(examples)
        if (
            score < 0
            or labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(examples: np.ndarray, labels: np.ndarray) -> list[Threshold]:
    """Greedily add the highest-gain threshold until no negatives are covered or no gain remains."""
    thresholds = []
    while not labels.all():
        candidates = (
            _find_best_threshold(statistic, examples[statistic], labels, above)
            for statistic in examples.dtype.names
            for above in (True, False)
        )
        (gain, _), threshold = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        thresholds.append(threshold)
        covered = threshold.holds(examples)
        examples, labels = examples[covered], labels[covered]
    return thresholds


def _find_best_threshold(
    statistic: str, values: np.ndarray, labels: np.ndarray, above: bool
) -> tuple[tuple[float, float], Threshold | None]:
    """Return ((information gain, margin), threshold) for the best midpoint split."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = labels[order].cumsum()
    splits = np.flatnonzero(
        (sorted_values[:-1] != sorted_values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(splits):
        return (0.0, 0.0), None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / labels.mean()
    )
    last_covered, first_uncovered = sorted_values[splits[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / sorted_values.std()
    return (gains.max(), margin), Threshold(
        statistic, above, float(last_covered + first_uncovered) / 2
    )


def _prune_rule(
    thresholds: list[Threshold], examples: np.ndarray, labels: np.ndarray
) -> tuple[Rule, int]:
    """Return the shortest rule prefix that maximizes true minus false positives, and its score."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.holds(examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    best = max(
        (Rule(tuple(thresholds[: n + 1])) for n in range(len(thresholds))),
        key=score_rule,
    )
    return best, score_rule(best)
