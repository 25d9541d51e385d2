"""Interpretable quality rules: a decision list learned from labelled documents.

Sequential covering (IREP, Fürnkranz and Widmer 1994) grows a conjunction of thresholds on two thirds of the
examples, prunes it on the remaining third, removes the covered examples, and repeats. The list is applied as one
``CASE WHEN`` expression, so filtering a corpus is a single scan without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from feedloom.llm.samples import sample_by_hash, get_valid_labels, join_texts
from feedloom.llm.text_statistics import METRICS, with_statistics

Examples = dict[str, np.ndarray]

# Margin on each side of a threshold, in standard deviations of the good examples.
_MARGIN_STDDEVS = 2
# Cost of rejecting a good document relative to keeping a bad one, used when pruning.
_FALSE_REJECTION_COST = 4


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one of the :data:`~feedloom.llm.text_statistics.METRICS`."""

    measure: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.measure] > self.threshold) == self.above

    def sql(self) -> str:
        return (
            f"{METRICS[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"
        )

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents matching all conditions. Its counts exclude examples covered by earlier rules."""

    conditions: tuple[Condition, ...]
    n_bad: int
    n_good: int

    def sql(self) -> str:
        return " AND ".join(condition.sql() for condition in self.conditions)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A document that matches no rule is accepted."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Return a SQL expression over the text statistics that yields the first matching rule, or null."""
        branches = "".join(f" WHEN {rule.sql()} THEN '{rule}'" for rule in self.rules)
        return f"CASE{branches} END" if branches else "string(NULL)"


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 50_000,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that reject documents labelled 0, from at most ``max_examples`` labelled documents.

    Each rule must cover at least ``min_support`` bad examples with a precision of at least ``min_precision``.
    Null labels and labels of unknown documents are ignored. The list is empty unless both classes are present.
    """
    sample = with_statistics(
        join_texts(
            sample_by_hash(
                get_valid_labels(labels, label_col, documents), max_examples
            ),
            documents,
        )
    )
    features = sample.selectExpr(
        "turn", "label", *(f"{sql} AS {name}" for name, sql in METRICS.items())
    )
    table = features.orderBy("turn").limit(max_examples).toArrow()
    examples = {name: table[name].to_numpy() for name in METRICS}
    return fit_sequential_covering(
        examples, ~table["label"].to_numpy(), min_precision, min_support
    )


def apply_rules(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the text statistics, ``base_failed``, the learned ``rule`` that rejects a document, and ``kept``.

    Regardless of the learned rules, a document fails the base check if it has fewer than ``min_words`` words
    (including null and empty texts) or if more than ``max_repeat_percent`` of its words are repeated. The result
    depends only on each row's full text, so duplicate rows get the same result.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    check_cols = {
        "base_failed": (col("n_words") < min_words) | too_repetitive,
        "rule": expr(rules.sql()),
    }
    evaluated = with_statistics(documents).withColumns(check_cols)
    return evaluated.withColumn("kept", expr("NOT base_failed AND rule IS NULL"))


def drop_rejected(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`apply_rules`, with only their original columns."""
    packed_rows = documents.select("text", struct("*").alias("row"))
    return apply_rules(packed_rows, rules).filter("kept").select("row.*")


def fit_sequential_covering(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Fit a decision list to pre-shuffled examples, stopping at the first rule with too little support or precision."""
    rules = []
    uncovered = np.ones(len(is_bad), bool)
    while is_bad[uncovered].any() and not is_bad[uncovered].all():
        prune_mask = _holdout_mask(uncovered & is_bad) | _holdout_mask(
            uncovered & ~is_bad
        )
        conditions = _prune_rule(
            _grow_rule(examples, is_bad, uncovered & ~prune_mask),
            examples,
            is_bad,
            prune_mask,
        )
        covered = np.logical_and.reduce(
            [uncovered, *(condition.holds(examples) for condition in conditions)]
        )
        n_bad = int((covered & is_bad).sum())
        n_good = int((covered & ~is_bad).sum())
        if not conditions or n_bad < max(min_support, min_precision * (n_bad + n_good)):
            break
        rules.append(Rule(_drop_redundant_conditions(conditions), n_bad, n_good))
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the best condition until no good example is covered or no split has positive gain."""
    conditions = []
    while not is_bad[covered].all():
        splits = [
            split
            for name, values in examples.items()
            for split in _find_best_splits(name, values[covered], is_bad[covered])
        ]
        if not splits:
            break
        *_, condition = max(splits, key=lambda split: split[:2])
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _find_best_splits(
    metric: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return ``(margin_gain, gain, condition)`` for the split with the highest FOIL gain in each direction.

    The margin gain counts every example near the threshold as misclassified. Ranking by it favours a metric that
    separates the classes by a wide margin over one whose threshold lies in the tail of the good documents.
    """
    unique_values, value_indices = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []

    def foil_gain(n_bad: np.ndarray, n_good: np.ndarray) -> np.ndarray:
        return n_bad * np.log2(
            np.maximum(n_bad, 1) / np.maximum(n_bad + n_good, 1) / is_bad.mean()
        )

    counts_below = [
        np.cumsum(np.bincount(value_indices, class_mask))[:-1]
        for class_mask in (is_bad, ~is_bad)
    ]
    counts_above = [
        class_mask.sum() - n_below
        for class_mask, n_below in zip((is_bad, ~is_bad), counts_below, strict=True)
    ]
    margin = _MARGIN_STDDEVS * values[~is_bad].std()
    splits = []
    for above, gains in (
        (True, foil_gain(*counts_above)),
        (False, foil_gain(*counts_below)),
    ):
        best = int(gains.argmax())
        if gains[best] > 1e-9:
            low, high = unique_values[best : best + 2]
            threshold = float(min((low + high) / 2, np.nextafter(high, low)))
            signed_distance = (values - threshold) * (1 if above else -1)
            margin_gain = max(
                foil_gain(
                    (signed_distance[is_bad] >= margin).sum(),
                    (signed_distance[~is_bad] > -margin).sum(),
                ),
                0,
            )
            splits.append(
                (margin_gain, gains[best], Condition(metric, above, threshold))
            )
    return splits


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    covered: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of the rule that scores best on the holdout examples."""
    scores = []
    for condition in conditions:
        covered = covered & condition.holds(examples)
        scores.append(
            int((covered & is_bad).sum())
            - _FALSE_REJECTION_COST * int((covered & ~is_bad).sum())
        )
    return conditions[: scores.index(max(scores)) + 1] if scores else []


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last condition per metric and direction, since it implies the earlier ones."""
    return tuple(
        {
            (condition.measure, condition.above): condition for condition in conditions
        }.values()
    )
