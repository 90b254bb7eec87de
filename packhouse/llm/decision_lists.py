"""Decision lists learned by sequential covering, as in Fuernkranz and Widmer's incremental reduced error pruning.

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the held-out third. Covered
examples are then removed and the next rule is learned. Counting runs in Spark; only histograms are collected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import log2
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds fall between log-scale bins, so the range of a double bounds the number of bins.
_BINS_PER_DOUBLING = 8

# A rule must correctly reject at least this fraction of all examples, and no fewer than two.
_MIN_SUPPORT = 0.001


class LabelCounts(NamedTuple):
    bad: int
    good: int

    @property
    def precision(self) -> float:
        """The fraction of bad examples, with Laplace smoothing."""
        return (self.bad + 1) / (self.bad + self.good + 2)


@dataclass(frozen=True)
class Threshold:
    statistic: str
    above: bool
    value: float

    def holds(self) -> Column:
        column = F.col(self.statistic)
        return F.coalesce(
            column > self.value if self.above else column <= self.value, F.lit(False)
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value!r}"


@dataclass(frozen=True)
class Rule:
    thresholds: tuple[Threshold, ...] = ()

    def holds(self) -> Column:
        return reduce(
            and_, (threshold.holds() for threshold in self.thresholds), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rejection rules. A row that matches none is accepted; a null feature never satisfies a threshold."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        return F.expr(self.sql())

    def sql(self) -> str:
        branches = " ".join(f"WHEN {rule} THEN '{rule}'" for rule in self.rules)
        return f"CASE {branches} END" if self.rules else "CAST(NULL AS STRING)"


def learn_decision_list(examples: DataFrame, features: Sequence[str]) -> DecisionList:
    """Learn rules that predict the boolean ``bad`` column of ``examples`` from finite numeric ``features``.

    ``examples`` is scanned many times, so it should be materialized. Learning stops at the first rule that has too
    little support or is mostly wrong. The list is empty unless both classes are present.
    """
    uncovered_df = examples.select(
        *features, "bad", (F.pmod(F.xxhash64(*features), 3) == 0).alias("held_back")
    )
    min_support = max(2, _MIN_SUPPORT * examples.count())
    rules = []
    while (
        grown_rule := _grow_rule(uncovered_df.filter(~F.col("held_back")), features)
    ).thresholds:
        rule, holdout, overall = _prune_rule(grown_rule, uncovered_df)
        if (
            overall.bad < min_support
            or overall.bad <= overall.good
            or holdout.bad < holdout.good
        ):
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~rule.holds())
    return DecisionList(tuple(rules))


def _grow_rule(examples: DataFrame, features: Sequence[str]) -> Rule:
    """Add the threshold with the highest FOIL gain until no good examples are covered or no split has positive gain."""
    rule = Rule()
    while splits := list(_candidate_splits(examples.filter(rule.holds()), features)):
        _, threshold, covered = max(splits, key=lambda split: split[0])
        rule = Rule((*rule.thresholds, threshold))
        if not covered.good:
            break
    return rule


def _candidate_splits(
    examples: DataFrame, features: Sequence[str]
) -> Iterator[tuple[tuple[float, float], Threshold, LabelCounts]]:
    """Yield the score, threshold and covered label counts of each split that increases the fraction of bad examples.

    The score is the gain, with ties broken by the relative width of the gap containing the threshold.
    """
    values = examples.unpivot(
        "bad",
        [F.col(name).cast("double").alias(name) for name in features],
        "name",
        "value",
    )
    bins = values.filter(F.col("value").isNotNull()).groupBy(
        "name", F.signum("value"), F.floor(F.log2(F.abs("value")) * _BINS_PER_DOUBLING)
    )
    histogram = bins.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *_count_labels(F.lit(True)),
    ).collect()
    for name, group in groupby(
        sorted(histogram, key=lambda row: (row.name, row.low)), lambda row: row.name
    ):
        rows = list(group)
        total = LabelCounts(sum(row.bad for row in rows), sum(row.good for row in rows))
        below = LabelCounts(0, 0)
        for lower, upper in pairwise(rows):
            below = LabelCounts(below.bad + lower.bad, below.good + lower.good)
            gap = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
            for above, covered in (
                (True, LabelCounts(total.bad - below.bad, total.good - below.good)),
                (False, below),
            ):
                if covered.bad * total.good > total.bad * covered.good:
                    gain = covered.bad * (
                        log2(covered.bad / sum(covered)) - log2(total.bad / sum(total))
                    )
                    yield (gain, gap), Threshold(
                        name, above, _round_split_value(lower.high, upper.low)
                    ), covered


def _round_split_value(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle third of ``[low, high]``."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 6 and value < high
        ),
        low,
    )


def _prune_rule(
    grown_rule: Rule, examples: DataFrame
) -> tuple[Rule, LabelCounts, LabelCounts]:
    """Return the rule prefix with the best holdout precision, with its holdout and overall label counts."""
    prefixes = [
        Rule(grown_rule.thresholds[: index + 1])
        for index in range(len(grown_rule.thresholds))
    ]
    holdout, overall = examples.select(
        F.array(
            *(
                F.struct(*_count_labels(rule.holds() & F.col("held_back")))
                for rule in prefixes
            )
        ),
        F.array(*(F.struct(*_count_labels(rule.holds())) for rule in prefixes)),
    ).first()
    scored = zip(
        prefixes, map(LabelCounts._make, holdout), map(LabelCounts._make, overall)
    )
    return max(
        scored, key=lambda candidate: (candidate[1].precision, candidate[2].precision)
    )


def _count_labels(condition: Column) -> tuple[Column, Column]:
    return F.count_if(condition & F.col("bad")).alias("bad"), F.count_if(
        condition & ~F.col("bad")
    ).alias("good")
