"""A cascade of filter rules, ordered to minimize the evaluation cost per row.

Evaluation short-circuits at the first rule that rejects a row. Rule order therefore affects the
cost, but never which rows pass.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    java_method,
    lit,
    struct,
    transform,
    when,
)

Metrics = Mapping[str, Column]


class FilterRule(NamedTuple):
    """A named predicate on a row's metrics. A null result does not reject the row."""

    name: str
    rejects: Callable[[Metrics], Column]


class RuleEstimate(NamedTuple):
    """A rule's cost per row and its rejection rate among rows that pass the earlier rules."""

    rule: FilterRule
    nanoseconds: float
    rejected_share: float


def first_rejecting_rule(rules: Sequence[FilterRule], metrics: Metrics) -> Column:
    """Return the name of the first rule to reject the row, or null. Later rules are skipped."""
    names = (when(rule.rejects(metrics), rule.name) for rule in rules)
    return coalesce(*names, lit(None).cast("string"))


def profile_rules(rules: Sequence[FilterRule], metrics: Metrics) -> Column:
    """Evaluate every rule on a row, recording each result with executor start and end times."""

    def read_clock(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    outcomes = (coalesce(rule.rejects(metrics), lit(False)) for rule in rules)
    return array(
        *(
            struct(read_clock("began"), outcome.alias("rejects"), read_clock("ended"))
            for outcome in outcomes
        )
    )


def optimize_rule_order(
    rules: Sequence[FilterRule], sample_df: DataFrame
) -> list[RuleEstimate]:
    """Order rules by rejection rate per unit cost, using `profile_rules` output in column `trials`.

    Each rule is scored on the rows that pass the earlier rules, so redundant rules rank lower.
    Ties are broken by lower cost, then by input order.
    """
    trials = col("trials")
    durations = (
        F.sum(trials[i]["ended"] - trials[i]["began"]) for i in range(len(rules))
    )
    outcomes = (
        sample_df.groupBy(
            transform(trials, lambda trial: trial["rejects"]).alias("rejects")
        )
        .agg(count("*").alias("rows"), array(*durations).alias("times"))
        .collect()
    )
    row_counts = np.array([outcome.rows for outcome in outcomes], float)
    reject_mask = np.array([outcome.rejects for outcome in outcomes], bool).reshape(
        -1, len(rules)
    )
    elapsed_ns = np.array([outcome.times for outcome in outcomes], float).reshape(
        -1, len(rules)
    )
    costs = np.maximum(elapsed_ns.sum(axis=0) / max(row_counts.sum(), 1), 1)

    estimates, remaining = [], list(range(len(rules)))
    while remaining:
        reject_rates = row_counts @ reject_mask / max(row_counts.sum(), 1)
        best = max(remaining, key=lambda i: (reject_rates[i] / costs[i], -costs[i]))
        estimates.append(
            RuleEstimate(rules[best], float(costs[best]), float(reject_rates[best]))
        )
        remaining.remove(best)
        row_counts = row_counts * ~reject_mask[:, best]
    return estimates
