"""Regression term selection: stepwise search by AIC and backward elimination by significance."""

from collections.abc import Callable, Collection
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tallyforge.models.design import Levels
from tallyforge.models.fit import (
    RegressionFit,
    Regression,
    Terms,
    argmax_with_tolerance,
)
from tallyforge.sources.tables import small_table


class SelectionStep(NamedTuple):
    """One step of a stepwise search, with the term count and AIC of the resulting model."""

    action: str  # 'start', 'drop' or 'add'
    term: str | None
    term_count: int
    aic: float


class EliminationResult(NamedTuple):
    """The outcome of backward elimination for a term, and the last fit that included it."""

    term: str
    dropped_at: int | None
    reason: str | None
    fit: RegressionFit

    def figures(self) -> tuple[float, float, float]:
        """Return the term's estimate, test statistic and VIF from `fit`."""
        i = self.fit.terms.index(self.term)
        return (
            self.fit.estimates[i + 1],
            self.fit.statistics[i + 1],
            self.fit.inflation[i],
        )


# Takes a fit and returns the index of the term to drop and the reason, or None to stop.
EliminationRule = Callable[[RegressionFit], tuple[int, str] | None]


def stepwise_aic(
    regression: Regression, terms: Terms | None = None
) -> tuple[RegressionFit, list[SelectionStep]]:
    """Greedily add or drop terms until AIC stops improving, starting from all terms by default."""
    fit = regression.fit(terms)
    steps = [SelectionStep("start", None, len(fit.terms), fit.aic)]
    visited = {hash(fit.terms)}
    while regression.terms:
        best = regression.best_neighbour(fit.terms)
        if hash(best.terms) in visited or not best.aic < fit.aic:
            break
        (term,) = set(best.terms) ^ set(fit.terms)
        steps.append(
            SelectionStep(
                "drop" if term in fit.terms else "add", term, len(best.terms), best.aic
            )
        )
        visited.add(hash(best.terms))
        fit = best
    return fit, steps


def select_levels_by_aic(
    levels: Levels, compute_aic: Callable[[Levels], float]
) -> Levels:
    """Return `levels` without the wide categories whose removal lowers the full model's AIC.

    Each is kept or dropped as a whole because it has too many levels to test individually.
    """
    best_aic = compute_aic(levels) if levels.wide else None
    for name in levels.wide:
        if (aic := compute_aic(levels.without(name))) < best_aic:
            levels, best_aic = levels.without(name), aic
    return levels


def steps_table(spark: SparkSession, steps: list[SelectionStep]) -> DataFrame:
    """Return one row per selection step, with the resulting term count and AIC."""
    return small_table(
        spark,
        ((step_no, *step) for step_no, step in enumerate(steps)),
        "step_no int, action string, term string, term_count int, aic double",
    )


def prune_terms(
    regression: Regression, rule: EliminationRule, terms: Terms | None = None
) -> RegressionFit:
    """Drop one term and refit until `rule` returns None, starting from all terms by default."""
    fit = regression.fit(terms)
    while fit.terms and (decision := rule(fit)):
        fit = regression.fit(fit.terms[: decision[0]] + fit.terms[decision[0] + 1 :])
    return fit


def run_backward_elimination(
    regression: Regression, rule: EliminationRule
) -> tuple[RegressionFit, list[EliminationResult]]:
    """Run `prune_terms` on all terms and return the final fit and each term's outcome."""
    results = []

    def apply_and_record(fit: RegressionFit) -> tuple[int, str] | None:
        if decision := rule(fit):
            results.append(
                EliminationResult(
                    fit.terms[decision[0]], len(results) + 1, decision[1], fit
                )
            )
        return decision

    fit = prune_terms(regression, apply_and_record)
    return fit, results + [
        EliminationResult(term, None, None, fit) for term in fit.terms
    ]


def p_value_first_rule(
    max_p_value: float, max_inflation: float, among: Collection[str] | None = None
) -> EliminationRule:
    """Build a rule that eliminates terms by p-value first, then by VIF.

    The rule drops the least significant term if its p-value is at least `max_p_value`, otherwise
    the term with the highest VIF above `max_inflation`. If `among` is given, only those terms can
    be dropped.
    """

    def rule(fit: RegressionFit) -> tuple[int, str] | None:
        eligible = among is None or [term in among for term in fit.terms]
        abs_stats = np.where(eligible, np.abs(fit.statistics[1:]), np.nan)
        if (
            fit.p_value(
                abs_stats[least_significant := argmax_with_tolerance(-abs_stats)]
            )
            >= max_p_value
        ):
            return least_significant, "p_value"
        if ((vifs := np.where(eligible, fit.inflation, 0)) > max_inflation).any():
            return argmax_with_tolerance(vifs), "vif"
        return None

    return rule


def vif_first_rule(max_p_value: float, max_inflation: float) -> EliminationRule:
    """Build a rule that eliminates only insignificant terms, by VIF first, then by p-value.

    Among terms with a p-value of at least `max_p_value`, the rule drops the one with the highest
    VIF if that exceeds `max_inflation`, otherwise the least significant.
    """

    def rule(fit: RegressionFit) -> tuple[int, str] | None:
        insignificant = fit.p_values[1:] >= max_p_value
        if (fit.inflation[insignificant] > max_inflation).any():
            return (
                argmax_with_tolerance(np.where(insignificant, fit.inflation, 0)),
                "vif",
            )
        if insignificant.any():
            return argmax_with_tolerance(-np.abs(fit.statistics[1:])), "p_value"
        return None

    return rule
