"""Brute-force reference implementations of the library's statistics, from textbook definitions."""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd


class Regression(NamedTuple):
    estimates: np.ndarray
    std_errors: np.ndarray
    p_values: np.ndarray
    inflation: np.ndarray
    aic: float
    r_squared: float = math.nan
    adjusted_r_squared: float = math.nan

    @property
    def statistics(self) -> np.ndarray:
        return self.estimates / self.std_errors


def with_intercept(x: pd.DataFrame | np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), np.asarray(x, float)])


def unexplained_variance_ratio(x: pd.DataFrame, y: pd.Series) -> float:
    design = with_intercept(x)
    y = np.asarray(y, float)
    return np.var(y - design @ np.linalg.lstsq(design, y)[0]) / np.var(y)


def least_squares(x: pd.DataFrame, y: pd.Series) -> Regression:
    pseudoinverse = np.linalg.pinv(with_intercept(x))
    n_rows = len(y)
    y = np.asarray(y, float)
    dof = n_rows - len(pseudoinverse)
    unexplained_ratio = unexplained_variance_ratio(x, y)
    rss = unexplained_ratio * np.var(y) * n_rows
    estimates = pseudoinverse @ y
    std_errors = np.sqrt(np.diag(pseudoinverse @ pseudoinverse.T) * rss / dof)
    return Regression(
        estimates,
        std_errors,
        np.array([student_tail(t, dof) for t in estimates / std_errors]),
        np.array(
            [
                1 / unexplained_variance_ratio(x.drop(columns=name), x[name])
                for name in x
            ]
        ),
        n_rows * math.log(rss / n_rows) + 2 * len(pseudoinverse),
        1 - unexplained_ratio,
        1 - unexplained_ratio * (n_rows - 1) / dof,
    )


def logistic(x: pd.DataFrame, y: pd.Series) -> Regression:
    design = with_intercept(x)
    y = np.asarray(y, float)
    estimates = np.zeros(design.shape[1])
    for _ in range(25):
        prob = 1 / (1 + np.exp(-design @ estimates))
        covariance = np.linalg.inv(design.T * (prob * (1 - prob)) @ design)
        estimates = estimates + covariance @ design.T @ (y - prob)
    std_errors = np.sqrt(np.diag(covariance))
    return Regression(
        estimates,
        std_errors,
        np.array([math.erfc(abs(z) / math.sqrt(2)) for z in estimates / std_errors]),
        np.diag(np.linalg.inv((covariance / np.outer(std_errors, std_errors))[1:, 1:])),
        -2 * np.log(np.where(y == 1, prob, 1 - prob)).sum() + 2 * len(estimates),
    )


def ridge_logistic(x: pd.DataFrame, y: pd.Series, penalty: float) -> np.ndarray:
    """Return the coefficients minimising deviance plus `penalty` times the sum of squared slopes."""
    design = with_intercept(x)
    y = np.asarray(y, float)
    estimates = np.zeros(design.shape[1])
    ridge = np.diag([0] + [penalty] * x.shape[1])
    for _ in range(15):
        prob = 1 / (1 + np.exp(-design @ estimates))
        hessian = design.T * (prob * (1 - prob)) @ design + ridge
        estimates += np.linalg.solve(hessian, design.T @ (y - prob) - ridge @ estimates)
    return estimates


def stepwise(fit: Callable, x: pd.DataFrame, y: pd.Series) -> list[tuple]:
    """Run stepwise selection by AIC, refitting every candidate model at each step.

    Return rows of (step number, action, term, term count, AIC).
    """
    selected = list(x)
    steps = [(0, "start", None, len(selected), fit(x, y).aic)]
    while True:
        candidates = {
            term: [name for name in x if (name in selected) != (name == term)]
            for term in x
        }
        aics = {term: fit(x[terms], y).aic for term, terms in candidates.items()}
        best_term = min(aics, key=aics.get)
        if aics[best_term] >= steps[-1][-1]:
            return steps
        action, selected = "drop" if best_term in selected else "add", candidates[
            best_term
        ]
        steps.append((len(steps), action, best_term, len(selected), aics[best_term]))


def _integrate(
    density: Callable[[np.ndarray], np.ndarray], low: float, high: float
) -> float:
    nodes, weights = _GAUSS_LEGENDRE
    return (high - low) / 2 * weights @ density(low + (high - low) * (nodes + 1) / 2)


_GAUSS_LEGENDRE = np.polynomial.legendre.leggauss(400)


def student_tail(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value by integrating with a tangent substitution."""

    def density(angle: np.ndarray) -> np.ndarray:
        return np.cos(angle) ** (dof - 1)

    start = math.atan(abs(t) / math.sqrt(dof))
    return _integrate(density, start, math.pi / 2) / _integrate(density, 0, math.pi / 2)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail chi-squared probability by integrating the chi density."""

    def density(root: np.ndarray) -> np.ndarray:
        return root ** (dof - 1) * np.exp(-(root**2) / 2)

    start = math.sqrt(statistic)
    return _integrate(density, start, start + 30) / _integrate(density, 0, 30)


def smooth(y: np.ndarray, half_width: int = 1) -> np.ndarray:
    means = list(pd.Series(y).rolling(2 * half_width + 1).mean().dropna())
    for _ in range(half_width):
        means = [2 * means[0] - means[1], *means, 2 * means[-1] - means[-2]]
    return np.array(means)


def seasonal_trend(y: np.ndarray, horizon: int = 0, half_width: int = 1) -> np.ndarray:
    t = np.arange(1.0, len(y) + horizon + 1)
    terms = np.column_stack(
        [t**k * w for k in range(3) for w in (1, np.sin(t / 2), np.cos(t / 2))]
    )
    return terms @ np.linalg.lstsq(terms[: len(y)], smooth(y, half_width))[0]


def autocovariances(y: np.ndarray) -> np.ndarray:
    return np.correlate(y - y.mean(), y - y.mean(), "full")[len(y) - 1 :] / len(y)


def yule_walker(y: np.ndarray, order: int) -> tuple[np.ndarray, float]:
    covariances = autocovariances(y)
    lags = np.arange(order)
    coefs = np.linalg.solve(
        covariances[abs(lags[:, None] - lags)], covariances[lags + 1]
    )
    return coefs, covariances[0] - coefs @ covariances[lags + 1]


def autoregression(y: np.ndarray, horizon: int) -> tuple[int, int, list[float | None]]:
    """Return the differencing order, AR order and predictions for all periods up to the horizon."""
    diff_order = int(np.var(np.diff(y)) < np.var(y))
    x = np.diff(y, diff_order)
    order = min(range(6), key=lambda p: len(x) * math.log(yule_walker(x, p)[1]) + 2 * p)
    coefs = yule_walker(x, order)[0]
    history = list(y)
    predictions = [None] * (order + diff_order)
    for period in range(len(predictions), len(y) + horizon):
        lagged = np.diff(history[:period], diff_order)[::-1][:order] - x.mean()
        predictions.append(x.mean() + coefs @ lagged + diff_order * history[period - 1])
        if period >= len(y):
            history.append(predictions[-1])
    return diff_order, order, predictions


def dickey_fuller(y: np.ndarray, lags: int = 3) -> float:
    level = pd.Series(y)
    lagged_diffs = {
        f"change_{lag}": level.diff().shift(lag) for lag in range(1, lags + 1)
    }
    x = pd.DataFrame(
        {"level": level.shift(), "time": level.index, **lagged_diffs}
    ).dropna()
    return least_squares(x, level.diff()[x.index]).statistics[1]


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def components(nodes: Sequence, edges: Sequence[tuple]) -> dict[object, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def spelling_groups(
    frequencies: Mapping[str, int], is_match: Callable[[str, str], bool]
) -> list:
    """Return rows of (spelling, frequency, canonical spelling, cluster size, cluster diameter)."""
    edges = [pair for pair in combinations(sorted(frequencies), 2) if is_match(*pair)]
    return _build_group_rows(frequencies, components(list(frequencies), edges))


def complete_linkage_groups(frequencies: Mapping[str, int], max_edits: int) -> list:
    """Like `spelling_groups`, but with complete linkage, scanning all distances for each merge."""
    words = sorted(frequencies)
    distances = np.array(
        [[edit_distance(a, b) or np.inf for b in words] for a in words]
    )
    edges = []
    while distances.min() <= max_edits:
        target, source = np.unravel_index(distances.argmin(), distances.shape)
        edges.append((words[target], words[source]))
        distances[target] = distances[:, target] = np.maximum(
            distances[target], distances[source]
        )
        distances[source] = distances[:, source] = np.inf
    return _build_group_rows(frequencies, components(words, edges))


def _build_group_rows(frequencies: Mapping[str, int], cluster_by_word: dict) -> list:
    stats = {
        cluster: (
            Counter({word: frequencies[word] for word in sorted(cluster)}).most_common(
                1
            )[0][0],
            len(cluster),
            max((edit_distance(*pair) for pair in combinations(cluster, 2)), default=0),
        )
        for cluster in set(cluster_by_word.values())
    }
    return [
        (word, frequencies[word], *stats[cluster_by_word[word]])
        for word in sorted(frequencies)
    ]


def area_under_roc(actual: pd.Series, score: pd.Series) -> float:
    positives = actual.sum()
    negatives = (1 - actual).sum()
    u_statistic = score.rank()[actual == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / negatives
