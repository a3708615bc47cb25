"""Tail probabilities and confidence intervals for model summary statistics."""

import math
from itertools import count


def two_sided_p_value(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value, or the normal p-value if `dof` is infinite."""
    if math.isnan(t) or dof <= 0:
        return math.nan
    if dof > 1e6:
        # Wallace's normal approximation; its error is O(1 / dof ** 2).
        if math.isfinite(dof):
            t = math.sqrt((dof - 0.5) * math.log1p(t * t / dof))
        return math.erfc(abs(t) / math.sqrt(2))
    return _regularised_incomplete_beta(
        dof / (dof + t * t), t * t / (dof + t * t), dof / 2, 0.5
    )


def binomial_upper_tail(successes: int, trials: int, success_prob: float) -> float:
    """Return P(X >= successes) for X ~ Binomial(trials, success_prob)."""
    if not 0 < successes <= trials:
        return float(successes <= 0)
    return _regularised_incomplete_beta(
        success_prob, 1 - success_prob, successes, trials - successes + 1
    )


def clopper_pearson_interval(
    successes: int, trials: int, confidence: float = 0.95
) -> tuple[float, float]:
    """Return the two-sided Clopper-Pearson confidence interval for the success probability."""

    def invert_upper_tail(tail_prob: float, min_successes: int) -> float:
        low, high = 0.0, 1.0
        while low < (middle := (low + high) / 2) < high:
            too_low = binomial_upper_tail(min_successes, trials, middle) < tail_prob
            low, high = (middle, high) if too_low else (low, middle)
        return middle

    half_alpha = (1 - confidence) / 2
    return invert_upper_tail(half_alpha, successes), invert_upper_tail(
        1 - half_alpha, successes + 1
    )


def _regularised_incomplete_beta(
    x: float, one_minus_x: float, a: float, b: float
) -> float:
    """Evaluate I_x(a, b). `one_minus_x` is passed separately to avoid rounding error."""
    if x < (a + 1) / (a + b + 2):
        return _beta_lower_tail(x, a, b)
    return 1 - _beta_lower_tail(one_minus_x, b, a)


def _beta_lower_tail(x: float, a: float, b: float) -> float:
    """Evaluate the beta CDF using Lentz's method.

    Intended for x below the mean, where the continued fraction converges.
    """
    if x == 0:
        return 0.0
    fraction, c, d = 1.0, 1.0, 0.0
    for m in count():
        previous = fraction
        for term in (
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)),
            (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)),
        ):
            c, d = 1 + term / c, 1 / (1 + term * d)
            fraction *= c * d
        if not abs(fraction / previous - 1) > 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / (a * fraction)
