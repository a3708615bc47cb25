"""Fit one ARMA order to a batch of equal-length series by exact Gaussian maximum likelihood.

Unconstrained parameters are mapped to partial autocorrelations with tanh, so every candidate model
is stationary and invertible (Jones, 1980). Arrays have one series per row. Time and memory are
linear in the series length because the covariance matrix is never constructed.
"""

import numpy as np

MAX_STEPS = 100

_PARAMETER_LIMIT = 3.0
_FINITE_DIFFERENCE_STEP = 1e-6
# Reject models with a root this close to the unit circle, as their forecasts are unstable.
_ROOT_MARGIN = 1.01
# Number of perturbed models evaluated at once for the Jacobian: large enough to benefit from
# vectorisation, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 4096
# With this few active fits, compute Jacobians eagerly: a second call costs more than wasted work.
_SMALL_SEARCH_COUNT = 128


def fit_arma(
    values: np.ndarray,
    p: int,
    q: int,
    constant: bool,
    horizon: int,
    max_steps: int = MAX_STEPS,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series' log-likelihood, fitted values plus forecasts, and convergence flag.

    The log-likelihood is NaN for models with a root too close to the unit circle.
    """
    num_series, length = values.shape
    scale = np.abs(values).max(axis=1, keepdims=True).clip(1e-100)
    # Round off floating-point noise so the fit does not depend on upstream summation order.
    x = (values / scale).round(9)
    params, converged = _solve_least_squares(
        lambda trial_params, rows: _scaled_innovations(
            trial_params, x[rows], p, constant
        ),
        num_series,
        p + q,
        max_steps,
    )

    residuals, stddevs, forecasts = innovations(params, x, p, constant, horizon)
    predictions = np.hstack([x - stddevs * residuals, forecasts]) * scale

    variance = (residuals**2).mean(axis=1).clip(1e-24) * scale[:, 0] ** 2
    log_likelihood = -length / 2 * (np.log(2 * np.pi * variance) + 1) - np.log(
        stddevs
    ).sum(axis=1)
    is_stable = _has_stable_roots(params[:, :p]) & _has_stable_roots(params[:, p:])
    return np.where(is_stable, log_likelihood, np.nan), predictions, converged


def _compute_ar_weights_and_acf(
    params: np.ndarray, max_lag: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the AR weights and the autocorrelations at lags 0 to `max_lag`."""
    num_series, order = params.shape
    weights = np.empty((num_series, 0))
    residual_variance = np.ones(num_series)
    acf = np.ones((num_series, max(max_lag, order) + 1))
    for lag in range(1, acf.shape[1]):
        previous_acf = acf[:, lag - weights.shape[1] : lag]
        acf[:, lag] = np.einsum("ij,ij->i", weights[:, ::-1], previous_acf)
        if lag <= order:
            pacf = np.tanh(params[:, lag - 1])
            acf[:, lag] += pacf * residual_variance
            weights = np.column_stack(
                [weights - pacf[:, None] * weights[:, ::-1], pacf]
            )
            residual_variance = residual_variance * (1 - pacf**2)
    return weights, acf


def autocovariances(params: np.ndarray, p: int, num_lags: int) -> np.ndarray:
    """Compute ARMA autocovariances at lags 0 to `num_lags` - 1, up to a scale factor."""
    q = params.shape[1] - p
    ar_acf = _compute_ar_weights_and_acf(params[:, :p], num_lags + q)[1]
    ma_weights = np.column_stack(
        [np.ones(len(params)), -_compute_ar_weights_and_acf(params[:, p:], 0)[0]]
    )
    lags = np.arange(num_lags)
    covariances = sum(
        (ma_weights[:, abs(k) :] * ma_weights[:, : q + 1 - abs(k)]).sum(
            axis=1, keepdims=True
        )
        * ar_acf[:, np.abs(lags + k)]
        for k in range(-q, q + 1)
    )
    covariances[:, 0] += 1e-11  # Jitter keeps variances positive despite rounding error
    return covariances


def innovations(
    params: np.ndarray, x: np.ndarray, p: int, constant: bool, horizon: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return standardised innovations, their relative standard deviations, and forecasts.

    If `constant` is set, results use the maximum likelihood estimate of the mean.

    Each innovation updates future predictions through its covariances with those periods. Beyond
    the model order, predictions follow the AR recursion, so the state only needs a short window
    (Morf, Sidhu and Kailath, 1974). Up to three series are filtered together: an auxiliary series
    whose errors update the covariances, the input series, and a series of ones for the mean.
    """
    (num_series, length), state_size = x.shape, max(p, params.shape[1] - p) + 1
    ar_weights = _compute_ar_weights_and_acf(params[:, :p], 0)[0].T[::-1].copy()
    autocov = autocovariances(params, p, state_size + 1).T
    observed = np.empty((2 + constant, length, num_series)).swapaxes(0, 1)
    observed[:, 0], observed[:, 1], observed[:, 2:] = 0.0, x.T, 1.0
    state, next_state = np.zeros((2, state_size, *observed.shape[1:]))
    state[:, 0] = autocov[1:]

    covariances = autocov[:-1].copy()
    variances = np.empty((length, num_series))
    all_forecasts = np.empty((horizon, *observed.shape[1:]))
    for t in range(length + horizon):
        shifted_state = next_state[:-1]
        if t < length:
            errors = observed[t]
            errors -= state[0]
            scaled_errors = errors / np.maximum(covariances[0], 1e-12, out=variances[t])
            np.multiply(scaled_errors, covariances[1:, None], out=shifted_state)
            shifted_state += state[1:]
            covariances += scaled_errors[0] * state[:, 0]
        else:
            all_forecasts[t - length], shifted_state[:] = state[0], state[1:]
        if p:
            np.einsum("ln,lsn->sn", ar_weights, shifted_state[-p:], out=next_state[-1])
        state, next_state = next_state, state

    stddevs = np.sqrt(variances, out=variances)
    observed[:, 1:] /= stddevs[:, None]
    scratch = observed[:, 0]
    residuals = observed[:, 1]
    forecasts = all_forecasts[:, 1]
    if constant:
        filtered_ones = observed[:, 2]
        mean = np.multiply(residuals, filtered_ones, out=scratch).sum(axis=0)
        mean /= np.multiply(filtered_ones, filtered_ones, out=scratch).sum(axis=0)
        residuals -= np.multiply(mean, filtered_ones, out=scratch)
        forecasts += mean * (1 - all_forecasts[:, 2])
    return residuals.T, stddevs.T, forecasts.T


def _scaled_innovations(params: np.ndarray, x: np.ndarray, p: int, constant: bool):
    """Return residuals scaled so that least squares maximises the likelihood (Ansley, 1979)."""
    residuals, stddevs, _ = innovations(params, x, p, constant)
    geometric_mean = np.exp(np.log(stddevs, out=stddevs).mean(axis=1, keepdims=True))
    return np.multiply(residuals, geometric_mean, out=stddevs)


def _solve_least_squares(
    residual_fn, num_series: int, num_params: int, max_steps: int
) -> tuple[np.ndarray, ...]:
    """Run batched Levenberg-Marquardt on `residual_fn(params, rows)`, starting from white noise.

    The Jacobian costs one evaluation per parameter, so it is updated only for unconverged fits
    after an accepted step. It is cached as normal equations and reused after a rejected step.
    """
    params = np.zeros((num_series, num_params))
    damping = np.full(num_series, 0.1)
    if not num_params:
        return params, np.ones(num_series, bool)
    active_rows, perturbations = np.arange(num_series), np.vstack(
        [np.zeros(num_params), _FINITE_DIFFERENCE_STEP * np.eye(num_params)]
    )
    hessian = np.empty((num_series, num_params, num_params))
    gradient = np.empty((num_series, num_params, 1))

    def evaluate_offsets(
        points: np.ndarray, rows: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        offset_points = (points[:, None] + offsets).reshape(-1, num_params)
        return residual_fn(offset_points, rows.repeat(len(offsets))).reshape(
            len(rows), len(offsets), -1
        )

    def evaluate_active(points: np.ndarray) -> np.ndarray:
        return evaluate_offsets(
            points,
            active_rows,
            (
                perturbations
                if len(active_rows) <= _SMALL_SEARCH_COUNT
                else perturbations[:1]
            ),
        )

    def update_normal_equations(evaluations: np.ndarray, indices: np.ndarray) -> None:
        for start in range(0, len(indices), _CHUNK_SIZE // num_params):
            chunk = indices[start : start + _CHUNK_SIZE // num_params]
            rows = active_rows[chunk]
            baseline = evaluations[chunk, :1]
            perturbed = evaluations[chunk, 1:]
            if not perturbed.size:
                perturbed = evaluate_offsets(params[rows], rows, perturbations[1:])
            perturbed -= baseline
            jacobian_t = np.divide(perturbed, _FINITE_DIFFERENCE_STEP, out=perturbed)
            hessian[rows], gradient[rows] = (
                jacobian_t @ jacobian_t.mT,
                jacobian_t @ baseline.mT,
            )

    trial_residuals = evaluate_active(params)
    update_normal_equations(trial_residuals, active_rows)
    residuals = trial_residuals[:, 0]
    for _ in range(max_steps):
        sse = (residuals**2).sum(axis=1) + 1e-24
        ridge = (damping[active_rows] * sse)[:, None, None] * np.eye(num_params)
        step = np.linalg.solve(hessian[active_rows] + ridge, gradient[active_rows])
        trial_params = (params[active_rows] - step[:, :, 0]).clip(
            -_PARAMETER_LIMIT, _PARAMETER_LIMIT
        )

        trial_residuals = evaluate_active(trial_params)
        improvement = 1 - ((trial_residuals[:, 0] ** 2).sum(axis=1) + 1e-24) / sse
        accepted = improvement > 0
        unconverged = np.abs(improvement) > 1e-5
        params[active_rows[accepted]], residuals[accepted] = (
            trial_params[accepted],
            trial_residuals[accepted, 0],
        )
        damping[active_rows] = (
            damping[active_rows] * np.where(accepted, 0.4, 6.0)
        ).clip(1e-8)
        update_normal_equations(trial_residuals, np.flatnonzero(accepted & unconverged))
        active_rows, residuals = active_rows[unconverged], residuals[unconverged]
        if not len(active_rows):
            break
    return params, ~np.isin(np.arange(num_series), active_rows)


def _has_stable_roots(params: np.ndarray) -> np.ndarray:
    num_series, order = params.shape
    companion_matrices = np.tile(np.eye(order, k=-1), (num_series, 1, 1))
    companion_matrices[:, :1] = _compute_ar_weights_and_acf(params, 0)[0][:, None]
    return (
        np.abs(np.linalg.eigvals(companion_matrices)).max(axis=1, initial=0.0)
        * _ROOT_MARGIN
        < 1
    )
