"""Additive Holt-Winters smoothing (Winters, Management Science, 1960), vectorized across series.

``values`` is a (time, series) array, ordered longest series first and right-padded with NaN.
``settings`` has one (alpha, beta, gamma) row per parameter set. A state's components are the
level, the trend and the seasonal terms in the order they will be applied.
"""

from collections.abc import Iterator
from itertools import islice, pairwise, product

import numpy as np

# Relative tolerance for treating squared errors as tied. Ties go to the earlier parameter set.
_TIE_TOLERANCE = 1e-9

# Number of time steps whose errors are held in memory during a fit, regardless of series length.
_STEPS_PER_BATCH = 32

# Refinement searches these grid offsets around the current best parameters, with shrinking steps.
_GRID_OFFSETS = np.array(list(product((0, -1, 1, -2, 2), repeat=3)))
_GRID_STEP_SIZES = 0.04 / 3.0 ** np.arange(5)


def heuristic_initial_state(values: np.ndarray, period: int) -> np.ndarray:
    """Estimate the classical (component, series) initial state from the first two seasons."""
    level = values[:period].mean(axis=0)
    next_level = values[period : 2 * period].mean(axis=0)
    return np.vstack([level, (next_level - level) / period, values[:period] - level])


def final_states(values: np.ndarray, settings: np.ndarray, period: int) -> np.ndarray:
    """Return the final (series, parameter set, component) states, initialized heuristically."""
    state = _repeat_per_params(heuristic_initial_state(values, period), settings)
    _run_smoothing(values, state, settings)
    return np.moveaxis(state, 0, -1)


def rolling_forecasts(
    values: np.ndarray, params: np.ndarray, period: int, horizon: int
) -> np.ndarray:
    """Forecast each value from a rolling origin that advances every ``horizon`` steps."""
    state = _repeat_per_params(heuristic_initial_state(values, period), params[None])
    updates = _one_step_errors(values, state, params[None])
    forecasts = np.empty_like(values)
    for time in range(len(values)):
        if time % horizon == 0:
            level, trend, *seasonals = state[:, :, 0].copy()
        forecasts[time] = (
            level + (time % horizon + 1) * trend + seasonals[time % period]
        )
        next(updates)
    return forecasts


def fit(
    values: np.ndarray, settings: np.ndarray, period: int
) -> tuple[np.ndarray, ...]:
    """Grid-search each series and return its best parameters, initial and final states, and SSE."""
    # Unstable parameter sets can overflow on very long series, in which case they are not selected.
    with np.errstate(over="ignore", invalid="ignore"):
        initial = _fit_initial_states(values, settings, period)
        final = initial.copy()
        sse = _run_smoothing(values, final, settings)
        tie_threshold = np.nanmin(sse, axis=1) * (1 + _TIE_TOLERANCE) + np.nansum(
            (_TIE_TOLERANCE * values) ** 2, axis=0
        )
    series = np.arange(len(sse))
    best = np.argmax(sse <= tie_threshold[:, None], axis=1)
    return (
        settings[best],
        initial[:, series, best].T,
        final[:, series, best].T,
        sse[series, best],
    )


def refined_fit(
    values: np.ndarray, settings: np.ndarray, period: int
) -> tuple[np.ndarray, ...]:
    """Run ``fit``, then refine each series' parameters to about three decimals by local search.

    The search enforces beta <= alpha <= 1 - gamma. The current best parameters remain a candidate,
    so the error never increases.
    """
    models = []
    for column, params in zip(values.T, fit(values, settings, period)[0]):
        series = column[np.isfinite(column), None]
        for step_size in _GRID_STEP_SIZES:
            model = fit(series, _neighboring_params(params, step_size), period)
            params = model[0][0]
        models.append(model)
    return tuple(map(np.concatenate, zip(*models)))


def _neighboring_params(params: np.ndarray, step_size: float) -> np.ndarray:
    alpha, beta, gamma = (params + step_size * _GRID_OFFSETS).clip(0, 1).T
    candidates = zip(alpha, np.minimum(beta, alpha), np.minimum(gamma, 1 - alpha))
    return np.array(list(dict.fromkeys(candidates)))


def _fit_initial_states(
    values: np.ndarray, settings: np.ndarray, period: int
) -> np.ndarray:
    """Solve for the (component, series, parameter set) initial states that minimize the SSE.

    For fixed parameters, the errors are linear in the initial state and the Jacobian does not
    depend on the data. This is therefore a linear least-squares problem in which series of equal
    length share a Gram matrix.
    """
    initial = _repeat_per_params(heuristic_initial_state(values, period), settings)
    # Shifting all seasonal terms is equivalent to shifting the level, so hold the last one fixed.
    n_free = period + 1
    basis_states = _repeat_per_params(np.eye(n_free + 1, n_free), settings)
    jacobian_iter = _one_step_errors(
        np.zeros((len(values), n_free)), basis_states, settings
    )
    error_iter = _one_step_errors(values, initial.copy(), settings)
    lengths = np.isfinite(values).sum(axis=0)
    gram, gradient = (
        np.zeros((len(settings), n_free, width)) for width in (n_free, len(lengths))
    )
    # A small ridge term keeps the Gram matrix invertible for unstable parameter sets.
    ridge = 1 + 1e-14 * np.eye(n_free)
    for start, end in pairwise(
        np.union1d(lengths, range(0, len(values), _STEPS_PER_BATCH))
    ):
        jacobian, errors = (
            _next_error_batch(steps, end - start)
            for steps in (jacobian_iter, error_iter)
        )
        gram += jacobian.mT @ jacobian
        gradient[:, :, : errors.shape[2]] += jacobian.mT @ errors
        if (finished := lengths == end).any():
            deltas = np.linalg.solve(gram * ridge, -gradient[:, :, finished])
            initial[:n_free, finished] += deltas.transpose(1, 2, 0)
    return initial


def _one_step_errors(
    values: np.ndarray, state: np.ndarray, settings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the (series, parameter set) one-step-ahead errors of the series active at each step.

    ``state`` has shape (component, series, parameter set) and is updated in place. The seasonal
    terms are not rotated.
    """
    alpha, beta, gamma = np.ascontiguousarray(settings.T)
    trend_gain, period = alpha * beta, len(state) - 2
    for time, n_active in enumerate(np.isfinite(values).sum(axis=1)):
        level = state[0, :n_active]
        trend = state[1, :n_active]
        seasonal = state[2 + time % period, :n_active]
        error = values[time, :n_active, None] - (level + trend + seasonal)
        level += trend + alpha * error
        trend += trend_gain * error
        seasonal += gamma * error
        yield error


def _run_smoothing(
    values: np.ndarray, state: np.ndarray, settings: np.ndarray
) -> np.ndarray:
    """Advance ``state`` in place to the end of each series and return the summed squared errors."""
    sse = np.zeros(state.shape[1:])
    for error in _one_step_errors(values, state, settings):
        sse[: len(error)] += error * error
    period = len(state) - 2
    lengths = np.isfinite(values).sum(axis=0)
    seasonal_order = (lengths + np.arange(period)[:, None]) % period
    state[2:] = np.take_along_axis(state[2:], seasonal_order[:, :, None], axis=0)
    return sse


def _repeat_per_params(state: np.ndarray, settings: np.ndarray) -> np.ndarray:
    return np.repeat(state[:, :, None], len(settings), axis=2)


def _next_error_batch(errors: Iterator[np.ndarray], n_steps: int) -> np.ndarray:
    """Return the errors for the next ``n_steps`` steps as a (parameter set, time, series) array."""
    return np.ascontiguousarray(
        np.array(list(islice(errors, n_steps))).transpose(2, 0, 1)
    )
