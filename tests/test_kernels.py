"""Property-based tests for the NumPy kernels. These run without Spark."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tillwatch.kernels import smoothing
from tillwatch.operators.holt_winters import FIT_PARAM_GRID

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

SEEDS = st.integers(0, 2**32)
FRACTIONS = st.floats(0, 1)
SERIES = st.lists(st.floats(-1e6, 1e6), min_size=14, max_size=40)


def make_rngs(seed: int, count: int) -> list[np.random.Generator]:
    return [np.random.default_rng((seed, i)) for i in range(count)]


@deterministic_settings
@given(
    st.lists(SERIES, min_size=1, max_size=4), st.tuples(FRACTIONS, FRACTIONS, FRACTIONS)
)
def test_batched_smoothing_matches_per_series_reference(series, params):
    series = sorted(series, key=len, reverse=True)
    batch = np.full((len(series[0]), len(series)), np.nan)
    for column, values in enumerate(series):
        batch[: len(values), column] = values
    states = smoothing.final_states(batch, np.array([params]), 7)

    for values, initial_state, [state] in zip(
        series, smoothing.heuristic_initial_state(batch, 7).T, states
    ):
        expected = pytest.approx(
            brute_force.run_holt_winters(values, initial_state, *params)[1], abs=1e-5
        )
        assert list(state) == expected


@pytest.mark.parametrize(
    "setting", [(0.35, 0.05, 0.15), (0.07, 0.03, 0.04), (0.85, 0.25, 0.14)]
)
def test_refined_fit_improves_on_grid_search_and_is_locally_optimal(setting):
    state = [100, 0.1, 5, -3, 8, 0, -6, 1, -5]
    values = []
    for noise in np.random.default_rng(0).normal(size=400):
        values.append(sum(state[:3]) + noise)
        _, state = brute_force.run_holt_winters(values[-1:], state, *setting)
    batch = np.column_stack([values, values[:200] + [np.nan] * 200])
    grid = np.array(FIT_PARAM_GRID)
    best_params, initial_states, _, sse = smoothing.refined_fit(batch, grid, 7)

    grid_sse = smoothing.fit(batch, grid, 7)[3]
    assert sse[0] < grid_sse[0] and sse[1] <= grid_sse[1] * (1 + 1e-12)
    errors, _ = brute_force.run_holt_winters(
        values[:200], initial_states[1], *best_params[1]
    )
    assert sse[1] == pytest.approx(np.dot(errors, errors))
    nearby_params = best_params[0] + np.random.default_rng(1).uniform(
        -0.02, 0.02, (300, 3)
    )
    valid_params = [
        (a, b, g)
        for a, b, g in [*best_params, *nearby_params]
        if 0 <= b <= a and 0 <= g <= 1 - a
    ]
    assert np.array_equal(valid_params[:2], best_params)
    assert sse[0] <= smoothing.fit(batch, np.array(valid_params), 7)[3][0] * (1 + 1e-5)
