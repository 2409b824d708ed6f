"""Additive Holt-Winters models for any number of daily series.

``series`` is always a DataFrame from ``operators.series.collect_series_arrays``. Spark distributes
the series across the cluster; within a task, the recurrence is vectorized over each Arrow batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, size, try_element_at
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.functions.forecasts import forecast_at
from tillwatch.functions.numeric import array_mean
from tillwatch.functions.sql import to_column_map, literal
from tillwatch.kernels import smoothing


class SmoothingParams(NamedTuple):
    """Smoothing parameters for the level, trend and seasonal components."""

    alpha: float
    beta: float
    gamma: float


# The seasonal period, in observations. A model needs two full seasons.
WEEKLY_PERIOD = 7

DEFAULT_SMOOTHING = SmoothingParams(alpha=0.5, beta=0.1, gamma=0.2)


def _build_param_grid() -> list[SmoothingParams]:
    """Build a 0.1-step grid with beta <= alpha <= 1 - gamma, plus finer steps near common optima."""
    coarse_steps = range(0, 101, 10)
    percents = {
        (a, b, g)
        for a in coarse_steps
        for b in coarse_steps
        for g in coarse_steps
        if b <= a <= 100 - g
    }
    percents |= {(alpha, 0, 0) for alpha in range(0, 100, 4)}
    percents |= {(alpha, alpha, 0) for alpha in range(2, 10, 2)}
    return [
        SmoothingParams(a / 100, b / 100, min(g / 100, 1 - a / 100))
        for a, b, g in sorted(percents)
    ]


FIT_PARAM_GRID = _build_param_grid()

# Maximum states (to fit in the CPU cache) and maximum values per block of series.
_BLOCK_STATES, _BLOCK_VALUES = 12_000, 2_000_000

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_MODEL_TYPE = pa.struct(
    [
        *((name, pa.float64()) for name in SmoothingParams._fields),
        ("initial_state", _DOUBLE_ARRAY_TYPE),
        ("final_state", _DOUBLE_ARRAY_TYPE),
        ("sse", pa.float64()),
    ]
)


def fit_series_model(
    values_column: str,
    period: int = WEEKLY_PERIOD,
    param_grid: Sequence[SmoothingParams] = FIT_PARAM_GRID,
    refine: bool = False,
) -> Column:
    """Fit a least-squares model to each series, returning null if the series is too short.

    The result is a struct of ``alpha``, ``beta``, ``gamma``, ``initial_state``, ``final_state`` and
    ``sse``. A state is [level, trend, seasonals in order of use]. With ``refine``, the parameters
    may lie between grid points; computation is then not shared across series, so it is suitable
    only for a small number of them.
    """
    grid = np.array(param_grid, float)
    fit_fn = smoothing.refined_fit if refine else smoothing.fit

    def fit_block(block: np.ndarray) -> Iterable[tuple]:
        best_params, *model_fields = fit_fn(block, grid, period)
        return zip(*best_params.T, *model_fields)

    return _apply_per_series(values_column, fit_block, _MODEL_TYPE, period, len(grid))


def compute_final_states(
    values_column: str,
    param_grid: Sequence[SmoothingParams],
    period: int = WEEKLY_PERIOD,
) -> Column:
    """Compute the final state per parameter set with classical initialization; null for short series."""
    grid = np.array(param_grid, float)

    def smooth_block(block: np.ndarray) -> Iterable[list]:
        return smoothing.final_states(block, grid, period).tolist()

    return _apply_per_series(
        values_column, smooth_block, pa.list_(_DOUBLE_ARRAY_TYPE), period, len(grid)
    )


def compute_rolling_forecasts(
    values_column: str,
    horizon: int,
    params: SmoothingParams = DEFAULT_SMOOTHING,
    period: int = WEEKLY_PERIOD,
) -> Column:
    """Forecast each value, advancing the origin every ``horizon`` values; null for short series."""
    param_array = np.array(params, float)

    def forecast_block(block: np.ndarray) -> Iterable[np.ndarray]:
        forecasts = smoothing.rolling_forecasts(block, param_array, period, horizon)
        return (
            column[is_observed]
            for column, is_observed in zip(forecasts.T, np.isfinite(block.T))
        )

    return _apply_per_series(
        values_column, forecast_block, _DOUBLE_ARRAY_TYPE, period, 1
    )


def fit_models(
    series: DataFrame,
    keys: Sequence[str],
    period: int = WEEKLY_PERIOD,
    refine: bool = False,
) -> DataFrame:
    """Return each series' ``n_obs``, ``last_date`` and fitted model (null for short series)."""
    return series.withColumn(
        "model", fit_series_model("values", period, refine=refine)
    ).select(*keys, size("values").cast("long").alias("n_obs"), _last_date(), "model.*")


def smooth_series(
    series: DataFrame,
    keys: Sequence[str],
    params: SmoothingParams = DEFAULT_SMOOTHING,
    period: int = WEEKLY_PERIOD,
) -> DataFrame:
    """Return ``last_date`` and ``final_state`` under ``params`` for each sufficiently long series."""
    state = compute_final_states("values", [params], period)[0]
    return filter_by_min_length(series, period).select(
        *keys, _last_date(), state.alias("final_state")
    )


def forecast_ahead(models: DataFrame, horizon: int) -> DataFrame:
    """Expand each ``final_state`` row into one ``forecast`` per ``step`` from 1 to ``horizon``."""
    steps = models.withColumns(to_column_map(step=f"explode(sequence(1, {horizon:d}))"))
    return steps.withColumns(to_column_map(forecast=forecast_at("final_state", "step")))


def with_prediction_intervals(
    forecasts: DataFrame, coverage: float = 0.95, period: int = WEEKLY_PERIOD
) -> DataFrame:
    """Add ``lower`` and ``upper`` bounds to the forecasts of fitted models.

    Each future error propagates through the state to all later values, so variance grows with the
    step (Hyndman, Koehler, Ord and Snyder, "Forecasting with Exponential Smoothing", 2008, ch. 6).
    The bounds assume normal errors and a known model, so they are too narrow for short series.
    """
    # Degrees of freedom: three parameters, the level, the trend and all but one seasonal are estimated.
    residual_variance = f"sse / (n_obs - {period + 4})"
    error_weight = (
        f"IF(age = 0, 1, alpha * (1 + beta * age) + IF(age % {period} = 0, gamma, 0))"
    )
    variance_factor = f"aggregate(sequence(0, step - 1), 0D, (total, age) -> total + pow({error_weight}, 2))"
    margin = f"{literal(NormalDist().inv_cdf((1 + coverage) / 2))} * sqrt({residual_variance} * {variance_factor})"
    bounds = to_column_map(lower="forecast - margin", upper="forecast + margin")
    return (
        forecasts.withColumns(to_column_map(margin=margin))
        .withColumns(bounds)
        .drop("margin")
    )


def flag_forecast_errors(
    series: DataFrame,
    keys: Sequence[str],
    params: SmoothingParams = DEFAULT_SMOOTHING,
    period: int = WEEKLY_PERIOD,
    rmse_multiplier: float = 3.0,
    min_error: float = 0.01,
) -> DataFrame:
    """Return each ``date`` and ``value`` with its ``expected`` forecast, flagging large errors."""
    squared_errors = (
        "zip_with(values, forecasts, (value, expected) -> pow(value - expected, 2))"
    )
    exploded_days = expr(
        "inline(arrays_zip(dates, values, forecasts)) AS (date, value, expected)"
    )
    threshold = (
        f"greatest({literal(rmse_multiplier)} * rms_error, {literal(min_error)})"
    )
    return (
        filter_by_min_length(series, period)
        .withColumn("forecasts", compute_rolling_forecasts("values", 1, params, period))
        .withColumns(to_column_map(rms_error=f"sqrt({array_mean(squared_errors)})"))
        .select(*keys, exploded_days, "rms_error")
        .withColumns(to_column_map(is_alert=f"abs(value - expected) > {threshold}"))
    )


def filter_by_min_length(
    series: DataFrame, period: int = WEEKLY_PERIOD, values_column: str = "values"
) -> DataFrame:
    """Keep series with at least the two full seasons that a model needs."""
    return series.where(size(values_column) >= 2 * period)


def _last_date() -> Column:
    return try_element_at("dates", lit(-1)).alias("last_date")


def _apply_per_series(
    values_column: str,
    block_fn: Callable[[np.ndarray], Iterable],
    result_type: pa.DataType,
    period: int,
    grid_size: int,
) -> Column:
    """Apply ``block_fn``, which maps a (time, series) block to a result per series, to a column."""

    def apply(batch: pa.Array) -> pa.Array:
        results = [None] * len(batch)
        for indices, block in _iter_padded_blocks(
            batch, 2 * period, _BLOCK_STATES // grid_size
        ):
            for index, result in zip(indices, block_fn(block)):
                results[index] = result
        return pa.array(results, result_type)

    return arrow_udf(apply, from_arrow_type(result_type))(values_column)


def _iter_padded_blocks(
    batch: pa.ListArray, min_length: int, max_series: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, NaN-padded block) for series of at least ``min_length``, longest first."""
    lengths = batch.value_lengths().fill_null(0).to_numpy()
    flat_values = batch.flatten().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[
        : np.count_nonzero(lengths >= min_length)
    ]
    while len(remaining):
        max_length = lengths[remaining[0]]
        block_size = max(min(max_series, _BLOCK_VALUES // max_length), 1)
        indices = remaining[:block_size]
        remaining = remaining[block_size:]
        time_index = np.arange(max_length)[:, None]
        values = flat_values.take(offsets[indices] + time_index, mode="clip")
        yield indices, np.where(time_index < lengths[indices], values, np.nan)
