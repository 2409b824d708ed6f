"""SQL expressions for forecasts and error metrics over arrays that each hold one time series."""

from tillwatch.functions.numeric import array_mean
from tillwatch.functions.sql import Sql, literal

# Amounts that cancel out leave floating-point error, so smaller magnitudes are treated as 0.
ZERO_TOLERANCE = 1e-6

# Denominator used when the actual is 0, which makes the percentage error very large but finite.
MIN_DENOMINATOR = 2.0**-52


def forecast_at(state: Sql, step: Sql) -> Sql:
    """Forecast ``step`` observations ahead from a state array [level, trend, next seasonal, ...]."""
    seasonal = f"get({state}, 2 + ({step} - 1) % (size({state}) - 2))"
    return f"({state}[0] + ({step}) * {state}[1] + {seasonal})"


def forecast_array(state: Sql, actuals: Sql) -> Sql:
    """Return an array with one forecast for each actual that follows the state."""
    return f"transform({actuals}, (_, i) -> {forecast_at(state, 'i + 1')})"


def trailing_mean(values: Sql, end: Sql, window_size: int) -> Sql:
    """Average up to ``window_size`` values ending at 1-based index ``end``; null if ``end`` is 0."""
    length = f"least({end}, {window_size})"
    return array_mean(f"slice({values}, {end} - {length} + 1, {length})")


def percentage_error(actual: Sql, forecast: Sql) -> Sql:
    """Return the absolute error as a fraction of the actual."""
    actual, forecast = (
        f"IF(abs({x}) < {literal(ZERO_TOLERANCE)}, 0, {x})" for x in (actual, forecast)
    )
    return f"(abs({actual} - {forecast}) / greatest(abs({actual}), {literal(MIN_DENOMINATOR)}))"


def mape(actuals: Sql, forecasts: Sql) -> Sql:
    """Return the mean absolute percentage error as a fraction, or null if any forecast is null."""
    return array_mean(
        f"zip_with({actuals}, {forecasts}, (a, f) -> {percentage_error('a', 'f')})"
    )


def constant_forecast_mape(actuals: Sql, forecast: Sql) -> Sql:
    """Return the MAPE of a constant forecast against all actuals."""
    return mape(actuals, f"array_repeat({forecast}, size({actuals}))")


def improvement_pct(baseline_error: Sql, model_error: Sql) -> Sql:
    """Return the percentage error reduction over the baseline, or null if its error is 0."""
    return f"try_divide(100 * ({baseline_error} - {model_error}), {baseline_error})"
