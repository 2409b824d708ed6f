"""Holdout forecast accuracy for Holt-Winters and the naive baseline.

``series_df`` is always the output of ``operators.series.collect_series_arrays``.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.functions.forecasts import (
    constant_forecast_mape,
    forecast_at,
    forecast_array,
    improvement_pct,
    mape,
    percentage_error,
    trailing_mean,
)
from tillwatch.functions.sql import to_column_map, to_aliased_columns
from tillwatch.operators.holt_winters import (
    DEFAULT_SMOOTHING,
    WEEKLY_PERIOD,
    SmoothingParams,
    compute_final_states,
    fit_series_model,
    filter_by_min_length,
    compute_rolling_forecasts,
)
from tillwatch.operators.series import BASELINE_DAYS, TRAIN_FRACTION, train_size_expr
from tillwatch.scratch import materialize
from tillwatch.skew.windows import exact_median


def baseline_backtest(
    series_df: DataFrame, keys: Sequence[str], train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Forecast all test values with the trailing mean of the training set and compute the MAPE."""
    return _with_baseline(_train_test_split(series_df, train_fraction)).select(
        *keys, "n_train", "n_test", "baseline_forecast", "baseline_mape"
    )


def model_backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    period: int = WEEKLY_PERIOD,
    refine: bool = False,
) -> DataFrame:
    """Fit on the training values, forecast all test values, and compare with the baseline."""
    model_mape = mape("test", forecast_array("model.final_state", "test"))
    metric_cols = ["baseline_mape", "model_mape", "improvement_pct"]
    model_cols = [
        f"model.{name}" for name in (*SmoothingParams._fields, "initial_state")
    ]
    return (
        _with_baseline(_train_test_split(series_df, train_fraction))
        .withColumn("model", fit_series_model("train", period, refine=refine))
        .withColumns(to_column_map(model_mape=model_mape))
        .withColumns(
            to_column_map(
                improvement_pct=improvement_pct("baseline_mape", "model_mape")
            )
        )
        .select(*keys, "n_train", "n_test", *metric_cols, *model_cols)
    )


def held_out_forecasts(
    series_df: DataFrame,
    keys: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    period: int = WEEKLY_PERIOD,
    refine: bool = False,
) -> DataFrame:
    """Return each test date's ``actual`` and both forecasts, which ``model_backtest`` aggregates."""
    daily_cols = to_aliased_columns(
        date="dates[size(train) + index]",
        step="index + 1",
        actual="actual",
        baseline_forecast="baseline_forecast",
        model_forecast=forecast_at("model.final_state", "index + 1"),
    )
    return (
        _with_baseline(_train_test_split(series_df, train_fraction))
        .withColumn("model", fit_series_model("train", period, refine=refine))
        .selectExpr("*", "posexplode(test) AS (index, actual)")
        .select(*keys, *daily_cols)
    )


def rolling_origin_backtest(
    series_df: DataFrame,
    keys: Sequence[str],
    params: SmoothingParams = DEFAULT_SMOOTHING,
    period: int = WEEKLY_PERIOD,
) -> DataFrame:
    """Compute baseline and model MAPE over the season following each forecast origin.

    Origins fall at the end of every season after the first. One pass over a series covers them all.
    """
    origins = f"sequence({2 * period}, size(values) - {period}, {period})"
    actuals, forecasts = (
        f"slice({column}, origin + 1, {period})" for column in ("values", "forecasts")
    )
    result_cols = to_aliased_columns(
        origin="bigint(origin)",
        origin_date="element_at(dates, origin)",
        baseline_mape=constant_forecast_mape(
            actuals, trailing_mean("values", "origin", BASELINE_DAYS)
        ),
        model_mape=mape(actuals, forecasts),
    )
    return (
        series_df.filter(f"size(values) >= {3 * period}")
        .withColumn(
            "forecasts", compute_rolling_forecasts("values", period, params, period)
        )
        .withColumns(to_column_map(origin=f"explode({origins})"))
        .select(*keys, *result_cols)
    )


def holdout_errors_by_params(
    series_df: DataFrame,
    keys: Sequence[str],
    param_grid: Sequence[SmoothingParams],
    train_fraction: float = TRAIN_FRACTION,
    period: int = WEEKLY_PERIOD,
) -> DataFrame:
    """Compute the holdout ``mape`` and ``mae`` for each series and parameter set.

    The ``setting`` column is an index into ``param_grid``. Series that are too short are skipped.
    """
    forecast = forecast_at("state", "index + 1")
    metric_cols = to_aliased_columns(
        mape=f"avg({percentage_error('actual', forecast)})",
        mae=f"avg(abs(actual - {forecast}))",
    )
    return (
        filter_by_min_length(
            _train_test_split(series_df, train_fraction), period, "train"
        )
        .withColumn("states", compute_final_states("train", param_grid, period))
        # With plain posexplode, Spark would compute the states twice, once for an emptiness check.
        .selectExpr("*", "posexplode_outer(states) AS (setting, state)")
        .selectExpr("*", "posexplode(test) AS (index, actual)")
        .groupBy(*keys, "setting")
        .agg(*metric_cols)
    )


def compare_smoothing_params(
    series_df: DataFrame,
    keys: Sequence[str],
    param_grid: Sequence[SmoothingParams],
    train_fraction: float = TRAIN_FRACTION,
    period: int = WEEKLY_PERIOD,
) -> DataFrame:
    """Compute the median MAPE and mean MAE across all series for each parameter set."""
    series_errors_df = holdout_errors_by_params(
        series_df, keys, param_grid, train_fraction, period
    )
    errors_df = materialize(series_errors_df.drop(*keys), "errors")
    means_df = errors_df.groupBy("setting").agg(
        *to_aliased_columns(n="count(*)", mean_mae="avg(mae)")
    )
    params_df = series_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [{"setting": i, **params._asdict()} for i, params in enumerate(param_grid)]
        )
    )
    metric_cols = ["zeroifnull(n) AS n_series", "median AS median_mape", "mean_mae"]
    return (
        params_df.join(means_df, "setting", "left")
        .join(exact_median(errors_df, ["setting"], "mape"), "setting", "left")
        .selectExpr(*SmoothingParams._fields, *metric_cols)
    )


def _train_test_split(series_df: DataFrame, train_fraction: float) -> DataFrame:
    sized_df = series_df.withColumns(
        to_column_map(n_train=train_size_expr("size(values)", train_fraction))
    )
    return sized_df.withColumns(
        to_column_map(
            n_train="bigint(n_train)",
            n_test="bigint(size(values) - n_train)",
            train="slice(values, 1, n_train)",
            test="slice(values, n_train + 1, size(values) - n_train)",
        )
    )


def _with_baseline(split_df: DataFrame) -> DataFrame:
    forecast_cols = to_column_map(
        baseline_forecast=trailing_mean("train", "size(train)", BASELINE_DAYS)
    )
    metric_cols = to_column_map(
        baseline_mape=constant_forecast_mape("test", "baseline_forecast")
    )
    return split_df.withColumns(forecast_cols).withColumns(metric_cols)
