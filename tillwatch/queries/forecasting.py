"""Queries that forecast and backtest daily cash flow for the ledger and for each branch."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import backtests, holt_winters, series
from tillwatch.operators.holt_winters import SmoothingParams, filter_by_min_length
from tillwatch.operators.kpis import compute_daily_net_cash_flow
from tillwatch.plans.reporting import FORECAST_DAYS, forecast_kpis, run_backtest
from tillwatch.queries.datasets import (
    read_ledger,
    get_table_path,
    read,
    new_scratch_table,
)

BRANCH_KEYS = ["series_key"]

# Candidate smoothing parameters for the grid search, shared by all branches.
ALPHAS = (0.1, 0.3, 0.5, 0.7)
BETAS = (0.0, 0.05, 0.1)
GAMMAS = (0.0, 0.1, 0.2, 0.3)
SMOOTHING_PARAM_GRID = [
    SmoothingParams(*params) for params in product(ALPHAS, BETAS, GAMMAS)
]


def _read_branch_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = read(spark, data_dir, "cash_series")
    return series.compute_daily_totals(postings, BRANCH_KEYS, "flow_date", "net_flow")


def _read_branch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.collect_series_arrays(
        _read_branch_daily_totals(spark, data_dir), BRANCH_KEYS, "flow_date", "net_flow"
    )


_OBSERVATIONS = """(
    SELECT *, row_number() OVER (PARTITION BY series_key ORDER BY flow_date) AS t,
        count(*) OVER (PARTITION BY series_key) AS n_obs, n_obs * 4 // 5 AS n_train
    FROM (
        SELECT series_key, flow_date, sum(net_flow) AS net_flow FROM cash_series
        WHERE flow_date IS NOT NULL AND isfinite(net_flow) GROUP BY 1, 2))"""


def smoothing_sql(param_grid: list[SmoothingParams]) -> str:
    """Build CTEs for the ``observations`` and the Holt-Winters ``states`` after each step ``t``."""
    params_sql = ", ".join(f"{list(params)}::DOUBLE[]" for params in param_grid)
    return f"""
    WITH RECURSIVE observations AS MATERIALIZED {_OBSERVATIONS},
    states AS (
        SELECT series_key, unnest([{params_sql}]) AS setting, 0 AS t, list_avg(flows[:7]) AS level,
            (list_avg(flows[8:14]) - level) / 7 AS trend,
            [flow - list_avg(flows[:7]) FOR flow IN flows[:7]] AS season
        FROM (SELECT series_key, list(net_flow ORDER BY t) AS flows FROM observations GROUP BY 1)
        WHERE len(flows) >= 14
        UNION ALL
        SELECT series_key, setting, t + 1, level + trend + setting[1] * miss,
            trend + setting[1] * setting[2] * miss, season[2:] || [season[1] + setting[3] * miss]
        FROM (
            SELECT s.*, net_flow - (level + trend + season[1]) AS miss
            FROM states s JOIN observations o ON o.series_key = s.series_key AND o.t = s.t + 1))"""


DEFAULT_SMOOTHING_SQL = smoothing_sql([holt_winters.DEFAULT_SMOOTHING])


def _mape_sql(forecast: str) -> str:
    actual, predicted = (f"if(abs({x}) < 1e-6, 0, {x})" for x in ("net_flow", forecast))
    return f"avg(abs({actual} - {predicted}) / greatest(abs({actual}), pow(2, -52)))"


def _forecast_sql(step: str) -> str:
    return f"(level + ({step}) * trend + season[({step} - 1) % 7 + 1])"


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each branch's observations into train and test sets, marking the last training week."""
    return series.split_chronologically(
        _read_branch_daily_totals(spark, data_dir), BRANCH_KEYS, "flow_date"
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT series_key, flow_date, net_flow, t AS position,
    CASE WHEN t <= n_train THEN 'train' ELSE 'test' END AS role,
    t BETWEEN n_train - 6 AND n_train AS in_baseline
FROM {_OBSERVATIONS}
"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive forecast (the mean of the last training week) for each branch."""
    return backtests.baseline_backtest(
        _read_branch_series(spark, data_dir), BRANCH_KEYS
    )


BASELINE_BACKTEST_SQL = f"""
SELECT series_key, n_train, count(*) AS n_test, baseline_forecast,
    {_mape_sql("baseline_forecast")} AS baseline_mape
FROM (
    SELECT *, avg(net_flow) FILTER (t BETWEEN n_train - 6 AND n_train)
        OVER (PARTITION BY series_key) AS baseline_forecast
    FROM {_OBSERVATIONS})
WHERE t > n_train GROUP BY series_key, n_train, baseline_forecast
"""


def holt_winters_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 28 steps ahead for each branch using the default smoothing parameters."""
    states = holt_winters.smooth_series(
        _read_branch_series(spark, data_dir), BRANCH_KEYS
    )
    forecasts = holt_winters.forecast_ahead(states, FORECAST_DAYS)
    return forecasts.select(*BRANCH_KEYS, "step", "last_date", "forecast")


HOLT_WINTERS_FORECAST_SQL = f"""{DEFAULT_SMOOTHING_SQL}
SELECT series_key, step, flow_date AS last_date, {_forecast_sql("step")} AS forecast
FROM (
    SELECT *, unnest(generate_series(1, {FORECAST_DAYS}))::INTEGER AS step
    FROM states JOIN observations USING (series_key, t) WHERE t = n_obs)
"""


def forecast_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's daily cash flow, flagging large one-step-ahead forecast errors."""
    flagged_df = holt_winters.flag_forecast_errors(
        _read_branch_series(spark, data_dir), BRANCH_KEYS
    )
    return flagged_df.withColumnsRenamed(
        {"date": "flow_date", "value": "net_flow", "expected": "expected_flow"}
    )


FORECAST_ERROR_ALERTS_SQL = f"""{DEFAULT_SMOOTHING_SQL}
SELECT *, sqrt(avg((net_flow - expected_flow) ** 2) OVER (PARTITION BY series_key)) AS rms_error,
    abs(net_flow - expected_flow) > greatest(3 * rms_error, 0.01) AS is_alert
FROM (
    SELECT o.series_key, flow_date, net_flow, level + trend + season[1] AS expected_flow
    FROM states s JOIN observations o ON o.series_key = s.series_key AND o.t = s.t + 1)
"""


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-ahead model and baseline errors at every weekly origin for each branch."""
    return backtests.rolling_origin_backtest(
        _read_branch_series(spark, data_dir), BRANCH_KEYS
    )


ROLLING_ORIGIN_BACKTEST_SQL = f"""{DEFAULT_SMOOTHING_SQL},
origins AS (
    SELECT series_key, t AS origin, flow_date AS origin_date, level, trend, season,
        avg(net_flow) OVER (PARTITION BY series_key ORDER BY t ROWS 6 PRECEDING) AS baseline
    FROM states JOIN observations USING (series_key, t)
    QUALIFY t % 7 = 0 AND t BETWEEN 14 AND n_obs - 7)
SELECT s.series_key, origin::BIGINT AS origin, origin_date,
    {_mape_sql("baseline")} AS baseline_mape,
    {_mape_sql(_forecast_sql("t - origin"))} AS model_mape
FROM origins s JOIN observations o ON o.series_key = s.series_key AND (t - 1) // 7 * 7 = origin
GROUP BY 1, 2, 3
"""


def holt_winters_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of 48 smoothing parameter sets to choose one for all branches."""
    return backtests.compare_smoothing_params(
        _read_branch_series(spark, data_dir), BRANCH_KEYS, SMOOTHING_PARAM_GRID
    )


HOLT_WINTERS_GRID_SEARCH_SQL = f"""{smoothing_sql(SMOOTHING_PARAM_GRID)},
errors AS (
    SELECT setting, {_mape_sql(_forecast_sql("o.t - s.t"))} AS mape,
        avg(abs(net_flow - {_forecast_sql("o.t - s.t")})) AS mae
    FROM states s JOIN observations o ON o.series_key = s.series_key AND s.t = n_train
    WHERE o.t > n_train AND n_train >= 14 GROUP BY s.series_key, setting)
SELECT setting[1] AS alpha, setting[2] AS beta, setting[3] AS gamma,
    count(mape) AS n_series, median(mape) AS median_mape, avg(mae) AS mean_mae
FROM (SELECT unnest({[list(params) for params in SMOOTHING_PARAM_GRID]})::DOUBLE[] AS setting)
LEFT JOIN errors USING (setting) GROUP BY setting
"""


def holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, persist and return a least-squares Holt-Winters model for each branch."""
    models = holt_winters.fit_models(_read_branch_series(spark, data_dir), BRANCH_KEYS)
    return new_scratch_table(spark, "models").replace(models).drop("last_date")


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and forecast 28 steps per branch with 95% prediction intervals, to size cash reserves."""
    models = holt_winters.fit_models(
        filter_by_min_length(_read_branch_series(spark, data_dir)), BRANCH_KEYS
    )
    forecasts = holt_winters.with_prediction_intervals(
        holt_winters.forecast_ahead(models, FORECAST_DAYS)
    )
    return forecasts.select(
        *BRANCH_KEYS, "step", "last_date", "forecast", "lower", "upper"
    )


def series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a fitted Holt-Winters model against the naive baseline for each branch."""
    return backtests.model_backtest(_read_branch_series(spark, data_dir), BRANCH_KEYS)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest Holt-Winters against the naive baseline on the ledger's daily net cash flow."""
    return run_backtest(spark, get_table_path(data_dir, "txn_ledger"))


def held_out_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, baseline and model net cash flow per test day of ``forecast_backtest``."""
    daily_flows = compute_daily_net_cash_flow(read_ledger(spark, data_dir))
    ledger_series = series.collect_series_arrays(
        daily_flows, [], "txn_date", "net_cash_flow"
    )
    forecasts = backtests.held_out_forecasts(ledger_series, [], refine=True)
    return forecasts.withColumnRenamed("date", "txn_date")


def account_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast backtest on each account's daily net cash flow."""
    return run_backtest(spark, get_table_path(data_dir, "txn_ledger"), ["account_id"])


def regional_kpi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's revenue, expense and net cash flow for the next four weeks."""
    return forecast_kpis(read_ledger(spark, data_dir), ["region"]).drop(
        "lower", "upper"
    )
