"""Test fitted Holt-Winters models against a reference implementation and a brute-force search."""

from datetime import date, timedelta

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tillwatch.operators.backtests import model_backtest
from tillwatch.operators.holt_winters import (
    fit_models,
    forecast_ahead,
    with_prediction_intervals,
)
from tillwatch.operators.series import collect_series_arrays
from tillwatch.plans.reporting import run_backtest
from tillwatch.queries import forecasting
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.kpis import DAILY_NET_CASH_FLOW_SQL

BRANCH_SERIES_SQL = f"""
SELECT series_key, list(net_flow ORDER BY flow_date)
FROM ({forecasting.CHRONOLOGICAL_SPLIT_SQL}) GROUP BY 1"""

ACCOUNT_SERIES_SQL = f"""
SELECT account_id, list(net ORDER BY day) FROM (
    SELECT account_id, transaction_date::DATE AS day, {sql.NET_CASH_FLOW} AS net
    FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1, 2)
GROUP BY 1"""


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def verify_and_replay_model(model, values: list[float]) -> tuple[float, list[float]]:
    """Assert the model fits at least as well as a brute-force search; return its SSE and final state."""
    assert 0 <= model.beta <= model.alpha <= 1 and 0 <= model.gamma <= 1 - model.alpha
    params = model.alpha, model.beta, model.gamma
    errors, state = brute_force.run_holt_winters(values, model.initial_state, *params)
    sse = np.dot(errors, errors)
    rounding_tolerance = 1e-12 * np.dot(values, values)
    assert sse <= brute_force.min_squared_error(values) * 1.000001 + rounding_tolerance
    return sse, state


def assert_backtest(report, values: list[float]) -> None:
    train = values[: len(values) * 4 // 5]
    test = values[len(values) * 4 // 5 :]
    baseline_mape = brute_force.mape(test, np.mean(train[-7:])) if train else None
    assert (report.n_train, report.n_test) == (len(train), len(test))
    assert report.baseline_mape == pytest.approx(baseline_mape)
    if len(train) < 14:
        assert set(report[-6:]) == {None}
        return
    model_mape = brute_force.mape(
        test, brute_force.forecast(verify_and_replay_model(report, train)[1], len(test))
    )
    assert report.model_mape == pytest.approx(model_mape)
    improvement_pct = (
        100 * (baseline_mape - model_mape) / baseline_mape if baseline_mape else None
    )
    assert report.improvement_pct == pytest.approx(improvement_pct)


def make_series_df(spark, values):
    rows = [
        (date(1990, 1, 1) + timedelta(day), float(value))
        for day, value in enumerate(values)
    ]
    return collect_series_arrays(
        spark.createDataFrame(rows, "day date, value double"), [], "day", "value"
    )


def test_fitted_models_match_reference(spark, data_dir):
    series = dict(run_sql(data_dir, BRANCH_SERIES_SQL)[1])
    models = forecasting.holt_winters_fit(spark, data_dir).collect()
    assert dict(model[:2] for model in models) == {
        key: len(values) for key, values in series.items()
    }
    for model in models:
        if model.n_obs < 14:
            assert set(model[2:]) == {None}
        else:
            sse, state = verify_and_replay_model(model, series[model.series_key])
            assert [model.sse, *model.final_state] == pytest.approx(
                [sse, *state], 1e-9, 1e-6
            )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (forecasting.series_backtest, BRANCH_SERIES_SQL),
        (forecasting.account_backtest, ACCOUNT_SERIES_SQL),
    ],
    ids=["branches", "accounts"],
)
def test_per_series_backtests_match_reference(spark, data_dir, query, statement):
    series = dict(run_sql(data_dir, statement)[1])
    reports = query(spark, data_dir).collect()
    assert sorted(report[0] for report in reports) == sorted(series)
    for report in reports:
        assert_backtest(report, series[report[0]])


def test_forecast_backtest_matches_reference_and_daily_holdout(spark, data_dir):
    dates, values = zip(*sorted(run_sql(data_dir, DAILY_NET_CASH_FLOW_SQL)[1]))
    [report] = forecasting.forecast_backtest(spark, data_dir).collect()
    assert_backtest(report, list(values))

    holdout_pdf = (
        forecasting.held_out_cash_flow(spark, data_dir).toPandas().sort_values("step")
    )
    assert tuple(holdout_pdf.txn_date) == dates[report.n_train :]
    for method in ("baseline", "model"):
        mape = brute_force.mape(holdout_pdf.actual, holdout_pdf[f"{method}_forecast"])
        assert mape == pytest.approx(report[f"{method}_mape"])


def test_regional_forecasts_use_zero_filled_calendar(spark, awkward_dir):
    _, daily_rows = run_sql(
        awkward_dir,
        f"""SELECT (region, transaction_date::DATE),
            {{revenue: {sql.REVENUE}, expense: {sql.EXPENSE}, net_cash_flow: {sql.NET_CASH_FLOW}}}
        FROM txn_ledger GROUP BY 1""",
    )
    daily_kpis = dict(daily_rows)
    regions, dates = map(set, zip(*daily_kpis))
    calendar = [
        min(dates) + timedelta(day)
        for day in range((max(dates) - min(dates)).days + 29)
    ]
    forecasts = forecasting.regional_kpi_forecast(spark, awkward_dir).collect()
    expected = []
    for model in (row for row in forecasts if row.forecast_date == calendar[-1]):
        values = [
            daily_kpis.get((model.region, day), {}).get(model.kpi, 0.0)
            for day in calendar[:-28]
        ]
        predictions = brute_force.forecast(
            verify_and_replay_model(model, values)[1], 28
        )
        expected += [
            (model.region, model.kpi, *point)
            for point in zip(calendar[-28:], predictions)
        ]
    assert len(expected) == len(regions) * 3 * 28
    assert_same_rows([row[:4] for row in forecasts], expected)


def test_prediction_intervals_match_impulse_response(spark, awkward_dir):
    expected = []
    for model in (
        forecasting.holt_winters_fit(spark, awkward_dir).where("n_obs >= 14").collect()
    ):
        _, impulse_state = brute_force.run_holt_winters(
            [1.0], np.zeros(9), model.alpha, model.beta, model.gamma
        )
        variance_factors = np.cumsum(
            np.square([1, *brute_force.forecast(impulse_state, 27)])
        )
        margins = 1.959963984540054 * np.sqrt(
            model.sse / (model.n_obs - 11) * variance_factors
        )
        predictions = np.array(brute_force.forecast(model.final_state, 28))
        intervals = zip(
            range(1, 29), predictions, predictions - margins, predictions + margins
        )
        expected += [(model.series_key, *point) for point in intervals]
    assert_same_rows(
        forecasting.forecast_intervals(spark, awkward_dir).drop("last_date"), expected
    )


def test_prediction_intervals_achieve_nominal_coverage(spark):
    noise = np.random.default_rng(2).normal(size=(300, 414))
    values = noise + 0.4 * noise.cumsum(axis=1) + 5 * (np.arange(414) % 7)
    train_rows = [
        (key, [date(2024, 1, 1)], row[:400].tolist()) for key, row in enumerate(values)
    ]
    series_df = spark.createDataFrame(
        train_rows, "key int, dates array<date>, values array<double>"
    )
    forecasts = with_prediction_intervals(
        forecast_ahead(fit_models(series_df, ["key"]), 14)
    ).collect()
    covered = [
        row.lower <= values[row.key, 399 + row.step] <= row.upper for row in forecasts
    ]
    assert np.mean(covered) == pytest.approx(0.95, abs=0.02)


def test_fill_gaps_adds_missing_dates(spark, awkward_dir):
    dates = [day for day, _ in run_sql(awkward_dir, DAILY_NET_CASH_FLOW_SQL)[1]]
    [report] = run_backtest(
        spark, f"{awkward_dir}/txn_ledger.parquet", fill_gaps=True
    ).collect()
    assert (
        report.n_train + report.n_test
        == (max(dates) - min(dates)).days + 1
        > len(dates)
    )


def test_recovers_noiseless_trend_and_seasonality(spark):
    seasonality = [3, -1, 4, -2, 0, -5, 1]
    values = [100 + 2 * day + seasonality[day % 7] for day in range(35)]
    [report] = model_backtest(make_series_df(spark, values), []).collect()
    assert report[:5] == pytest.approx((28, 7, 0.085948, 0, 100), abs=1e-6)


def test_fit_tolerates_params_that_overflow_on_long_series(spark):
    noise = np.random.default_rng(5).normal(size=60_000)
    [model] = fit_models(make_series_df(spark, 50 + noise), []).collect()
    assert model.sse == pytest.approx(noise @ noise, rel=0.001)
