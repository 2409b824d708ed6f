"""Tests for queries on small synthetic tables with hand-computed expected results."""

from datetime import date, datetime, timedelta
from math import sqrt

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.samples import to_arrow_table, make_transaction
from tillwatch.operators.scaling import describe_scaler, fit_scaler, merge_prior_scalers
from tillwatch.queries import evaluation, forecasting, kpis
from tillwatch.queries.datasets import SCHEMAS, get_table_path

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    february_fields = {"transaction_date": datetime(2024, 2, 1, 9)}
    ledger = [
        make_transaction(1, amount=100.0),
        make_transaction(2, amount=30.0, transaction_type="debit", is_anomaly=1),
        make_transaction(3, amount=20.0, transaction_type="fee", **february_fields),
        make_transaction(
            4, amount=40.0, account_id="B", region="south", **february_fields
        ),
    ]
    labelled_scores = [
        ("T1", 0.9, 1),
        ("T2", 0.8, 0),
        ("T4", 0.7, 1),
        ("T4", 0.1, 0),
        ("lost", 0.2, 0),
    ]
    scores = [
        {
            "score_id": i,
            "detector": "d",
            "transaction_id": txn_id,
            "anomaly_score": s,
            "is_anomaly": y,
        }
        for i, (txn_id, s, y) in enumerate(labelled_scores)
    ]
    series = {"flat": [10.0] * 21, "jump": [10.0] * 20 + [31.0]}
    cash_flows = [
        {"series_key": key, "flow_date": JANUARY + timedelta(day), "net_flow": flow}
        for key, flows in series.items()
        for day, flow in enumerate(flows)
    ]
    base_dir = str(tmp_path_factory.mktemp("worked"))
    tables = {
        "txn_ledger": ledger,
        "detector_scores": scores,
        "cash_series": cash_flows,
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), get_table_path(base_dir, name)
        )
    return base_dir


def test_account_kpis(spark, data_dir):
    assert_same_rows(
        kpis.account_kpis(spark, data_dir),
        [
            ("A", 3, 2, JANUARY, FEBRUARY, 100.0, 30.0, 50.0, 1, 70.0),
            ("B", 1, 1, FEBRUARY, FEBRUARY, 40.0, 0.0, 40.0, 0, 40.0),
        ],
    )


def test_daily_kpi_zscores(spark, data_dir):
    assert_same_rows(
        kpis.daily_kpi_zscores(spark, data_dir)
        .filter("kpi = 'net_cash_flow'")
        .drop("kpi"),
        [
            (JANUARY, 70.0, 70.0, None, 0.0),
            (FEBRUARY, 40.0, 55.0, sqrt(450), -sqrt(0.5)),
        ],
    )


def test_segment_confusion(spark, data_dir):
    # The threshold with the best F1 (0.8) flags the three highest scores.
    assert_same_rows(
        evaluation.segment_confusion(spark, data_dir).drop("detector"),
        [
            ("north", "web", 0, 1, 0, 1, 0.5, 1.0, 2 / 3),
            ("south", "web", 1, 0, 0, 1, 1.0, 1.0, 1.0),
            (None, None, 1, 0, 0, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_forecast_error_alerts(spark, data_dir):
    # The only forecast error is the jump of 21 on the last of the 21 days.
    assert_same_rows(
        forecasting.forecast_error_alerts(spark, data_dir).filter("is_alert"),
        [("jump", date(2024, 1, 21), 31.0, 10.0, sqrt(21), True)],
    )


def test_rolling_origin_backtest(spark, data_dir):
    origin = date(2024, 1, 14)
    expected_mape = 21 / 31 / 7
    assert_same_rows(
        forecasting.rolling_origin_backtest(spark, data_dir),
        [
            ("flat", 14, origin, 0.0, 0.0),
            ("jump", 14, origin, expected_mape, expected_mape),
        ],
    )


def test_holt_winters_grid_search(spark, data_dir):
    # Every parameter combination forecasts 10 for the five test days, so the only error is
    # on one day in one of the two series.
    result_df = forecasting.holt_winters_grid_search(spark, data_dir).drop(
        "alpha", "beta", "gamma"
    )
    assert_same_rows(result_df, [(2, 21 / 31 / 5 / 2, 21 / 5 / 2)] * 48)


def test_merge_prior_scalers(spark):
    rows = [(0, None), (1, 1.0), (1, 3.0), (2, 8.0), (2, None), (3, 100.0)]
    period_scalers = fit_scaler(
        spark.createDataFrame(rows, "period int, x double"), ["x"], ["period"]
    )
    merged_df = describe_scaler(
        merge_prior_scalers(period_scalers, "period"), ["period", "n_rows"]
    )
    assert_same_rows(
        merged_df.select("period", "n_rows", "n_values", "mean", "std"),
        [(1, 1, 0, None, None), (2, 3, 2, 2.0, 1.0), (3, 5, 3, 4.0, sqrt(26 / 3))],
    )
