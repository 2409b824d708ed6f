"""Tests for feature engineering and scaling, using hand-computed examples."""

from datetime import datetime

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_df, make_transaction
from tillwatch.functions.sql import to_column_map
from tillwatch.operators.features import (
    ROW_FEATURES,
    AccountFeatures,
    build_point_in_time_matrix,
)
from tillwatch.operators.scaling import standardize


def test_undefined_features_are_null(spark):
    df = make_df(spark, [make_transaction(1, amount=-1e-6, merchant=None)])
    features_df = AccountFeatures().add_to(df)
    assert features_df.select("amount_ratio", "merchant_freq").first() == (None, None)


def test_weeks_start_on_monday_and_hours_are_timezone_naive(spark):
    sunday = make_transaction(
        1, transaction_date=datetime(2024, 3, 10, 2, 30), amount=-1.0
    )
    monday = make_transaction(
        2, transaction_date=datetime(2024, 3, 11, 6, 59), amount=0.0
    )
    features_df = make_df(spark, [sunday, monday]).withColumns(
        to_column_map(**ROW_FEATURES)
    )
    assert_same_rows(
        features_df.select("day_of_week", "hour_of_day", "hour_sin", "log_amount"),
        [(6, 2, 0.5, None), (0, 6, 1.0, 0.0)],
    )


def test_point_in_time_features_do_not_leak_future_transactions(ledger):
    before_cutoff = "transaction_date < '2024-04-01'"
    assert_same_rows(
        build_point_in_time_matrix(ledger, ["transaction_date"]).filter(before_cutoff),
        build_point_in_time_matrix(ledger.filter(before_cutoff), ["transaction_date"]),
    )


def test_standardize_uses_population_stddev_and_handles_constant_columns(spark):
    rows = [(1, 1.0, 0.1), (2, 2.0, 0.1), (3, 3.0, 0.1), (4, None, 0.1)]
    scaled_df = standardize(
        spark.createDataFrame(rows, "id int, x double, y double"), ["x", "y"]
    )
    assert_same_rows(
        scaled_df, [(1, -1.224745, 0), (2, 0, 0), (3, 1.224745, 0), (4, None, 0)]
    )
