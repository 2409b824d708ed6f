"""Tests for the SQL expression helpers. The adversarial strings are synthetic."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.samples import make_df, make_transaction
from tillwatch.functions.numeric import bucket_index
from tillwatch.functions.sql import literal
from tillwatch.operators.kpis import pivot_daily_by_type
from tillwatch.operators.thresholds import build_threshold_report


@pytest.mark.parametrize("count", [0, 1, 7, 8, 1000])
def test_bucket_index_counts_boundaries_at_or_below_value(spark, count):
    bucket_expr = bucket_index(count, lambda index: f"id >= 2 * {index}")
    bucketed_df = spark.range(-3, 2010).selectExpr("id", bucket_expr)
    assert_same_rows(
        bucketed_df, [(x, min(max(x // 2 + 1, 0), count)) for x in range(-3, 2010)]
    )


def test_sql_literals_round_trip(spark):
    texts = [
        "",
        "it's",
        "back\\",
        "\\n",
        "a\nb",
        "\\%_",
        "' OR '1' = '1",
        "\0",
        "\U0001f9fe",
    ]
    texts += ["${spark.master}", "${env:HOME}", "$1", "--", "/*"]
    values = [*texts, 0.1, -1e-300, 2.0**-52, math.pi, 7]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_pivot_supports_special_characters_in_transaction_type(spark):
    txn_type = "it's `odd`"
    pivot_df = pivot_daily_by_type(
        make_df(spark, [make_transaction(1, transaction_type=txn_type)]), [txn_type]
    )
    assert pivot_df.first()[txn_type] == 10


@pytest.mark.usefixtures("as_if_huge")
def test_grouping_column_name_can_contain_spaces(ledger):
    scores_df = ledger.withColumnRenamed("amount", "anomaly_score")
    renamed_df = scores_df.withColumnRenamed("region", "sales region")
    expected = build_threshold_report(scores_df, ["region"])
    assert_same_rows(build_threshold_report(renamed_df, ["sales region"]), expected)
