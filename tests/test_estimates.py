"""Test that sketch-based queries match the exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    exp,
    greatest,
    lit,
    posexplode,
    rand,
    randn,
)

from tests.compare import run_sql
from tillwatch.operators import ranking
from tillwatch.queries import evaluation, kpis


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def assert_aucs_close(
    estimates: list, exact: list, precision_tolerance: float, roc_tolerance: float
):
    assert len(estimates) == len(exact)
    for estimate, (*counts, precision, roc_auc) in zip(
        sorted(estimates), sorted(exact)
    ):
        assert list(estimate[:-2]) == counts
        assert estimate.average_precision == pytest.approx(
            precision, abs=precision_tolerance
        )
        assert estimate.roc_auc == pytest.approx(roc_auc, abs=roc_tolerance)


def test_approx_amount_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT (category, date_trunc('month', transaction_date)::DATE), list(amount)
        FROM txn_ledger GROUP BY ALL""",
    )
    amounts = dict(groups)
    rows = kpis.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.txn_count for row in rows} == {
        key: len(values) for key, values in groups
    }
    for row in rows:
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}"], amounts[row[:2]], percentile / 100, 0.001
            )


def test_approx_active_accounts(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """WITH visits AS (SELECT account_id, transaction_date::DATE AS seen FROM txn_ledger)
        SELECT day, count(*) FILTER (seen = day), count(DISTINCT account_id) FILTER (seen = day),
            count(DISTINCT account_id) FILTER (seen > day - 7), count(DISTINCT account_id)
        FROM (SELECT DISTINCT seen AS day FROM visits) JOIN visits ON seen BETWEEN day - 29 AND day
        GROUP BY day ORDER BY day""",
    )
    rows = sorted(kpis.approx_active_accounts(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    for row, expected in zip(rows, exact):
        assert row[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_alert_cutoffs(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """SELECT detector, list(anomaly_score) FROM detector_scores
        WHERE isfinite(anomaly_score) GROUP BY ALL""",
    )
    rows = evaluation.approx_alert_cutoffs(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for row in rows:
        scores = dict(groups)[row.detector]
        assert_is_quantile(row.cutoff, scores, 1 - row.alert_percent / 100, 0.0005)
        assert row.n_scores == len(scores)
        assert row.n_flagged == sum(score >= row.cutoff for score in scores)


def test_approx_aucs(spark, data_dir):
    _, exact = run_sql(data_dir, evaluation.RANKING_METRICS_SQL)
    estimates = evaluation.approx_ranking_metrics(spark, data_dir).collect()
    assert_aucs_close(estimates, exact, 0.007, 0.0003)


def test_approx_aucs_with_far_more_positives_than_bins(spark):
    label = (rand(1) < 0.3).cast("int")
    signal = randn(2) + 2 * col("is_anomaly")
    distributions = array(
        exp(20 * signal), 1e9 + signal / 1e4, greatest(signal, lit(2.0))
    )
    scores_df = (
        spark.range(60_000)
        .withColumn("is_anomaly", label)
        .withColumn("shapes", distributions)
        .select("is_anomaly", posexplode("shapes").alias("shape", "anomaly_score"))
    )
    exact = ranking.compute_ranking_metrics(scores_df, ["shape"]).collect()
    estimates = ranking.estimate_ranking_metrics(scores_df, ["shape"]).collect()
    assert_aucs_close(estimates, exact, 0.007, 0.0003)
