"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.features import (
    ACCOUNT_ACTIVITY_COLUMNS,
    ROLLING_COLUMNS,
    AccountFeatures,
)
from tillwatch.operators.kpis import KPI_COLUMNS
from tillwatch.operators.thresholds import tune_thresholds
from tillwatch.plans.detection import train_detector
from tillwatch.plans.models import Detector
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.datasets import (
    read_ledger,
    copy_ledger,
    read,
    read_stream,
    new_scratch_table,
)
from tillwatch.queries.evaluation import DETECTOR_KEYS, TUNED_SCORES
from tillwatch.queries.forecasting import DEFAULT_SMOOTHING_SQL
from tillwatch.scratch import scratch_path
from tillwatch.streaming import accounts, forecasts, loading, totals
from tillwatch.streaming.runner import Run


def _create_stream_run(spark: SparkSession) -> Run:
    return Run(scratch_path(spark, "checkpoint"))


def stream_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of raw transactions and return the table, deduplicated by ID."""
    raw_df = read_stream(spark, data_dir, "txn_extract")
    table = new_scratch_table(spark, "transactions")
    loading.load_raw_rows(raw_df, table, _create_stream_run(spark)).awaitTermination()
    return table.read()


STREAM_ETL_SQL = f"SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq FROM {sql.clean_rows('txn_extract')}"


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of new and corrected transactions into a copy of the ledger."""
    feed_df = read_stream(spark, data_dir, "txn_feed")
    table = copy_ledger(spark, data_dir)
    loading.upsert_feed(feed_df, table, _create_stream_run(spark)).awaitTermination()
    return table.read()


STREAM_UPSERT_SQL = (
    f"SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq FROM {sql.CORRECTED_LEDGER}"
)


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the streaming feed."""
    feed_df = read_stream(spark, data_dir, "txn_feed")
    kpi_table = new_scratch_table(spark, "kpis")
    totals.maintain_daily_kpis(
        feed_df, kpi_table, _create_stream_run(spark)
    ).awaitTermination()
    return kpi_table.read().select("txn_date", *KPI_COLUMNS)


STREAM_DAILY_KPIS_SQL = f"""
SELECT transaction_date::DATE AS txn_date, {sql.KPIS} FROM {sql.FEED_FIRST_VERSIONS} GROUP BY 1
"""


def stream_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily cash flow finalized after a one-day grace period, alongside late arrivals."""
    feed_df = read_stream(spark, data_dir, "txn_feed")
    closed_table = new_scratch_table(spark, "closed")
    late_table = new_scratch_table(spark, "late")
    totals.close_days(
        feed_df, closed_table, late_table, _create_stream_run(spark)
    ).awaitTermination()
    return totals.day_close_report(closed_table, late_table)


STREAM_DAY_CLOSE_SQL = f"""
SELECT txn_date,
    count(*) FILTER (NOT late) AS on_time_rows,
    coalesce(sum(net) FILTER (NOT late), 0) AS closed_net,
    count(*) FILTER (late) AS late_rows, coalesce(sum(net) FILTER (late), 0) AS late_net
FROM (
    SELECT transaction_date::DATE AS txn_date, received_at::DATE - txn_date >= 2 AS late,
        CASE transaction_type WHEN 'credit' THEN amount WHEN 'debit' THEN -amount END AS net
    FROM {sql.FEED_FIRST_VERSIONS})
GROUP BY txn_date
"""


def stream_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per account and day in the streaming feed."""
    feed_df = read_stream(spark, data_dir, "txn_feed")
    velocity_table = new_scratch_table(spark, "velocity")
    totals.maintain_account_velocity(
        feed_df, velocity_table, _create_stream_run(spark)
    ).awaitTermination()
    return velocity_table.read()


STREAM_ACCOUNT_VELOCITY_SQL = f"""
SELECT account_id, transaction_date::DATE AS txn_date, count(*) AS txn_per_day
FROM {sql.FEED_FIRST_VERSIONS} GROUP BY 1, 2
"""


def _run_feature_stream(
    spark: SparkSession, data_dir: str, features: AccountFeatures
) -> DataFrame:
    feed_df = read_stream(spark, data_dir, "txn_feed")
    ledger_df = read_ledger(spark, data_dir)
    history_table = new_scratch_table(spark, "history")
    output_table = new_scratch_table(spark, "features")
    run = _create_stream_run(spark)
    query = accounts.append_account_features(
        feed_df, ledger_df, history_table, output_table, run, features
    )
    query.awaitTermination()
    return output_table.read()


_FEATURES_ON_ARRIVAL = sql.with_features(
    sql.LEDGER_WITH_NEW_ROWS, "is_new, ingest_seq", past_only=True
)


def stream_rolling_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score each new transaction against its account's last ten amounts, including history."""
    features_df = _run_feature_stream(spark, data_dir, AccountFeatures(habits=False))
    return features_df.select("transaction_id", "account_id", *ROLLING_COLUMNS)


STREAM_ROLLING_ZSCORE_SQL = f"""
SELECT transaction_id, account_id, rolling_mean, rolling_std, rolling_zscore
FROM {_FEATURES_ON_ARRIVAL} WHERE is_new
"""


def stream_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running account counts and the amount ratio for each new transaction."""
    features_df = _run_feature_stream(
        spark, data_dir, AccountFeatures(rolling_rows=None)
    )
    return features_df.select("transaction_id", *ACCOUNT_ACTIVITY_COLUMNS)


STREAM_ACCOUNT_FEATURES_SQL = f"""
SELECT transaction_id, txn_count, txn_per_day, merchant_freq, category_freq, amount_ratio
FROM {_FEATURES_ON_ARRIVAL} WHERE is_new
"""


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag incoming transactions with a detector trained on the ledger."""
    feed_df = read_stream(spark, data_dir, "txn_feed")
    ledger_df = read_ledger(spark, data_dir)
    model_dir = scratch_path(spark, "model")
    train_detector(ledger_df, model_dir)
    detector = Detector.load(spark, model_dir)
    run = _create_stream_run(spark)
    history_table, scores_table, alerts_table = (
        new_scratch_table(spark, name) for name in ("history", "scores", "alerts")
    )
    accounts.raise_alerts(
        feed_df, ledger_df, detector, history_table, scores_table, alerts_table, run
    ).awaitTermination()
    return scores_table.read().drop("mean_path_length", "threshold_type")


def stream_detector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion counts and rates for each tuned detector from streamed scores."""
    thresholds_df = tune_thresholds(
        read(spark, data_dir, "detector_scores"), DETECTOR_KEYS
    )
    scores_df = read_stream(spark, data_dir, "detector_scores")
    metrics_table = new_scratch_table(spark, "metrics")
    run = _create_stream_run(spark)
    totals.maintain_detector_metrics(
        scores_df, thresholds_df, metrics_table, run
    ).awaitTermination()
    return metrics_table.read()


STREAM_DETECTOR_METRICS_SQL = f"""
SELECT *, {sql.RATES} FROM (
    SELECT detector, scored_at::DATE AS score_date, {sql.CONFUSION}
    FROM {TUNED_SCORES} GROUP BY 1, 2)
"""


def stream_holt_winters_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's Holt-Winters state and next forecast from streamed postings."""
    postings_df = read_stream(spark, data_dir, "cash_series")
    state_table = new_scratch_table(spark, "states")
    forecasts.maintain_forecasts(
        postings_df, state_table, _create_stream_run(spark)
    ).awaitTermination()
    initialized_df = state_table.read().dropna(subset="next_forecast")
    return initialized_df.select(
        "series_key", "n_obs", "last_date", "level", "trend", "next_forecast"
    )


STREAM_HOLT_WINTERS_STATE_SQL = f"""{DEFAULT_SMOOTHING_SQL}
SELECT series_key, n_obs, flow_date AS last_date, level, trend,
    level + trend + season[1] AS next_forecast
FROM states JOIN observations USING (series_key, t) WHERE t = n_obs
"""
