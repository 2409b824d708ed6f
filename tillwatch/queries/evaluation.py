"""Queries that tune and evaluate external detectors from their scores and ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.dates import period_start
from tillwatch.operators import flags, ranking, thresholds
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.datasets import read_ledger, read

DETECTOR_KEYS = ["detector"]

LABELLED_SCORES = (
    "(FROM detector_scores WHERE isfinite(anomaly_score) AND is_anomaly IN (0, 1))"
)


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "detector_scores")


def _sweep_sql(scores_sql: str) -> str:
    return f"""
    SELECT *, {sql.RATES} FROM (
        SELECT detector, step, threshold, {sql.CONFUSION}
        FROM {scores_sql} JOIN (
            SELECT detector, step,
                CASE WHEN step = 999 THEN high ELSE low + step * ((high - low) / 999) END
                    AS threshold
            FROM (
                SELECT detector, min(anomaly_score) AS low, max(anomaly_score) AS high,
                    unnest(range(1000))::INTEGER AS step
                FROM {scores_sql} GROUP BY detector)) USING (detector)
        GROUP BY 1, 2, 3)"""


def _curve_sql(scores_sql: str) -> str:
    return f"""
    SELECT DISTINCT detector, anomaly_score AS threshold,
        (sum(is_anomaly) OVER above)::BIGINT AS tp, (sum(1 - is_anomaly) OVER above)::BIGINT AS fp,
        tp / (tp + fp) AS "precision",
        coalesce(tp / nullif(sum(is_anomaly) OVER (PARTITION BY detector), 0), 0) AS recall
    FROM {scores_sql} WINDOW above AS (PARTITION BY detector ORDER BY anomaly_score DESC)"""


def _best_f1_sql(scores_sql: str) -> str:
    return f"""
    SELECT detector, CASE WHEN f1 > 0 THEN threshold ELSE 0 END AS threshold,
        "precision", recall, f1
    FROM ({_sweep_sql(scores_sql)})
    QUALIFY row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, step) = 1"""


def _precision_target_sql(scores_sql: str) -> str:
    return f"""
    SELECT detector, bool_or(met) AS target_met,
        coalesce(min(threshold) FILTER (met), 0) AS threshold,
        arg_min("precision", threshold) FILTER (met) AS "precision",
        coalesce(max(recall) FILTER (met), 0) AS recall
    FROM (SELECT *, "precision" >= 0.75 AS met FROM ({_curve_sql(scores_sql)})) GROUP BY detector"""


def _final_threshold_sql(scores_sql: str) -> str:
    return f"""
    SELECT *, {sql.RATES} FROM (
        SELECT detector, threshold, threshold_type, {sql.CONFUSION}
        FROM {scores_sql} JOIN (
            SELECT detector,
                CASE WHEN b.recall > a.recall THEN b.threshold ELSE a.threshold END AS threshold,
                CASE WHEN b.recall > a.recall THEN 'precision_target' ELSE 'f1' END
                    AS threshold_type
            FROM ({_best_f1_sql(scores_sql)}) a
            JOIN ({_precision_target_sql(scores_sql)}) b USING (detector)) USING (detector)
        GROUP BY 1, 2, 3)"""


def _auc_metrics_sql(scores_sql: str, keys: str) -> str:
    return f"""
    SELECT {keys}, sum(is_anomaly)::BIGINT AS n_positive, count(*) - n_positive AS n_negative,
        avg(precision_here) FILTER (is_anomaly = 1) AS average_precision,
        (sum(middle_rank * is_anomaly) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, avg(is_anomaly) OVER falling AS precision_here,
            (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
        FROM {scores_sql}
        WINDOW rising AS (PARTITION BY {keys} ORDER BY anomaly_score),
            falling AS (PARTITION BY {keys} ORDER BY anomaly_score DESC))
    GROUP BY {keys}"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion counts and rates at 1,000 evenly spaced thresholds."""
    return thresholds.sweep_thresholds(_read_scores(spark, data_dir), DETECTOR_KEYS)


THRESHOLD_SWEEP_SQL = _sweep_sql(LABELLED_SCORES)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold on the sweep grid that maximizes F1 for each detector."""
    return thresholds.find_best_f1_threshold(
        _read_scores(spark, data_dir), DETECTOR_KEYS
    )


BEST_F1_THRESHOLD_SQL = _best_f1_sql(LABELLED_SCORES)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's precision-recall curve, with one point per distinct score."""
    return ranking.compute_pr_curve(_read_scores(spark, data_dir), DETECTOR_KEYS)


PR_CURVE_SQL = _curve_sql(LABELLED_SCORES)


def precision_target_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each detector's threshold that maximizes recall at a precision of at least 0.75."""
    return thresholds.find_precision_target_threshold(
        _read_scores(spark, data_dir), DETECTOR_KEYS
    )


PRECISION_TARGET_THRESHOLD_SQL = _precision_target_sql(LABELLED_SCORES)


def final_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best-F1 or precision-target threshold for each detector and report its metrics."""
    return thresholds.select_final_threshold(
        _read_scores(spark, data_dir), DETECTOR_KEYS
    )


FINAL_THRESHOLD_REPORT_SQL = _final_threshold_sql(LABELLED_SCORES)

# Labelled scores joined to their detector's final threshold.
TUNED_SCORES = f"""(
    FROM {LABELLED_SCORES}
    JOIN (SELECT detector, threshold FROM ({FINAL_THRESHOLD_REPORT_SQL})) USING (detector))"""


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each labelled score using its detector's final threshold."""
    scores = ranking.filter_labelled(_read_scores(spark, data_dir))
    return flags.apply_threshold(
        scores, thresholds.tune_thresholds(scores, DETECTOR_KEYS), DETECTOR_KEYS
    )


APPLY_THRESHOLD_SQL = f"""
SELECT *, (anomaly_score >= threshold)::INTEGER AS predicted_anomaly FROM {TUNED_SCORES}
"""


def segment_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tuned detector's confusion counts and rates by region and channel."""
    predictions = apply_threshold(spark, data_dir)
    transactions = read_ledger(spark, data_dir)
    return flags.compute_segment_confusion(
        predictions, DETECTOR_KEYS, transactions, ["region", "channel"]
    )


SEGMENT_CONFUSION_SQL = f"""
SELECT *, {sql.RATES} FROM (
    SELECT detector, region, channel, {sql.CONFUSION}
    FROM {TUNED_SCORES}
    LEFT JOIN (SELECT transaction_id, region, channel FROM txn_ledger) USING (transaction_id)
    GROUP BY 1, 2, 3)
"""


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision and ROC AUC for each detector."""
    return ranking.compute_ranking_metrics(_read_scores(spark, data_dir), DETECTOR_KEYS)


RANKING_METRICS_SQL = _auc_metrics_sql(LABELLED_SCORES, "detector")


def monthly_detector_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and ROC AUC by detector and month."""
    scores = _read_scores(spark, data_dir).select(
        "*", period_start("month", "scored_at")
    )
    return ranking.compute_ranking_metrics(scores, [*DETECTOR_KEYS, "month"])


MONTHLY_DETECTOR_QUALITY_SQL = _auc_metrics_sql(
    f"(SELECT *, date_trunc('month', scored_at)::DATE AS month FROM {LABELLED_SCORES})",
    "detector, month",
)


def amount_rule_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and evaluate a rule that flags large amounts, as a baseline for the isolation forest."""
    scores = read_ledger(spark, data_dir).withColumnRenamed("amount", "anomaly_score")
    report = thresholds.build_threshold_report(scores).filter(col("n_labelled") > 0)
    return report.select(*thresholds.DECISION_COLUMNS, "average_precision", "roc_auc")


_AMOUNTS_AS_SCORES = """(
    SELECT 'amount' AS detector, amount AS anomaly_score, is_anomaly
    FROM txn_ledger WHERE is_anomaly IN (0, 1))"""
AMOUNT_RULE_BASELINE_SQL = f"""
SELECT * EXCLUDE (detector, n_positive, n_negative)
FROM ({_final_threshold_sql(_AMOUNTS_AS_SCORES)})
JOIN ({_auc_metrics_sql(_AMOUNTS_AS_SCORES, "detector")}) USING (detector)
"""


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's average precision and ROC AUC without ranking its scores."""
    return ranking.estimate_ranking_metrics(
        _read_scores(spark, data_dir), DETECTOR_KEYS
    )


def approx_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoffs for the top 1, 2 and 5 percent of each detector's rows."""
    return thresholds.estimate_alert_cutoffs(
        _read_scores(spark, data_dir), DETECTOR_KEYS
    )
