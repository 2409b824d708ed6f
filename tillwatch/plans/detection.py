"""Anomaly detection pipelines: feature engineering, training, scoring, tuning and flagging.

Features and scores are computed once and materialized because downstream steps reuse them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from tillwatch.functions.dates import TXN_DATE, period_start, txn_date
from tillwatch.functions.sql import to_column_map, to_aliased_columns, quoted
from tillwatch.operators.alerts import (
    build_daily_alert_queue,
    top_contributing_features,
)
from tillwatch.operators.features import (
    FEATURES,
    build_feature_matrix,
    build_point_in_time_matrix,
    recompute_account_features,
)
from tillwatch.operators.feeds import get_new_transactions
from tillwatch.operators.flags import compute_confusion_matrix, with_rates
from tillwatch.operators.forest import ForestSettings, drawable
from tillwatch.operators.injection import inject_anomalies
from tillwatch.operators.ranking import AUC_METRICS, compute_ranking_metrics
from tillwatch.operators.scaling import fit_scaler, merge_prior_scalers
from tillwatch.operators.series import TRAIN_FRACTION, train_size_expr
from tillwatch.operators.thresholds import Tuning, build_threshold_report
from tillwatch.plans.models import AnomalyModel, Detector
from tillwatch.scratch import materialize, scratch_scope
from tillwatch.skew.joins import lookup
from tillwatch.sources.tables import Table, read_table


@dataclass(frozen=True)
class DetectionResult:
    """A tuned detector with its scored and flagged transactions and evaluation report."""

    detector: Detector
    flags: DataFrame

    report: DataFrame
    """The persisted confusion counts, rates and AUC metrics for the flags."""


def train_detector(
    transactions: DataFrame,
    model_folder: str | None = None,
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
    tuning: Tuning = Tuning(),
) -> Detector:
    """Fit, tune and save a detector as in ``detect``, without materializing transaction scores."""
    features = materialize(
        build_feature_matrix(transactions, [*keys, "is_anomaly"]), "features"
    )
    model = AnomalyModel.fit(features, model_folder, keys, settings)
    return Detector.tune(model, model.score(features), tuning)


def detect(
    transactions: DataFrame,
    model_folder: str | None = None,
    keys: Sequence[str] = (),
    passthrough_cols: Sequence[str | Column] = (),
    settings: ForestSettings = ForestSettings(),
    tuning: Tuning = Tuning(),
) -> DetectionResult:
    """Fit and tune a detector per group of ``keys``, and score and flag the same transactions.

    The report is in-sample; use ``detect_with_holdout`` to evaluate on unseen dates.
    """
    features = materialize(
        build_feature_matrix(transactions, [*keys, *passthrough_cols, "is_anomaly"]),
        "features",
    )
    model = AnomalyModel.fit(features, model_folder, keys, settings)
    scores = materialize(model.score(features).drop("mean_path_length"), "scores")
    detector = Detector.tune(model, scores, tuning)
    return DetectionResult(detector, detector.flag(scores), detector.report)


def run_detection(
    spark: SparkSession,
    table: str,
    output_path: str,
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
    tuning: Tuning = Tuning(),
) -> DetectionResult:
    """Run the detection job, writing the detector's tables and ``flags`` under ``output_path``."""
    with scratch_scope(spark):
        result = detect(
            read_table(spark, table),
            output_path,
            keys,
            settings=settings,
            tuning=tuning,
        )
        return replace(
            result, flags=Table(spark, f"{output_path}/flags").replace(result.flags)
        )


def score_feed(
    feed: DataFrame, existing_transactions: DataFrame, model_folder: str
) -> DataFrame:
    """Score and flag a feed's new transactions with a saved detector, without refitting."""
    detector = Detector.load(feed.sparkSession, model_folder)
    new_transactions = materialize(
        get_new_transactions(feed, existing_transactions), "new"
    )
    features = (
        recompute_account_features(
            existing_transactions, new_transactions, detector.model.keys
        )
        .filter("is_new")
        .drop("is_new")
    )
    return detector.flag(detector.model.score(features))


def build_explained_review_queue(
    transactions: DataFrame,
    model: AnomalyModel | None = None,
    queue_size: int = 10,
    num_reasons: int = 3,
) -> DataFrame:
    """Return each day's most anomalous transactions, with one row per top contributing feature.

    If ``model`` is omitted, one is fitted on the transactions. Only queued rows are explained.
    """
    passthrough_cols = dict.fromkeys(
        ["account_id", "amount", *(model.keys if model else ())]
    )
    features = materialize(
        build_feature_matrix(transactions, [txn_date(), *passthrough_cols]), "features"
    )
    model = model or AnomalyModel.fit(features)
    scores = model.score(features.withColumn("inputs", struct(*model.features)))
    queue = materialize(build_daily_alert_queue(scores, queue_size), "queue")
    alerts = queue.select(
        "txn_date",
        "alert_rank",
        "transaction_id",
        *passthrough_cols,
        "anomaly_score",
        "inputs.*",
    )
    return top_contributing_features(model.explain(alerts), model.features, num_reasons)


def detect_with_holdout(
    transactions: DataFrame,
    model_folder: str | None = None,
    train_fraction: float = TRAIN_FRACTION,
    settings: ForestSettings = ForestSettings(),
    tuning: Tuning = Tuning(),
) -> DetectionResult:
    """Fit and tune on the earlier dates, then flag all rows (none if the training set is empty).

    Point-in-time features prevent leakage from the test dates. Each flag has a ``role`` of train
    or test. The report has one row per role and is saved as ``holdout_report``.
    """
    dates = f"sort_array(collect_set({TXN_DATE}))"
    last_training_date = (
        f"get({dates}, {train_size_expr(f'size({dates})', train_fraction)} - 1)"
    )
    [(cutoff,)] = transactions.selectExpr(last_training_date).collect()
    is_training = expr(TXN_DATE) <= lit(cutoff).cast("date")
    role = when(is_training, "train").otherwise("test").alias("role")
    eligible_transactions = transactions.filter(lit(cutoff is not None))
    features = materialize(
        build_point_in_time_matrix(eligible_transactions, [role, "is_anomaly"]),
        "features",
    )

    model = AnomalyModel.fit(
        features.filter("role = 'train'"), model_folder, settings=settings
    )
    scores = materialize(model.score(features).drop("mean_path_length"), "scores")
    # Rank once to get both train and test AUC metrics. Only the training threshold is used.
    threshold_report = materialize(
        build_threshold_report(scores, ["role"], tuning), "ranked"
    )
    detector = Detector.store(
        model, threshold_report.filter("role = 'train'").drop("role")
    )

    flags = detector.flag(scores)
    metrics = with_rates(compute_confusion_matrix(flags, ["role"]))
    report = metrics.join(threshold_report.select("role", *AUC_METRICS), "role")
    report_table = Table(transactions.sparkSession, f"{model.folder}/holdout_report")
    return DetectionResult(detector, flags, report_table.replace(report, model.fit_id))


def detect_injected_anomalies(
    transactions: DataFrame,
    model_folder: str | None = None,
    settings: ForestSettings = ForestSettings(),
    tuning: Tuning = Tuning(),
) -> DetectionResult:
    """Inject synthetic anomalies, then tune and evaluate on them instead of the existing labels."""
    injected = inject_anomalies(transactions).withColumn(
        "is_anomaly", col("is_planted")
    )
    return detect(
        injected, model_folder, (), ["factor", "is_planted"], settings, tuning
    )


def run_walk_forward(
    transactions: DataFrame,
    period: str = "quarter",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each month, quarter or year with a model trained on all ``n_train`` earlier rows.

    All models are fitted in one job. Their scalers are merged from per-period moments. Only rows
    that a tree could sample are replicated to later periods, and that fan-out is bounded by the
    date range.
    """
    features = materialize(
        build_point_in_time_matrix(transactions, [period_start(period)]), "features"
    )
    moments = materialize(fit_scaler(features, FEATURES, [period]), "moments")
    scalers = merge_prior_scalers(moments, period)
    models = scalers.agg(
        *to_aliased_columns(
            models=f"sort_array(collect_list(struct({quoted(period)}, n_rows)))"
        )
    )
    later_models = to_aliased_columns(
        later=f"filter(models, model -> model.{quoted(period)} > {quoted(period)})"
    )
    periods = materialize(
        lookup(moments, models).select(period, *later_models), "periods"
    )
    # A row's sampling probability is highest in the next model, which has the fewest training rows.
    with_later_models = lookup(features, periods, [period])
    sample_candidates = drawable(with_later_models, "get(later, 0).n_rows", settings)
    train_features = sample_candidates.withColumn(
        period, explode(col("later")[period])
    ).drop("later")
    model = AnomalyModel.fit(
        train_features, keys=[period], settings=settings, statistics=scalers
    )
    train_sizes = model.scaler.select(period, col("n_rows").alias("n_train"))
    return lookup(model.score(features), train_sizes, [period]).fillna({"n_train": 0})


def compare_forest_sizes(
    transactions: DataFrame, tree_counts: Sequence[int] = (50, 100, 250, 500)
) -> DataFrame:
    """Compare the scores and AUC metrics at each forest size with those of the largest forest.

    One forest is fitted and applied once; smaller forests use partial sums over its first trees.
    """
    tree_counts = sorted(tree_counts)
    features = materialize(
        build_feature_matrix(transactions, ["is_anomaly"]), "features"
    )
    model = AnomalyModel.fit(features, settings=ForestSettings(trees=tree_counts[-1]))
    scored = model.score_by_size(features, tree_counts)
    scores = (
        materialize(scored.selectExpr("is_anomaly", "scores AS by_size"), "scores")
        .withColumn("sizes", lit(tree_counts))
        .selectExpr(
            "*", "inline(arrays_zip(sizes, by_size)) AS (n_trees, anomaly_score)"
        )
        .withColumns(to_column_map(gap="abs(anomaly_score - element_at(by_size, -1))"))
    )
    score_diffs = scores.groupBy("n_trees").agg(
        *to_aliased_columns(n_scored="count(*)", mean_score_gap="avg(gap)")
    )
    auc_metrics = compute_ranking_metrics(scores, ["n_trees"]).select(
        "n_trees", "roc_auc", "average_precision"
    )
    forest_sizes = transactions.sparkSession.tvf.explode(lit(tree_counts)).toDF(
        "n_trees"
    )
    comparison = forest_sizes.join(score_diffs, "n_trees", "left").join(
        auc_metrics, "n_trees", "left"
    )
    return comparison.fillna({"n_scored": 0})
