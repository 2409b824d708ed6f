"""Selection of the score threshold for flagging transactions.

``scores`` and ``keys`` are as in ``operators.ranking``. A threshold flags scores at or above it.

The *grid* is a set of evenly spaced thresholds from a group's minimum score to its maximum. Scores
in the same grid interval form a *bin*, so one histogram is enough to evaluate all thresholds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.classification import CONFUSION_COUNTS, CLASSIFICATION_METRICS
from tillwatch.functions.numeric import bucket_index, is_finite
from tillwatch.functions.sql import (
    Sql,
    array,
    to_column_map,
    column_list,
    literal,
    to_aliased_columns,
    struct,
)
from tillwatch.operators.ranking import (
    AUC_METRICS,
    CURVE_RATES,
    CURVE_SUMS,
    LABEL_COUNTS,
    filter_labelled,
    compute_score_curve,
    with_cumulative_counts,
)
from tillwatch.scratch import materialize
from tillwatch.skew.joins import lookup

METRIC_COLUMNS = (*CONFUSION_COUNTS, *CLASSIFICATION_METRICS)
DECISION_COLUMNS = ("threshold", "threshold_type", *METRIC_COLUMNS)

# Orders bins by F1, breaking ties in favour of the lower threshold.
_BEST_F1_ORDERING = "struct(f1, -first_step)"


@dataclass(frozen=True)
class Tuning:
    """Configuration for threshold tuning."""

    steps: int = 1000
    """The number of evenly spaced thresholds in the F1 grid search."""

    target_precision: float = 0.75
    """The minimum precision at which higher recall takes priority over the best F1."""

    def __post_init__(self) -> None:
        if self.steps < 2 or not 0 < self.target_precision <= 1:
            raise ValueError(
                f"Need at least 2 steps and a precision in (0, 1], not {self}"
            )


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str] = (), steps: int = Tuning.steps
) -> DataFrame:
    """Compute confusion counts and rates per grid point. Scores are scanned twice, never sorted."""
    return (
        _build_histogram(scores, keys, steps)
        .withColumns(
            to_column_map(step="explode(sequence(first_step, points_reached - 1))")
        )
        .select(
            *keys,
            "step",
            *to_aliased_columns(threshold=_grid_point_expr("step", steps)),
            *METRIC_COLUMNS,
        )
    )


def find_best_f1_threshold(
    scores: DataFrame, keys: Sequence[str] = (), steps: int = Tuning.steps
) -> DataFrame:
    """Return the lowest grid threshold that maximizes F1, or 0 if every F1 is 0."""
    result_expr = f"struct(IF(f1 > 0, threshold, 0) AS threshold, {column_list(CLASSIFICATION_METRICS)})"
    best_f1_agg = to_aliased_columns(best=f"max_by({result_expr}, {_BEST_F1_ORDERING})")
    return (
        _build_histogram(scores, keys, steps)
        .groupBy(*keys)
        .agg(*best_f1_agg)
        .select(*keys, "best.*")
    )


def find_precision_target_threshold(
    scores: DataFrame,
    keys: Sequence[str] = (),
    target_precision: float = Tuning.target_precision,
) -> DataFrame:
    """Return the lowest score that meets the target precision, which maximizes recall."""
    curve = compute_score_curve(filter_labelled(scores), keys)
    target_points = curve.groupBy(*keys).agg(
        *to_aliased_columns(
            n_positive="sum(positives)",
            **_precision_target_aggregates(target_precision),
        )
    )
    result_cols = to_aliased_columns(
        target_met="target_score IS NOT NULL",
        threshold="zeroifnull(target_score)",
        **CURVE_RATES,
    )
    return target_points.withColumnsRenamed(
        {"target_tp": "tp", "target_fp": "fp"}
    ).select(*keys, *result_cols)


def build_threshold_report(
    scores: DataFrame, keys: Sequence[str] = (), tuning: Tuning = Tuning()
) -> DataFrame:
    """Select the final threshold and report its confusion counts and rates, plus AUC metrics.

    The best-F1 threshold is used unless the precision-target threshold has strictly higher recall.
    Groups with no positives or no labels get a threshold of 0. All results are computed in a
    single pass over the curve.
    """
    bin_aggs = {
        **CURVE_SUMS,
        **_precision_target_aggregates(tuning.target_precision),
        "fp_at_zero": "sum(negatives) FILTER (WHERE score >= 0)",
    }
    bins = _aggregate_bins(
        compute_score_curve(scores, keys), keys, tuning.steps, bin_aggs
    )
    candidate_aggs = to_aliased_columns(
        best_f1=_best_f1_candidate(),
        on_target=f"min_by({_precision_target_candidate()}, target_score)",
        at_zero=_zero_threshold_candidate(),
        **{name: f"zeroifnull(sum({name}))" for name in CURVE_SUMS},
    )
    summary_cols = to_column_map(n_labelled="positives + negatives", **AUC_METRICS)
    decisions = _select_best_candidate(
        bins.groupBy(*keys).agg(*candidate_aggs).withColumns(summary_cols)
    )
    return decisions.select(
        *keys, "n_labelled", "n_positive", *DECISION_COLUMNS, *AUC_METRICS
    )


def select_final_threshold(
    scores: DataFrame, keys: Sequence[str] = (), tuning: Tuning = Tuning()
) -> DataFrame:
    """Select each labelled group's threshold as in ``build_threshold_report``, without AUC metrics.

    The best F1 needs only the histogram. A threshold that flags more than positives / target rows
    cannot meet the target precision, so only bins that start within that many rows are ranked.
    """
    fp_at_zero = {"fp_at_zero": "count_if(is_anomaly = 0 AND score >= 0)"}
    rows_above = "(tp + fp - positives - negatives)"
    can_meet_target = f"{rows_above} * {literal(tuning.target_precision)} <= n_positive"
    group_aggs = to_aliased_columns(
        best_f1=_best_f1_candidate(),
        at_zero=_zero_threshold_candidate(),
        positives="sum(positives)",
        negatives="sum(negatives)",
        lowest_in_reach=f"min(threshold) FILTER (WHERE {can_meet_target})",
    )
    bins = _build_histogram(scores, keys, tuning.steps, fp_at_zero)
    group_stats = materialize(bins.groupBy(*keys).agg(*group_aggs), "groups")
    lower_bounds = group_stats.select(*keys, "lowest_in_reach")
    top_scores = lookup(filter_labelled(scores), lower_bounds, keys).filter(
        "anomaly_score >= lowest_in_reach"
    )
    target_aggs = to_aliased_columns(
        **_precision_target_aggregates(tuning.target_precision)
    )
    target_points = (
        compute_score_curve(top_scores, keys).groupBy(*keys).agg(*target_aggs)
    )
    target_candidates = target_points.select(
        *keys, *to_aliased_columns(on_target=_precision_target_candidate())
    )
    combined = group_stats.unionByName(target_candidates, allowMissingColumns=True)
    merge_aggs = to_aliased_columns(
        **{name: f"max({name})" for name in combined.drop(*keys).columns}
    )
    candidates = combined.groupBy(*keys).agg(*merge_aggs).dropna(subset="positives")
    return _select_best_candidate(candidates).select(*keys, *DECISION_COLUMNS)


def tune_thresholds(
    scores: DataFrame, keys: Sequence[str] = (), tuning: Tuning = Tuning()
) -> DataFrame:
    """Return only the final ``threshold`` per group, for use with ``flags.apply_threshold``."""
    decisions = select_final_threshold(scores, keys, tuning)
    return materialize(decisions.select(*keys, "threshold"), "thresholds")


def estimate_alert_cutoffs(
    scores: DataFrame,
    keys: Sequence[str] = (),
    alert_percents: Sequence[int] = (1, 2, 5),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate the score cutoff for each alert rate and count the rows flagged. Needs no labels."""
    finite_scores = scores.filter(is_finite("anomaly_score")).select(
        *keys, "anomaly_score"
    )
    probabilities = array(literal(1 - percent / 100) for percent in alert_percents)
    quantiles = to_aliased_columns(
        cutoffs=f"percentile_approx(anomaly_score, {probabilities}, {accuracy:d})"
    )
    cutoffs = materialize(finite_scores.groupBy(*keys).agg(*quantiles), "cutoffs")
    stats_expr = array(
        struct(
            alert_percent=f"{percent:d}",
            n_scores="count(*)",
            cutoff=f"max(cutoffs[{index}])",
            n_flagged=f"count_if(anomaly_score >= cutoffs[{index}])",
        )
        for index, percent in enumerate(alert_percents)
    )
    cutoff_stats = (
        lookup(finite_scores, cutoffs, keys)
        .groupBy(*keys)
        .agg(*to_aliased_columns(outcomes=stats_expr))
    )
    return cutoff_stats.selectExpr("*", "inline(outcomes)").drop("outcomes")


def _build_histogram(
    scores: DataFrame,
    keys: Sequence[str],
    steps: int,
    extra_aggs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Build the histogram directly from the scores, including any ``extra_aggs``."""
    labelled = filter_labelled(scores).select(
        *keys, *to_aliased_columns(score="anomaly_score"), "is_anomaly"
    )
    ranges = labelled.groupBy(*keys).agg(
        *to_aliased_columns(low="min(score)", high="max(score)")
    )
    with_ranges = lookup(labelled, materialize(ranges, "ranges"), keys)
    return _aggregate_bins(
        with_ranges, keys, steps, {**LABEL_COUNTS, **(extra_aggs or {})}
    )


def _aggregate_bins(
    df: DataFrame, keys: Sequence[str], steps: int, aggregates: Mapping[str, Sql]
) -> DataFrame:
    """Aggregate rows by bin and add the metrics for flagging that bin and all higher bins.

    The metrics apply to every step from the bin's ``first_step``, whose grid point is its
    ``threshold``, to the last grid point at or below its scores.
    """
    binned = df.withColumns(to_column_map(points_reached=_bin_index_expr(steps)))
    bins = binned.groupBy(*keys, "low", "high", "points_reached").agg(
        *to_aliased_columns(**aggregates)
    )
    partition_cols = list(keys) or ["low", "high"]
    descending_window = (
        f"PARTITION BY {column_list(partition_cols)} ORDER BY points_reached DESC"
    )
    return _with_confusion_metrics(
        with_cumulative_counts(bins, partition_cols, "points_reached")
        .withColumns(
            to_column_map(
                first_step=f"lead(points_reached, 1, 0) OVER ({descending_window})"
            )
        )
        .withColumns(to_column_map(threshold=_grid_point_expr("first_step", steps)))
    )


def _bin_index_expr(steps: int) -> Sql:
    """Return SQL for the number of grid points at or below ``score``.

    Dividing by the grid spacing can give the wrong bin for a score on or near a grid point, so the
    estimate is checked against the actual points, falling back to a search if it is wrong.
    """

    def meets_threshold(step: Sql) -> Sql:
        return f"score >= {_grid_point_expr(step, steps)}"

    estimate = f"int(floor(try_divide(score - low, high - low) * {steps - 1}) + 1)"
    return f"""CASE
        WHEN score = high THEN {steps}
        WHEN {meets_threshold(f"({estimate} - 1)")} AND NOT {meets_threshold(estimate)} THEN {estimate}
        ELSE {bucket_index(steps, meets_threshold)} END"""


def _grid_point_expr(step: Sql, steps: int) -> Sql:
    last_step = steps - 1
    return (
        f"IF({step} = {last_step}, high, low + {step} * ((high - low) / {last_step}))"
    )


def _precision_target_aggregates(target_precision: float) -> dict[str, Sql]:
    """Return curve aggregates for the lowest score meeting the target precision and its counts."""
    filter_clause = f"FILTER (WHERE score IS NOT NULL AND {CURVE_RATES['precision']} >= {literal(target_precision)})"
    return {
        "target_score": f"min(score) {filter_clause}",
        "target_tp": f"max(tp) {filter_clause}",
        "target_fp": f"max(fp) {filter_clause}",
    }


def _candidate_struct(threshold_type: str, threshold: Sql, tp: Sql, fp: Sql) -> Sql:
    return struct(
        threshold=threshold, threshold_type=literal(threshold_type), tp=tp, fp=fp
    )


def _best_f1_candidate() -> Sql:
    return f"max_by({_candidate_struct('f1', 'threshold', 'tp', 'fp')}, {_BEST_F1_ORDERING})"


def _precision_target_candidate() -> Sql:
    return _candidate_struct(
        "precision_target", "target_score", "target_tp", "target_fp"
    )


def _zero_threshold_candidate() -> Sql:
    return _candidate_struct("f1", "0D", "0L", "zeroifnull(sum(fp_at_zero))")


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    """Select one of ``best_f1``, ``on_target`` and ``at_zero``, and add its fields and metrics."""
    decision_cols = to_column_map(
        chosen="""CASE
            WHEN positives = 0 THEN at_zero
            WHEN on_target.tp > best_f1.tp THEN on_target
            ELSE best_f1 END""",
        n_positive="positives",
        n_negative="negatives",
    )
    return _with_confusion_metrics(
        candidates.withColumns(decision_cols).select("*", "chosen.*")
    )


def _with_confusion_metrics(flag_counts: DataFrame) -> DataFrame:
    unflagged_counts = to_column_map(tn="n_negative - fp", fn="n_positive - tp")
    return flag_counts.withColumns(unflagged_counts).withColumns(
        to_column_map(**CLASSIFICATION_METRICS)
    )
