"""Threshold-independent metrics for how well scores rank anomalies above normal transactions.

``scores`` must have ``anomaly_score`` and ``is_anomaly`` columns. Metrics are computed per group of
``keys``, using only rows with a finite score and a label of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, from_json, lit, percentile_approx

from tillwatch.functions.numeric import is_finite, ratio_or_zero
from tillwatch.functions.sql import to_aliased_columns
from tillwatch.scratch import materialize
from tillwatch.skew.joins import lookup
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

# Predicate for rows that can be evaluated, and aggregates that count them by label.
IS_LABELLED = f"{is_finite('anomaly_score')} AND is_anomaly IN (0, 1)"
LABEL_COUNTS = {
    "positives": "count_if(is_anomaly = 1)",
    "negatives": "count_if(is_anomaly = 0)",
}

# Precision and recall at a point on the curve.
CURVE_RATES = {
    "precision": "try_divide(tp, tp + fp)",
    "recall": ratio_or_zero("tp", "n_positive"),
}

# Aggregates over curve points. They are additive, so partial results can be summed.
CURVE_SUMS = {
    "positives": "zeroifnull(sum(positives))",
    "negatives": "zeroifnull(sum(negatives))",
    "precision_sum": f"sum(positives * {CURVE_RATES['precision']})",
    "ordered_pairs": "sum(negatives * (tp - positives / 2))",
}

# AUC metrics derived from CURVE_SUMS over a full curve. Each is null when undefined.
AUC_METRICS = {
    "average_precision": "try_divide(precision_sum, positives)",
    "roc_auc": "try_divide(ordered_pairs, double(positives) * negatives)",
}

_CURVE_TOTALS = (
    GroupAggregate("tp", "positives", running=True),
    GroupAggregate("fp", "negatives", running=True),
    GroupAggregate("n_positive", "positives"),
    GroupAggregate("low", "score", aggregate="min"),
    GroupAggregate("high", "score", aggregate="max"),
)


def filter_labelled(scores: DataFrame) -> DataFrame:
    """Return the rows with a finite score and a label of 0 or 1."""
    return scores.filter(IS_LABELLED)


def compute_score_curve(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct ``score`` with the counts needed for all exact metrics.

    ``positives`` and ``negatives`` count rows at that score; ``tp`` and ``fp`` count rows at or
    above it. ``n_positive`` and the ``low`` and ``high`` scores cover the whole group. Rows without
    a valid score and label map to a null-score point and are excluded from the counts.

    Scans the input once. Ties are aggregated before the shuffle; large groups are ranked in slices.
    """
    # Rank by descending score. Subtract from 0 rather than negating to avoid -0.0.
    ranking_cols = to_aliased_columns(
        rank=f"IF({IS_LABELLED}, 0D - anomaly_score, NULL)",
        is_anomaly=f"IF({IS_LABELLED}, is_anomaly, NULL)",
    )
    points = (
        scores.select(*keys, *ranking_cols)
        .groupBy(*keys, "rank")
        .agg(*to_aliased_columns(**LABEL_COUNTS))
    )
    points = materialize(points, "points").withColumn("score", expr("0D - rank"))
    return SlicedWindow(keys, ["rank"], _CURVE_TOTALS).apply(points).drop("rank")


def compute_pr_curve(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall using each distinct score as the threshold."""
    curve = compute_score_curve(filter_labelled(scores), keys)
    return curve.select(
        *keys,
        *to_aliased_columns(threshold="score"),
        "tp",
        "fp",
        *to_aliased_columns(**CURVE_RATES),
    )


def compute_ranking_metrics(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact average precision (non-interpolated) and ROC AUC (ties count as 0.5)."""
    return _compute_auc_metrics(
        compute_score_curve(filter_labelled(scores), keys), keys
    )


def estimate_ranking_metrics(
    scores: DataFrame, keys: Sequence[str] = (), num_quantiles: int = 4095
) -> DataFrame:
    """Approximate average precision and ROC AUC from binned scores, with two scans and no sort.

    Bin edges are K quantiles of the *positive-class* scores. Each edge also gets its own bin, so a
    bin that merges distinct scores holds about 1/K of the positives. Regardless of range, skew or
    ties, the error is below 1/K for ROC AUC and below 3(ln K + 1)/K for average precision.
    """
    labelled = filter_labelled(scores).select(*keys, "anomaly_score", "is_anomaly")
    probabilities_json = str(
        [index / (num_quantiles - 1) for index in range(num_quantiles)]
    )
    probabilities = from_json(lit(probabilities_json), "array<double>")
    quantiles = percentile_approx(
        "anomaly_score", probabilities, 4 * num_quantiles
    ).alias("cuts")
    bin_edges = materialize(
        labelled.filter("is_anomaly = 1").groupBy(*keys).agg(quantiles), "cuts"
    )
    binned = _with_cuts_passed(lookup(labelled, bin_edges, keys), num_quantiles)
    bin_index = to_aliased_columns(
        bin="2 * passed - int(anomaly_score <=> get(cuts, passed - 1))"
    )
    bins = binned.groupBy(*keys, *bin_index).agg(*to_aliased_columns(**LABEL_COUNTS))
    return _compute_auc_metrics(with_cumulative_counts(bins, keys, "bin"), keys)


def with_cumulative_counts(
    bins: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Add ``tp``, ``fp``, ``n_positive`` and ``n_negative`` to a histogram of bounded size."""
    running_window = Window.partitionBy(*keys).orderBy(desc(order_col))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return bins.withColumns(
        {
            "tp": positives.over(running_window),
            "fp": negatives.over(running_window),
            "n_positive": positives.over(full_window),
            "n_negative": negatives.over(full_window),
        }
    )


def _with_cuts_passed(df: DataFrame, num_cuts: int) -> DataFrame:
    """Binary search each row's ``cuts``, with one projection per step to preserve codegen."""
    df = df.withColumn("passed", lit(0))
    for stride in (2**power for power in reversed(range(num_cuts.bit_length()))):
        should_advance = f"anomaly_score >= get(cuts, passed + {stride - 1})"
        df = df.withColumn(
            "passed", expr(f"IF({should_advance}, passed + {stride}, passed)")
        )
    return df


def _compute_auc_metrics(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = curve.groupBy(*keys).agg(*to_aliased_columns(**CURVE_SUMS))
    return sums.select(
        *keys,
        *to_aliased_columns(
            n_positive="positives", n_negative="negatives", **AUC_METRICS
        ),
    )
