"""Per-feature reports on class separation and drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    array,
    literal,
    to_aliased_columns,
    quoted,
    struct,
)
from tillwatch.operators.ranking import compute_ranking_metrics
from tillwatch.operators.scaling import describe_scaler, fit_scaler, standardize


def compute_feature_separation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mean per label and its univariate ROC AUC."""
    # Round to six decimals before ranking so equal angles tie despite floating-point error.
    rounded = array(f"rint({quoted(name)} * 1e6)" for name in features)
    scores = df.selectExpr(
        "is_anomaly", f"posexplode({rounded}) AS (index, anomaly_score)"
    )
    auc_by_feature = compute_ranking_metrics(scores, ["index"]).selectExpr(
        f"{array(map(literal, features))}[index] AS feature", "roc_auc"
    )

    def build_label_stats(name: str) -> Sql:
        positive, negative = (
            f"IF(is_anomaly = {label}, {quoted(name)}, NULL)" for label in (1, 0)
        )
        return struct(
            feature=literal(name),
            n_positive=f"count({positive})",
            n_negative=f"count({negative})",
            mean_positive=f"avg({positive})",
            mean_negative=f"avg({negative})",
        )

    stats = df.agg(
        *to_aliased_columns(features=array(map(build_label_stats, features)))
    ).selectExpr("inline(features)")
    return stats.join(auc_by_feature, "feature", "left")


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], period_column: str
) -> DataFrame:
    """Compute each feature's mean and standard deviation per period, after global standardization."""
    period_scalers = fit_scaler(standardize(df, features), features, [period_column])
    metric_columns = to_aliased_columns(
        n_null="n_rows - n_values", scaled_mean="mean", scaled_std="std"
    )
    stats = describe_scaler(period_scalers, [period_column, "n_rows"])
    return stats.select(period_column, "feature", "n_values", *metric_columns)
