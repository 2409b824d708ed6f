"""Apply thresholds to anomaly scores and evaluate the predictions against labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillwatch.functions.classification import CONFUSION_COUNTS, CLASSIFICATION_METRICS
from tillwatch.functions.sql import to_column_map, to_aliased_columns
from tillwatch.skew.joins import lookup


def apply_threshold(
    scores: DataFrame, thresholds: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row's ``threshold`` from a materialized per-key table and add its prediction.

    ``predicted_anomaly`` is null where the score is null or NaN, or the key has no threshold.
    """
    prediction = to_column_map(
        predicted_anomaly="int(nanvl(anomaly_score, NULL) >= threshold)"
    )
    return lookup(scores, thresholds, keys).withColumns(prediction)


def compute_confusion_matrix(
    predictions: DataFrame, keys: Sequence[str | Column] = ()
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` by comparing predictions with labels."""
    return predictions.groupBy(*keys).agg(*to_aliased_columns(**CONFUSION_COUNTS))


def with_rates(confusion_matrix: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` to confusion counts."""
    return confusion_matrix.withColumns(to_column_map(**CLASSIFICATION_METRICS))


def compute_segment_confusion(
    predictions: DataFrame,
    keys: Sequence[str],
    transactions: DataFrame,
    segment_columns: Sequence[str],
) -> DataFrame:
    """Compute confusion counts and metrics per segment; unmatched transactions get null segments.

    Predictions are pre-aggregated by transaction id, so a null or hot key joins as a single row.
    """
    counts_by_id = compute_confusion_matrix(predictions, [*keys, "transaction_id"])
    joined = counts_by_id.join(
        transactions.select("transaction_id", *segment_columns),
        "transaction_id",
        "left",
    )
    count_aggs = to_aliased_columns(
        **{name: f"sum({name})" for name in CONFUSION_COUNTS}
    )
    return with_rates(joined.groupBy(*keys, *segment_columns).agg(*count_aggs))
