"""Alert queues for analysts investigating suspicious transactions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from tillwatch.functions.sql import array, literal, quoted, struct


def build_daily_alert_queue(scores_df: DataFrame, queue_size: int = 10) -> DataFrame:
    """Return the highest-scoring rows per ``txn_date``, with ``alert_rank`` and ``day_rows``.

    Spark applies the rank limit in every task before the shuffle, so a busy day is not a hot key.
    """
    score_window = Window.partitionBy("txn_date").orderBy(
        desc("anomaly_score"), "transaction_id"
    )
    ranked_df = scores_df.withColumn("alert_rank", row_number().over(score_window))
    daily_counts_df = scores_df.groupBy("txn_date").agg(count("*").alias("day_rows"))
    return ranked_df.filter(col("alert_rank") <= queue_size).join(
        daily_counts_df, "txn_date"
    )


def top_contributing_features(
    explained_df: DataFrame, features: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Explode each row into the ``top_n`` features whose ``factors`` raise its score the most.

    ``feature_values`` holds the row's unscaled features, in the same order as ``factors``.
    """
    reasons = array(
        struct(
            score_factor=f"factors[{index}]",
            feature=literal(name),
            feature_value=f"feature_values[{index}]",
        )
        for index, name in enumerate(features)
    )
    top_reasons = f"slice(sort_array({reasons}, false), 1, {top_n:d})"
    passthrough_cols = map(
        quoted, explained_df.drop("factors", "feature_values").columns
    )
    return explained_df.selectExpr(
        "*", f"posexplode({top_reasons}) AS (place, reason)"
    ).selectExpr(
        *passthrough_cols,
        "place + 1 AS reason_rank",
        "reason.feature",
        "reason.feature_value",
        "reason.score_factor",
    )
