"""Streaming jobs that evaluate each incoming transaction against its account's history.

Stored transactions are read only on the first start, to bootstrap their ids and the history; see
``streaming.history``. Each micro-batch is processed like a static table, so even an account with a
third of the stream is distributed across many tasks, which state keyed by account would not allow.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.features import AccountFeatures, select_features
from tillwatch.operators.feeds import filter_valid_messages
from tillwatch.plans.models import Detector
from tillwatch.schema import ID_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Table
from tillwatch.streaming.deduplication import stream_first_records
from tillwatch.streaming.history import AccountHistory
from tillwatch.streaming.runner import MicroBatch, Run, Sink


def append_account_features(
    stream_df: DataFrame,
    existing_df: DataFrame,
    history_table: Table,
    output_table: Table,
    run: Run,
    features: AccountFeatures = AccountFeatures(),
) -> StreamingQuery:
    """Append each transaction not in ``existing_df``, with its features as of arrival."""

    def append_batch(batch: MicroBatch) -> None:
        batch.append(output_table, batch.rows)

    return _stream_account_features(
        stream_df,
        existing_df,
        AccountHistory(history_table, features),
        run,
        append_batch,
    )


def raise_alerts(
    stream_df: DataFrame,
    existing_df: DataFrame,
    detector: Detector,
    history_table: Table,
    scores_table: Table,
    alerts_table: Table,
    run: Run,
) -> StreamingQuery:
    """Score new transactions without refitting, also writing anomalies to ``alerts_table``."""
    passthrough_cols = list(dict.fromkeys(["account_id", *detector.model.keys]))

    def score_batch(batch: MicroBatch) -> None:
        scored_df = detector.model.score(select_features(batch.rows, passthrough_cols))
        predictions_df = materialize(detector.flag(scored_df), "flags")
        batch.append(scores_table, predictions_df)
        batch.append(alerts_table, predictions_df.filter("predicted_anomaly = 1"))

    return _stream_account_features(
        stream_df,
        existing_df,
        AccountHistory(history_table, AccountFeatures()),
        run,
        score_batch,
    )


def _stream_account_features(
    stream_df: DataFrame,
    existing_df: DataFrame,
    history: AccountHistory,
    run: Run,
    sink: Sink,
) -> StreamingQuery:
    valid_df = filter_valid_messages(stream_df)
    history.start_from(existing_df)
    existing_ids_table = Table(existing_df.sparkSession, f"{run.checkpoint}/stored_ids")
    if not existing_ids_table.exists():
        existing_ids_table.replace(existing_df.select(*ID_COLUMNS))

    def process_batch(batch: MicroBatch) -> None:
        sink(replace(batch, rows=history.describe(batch.rows)))
        # Update the history last, so a replayed batch is never in it before its output is written.
        history.add(batch.rows, batch.label)

    return stream_first_records(valid_df, run, process_batch, taken=existing_ids_table)
