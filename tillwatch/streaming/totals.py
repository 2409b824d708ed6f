"""Streaming daily aggregates. No watermark is set because late rows must always be counted."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.dates import (
    TXN_DATE,
    month_key,
    month_keys_for_dates,
    txn_date,
)
from tillwatch.functions.money import NET_CASH_FLOW
from tillwatch.functions.sql import to_aliased_columns
from tillwatch.operators.feeds import filter_valid_messages
from tillwatch.operators.flags import (
    apply_threshold,
    compute_confusion_matrix,
    with_rates,
)
from tillwatch.operators.kpis import (
    KPI_SUMS,
    compute_account_daily_counts,
    build_sum_aggregates,
    with_derived_kpis,
)
from tillwatch.operators.ranking import filter_labelled
from tillwatch.skew.joins import semi_join_batch
from tillwatch.sources.tables import Table
from tillwatch.streaming.deduplication import stream_first_records
from tillwatch.streaming.runner import MicroBatch, Run

_DATE_KEY = ["txn_date"]


def maintain_daily_kpis(feed: DataFrame, kpi_table: Table, run: Run) -> StreamingQuery:
    """Incrementally update daily KPIs and their underlying sums, deduplicating by ID."""
    messages = _prune_columns(feed, "transaction_type", "amount", "is_anomaly")

    def compute_daily_sums(df: DataFrame) -> DataFrame:
        return df.groupBy(txn_date()).agg(*to_aliased_columns(**KPI_SUMS))

    def upsert_kpis(batch: MicroBatch) -> None:
        totals = _add_stored_totals(
            compute_daily_sums(batch.rows), kpi_table.read(), _DATE_KEY
        )
        batch.upsert(kpi_table, with_derived_kpis(totals), _DATE_KEY)

    kpi_table.create(with_derived_kpis(compute_daily_sums(messages)).schema)
    return stream_first_records(messages, run, upsert_kpis)


def maintain_account_velocity(
    feed: DataFrame, counts_table: Table, run: Run
) -> StreamingQuery:
    """Incrementally update daily transaction counts per account, deduplicating by ID.

    The table is partitioned by month, so each batch reads and rewrites only affected partitions.
    """
    messages = _prune_columns(feed, "account_id")
    key_columns = ["account_id", *_DATE_KEY]
    counts_table = replace(
        counts_table, partition=month_key("txn_date"), order=_DATE_KEY
    )

    def upsert_counts(batch: MicroBatch) -> None:
        dates = batch.rows.select(txn_date()).distinct().collect()
        months = month_keys_for_dates(day for (day,) in dates)
        totals = _add_stored_totals(
            compute_account_daily_counts(batch.rows),
            counts_table.read(months),
            key_columns,
        )
        batch.upsert(counts_table, totals, key_columns, months)

    counts_table.create(compute_account_daily_counts(messages).schema)
    return stream_first_records(messages, run, upsert_counts)


def close_days(
    feed: DataFrame,
    closed_table: Table,
    late_table: Table,
    run: Run,
    grace_days: int = 1,
) -> StreamingQuery:
    """Sum daily cash flow received within the grace period and route late rows to ``late_table``.

    Lateness is based on each row's ``received_at``, so a replay produces the same totals.
    """
    messages = filter_valid_messages(feed, "received_at")
    is_late = f"datediff(CAST(received_at AS DATE), {TXN_DATE}) > {grace_days:d}"

    def compute_on_time_totals(df: DataFrame) -> DataFrame:
        by_date = df.filter(f"NOT {is_late}").groupBy(txn_date())
        return by_date.agg(
            *to_aliased_columns(on_time_rows="count(*)", closed_net=NET_CASH_FLOW)
        )

    def route_batch(batch: MicroBatch) -> None:
        batch.append(late_table, batch.rows.filter(is_late))
        batch.upsert(
            closed_table,
            _add_stored_totals(
                compute_on_time_totals(batch.rows), closed_table.read(), _DATE_KEY
            ),
            _DATE_KEY,
        )

    late_table.create(messages.schema)
    closed_table.create(compute_on_time_totals(messages).schema)
    return stream_first_records(messages, run, route_batch)


def day_close_report(closed_table: Table, late_table: Table) -> DataFrame:
    """Return each date's closing totals with the count and net cash flow of its late rows."""
    aggregates = to_aliased_columns(late_rows="count(*)", late_net=NET_CASH_FLOW)
    late_totals = late_table.read().groupBy(txn_date()).agg(*aggregates)
    return closed_table.read().join(late_totals, _DATE_KEY, "full").fillna(0)


def maintain_detector_metrics(
    scores: DataFrame, thresholds: DataFrame, metrics_table: Table, run: Run
) -> StreamingQuery:
    """Incrementally update each detector's daily confusion matrix and rates at fixed thresholds."""
    flagged_df = apply_threshold(filter_labelled(scores), thresholds, ["detector"])
    score_date = to_aliased_columns(score_date="CAST(scored_at AS DATE)")
    daily_metrics = with_rates(
        compute_confusion_matrix(flagged_df, ["detector", *score_date])
    )
    return upsert_stream(daily_metrics, metrics_table, ["detector", "score_date"], run)


def upsert_stream(
    updates: DataFrame, table: Table, key_columns: Sequence[str], run: Run
) -> StreamingQuery:
    """Upsert the output of a stateful stream with one row per key into a table."""
    table.create(updates.schema)
    return run.start(
        updates, lambda batch: batch.upsert(table, batch.rows, key_columns)
    )


def _prune_columns(feed: DataFrame, *columns: str) -> DataFrame:
    """Select only the required columns from valid messages.

    Spark cannot push column pruning through a ``foreachBatch`` sink.
    """
    return filter_valid_messages(feed).select(
        "transaction_id", "ingest_seq", "transaction_date", *columns
    )


def _add_stored_totals(
    increments: DataFrame, stored_totals: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a batch's increments to the stored totals for the same keys."""
    matching_totals = semi_join_batch(stored_totals, increments, key_columns).select(
        *increments.columns
    )
    sum_columns = [name for name in increments.columns if name not in key_columns]
    return (
        increments.union(matching_totals)
        .groupBy(*key_columns)
        .agg(*build_sum_aggregates(sum_columns))
    )
