"""Deduplicate a transaction stream that contains redeliveries and corrections.

``dropDuplicates`` would keep an arbitrary version within a batch, and a watermark would evict ids
that may be resent years later. Instead, the state store keeps one number per id indefinitely, and
each batch is compared against it. Both steps are aggregations, which reduce heavily duplicated ids
before the shuffle, and neither reads a stored table, so batch cost does not grow with history.

Ids stored before the stream began are handled separately. Every start loads the full state, which
costs far more than scanning those ids, so only long-running streams keep them in the state store.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.filesystem import exists, make_dirs
from tillwatch.functions.sql import Sql, to_aliased_columns
from tillwatch.operators.cleaning import deduplicate_by_id
from tillwatch.schema import ID_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.skew.joins import filter_new_rows
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import MicroBatch, Run, Sink


def stream_first_records(
    stream_df: DataFrame, run: Run, sink: Sink, taken: Table | None = None
) -> StreamingQuery:
    """Emit each id once, keeping the lowest ``ingest_seq`` from the first batch that contains it.

    That is the batch where the id's row count equals its cumulative count in the stream. Ids in the
    ``taken`` table are excluded. If the stream first starts with a trigger interval, each file of
    that table is loaded into state once, when it appears; otherwise every batch scans its ids.
    """
    state_input_df = stream_df.select(*ID_COLUMNS, "ingest_seq")
    if taken is not None and _should_scan_stored_ids(stream_df.sparkSession, run):
        sink = partial(_write_new_records, taken=taken, sink=sink)
    elif taken is not None:
        reader = stream_df.sparkSession.readStream.option("ignoreMissingFiles", True)
        existing_ids_df = reader.schema(
            state_input_df.select(*ID_COLUMNS).schema
        ).parquet(taken.path)
        state_input_df = state_input_df.union(
            existing_ids_df.selectExpr(*ID_COLUMNS, "0L")
        )
    return _stream_deduplicated(
        stream_df, state_input_df, run, sink, "count(ingest_seq)", "min_by"
    )


def stream_latest_records(stream_df: DataFrame, run: Run, sink: Sink) -> StreamingQuery:
    """Emit each batch's latest record per id, unless a higher ``ingest_seq`` was already seen."""
    return _stream_deduplicated(
        stream_df, stream_df, run, sink, "max(ingest_seq)", "max_by"
    )


def _should_scan_stored_ids(spark: SparkSession, run: Run) -> bool:
    """Return whether to scan the stored ids in each batch instead of keeping them in state.

    A stream cannot change its sources, so the choice made on first start is kept in the checkpoint.
    """
    marker_path = f"{run.checkpoint}/scans_ids"
    if not run.interval and not exists(spark, f"{run.checkpoint}/offsets"):
        make_dirs(spark, marker_path)
    return exists(spark, marker_path)


def _write_new_records(batch: MicroBatch, taken: Table, sink: Sink) -> None:
    if not (existing_df := taken.read()).isEmpty():
        batch = replace(
            batch,
            rows=materialize(
                filter_new_rows(batch.rows, existing_df, ID_COLUMNS), "unstored"
            ),
        )
    sink(batch)


def _stream_deduplicated(
    stream_df: DataFrame,
    state_input_df: DataFrame,
    run: Run,
    sink: Sink,
    figure: Sql,
    pick: str,
) -> StreamingQuery:
    """Emit one row per id whose ``figure`` aggregate is equal over the batch and the whole stream.

    Each batch contains its input rows plus one state row per id with the cumulative aggregate.
    """
    state_df = state_input_df.groupBy(*ID_COLUMNS).agg(
        *to_aliased_columns(_so_far=figure)
    )
    with_state_df = stream_df.unionByName(state_df, allowMissingColumns=True)
    return run.start(
        with_state_df,
        sink,
        prepare=partial(_deduplicate_batch, figure=figure, pick=pick),
    )


def _deduplicate_batch(batch: DataFrame, figure: Sql, pick: str) -> DataFrame:
    return deduplicate_by_id(
        batch, pick, "ingest_seq", having=f"{figure} = max(_so_far)"
    ).drop("_so_far")
