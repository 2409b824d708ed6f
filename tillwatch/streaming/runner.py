"""Utilities for running streaming queries that write micro-batches to tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.scratch import materialize, scratch_scope
from tillwatch.sources.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose rows are materialized to avoid recomputation."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def label(self) -> str:
        """Idempotency key for writes, unchanged when the batch is replayed after a restart."""
        return f"{self.stream_id}-{self.number}"

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows idempotently, then compact the table's small files if due."""
        table.append(df, self.label)
        table.compact_if_due()

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        key_columns: Sequence[str],
        partitions: Iterable[int] | None = None,
    ) -> None:
        """Idempotently upsert the batch's rows, or rows derived from them, then compact if due."""
        df = df if df is self.rows else materialize(df, "changes")
        table.upsert(df, key_columns, self.label, partitions=partitions)
        table.compact_if_due()


@dataclass(frozen=True)
class StreamChain:
    """A pipeline of streaming queries, each feeding the next, awaited and stopped as a unit."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


Sink = Callable[[MicroBatch], object]


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as "1 minute", the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def chain(self, **streams: Callable[["Run"], StreamingQuery]) -> StreamChain:
        """Start named streams in order. With no interval, each finishes before the next starts."""
        queries: list[StreamingQuery] = []
        for name, start_stream in streams.items():
            if queries and not self.interval:
                queries[-1].awaitTermination()
            queries.append(
                start_stream(replace(self, checkpoint=f"{self.checkpoint}/{name}"))
            )
        return StreamChain(queries)

    def start(
        self,
        stream: DataFrame,
        sink: Sink,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch to ``sink``.

        If given, ``prepare`` transforms the batch first.
        """
        spark = stream.sparkSession

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with scratch_scope(spark):
                materialized_df = materialize(
                    prepare(batch_df) if prepare else batch_df, "batch", spark
                )
                sink(MicroBatch(materialized_df, stream_id, batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.checkpoint)
        )
