"""Streaming ingestion into the transactions table and its ``derived`` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.operators.cleaning import get_valid_rows
from tillwatch.operators.extraction import FILE_ORDER
from tillwatch.operators.feeds import filter_valid_messages
from tillwatch.plans.deliveries import CsvOptions, CsvBatch
from tillwatch.plans.refresh import Derived
from tillwatch.schema import TRANSACTIONS_WITH_FILE_POSITION, ID_COLUMNS, TRANSACTIONS
from tillwatch.sources.csv_lines import number_lines, stream_text
from tillwatch.sources.tables import Table, stream_parquet
from tillwatch.streaming.deduplication import (
    stream_latest_records,
    stream_first_records,
)
from tillwatch.streaming.runner import MicroBatch, StreamChain, Run


def load_raw_rows(
    raw_df: DataFrame, table: Table, run: Run, derived: Derived = Derived()
) -> StreamingQuery:
    """Clean a stream of raw transactions and append the first valid row for each new ID.

    A missing column raises an error before the stream starts.
    """
    return _append_new_records(get_valid_rows(raw_df), table, run, derived)


def load_csv_folder(
    spark: SparkSession,
    source_path: str,
    table: Table,
    rejected_files_table: Table,
    arrivals_table: Table,
    run: Run,
    options: CsvOptions = CsvOptions(),
    derived: Derived = Derived(),
    files_per_batch: int | None = None,
) -> StreamChain:
    """Ingest each new CSV file in a folder exactly once, into a table that other jobs may share.

    One stream stages valid records in ``arrivals_table`` with their file name and line number, and
    logs files with missing columns in ``rejected_files_table``. A second stream appends the first
    record for each new ID to ``table``.
    ``ingest_seq`` continues from the table's maximum, which is read on each start.
    """
    table.create(TRANSACTIONS)
    arrivals_table.create(TRANSACTIONS_WITH_FILE_POSITION)
    [(max_ingest_seq,)] = (
        table.read().selectExpr("zeroifnull(max(ingest_seq))").collect()
    )
    sequence_table = Table(spark, f"{run.checkpoint}/numbers")

    def stage_files(batch: MicroBatch) -> None:
        csv_batch = CsvBatch.of_lines(batch.rows, options)
        batch.append(rejected_files_table, csv_batch.refused_files())
        csv_batch.check()
        records, count = csv_batch.records()
        offset = _reserve_sequence_range(
            sequence_table, count, max_ingest_seq, batch.label
        )
        valid_df = get_valid_rows(
            records, ["ingest_seq", *FILE_ORDER], options.date_format
        )
        arrivals_table.append(
            valid_df.withColumn("ingest_seq", col("ingest_seq") + offset), batch.label
        )

    def start_file_stream(stage_run: Run) -> StreamingQuery:
        add_line_numbers = partial(number_lines, multiline=options.multiline)
        return stage_run.start(
            stream_text(spark, source_path, files_per_batch),
            stage_files,
            prepare=add_line_numbers,
        )

    def start_arrivals_stream(stage_run: Run) -> StreamingQuery:
        valid_df = stream_parquet(spark, arrivals_table.path, TRANSACTIONS)
        return _append_new_records(valid_df, table, stage_run, derived)

    return run.chain(files=start_file_stream, arrivals=start_arrivals_stream)


def with_lineage(table: Table, arrivals_table: Table) -> DataFrame:
    """Return the stored rows ingested from the folder, with their ``file_name`` and ``line_no``."""
    join_keys = [*ID_COLUMNS, "ingest_seq"]
    lineage_df = table.read().join(
        arrivals_table.read().select(*join_keys, *FILE_ORDER), join_keys
    )
    return lineage_df.select(*TRANSACTIONS_WITH_FILE_POSITION.names)


def upsert_feed(
    feed: DataFrame, table: Table, run: Run, derived: Derived = Derived()
) -> StreamingQuery:
    """Upsert new and corrected transactions, which may arrive out of order.

    A redelivered stale message never overwrites a correction.
    """
    messages = filter_valid_messages(feed)
    table.create(TRANSACTIONS)

    def upsert_batch(batch: MicroBatch) -> None:
        derived.refresh(table, batch.rows)
        batch.upsert(table, batch.rows, ID_COLUMNS)

    return stream_latest_records(messages, run, upsert_batch)


def _append_new_records(
    valid_df: DataFrame, table: Table, run: Run, derived: Derived
) -> StreamingQuery:
    table.create(TRANSACTIONS)

    def append_batch(batch: MicroBatch) -> None:
        if not table.has_label(batch.label):
            derived.refresh(table, batch.rows, are_new=True)
            batch.append(table, batch.rows)

    return stream_first_records(valid_df, run, append_batch, taken=table)


def _reserve_sequence_range(
    sequence_table: Table, count: int, max_ingest_seq: int, label: str
) -> int:
    """Reserve the next ``count`` sequence numbers and return the number preceding the range.

    Idempotent per label.
    """
    sequence_table.create(StructType.fromDDL("after bigint, last bigint"))
    offset_expr = f"greatest(max(last), {max_ingest_seq}L)"
    reserved_range = sequence_table.read().selectExpr(
        f"{offset_expr} AS after", f"{offset_expr} + {count} AS last"
    )
    return sequence_table.replace(reserved_range, label).first().after
