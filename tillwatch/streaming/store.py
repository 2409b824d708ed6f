"""Keep a store's transactions, daily KPIs and features consistent across ingestion jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import loading
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.plans.refresh import Derived
from tillwatch.schema import ID_COLUMNS
from tillwatch.scratch import scratch_scope
from tillwatch.sources.tables import Table
from tillwatch.streaming.loading import load_csv_folder
from tillwatch.streaming.runner import StreamChain, Run

logger = logging.getLogger(__name__)


def start_store_ingestion(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    options: CsvOptions = CsvOptions(),
    interval: str | None = None,
) -> StreamChain:
    """Ingest each new CSV file in ``source_path`` into the store's ``transactions`` exactly once.

    The ``arrivals`` table records row lineage, and ``refused_arrivals`` lists rejected files.
    """
    table = Table(spark, f"{store_path}/transactions")
    run = Run(f"{store_path}/_progress/folder", interval)
    audit_tables = table.neighbour("refused_arrivals"), table.neighbour("arrivals")
    return load_csv_folder(
        spark, source_path, table, *audit_tables, run, options, Derived.beside(table)
    )


def update_store(
    store_path: str,
    run_id: str,
    full_load_path: str,
    incremental_path: str,
    feed: DataFrame,
    options: CsvOptions = CsvOptions(),
) -> None:
    """Run a full load, ingest incremental files, then apply the feed's inserts and corrections.

    If all its files are rejected, the full load is logged and skipped. ``daily_kpis`` and
    ``features`` are up to date after every stage. To resume an interrupted run, reuse its
    ``run_id``: a completed full load is skipped, and the later stages are idempotent.
    """
    spark = feed.sparkSession
    table = loading.create_transactions_table(spark, f"{store_path}/transactions")
    derived = Derived(table.neighbour("daily_kpis"), table.neighbour("features"))
    derived.rebuild(table, only_missing=True)
    with scratch_scope(spark):
        if not (report_table := table.neighbour("load_report")).has_label(run_id):
            try:
                load_result = loading.run_etl(
                    spark, full_load_path, table.path, options, derived
                )
                report_table.replace(load_result.counts(), run_id)
            except loading.AllFilesRejectedError as error:
                logger.warning("%s", error)
        start_store_ingestion(
            spark, incremental_path, store_path, options
        ).awaitTermination()
        inserted_df = loading.insert_new_transactions(table, feed, derived)
        remaining_df = feed.join(inserted_df, [*ID_COLUMNS, "ingest_seq"], "left_anti")
        loading.apply_corrections(table, remaining_df, derived)
