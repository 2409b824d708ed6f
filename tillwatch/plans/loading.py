"""Jobs that load and update the transactions table and its ``derived`` tables.

Each job updates the table in a single atomic write, so an interrupted job is safe to rerun.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators.cleaning import (
    MissingColumnsError,
    clean,
    rejected_rows,
    require_columns,
    require_unique_ids,
)
from tillwatch.operators.feeds import (
    get_latest_versions,
    get_new_transactions,
    filter_valid_messages,
)
from tillwatch.plans.deliveries import CsvOptions, CsvBatch
from tillwatch.plans.refresh import Derived
from tillwatch.schema import ID_COLUMNS, TRANSACTIONS
from tillwatch.scratch import materialize
from tillwatch.skew.joins import semi_join_batch
from tillwatch.sources.csv_export import read_export
from tillwatch.sources.tables import Table

logger = logging.getLogger(__name__)


class AllFilesRejectedError(MissingColumnsError):
    """Raised when every file in a batch is rejected, so loading it would empty the table."""


@dataclass(frozen=True)
class LoadReport:
    """Extracted and loaded row counts for a load, along with its rejected files."""

    extracted_rows: int
    loaded_rows: int
    refused_files: DataFrame

    def counts(self) -> DataFrame:
        """Return the extracted and loaded row counts as a single-row DataFrame."""
        return self.refused_files.sparkSession.range(1, numPartitions=1).select(
            lit(self.extracted_rows).cast("long").alias("extracted_rows"),
            lit(self.loaded_rows).cast("long").alias("loaded_rows"),
        )


def create_transactions_table(spark: SparkSession, table_path: str) -> Table:
    """Create the transactions table if missing. An existing table keeps its schema and rows."""
    transactions = Table(spark, table_path)
    transactions.create(TRANSACTIONS)
    return transactions


def run_etl(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    options: CsvOptions = CsvOptions(),
    derived: Derived = Derived(),
) -> LoadReport:
    """Overwrite the table with the cleaned records from a directory of CSV files.

    Each file is parsed using its own header. Files missing required columns are skipped and
    recorded, with their missing columns, in the sibling ``refused_files`` table. If every file is
    rejected and the table has rows, raise ``AllFilesRejectedError`` and leave the table unchanged.
    """
    target = Table(spark, table_path)
    batch = CsvBatch.of_files(spark, source_dir, options)
    rejected_files = target.neighbour("refused_files").replace(batch.refused_files())
    batch.check()
    if batch.is_refused_whole() and target.exists() and not target.read().isEmpty():
        raise AllFilesRejectedError(
            f"No file in {source_dir} has the required columns; nothing changed"
        )
    records, extracted_rows = batch.records()
    loaded_df = target.replace(clean(records, date_format=options.date_format))
    derived.rebuild(target)
    report = LoadReport(extracted_rows, loaded_df.count(), rejected_files)
    logger.info(
        "Extracted %d records and loaded %d", report.extracted_rows, report.loaded_rows
    )
    return report


def quarantine(raw_df: DataFrame, table_path: str) -> DataFrame:
    """Write and return the rows rejected by cleaning, with their raw values and the reason."""
    return Table(raw_df.sparkSession, table_path).replace(rejected_rows(raw_df))


def reload_table(
    table: Table, transactions: DataFrame, derived: Derived = Derived()
) -> None:
    """Overwrite the table with typed transactions. Duplicate IDs abort the load with no changes."""
    typed_df = require_columns(transactions, TRANSACTIONS.names).to(TRANSACTIONS)
    table.replace(require_unique_ids(typed_df))
    derived.rebuild(table)


def restore_export(
    table: Table, export_path: str, derived: Derived = Derived()
) -> None:
    """Overwrite the table from an export, preserving ``ingest_seq`` and string values."""
    reload_table(table, read_export(table.spark, export_path), derived)


def insert_new_transactions(
    table: Table, feed: DataFrame, derived: Derived = Derived()
) -> DataFrame:
    """Append and return the feed transactions whose IDs are not already in the table.

    If the table has an ``origin`` column, it is set to "feed" for the inserted rows.
    """
    existing_df = table.read()
    new_df = materialize(get_new_transactions(feed, existing_df), "new")
    derived.refresh(table, new_df, are_new=True)
    table.append(
        new_df.withColumn("origin", lit("feed"))
        if "origin" in existing_df.columns
        else new_df
    )
    return new_df


def apply_corrections(
    table: Table, feed: DataFrame, derived: Derived = Derived()
) -> DataFrame:
    """Upsert and return the latest valid version of each transaction in the feed.

    If the table has an ``action`` column, it is set to "updated" or "inserted" for those rows.
    """
    existing_df = table.read()
    changes = get_latest_versions(feed)
    if "action" in existing_df.columns:
        matched_ids = semi_join_batch(
            existing_df.select(*ID_COLUMNS), filter_valid_messages(feed), ID_COLUMNS
        )
        update_actions = matched_ids.withColumn("action", lit("updated"))
        changes = changes.join(update_actions, ID_COLUMNS, "left").fillna(
            {"action": "inserted"}
        )
    changes = materialize(changes, "corrections")
    derived.refresh(table, changes)
    table.upsert(changes, ID_COLUMNS)
    return changes.drop("action")
