"""Access to a data directory's tables, each a Parquet file or directory ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schema
from tillwatch.scratch import scratch_path
from tillwatch.sources.tables import Table, stream_parquet

SCHEMAS = {
    "txn_ledger": schema.TRANSACTIONS,
    "txn_csv_lines": schema.CSV_LINES,
    "txn_extract": schema.RAW_TRANSACTIONS,
    "txn_feed": schema.FEED,
    "detector_scores": schema.DETECTOR_SCORES,
    "cash_series": schema.CASH_POSTINGS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. Its files are unordered, so they are read as a single backlog."""
    return stream_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction ledger."""
    return read(spark, data_dir, "txn_ledger")


def new_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a handle to an unwritten scratch table scoped to the Spark application."""
    return Table(spark, scratch_path(spark, name))


def copy_ledger(spark: SparkSession, data_dir: str) -> Table:
    """Copy the ledger to a scratch table that a job can modify."""
    table = new_scratch_table(spark, "transactions")
    table.replace(read_ledger(spark, data_dir))
    return table
