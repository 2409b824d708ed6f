"""Lossless CSV export of the transactions table."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.filesystem import exists
from tillwatch.schema import TRANSACTIONS
from tillwatch.sources.folders import OutputFolder

# RFC 4180 quoting, preserving surrounding whitespace and microsecond precision.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV files with quoted line breaks are not splittable, so keep them small.
MAX_ROWS_PER_FILE = 1_000_000


def write_export(transactions_df: DataFrame, path: str) -> str:
    """Write CSV files with headers to a directory and return its path.

    Any previous export is replaced, for all readers, only once the new files are complete.
    """
    export_df = transactions_df.select(*TRANSACTIONS.names)
    writer = export_df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    output_folder = OutputFolder(transactions_df.sparkSession, path)
    output_folder.write(writer.csv, replacing=output_folder.names())
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as typed rows. Empty strings become null; strings like NA are preserved."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No export at {path}")
    OutputFolder(spark, path).require_settled()
    reader = spark.read.schema(TRANSACTIONS).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.option("enforceSchema", False).csv(path)
