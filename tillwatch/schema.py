"""Column names and schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TRANSACTION_FIELDS = [
    StructField("transaction_id", StringType()),
    StructField("transaction_date", TimestampNTZType()),
    StructField("account_id", StringType()),
    StructField("transaction_type", StringType()),
    StructField("amount", DoubleType()),
    StructField("merchant", StringType()),
    StructField("category", StringType()),
    StructField("region", StringType()),
    StructField("channel", StringType()),
    StructField("is_anomaly", IntegerType()),
]

# Spark tables are unordered, so ingestion order is stored in a column.
_INGEST_SEQ = StructField("ingest_seq", LongType())

# Columns required in every transaction source.
TRANSACTION_COLUMNS = tuple(field.name for field in _TRANSACTION_FIELDS)

# Primary key of the transactions table.
ID_COLUMNS = ["transaction_id"]

# A row with a null in any of these columns is invalid.
NON_NULL_COLUMNS = ("transaction_id", "transaction_date", "account_id", "amount")

# Non-key columns, which can differ between versions of the same transaction.
DETAIL_COLUMNS = TRANSACTION_COLUMNS[1:]

# The stored transactions table.
TRANSACTIONS = StructType([*_TRANSACTION_FIELDS, _INGEST_SEQ])

# Transactions parsed into string columns, before type casting.
RAW_TRANSACTIONS = StructType(
    [_INGEST_SEQ, *(StructField(name, StringType()) for name in TRANSACTION_COLUMNS)]
)

# Typed but unvalidated transactions with at-least-once delivery.
FEED = StructType(
    [_INGEST_SEQ, StructField("received_at", TimestampNTZType()), *_TRANSACTION_FIELDS]
)

_FILE_POSITION_FIELDS = [
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
]

# Text files, one row per line.
CSV_LINES = StructType([*_FILE_POSITION_FIELDS, StructField("line_text", StringType())])

# Cleaned CSV records with their source file and line number.
TRANSACTIONS_WITH_FILE_POSITION = StructType([*TRANSACTIONS, *_FILE_POSITION_FIELDS])

# Scores from external detectors, with each transaction's ground-truth label.
DETECTOR_SCORES = StructType(
    [
        StructField("score_id", LongType()),
        StructField("detector", StringType()),
        StructField("transaction_id", StringType()),
        StructField("scored_at", TimestampNTZType()),
        StructField("anomaly_score", DoubleType()),
        StructField("is_anomaly", IntegerType()),
    ]
)

# Net cash postings per branch; postings on the same date are summed.
CASH_POSTINGS = StructType(
    [
        StructField("series_key", StringType()),
        StructField("flow_date", DateType()),
        StructField("net_flow", DoubleType()),
    ]
)
