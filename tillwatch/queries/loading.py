"""Queries for extracting, cleaning, loading and exporting transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators import cleaning, extraction
from tillwatch.operators.date_layouts import detect_date_formats
from tillwatch.operators.profiling import profile
from tillwatch.operators.quoted_lines import merge_multiline_records
from tillwatch.plans import loading, reporting
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.datasets import (
    SCHEMAS,
    read_ledger,
    get_table_path,
    read,
    new_scratch_table,
)
from tillwatch.schema import (
    CSV_LINES,
    DETAIL_COLUMNS,
    NON_NULL_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
)
from tillwatch.scratch import scratch_path
from tillwatch.sources.csv_export import read_export, write_export


def create_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the table, rerun creation, and report the schema and both row counts."""
    table = loading.create_transactions_table(
        spark, scratch_path(spark, "transactions")
    )
    rows_after_create = table.read().count()
    table.append(read_ledger(spark, data_dir))
    recreated_table = loading.create_transactions_table(spark, table.path)
    return profile({"transactions": recreated_table.read()}).select(
        "column_name",
        "position",
        "data_type",
        lit(rows_after_create).cast("long").alias("rows_after_create"),
        col("row_count").alias("rows_after_rerun"),
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns, types and row counts of the transaction, score and cash tables."""
    return reporting.profile_store(spark, data_dir, only=SCHEMAS)


_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SCHEMAS
)
PROFILE_TABLES_SQL = f"""
SELECT table_name, column_name, ordinal_position AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
    row_count
FROM information_schema.columns JOIN ({_ROW_COUNTS}) USING (table_name)
"""

CREATE_TRANSACTIONS_TABLE_SQL = f"""
SELECT column_name, position, data_type, 0::BIGINT AS rows_after_create,
    row_count AS rows_after_rerun
FROM ({PROFILE_TABLES_SQL}) WHERE table_name = 'txn_ledger'
"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV header for the ten required columns and list missing or extra ones."""
    headers_df = extraction.check_headers(read(spark, data_dir, "txn_csv_lines"))
    return headers_df.select("file_name", *extraction.HEADER_CHECK_COLUMNS)


def _fields(line_expr: str) -> str:
    field_pattern = '(?:"(?:[^"]|"")*"|[^",]*)'
    return f"""CASE WHEN {line_expr} <> '' AND regexp_full_match({line_expr}, '{field_pattern}(,{field_pattern})*') THEN [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(',' || {line_expr}, ',({field_pattern})', 1)] END"""


_REQUIRED_COLUMNS = list(TRANSACTION_COLUMNS)
_HEADERS = rf"""(
    SELECT file_name, header_line, data_lines,
        [lower(regexp_replace(n, '^\s+|\s+$', '', 'g')) FOR n IN coalesce({_fields("header")}, [])]
            AS names,
        list_has_all(names, {_REQUIRED_COLUMNS}) AS accepted
    FROM (
        SELECT file_name, min(line_no) AS header_line, count(*) - 1 AS data_lines,
            regexp_replace(arg_min(line_text, line_no), '^' || chr(65279), '') AS header
        FROM txn_csv_lines GROUP BY file_name))"""

CSV_HEADER_CHECK_SQL = f"""
SELECT file_name, accepted,
    list_sort([n FOR n IN {_REQUIRED_COLUMNS} IF NOT list_contains(names, n)]) AS missing_columns,
    list_sort(list_distinct([n FOR n IN names IF NOT list_contains({_REQUIRED_COLUMNS}, n)]))
        AS extra_columns,
    data_lines
FROM {_HEADERS}
"""


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted CSV files into string columns using each file's header, in file order."""
    lines_df = read(spark, data_dir, "txn_csv_lines")
    headers_df = extraction.check_headers(lines_df)
    extraction.report_rejected_files(headers_df)
    return extraction.extract_records(lines_df, headers_df)


_CELLS = ", ".join(
    f"""CASE WHEN cells[list_position(names, '{name}')] NOT IN ({sql.MISSING_MARKER_LIST})
        THEN cells[list_position(names, '{name}')] END AS {name}"""
    for name in TRANSACTION_COLUMNS
)
CSV_EXTRACT_SQL = f"""
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS ingest_seq, {_CELLS}
FROM (SELECT *, {_fields("line_text")} AS cells FROM txn_csv_lines)
JOIN {_HEADERS} USING (file_name)
WHERE accepted AND line_no > header_line AND len(cells) <= len(names)
"""

# Valid, deduplicated transactions from the CSV files, with source file and line number.
LOADED_FILES_SQL = f"SELECT * FROM {sql.clean_rows(f'({CSV_EXTRACT_SQL})')}"


def unread_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text and failure reason of each unparsed line so it can be repaired."""
    lines_df = read(spark, data_dir, "txn_csv_lines")
    return extraction.unread_lines(lines_df, extraction.check_headers(lines_df))


UNREAD_CSV_LINES_SQL = f"""
SELECT file_name, line_no,
    CASE WHEN NOT accepted THEN 'refused_file' WHEN line_text = '' THEN 'empty_line'
        WHEN {_fields("line_text")} IS NULL THEN 'broken_quoting'
        ELSE 'too_many_fields' END AS fault,
    line_text
FROM txn_csv_lines JOIN {_HEADERS} USING (file_name)
ANTI JOIN ({CSV_EXTRACT_SQL}) USING (file_name, line_no)
WHERE line_no > header_line
"""


def etl_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by load outcome: refused, skipped, invalid, duplicate or loaded."""
    lines_df = read(spark, data_dir, "txn_csv_lines")
    return extraction.count_line_outcomes(lines_df, extraction.check_headers(lines_df))


ETL_FILE_COUNTS_SQL = f"""
WITH records AS (SELECT *, ({sql.IS_VALID}) AS valid FROM {sql.typed(f"({CSV_EXTRACT_SQL})")}),
judged AS (
    SELECT file_name, valid,
        row_number() OVER (PARTITION BY valid, transaction_id ORDER BY ingest_seq) AS copy
    FROM records)
SELECT file_name, data_lines,
    CASE WHEN accepted THEN 0 ELSE data_lines END AS refused_lines,
    CASE WHEN accepted THEN data_lines - count(valid) ELSE 0 END AS skipped_lines,
    count(valid) AS extracted_rows,
    count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (valid AND copy > 1) AS duplicate_rows,
    count(*) FILTER (valid AND copy = 1) AS loaded_rows
FROM {_HEADERS} LEFT JOIN judged USING (file_name)
GROUP BY file_name, data_lines, accepted
"""


def coerce_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw extract's columns, setting missing or unparseable values to null."""
    return cleaning.cast_columns(read(spark, data_dir, "txn_extract"))


COERCE_CELLS_SQL = f"SELECT * FROM {sql.typed('txn_extract')}"


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows with a non-null ID, date, account and amount, including duplicates."""
    return cleaning.get_valid_rows(read(spark, data_dir, "txn_extract"))


DROP_INVALID_SQL = f"""
SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq FROM {sql.typed("txn_extract")} WHERE {sql.IS_VALID}
"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, validate and deduplicate the raw extract, keeping the first valid row per ID."""
    return cleaning.clean(read(spark, data_dir, "txn_extract"))


CLEAN_TRANSACTIONS_SQL = f"SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq FROM {sql.clean_rows('txn_extract')}"


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows dropped by cleaning and read them back with rejection reasons."""
    raw_df = read(spark, data_dir, "txn_extract")
    rejected_df = loading.quarantine(raw_df, scratch_path(spark, "rejects"))
    return rejected_df.select("ingest_seq", "reason", "kept_seq", *NON_NULL_COLUMNS)


QUARANTINE_REJECTS_SQL = f"""
SELECT raw.ingest_seq,
    CASE WHEN t.transaction_id IS NULL THEN 'missing_id'
        WHEN t.transaction_date IS NULL THEN 'bad_date'
        WHEN t.account_id IS NULL THEN 'missing_account'
        WHEN t.amount IS NULL THEN 'bad_amount' ELSE 'duplicate' END AS reason,
    kept.ingest_seq AS kept_seq,
    raw.transaction_id, raw.transaction_date, raw.account_id, raw.amount
FROM txn_extract raw
JOIN {sql.typed("txn_extract")} t ON t.ingest_seq = raw.ingest_seq
LEFT JOIN {sql.clean_rows("txn_extract")} kept ON kept.transaction_id = t.transaction_id
WHERE kept.ingest_seq IS DISTINCT FROM raw.ingest_seq
"""


def extract_column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparseable and usable values in each raw column."""
    return cleaning.profile_column_quality(read(spark, data_dir, "txn_extract"))


EXTRACT_COLUMN_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({name} IS NULL OR {name} IN ({sql.MISSING_MARKER_LIST})) AS missing_cells,
        count(*) FILTER ({name} NOT IN ({sql.MISSING_MARKER_LIST}) AND {cast_expr} IS NULL) AS unreadable_cells,
        count({cast_expr}) AS usable_cells
    FROM txn_extract""" for name, cast_expr in sql.TYPED_CELLS.items())


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and which columns, if any, conflict between their rows."""
    return cleaning.id_conflicts(read(spark, data_dir, "txn_extract"))


_CONFLICTING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(DETAIL_COLUMNS)
)
DUPLICATE_ID_CONFLICTS_SQL = f"""
SELECT transaction_id, count(*) AS n_rows, count(DISTINCT row({sql.TRANSACTION_SELECT_LIST})) AS n_versions,
    min(ingest_seq) AS kept_seq, max(ingest_seq) AS last_seq,
    list_filter([{_CONFLICTING_COLUMNS_SQL}], lambda n: n IS NOT NULL) AS differing_columns
FROM {sql.typed("txn_extract")} WHERE {sql.IS_VALID}
GROUP BY transaction_id HAVING count(*) > 1
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger to CSV and read it back."""
    export_dir = scratch_path(spark, "export")
    write_export(read_ledger(spark, data_dir), export_dir)
    return read_export(spark, export_dir)


CSV_EXPORT_SQL = """
SELECT nullif(transaction_id, '') AS transaction_id, transaction_date,
    nullif(account_id, '') AS account_id, nullif(transaction_type, '') AS transaction_type, amount,
    nullif(merchant, '') AS merchant, nullif(category, '') AS category,
    nullif(region, '') AS region, nullif(channel, '') AS channel, is_anomaly, ingest_seq
FROM txn_ledger
"""


def reload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the ledger from its CSV export, preserving the values of all eleven columns."""
    export = write_export(read_ledger(spark, data_dir), scratch_path(spark, "export"))
    table = new_scratch_table(spark, "transactions")
    loading.restore_export(table, export)
    return table.read()


RELOAD_EXPORT_SQL = CSV_EXPORT_SQL


def csv_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date format, and any ambiguity, of each export file with all eleven columns."""
    lines_df = spark.read.schema(CSV_LINES).parquet(
        get_table_path(data_dir, "txn_export_lines")
    )
    records_df = merge_multiline_records(lines_df)
    headers_df = extraction.check_headers(records_df, TRANSACTIONS.names)
    return detect_date_formats(
        extraction.read_column(records_df, headers_df, "transaction_date")
    )
