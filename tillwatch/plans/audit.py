"""Data quality audit of a CSV batch: which rows a load would accept, and why it rejects others."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import cleaning, extraction
from tillwatch.operators.date_layouts import detect_date_formats
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.scratch import materialize, scratch_scope
from tillwatch.sources.csv_lines import read_lines
from tillwatch.sources.tables import Table


def audit_files(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    options: CsvOptions = CsvOptions(),
) -> dict[str, DataFrame]:
    """Write audit tables under ``output_path`` and return them by name, without running the load.

    Every non-header line is either loadable or reported in ``unread_lines`` or ``rejected_rows``.
    Both tables include the file name and line number so the sender can fix the data. Dates are
    validated as ISO 8601 or against the given format; ``date_layouts`` shows what per-file format
    detection would find instead.
    """
    date_format = options.date_format
    with scratch_scope(spark):
        lines = read_lines(spark, source_path, options.multiline)
        headers = extraction.check_headers(lines)
        records = materialize(extraction.extract_records(lines, headers), "records")
        reports = {
            "headers": headers.select("file_name", *extraction.HEADER_CHECK_COLUMNS),
            "file_counts": extraction.count_line_outcomes(lines, headers, date_format),
            "unread_lines": extraction.unread_lines(lines, headers),
            "rejected_rows": cleaning.rejected_rows(records, date_format),
            "column_quality": cleaning.profile_column_quality(records, date_format),
            "date_layouts": detect_date_formats(records),
            "id_conflicts": cleaning.id_conflicts(records, date_format),
        }
        return {
            name: Table(spark, f"{output_path}/{name}").replace(df)
            for name, df in reports.items()
        }
