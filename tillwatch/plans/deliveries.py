"""CSV batch ingestion: header validation and ordered record extraction."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import extraction
from tillwatch.operators.date_layouts import (
    check_ambiguity,
    detect_date_formats,
    with_iso_dates,
)
from tillwatch.scratch import materialize
from tillwatch.skew.joins import fits_broadcast
from tillwatch.sources import csv_lines


@dataclass(frozen=True)
class CsvOptions:
    """CSV parsing options for the load job."""

    strict: bool = False
    """Whether a file with missing columns or ambiguous dates fails the whole load."""

    multiline: bool = False
    """Whether to allow line breaks in quoted fields and quotes in unquoted fields."""

    date_format: str | None = None
    """A Spark datetime pattern for dates that are not ISO 8601."""

    detect_dates: bool = False
    """Whether to parse each file's dates with the format that matches the most values."""

    def __post_init__(self) -> None:
        if self.date_format and self.detect_dates:
            raise ValueError("Either give a date format or have it detected, not both")


@dataclass(frozen=True)
class CsvBatch:
    """The ``headers`` and ``lines`` of a CSV batch. Lines are numbered or raw scan output."""

    lines: DataFrame
    headers: DataFrame
    options: CsvOptions

    @classmethod
    def of_lines(cls, lines: DataFrame, options: CsvOptions) -> Self:
        """Create a batch from a DataFrame of numbered lines in any order."""
        return cls(lines, extraction.check_headers(lines), options)

    @classmethod
    def of_files(
        cls, spark: SparkSession, source_path: str, options: CsvOptions
    ) -> Self:
        """Create a batch from a file or folder, skipping line numbering if no shuffle is needed."""
        if not options.multiline:
            raw_lines = csv_lines.scan_lines(spark, source_path)
            headers = extraction.validate_header_lines(
                csv_lines.extract_headers(raw_lines)
            )
            if fits_broadcast(headers):
                return cls(raw_lines, headers, options)
        return cls.of_lines(
            csv_lines.read_lines(spark, source_path, options.multiline), options
        )

    def refused_files(self) -> DataFrame:
        """Return the rejected files and their missing columns."""
        return extraction.refused_files(self.headers)

    def check(self) -> None:
        """Warn about each rejected file, or raise in strict mode."""
        extraction.report_rejected_files(self.headers, self.options.strict)

    def is_refused_whole(self) -> bool:
        """Return True if no file was accepted."""
        return self.headers.filter("accepted").isEmpty()

    def records(self) -> tuple[DataFrame, int]:
        """Return all records as string fields with their ``ingest_seq``, and the record count."""
        if "line_no" in self.lines.columns:
            parsed = materialize(
                extraction.parse_records(self.lines, self.headers), "records"
            )
            records = extraction.add_ingest_seq(parsed)
            count = parsed.count()
        else:
            records, count = csv_lines.assign_ingest_seq(
                extraction.parse_unnumbered_records(self.lines, self.headers)
            )
        if self.options.detect_dates:
            date_formats = materialize(detect_date_formats(records), "layouts")
            check_ambiguity(date_formats, self.options.strict)
            records = with_iso_dates(records, date_formats)
        return records, count
