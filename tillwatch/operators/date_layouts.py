"""Detect the date format of each file from all of its records.

``records`` is always a DataFrame with ``file_name`` and ``transaction_date`` as a string.
"""

import logging

from pyspark.sql import DataFrame

from tillwatch.functions.cells import parse_timestamp
from tillwatch.functions.sql import (
    Sql,
    array,
    to_column_map,
    literal,
    to_aliased_columns,
    struct,
)
from tillwatch.skew.joins import lookup

logger = logging.getLogger(__name__)

ISO_DATE_FORMAT = "YYYY-MM-DD"

# In order of preference. Non-ISO formats also accept single-digit days and months.
DATE_FORMATS = (ISO_DATE_FORMAT, "MM/DD/YYYY", "DD/MM/YYYY", "YYYY/MM/DD", "DD.MM.YYYY")

_DATE_PART_PATTERNS = {"YYYY": r"(\d{4})", "MM": r"(\d\d?)", "DD": r"(\d\d?)"}


class AmbiguousDatesError(ValueError):
    """Raised when a file's dates match multiple formats equally well."""


def detect_date_formats(records: DataFrame) -> DataFrame:
    """Return each file's best-matching date format as ``date_layout``, or null if none matches.

    A file is ``ambiguous`` if another format matches as many values, e.g. when no day exceeds 12.
    Of the ``n_dates`` values, ``n_readable`` match, ranging from ``first_date`` to ``last_date``.
    """
    parsed_dates = {
        f"date_{index}": f"CAST({parse_timestamp(_to_iso_date('transaction_date', date_format))} AS DATE)"
        for index, date_format in enumerate(DATE_FORMATS)
    }
    format_stats = array(
        struct(
            layout=literal(date_format),
            n=f"count({column})",
            first=f"min({column})",
            last=f"max({column})",
        )
        for date_format, column in zip(DATE_FORMATS, parsed_dates)
    )
    output_columns = to_aliased_columns(
        date_layout="get(best, 0).layout",
        ambiguous="size(best) > 1",
        n_dates="n_dates",
        n_readable="array_max(fits.n)",
        first_date="get(best, 0).first",
        last_date="get(best, 0).last",
    )
    return (
        records.withColumns(to_column_map(**parsed_dates))
        .groupBy("file_name")
        .agg(
            *to_aliased_columns(
                n_dates="count_if(transaction_date != '')", fits=format_stats
            )
        )
        .withColumns(
            to_column_map(
                best="filter(fits, fit -> fit.n > 0 AND fit.n = array_max(fits.n))"
            )
        )
        .select("file_name", *output_columns)
    )


def check_ambiguity(date_formats: DataFrame, strict: bool = False) -> None:
    """Log a warning for each file with an ambiguous date format, then raise if ``strict``."""
    ambiguous_files = date_formats.filter("ambiguous").select(
        "file_name", "date_layout"
    )
    for file_name, date_format in ambiguous_files.toLocalIterator():
        logger.warning(
            "The dates of %s are ambiguous, and taken as %s", file_name, date_format
        )
    if strict and (count := ambiguous_files.count()):
        raise AmbiguousDatesError(
            f"The dates of {count} file(s) fit more than one layout"
        )


def with_iso_dates(records: DataFrame, date_formats: DataFrame) -> DataFrame:
    """Normalize dates to ISO 8601. Dates that do not match their file's format stay unparseable."""
    when_clauses = " ".join(
        f"WHEN {literal(fmt)} THEN {_to_iso_date('transaction_date', fmt)}"
        for fmt in DATE_FORMATS
    )
    joined = lookup(
        records, date_formats.select("file_name", "date_layout"), ["file_name"]
    )
    iso_date = to_column_map(transaction_date=f"CASE date_layout {when_clauses} END")
    return joined.withColumns(iso_date).drop("date_layout")


def _to_iso_date(date_expr: Sql, date_format: str) -> Sql:
    """Build SQL to convert a date to ISO, keeping any time suffix; null on a format mismatch."""
    if date_format == ISO_DATE_FORMAT:
        return date_expr
    separator = "/" if "/" in date_format else "."
    parts = date_format.split(separator)
    date_regex = f"[{separator}]".join(_DATE_PART_PATTERNS[part] for part in parts)
    pattern = literal(rf"(?s)\A *{date_regex}((?:[ T].*)?)\z")

    def extract_group(index: int) -> Sql:
        return f"regexp_extract({date_expr}, {pattern}, {index})"

    padded = (
        f"lpad({extract_group(parts.index(part) + 1)}, {len(part)}, '0')"
        for part in _DATE_PART_PATTERNS
    )
    return f"IF({date_expr} RLIKE {pattern}, concat_ws('-', {', '.join(padded)}) || {extract_group(4)}, NULL)"
