"""Parse the lines of CSV files, each with its own header, into records of string columns.

``lines`` is always a DataFrame of ``file_name``, ``line_no`` and ``line_text``, one line per record.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.functions.cells import null_if_missing, with_pushdown_barrier
from tillwatch.functions.csv_text import unescape_field, parse_header, split_fields
from tillwatch.functions.sql import (
    Sql,
    array,
    to_column_map,
    literal,
    to_aliased_columns,
)
from tillwatch.operators.cleaning import IS_VALID, MissingColumnsError, cast_columns
from tillwatch.schema import TRANSACTION_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.skew.joins import lookup
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

logger = logging.getLogger(__name__)

FILE_ORDER = ("file_name", "line_no")

# The user-facing columns returned by ``check_headers``.
HEADER_CHECK_COLUMNS = ("accepted", "missing_columns", "extra_columns", "data_lines")


def check_headers(
    lines: DataFrame, required: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Return each file's ``accepted`` flag, missing and extra columns, and column positions.

    Other functions in this module take the result as ``headers``, so it is computed only once.
    Any additional ``required`` columns must come after the ten transaction columns.
    """
    header_aggs = to_aliased_columns(
        header_line="min(line_no)",
        header="min_by(line_text, line_no)",
        data_lines="count(*) - 1",
    )
    return validate_header_lines(lines.groupBy("file_name").agg(*header_aggs), required)


def validate_header_lines(
    files: DataFrame, required: Sequence[str] = TRANSACTION_COLUMNS
) -> DataFrame:
    """Run the ``check_headers`` validation on a DataFrame holding each file's ``header`` line."""
    required_array = array(map(literal, required))
    validation_columns = to_column_map(
        accepted=f"size(array_except({required_array}, names)) = 0",
        missing_columns=f"sort_array(array_except({required_array}, names))",
        extra_columns=f"sort_array(array_except(names, {required_array}))",
        width="size(names)",
        places=f"transform({required_array}, name -> int(array_position(names, name)) - 1)",
        header_is_record=f"{split_fields('header')} IS NOT NULL",
    )
    headers = files.withColumns(
        to_column_map(names=parse_header("header"))
    ).withColumns(validation_columns)
    return materialize(headers.drop("header", "names"), "headers")


def refused_files(headers: DataFrame) -> DataFrame:
    """Return the rejected files and their missing columns."""
    return headers.filter("NOT accepted").select("file_name", "missing_columns")


def report_rejected_files(headers: DataFrame, strict: bool = False) -> None:
    """Log a warning for each rejected file, then log the total, or raise if ``strict``."""
    count = 0
    for count, (file_name, missing) in enumerate(
        refused_files(headers).toLocalIterator(), 1
    ):
        reason = f"{file_name} has no {', '.join(missing)}"
        logger.warning("Refused: %s", reason)
    if count and strict:
        raise MissingColumnsError(
            f"{count} file(s) refused, all named in the log; {reason}"
        )
    if count:
        logger.warning("%d file(s) refused in all", count)


def split_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each data line into ``fields``, setting ``fault`` if it cannot be read as a record."""
    header_metadata = headers.select(
        "file_name", "accepted", "header_line", "width", "places"
    )
    error_expr = """CASE
        WHEN NOT accepted THEN 'refused_file'
        WHEN line_text = '' THEN 'empty_line'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) > width THEN 'too_many_fields' END"""
    return (
        lookup(lines, header_metadata, ["file_name"])
        .filter("line_no > header_line")
        .withColumns(
            to_column_map(fields=with_pushdown_barrier(split_fields("line_text")))
        )
        .withColumns(to_column_map(fault=error_expr))
    )


def unread_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the raw lines that a load skips, with their ``fault``, so they can be repaired."""
    unparsed = split_lines(lines, headers).filter("fault IS NOT NULL")
    return unparsed.select(*FILE_ORDER, "fault", "line_text")


def parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the file name, line number and ten string columns of each record in accepted files."""
    return (
        split_lines(lines, headers)
        .filter("fault IS NULL")
        .select(*FILE_ORDER, *_cell_columns())
    )


def parse_unnumbered_records(
    unnumbered_lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Parse unnumbered lines, preserving order; ``headers`` must be small enough to broadcast.

    A header cannot be identified without line numbers, so it is included if ``header_is_record``.
    """
    header_metadata = headers.filter("accepted").select(
        "file_name", "header_is_record", "width", "places"
    )
    return (
        unnumbered_lines.join(broadcast(header_metadata), "file_name")
        .withColumns(
            to_column_map(fields=with_pushdown_barrier(split_fields("line_text")))
        )
        .filter("fields IS NOT NULL AND size(fields) <= width")
        .select(
            *unnumbered_lines.drop("line_text").columns,
            "header_is_record",
            *_cell_columns(),
        )
    )


def read_column(lines: DataFrame, headers: DataFrame, column_name: str) -> DataFrame:
    """Return one column's raw value for each record, plus a null row for each accepted file."""
    value_column = to_aliased_columns(
        **{column_name: unescape_field(_field_expr(column_name))}
    )
    raw_values = (
        split_lines(lines, headers)
        .filter("fault IS NULL")
        .select("file_name", *value_column)
    )
    return raw_values.unionByName(headers.filter("accepted").select("file_name"), True)


def add_ingest_seq(records: DataFrame) -> DataFrame:
    """Add a 1-based ``ingest_seq`` to materialized records, ordered by file name and line number."""
    row_number_window = SlicedWindow(
        [], FILE_ORDER, [GroupAggregate("ingest_seq", "1", running=True)]
    )
    return row_number_window.apply(records).select(
        *FILE_ORDER, "ingest_seq", *TRANSACTION_COLUMNS
    )


def extract_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse and number the records, materializing in between so lines are split only once."""
    return add_ingest_seq(materialize(parse_records(lines, headers), "records"))


def count_line_outcomes(
    lines: DataFrame, headers: DataFrame, date_format: str | None = None
) -> DataFrame:
    """Count the rejected, skipped, invalid, duplicate and loaded lines in each file."""
    typed = cast_columns(parse_records(lines, headers), date_format)
    valid_id = to_aliased_columns(valid_id=f"IF({IS_VALID}, transaction_id, NULL)")
    records = materialize(typed.select("file_name", *valid_id), "records")
    extracted_counts = records.groupBy("file_name").agg(
        *to_aliased_columns(extracted_rows="count(*)", valid_rows="count(valid_id)")
    )
    loaded_counts = (
        records.dropna(subset="valid_id")
        .groupBy("valid_id")
        .agg(*to_aliased_columns(file_name="min(file_name)"))
        .groupBy("file_name")
        .agg(*to_aliased_columns(loaded_rows="count(*)"))
    )
    counts = headers.join(extracted_counts, "file_name", "left").join(
        loaded_counts, "file_name", "left"
    )
    return counts.fillna(0).selectExpr(
        "file_name",
        "data_lines",
        "IF(accepted, 0, data_lines) AS refused_lines",
        "IF(accepted, data_lines - extracted_rows, 0) AS skipped_lines",
        "extracted_rows",
        "extracted_rows - valid_rows AS invalid_rows",
        "valid_rows - loaded_rows AS duplicate_rows",
        "loaded_rows",
    )


def _field_expr(column_name: str) -> Sql:
    return f"get(fields, get(places, {TRANSACTION_COLUMNS.index(column_name)}))"


def _cell_columns() -> list[Column]:
    # Missing-value markers never contain quotes, so they can be detected before unescaping.
    exprs = {
        name: unescape_field(null_if_missing(_field_expr(name)))
        for name in TRANSACTION_COLUMNS
    }
    return to_aliased_columns(**exprs)
