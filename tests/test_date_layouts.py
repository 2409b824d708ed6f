"""Tests for per-file date format detection, using synthetic files."""

import re
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import HEADER, csv_line, make_transaction
from tillwatch.operators.date_layouts import (
    DATE_FORMATS,
    AmbiguousDatesError,
    detect_date_formats,
)
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.plans.loading import run_etl
from tillwatch.queries.datasets import get_table_path
from tillwatch.queries.loading import csv_date_layouts
from tillwatch.schema import TRANSACTIONS

TIME_PATTERN = (
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?(Z|[+-]\d\d:\d\d)?)?"
)


def parse_date(value: str, date_format: str) -> date | None:
    digits = r"\d\d" if date_format == DATE_FORMATS[0] else r"\d\d?"
    pattern = re.escape(date_format).replace("YYYY", r"(?P<year>\d{4})")
    pattern = pattern.replace("MM", f"(?P<month>{digits})").replace(
        "DD", f"(?P<day>{digits})"
    )
    match = re.fullmatch(pattern + TIME_PATTERN, value.strip(" "), re.ASCII)
    try:
        return match and date(
            **{name: int(part) for name, part in match.groupdict().items()}
        )
    except ValueError:
        return None


def test_selects_format_that_parses_most_values(spark):
    values_by_file = {
        "late proof": ["1/2/2024"] * 50
        + [" 13/02/2024 23:59 ", "2024-02-01", "", "31/02/2024"],
        "no proof": ["01/02/2024", "3/4/2024T10:00:00.5Z"],
        "words": ["1 May 2024", None],
    }
    rows = [
        (file_name, value)
        for file_name, values in values_by_file.items()
        for value in values
    ]
    assert_same_rows(
        detect_date_formats(
            spark.createDataFrame(rows, "file_name string, transaction_date string")
        ),
        [
            (
                "late proof",
                "DD/MM/YYYY",
                False,
                53,
                51,
                date(2024, 2, 1),
                date(2024, 2, 13),
            ),
            ("no proof", "MM/DD/YYYY", True, 2, 2, date(2024, 1, 2), date(2024, 3, 4)),
            ("words", None, False, 1, 0, None, None),
        ],
    )


def test_etl_loads_files_with_different_date_formats(spark, tmp_path, table_at):
    source_dir = tmp_path / "incoming"
    table = table_at("transactions")
    source_dir.mkdir()
    date_strings = ["2024-03-13", "3/13/2024", "13/03/2024", "13.3.2024", "3/4/2024"]
    for i, date_string in enumerate(date_strings):
        line = csv_line(make_transaction(i, transaction_date=f"{date_string} 09:30"))
        (source_dir / f"{i}.csv").write_text(f"{HEADER}\n{line}")
    with pytest.raises(AmbiguousDatesError):
        run_etl(
            spark,
            str(source_dir),
            table.path,
            CsvOptions(strict=True, detect_dates=True),
        )
    run_etl(spark, str(source_dir), table.path, CsvOptions(detect_dates=True))
    assert_same_rows(
        table.read().groupBy("transaction_date").count(),
        [(datetime(2024, 3, 13, 9, 30), 4), (datetime(2024, 3, 4, 9, 30), 1)],
    )


def test_date_format_query_matches_sequential_parser(spark, medium_dir):
    lines_pdf = (
        pq.read_table(get_table_path(medium_dir, "txn_export_lines"))
        .sort_by("line_no")
        .to_pandas()
    )
    expected = []
    for file_name, texts in lines_pdf.groupby("file_name").line_text:
        texts = [texts.iloc[0].removeprefix("\ufeff"), *texts.iloc[1:]]
        header, *records = (
            fields for _, fields in brute_force.parse_csv_records(texts)
        )
        columns = [name.strip().lower() for name in header]
        if set(TRANSACTIONS.names) <= set(columns):
            date_idx = columns.index("transaction_date")
            values = [
                row[date_idx]
                for row in records
                if date_idx < len(row) <= len(columns) and row[date_idx]
            ]
            parsed = {
                fmt: [*filter(None, (parse_date(v, fmt) for v in values))]
                for fmt in DATE_FORMATS
            }
            dates = max(parsed.values(), key=len)
            best_formats = [
                fmt for fmt in DATE_FORMATS if len(parsed[fmt]) == len(dates) > 0
            ] or [None]
            bounds = min(dates, default=None), max(dates, default=None)
            expected.append(
                (
                    file_name,
                    best_formats[0],
                    len(best_formats) > 1,
                    len(values),
                    len(dates),
                    *bounds,
                )
            )
    assert_same_rows(csv_date_layouts(spark, medium_dir), expected)
