"""Test type parsing, validation and deduplication. All malformed values are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit

from tests.compare import assert_same_rows
from tests.samples import make_df, make_raw_df, make_transaction
from tillwatch.functions import cells, csv_text
from tillwatch.operators import cleaning


def assert_maps(spark, build_expr, expected: dict) -> None:
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", expr(build_expr("text"))).collect()) == expected


def test_missing_markers_require_exact_match(spark):
    unchanged = {text: text for text in ("none", " NA", "NA ", " ", "Null", "0")}
    assert_maps(
        spark, cells.null_if_missing, dict.fromkeys(cells.MISSING_MARKERS) | unchanged
    )


def test_parses_iso_timestamps_as_wall_clock_time(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-03-10 02:30 ": datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05": datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04Z": datetime(2024, 1, 2, 3, 4),
        "2024-01-02 23:59:59.999999-08:00": datetime(2024, 1, 2, 23, 59, 59, 999999),
        "0001-01-01 00:00:00.5": datetime(1, 1, 1, 0, 0, 0, 500000),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024",
        "2024-1-2",
        "02/01/2024",
        "today",
        "",
        None,
    ]
    invalid += ["2024-01-02Z", "2024-01-02T", "2024-01-02 03", "2024-01-02 24:00"]
    invalid += ["2024-01-02 23:59:60", "2024-01-02 03:04:05.1234567", "2024-01-02\n"]
    assert_maps(spark, cells.parse_timestamp, valid | dict.fromkeys(invalid))


def test_parses_timestamps_with_custom_format(spark):
    expected = {
        " 10/03/2024 02:30": datetime(2024, 3, 10, 2, 30),
        "30/02/2024 00:00": None,
        "2024-03-10": None,
    }
    assert_maps(
        spark,
        lambda column: cells.parse_timestamp(column, "dd/MM/yyyy HH:mm"),
        expected,
    )


def test_amounts_must_be_finite_ascii_decimals(spark):
    valid = {"12.": 12.0, ".5": 0.5, " -1E3 ": -1000.0, "+007": 7.0, "1e-999": 0.0}
    invalid = [
        "12d",
        "1f",
        "1,200",
        "$12",
        "1e999",
        "NaN",
        "Infinity",
        "0x1p3",
        ".",
        "1 2",
    ]
    invalid += ["\uff11\uff12", "\t12", "1_000", "1e", "", None]
    assert_maps(spark, cells.parse_number, valid | dict.fromkeys(invalid))


def test_labels_are_truncated_but_not_clamped(spark):
    expected = {
        "1.9": 1,
        "-1.9": -1,
        "2": 2,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    assert_maps(
        spark, cells.parse_label, expected | dict.fromkeys(["yes", "2147483648", None])
    )


def test_csv_parsing_enforces_strict_quoting(spark):
    valid = {
        "a, b,": ["a", " b", ""],
        '"a,""b""",,""': ['a,"b"', "", ""],
        '"""",""",""",",",': ['"', '","', ",", ""],
        'x\\,"y\\"': ["x\\", "y\\"],
        '"' + 'long""' * 20_000 + '",1': ['long"' * 20_000, "1"],
    }
    malformed = dict.fromkeys(["", '"open', 'a"b', '"a"b', ' "a"', '"a","b'])

    def parse_fields(line):
        return f"transform({csv_text.split_fields(line)}, field -> {csv_text.unescape_field('field')})"

    assert_maps(spark, parse_fields, valid | malformed)


def test_deduplication_keeps_first_valid_row(spark):
    rows = [
        make_transaction(1, transaction_id="X", amount="abc"),
        make_transaction(3, transaction_id="X", amount=30.0),
        make_transaction(2, transaction_id="X", amount=20.0, is_anomaly="yes"),
        make_transaction(4, transaction_id="x", merchant="N/A"),
        make_transaction(5, account_id="NA"),
    ]
    cleaned_df = cleaning.clean(make_raw_df(spark, rows))
    assert_same_rows(
        cleaned_df.select("transaction_id", "amount", "merchant", "is_anomaly"),
        [("X", 20.0, "Kiosk", 0), ("x", 10.0, None, 0)],
    )
    rejected_df = cleaning.rejected_rows(make_raw_df(spark, rows))
    assert_same_rows(
        rejected_df.select("ingest_seq", "reason", "kept_seq"),
        [(1, "bad_amount", 2), (3, "duplicate", 2), (5, "missing_account", None)],
    )


def test_column_names_are_normalized_and_extra_columns_ignored(spark):
    raw_df = make_raw_df(spark, [make_transaction(1)])
    messy_df = raw_df.select("*", lit("9"), lit("x"))
    messy_df = messy_df.toDF(
        *(f" {name.upper()} " for name in raw_df.columns), "Amount", "a.note"
    )
    assert_same_rows(cleaning.clean(messy_df), make_df(spark, [make_transaction(1)]))


def test_error_lists_missing_columns(spark):
    raw_df = make_raw_df(spark, [make_transaction(1)]).drop("region", "channel")
    with pytest.raises(cleaning.MissingColumnsError, match="region, channel"):
        cleaning.clean(raw_df)
