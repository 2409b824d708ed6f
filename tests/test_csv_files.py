"""Tests for reading and writing CSV files on disk. All contents, valid or corrupt, are synthetic."""

import csv
import gzip
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import HEADER, csv_line, make_df, make_transaction
from tillwatch.functions.csv_text import unescape_field, split_fields
from tillwatch.operators import quoted_lines
from tillwatch.operators.cleaning import MissingColumnsError
from tillwatch.plans.audit import audit_files
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.plans.loading import AllFilesRejectedError, restore_export, run_etl
from tillwatch.schema import CSV_LINES, TRANSACTION_COLUMNS, TRANSACTIONS
from tillwatch.sources.csv_export import read_export, write_export
from tillwatch.sources.csv_lines import read_lines

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    '""',
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "end\r",
    " both ",
]
EDGE_CASE_TEXTS += [
    "back\\",
    '\\"',
    "#first",
    "\t",
    "\ufeffmark",
    "nul\0",
    "\U0001f9fe",
    "x" * 70_000,
]


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def source(tmp_path) -> Path:
    source_dir = tmp_path / "incoming files"
    source_dir.mkdir()
    return source_dir


@pytest.mark.usefixtures("tiny_splits")
def test_line_numbers_are_preserved_across_splits(spark, source):
    lines = [f"line {line_no}" if line_no % 9 else "" for line_no in range(1, 400)]
    (source / "deep").mkdir()
    (source / "a+b %41.csv").write_text("\n".join(lines))
    (source / "deep/\u00e4.csv").write_text("\r\n".join(lines) + "\r\n", newline="")
    (source / "c.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    file_names = ("a+b %41.csv", "deep/\u00e4.csv", "c.csv.gz")
    expected = [
        (name, *line) for name in file_names for line in enumerate(lines, start=1)
    ]
    assert_same_rows(read_lines(spark, str(source)), expected)


@pytest.mark.usefixtures("tiny_splits", "as_if_huge")
def test_multiline_records_are_merged_across_splits(spark, source):
    records = [f'{i},"' + 'a""\r\n' * (i % 4) + '"' for i in range(150)]
    (source / "a.csv").write_text("\r\n".join(records), newline="")
    lines = (
        read_lines(spark, str(source / "a.csv"), multiline=True)
        .orderBy("line_no")
        .collect()
    )
    assert [line.line_text for line in lines] == records
    assert {line.file_name for line in lines} == {"a.csv"}


def test_unclosed_quote_does_not_affect_other_lines(spark, source):
    (source / "a.csv").write_text('a,b\n1,"x\n2,y\n3,"z"\n4,"cut\n5,w')
    lines = read_lines(spark, str(source), multiline=True).orderBy("line_no").collect()
    assert [line.line_text for line in lines] == [
        "a,b",
        '1,"x',
        "2,y",
        '3,"z"',
        '4,"cut',
        "5,w",
    ]


def test_etl_loads_quotes_in_unquoted_fields_and_very_long_fields(
    spark, source, table_at
):
    rows = [make_transaction(i) for i in range(1, 1001)]
    lines = list(map(csv_line, rows))
    for index in (99, 900):
        rows[index]["merchant"], lines[index] = '5" pipe', lines[index].replace(
            "Kiosk", '5" pipe'
        )
    rows[500]["merchant"] = "line\n" * 70_000
    lines[500] = csv_line(rows[500])
    (source / "a.csv").write_text("\n".join([HEADER, *lines]))
    table = table_at("transactions")
    run_etl(spark, str(source), table.path, CsvOptions(strict=True, multiline=True))
    assert_same_rows(table.read(), make_df(spark, rows))


@pytest.mark.usefixtures("as_if_huge")
def test_multiline_parsing_matches_sequential_parser_on_random_input(
    spark, monkeypatch
):
    monkeypatch.setattr(quoted_lines, "BLOCK_LINES", 7)
    rng, lines, expected = random.Random(5), [], []
    for file_name in "abcdefgh":
        texts = ["".join(rng.choices('"",,x', k=rng.randrange(5))) for _ in range(150)]
        lines += [(file_name, line_no, text) for line_no, text in enumerate(texts)]
        expected += [
            (file_name, *record) for record in brute_force.parse_csv_records(texts)
        ]
    records_df = quoted_lines.merge_multiline_records(
        spark.createDataFrame(lines, CSV_LINES)
    )
    fields_expr = (
        f"transform({split_fields('line_text')}, field -> {unescape_field('field')})"
    )
    assert_same_rows(
        records_df.selectExpr("file_name", "line_no", fields_expr).dropna(), expected
    )


@pytest.mark.usefixtures("tiny_splits")
def test_ingest_seq_is_preserved_across_splits(spark, source, table_at):
    rows = [make_transaction(i) for i in range(1, 121)]
    quoted_header = "\ufeff" + ",".join(f'"{name}"' for name in TRANSACTION_COLUMNS)
    for name, header, file_rows in [
        ("a.csv", HEADER, rows[:70]),
        ("b.csv", quoted_header, rows[70:]),
    ]:
        lines = [line for row in file_rows for line in (csv_line(row), "", '"cut')]
        (source / name).write_text("\n".join([header, *lines]))
    (source / "a0.csv").write_text(HEADER)
    assert (
        run_etl(spark, str(source), table_at("transactions").path).extracted_rows == 120
    )
    assert_same_rows(table_at("transactions").read(), make_df(spark, rows))


def test_all_files_rejected_records_each_file_and_preserves_table(
    spark, source, table_at, caplog
):
    file_names = [f"branch {i}.csv" for i in range(25)]
    for name, row_count in zip(file_names, [30_000] + [1] * 24):
        (source / name).write_text(
            HEADER.replace("amount", "sum") + "\n1,2" * row_count
        )
    table = table_at("transactions")
    original_df = make_df(spark, [make_transaction(1)])
    table.replace(original_df)
    with pytest.raises(AllFilesRejectedError):
        run_etl(spark, str(source), table.path)
    assert_same_rows(table.read(), original_df)
    assert_same_rows(
        table_at("refused_files").read(), [(name, ["amount"]) for name in file_names]
    )
    assert "25 file(s) refused" in caplog.text and all(
        name in caplog.text for name in file_names
    )


def test_etl_end_to_end(spark, source, table_at, caplog):
    reversed_cols = TRANSACTION_COLUMNS[::-1]
    first_rows = [
        make_transaction(1),
        make_transaction(2, amount="void"),
        make_transaction(3),
    ]
    second_rows = [make_transaction(1, amount=99.0), make_transaction(2)]
    (source / "1.csv").write_text(
        "\n".join([HEADER, *map(csv_line, first_rows), "", '"cut'])
    )
    (source / "2.csv").write_text(
        HEADER.replace("channel", "way") + "\n" + csv_line(first_rows[0])
    )
    (source / "3.csv").write_text(
        "\n".join(
            [
                ",".join(reversed_cols).upper(),
                *(csv_line(row, reversed_cols) for row in second_rows),
            ]
        ),
        encoding="utf-8-sig",
    )
    table = table_at("transactions")
    table.replace(make_df(spark, [make_transaction(77)]))

    with pytest.raises(MissingColumnsError, match="2.csv has no channel"):
        run_etl(spark, str(source), table.path, CsvOptions(strict=True))
    assert_same_rows(table.read(), make_df(spark, [make_transaction(77)]))

    expected = make_df(
        spark,
        [make_transaction(1), make_transaction(3), make_transaction(2, ingest_seq=5)],
    )
    for _ in range(2):
        report = run_etl(spark, str(source), table.path)
        assert (report.extracted_rows, report.loaded_rows) == (5, 3)
        assert_same_rows(report.refused_files, [("2.csv", ["channel"])])
        assert_same_rows(table.read(), expected)
    assert "2.csv has no channel" in caplog.text


@pytest.mark.parametrize("lines", [[], [HEADER, HEADER]])
def test_etl_counts_extracted_rows_when_none_are_valid(spark, source, table_at, lines):
    (source / "1.csv").write_text("\n".join([HEADER, *lines]))
    report = run_etl(spark, str(source), table_at("transactions").path)
    assert (report.extracted_rows, report.loaded_rows) == (len(lines), 0)


def test_audit_accounts_for_every_dropped_line(spark, source, tmp_path):
    rows = [
        make_transaction(1),
        make_transaction(2, amount="void"),
        make_transaction(1, amount=99.0),
    ]
    lines = [
        HEADER,
        *map(csv_line, rows),
        "",
        '"cut',
        csv_line(make_transaction(3)) + ",more",
    ]
    (source / "1.csv").write_text("\n".join(lines))
    (source / "2.csv").write_text("id,sum\nT4,5")
    audit_results = audit_files(spark, str(source), f"{tmp_path}/audit")
    assert_same_rows(
        audit_results["rejected_rows"].select(
            "file_name", "line_no", "reason", "amount"
        ),
        [("1.csv", 3, "bad_amount", "void"), ("1.csv", 4, "duplicate", "99.0")],
    )
    assert_same_rows(
        audit_results["unread_lines"],
        [
            ("1.csv", 5, "empty_line", ""),
            ("1.csv", 6, "broken_quoting", '"cut'),
            ("1.csv", 7, "too_many_fields", lines[-1]),
            ("2.csv", 2, "refused_file", "T4,5"),
        ],
    )
    assert_same_rows(
        audit_results["file_counts"],
        [("1.csv", 6, 0, 3, 3, 1, 1, 1), ("2.csv", 1, 1, 0, 0, 0, 0, 0)],
    )
    assert_same_rows(audit_results["id_conflicts"], [("T1", 2, 2, 1, 3, ["amount"])])


def test_export_round_trip_is_lossless(spark, tmp_path):
    rows = [
        make_transaction(n, transaction_id=text, channel=text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        make_transaction(
            100, merchant="NA", category=None, account_id="007", amount=0.1 + 0.2
        ),
        make_transaction(
            101, transaction_date=datetime(2024, 3, 10, 2, 30, 0, 1), amount=-1.5e300
        ),
        make_transaction(102, transaction_date=datetime(1, 1, 1), amount=5e-324),
    ]
    write_export(make_df(spark, [make_transaction(999)]), str(tmp_path))
    export_dir = write_export(make_df(spark, rows), str(tmp_path))
    actual_rows = read_export(spark, str(tmp_path)).orderBy("ingest_seq").collect()
    assert [row.asDict() for row in actual_rows] == rows

    ids = []
    for path in Path(export_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file, strict=True)
        assert header == TRANSACTIONS.names
        ids += [record[0] for record in records]
    assert sorted(ids) == sorted(row["transaction_id"] for row in rows)


def test_etl_reads_only_latest_export(spark, tmp_path, table_at):
    latest_df = make_df(
        spark,
        [make_transaction(n, merchant=text) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    write_export(
        make_df(spark, [make_transaction(n) for n in range(100)]),
        str(tmp_path / "export"),
    )
    export_dir = write_export(latest_df, str(tmp_path / "export"))
    table = table_at("restored")
    run_etl(spark, export_dir, table.path, CsvOptions(multiline=True))
    assert_same_rows(table.read().drop("ingest_seq"), latest_df.drop("ingest_seq"))


def test_restore_export_preserves_all_columns(spark, tmp_path, table_at):
    texts = [*EDGE_CASE_TEXTS, "NA", "null"]
    rows = [
        make_transaction(n, region=text, ingest_seq=900 - 7 * n)
        for n, text in enumerate(texts)
    ]
    restore_export(
        table_at("restored"), write_export(make_df(spark, rows), f"{tmp_path}/export")
    )
    assert_same_rows(table_at("restored").read(), make_df(spark, rows))
