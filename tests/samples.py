"""Small test datasets. All IDs, names and amounts are synthetic, and many are malformed."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.queries.datasets import SCHEMAS, get_table_path
from tillwatch.schema import RAW_TRANSACTIONS, TRANSACTION_COLUMNS, TRANSACTIONS

HEADER = ",".join(TRANSACTION_COLUMNS)

_ACCOUNTS = ["clearing"] * 4 + ["007", "7", "a", "A", "", "standing"]
_TYPES = ["credit", "debit"] * 4 + [
    "Credit",
    "debit ",
    "fee",
    "refund",
    "reversal",
    "",
    None,
]
_MERCHANTS = ["Kiosk"] * 4 + [
    "kiosk",
    'A "B", C',
    "back\\slash\\",
    "NA",
    "",
    " padded ",
    "food",
]
_MERCHANTS += ["Caf\u00e9", "Cafe\u0301", "\U0001f9fe", "\uff5e", "x" * 5000, None]
_BAD_CELLS = {
    "transaction_id": ["", "NULL", " NA", "none", None],
    "transaction_date": [
        "2023-02-29",
        "2024-02-29T23:59Z",
        " 2024-03-10 02:30:00.5+05:30 ",
        "2024",
    ]
    + [
        "2024-03-01Z",
        "2024-03-01 24:00",
        "03/01/2024",
        "2024-3-1",
        "1500-01-01",
        "now",
        None,
    ],
    "account_id": ["n/a", "  ", None],
    "amount": [
        "12.",
        ".5",
        " +1e3 ",
        "12d",
        "1,200",
        "1e999",
        "inf",
        "NaN",
        "0x10",
        "-",
        None,
    ],
    "is_anomaly": ["1.9", "-1.9", "yes", "2147483647.5", "2147483648", "", None],
}


def make_transaction(seq: int, **overrides: object) -> dict:
    """Build a valid default transaction and apply the given field overrides."""
    return {
        "transaction_id": f"T{seq}",
        "transaction_date": datetime(2024, 1, 1, 9),
        "account_id": "A",
        "transaction_type": "credit",
        "amount": 10.0,
        "merchant": "Kiosk",
        "category": "food",
        "region": "north",
        "channel": "web",
        "is_anomaly": 0,
        "ingest_seq": seq,
        **overrides,
    }


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, keeping only the columns in the schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = TRANSACTIONS
) -> DataFrame:
    """Build a DataFrame from rows, keeping only the columns in the schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def make_raw_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a DataFrame of raw transactions whose fields are unparsed strings."""
    return make_df(spark, [_stringify_row(row) for row in rows], RAW_TRANSACTIONS)


def csv_line(
    row: dict, columns: tuple[str, ...] = TRANSACTION_COLUMNS, **dialect: int
) -> str:
    """Serialize a row as a CSV line without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerow(row.get(name) for name in columns)
    return buffer.getvalue().removesuffix("\r\n")


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    """Write all six tables with nulls, ties, near-duplicate values and one hot key each."""
    rng = random.Random(seed)
    tables = {
        "txn_ledger": [_random_transaction(rng, i) for i in range(600)],
        "txn_csv_lines": _random_csv_lines(rng),
        "txn_extract": [_random_raw_row(rng, i) for i in range(400)],
        "txn_feed": _random_change_feed(rng),
        "detector_scores": [_random_score_row(rng, i) for i in range(500)],
        "cash_series": _postings(rng),
    }
    tables["txn_ledger"][0].update(
        account_id="alone", region="one row", merchant="two\nlines"
    )
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]), get_table_path(data_dir, name)
        )


def _random_transaction(rng: random.Random, seq: int) -> dict:
    # 02:30 on 10 March 2024 falls in the DST gap of the test session's time zone.
    day = datetime(2024, 3, 10) + timedelta(
        days=rng.choice([0, *[rng.randint(-30, 120)] * 3])
    )
    seconds = rng.choice([0, 9000, 9000.000001, 86399.999999, rng.randrange(86400)])
    account = rng.choice([*_ACCOUNTS, f"B{seq % 40}"])
    amount = rng.choice(
        [round(rng.lognormvariate(5, 1), 2)] * 12 + [0.0, -1.0, -0.5, -80.25, 1e7]
    )
    return make_transaction(
        seq,
        transaction_date=day + timedelta(seconds=seconds),
        account_id=account,
        transaction_type=rng.choice(_TYPES),
        amount=0.1 if account == "standing" else amount,
        merchant=rng.choice(_MERCHANTS),
        category=rng.choice(["food", "food", "FOOD", "fuel", None]),
        region=rng.choice(["north", "north", "North", None]),
        channel=rng.choice(["web", "app", None]),
        is_anomaly=rng.choice([int(amount > 600)] * 20 + [1, 2, -1]),
        ingest_seq=5_000_000_000 + 3 * seq,
    )


def _stringify_row(row: dict) -> dict:
    return row | {
        name: str(row[name]) for name in TRANSACTION_COLUMNS if row[name] is not None
    }


def _random_raw_row(rng: random.Random, seq: int) -> dict:
    row = _stringify_row(_random_transaction(rng, seq))
    row["transaction_id"] = rng.choice(
        ["placeholder", f"T{seq}", f"T{rng.randrange(60)}"]
    )
    return row | {
        name: rng.choice(values)
        for name, values in _BAD_CELLS.items()
        if rng.random() < 0.15
    }


def _random_csv_lines(rng: random.Random) -> list[dict]:
    reversed_cols = TRANSACTION_COLUMNS[::-1]
    files = {
        "a.csv": (HEADER, TRANSACTION_COLUMNS, 150),
        "B b+%.csv": ("\ufeff" + " , ".join(reversed_cols).upper(), reversed_cols, 60),
        "\u00e4.csv": (
            f'"note",{HEADER},amount',
            ("note", *TRANSACTION_COLUMNS, "region"),
            60,
        ),
        "lacks-two.csv": (
            HEADER.replace("region,channel", "area"),
            TRANSACTION_COLUMNS,
            5,
        ),
        "open-quote.csv": (f'"{HEADER}', TRANSACTION_COLUMNS, 5),
        "no-header.csv": ("", TRANSACTION_COLUMNS, 2),
        "only-header.csv": (HEADER, (), 0),
    }
    rows = []
    for name, (header, columns, num_rows) in files.items():
        lines = [header]
        for i in range(num_rows):
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line = csv_line(
                _random_raw_row(rng, len(rows) + i), columns, quoting=quoting
            )
            malformed = ["", header, f"{line},", f'{line}"', line[:70], f'a"b{line}']
            lines.append(rng.choice([line] * 20 + malformed))
        rows += [
            {"file_name": name, "line_no": 2 * index + 3, "line_text": line}
            for index, line in enumerate(lines)
        ]
    return rows


def _random_change_feed(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(300):
        row = _random_transaction(rng, i) | {"ingest_seq": 2 * i}
        ids = ["resent", f"T{rng.randrange(600)}", f"N{rng.randrange(60)}", f"N{i}"]
        row["transaction_id"] = rng.choice(ids)
        row["received_at"] = row["transaction_date"] + timedelta(
            hours=rng.randint(-30, 80)
        )
        row["amount"] = rng.choice([row["amount"]] * 30 + [math.nan, math.inf])
        row |= {name: None for name in TRANSACTION_COLUMNS if rng.random() < 0.03}
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_score_row(rng: random.Random, score_id: int) -> dict:
    label = int(rng.random() < 0.3)
    by_detector = {
        "sharp": (rng.gauss(2 * label, 1), label),
        "coarse": (rng.choice([-2.0, -0.0, 0.0, 3.0 * label]), label),
        "stuck": (0.5, label),
        "narrow": (1 + rng.randrange(3 + 2 * label) * 2**-52, label),
        "no positives": (rng.gauss(0, 1), 0),
        "all positives": (rng.random(), 1),
        "no verdicts": (rng.random(), None),
    }
    detector = rng.choice(["sharp"] * 3 + list(by_detector))
    score, label = by_detector[detector]
    return {
        "score_id": score_id,
        "detector": detector,
        "transaction_id": rng.choice([None, "unknown", "T1", f"T{rng.randrange(600)}"]),
        "scored_at": datetime(2024, 2, 27) + timedelta(hours=rng.randrange(150)),
        "anomaly_score": rng.choice([score] * 30 + [None, math.nan, -math.inf]),
        "is_anomaly": rng.choice([label] * 30 + [None, 2]),
    }


def _postings(rng: random.Random) -> list[dict]:
    series_specs = {
        "busy": (50, 5, lambda day: rng.gauss(100 + day + 20 * (day % 7), 5)),
        "constant": (21, 1, lambda day: 7.5),
        "closed on Sundays": (35, 1, lambda day: rng.gauss(50, 5) * (day % 7 != 6)),
        "spike": (60, 1, lambda day: rng.gauss(0, 1) + 500 * (day == 40)),
        **{
            f"{days} days": (days, 1, lambda day: rng.gauss(0, 9))
            for days in (1, 13, 14, 17, 18)
        },
    }
    rows = [
        {"series_key": "only NaN", "flow_date": date(2024, 1, 1), "net_flow": math.nan}
    ]
    for key, (days, rows_per_day, flow_fn) in series_specs.items():
        rows += [
            {"series_key": key, "flow_date": None, "net_flow": 1.0},
            {"series_key": key, "flow_date": date(2023, 1, 1), "net_flow": None},
            {"series_key": key, "flow_date": date(2024, 1, 1), "net_flow": math.inf},
        ]
        for day in list(range(days)) * rows_per_day:
            date_with_gap = date(2024, 1, 1) + timedelta(days=day + 3 * (day > 30))
            rows.append(
                {
                    "series_key": key,
                    "flow_date": date_with_gap,
                    "net_flow": round(flow_fn(day), 2),
                }
            )
    return rows
