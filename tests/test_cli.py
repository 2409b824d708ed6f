"""End-to-end tests that chain CLI commands on synthetic transactions."""

import shlex
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.samples import HEADER, csv_line, make_df, make_transaction
from tillwatch.cli import main
from tillwatch.operators.features import build_feature_matrix
from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.schema import FEED


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Write sample inputs and return a CLI runner that expands "~" to tmp_path and returns stdout."""
    (tmp_path / "incoming").mkdir()
    start = datetime(2024, 1, 1)
    rows = [
        make_transaction(day, transaction_date=start + timedelta(day))
        for day in range(40)
    ]
    rows[20].update(amount=900.0, is_anomaly=1)
    (tmp_path / "incoming/a.csv").write_text("\n".join([HEADER, *map(csv_line, rows)]))
    feed_rows = [make_transaction(1, amount=11.0), make_transaction(50, amount=950.0)]
    make_df(spark, feed_rows, FEED).write.parquet(f"{tmp_path}/feed")

    def run(command_line: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command_line)])
        return capsys.readouterr().out

    return run


def test_all_jobs_keep_derived_tables_in_sync(command, table_at, tmp_path):
    table = table_at("store/transactions")

    def assert_in_sync(row_count: int) -> None:
        stored_df = table.read()
        assert stored_df.count() == row_count
        assert_same_rows(
            table_at("store/daily_kpis").read(), compute_daily_kpis(stored_df)
        )
        assert_same_rows(
            table_at("store/features").read(),
            build_feature_matrix(stored_df, ["account_id"]),
        )

    command("create-table ~/store/transactions")
    command("kpis ~/store/transactions ~/store/daily_kpis")
    command("features ~/store/transactions ~/store/features")
    command("load ~/incoming ~/store/transactions")
    assert_in_sync(40)

    (tmp_path / "late").mkdir()
    (tmp_path / "late/bad.csv").write_text("id,sum\n1,2")
    with pytest.raises(SystemExit, match="nothing changed"):
        command("load ~/late ~/store/transactions")
    lines = [
        HEADER,
        csv_line(make_transaction(2, amount=1.0)),
        csv_line(make_transaction(60)),
    ]
    (tmp_path / "late/b.csv").write_text("\n".join(lines))
    command("watch-folder ~/late ~/store")
    assert_in_sync(41)

    command("merge ~/feed ~/store/transactions")
    assert_in_sync(42)
    corrections = [
        make_transaction(35, account_id="B"),
        make_transaction(60, amount=2.5),
    ]
    make_df(table.spark, corrections, FEED).write.parquet(f"{tmp_path}/moves")
    command("correct ~/moves ~/store/transactions")
    assert_in_sync(42)


def test_missing_table_is_reported_without_traceback(command):
    with pytest.raises(SystemExit, match="No table at"):
        command("merge ~/feed ~/absent")


def test_feed_streaming_commands(command, table_at):
    command("watch-corrections ~/feed ~/live")
    command("watch-kpis ~/feed ~/live")
    assert table_at("live/transactions").read().count() == 2
    assert table_at("live/feed_kpis").read().first().total_revenue == 961


def test_model_commands(command, table_at):
    assert "flagged_rows" in command("run-nightly ~/incoming ~/store monday")
    assert "roc_auc" in command(
        "detect ~/store/transactions ~/model --by region --trees 50"
    )
    assert "|test " in command("holdout ~/store/transactions ~/holdout --trees 50")
    command("queue ~/store/transactions ~/model ~/queue")
    assert table_at("queue").read().count() == 40 * 3
    command("evaluate ~/model/flags ~/evaluation --by region")
    assert_same_rows(
        table_at("evaluation").read(), table_at("model/detection_report").read()
    )
    assert "T50" in command("score ~/feed ~/store/transactions ~/model ~/scores")
    command("watch-feed ~/feed ~/store/transactions ~/model ~/live")
    assert table_at("live/scores").read().first().transaction_id == "T50"
    assert "model_mape" in command(
        "backtest ~/store/transactions ~/backtest --fill-gaps"
    )
    command("forecast ~/store/transactions ~/forecast --days 7")
    assert table_at("forecast").read().count() == 3 * 7
