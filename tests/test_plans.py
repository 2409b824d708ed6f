"""Regression tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import to_date

from tests.compare import assert_same_rows
from tests.samples import make_df, make_transaction
from tillwatch.functions.dates import date_range_predicate
from tillwatch.operators.backtests import holdout_errors_by_params
from tillwatch.operators.features import (
    AccountFeatures,
    build_feature_matrix,
    recompute_account_features,
)
from tillwatch.operators.feeds import get_new_transactions
from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.operators.series import collect_series_arrays
from tillwatch.plans.loading import apply_corrections, insert_new_transactions, run_etl
from tillwatch.plans.refresh import (
    build_features,
    read_transactions_for_dates,
    refresh_features,
)
from tillwatch.queries import evaluation, forecasting, kpis, loading
from tillwatch.schema import ID_COLUMNS
from tillwatch.session import MAX_BROADCAST_BYTES
from tillwatch.skew.joins import filter_new_rows
from tillwatch.sources.csv_export import write_export
from tillwatch.streaming.history import AccountHistory


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def count_shuffles_with_column(column: str, *plans: str) -> int:
    return sum(
        column in exchange
        for exchange in re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    )


def test_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(kpis.credit_transactions(spark, small_dir))
    assert "EqualTo(transaction_type,credit)" in plan and "merchant" not in plan


def test_date_range_predicate_is_pushed_down_and_keeps_all_matching_rows(
    ledger, plan_of
):
    dates = [date(2024, 3, 10), date(2024, 3, 13), date(2024, 6, 1), date(2024, 6, 2)]
    filtered_df = ledger.filter(date_range_predicate(dates, max_ranges=2))
    txn_date = to_date("transaction_date")
    assert_same_rows(
        filtered_df,
        ledger.filter(txn_date.between(*dates[:2]) | txn_date.between(*dates[2:])),
    )
    assert "LessThanOrEqual(transaction_date,2024-03-13T23:59:59.999999)" in plan_of(
        filtered_df
    )
    assert (
        ledger.filter(date_range_predicate([date.min, date.max], 1)).count()
        == ledger.count()
    )
    assert ledger.filter(date_range_predicate([])).isEmpty()


def test_cleaning_parses_once_and_partially_deduplicates_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(loading.clean_transactions(spark, small_dir))
    assert plan.count("regexp_extract(") == count("Exchange", plan) == 1
    assert "partial_min_by" in plan


@pytest.mark.parametrize(
    "query",
    [
        forecasting.series_backtest,
        forecasting.holt_winters_forecast,
        forecasting.forecast_intervals,
        forecasting.forecast_error_alerts,
        forecasting.rolling_origin_backtest,
    ],
)
def test_model_udf_is_evaluated_once(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert count("ArrowEvalPython", plan) == plan.count("apply(") == 1


def test_param_grid_is_evaluated_in_single_udf_pass(ledger, plan_of):
    series_df = collect_series_arrays(ledger, ["account_id"], "ingest_seq", "amount")
    plan = plan_of(
        holdout_errors_by_params(
            series_df, ["account_id"], forecasting.SMOOTHING_PARAM_GRID
        )
    )
    assert count("ArrowEvalPython", plan) == plan.count("apply(") == 1


@pytest.mark.usefixtures("as_if_huge")
def test_accounts_split_across_partitions_are_shuffled_once(ledger, plan_of):
    exchanges = re.findall(
        r"\) Exchange\nInput .*", plan_of(build_feature_matrix(ledger))
    )
    assert sum("transaction_id" in exchange for exchange in exchanges) == 1


@pytest.mark.usefixtures("as_if_huge")
def test_corrected_table_is_read_with_single_scan_and_partition_pruning(
    ledger, feed, table_at, plan_of
):
    table = table_at("transactions")
    table.replace(ledger)
    apply_corrections(table, feed)
    plan = plan_of(compute_daily_kpis(table.read()))
    assert "Join" not in plan and (count("Scan", plan), count("Exchange", plan)) == (
        1,
        1,
    )
    dates_df = ledger.sparkSession.sql("SELECT DATE'2024-03-10' AS txn_date")
    assert re.search(
        r"PartitionFilters: .*= 202403",
        plan_of(read_transactions_for_dates(table, dates_df)),
    )


@pytest.mark.usefixtures("as_if_huge")
def test_etl_parses_and_shuffles_records_once(spark, ledger, tmp_path, written_plans):
    # Headers and split metadata stay small enough to broadcast, however large the files are.
    spark.conf.set(MAX_BROADCAST_BYTES, 2000)
    run_etl(
        spark, write_export(ledger, f"{tmp_path}/incoming"), f"{tmp_path}/transactions"
    )
    plans = "\n".join(written_plans)
    assert plans.count("regexp_extract_all(concat(,, line_text") == 1
    exchanges = re.findall(r"\) Exchange\nInput .*", plans)
    assert (
        sum(
            "transaction_id" in exchange or "line_text" in exchange
            for exchange in exchanges
        )
        == 1
    )


def test_small_batch_does_not_shuffle_table(ledger, feed, plan_of):
    assert count("Exchange", plan_of(filter_new_rows(feed, ledger, ID_COLUMNS))) == 0


@pytest.mark.parametrize(
    "query",
    [
        loading.csv_extract,
        evaluation.pr_curve,
        evaluation.threshold_sweep,
        evaluation.final_threshold_report,
    ],
)
@pytest.mark.usefixtures("as_if_huge")
def test_large_tables_stay_distributed_and_avoid_python_udfs(
    spark, awkward_dir, plan_of, query
):
    plan = plan_of(query(spark, awkward_dir))
    assert not re.search("SinglePartition|Broadcast|Cartesian|Python", plan)


def test_large_batch_looks_up_account_summaries_without_shuffle(
    spark, ledger, feed, table_at, written_plans, request
):
    history = AccountHistory(table_at("history"), AccountFeatures())
    history.start_from(ledger)
    new_df = get_new_transactions(feed, ledger)
    expected = history.describe(new_df).collect()
    request.getfixturevalue("as_if_huge")
    spark.conf.set(MAX_BROADCAST_BYTES, 64)
    written_plans.clear()
    assert_same_rows(history.describe(new_df), expected)
    assert count_shuffles_with_column("merchant_freq", *written_plans) == 0


@pytest.mark.usefixtures("as_if_huge")
def test_account_history_is_shuffled_once_and_not_materialized(
    spark, written_plans, plan_of
):
    old_rows = [
        make_transaction(n, account_id="AB"[n % 2], amount=n * n + 1.0)
        for n in range(200)
    ]
    new_row = make_transaction(200, amount=7.0)
    refreshed_df = recompute_account_features(
        make_df(spark, old_rows), make_df(spark, [new_row])
    )
    assert not any("transaction_id" in plan for plan in written_plans if "Join" in plan)
    assert (
        count_shuffles_with_column(
            "transaction_id", plan_of(refreshed_df), *written_plans
        )
        == 1
    )
    expected = build_feature_matrix(
        make_df(spark, [*old_rows[::2], new_row]), ["account_id"]
    )
    assert_same_rows(refreshed_df.drop("is_new"), expected)
