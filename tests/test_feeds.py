"""Tests for idempotently applying a feed to the transactions table and its derived tables."""

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.samples import make_df, make_transaction
from tillwatch.operators.cleaning import DuplicateIdError
from tillwatch.operators.features import build_feature_matrix
from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.plans import loading, refresh


def test_reload_rejects_duplicate_ids(spark, table_at):
    table = table_at("transactions")
    original_df = make_df(spark, [make_transaction(1)])
    loading.reload_table(table, original_df.withColumn("note", lit("not stored")))
    with pytest.raises(DuplicateIdError, match="T2"):
        loading.reload_table(
            table,
            make_df(spark, [make_transaction(2), make_transaction(2, ingest_seq=3)]),
        )
    assert_same_rows(table.read(), original_df)


def test_batched_and_repeated_inserts_match_single_insert(table_at, ledger, feed):
    single_table = table_at("once")
    batched_table = table_at("repeatedly")
    single_table.replace(ledger)
    batched_table.replace(ledger)
    loading.insert_new_transactions(single_table, feed)
    loading.insert_new_transactions(batched_table, feed.filter("ingest_seq < 250"))
    loading.insert_new_transactions(batched_table, feed.filter("ingest_seq >= 250"))
    assert loading.insert_new_transactions(batched_table, feed).isEmpty()
    assert_same_rows(batched_table.read(), single_table.read())


def test_apply_corrections_is_idempotent(table_at, ledger, feed):
    table = table_at("transactions")
    table.replace(ledger)
    loading.apply_corrections(table, feed)
    expected = table.read().collect()
    loading.apply_corrections(table, feed)
    assert_same_rows(table.read(), expected)


def test_corrections_are_staged_once_before_table_write(
    table_at, ledger, feed, monkeypatch
):
    table = table_at("transactions")
    written_paths = []
    table.replace(ledger.withColumn("action", lit("kept")))

    def spy_parquet(writer, path, original_parquet=DataFrameWriter.parquet):
        written_paths.append(path)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    loading.apply_corrections(table, feed)
    assert [path.startswith(table.path) for path in written_paths] == [False, True]


def test_date_correction_refreshes_kpis_for_old_and_new_dates(spark, table_at):
    rows = [
        make_transaction(day, transaction_date=datetime(2024, 1, day))
        for day in (1, 2, 3)
    ]
    correction_df = make_df(
        spark, [make_transaction(1, transaction_date=datetime(2024, 1, 2), amount=5.0)]
    )
    kpi_table = table_at("kpis")
    txn_table = table_at("transactions")
    kpi_table.replace(compute_daily_kpis(txn_table.replace(make_df(spark, rows))))
    for _ in range(2):
        written_df = refresh.refresh_daily_kpis(kpi_table, txn_table, correction_df)
        assert_same_rows(written_df.select("txn_date"), [(date(2024, 1, 2),)])
        assert_same_rows(
            kpi_table.read().select("txn_date", "total_revenue"),
            [(date(2024, 1, 2), 15.0), (date(2024, 1, 3), 10.0)],
        )


def test_incremental_feature_refresh_matches_full_recomputation(spark, table_at):
    old_rows = [
        make_transaction(n, account_id="AB"[n % 2], amount=n * n + 1.0)
        for n in range(30)
    ]
    new_rows = [make_transaction(30, amount=7.0), make_transaction(31, account_id="C")]
    feature_table = table_at("features")
    existing_df = make_df(spark, old_rows)
    refresh.build_features(feature_table, existing_df)
    for _ in range(2):
        written_df = refresh.refresh_features(
            feature_table, existing_df, make_df(spark, [*new_rows, old_rows[1]])
        )
        assert_same_rows(
            written_df.groupBy("account_id").count(), [("A", 16), ("C", 1)]
        )
    recomputed_df = build_feature_matrix(
        make_df(spark, old_rows + new_rows), ["account_id"]
    )
    assert_same_rows(feature_table.read(), recomputed_df)
