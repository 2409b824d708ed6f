"""Tests for table storage and scratch space."""

from datetime import datetime
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.samples import make_df, make_transaction
from tillwatch import filesystem
from tillwatch.schema import ID_COLUMNS, TRANSACTIONS
from tillwatch.scratch import materialize, scratch_scope, get_shared_folder
from tillwatch.sources.tables import PARTITION_COLUMN, Table, read_table


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value int"
    ).coalesce(1)


def test_latest_writes_are_visible_to_any_parquet_reader(spark, table_at, pairs):
    table = table_at("table")
    table.replace(pairs(("gone", 0)), "first")
    table.replace(pairs(("a", 1), ("b", 1), (None, 1)))
    table.append(pairs(("c", 1)).select("value", "key"))
    table.upsert(
        pairs(("a", 2), (None, 2), ("d", 2)), ["key"], delete=pairs(("b", 0), ("c", 0))
    )
    table.upsert(pairs(("a", None)), ["key"])
    table.append(pairs(("c", 3)))

    expected = [("a", None), (None, 2), ("c", 3), ("d", 2)]
    assert_same_rows(spark.read.parquet(table.path), expected)
    assert_same_rows(
        (row.values() for row in pq.read_table(table.path).to_pylist()), expected
    )
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == 1
    assert_same_rows(table.read_labelled("first"), [("gone", 0)])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table_at):
    def make_transaction_in_month(number: int, month: int) -> dict:
        return make_transaction(number, transaction_date=datetime(2024, month, 1))

    table = table_at("transactions")
    original_files = set(
        table.replace(
            make_df(spark, [make_transaction_in_month(n, n) for n in (1, 2, 3)])
        ).inputFiles()
    )
    table.upsert(make_df(spark, [make_transaction_in_month(1, 3)]), ID_COLUMNS)
    [rewritten_file] = original_files - set(table.read().inputFiles())
    assert f"{PARTITION_COLUMN}=202401" in rewritten_file
    stored_rows = pq.read_table(
        table.path, columns=[*ID_COLUMNS, PARTITION_COLUMN]
    ).to_pylist()
    assert_same_rows(
        map(dict.values, stored_rows), [("T1", 202403), ("T2", 202402), ("T3", 202403)]
    )

    table.replace(make_df(spark, []))
    assert read_table(spark, table.path).columns == TRANSACTIONS.names


@pytest.mark.parametrize("moves_before_the_stop", range(6))
def test_interrupted_commit_is_completed_or_rolled_back(
    spark, table_at, monkeypatch, moves_before_the_stop
):
    def make_version(amount: float):
        days = (datetime(2024, 1, 1), datetime(2024, 2, 1))
        rows = [
            make_transaction(day.month, transaction_date=day, amount=amount)
            for day in days
        ]
        return make_df(spark, rows)

    def failing_rename(*args):
        if next(rename_counter) == moves_before_the_stop:
            raise InterruptedError
        original_rename(*args)

    table = table_at("transactions")
    original_rename = filesystem._rename
    rename_counter = count()
    table.replace(make_version(1.0))
    monkeypatch.setattr(filesystem, "_rename", failing_rename)
    with pytest.raises(InterruptedError):
        table.upsert(make_version(2.0), ID_COLUMNS, "second")
    with pytest.raises(BlockingIOError):
        read_table(spark, table.path)
    assert_same_rows(
        table.read(), make_version(2.0 if table.has_label("second") else 1.0)
    )
    table.upsert(make_version(2.0), ID_COLUMNS, "second")
    assert_same_rows(read_table(spark, table.path), make_version(2.0))


def test_create_is_noop_for_existing_table(table_at, pairs):
    table = table_at("table")
    table.create(pairs().schema)
    assert table.read().isEmpty()
    table.append(pairs(("a", 1)))
    table.create(pairs().select("key").schema)
    assert_same_rows(table.read(), [("a", 1)])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(table_at, pairs):
    table = table_at("table")
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(pairs(("b", 0)).withColumn("value", 1 / col("value")), "monday")
    assert not table.has_label("monday")
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(pairs(("b", 2)), "monday")
    assert_same_rows(table.read(), [("b", 2)])


def test_labelled_writes_are_idempotent(table_at, pairs):
    table = table_at("table")
    table.append(pairs(("a", 1)), "batch-1")
    table.append(pairs(("b", 2)), "batch-1")
    table.upsert(pairs(("a", 2)), ["key"], "batch-1")
    assert_same_rows(table.replace(pairs(("b", 2)), "batch-1"), [("a", 1)])
    assert_same_rows(table.read(), [("a", 1)])


def test_rejects_schema_mismatch_and_invalid_paths(spark, tmp_path, table_at, pairs):
    table = table_at("table")
    table.replace(pairs(("a", 1)))
    table.upsert(pairs(("a", 2)), ["key"])
    with pytest.raises(ValueError, match="in value"):
        table.append(pairs(("b", 1)).withColumn("value", lit("text")))
    with pytest.raises(ValueError, match="holds other data"):
        Table(spark, str(tmp_path)).replace(pairs(("a", 1)))
    with pytest.raises(FileNotFoundError):
        table_at("absent").read()


def test_scratch_scope_cleans_up_only_its_own_files(spark, pairs):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(materialize(pairs(("a", 1)), "outer"))
    with scratch_scope(spark):
        inner_file = get_first_input_file(materialize(pairs(("b", 2)), "inner"))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()
    assert outer_file.is_relative_to(urlparse(get_shared_folder(spark)).path)


@pytest.mark.usefixtures("either_size")
def test_replace_groups_overwrites_only_matching_groups(table_at, pairs):
    table = table_at("table")
    table.replace(pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    table.replace_groups(pairs(("a", 3)), pairs(("a", 0), ("b", 0)).select("key"))
    assert_same_rows(table.read(), [("a", 3), ("c", 1), (None, 1)])
    table.replace_groups(
        pairs((None, 2), ("d", 2)), pairs((None, 0), ("d", 0)).select("key")
    )
    assert_same_rows(table.read(), [("a", 3), ("c", 1), (None, 2), ("d", 2)])
