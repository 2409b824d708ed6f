"""Test that task retries do not change results and that clusters use shared, not node-local, storage."""

import tempfile
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tillwatch.plans.loading import insert_new_transactions
from tillwatch.scratch import get_shared_folder


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but make one task fail on its first attempt after emitting its output."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() == 1:
            raise OSError("planned failure")

    return df.repartition(3).mapInArrow(yield_then_fail, df.schema)


def mock_cluster_session(**settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_task_retries_write_each_row_exactly_once(ledger, feed, table_at):
    baseline_table = table_at("steady")
    retried_table = table_at("shaky")
    baseline_table.replace(ledger)
    insert_new_transactions(baseline_table, feed)
    retried_table.replace(inject_task_failure(ledger))
    insert_new_transactions(retried_table, inject_task_failure(feed))
    assert_same_rows(retried_table.read(), baseline_table.read())


def test_cluster_session_requires_checkpoint_dir():
    configured_session = mock_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session())


def test_local_session_falls_back_to_temp_dir_without_setting_checkpoint_dir():
    # The mock context has no setCheckpointDir, so any attempt to set one would raise.
    local_session = mock_cluster_session()
    local_session.sparkContext.master = "local[2]"
    assert get_shared_folder(local_session) == tempfile.gettempdir()
