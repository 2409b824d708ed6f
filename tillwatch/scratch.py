"""Scratch space on shared storage, so that intermediate results survive executor loss.

Results are written to randomly named directories that this process creates under
``spark.checkpoint.dir``. Cleanup deletes only those directories.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.filesystem import resolve_path

_PROCESS_FOLDER = f"tillwatch-{uuid.uuid4().hex}"
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    parent_dir = _scope_folder.get() or _get_process_folder(spark)
    return f"{parent_dir}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Required for long-running streams."""
    scope_dir = scratch_path(spark, "scope")
    filesystem, hadoop_path = resolve_path(spark, scope_dir)
    filesystem.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(hadoop_path, True)


def materialize(
    df: DataFrame, name: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to Parquet and read it back, using ``read_session`` or its own session.

    This truncates the lineage like a checkpoint while still allowing column pruning.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return (read_session or df.sparkSession).read.schema(df.schema).parquet(path)


def _get_process_folder(spark: SparkSession) -> str:
    process_dir = f"{get_shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"
    filesystem, hadoop_path = resolve_path(spark, process_dir)
    if not filesystem.exists(hadoop_path):
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
    return process_dir
