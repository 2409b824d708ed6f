"""Spark session defaults and configuration for task and broadcast sizing.

Jobs also run on any caller-provided session and never modify its configuration.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Minimum number of rows that justifies a separate task.
MIN_TASK_ROWS = "spark.tillwatch.minTaskRows"

# Maximum number of rows that a single task should sort.
MAX_TASK_ROWS = "spark.tillwatch.maxTaskRows"

# Maximum number of bytes that a single task should sort, based on estimated row size.
MAX_TASK_BYTES = "spark.tillwatch.maxTaskBytes"

# Maximum uncompressed size of a broadcast, in bytes.
MAX_BROADCAST_BYTES = "spark.tillwatch.maxBroadcastBytes"

_DEFAULT_LIMITS = {
    MIN_TASK_ROWS: 25_000,
    MAX_TASK_ROWS: 10_000_000,
    MAX_TASK_BYTES: 128 * 2**20,
    MAX_BROADCAST_BYTES: 64 * 2**20,
}

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing a Python call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Allow generated code to be reused across job stages and streaming micro-batches.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state holds every transaction ID, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` extend and override the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("tillwatch")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def compute_task_count(spark: SparkSession, row_count: int, row_bytes: int = 0) -> int:
    """Return a task count based on cluster parallelism, adjusted for the task size limits."""
    preferred_tasks = min(get_parallelism(spark), row_count // get_min_task_rows(spark))
    tasks_by_rows = row_count // _get_limit(spark, MAX_TASK_ROWS)
    tasks_by_bytes = row_count * row_bytes // _get_limit(spark, MAX_TASK_BYTES)
    return max(preferred_tasks, tasks_by_rows + 1, tasks_by_bytes + 1)


def get_min_task_rows(spark: SparkSession) -> int:
    """Return the session's ``MIN_TASK_ROWS`` setting."""
    return _get_limit(spark, MIN_TASK_ROWS)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's ``MAX_BROADCAST_BYTES`` setting."""
    return _get_limit(spark, MAX_BROADCAST_BYTES)


def _get_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))
