"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, broadcast, col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.sql import Sql, to_column_map, to_aliased_columns
from tillwatch.scratch import scratch_path, scratch_scope
from tillwatch.session import get_parallelism

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Salt a key when its row count exceeds both rows per task / _SALTS_PER_TASK and _MIN_ROWS_PER_SALT.
_SALTS_PER_TASK = 2
_MIN_ROWS_PER_SALT = 64

_ROWS_PER_BATCH = 2048


@dataclass(frozen=True)
class Corpus:
    """Documents packed into a ``row`` struct, with a unique ``key`` that preserves id order.

    The key is ``doc_id`` unless there are duplicate or null ids. In that case, surrogate keys are
    assigned in id and text order, null ids last, so each row is treated as a separate document.
    """

    rows: DataFrame
    renumbered: bool

    @classmethod
    def of(cls, docs: DataFrame) -> "Corpus":
        """Check id uniqueness, scanning only ``doc_id``, and assign surrogate keys if needed."""
        [(row_count, distinct_id_count)] = docs.selectExpr(
            "count(*)", "count(DISTINCT doc_id)"
        ).collect()
        if row_count == distinct_id_count:
            return cls(pack_row(docs, key="bigint(doc_id)"), renumbered=False)
        sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), "text")
        keyed_docs = pack_row(sorted_docs, key="monotonically_increasing_id()")
        return cls(materialize(keyed_docs, "numbered"), renumbered=True)


def pack_row(rows: DataFrame, **columns: Sql) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions and add ``columns``."""
    return rows.select(struct("*").alias("row"), *to_aliased_columns(**columns))


def unpack_row(rows: DataFrame, **outputs: Sql) -> DataFrame:
    """Unpack the ``row`` struct and add ``outputs``, replacing any columns with the same names."""
    columns: dict[str, Column] = {
        name.lower(): col("row").getField(name).alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | dict(zip(outputs, to_aliased_columns(**outputs)))).values()
    )


def map_rows(
    rows: DataFrame,
    function: Callable[[Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through ``function`` in order, serialized as Arrow batches."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
        )
        for output_rows in batched(function(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(output_rows), schema)

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame to shared scratch storage so it survives executor loss."""
    return _write_and_clean_shuffle(rows, scratch_path(rows.sparkSession, name))


def materialize_with_cleanup(
    spark: SparkSession, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch data."""
    path = scratch_path(spark, name)
    with scratch_scope(spark):
        return _write_and_clean_shuffle(compute(), path)


def salted_join(
    rows: DataFrame, groups: DataFrame, on: str, spread_by: Sql, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``groups``, salting skewed join keys.

    ``groups`` must be materialized and have one row per value of ``on``, with that key's row
    ``count``. Rows with a hot key are salted by ``spread_by``, and the matching ``groups`` row is
    replicated for each salt. Only the hot keys are broadcast, and there are fewer than two per task.
    """
    [(total_rows,)] = groups.selectExpr("zeroifnull(sum(count))").collect()
    rows_per_salt = max(
        total_rows // (_SALTS_PER_TASK * get_parallelism(rows.sparkSession)) + 1,
        _MIN_ROWS_PER_SALT,
    )
    n_salts = f"int(ceil(count / {rows_per_salt}))"
    hot_keys = groups.where(f"count > {rows_per_salt}").select(
        on, *to_aliased_columns(salts=n_salts)
    )
    salt = to_column_map(salt=f"zeroifnull(pmod(hash({spread_by}), salts))")
    salted = rows.join(broadcast(hot_keys), on, "left").withColumns(salt)
    replicated = groups.withColumns(
        to_column_map(salt=f"explode(sequence(0, {n_salts} - 1))")
    )
    return salted.join(replicated.hint("shuffle_hash"), [on, "salt"], how).drop(
        "salt", "salts"
    )


def _write_and_clean_shuffle(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back, freeing shuffle files without waiting for GC."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
