"""Joins that check a side's size before broadcasting it and handle key skew if it is too large.

The measured side is scanned twice, so it should be a stored or materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    column_list,
    to_aliased_columns,
    quoted,
)
from tillwatch.scratch import materialize
from tillwatch.session import get_max_broadcast_bytes
from tillwatch.skew.layout import Layout, plan_layout

_WORD_BYTES = "8L"

# Size of a broadcast table row holding one 64-bit Bloom filter word.
_FILTER_ROW_BYTES = 32


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table to check whether its estimated size is within the broadcast limit."""
    field_size_exprs = [
        _estimate_value_bytes(quoted(field.name), field.dataType)
        for field in table.schema
    ]
    [(total_bytes,)] = table.selectExpr(
        f"sum({' + '.join([_WORD_BYTES, *field_size_exprs])})"
    ).collect()
    return (total_bytes or 0) <= get_max_broadcast_bytes(table.sparkSession)


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left-join ``rows`` to a lookup table that has one row per join key.

    The join is null-safe. If ``keys`` is empty, the table must have at most one row. If it is too
    large to broadcast, hot keys are salted and their lookup rows are replicated for every salt.
    """
    left_columns = rows.columns
    lookup_columns = [name for name in table.columns if name not in keys]
    if not keys:
        scalar_subquery = table.selectExpr(
            f"struct({column_list(lookup_columns)})"
        ).scalar()
        return rows.withColumn("_found", scalar_subquery).selectExpr(
            *map(quoted, left_columns), "_found.*"
        )

    if fits_broadcast(table):
        table = broadcast(table)
    elif not rows.isStreaming and (layout := plan_layout(rows, keys)).hot_groups:
        rows, table = _salt_hot_keys(rows, table, layout)
        keys = [*keys, "_salt"]
    join_condition = " AND ".join(
        f"l.{quoted(name)} <=> r.{quoted(name)}" for name in keys
    )
    joined_df = rows.alias("l").join(table.alias("r"), expr(join_condition), "left")
    return joined_df.selectExpr(
        *(f"l.{quoted(name)}" for name in left_columns),
        *(f"r.{quoted(name)}" for name in lookup_columns),
    )


def get_join_keys(batch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select a batch's keys for a semi- or anti-join, broadcast if possible to avoid a shuffle."""
    keys_df = batch_df.select(*keys)
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()


def prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table by a batch's keys without a shuffle. May keep false positives."""
    bloom_filter = _build_bloom_filter(stored_df, batch_df, keys)
    return stored_df.join(*bloom_filter, "left_semi") if bloom_filter else stored_df


def semi_join_batch(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table with a batch's keys, salting hot keys as in ``lookup``."""
    columns = stored_df.columns
    keys_df = batch_df.select(*keys)
    if fits_broadcast(keys_df):
        keys_df = broadcast(keys_df)
    else:
        layout = plan_layout(stored_df, keys)
        stored_df = prefilter_by_keys(stored_df, batch_df, keys)
        keys_df = keys_df.distinct()
        if layout.hot_groups:
            stored_df, keys_df = _salt_hot_keys(stored_df, keys_df, layout)
    return stored_df.join(keys_df, keys_df.columns, "left_semi").select(*columns)


def anti_join_batch(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join a large table with a batch's keys, shuffling only candidate matches."""
    columns = [quoted(name) for name in stored_df.columns]
    keys_df = batch_df.select(*keys)
    if fits_broadcast(keys_df):
        return stored_df.join(broadcast(keys_df), list(keys), "left_anti").select(
            *columns
        )
    bloom_filter = _build_bloom_filter(stored_df, batch_df, keys)
    candidates_df = (
        stored_df.join(*bloom_filter, "left_semi") if bloom_filter else stored_df
    )
    unmatched_df = candidates_df.join(
        keys_df.distinct(), list(keys), "left_anti"
    ).select(*columns)
    return (
        stored_df.join(*bloom_filter, "left_anti").union(unmatched_df)
        if bloom_filter
        else unmatched_df
    )


def filter_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys do not exist in a large table.

    Spark cannot broadcast the left side of an anti-join, so the table is first reduced to the
    distinct keys it shares with the batch, a set bounded by the batch size. This avoids shuffling
    the table.
    """
    existing_keys_df = semi_join_batch(
        stored_df.select(*keys), batch_df, keys
    ).distinct()
    join_keys_df = get_join_keys(materialize(existing_keys_df, "shared"), keys)
    return batch_df.join(join_keys_df, list(keys), "left_anti").select(
        *batch_df.columns
    )


def _build_bloom_filter(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column] | None:
    """Build a Bloom filter of the batch's keys as a broadcast table and a join condition.

    Each key sets three bits in one word, and the broadcast limit determines the number of words.
    There are no false negatives, but false positives increase as more keys share a word.
    Return ``None`` if no word fits the limit, or if the key types (and so their hashes) differ.
    """
    num_words = get_max_broadcast_bytes(stored_df.sparkSession) // _FILTER_ROW_BYTES
    if num_words < 1 or stored_df.select(*keys).dtypes != batch_df.select(*keys).dtypes:
        return None
    key_hash = f"xxhash64({column_list(keys)})"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    filter_df = batch_df.groupBy(*to_aliased_columns(_word=word_index)).agg(
        *to_aliased_columns(_bits=f"bit_or({bitmask})")
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return broadcast(materialize(filter_df, "filter")), might_contain


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, layout: Layout
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both join sides to distribute each hot key across all tasks."""
    num_salts = f"IF({layout.is_hot}, {layout.tasks}, 1)"
    # Hot keys are identified by a type-dependent hash, so key types must match on both sides.
    dtypes = dict(rows.dtypes)
    key_casts = to_column_map(
        **{key: f"CAST({quoted(key)} AS {dtypes[key]})" for key in layout.keys}
    )
    exploded_salts = expr(f"explode(sequence(0, {num_salts} - 1))")
    return (
        rows.withColumn("_salt", expr(f"spark_partition_id() % {num_salts}")),
        table.withColumns(key_casts).withColumn("_salt", exploded_salts),
    )


def _estimate_value_bytes(value: Sql, data_type: DataType) -> Sql:
    """Build SQL estimating a value's in-memory size: one word plus any variable-length payload."""
    payload_sizes = []
    if isinstance(data_type, StringType | BinaryType):
        payload_sizes = [f"zeroifnull(octet_length({value}))"]
    elif isinstance(data_type, StructType):
        payload_sizes = [
            _estimate_value_bytes(f"{value}.{quoted(field.name)}", field.dataType)
            for field in data_type
        ]
    elif isinstance(data_type, MapType):
        payload_sizes = [
            _estimate_value_bytes(f"map_keys({value})", ArrayType(data_type.keyType)),
            _estimate_value_bytes(
                f"map_values({value})", ArrayType(data_type.valueType)
            ),
        ]
    elif isinstance(data_type, ArrayType):
        element_size = _estimate_value_bytes("element", data_type.elementType)
        payload_sizes = [
            f"zeroifnull(aggregate({value}, 0L, (size, element) -> size + {element_size}))"
        ]
    return " + ".join([_WORD_BYTES, *payload_sizes])
