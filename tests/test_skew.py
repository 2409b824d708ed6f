"""Tests that skew handling spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, median, repeat, spark_partition_id, struct

from tests.compare import assert_same_rows
from tillwatch.session import (
    MAX_BROADCAST_BYTES,
    MAX_TASK_BYTES,
    MAX_TASK_ROWS,
    compute_task_count,
)
from tillwatch.skew.joins import (
    fits_broadcast,
    lookup,
    semi_join_batch,
    prefilter_by_keys,
    filter_new_rows,
    anti_join_batch,
)
from tillwatch.skew.layout import plan_layout
from tillwatch.skew.windows import (
    SlicedWindow,
    GroupAggregate,
    RollingAggregate,
    exact_median,
)

WINDOW = SlicedWindow(
    ["key"],
    ["time", "id"],
    [
        GroupAggregate("whole", "value"),
        GroupAggregate("so_far", "value", running=True),
        GroupAggregate("tag_low", "value", within=("tag",), aggregate="min"),
        GroupAggregate("tag_so_far", "value", within=("tag",), running=True),
    ],
    RollingAggregate("value", 10, {"recent": "sum"}),
)


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame with 1/3 of rows on one hot key, 1/6 null keys and many tied timestamps."""
    return spark.range(num_rows).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN concat('k', id % 101) END AS key",
        "timestamp_ntz'2024-03-10 02:30' + pmod(hash(id), 9) * INTERVAL 1 MICROSECOND AS time",
        "nullif(pmod(hash(id, 1), 5), 0) AS tag",
        "pmod(hash(id, 2), 1000) AS value",
    )


@pytest.fixture
def rows(spark):
    return make_skewed_df(spark, 3000)


def max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("size", [60, 3000, 60_000])
@pytest.mark.usefixtures("either_size")
def test_sliced_window_matches_native_window(spark, size):
    df = make_skewed_df(spark, size)
    by_key = Window.partitionBy("key")
    by_tag = Window.partitionBy("key", "tag")
    expected_df = df.select(
        "*",
        F.sum("value").over(by_key),
        F.sum("value").over(by_key.orderBy("time", "id")),
        F.min("value").over(by_tag),
        F.sum("value").over(by_tag.orderBy("time", "id")),
        F.sum("value").over(by_key.orderBy("time", "id").rowsBetween(-9, 0)),
    )
    assert_same_rows(WINDOW.apply(df), expected_df)


@pytest.mark.usefixtures("as_if_huge")
def test_sliced_window_splits_hot_key_across_partitions(rows):
    assert max_partition_fraction(WINDOW.apply(rows)) < 0.2
    global_window = SlicedWindow(
        [], ["id"], [GroupAggregate("so_far", "value", running=True)]
    )
    assert max_partition_fraction(global_window.apply(rows)) < 0.2


def test_task_count_scales_with_row_count(spark):
    assert [compute_task_count(spark, n) for n in (0, 60_000, 10**6, 10**10)] == [
        1,
        2,
        8,
        1001,
    ]
    spark.conf.set(MAX_TASK_ROWS, 1000)
    try:
        assert compute_task_count(spark, 60_000) == 61
    finally:
        spark.conf.unset(MAX_TASK_ROWS)


@pytest.mark.usefixtures("either_size")
def test_exact_median(rows):
    expected_df = rows.groupBy("key").agg(median("value"))
    assert_same_rows(exact_median(rows, ["key"], "value"), expected_df)


@pytest.mark.usefixtures("either_size")
def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark, rows):
    name_by_key = {"hot": "H", None: "N", "k2": "two"}
    lookup_df = spark.createDataFrame(
        list(name_by_key.items()), "key string, name string"
    )
    expected = [(*row, name_by_key.get(row.key)) for row in rows.collect()]
    assert_same_rows(lookup(rows, lookup_df, ["key"]), expected)


@pytest.mark.usefixtures("either_size")
def test_semi_join_batch_and_filter_new_rows(spark):
    existing_df = spark.range(10)
    batch_df = spark.range(8, 12)
    assert_same_rows(
        semi_join_batch(existing_df, batch_df.union(batch_df), ["id"]), [(8,), (9,)]
    )
    assert_same_rows(filter_new_rows(batch_df, existing_df, ["id"]), [(10,), (11,)])


@pytest.mark.usefixtures("as_if_huge")
def test_non_broadcast_joins_split_hot_key_across_partitions(spark):
    df = spark.range(4000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id, 1) AS key"
    )
    keys_df = spark.range(10).toDF("key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        matched_df = semi_join_batch(df, keys_df, ["key"])
        assert_same_rows(matched_df, df.filter("key < 10"))
        assert max_partition_fraction(matched_df) < 0.6
        assert (
            max_partition_fraction(
                lookup(df, keys_df.selectExpr("key", "-key AS value"), ["key"])
            )
            < 0.6
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_fits_broadcast_uses_size_in_bytes(spark):
    assert fits_broadcast(spark.range(1000).select(repeat(lit("x"), 10).alias("text")))
    wide_col = array(struct(repeat(lit("x"), 100_000).alias("text"))).alias("nested")
    assert not fits_broadcast(spark.range(1000).select(wide_col))


@pytest.mark.parametrize("value", ["binary({})", "map({}, 1)", "map(1, array({}))"])
def test_broadcast_size_includes_binary_and_map_columns(spark, value):
    assert fits_broadcast(
        spark.range(1000).selectExpr(value.format("'x'") + " AS value")
    )
    wide_expr = value.format("repeat('x', 100000)") + " AS value"
    assert not fits_broadcast(spark.range(1000).selectExpr(wide_expr))


def test_task_count_scales_with_row_width(spark):
    narrow_df = spark.range(1000)
    wide_df = narrow_df.selectExpr("id", *(f"string(id) AS text_{i}" for i in range(3)))
    spark.conf.set(MAX_TASK_BYTES, 10_000)
    try:
        assert [plan_layout(df, ["id"]).tasks for df in (narrow_df, wide_df)] == [1, 9]
    finally:
        spark.conf.unset(MAX_TASK_BYTES)


@pytest.mark.parametrize(("limit", "most_passing"), [(32, 5000), (3200, 400)])
@pytest.mark.usefixtures("as_if_huge")
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, limit, most_passing
):
    spark.conf.set(MAX_BROADCAST_BYTES, limit)
    existing_df = spark.range(5000).selectExpr("id", "nullif(string(id), '0') AS key")
    batch_df = spark.range(4700, 5100).selectExpr("id", "string(id) AS key")
    assert (
        300 <= prefilter_by_keys(existing_df, batch_df, ["key"]).count() <= most_passing
    )
    assert_same_rows(
        semi_join_batch(existing_df, batch_df, ["key"]),
        existing_df.filter("id >= 4700"),
    )
    assert_same_rows(
        anti_join_batch(existing_df, batch_df, ["key"]), existing_df.filter("id < 4700")
    )
    assert_same_rows(
        filter_new_rows(batch_df, existing_df, ["key"]), batch_df.filter("id >= 5000")
    )
