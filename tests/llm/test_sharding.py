"""Test jump consistent hashing against the reference implementation from the paper."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force, samples
from tillwatch.llm import queries
from tillwatch.llm.sharding import (
    assign_shards,
    jump_hash,
    plan_resharding,
    write_shards,
)


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 8, 1000, 2**31 - 1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key bigint")
    for key, *actual in df.selectExpr(
        "key", *(jump_hash("key", n) for n in shard_counts)
    ).collect():
        assert actual == [
            brute_force.jump_hash(key, num_shards) for num_shards in shard_counts
        ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moves = plan_resharding(spark.range(20_000).toDF("doc_id"), 8, 10)
    moves_per_shard = Counter(row.new_shard for row in moves.collect())
    assert moves_per_shard == pytest.approx({8: 2000, 9: 2000}, 0.1)


@pytest.mark.usefixtures("either_size")
def test_slots_are_contiguous_with_duplicate_and_null_ids(spark):
    rows = (
        [(n, "x") for n in range(600)]
        + [(7, None), (None, "")] * 150
        + [(600, "x" * 10**6)]
    )
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    assigned = assign_shards(docs, 3).collect()
    shard_sizes = Counter(row.shard for row in assigned)
    expected_slots = [
        (shard, slot) for shard in range(3) for slot in range(shard_sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in assigned) == expected_slots
    assert len(assigned) == len(rows)
    assert len({(row.doc_id, row.shard) for row in assigned}) == 602
    samples.assert_conflicting_columns_preserved(assigned)
    assert assign_shards(samples.make_documents_df(spark, []), 3).isEmpty()


@pytest.mark.usefixtures("either_size")
def test_appended_shards_match_full_rewrite(spark, tmp_path):
    rows = [*enumerate(samples.EDGE_CASE_TEXTS * 80), (None, "x"), (7, None)]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    write_shards(docs, f"{tmp_path}/whole", 5)
    write_shards(docs, f"{tmp_path}/appended", 5, first_shard=3)

    full_df, appended_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("whole", "appended")
    )
    assert_same_rows(full_df.select("doc_id", "text"), rows)
    assert_same_rows(
        appended_df.drop("text"), full_df.filter("shard >= 3").drop("text")
    )
    samples.assert_conflicting_columns_preserved(appended_df.collect())
    for file in tmp_path.glob("*/shard=*/*.parquet"):
        slots = pq.read_table(file)["slot"].to_pylist()
        assert slots == sorted(slots)


def test_manifest_describes_every_document(spark, small_dir):
    docs = queries.read(spark, small_dir).selectExpr(
        "doc_id", "text", "xxhash64(doc_id) AS key"
    )
    rows = (
        queries.shard_manifest(spark, small_dir).join(docs, "doc_id", "full").collect()
    )
    for row in rows:
        data = row.text.encode()
        assert (row.size, row.text_crc32, row.law) == (
            len(data) + 1,
            zlib.crc32(data),
            "key",
        )
        assert [row.shard, row.grown_shard] == [
            brute_force.jump_hash(row.key, n) for n in (8, 9)
        ]
