"""Test MaxScore top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import samples
from tillwatch.llm import queries
from tillwatch.llm.max_score import ShardIndex
from tillwatch.llm.search import quantize, top_k
from tillwatch.session import get_parallelism

SCHEMA = "vec_id bigint, embedding array<float>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 11), st.integers(-4, 9))


def build_index(rows: list[dict]) -> ShardIndex:
    entries = np.array(
        [entry for row in rows for entry in row.items()], np.int64
    ).reshape(-1, 2)
    return ShardIndex(np.array([len(row) for row in rows]), *entries.T)


def search(index: ShardIndex, query: dict, k: int) -> list[tuple]:
    vector = (np.array(list(part), np.int64) for part in (query, query.values()))
    return list(zip(*index.search(*vector, k)))


def brute_force_top_k(query: dict, rows: dict[int, dict], k: int) -> list[tuple]:
    scores = {
        i: sum(w * row.get(term, 0) for term, w in query.items())
        for i, row in rows.items()
    }
    return sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(SPARSE_VECTORS, min_size=1, max_size=60), SPARSE_VECTORS, st.integers(1, 4)
)
def test_shard_index_returns_exact_top_k(rows, query, k):
    assert search(build_index(rows), query, k) == brute_force_top_k(
        query, dict(enumerate(rows)), k
    )


def test_non_essential_posting_lists_are_not_traversed(monkeypatch):
    rows = [
        {0: 1 + n % 2, 1: 1} | ({2: 50 + n} if n % 100 == 0 else {})
        for n in range(5000)
    ]
    index = build_index(rows)
    traversed = []
    query = {0: 1, 1: 1, 2: 1}

    def spy_traverse(terms, scores, traverse=index._traverse):
        traversed.extend(terms)
        traverse(terms, scores)

    monkeypatch.setattr(index, "_traverse", spy_traverse)
    assert search(index, query, 3) == brute_force_top_k(query, dict(enumerate(rows)), 3)
    assert traversed == [(2, 1)]


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_top_k_is_exact_across_shards_and_blocks_with_edge_case_vectors(
    spark, skip_own_id
):
    rng = np.random.default_rng(0)
    valid = {n: (rng.integers(-3, 4, n % 6) / 2).tolist() for n in range(60)}
    valid |= {n: [0.5, -0.001953125] for n in range(60, 90)}
    invalid = [
        (90, None),
        (91, [1.0, None]),
        (92, [math.nan]),
        (93, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings = spark.createDataFrame(
        [*valid.items(), *invalid, (60, valid[60])], SCHEMA
    )
    vectors = samples.with_conflicting_columns(
        quantize(samples.with_conflicting_columns(embeddings))
    )
    hits = top_k(vectors, vectors, 4, skip_own_id, shard_postings=90, block_queries=50)

    quantized = {
        n: {d: math.floor(256 * x) for d, x in enumerate(vec)}
        for n, vec in valid.items()
    }
    expected = [
        (n, rank, *hit)
        for n, query in quantized.items()
        for rank, hit in enumerate(
            brute_force_top_k(
                query,
                {i: row for i, row in quantized.items() if i != n or not skip_own_id},
                4,
            ),
            1,
        )
    ]
    assert_same_rows(hits, expected)


def test_shards_are_not_replicated_when_they_saturate_all_cores(spark, monkeypatch):
    num_rows = 2000 * get_parallelism(spark)
    vectors = spark.range(num_rows).selectExpr(
        "id", "array(int(id % 3)) terms", "array(id) weights"
    )
    shuffled_counts = []

    def spy_repartition(df, *args, repartition=type(vectors).repartitionById):
        shuffled_counts.append(df.filter("NOT is_query").count())
        return repartition(df, *args)

    monkeypatch.setattr(type(vectors), "repartitionById", spy_repartition)
    top_k(vectors.filter("id < 1900"), vectors, 1, shard_postings=4000)
    assert shuffled_counts == [num_rows]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = quantize(spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA))
    assert_same_rows(top_k(vectors, vectors, 5), [(1, 1, 2, -65536), (2, 1, 1, -65536)])
    assert top_k(vectors, vectors.limit(0), 5).isEmpty()
    assert top_k(vectors.limit(0), vectors, 5).isEmpty()


def test_score_overflow_raises_error():
    with pytest.raises(OverflowError):
        search(build_index([{0: -(2**40)}]), {0: 2**40}, 1)


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    actual = queries.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(actual, medium_dir, queries.NEAREST_EMBEDDINGS_SQL)
