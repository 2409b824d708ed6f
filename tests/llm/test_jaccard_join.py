"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force, samples
from tillwatch.llm import queries
from tillwatch.llm.bucket_join import BucketJoin
from tillwatch.llm.components import connected_components
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.set_index import SetIndex
from tillwatch.llm.shingles import compute_signatures


def build_index(sets):
    tokens = np.array([token for token_set in sets for token in token_set])
    return SetIndex(tokens, np.cumsum([0, *map(len, sets)]))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_index_matches_brute_force(sets, threshold):
    actual = {
        set_id: matches.tolist()
        for set_id, matches in build_index(sets).answers(threshold, len(sets))
    }
    assert actual == {
        set_id: [
            i
            for i, right in enumerate(sets)
            if brute_force.is_similar(left, right, threshold)
        ]
        for set_id, left in enumerate(sets)
    }


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 70),
    st.lists(st.sets(st.integers(0, 80), max_size=6), min_size=1, max_size=12),
    st.fractions(Fraction(1, 5), 1, max_denominator=10),
)
def test_similar_sets_share_a_signature(size, edits, threshold):
    sets = [set(range(size)) ^ edit for edit in edits]
    token_hashes = np.random.default_rng(size).integers(0, 2**60, 81)
    tokens = token_hashes[[token for token_set in sets for token in token_set]]
    signatures = compute_signatures(
        tokens, np.cumsum([0, *map(len, sets)]), threshold
    ).to_pylist()
    for (left, left_sigs), (right, right_sigs) in combinations(
        zip(sets, signatures), 2
    ):
        assert set(left_sigs) & set(right_sigs) or not brute_force.is_similar(
            left, right, threshold
        )


def test_near_duplicates_reuse_a_single_index_probe(monkeypatch):
    index = build_index([{*range(100), 1000 + set_id} for set_id in range(50)])
    probed_ids = set()
    original_probe = index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda set_id, threshold: probed_ids.add(set_id)
        or original_probe(set_id, threshold),
    )
    assert all(len(matches) == 50 for _, matches in index.answers(Fraction(9, 10), 50))
    assert probed_ids == {0}


@pytest.mark.parametrize(
    "words, threshold, chunk_shingles",
    [(3, "0.9", 400_000), (5, "0.8", 3000), (1, "0.4", 9000)],
)
def test_groups_and_edge_counts_match_brute_force(
    spark, words, threshold, chunk_shingles
):
    rows = samples.make_corpus_with_duplicates(words)
    join = JaccardJoin(words, float(threshold), chunk_shingles)
    expected = brute_force.jaccard_groups(rows, words, threshold)
    assert_same_rows(join.groups(samples.make_documents_df(spark, rows)), expected)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    page = samples.random_text(rng, 120)
    texts = [f"{page} visitor{i % 290}" for i in range(300)]
    rows = list(
        enumerate(
            texts
            + [
                samples.apply_random_edits(rng, page, num_edits)
                for num_edits in (1, 2, 3, 4)
            ]
        )
    )
    original_tiles = BucketJoin._tiles
    shuffled_row_counts = []

    def spy_tiles(*args):
        shuffled_row_counts.append(original_tiles(*args).filter("key < 300").count())
        return original_tiles(*args)

    monkeypatch.setattr(BucketJoin, "_tiles", spy_tiles)
    groups_df = JaccardJoin(chunk_shingles=3000).groups(
        samples.make_documents_df(spark, rows)
    )
    assert_same_rows(groups_df, brute_force.jaccard_groups(rows, 5, "0.8"))
    # The cluster spans 37 chunks, so an all-pairs comparison would replicate each text 37 times.
    assert shuffled_row_counts[0] <= 2 * 290


def fill_template(rng: random.Random, template: str, values: list) -> str:
    words = template.split(" ")
    for value in values:
        words[rng.randrange(0, len(words), 7)] = f"field{value}"
    return " ".join(words)


def test_templated_pages_are_compared_once_per_equivalence_class(spark, monkeypatch):
    rng = random.Random(0)
    template = samples.random_text(rng, 50)
    rows = [(doc_id, fill_template(rng, template, [doc_id])) for doc_id in range(600)]
    original_tiles = BucketJoin._tiles
    shuffled_row_counts = []

    def spy_tiles(*args):
        shuffled_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(BucketJoin, "_tiles", spy_tiles)
    groups_df = JaccardJoin(3, 0.9, chunk_shingles=3000).groups(
        samples.make_documents_df(spark, rows)
    )
    assert_same_rows(groups_df, brute_force.jaccard_groups(rows, 3, "0.9"))
    # The pages span 61 chunks and are not a clique, so comparing all pairs would replicate each 61 times.
    assert shuffled_row_counts[0] < len(rows)


@pytest.mark.parametrize("words, threshold", [(3, "0.9"), (5, "0.8"), (2, "0.75")])
def test_mix_of_templated_pages_duplicates_and_cliques_preserves_all_edges(
    spark, words, threshold
):
    rng, texts = random.Random(words), []
    for template in (samples.random_text(rng, size) for size in (22, 36, 64)):
        for _ in range(180):
            values = [
                rng.randrange(rng.choice([3, 10**6])) for _ in range(rng.randint(0, 3))
            ]
            texts.append(
                samples.apply_random_edits(
                    rng, fill_template(rng, template, values), rng.random() < 0.1
                )
            )
    rows = list(enumerate(rng.sample(texts + texts[::9], len(texts))))
    groups_df = JaccardJoin(words, float(threshold), 4000).groups(
        samples.make_documents_df(spark, rows)
    )
    assert_same_rows(groups_df, brute_force.jaccard_groups(rows, words, threshold))


def test_near_duplicate_groups_query_matches_brute_force(spark, small_dir):
    rows = queries.read(spark, small_dir).select("doc_id", "text").collect()
    expected = brute_force.jaccard_groups(rows, 3, "0.9")
    assert_same_rows(queries.near_duplicate_groups(spark, small_dir), expected)


def test_duplicate_rows_and_null_ids_are_treated_as_separate_documents(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (None, "A  b"),
        (7, "other"),
        (None, None),
        (3, "other"),
    ]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    assert_same_rows(
        JaccardJoin().groups(docs),
        [(7, 1, 7, 2)] * 2
        + [(None, 1, 7, 2), (7, 1, 3, 1), (None, 0, None, 0), (3, 1, 3, 1)],
    )
    deduplicated = JaccardJoin().keep_first(docs).collect()
    assert_same_rows(
        [row[:2] for row in deduplicated], [(7, "a b"), (None, None), (3, "other")]
    )
    samples.assert_conflicting_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(samples.make_documents_df(spark, [])).collect() == []


def test_connected_components_on_long_path_with_random_node_ids(spark):
    nodes = random.Random(0).sample(range(1000), 150)
    edges = [
        (max(pair), min(pair))
        for pair in zip(nodes, nodes[1:])
        if nodes[100] not in pair
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, parent bigint")
    )
    assert dict(components_df.collect()) == brute_force.components(
        nodes[:100] + nodes[101:], edges
    )
