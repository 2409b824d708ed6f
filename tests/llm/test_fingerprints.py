"""Test MinHash similarity estimates against exact Jaccard similarity."""

import random

import numpy as np
import pytest

from tests.llm import brute_force, samples
from tillwatch.llm.fingerprints import MinHash, to_hex, fingerprint_documents


def estimate_similarities(spark, scheme: MinHash, pairs: list[tuple]) -> np.ndarray:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    similarity_expr = scheme.similarity(
        scheme.fingerprint("one"), scheme.fingerprint("other")
    )
    return np.array(
        [value for (value,) in pairs_df.selectExpr(similarity_expr).collect()]
    )


@pytest.mark.parametrize("scheme", [MinHash(), MinHash(bins=256, bits=1)])
@pytest.mark.parametrize("shingles", [2, 20, 300])
def test_estimates_are_unbiased_regardless_of_empty_bins(spark, scheme, shingles):
    rng, pairs = random.Random(shingles), []
    for _ in range(100):
        shared_prefix = samples.random_text(rng, shingles + 4)
        pairs.append(
            tuple(
                f"{shared_prefix} {samples.random_text(rng, shingles // 2)}"
                for _ in range(2)
            )
        )
    left, right = (brute_force.shingle_set(text, 5) for text in pairs[0])
    errors = estimate_similarities(spark, scheme, pairs) - len(left & right) / len(
        left | right
    )
    assert abs(errors.mean()) < 0.025 and errors.std() < 0.075


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    similarities = estimate_similarities(
        spark, MinHash(bits=4), [(f"a{n}", f"b{n}") for n in range(200)]
    )
    assert 0 <= similarities.min() and similarities.max() < 0.15


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    long_text = samples.random_text(random.Random(0), 100_000)
    rows = [(None, text) for text in [*samples.EDGE_CASE_TEXTS, long_text, long_text]]
    fingerprinted_df = fingerprint_documents(
        samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    )
    actual = fingerprinted_df.selectExpr(
        "*", f"{to_hex('fingerprint')} AS hex"
    ).collect()
    null, empty, blank, lower, upper, *_, first, second = fingerprints = [
        row.hex for row in actual
    ]
    assert null == empty == blank and lower == upper and first == second
    assert len(set(fingerprints)) == len(fingerprints) - 4 and {
        len(fp) for fp in fingerprints
    } == {256}
    samples.assert_conflicting_columns_preserved(actual)
    assert fingerprint_documents(samples.make_documents_df(spark, [])).isEmpty()
    empty_similarity, half_similarity = estimate_similarities(
        spark, MinHash(), [(None, ""), (long_text, long_text[: len(long_text) // 2])]
    )
    assert empty_similarity == 1 and half_similarity == pytest.approx(0.5, abs=0.15)
