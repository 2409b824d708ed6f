"""Test Poisson resampling against the theoretical distribution."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tillwatch.llm.mixing import mix_sources, poisson_quantile, compute_source_rates

SCHEMA = "doc_id bigint, text string, source string"


def poisson_pmf(k: int, mean: float) -> float:
    return (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if mean
        else float(k == 0)
    )


@pytest.fixture(scope="module")
def docs(spark):
    source = (
        "CASE WHEN id % 10 = 0 THEN 'rare' WHEN id % 10 > 1 THEN 'hot' END AS source"
    )
    text = "IF(id % 10 = 0, 'éé', 'a') AS text"
    return spark.range(20_000).selectExpr("id AS doc_id", text, source)


def test_poisson_quantile_inverts_cdf(spark):
    cases = list(product((1e-9, 0.2, 0.5, 0.93, 1 - 1e-7), (0.0, 0.01, 1.0, 2500.5)))
    cases_df = spark.createDataFrame(cases, "p double, mean double")
    for p, mean, actual in cases_df.selectExpr(
        "*", poisson_quantile("p", "mean")
    ).collect():
        cdf = accumulate(poisson_pmf(k, mean) for k in count())
        assert actual == next(k for k, cum_prob in enumerate(cdf) if cum_prob > p)


def test_source_rates_are_derived_from_weights_and_byte_sizes(docs):
    assert_same_rows(
        compute_source_rates(docs, {"rare": 3, None: 1, "absent": 9}, epochs=2),
        [
            ("rare", 8000, 0.75, 4.875),
            (None, 2000, 0.25, 6.5),
            ("hot", 16_000, 0.0, 0.0),
        ],
    )
    weights = dict(compute_source_rates(docs).select("source", "weight").collect())
    assert weights["rare"] == pytest.approx(2 * weights[None])


@pytest.mark.usefixtures("either_size")
def test_mix_matches_weights_with_poisson_counts_in_random_order(docs):
    rates = compute_source_rates(docs, {"rare": 0.5, "hot": 0.4, None: 0.1}, size="1")
    rows = mix_sources(docs, rates).collect()
    shares = {
        source: n / 20_000 for source, n in Counter(row.source for row in rows).items()
    }
    assert shares == pytest.approx({"rare": 0.5, "hot": 0.4, None: 0.1}, abs=0.02)
    counts = Counter(
        Counter(row.doc_id for row in rows if row.source == "hot").values()
    )
    for k in (1, 2, 3):
        assert counts[k] / 16_000 == pytest.approx(poisson_pmf(k, 0.5), abs=0.012)
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    assert sum(a.doc_id == b.doc_id for a, b in zip(rows, rows[1:])) < 12
    assert mix_sources(docs.repartition(5), rates).collect() == rows
    assert mix_sources(docs, rates, seed=1).take(20) != rows[:20]


def test_handles_edge_case_rows_and_very_high_rates(spark):
    rows = [
        (1, None, "a"),
        (1, None, "a"),
        (None, "", "a"),
        (2, "x" * 10**6, "b"),
        (3, "y", "c"),
    ]
    docs = samples.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    rates = spark.createDataFrame(
        [("a", 3000.0), ("b", 9.0)], "source string, rate double"
    )
    mixed = mix_sources(docs, rates).collect()
    copies = {
        i: sorted(row.copy for row in mixed if row.doc_id == i) for i in (1, None, 2, 3)
    }
    assert (
        copies[None] == list(range(len(copies[None])))
        and 2700 < len(copies[None]) < 3300
    )
    assert copies[1][::2] == copies[1][1::2] and copies[2] and not copies[3]
    samples.assert_conflicting_columns_preserved(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_zero_size_corpus_returns_empty_mix(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mix_sources(docs, compute_source_rates(docs)).isEmpty()
