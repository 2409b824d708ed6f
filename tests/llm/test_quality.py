"""Test the quality classifier against its mathematical definition and on held-out labels."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import samples
from tillwatch.llm import quality, queries
from tillwatch.llm.quality import (
    QualityModel,
    fit_quality,
    filter_by_score,
    score_quality,
)
from tillwatch.llm.text_statistics import extract_text_features

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return synthetic texts: clean at odd indices, deliberately corrupted at even indices."""
    rng = random.Random(0)
    clean = [samples.random_text(rng, rng.randint(20, 200)) for _ in range(60)]
    return [
        text if n % 2 else text.upper().replace(" ", "!! ", n + 9)
        for n, text in enumerate(clean)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    labels = [(n, n % 2) for n in range(len(texts))]
    labels += [(1, 1), (2, None), (None, 0), (3, 7), (99, 0)]
    docs = samples.with_conflicting_columns(
        samples.make_documents_df(spark, enumerate(texts))
    )
    return fit_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), pooling=0.3, shrinkage=0.2
    )


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = queries.read(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    acceptance_rates = dict(held_out_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[1] > 0.97 and acceptance_rates[0] < 0.05


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flip_expr = f"IF({queries.IS_HELD_OUT}, 1 - quality, quality) AS quality"
    labels = queries.read(spark, small_dir, "labels").selectExpr("doc_id", flip_expr)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    baseline, flipped = (
        queries.train_quality_model(spark, path) for path in (small_dir, str(tmp_path))
    )
    assert baseline.bad.mean == pytest.approx(flipped.bad.mean)
    assert baseline.bad.whitening == pytest.approx(flipped.bad.whitening)


def test_log_densities_match_gaussians_with_shrunk_covariances(model, texts):
    features = extract_text_features(pa.array(texts))
    class_covs = [np.cov(features[label::2].T, bias=True) for label in (0, 1)]
    for label, density in enumerate([model.bad, model.good]):
        pooled = 0.7 * class_covs[label] + 0.3 * (class_covs[0] + class_covs[1]) / 2
        covariance = 0.8 * pooled + np.diag(0.2 * pooled.diagonal() + 1e-3)
        centered = features - features[label::2].mean(axis=0)
        distances = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        expected = np.log(0.5) - (np.linalg.slogdet(covariance)[1] + distances) / 2
        assert density.log_density(features) == pytest.approx(expected)


def test_cross_validation_selects_hyperparameters_with_lowest_error(spark, medium_dir):
    docs = queries.read(spark, medium_dir)
    # Synthetic labels put one class on both sides of the other, so a pooled covariance does poorly.
    labels = docs.selectExpr(
        "doc_id", "int(length(text) BETWEEN 700 AND 2500) AS quality"
    )
    labeled = docs.join(labels, "doc_id").toArrow()
    features = extract_text_features(labeled["text"].combine_chunks())
    y = labeled["quality"].to_numpy()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "row array<double>"
    )
    folds = np.ravel(
        features_df.selectExpr(f"pmod(hash(row), {quality.NUM_FOLDS})").collect()
    )

    def fit_model(train_mask: np.ndarray, params: tuple) -> QualityModel:
        class_matrices = (
            np.insert(features[train_mask & (y == label)], 0, 1, axis=1)
            for label in (0, 1)
        )
        return QualityModel.of(
            np.array([matrix.T @ matrix for matrix in class_matrices]), *params
        )

    def compute_cv_error(params: tuple) -> float:
        scores = [
            fit_model(folds != fold, params).scores(features)
            for fold in range(quality.NUM_FOLDS)
        ]
        return ((np.choose(folds, scores) - y) ** 2).sum()

    errors = {
        params: compute_cv_error(params)
        for params in product(quality.POOLING_GRID, quality.SHRINKAGE_GRID)
    }
    best, *_ = (
        params
        for params in errors
        if errors[params] < min(errors.values()) + quality.ERROR_TIE_TOLERANCE
    )
    assert best[0] < quality.POOLING_GRID[0]
    expected = fit_model(folds >= 0, best)
    assert fit_quality(docs, labels).good.whitening == pytest.approx(
        expected.good.whitening
    )


def test_text_features_are_independent_of_batching(texts):
    inputs = [*samples.EDGE_CASE_TEXTS, "a a", "a", texts[1] * 3000, *texts]
    batched = extract_text_features(pa.array(inputs))
    unbatched = [
        extract_text_features(pa.array([text], pa.string()))[0] for text in inputs
    ]
    assert np.isfinite(batched).all() and batched == pytest.approx(np.array(unbatched))


def test_scores_edge_case_rows(spark, model, texts):
    rows = [
        (None, text)
        for text in [*samples.EDGE_CASE_TEXTS, texts[1], texts[1], texts[58] * 2000]
    ]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    scored = score_quality(docs, model).collect()
    null_score, empty_score, *_, good_score, duplicate_score, bad_score = (
        row.score for row in scored
    )
    assert all(0 <= row.score <= 1 for row in scored)
    assert (
        null_score == empty_score
        and good_score == duplicate_score > 0.99
        and bad_score < 0.01
    )
    assert filter_by_score(docs, model).collect() == [
        row[:-1] for row in scored if row.score >= 0.7
    ]
    samples.assert_conflicting_columns_preserved(scored)
    assert score_quality(samples.make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels, score", [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_missing_class_yields_constant_score(spark, labels, score):
    docs = samples.make_documents_df(spark, [(1, "some words")])
    model = fit_quality(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert score_quality(docs, model).first().score == score
