"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a multivariate Gaussian over text features. Fitting
needs only per-class sums of outer products, which Spark aggregates over all labelled documents.
Grouped by fold, these sums also yield every cross-validation model, so texts are read only once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tillwatch.llm.frames import materialize
from tillwatch.llm.text_statistics import FEATURE_NAMES, extract_text_features
from tillwatch.scratch import scratch_scope

# Minimum score for a document to be classified as good.
MIN_SCORE = 0.7

_BAD, _GOOD = 0, 1

# Added to every variance, so that a feature that is constant in training can still be scored.
_RIDGE = 1e-3

# Cross-validation grid. The strongest regularisation is listed first so that it wins ties.
POOLING_GRID = (0.75, 0.5, 0.25, 0.0)
SHRINKAGE_GRID = (0.2, 0.05, 0.01)
NUM_FOLDS = 5

# Squared error of one document scored 0.5. Smaller differences are ties, to avoid selecting on noise.
ERROR_TIE_TOLERANCE = 0.25


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior, with a precomputed covariance factor."""

    mean: np.ndarray

    whitening: np.ndarray
    """The inverse of the covariance's Cholesky factor."""

    log_weight: float
    """The log prior minus half the log determinant of the covariance."""

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        """Build a density using the Cholesky decomposition of the covariance."""
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance for each row."""
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        return self.log_weight - (whitened**2).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """The two class densities. A density is None if its class has no labelled documents."""

    bad: ClassDensity | None
    good: ClassDensity | None

    @classmethod
    def of(
        cls, gram_matrices: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Build a model from each class's sum of the outer products of (1, *features)."""
        counts = gram_matrices[:, 0, 0]
        means = gram_matrices[:, 0, 1:] / np.maximum(counts, 1)[:, None]
        scatters = gram_matrices[:, 1:, 1:] - np.einsum(
            "c,ci,cj->cij", counts, means, means
        )

        def fit_density(label: int) -> ClassDensity | None:
            if not counts[label]:
                return None
            class_cov = scatters[label] / counts[label]
            pooled_cov = scatters.sum(axis=0) / counts.sum()
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            covariance = (1 - shrinkage) * blended_cov + np.diag(
                shrinkage * blended_cov.diagonal() + _RIDGE
            )
            return ClassDensity.of(
                means[label], covariance, counts[label] / counts.sum()
            )

        return cls(fit_density(_BAD), fit_density(_GOOD))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return P(good) per row: 1 if the bad class is missing, 0 if only the good class is."""
        if self.bad is None or self.good is None:
            return np.full(len(features), float(self.bad is None))
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float | None = None,
    shrinkage: float | None = None,
) -> QualityModel:
    """Fit on all documents whose ``quality`` in ``labels`` is 0 (bad) or 1 (good).

    Each class covariance is blended with the pooled covariance by the fraction ``pooling``, then
    shrunk toward its diagonal by ``shrinkage``. An omitted hyperparameter is selected by
    cross-validation on these labels, minimising the squared error of the scores.

    Other labels and null ids are ignored, and a document with both labels counts in both classes.
    Labels are deduplicated; documents are not.
    """
    pooling_grid = POOLING_GRID if pooling is None else [pooling]
    param_grid = list(
        product(pooling_grid, SHRINKAGE_GRID if shrinkage is None else [shrinkage])
    )
    if not all(0 <= value <= 1 for params in param_grid for value in params):
        raise ValueError("pooling and shrinkage are shares from 0 to 1")
    with scratch_scope(docs.sparkSession):
        examples = materialize(_build_training_examples(docs, labels), "examples")
        gram_matrices = _sum_outer_products(examples)
        errors = (
            _cross_validation_errors(examples, gram_matrices, param_grid)
            if len(param_grid) > 1
            else [0]
        )
    best_params = next(
        params
        for params, error in zip(param_grid, errors)
        if error < min(errors) + ERROR_TIE_TOLERANCE
    )
    return QualityModel.of(gram_matrices.sum(axis=0), *best_params)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on each row's full ``text``.

    Null text is scored as empty. No shuffle is needed, and empty input produces empty output.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score_column(model) >= min_score)


def _score_column(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(extract_text_features(texts)))

    return score("text")


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``quality``, ``statistics`` and ``fold`` per labelled document, without shuffling text.

    Duplicate texts share a fold, which prevents leakage between training and validation.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        features = extract_text_features(texts)
        return pa.ListArray.from_arrays(
            np.arange(len(features) + 1) * len(FEATURE_NAMES), features.ravel()
        )

    valid_labels = labels.filter(col("quality").isin(_BAD, _GOOD))
    return (
        docs.select("doc_id", extract_features("text").alias("statistics"))
        .join(
            valid_labels.selectExpr("doc_id", "int(quality) AS quality").distinct(),
            "doc_id",
        )
        .selectExpr(
            "quality", "statistics", f"pmod(hash(statistics), {NUM_FOLDS}) AS fold"
        )
    )


def _sum_outer_products(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, *features) by fold and label."""

    def compute_gram_matrix(features: np.ndarray, fold: int, label: int) -> np.ndarray:
        design_matrix = np.insert(features, 0, 1.0, axis=1)
        return design_matrix.T @ design_matrix

    return _sum_by_fold_and_label(
        examples, compute_gram_matrix, (len(FEATURE_NAMES) + 1,) * 2
    )


def _cross_validation_errors(
    examples: DataFrame,
    gram_matrices: np.ndarray,
    param_grid: list[tuple[float, float]],
) -> np.ndarray:
    """Return the total out-of-fold squared error for each hyperparameter combination."""
    training_sums = (
        np.delete(gram_matrices, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)
    )
    models = [
        [QualityModel.of(sums, *params) for params in param_grid]
        for sums in training_sums
    ]

    def compute_errors(features: np.ndarray, fold: int, label: int) -> np.ndarray:
        return np.array(
            [((model.scores(features) - label) ** 2).sum() for model in models[fold]]
        )

    return _sum_by_fold_and_label(examples, compute_errors, (len(param_grid),)).sum(
        axis=(0, 1)
    )


def _sum_by_fold_and_label(
    examples: DataFrame,
    aggregate_fn: Callable[[np.ndarray, int, int], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``aggregate_fn`` to batches of features and sum the results by fold and label."""
    shape = (NUM_FOLDS, 2, *shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                batch["statistics"].flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
            )
            folds = batch["fold"].to_numpy()
            labels = batch["quality"].to_numpy()
            for fold, label in np.ndindex(shape[:2]):
                sums[fold, label] += aggregate_fn(
                    features[(folds == fold) & (labels == label)], fold, label
                )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    totals_df = (
        examples.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros(shape)
    for flat_index, total in totals_df.collect():
        totals.flat[flat_index] = total
    return totals
