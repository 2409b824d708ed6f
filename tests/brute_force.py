"""Brute-force reference implementations of the models and metrics, used to verify the Spark jobs."""

import csv
import math
from collections.abc import Sequence

import numpy as np


def average_path_length(size: int) -> float:
    """Return the expected isolation tree path length for a sample of ``size`` rows."""
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + 0.5772156649) - 2 * (size - 1) / size


def isolation_forest_scores(
    training: np.ndarray, points: np.ndarray, num_trees: int = 600
) -> np.ndarray:
    """Standardize using the training rows, then score the points with recursively built trees."""
    if len(training) == 1:
        return np.full(len(points), 0.5)
    mean = np.nanmean(training, axis=0)
    std = np.nanstd(training, axis=0)
    scale = np.where(std < 1e-9, 1, std)
    training, points = (
        np.nan_to_num((rows - mean) / scale) for rows in (training, points)
    )
    rng = np.random.default_rng(1)
    sample_size = min(256, len(training))
    path_lengths = np.zeros(len(points))

    def grow_tree(sample: np.ndarray, point_indices: np.ndarray, depth: int) -> None:
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if not len(splittable_features) or depth == math.ceil(math.log2(sample_size)):
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = splittable_features[rng.integers(len(splittable_features))]
        split = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            child_indices = point_indices[
                compare(points[point_indices, feature], split)
            ]
            grow_tree(
                sample[compare(sample[:, feature], split)], child_indices, depth + 1
            )

    for _ in range(num_trees):
        grow_tree(
            rng.choice(training, sample_size, replace=False), np.arange(len(points)), 0
        )
    return 2 ** (-path_lengths / num_trees / average_path_length(sample_size))


def threshold_report(scores: Sequence[float], labels: Sequence[int]) -> dict:
    """Select a threshold by exhaustive search and compute ROC AUC over all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    labelled_scores = np.concatenate([positives, negatives])

    def compute_metrics(threshold: float) -> dict:
        tp = (positives >= threshold).sum()
        fp = (negatives >= threshold).sum()
        return {
            "threshold": threshold,
            "tn": len(negatives) - fp,
            "fp": fp,
            "fn": len(positives) - tp,
            "tp": tp,
            "precision": tp / max(tp + fp, 1),
            "recall": tp / max(len(positives), 1),
            "f1": 2 * tp / max(tp + fp + len(positives), 1),
        }

    if not len(positives):
        return compute_metrics(0.0) | {
            "threshold_type": "f1",
            "average_precision": None,
            "roc_auc": None,
        }
    best_f1 = max(
        map(
            compute_metrics,
            np.linspace(labelled_scores.min(), labelled_scores.max(), 1000),
        ),
        key=lambda m: m["f1"],
    )
    at_precision_target = next(
        (
            m
            for m in map(compute_metrics, np.unique(labelled_scores))
            if m["precision"] >= 0.75
        ),
        best_f1,
    )
    use_precision_target = at_precision_target["recall"] > best_f1["recall"]
    pair_signs = np.sign(positives[:, None] - negatives)
    return (at_precision_target if use_precision_target else best_f1) | {
        "threshold_type": "precision_target" if use_precision_target else "f1",
        "average_precision": np.mean(
            [compute_metrics(score)["precision"] for score in positives]
        ),
        "roc_auc": (pair_signs.mean() + 1) / 2 if pair_signs.size else None,
    }


def run_holt_winters(
    values: Sequence[float], state: Sequence, *params: float
) -> tuple[list, list]:
    """Run textbook additive Holt-Winters and return the one-step errors and the final state."""
    (level, trend, *season), (alpha, beta, gamma), errors = state, params, []
    for value in values:
        errors.append(value - level - trend - season[0])
        new_level = alpha * (value - season[0]) + (1 - alpha) * (level + trend)
        season = [
            *season[1:],
            gamma * (value - level - trend) + (1 - gamma) * season[0],
        ]
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return errors, [level, trend, *season]


def min_squared_error(values: Sequence[float]) -> float:
    """Return the minimum SSE over all initial states and a 0.1-step grid of valid parameters."""
    min_sse = math.inf
    for grid_point in (
        (a, b, g) for a in range(11) for b in range(a + 1) for g in range(11 - a)
    ):
        params = [step / 10 for step in grid_point]
        errors = np.array(run_holt_winters(values, np.zeros(9), *params)[0])
        jacobian = np.array(
            run_holt_winters(np.zeros(len(values)), np.eye(9), *params)[0]
        )
        residuals = (
            errors - jacobian @ np.linalg.lstsq(jacobian, errors, rcond=1e-11)[0]
        )
        min_sse = min(min_sse, residuals @ residuals)
    return min_sse


def forecast(state: Sequence[float], steps: int) -> list[float]:
    """Forecast the next ``steps`` values from a Holt-Winters state."""
    return [
        state[0] + (step + 1) * state[1] + state[2 + step % 7] for step in range(steps)
    ]


def mape(actuals: Sequence[float], forecasts: Sequence[float] | float) -> float:
    """Return the mean absolute percentage error as a fraction, treating near-zero values as 0."""
    actuals, forecasts = (
        np.where(np.abs(x) < 1e-6, 0, x) for x in (actuals, forecasts)
    )
    return np.mean(np.abs(actuals - forecasts) / np.maximum(np.abs(actuals), 2.0**-52))


def parse_csv_records(lines: list[str]) -> list[tuple[int, list[str]]]:
    """Return each record's 0-based start line and fields. On a parse error, skip one line and resume."""
    csv.field_size_limit(2**30)
    records, start = [], 0
    while start < len(lines):
        reader = csv.reader(
            (lines[i] + "\n" for i in range(start, len(lines))), strict=True
        )
        try:
            if fields := next(reader):
                records.append((start, fields))
            start += reader.line_num
        except csv.Error:
            start += 1
    return records
