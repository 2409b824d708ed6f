"""Tests for threshold selection and AUC metrics against hand-computed and brute-force results."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_same_rows
from tillwatch.operators.flags import apply_threshold
from tillwatch.operators.thresholds import (
    Tuning,
    select_final_threshold,
    build_threshold_report,
)

SCHEMA = "name string, anomaly_score double, is_anomaly int"

# Scores range from 0 to 999, so the threshold grid points are integers.
CASES = {
    "target wins": ([999, 900, 800, 700, 600, 500, 400, 300, 200, 0], "1111100100"),
    "equal recall": ([999, 800, 600, 400, 0], "11100"),
    "target unmet": ([999, 500, 500, 0], "0100"),
    "step sum": ([999, 400, 350, 0], "1010"),
    "no positives": ([-1, 0, 1], "000"),
    "no labels": ([1], "2"),
}


def test_final_threshold_matches_hand_computed_cases(spark):
    rows = [
        (name, float(score), int(label))
        for name, (scores, labels) in CASES.items()
        for score, label in zip(scores, labels)
    ]
    report_df = build_threshold_report(spark.createDataFrame(rows, SCHEMA), ["name"])
    thresholds_df = select_final_threshold(
        spark.createDataFrame(rows, SCHEMA), ["name"]
    )
    assert_same_rows(
        thresholds_df, report_df.filter("n_labelled > 0").select(*thresholds_df.columns)
    )
    assert_same_rows(
        report_df.drop("n_labelled", "n_positive", "precision", "recall", "f1"),
        [
            ("target wins", 300.0, "precision_target", 2, 2, 0, 6, 0.958333, 0.916667),
            ("equal recall", 401.0, "f1", 2, 0, 0, 3, 1.0, 1.0),
            ("target unmet", 1.0, "f1", 1, 2, 0, 1, 0.333333, 0.5),
            ("step sum", 1.0, "f1", 1, 1, 0, 2, 0.833333, 0.75),
            ("no positives", 0.0, "f1", 1, 2, 0, 0, None, None),
            ("no labels", 0.0, "f1", 0, 0, 0, 0, None, None),
        ],
    )


@pytest.mark.usefixtures("either_size")
def test_final_threshold_matches_brute_force_on_random_detectors(spark):
    rng, detectors = np.random.default_rng(3), {}
    for i, size in enumerate([900, *rng.integers(1, 40, 40)]):
        labels = (rng.random(size) < rng.random()).astype(int)
        scores = rng.normal(labels * rng.uniform(-1, 3)).round(3 - i % 4)
        detectors[str(i)] = (scores.tolist(), labels.tolist())
    rows = [
        (name, *pair) for name, columns in detectors.items() for pair in zip(*columns)
    ]
    scores = spark.createDataFrame(rows, SCHEMA)
    reports = build_threshold_report(scores, ["name"]).collect()
    thresholds_df = select_final_threshold(scores, ["name"])
    assert_same_rows(
        thresholds_df,
        [[row[name] for name in thresholds_df.columns] for row in reports],
    )
    assert len(reports) == len(detectors)
    for report in reports:
        expected = brute_force.threshold_report(*detectors[report.name])
        assert report.threshold_type == expected.pop("threshold_type")
        assert {name: report[name] for name in expected} == pytest.approx(
            expected, abs=1e-12
        )


def test_apply_threshold_flags_scores_at_or_above_threshold(spark):
    scores = [("a", 0.4, 1), ("a", 0.5, 2), ("a", float("nan"), 3), ("b", 0.9, 4)]
    thresholds_df = spark.createDataFrame([("a", 0.5)], "name string, threshold double")
    flagged_df = apply_threshold(
        spark.createDataFrame(scores, SCHEMA), thresholds_df, ["name"]
    )
    assert_same_rows(
        flagged_df.select("is_anomaly", "predicted_anomaly"),
        [(1, 0), (2, 1), (3, None), (4, None)],
    )


def test_tuning_config_rejects_out_of_range_precision():
    with pytest.raises(ValueError, match="precision"):
        Tuning(target_precision=75)
