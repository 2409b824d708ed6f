"""Test detection jobs against a reference isolation forest, SQL features and brute-force tuning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tillwatch.operators.features import FEATURES
from tillwatch.operators.injection import inject_anomalies
from tillwatch.plans.detection import detect_with_holdout
from tillwatch.queries.sql_parts import LEDGER_WITH_NEW_ROWS, with_features

FULL_HISTORY_SQL = with_features("txn_ledger")
POINT_IN_TIME_SQL = with_features(
    "txn_ledger", "transaction_date, transaction_id", past_only=True
)


def index_by_id(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.set_index("transaction_id", verify_integrity=True).sort_index()


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir):
    return lambda query: index_by_id(query(spark, awkward_dir).toPandas())


@pytest.fixture(scope="module")
def rows_of(awkward_dir):
    def read_relation(relation: str) -> pd.DataFrame:
        columns, rows = run_sql(awkward_dir, f"FROM {relation}")
        return index_by_id(pd.DataFrame(rows, columns=columns))

    return read_relation


def assert_scores_match_reference(
    result: pd.DataFrame, training: pd.DataFrame, scored: pd.DataFrame
) -> None:
    assert list(result.index) == list(scored.index)
    matrices = (pdf[list(FEATURES)].to_numpy(float) for pdf in (training, scored))
    abs_errors = np.abs(
        result.anomaly_score.to_numpy() - brute_force.isolation_forest_scores(*matrices)
    )
    assert abs_errors.max() < 0.04 and abs_errors.mean() < 0.01


def assert_flags_match_threshold(
    result: pd.DataFrame, tuning_set: pd.DataFrame, label_col="is_anomaly"
) -> None:
    threshold = brute_force.threshold_report(
        tuning_set.anomaly_score, tuning_set[label_col]
    )["threshold"]
    assert (result.threshold == threshold).all()
    assert (result.predicted_anomaly == (result.anomaly_score >= threshold)).all()


def test_holdout_is_empty_for_single_date(ledger):
    single_day_df = ledger.where("date(transaction_date) = '2024-03-10'")
    assert detect_with_holdout(single_day_df).flags.isEmpty()


def test_anomaly_injection_depends_only_on_transaction_id(ledger):
    modified_df = ledger.withColumns(
        {"amount": lit(1.0), "ingest_seq": lit(0)}
    ).repartition(5)
    injected_dfs = (inject_anomalies(df) for df in (ledger, modified_df))
    assert_same_rows(*(df.select("transaction_id", "factor") for df in injected_dfs))
