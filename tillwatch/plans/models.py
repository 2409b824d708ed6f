"""Anomaly models persisted as tables for later batch or streaming scoring."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, monotonically_increasing_id

from tillwatch.operators.features import FEATURES
from tillwatch.operators.flags import apply_threshold
from tillwatch.operators.forest import ForestSettings, fit_forest
from tillwatch.operators.scaling import apply_scaler, fit_scaler, get_scaler_features
from tillwatch.operators.scoring import ForestScorer
from tillwatch.operators.thresholds import Tuning, build_threshold_report
from tillwatch.scratch import materialize, scratch_path
from tillwatch.sources.tables import Table

_SCALER_COLUMNS = ("model_id", "n_rows", "scale")


@dataclass(frozen=True)
class AnomalyModel:
    """A scaler and an isolation forest per group, or one global pair if there are no keys.

    They are persisted as the ``scaler`` and ``forest`` tables in ``folder``. Every write is
    labelled with its ``fit_id``, so an interrupted refit never mixes two models.
    """

    folder: str
    fit_id: str
    scaler: DataFrame
    forest: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        folder: str | None = None,
        keys: Sequence[str] = (),
        settings: ForestSettings = ForestSettings(),
        features: Sequence[str] = FEATURES,
        statistics: DataFrame | None = None,
    ) -> Self:
        """Fit the model on stored or materialized features. Training is unsupervised.

        If scaler ``statistics`` are provided, ``df`` only needs the rows the trees can sample.
        """
        spark, fit_id = df.sparkSession, uuid.uuid4().hex
        folder = folder or scratch_path(spark, "model")
        if statistics is None:
            statistics = fit_scaler(df, features, keys)
        scaler = Table(spark, f"{folder}/scaler").replace(
            statistics.withColumn("model_id", monotonically_increasing_id()), fit_id
        )
        nodes = fit_forest(apply_scaler(df, scaler, keys), features, settings)
        return cls(
            folder,
            fit_id,
            scaler,
            Table(spark, f"{folder}/forest").replace(nodes, fit_id),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fit_id: str | None = None) -> Self:
        """Load the given fit, or the latest complete one, as a snapshot unaffected by refits."""
        fit_id = fit_id or Table(spark, f"{folder}/forest").latest_label()
        tables = (Table(spark, f"{folder}/{name}") for name in ("scaler", "forest"))
        snapshots = (
            materialize(table.read_labelled(fit_id), "model") for table in tables
        )
        return cls(folder, fit_id, *snapshots)

    @property
    def keys(self) -> list[str]:
        """The grouping columns that identify a row's scaler and forest."""
        return [name for name in self.scaler.columns if name not in _SCALER_COLUMNS]

    @property
    def features(self) -> list[str]:
        """The feature columns the model was fitted on, in order."""
        return get_scaler_features(self.scaler)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``mean_path_length`` and ``anomaly_score``.

        Scores are in (0, 1], where higher is more anomalous, and are null for keys without a model.
        """
        return self._scorer.score(self._scaled(df))

    def score_by_size(self, df: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Replace the features with a ``scores`` array, using the first N trees for each count."""
        return self._scorer.score_by_size(self._scaled(df), tree_counts)

    def explain(self, df: DataFrame) -> DataFrame:
        """Replace the features with arrays of ``feature_values`` and their score ``factors``."""
        with_feature_values = df.withColumn("feature_values", array(*self.features))
        return self._scorer.explain(self._scaled(with_feature_values))

    def _scaled(self, df: DataFrame) -> DataFrame:
        return apply_scaler(df, self.scaler.drop("n_rows"), self.keys)

    @cached_property
    def _scorer(self) -> ForestScorer:
        return ForestScorer(self.forest, self.features)


@dataclass(frozen=True)
class Detector:
    """A model and its tuned thresholds, persisted in the model's ``detection_report`` table."""

    model: AnomalyModel
    report: DataFrame

    @classmethod
    def tune(
        cls, model: AnomalyModel, scores: DataFrame, tuning: Tuning = Tuning()
    ) -> Self:
        """Tune and persist thresholds using scores labelled with ``is_anomaly``."""
        return cls.store(model, build_threshold_report(scores, model.keys, tuning))

    @classmethod
    def store(cls, model: AnomalyModel, report: DataFrame) -> Self:
        """Persist the output of ``build_threshold_report`` as the model's thresholds."""
        table = Table(report.sparkSession, f"{model.folder}/detection_report")
        return cls(model, table.replace(report, model.fit_id))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest detector that completed tuning."""
        table = Table(spark, f"{folder}/detection_report")
        fit_id = table.latest_label()
        report = materialize(table.read_labelled(fit_id), "thresholds")
        return cls(AnomalyModel.load(spark, folder, fit_id), report)

    def flag(self, scores: DataFrame) -> DataFrame:
        """Add ``threshold``, ``threshold_type`` and ``predicted_anomaly`` to the model's scores."""
        thresholds = self.report.select(*self.model.keys, "threshold", "threshold_type")
        return apply_threshold(scores, thresholds, self.model.keys)
