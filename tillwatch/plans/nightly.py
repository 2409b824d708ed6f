"""Nightly pipeline: load, KPIs, anomaly detection and forecast backtest, in that order."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.plans.deliveries import CsvOptions
from tillwatch.plans.detection import detect
from tillwatch.plans.loading import create_transactions_table, run_etl
from tillwatch.plans.refresh import Derived
from tillwatch.plans.reporting import run_backtest
from tillwatch.scratch import scratch_scope
from tillwatch.skew.joins import lookup
from tillwatch.sources.tables import Table

logger = logging.getLogger(__name__)


def run_nightly(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    run_id: str,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Process the CSV files in ``source_dir`` into tables in ``store_dir`` and return a summary.

    Outputs are labelled with ``run_id``, such as the run date. A stage is complete once its final
    table has that label, so rerunning with the same ID skips completed stages.
    """
    transactions = create_transactions_table(spark, f"{store_dir}/transactions")

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        output_table = Table(spark, f"{store_dir}/{name}")
        if output_table.has_label(run_id):
            logger.info("Run %s has already written %s", run_id, name)
            return output_table.read_labelled(run_id)
        with scratch_scope(spark):
            return output_table.replace(compute(), run_id)

    def load_transactions() -> DataFrame:
        derived = Derived(features=Derived.beside(transactions).features)
        return run_etl(spark, source_dir, transactions.path, options, derived).counts()

    return _build_run_summary(
        run_stage("load_report", load_transactions),
        run_stage("daily_kpis", lambda: compute_daily_kpis(transactions.read())),
        run_stage(
            "flags", lambda: detect(transactions.read(), model_folder=store_dir).flags
        ),
        run_stage("backtest_report", lambda: run_backtest(spark, transactions.path)),
    )


def _build_run_summary(
    load_counts: DataFrame, kpis: DataFrame, flags: DataFrame, backtest: DataFrame
) -> DataFrame:
    revenue = zeroifnull(F.sum("total_revenue"))
    expense = zeroifnull(F.sum("total_expense"))
    kpi_summary = kpis.agg(
        count("*").alias("kpi_days"),
        revenue.alias("total_revenue"),
        expense.alias("total_expense"),
        (revenue - expense).alias("net_cash_flow"),
    )
    detection_summary = flags.agg(
        count("*").alias("scored_rows"),
        count_if(col("predicted_anomaly") == 1).alias("flagged_rows"),
        zeroifnull(F.max("threshold")).alias("threshold"),
    )
    return reduce(
        lookup,
        [
            kpi_summary,
            detection_summary,
            backtest.select("baseline_mape", "model_mape"),
        ],
        load_counts,
    )
