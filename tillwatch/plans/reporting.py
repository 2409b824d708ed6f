"""KPI, forecasting and table profiling jobs."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from tillwatch.operators.backtests import model_backtest
from tillwatch.operators.holt_winters import (
    fit_models,
    forecast_ahead,
    with_prediction_intervals,
)
from tillwatch.operators.kpis import (
    compute_daily_flows,
    compute_daily_kpis,
    compute_daily_net_cash_flow,
    build_kpi_summary,
)
from tillwatch.operators.profiling import profile
from tillwatch.operators.series import collect_series_arrays, fill_missing_dates
from tillwatch.sources.tables import Table, list_tables, read_table

FORECAST_DAYS = 28


def run_kpi_report(
    spark: SparkSession, table_path: str, output_path: str, days: int = 5
) -> DataFrame:
    """Write all daily KPIs to ``output_path`` and return the totals and first ``days`` days."""
    daily_kpis = Table(spark, output_path).replace(
        compute_daily_kpis(read_table(spark, table_path))
    )
    return build_kpi_summary(daily_kpis, days)


def run_backtest(
    spark: SparkSession,
    table_path: str,
    keys: Sequence[str] = (),
    fill_gaps: bool = False,
    refine: bool = False,
) -> DataFrame:
    """Backtest weekly Holt-Winters against the naive baseline on daily net cash flow.

    Each combination of ``keys`` is one series. Seasonality is indexed by observation, so a date
    without transactions misaligns the weekdays unless ``fill_gaps`` zero-fills it. Parameters are
    always refined after the grid search when there are no keys, and otherwise only with ``refine``.
    """
    daily_flows = compute_daily_net_cash_flow(read_table(spark, table_path), keys)
    if fill_gaps:
        daily_flows = fill_missing_dates(daily_flows, keys, "txn_date")
    series = collect_series_arrays(daily_flows, keys, "txn_date", "net_cash_flow")
    return model_backtest(series, keys, refine=refine or not keys)


def forecast_kpis(
    transactions: DataFrame,
    keys: Sequence[str] = (),
    horizon_days: int = FORECAST_DAYS,
    refine: bool = False,
) -> DataFrame:
    """Forecast each group's revenue, expense and net cash flow past the last transaction date.

    ``lower`` and ``upper`` bound a 95% prediction interval. See ``run_backtest`` for ``refine``.
    """
    series_keys = [*keys, "kpi"]
    daily_flows = fill_missing_dates(
        compute_daily_flows(transactions, keys), series_keys, "txn_date"
    )
    series = collect_series_arrays(daily_flows, series_keys, "txn_date", "kpi_value")
    models = fit_models(series, series_keys, refine=refine or not keys)
    return with_prediction_intervals(forecast_ahead(models, horizon_days)).select(
        *series_keys,
        date_add("last_date", col("step")).alias("forecast_date"),
        "forecast",
        "lower",
        "upper",
        "alpha",
        "beta",
        "gamma",
        "initial_state",
    )


def profile_store(
    spark: SparkSession, store_dir: str, only: Collection[str] = ()
) -> DataFrame:
    """Return the schema and row count of every table in a directory, or of those in ``only``."""
    tables = list_tables(spark, store_dir)
    selected_names = [name for name in tables if not only or name in only]
    return profile({name: read_table(spark, tables[name]) for name in selected_names})
