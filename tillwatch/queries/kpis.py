"""Revenue, expense and cash flow queries on the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.money import CREDIT
from tillwatch.operators import kpis
from tillwatch.plans.reporting import run_kpi_report
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.datasets import read_ledger, get_table_path
from tillwatch.scratch import scratch_path


def credit_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, timestamp and amount of each credit (revenue) transaction."""
    credits_df = kpis.filter_by_type(read_ledger(spark, data_dir), CREDIT)
    return credits_df.select("transaction_id", "transaction_date", "amount")


CREDIT_TRANSACTIONS_SQL = """
SELECT transaction_id, transaction_date, amount FROM txn_ledger WHERE transaction_type = 'credit'
"""


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, expense and net cash flow for the ledger."""
    return kpis.compute_kpi_totals(read_ledger(spark, data_dir))


KPI_TOTALS_SQL = f"""
SELECT {sql.REVENUE} AS revenue, {sql.EXPENSE} AS expense, {sql.NET_CASH_FLOW} AS net_cash_flow
FROM txn_ledger
"""


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, expense, average transaction value and anomaly count."""
    return kpis.compute_daily_kpis(read_ledger(spark, data_dir))


DAILY_KPIS_SQL = (
    f"SELECT transaction_date::DATE AS txn_date, {sql.KPIS} FROM txn_ledger GROUP BY 1"
)


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job and return the first five days, each with the overall totals."""
    return run_kpi_report(
        spark, get_table_path(data_dir, "txn_ledger"), scratch_path(spark, "kpis")
    )


KPI_REPORT_SQL = f"""
SELECT *,
    (SELECT {sql.REVENUE} FROM txn_ledger) AS overall_revenue,
    (SELECT {sql.EXPENSE} FROM txn_ledger) AS overall_expense,
    (SELECT {sql.NET_CASH_FLOW} FROM txn_ledger) AS overall_net_cash_flow
FROM ({DAILY_KPIS_SQL}) ORDER BY txn_date LIMIT 5
"""


def daily_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per day, pivoted by transaction type."""
    return kpis.pivot_daily_by_type(read_ledger(spark, data_dir))


DAILY_TYPE_PIVOT_SQL = f"""
SELECT transaction_date::DATE AS txn_date, {sql.REVENUE} AS credit, {sql.EXPENSE} AS debit,
    coalesce(sum(amount) FILTER (transaction_type = 'refund'), 0) AS refund,
    coalesce(sum(amount) FILTER (transaction_type = 'reversal'), 0) AS reversal,
    coalesce(sum(amount) FILTER (transaction_type = 'fee'), 0) AS fee,
    sum(amount) - credit - debit - refund - reversal - fee AS other_types
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1
"""


def daily_net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily credits minus debits, the time series modeled by the forecast job."""
    return kpis.compute_daily_net_cash_flow(read_ledger(spark, data_dir))


DAILY_NET_CASH_FLOW_SQL = f"""
SELECT transaction_date::DATE AS txn_date, {sql.NET_CASH_FLOW} AS net_cash_flow
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1
"""


def segment_net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net cash flow by region and channel."""
    return kpis.compute_daily_net_cash_flow(
        read_ledger(spark, data_dir), ["region", "channel"]
    )


SEGMENT_NET_CASH_FLOW_SQL = f"""
SELECT region, channel, transaction_date::DATE AS txn_date, {sql.NET_CASH_FLOW} AS net_cash_flow
FROM txn_ledger WHERE transaction_type IS NOT NULL GROUP BY 1, 2, 3
"""


def account_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per account and day (transaction velocity)."""
    return kpis.compute_account_daily_counts(read_ledger(spark, data_dir))


ACCOUNT_DAILY_COUNTS_SQL = """
SELECT account_id, transaction_date::DATE AS txn_date, count(*) AS txn_per_day
FROM txn_ledger GROUP BY 1, 2
"""


def account_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, expense, net cash flow, activity and anomaly count per account."""
    return kpis.compute_account_kpis(read_ledger(spark, data_dir))


ACCOUNT_KPIS_SQL = f"""
SELECT account_id, count(*) AS txn_count, count(DISTINCT transaction_date::DATE) AS active_days,
    min(transaction_date)::DATE AS first_date, max(transaction_date)::DATE AS last_date,
    {sql.KPIS}, {sql.NET_CASH_FLOW} AS net_cash_flow
FROM txn_ledger GROUP BY 1
"""


def monthly_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs by region, channel and category, with every subtotal."""
    return kpis.build_monthly_cube(read_ledger(spark, data_dir))


MONTHLY_KPI_CUBE_SQL = f"""
SELECT date_trunc('month', transaction_date)::DATE AS month,
    grouping(region, channel, category)::INTEGER AS rolled_up, region, channel, category,
    count(*) AS txn_count, {sql.KPIS}, {sql.NET_CASH_FLOW} AS net_cash_flow
FROM txn_ledger GROUP BY month, CUBE (region, channel, category)
"""


def regional_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative net cash flow per region, filling in missing dates."""
    return kpis.compute_cash_position(read_ledger(spark, data_dir), ["region"])


REGIONAL_CASH_POSITION_SQL = f"""
WITH calendar AS (
    SELECT region, unnest((
        SELECT generate_series(min(transaction_date)::DATE, max(transaction_date), INTERVAL 1 DAY)
        FROM txn_ledger))::DATE AS txn_date
    FROM (SELECT DISTINCT region FROM txn_ledger)),
daily AS (
    SELECT c.region, txn_date, count(transaction_id) AS txn_count, {sql.NET_CASH_FLOW} AS net_cash_flow
    FROM calendar c LEFT JOIN txn_ledger l
        ON l.region IS NOT DISTINCT FROM c.region AND transaction_date::DATE = txn_date
    GROUP BY 1, 2)
SELECT *, sum(net_cash_flow) OVER (PARTITION BY region ORDER BY txn_date) AS cumulative_net
FROM daily
"""


def daily_kpi_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-day rolling z-scores for daily revenue, expense and net cash flow."""
    return kpis.compute_daily_kpi_zscores(read_ledger(spark, data_dir))


DAILY_KPI_ZSCORES_SQL = f"""
WITH daily AS (
    SELECT unnest(['revenue', 'expense', 'net_cash_flow']) AS kpi,
        transaction_date::DATE AS txn_date,
        unnest([{sql.REVENUE}, {sql.EXPENSE}, {sql.NET_CASH_FLOW}]) AS kpi_value
    FROM txn_ledger GROUP BY txn_date)
SELECT *, avg(kpi_value) OVER last_ten AS rolling_mean,
    stddev_samp(kpi_value) OVER last_ten AS rolling_std,
    CASE WHEN rolling_std >= 1e-4 THEN (kpi_value - rolling_mean) / rolling_std ELSE 0 END AS zscore
FROM daily WINDOW last_ten AS (PARTITION BY kpi ORDER BY txn_date ROWS 9 PRECEDING)
"""


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per category and month."""
    return kpis.estimate_monthly_amount_quantiles(
        read_ledger(spark, data_dir), ["category"]
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct account counts per day and over the trailing 7 and 30 days."""
    return kpis.estimate_active_accounts(read_ledger(spark, data_dir))
