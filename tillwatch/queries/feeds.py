"""Queries that apply the feed to a scratch copy of the ledger or one of its derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.operators import feeds
from tillwatch.operators.features import FEATURES
from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.plans import loading, refresh
from tillwatch.queries import sql_parts as sql
from tillwatch.queries.datasets import read_ledger, copy_ledger, read, new_scratch_table
from tillwatch.schema import DETAIL_COLUMNS
from tillwatch.scratch import materialize


def overwrite_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table with each feed transaction's first valid version and return its rows."""
    table = copy_ledger(spark, data_dir)
    loading.reload_table(
        table, feeds.get_first_versions(read(spark, data_dir, "txn_feed"))
    )
    return table.read()


OVERWRITE_RELOAD_SQL = (
    f"SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq FROM {sql.FEED_FIRST_VERSIONS}"
)


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new transactions and return the table with each row's ``origin``."""
    table = new_scratch_table(spark, "transactions")
    table.replace(read_ledger(spark, data_dir).withColumn("origin", lit("ledger")))
    loading.insert_new_transactions(table, read(spark, data_dir, "txn_feed"))
    return table.read()


MERGE_NEW_TRANSACTIONS_SQL = f"""
SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq, CASE WHEN is_new THEN 'feed' ELSE 'ledger' END AS origin
FROM {sql.LEDGER_WITH_NEW_ROWS}
"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's latest versions and return the table with each row's ``action``."""
    table = new_scratch_table(spark, "transactions")
    table.replace(read_ledger(spark, data_dir).withColumn("action", lit("kept")))
    loading.apply_corrections(table, read(spark, data_dir, "txn_feed"))
    return table.read()


UPSERT_CORRECTIONS_SQL = f"""
SELECT {sql.TRANSACTION_SELECT_LIST}, ingest_seq,
    CASE WHEN NOT was_sent THEN 'kept'
        WHEN transaction_id IN (SELECT transaction_id FROM txn_ledger) THEN 'updated'
        ELSE 'inserted' END AS action
FROM {sql.CORRECTED_LEDGER}
"""


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed transactions as new, unchanged or changed, and list the changed columns."""
    return feeds.reconcile(
        read(spark, data_dir, "txn_feed"), read_ledger(spark, data_dir)
    )


_CHANGED_COLUMNS_SQL = ", ".join(
    f"if(l.transaction_id IS NOT NULL AND f.{name} IS DISTINCT FROM l.{name}, '{name}', NULL)"
    for name in sorted(DETAIL_COLUMNS)
)
FEED_RECONCILIATION_SQL = f"""
SELECT transaction_id,
    CASE WHEN amount_change IS NULL THEN 'new' WHEN changed_columns = [] THEN 'same'
        ELSE 'changed' END AS status,
    changed_columns, amount_change
FROM (
    SELECT f.transaction_id, f.amount - l.amount AS amount_change,
        list_filter([{_CHANGED_COLUMNS_SQL}], lambda n: n IS NOT NULL) AS changed_columns
    FROM {sql.FEED_LATEST_VERSIONS} f LEFT JOIN txn_ledger l ON f.transaction_id = l.transaction_id)
"""


def daily_kpi_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dates affected by the feed and return all KPIs with a ``refreshed`` flag."""
    kpi_table = new_scratch_table(spark, "kpis")
    table = copy_ledger(spark, data_dir)
    kpi_table.replace(compute_daily_kpis(table.read()))
    changes = materialize(
        feeds.get_latest_versions(read(spark, data_dir, "txn_feed")), "corrections"
    )
    refreshed_df = refresh.refresh_daily_kpis(kpi_table, table, changes)
    refreshed_dates = refreshed_df.select("txn_date", lit(True).alias("refreshed"))
    return (
        kpi_table.read()
        .join(refreshed_dates, "txn_date", "left")
        .fillna({"refreshed": False})
    )


DAILY_KPI_REFRESH_SQL = f"""
WITH touched AS (
    SELECT transaction_date::DATE FROM {sql.FEED_LATEST_VERSIONS}
    UNION
    SELECT transaction_date::DATE FROM txn_ledger
    WHERE transaction_id IN (SELECT transaction_id FROM {sql.FEED_LATEST_VERSIONS}))
SELECT *, txn_date IN (FROM touched) AS refreshed
FROM (SELECT transaction_date::DATE AS txn_date, {sql.KPIS} FROM {sql.CORRECTED_LEDGER} GROUP BY 1)
"""


def account_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return all feature rows for accounts with new transactions."""
    feature_table = new_scratch_table(spark, "features")
    ledger = read_ledger(spark, data_dir)
    refresh.build_features(feature_table, ledger)
    return refresh.refresh_features(
        feature_table, ledger, read(spark, data_dir, "txn_feed")
    )


ACCOUNT_FEATURE_REFRESH_SQL = f"""
SELECT transaction_id, account_id, is_new, {", ".join(f"{n}::DOUBLE AS {n}" for n in FEATURES)}
FROM {sql.with_features(sql.LEDGER_WITH_NEW_ROWS, "is_new, ingest_seq")}
QUALIFY bool_or(is_new) OVER (PARTITION BY account_id)
"""
