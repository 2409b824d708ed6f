"""Incremental refresh of derived tables, recomputing only the affected dates and accounts.

A refresh reads the transactions as they are *before* the change, so refresh the derived tables
first and update the transactions last. These steps are safe to retry after a failure at any point.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillwatch.functions.dates import (
    date_range_predicate,
    month_keys_for_dates,
    txn_date,
)
from tillwatch.operators.features import (
    INPUT_COLUMNS,
    build_feature_matrix,
    recompute_account_features,
)
from tillwatch.operators.feeds import get_new_transactions
from tillwatch.operators.kpis import compute_daily_kpis
from tillwatch.schema import ID_COLUMNS, TRANSACTIONS
from tillwatch.scratch import materialize
from tillwatch.skew.joins import fits_broadcast, semi_join_batch, anti_join_batch
from tillwatch.sources.tables import Table

_DATE, _ACCOUNT = ["txn_date"], ["account_id"]


@dataclass(frozen=True)
class Derived:
    """Optional daily KPI and feature matrix tables kept in sync with a transactions table."""

    kpis: Table | None = None
    features: Table | None = None

    @classmethod
    def beside(
        cls,
        table: Table,
        kpis_path: str | None = None,
        features_path: str | None = None,
    ) -> Self:
        """Use the given paths, or the sibling ``daily_kpis`` and ``features`` tables if present."""

        def resolve_table(path: str | None, name: str) -> Table | None:
            if path:
                return Table(table.spark, path)
            return table.neighbour(name) if table.neighbour(name).exists() else None

        return cls(
            resolve_table(kpis_path, "daily_kpis"),
            resolve_table(features_path, "features"),
        )

    def rebuild(self, table: Table, only_missing: bool = False) -> None:
        """Rebuild the derived tables from the full transactions table."""
        if self.kpis and not (only_missing and self.kpis.exists()):
            self.kpis.replace(compute_daily_kpis(table.read()))
        if self.features and not (only_missing and self.features.exists()):
            build_features(self.features, table.read())

    def refresh(self, table: Table, changes: DataFrame, are_new: bool = False) -> None:
        """Update the derived tables for pending ``changes``, which must have one row per ID."""
        if not (self.kpis or self.features) or changes.isEmpty():
            return
        self.rebuild(table, only_missing=True)
        affected_keys = changes if are_new else get_affected_keys(table, changes)
        if self.kpis:
            refresh_daily_kpis(self.kpis, table, changes, affected_keys, are_new)
        if self.features:
            _refresh_account_features(
                self.features, table, changes, affected_keys, are_new
            )


def get_affected_keys(table: Table, changes: DataFrame) -> DataFrame:
    """Return the dates and accounts of both the old and new versions of changed transactions."""
    key_columns = ["transaction_date", *_ACCOUNT]
    old_versions = semi_join_batch(
        table.read().select(*ID_COLUMNS, *key_columns), changes, ID_COLUMNS
    )
    return materialize(
        old_versions.select(*key_columns).union(changes.select(*key_columns)), "touched"
    )


def refresh_daily_kpis(
    kpi_table: Table,
    table: Table,
    changes: DataFrame,
    affected_keys: DataFrame | None = None,
    are_new: bool = False,
) -> DataFrame:
    """Recompute, upsert and return the KPIs for the affected dates (see ``get_affected_keys``).

    Dates with no remaining transactions are deleted. Totals are replaced rather than incremented,
    so a rerun does not double-count.
    """
    affected_keys = (
        get_affected_keys(table, changes) if affected_keys is None else affected_keys
    )
    dates = materialize(affected_keys.select(txn_date()).distinct(), "dates")
    refreshed_df = materialize(
        compute_daily_kpis(
            _apply_changes(read_transactions_for_dates(table, dates), changes, are_new)
        ),
        "kpis",
    )
    kpi_table.upsert(refreshed_df, _DATE, delete=dates)
    return refreshed_df


def read_transactions_for_dates(table: Table, dates: DataFrame) -> DataFrame:
    """Read transactions for the given ``txn_date`` values, pruning other months and data pages."""
    # Safe to collect: the list is bounded by the number of calendar days.
    days = [day for (day,) in dates.collect()]
    pruned_df = (
        table.read(month_keys_for_dates(days))
        .filter(date_range_predicate(days))
        .select(*TRANSACTIONS.names)
    )
    return semi_join_batch(
        pruned_df.withColumn("txn_date", txn_date()), dates, _DATE
    ).drop("txn_date")


def build_features(feature_table: Table, transactions: DataFrame) -> DataFrame:
    """Build and write the feature matrix for all transactions."""
    return feature_table.replace(build_feature_matrix(transactions, _ACCOUNT))


def refresh_features(
    feature_table: Table, existing_df: DataFrame, feed: DataFrame
) -> DataFrame:
    """Overwrite and return the features of accounts with new transactions.

    Use this for a feed with its own sequence numbers. Unlike in ``Derived``, new rows
    (marked ``is_new``) are ordered after an account's existing rows regardless of ``ingest_seq``.
    """
    new_df = materialize(get_new_transactions(feed, existing_df), "new")
    refreshed_df = materialize(
        recompute_account_features(existing_df, new_df), "features"
    )
    feature_table.replace_groups(
        refreshed_df.drop("is_new"), _get_distinct_accounts(new_df)
    )
    return refreshed_df


def _refresh_account_features(
    feature_table: Table,
    table: Table,
    changes: DataFrame,
    affected_keys: DataFrame,
    are_new: bool,
) -> None:
    """Recompute features for the affected accounts with one shuffle and one write.

    Fall back to a full rebuild if there are too many accounts to broadcast: filtering to their
    rows would shuffle the whole table, which costs as much as recomputing every account.
    """
    existing_df = table.read().select(*INPUT_COLUMNS)
    accounts = _get_distinct_accounts(affected_keys)
    if not fits_broadcast(accounts):
        build_features(feature_table, _apply_changes(existing_df, changes, are_new))
        return
    broadcast_accounts = broadcast(accounts.toDF("wanted"))
    account_history = existing_df.join(
        broadcast_accounts, expr("account_id <=> wanted"), "left_semi"
    )
    feature_table.replace_groups(
        build_feature_matrix(
            _apply_changes(account_history, changes, are_new), _ACCOUNT
        ),
        accounts,
    )


def _get_distinct_accounts(df: DataFrame) -> DataFrame:
    return materialize(df.select(*_ACCOUNT).distinct(), "accounts")


def _apply_changes(
    existing_df: DataFrame, changes: DataFrame, are_new: bool
) -> DataFrame:
    unchanged_df = (
        existing_df if are_new else anti_join_batch(existing_df, changes, ID_COLUMNS)
    )
    return unchanged_df.union(changes.select(*unchanged_df.columns))
