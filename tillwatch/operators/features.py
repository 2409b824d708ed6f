"""Behavioural and time-based transaction features for the anomaly model.

All account features share one shuffle on ``account_id``. An account that is too large for one task
is split into slices and still gets exact results; see ``skew.windows``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tillwatch.functions.dates import TXN_DATE, cyclical_encoding, txn_date
from tillwatch.functions.numeric import ratio_or_zero
from tillwatch.functions.sql import to_column_map, to_aliased_columns
from tillwatch.skew.joins import prefilter_by_keys
from tillwatch.skew.windows import SlicedWindow, GroupAggregate, RollingAggregate

# The inputs of the anomaly model, in order.
FEATURES = (
    "log_amount",
    "txn_count",
    "rolling_zscore",
    "hour_sin",
    "hour_cos",
    "day_of_week_sin",
    "day_of_week_cos",
    "txn_per_day",
    "amount_ratio",
    "merchant_freq",
    "category_freq",
)
ROLLING_COLUMNS = ("rolling_mean", "rolling_std", "rolling_zscore")
ACCOUNT_ACTIVITY_COLUMNS = (
    "txn_count",
    "txn_per_day",
    "merchant_freq",
    "category_freq",
    "amount_ratio",
)

LOAD_ORDER = ("ingest_seq", "transaction_id")
TIME_ORDER = ("transaction_date", "transaction_id")

# The transaction columns required to compute the features.
INPUT_COLUMNS = (
    *LOAD_ORDER,
    "transaction_date",
    "account_id",
    "amount",
    "merchant",
    "category",
)

# The number of most recent transactions per account in the rolling window.
ROLLING_WINDOW_ROWS = 10

# Row-level features, independent of other rows. Monday is day 0.
ROW_FEATURES = {
    "log_amount": "log1p(amount)",
    "txn_date": TXN_DATE,
    "hour_of_day": "hour(transaction_date)",
    "day_of_week": "weekday(transaction_date)",
    **cyclical_encoding("hour", "hour(transaction_date)", 24),
    **cyclical_encoding("day_of_week", "weekday(transaction_date)", 7),
}

# Maps each count feature to the column it groups by within an account.
COUNTS_BY_COLUMN = {
    "txn_per_day": "txn_date",
    "merchant_freq": "merchant",
    "category_freq": "category",
}

# The epsilon avoids division by zero when an account's mean amount is 0.
_DERIVED_ACTIVITY_FEATURES = {
    "mean_account_amount": "account_amount / txn_count",
    "amount_ratio": "try_divide(amount, account_amount / txn_count + 1e-6)",
}
_DERIVED_ROLLING_FEATURES = {
    "rolling_zscore": ratio_or_zero("amount - rolling_mean", "rolling_std")
}


@dataclass(frozen=True)
class AccountFeatures:
    """Configures which features to compute from an account's history, and its sort order."""

    order: Sequence[str] = LOAD_ORDER

    rolling_rows: int | None = ROLLING_WINDOW_ROWS
    """The window size in rows for ``ROLLING_COLUMNS``; None omits them."""

    habits: bool = True
    """Whether to add ``ACCOUNT_ACTIVITY_COLUMNS`` and ``mean_account_amount``."""

    past_only: bool = False
    """Whether activity features use only rows up to the current one, not the full history."""

    further_totals: Sequence[GroupAggregate] = ()
    """Custom aggregates to compute with the activity features, in the same shuffle."""

    def add_to(self, transactions: DataFrame) -> DataFrame:
        """Add the configured features to the transactions."""
        return self.from_contributions(self.contributions(transactions))

    def contributions(self, transactions: DataFrame) -> DataFrame:
        """Add each transaction's contribution to the ``window`` aggregates."""
        if not self.habits:
            return transactions
        return self.window.contributions(
            transactions.withColumn("txn_date", txn_date())
        )

    def from_contributions(self, df: DataFrame) -> DataFrame:
        """Compute features from contributions, optionally preceded by a summary of earlier ones."""
        derived_features = {
            **(_DERIVED_ACTIVITY_FEATURES if self.habits else {}),
            **(_DERIVED_ROLLING_FEATURES if self.rolling_rows else {}),
        }
        return (
            self.window.combine(df)
            .withColumns(to_column_map(**derived_features))
            .drop("account_amount")
        )

    @property
    def window(self) -> SlicedWindow:
        """The per-account window aggregates from which the features are derived."""
        group_aggs, rolling_agg = [], None
        if self.habits:
            group_aggs = [
                GroupAggregate("txn_count", "1", running=self.past_only),
                GroupAggregate("account_amount", "amount", running=self.past_only),
                *(
                    GroupAggregate(
                        name,
                        f"IF({column} IS NULL, NULL, 1)",
                        within=(column,),
                        running=self.past_only,
                    )
                    for name, column in COUNTS_BY_COLUMN.items()
                ),
                *self.further_totals,
            ]
        if self.rolling_rows:
            agg_functions = {"rolling_mean": "avg", "rolling_std": "stddev_samp"}
            rolling_agg = RollingAggregate("amount", self.rolling_rows, agg_functions)
        return SlicedWindow(["account_id"], self.order, group_aggs, rolling_agg)


def select_features(
    account_features: DataFrame, extra_columns: Sequence[str | Column]
) -> DataFrame:
    """Select ``transaction_id``, ``extra_columns`` and the eleven model features as doubles."""
    features = {name: f"double({ROW_FEATURES.get(name, name)})" for name in FEATURES}
    return account_features.select(
        "transaction_id", *extra_columns, *to_aliased_columns(**features)
    )


def build_feature_matrix(
    transactions: DataFrame,
    extra_columns: Sequence[str | Column] = (),
    order_by: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Build the model features, computing activity features over each account's full history."""
    return select_features(
        AccountFeatures(order_by).add_to(transactions), extra_columns
    )


def build_point_in_time_matrix(
    transactions: DataFrame, extra_columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Build the model features as of the time of each transaction."""
    return select_features(
        AccountFeatures(TIME_ORDER, past_only=True).add_to(transactions), extra_columns
    )


def recompute_account_features(
    existing: DataFrame, new: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Rebuild the feature matrix for accounts with ``new`` rows, flagging those rows ``is_new``.

    An account's new rows sort after its existing ones, regardless of ``ingest_seq``. Existing rows
    are approximately prefiltered without a shuffle; any unaffected accounts that remain are dropped
    after the window's shuffle.
    """
    input_columns = list(dict.fromkeys([*INPUT_COLUMNS, *extra_columns]))
    prefiltered = prefilter_by_keys(
        existing.select(*input_columns), new, ["account_id"]
    )
    history = prefiltered.selectExpr("*", "false AS is_new").union(
        new.select(*input_columns).selectExpr("*", "true AS is_new")
    )
    output_columns = list(dict.fromkeys(["account_id", "is_new", *extra_columns]))
    has_new = GroupAggregate("has_new", "is_new", aggregate="max")
    features = AccountFeatures(["is_new", *LOAD_ORDER], further_totals=[has_new])
    return select_features(features.add_to(history).filter("has_new"), output_columns)
