"""Per-account history for computing transaction features incrementally.

Each account has a few *summary* rows that yield the same features for later rows as its full
history: its count and sum, counts per date, merchant and category, and its most recent amounts.
Every batch appends its own summary, and summaries can be re-aggregated.

Daily counts, which make up most rows, are partitioned by month and the rest by account bucket, so a
batch reads only the partitions for its own dates and accounts.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number, xxhash64

from tillwatch.functions.dates import month_key
from tillwatch.functions.sql import Sql, array, to_column_map, column_list, literal
from tillwatch.operators.features import AccountFeatures
from tillwatch.scratch import materialize
from tillwatch.skew.joins import prefilter_by_keys
from tillwatch.sources.tables import Table

# Existing transactions have era 0, and the era increases with each batch.
_ARRIVAL_ORDER = ("era", "ingest_seq", "transaction_id")

_ACCOUNT_BUCKETS = 16

# Maximum accounts per batch for predicate pushdown, which lets the scan skip other accounts' pages.
_MAX_PUSHED_ACCOUNTS = 1000


class AccountHistory:
    """Account summaries stored in ``table``, used to compute ``features`` for new transactions."""

    def __init__(self, table: Table, features: AccountFeatures):
        self._features = replace(features, order=_ARRIVAL_ORDER, past_only=True)
        self._window = self._features.window
        # Bucket IDs are negative so they never collide with month keys.
        self._places = [f"-1 - pmod(hash(account_id), {_ACCOUNT_BUCKETS})"]
        if features.habits:
            self._places.insert(0, month_key("txn_date"))
        partition_expr = f"coalesce({', '.join(self._places)})"
        self._table = replace(table, partition=partition_expr, order=["account_id"])

    def start_from(self, stored_df: DataFrame) -> None:
        """Initialize the history from stored transactions, unless it already exists."""
        if not self._table.exists():
            self._table.append(self._summarize(self._contributions(stored_df, era=0)))

    def describe(self, new_df: DataFrame) -> DataFrame:
        """Return the new transactions with point-in-time features as of each row's arrival."""
        batch_df = self._contributions(new_df, self._next_era()).withColumn(
            "is_new", lit(True)
        )
        # Totals have no arrival order. Sort them first, with an arbitrary key to slice them by.
        order_columns = to_column_map(
            era="coalesce(era, -1)", ingest_seq="coalesce(ingest_seq, xxhash64(*))"
        )
        summaries = materialize(self._summaries_for(batch_df), "summaries")
        combined_df = batch_df.unionByName(
            summaries, allowMissingColumns=True
        ).withColumns(order_columns)
        return (
            self._features.from_contributions(combined_df)
            .filter("is_new")
            .drop("is_new", "era")
        )

    def add(self, new_df: DataFrame, label: str) -> None:
        """Append a summary of the new transactions to the history. Idempotent per label."""
        self._table.append(
            self._summarize(self._contributions(new_df, self._next_era())), label
        )
        self._table.compact_if_due(self._summarize)

    def _next_era(self) -> int:
        return self._table.write_count()

    def _contributions(self, transactions: DataFrame, era: int) -> DataFrame:
        return self._features.contributions(transactions.withColumn("era", lit(era)))

    def _summarize(self, df: DataFrame) -> DataFrame:
        window, summary_dfs = self._window, []
        if window.totals:
            totals = window.subtotals(df, window.keys).drop("_scope")
            summary_dfs.append(
                totals.dropna(how="all", subset=[total.name for total in window.totals])
            )
        if window.trailing:
            summary_dfs.append(self._last_amounts(df, window.trailing.rows - 1))
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), summary_dfs
        )

    def _last_amounts(self, df: DataFrame, limit: int) -> DataFrame:
        """Return the latest ``limit`` non-null amounts for each account.

        Spark also applies the rank limit before the shuffle, so large accounts do not cause skew.
        """
        account_window = Window.partitionBy(xxhash64("account_id"), "account_id")
        latest_first = account_window.orderBy(*map(desc, _ARRIVAL_ORDER))
        return (
            df.filter("amount IS NOT NULL")
            .withColumn("rank", row_number().over(latest_first))
            .filter(f"rank <= {limit}")
            .select("account_id", *_ARRIVAL_ORDER, "amount")
        )

    def _summaries_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the summaries relevant to the batch, possibly with a few false positives.

        Spark's hash skips nulls, so a summary's hash depends only on its own grouping columns.
        """

        def hash_group_key(scope_columns: tuple[str, ...] | list[str]) -> Sql:
            return f"xxhash64({column_list(['account_id', *scope_columns])})"

        scopes = dict.fromkeys([(), *self._window.scopes])
        batch_keys = batch_df.selectExpr(
            f"explode({array(map(hash_group_key, scopes))}) AS subject"
        )
        summary_key = to_column_map(subject=hash_group_key(self._window.within_columns))
        summaries = self._nearby(batch_df).withColumns(summary_key)
        return prefilter_by_keys(summaries, batch_keys, ["subject"]).drop("subject")

    def _nearby(self, batch_df: DataFrame) -> DataFrame:
        """Read a superset of the batch's summaries using partition pruning and predicate pushdown.

        Collecting the partition keys is safe because the date range bounds their number.
        """
        partitions = (
            batch_df.selectExpr(f"explode({array(self._places)})").distinct().collect()
        )
        summaries = self._table.read(partition for (partition,) in partitions)
        accounts = (
            batch_df.select("account_id").distinct().take(_MAX_PUSHED_ACCOUNTS + 1)
        )
        if not 0 < len(accounts) <= _MAX_PUSHED_ACCOUNTS:
            return summaries
        return summaries.filter(
            f"account_id IN ({', '.join(literal(account_id) for (account_id,) in accounts)})"
        )
