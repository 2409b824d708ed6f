"""Revenue, expense and cash-flow KPIs of a transactions table.

Each starts with a partial aggregation, so only one row per group and task is shuffled. Windows run
over daily aggregates, so their size is bounded by the date range rather than the transaction count.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, stddev_samp

from tillwatch.functions.dates import period_start, txn_date
from tillwatch.functions.money import (
    EXPENSE,
    NET_CASH_FLOW,
    REVENUE,
    sum_amount_if,
    has_type,
)
from tillwatch.functions.sql import (
    array,
    to_column_map,
    literal,
    to_aliased_columns,
    quoted,
)
from tillwatch.operators.series import fill_missing_dates
from tillwatch.skew.joins import lookup

KPI_COLUMNS = (
    "total_revenue",
    "total_expense",
    "avg_transaction_value",
    "anomaly_count",
)

# Base aggregates for the KPIs. They are additive across groups and batches.
KPI_SUMS = {
    "txn_count": "count(*)",
    "total_revenue": REVENUE,
    "total_expense": EXPENSE,
    "total_amount": "sum(amount)",
    "anomaly_count": "sum(is_anomaly)",
}

# The transaction types that get their own column in the daily pivot.
PIVOT_TYPES = ("credit", "debit", "refund", "reversal", "fee")

_CASH_FLOW_AGGREGATES = {
    "revenue": REVENUE,
    "expense": EXPENSE,
    "net_cash_flow": NET_CASH_FLOW,
}

# A daily KPI with a standard deviation below this is constant up to floating-point error.
_MIN_STDDEV = 1e-4

# 2^14 HyperLogLog registers give distinct counts a standard error under 1%.
_SKETCH_BITS = 14


def build_sum_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build a sum aggregate for each column, aliased to the same name."""
    return to_aliased_columns(**{name: f"sum({quoted(name)})" for name in columns})


def with_derived_kpis(sums: DataFrame) -> DataFrame:
    """Add ``avg_transaction_value`` and ``net_cash_flow`` to rows of ``KPI_SUMS``."""
    return sums.withColumns(
        to_column_map(
            avg_transaction_value="total_amount / txn_count",
            net_cash_flow="total_revenue - total_expense",
        )
    )


def filter_by_type(transactions: DataFrame, transaction_type: str) -> DataFrame:
    """Return the transactions whose type exactly matches ``transaction_type``."""
    return transactions.filter(has_type(transaction_type))


def compute_kpi_totals(transactions: DataFrame) -> DataFrame:
    """Return one row with the overall ``revenue``, ``expense`` and ``net_cash_flow``."""
    return transactions.agg(*to_aliased_columns(**_CASH_FLOW_AGGREGATES))


def compute_daily_kpis(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily revenue, expense, mean amount and anomaly count; the last two cover all types."""
    sums = transactions.groupBy(*keys, txn_date()).agg(*to_aliased_columns(**KPI_SUMS))
    return with_derived_kpis(sums).select(*keys, "txn_date", *KPI_COLUMNS)


def get_earliest_days(daily: DataFrame, num_days: int = 5) -> DataFrame:
    """Return the earliest ``num_days`` rows of a daily table."""
    return daily.orderBy("txn_date").limit(num_days)


def build_kpi_summary(daily: DataFrame, num_days: int = 5) -> DataFrame:
    """Return the earliest days of a materialized daily KPI table, joined with the grand totals."""
    totals = daily.selectExpr(
        "sum(total_revenue) AS overall_revenue",
        "sum(total_expense) AS overall_expense",
        "sum(total_revenue) - sum(total_expense) AS overall_net_cash_flow",
    )
    return lookup(get_earliest_days(daily, num_days), totals)


def pivot_daily_by_type(
    transactions: DataFrame, types: Sequence[str] = PIVOT_TYPES
) -> DataFrame:
    """Pivot daily sums into one column per listed type plus ``other_types``, excluding null types."""
    sums = {name: sum_amount_if(has_type(name)) for name in types}
    columns = to_aliased_columns(
        **sums, other_types=sum_amount_if(f"NOT {has_type(*types)}")
    )
    return _drop_null_types(transactions).groupBy(txn_date()).agg(*columns)


def compute_daily_net_cash_flow(
    transactions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute credits minus debits for each date that has a transaction with a non-null type."""
    return (
        _drop_null_types(transactions)
        .groupBy(*keys, txn_date())
        .agg(*to_aliased_columns(net_cash_flow=NET_CASH_FLOW))
    )


def compute_daily_flows(transactions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute daily ``revenue``, ``expense`` and ``net_cash_flow``, unpivoted to ``kpi_value`` rows."""
    daily = transactions.groupBy(*keys, txn_date()).agg(
        *to_aliased_columns(**_CASH_FLOW_AGGREGATES)
    )
    unpivoted = daily.unpivot([*keys, "txn_date"], None, "kpi", "kpi_value")
    return unpivoted.select(*keys, "kpi", "txn_date", "kpi_value")


def compute_account_daily_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per account and date."""
    return transactions.groupBy("account_id", txn_date()).agg(
        *to_aliased_columns(txn_per_day="count(*)")
    )


def compute_account_kpis(transactions: DataFrame) -> DataFrame:
    """Compute the KPIs and active date range of each account."""
    activity_aggs = {
        "active_days": "count(*)",
        "first_date": "min(txn_date)",
        "last_date": "max(txn_date)",
    }
    daily = transactions.groupBy("account_id", txn_date()).agg(
        *to_aliased_columns(**KPI_SUMS)
    )
    sums = daily.groupBy("account_id").agg(
        *to_aliased_columns(**activity_aggs), *build_sum_aggregates(KPI_SUMS)
    )
    columns = ["account_id", "txn_count", *activity_aggs, *KPI_COLUMNS, "net_cash_flow"]
    return with_derived_kpis(sums).select(*columns)


def build_monthly_cube(
    transactions: DataFrame,
    dimensions: Sequence[str] = ("region", "channel", "category"),
) -> DataFrame:
    """Compute monthly KPIs for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the last one as the lowest bit.
    Subtotals are built from the finest-grain aggregates to avoid duplicating each transaction per
    grouping set.
    """
    base_sums = transactions.groupBy(period_start("month"), *dimensions).agg(
        *to_aliased_columns(**KPI_SUMS)
    )
    grouping_sets = [
        ["month", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    sums = base_sums.groupingSets(grouping_sets, "month", *dimensions).agg(
        *to_aliased_columns(rolled_up="int(grouping_id())"),
        *build_sum_aggregates(KPI_SUMS),
    )
    return with_derived_kpis(sums).select(
        "month", "rolled_up", *dimensions, "txn_count", *KPI_COLUMNS, "net_cash_flow"
    )


def compute_cash_position(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's daily and cumulative net cash flow over the table's full date range."""
    daily_aggs = to_aliased_columns(txn_count="count(*)", net_cash_flow=NET_CASH_FLOW)
    daily = fill_missing_dates(
        transactions.groupBy(*keys, txn_date()).agg(*daily_aggs), keys, "txn_date"
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("txn_date")
    return daily.withColumn(
        "cumulative_net", F.sum("net_cash_flow").over(cumulative_window)
    )


def compute_daily_kpi_zscores(
    transactions: DataFrame, window_days: int = 10
) -> DataFrame:
    """Compute revenue, expense and net cash flow z-scores over the last ``window_days`` active days."""
    window = (
        Window.partitionBy("kpi")
        .orderBy("txn_date")
        .rowsBetween(1 - window_days, Window.currentRow)
    )
    rolling_stats = {
        "rolling_mean": avg("kpi_value").over(window),
        "rolling_std": stddev_samp("kpi_value").over(window),
    }
    has_variance = f"rolling_std >= {literal(_MIN_STDDEV)}"
    zscore = to_column_map(
        zscore=f"IF({has_variance}, (kpi_value - rolling_mean) / rolling_std, 0)"
    )
    return (
        compute_daily_flows(transactions).withColumns(rolling_stats).withColumns(zscore)
    )


def estimate_monthly_amount_quantiles(
    transactions: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate amount percentiles per group and month, with a relative rank error of 1/accuracy."""
    probabilities = array(literal(percentile / 100) for percentile in percentiles)
    percentile_expr = f"percentile_approx(amount, {probabilities}, {accuracy:d})"
    quantiles = {
        f"p{percentile}": f"{percentile_expr}[{index}]"
        for index, percentile in enumerate(percentiles)
    }
    grouped = transactions.groupBy(*keys, period_start("month"))
    return grouped.agg(*to_aliased_columns(txn_count="count(*)", **quantiles))


def estimate_active_accounts(
    transactions: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts over trailing calendar-day windows for each date with transactions.

    One HyperLogLog sketch is built per day; longer windows merge the daily sketches.
    """
    # Hash the id because the sketch ignores empty strings.
    sketch = f"hll_sketch_agg(xxhash64(account_id), {_SKETCH_BITS})"
    daily = transactions.groupBy(txn_date()).agg(
        *to_aliased_columns(day_rows="count(*)", accounts=sketch)
    )
    estimates = {
        f"accounts_{days}d": f"hll_sketch_estimate(hll_union_agg(IF(age < {days}, accounts, NULL)))"
        for days in window_days
    }
    return (
        daily.withColumns(
            to_column_map(age=f"explode(sequence(0, {max(window_days) - 1}))")
        )
        .withColumns(to_column_map(txn_date="date_add(txn_date, age)"))
        .groupBy("txn_date")
        .agg(
            *to_aliased_columns(
                txn_count="sum(day_rows) FILTER (WHERE age = 0)", **estimates
            )
        )
        .filter("txn_count IS NOT NULL")
    )


def _drop_null_types(transactions: DataFrame) -> DataFrame:
    return transactions.filter("transaction_type IS NOT NULL")
