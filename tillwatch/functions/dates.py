"""Date expressions on TIMESTAMP_NTZ values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date
from itertools import batched, chain, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillwatch.functions.sql import Sql, literal, quoted

# The calendar date of a transaction.
TXN_DATE = "CAST(transaction_date AS DATE)"


def txn_date() -> Column:
    """Return the transaction's calendar date as a ``txn_date`` column, to group by or select."""
    return expr(f"{TXN_DATE} AS txn_date")


def period_start(unit: str, timestamp_col: str = "transaction_date") -> Column:
    """Truncate a timestamp to the first day of its month, quarter or year, aliased as ``unit``."""
    return expr(
        f"trunc(CAST({quoted(timestamp_col)} AS DATE), {literal(unit)}) AS {quoted(unit)}"
    )


def month_key(date_expr: Sql) -> Sql:
    """Return the month of a date or timestamp as a yyyyMM integer, such as 202403."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def month_keys_for_dates(dates: Iterable[date]) -> set[int]:
    """Return the distinct yyyyMM month keys for the given dates."""
    return {day.year * 100 + day.month for day in dates}


def date_range_predicate(dates: Iterable[date], max_ranges: int = 32) -> Sql:
    """Build a predicate covering these transaction dates that can be pushed down to Parquet scans.

    Uses at most ``max_ranges`` timestamp ranges, split at the widest gaps between the dates, so
    other dates may also match.
    """
    dates = sorted(dates)
    gaps = [
        (prev_date, next_date)
        for prev_date, next_date in pairwise(dates)
        if (next_date - prev_date).days > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[1] - gap[0], reverse=True)[
        : max_ranges - 1
    ]
    ranges = [
        f"transaction_date BETWEEN TIMESTAMP_NTZ'{start}' AND TIMESTAMP_NTZ'{end} 23:59:59.999999'"
        for start, end in batched(chain(dates[:1], *sorted(widest_gaps), dates[-1:]), 2)
    ]
    return " OR ".join(ranges) or "false"


def cyclical_encoding(name: str, value: Sql, period: int) -> dict[str, Sql]:
    """Encode a periodic value as sine and cosine, so the cycle's end is adjacent to its start."""
    angle = f"2 * pi() * {value} / {period}"
    return {f"{name}_sin": f"sin({angle})", f"{name}_cos": f"cos({angle})"}
