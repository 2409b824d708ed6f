"""Daily time series: aggregation from postings, gap filling and chronological train/test splits.

A series has at most one value per date. Its length is bounded by the date range regardless of the
number of postings or transactions, so it safely fits in a single window partition or array.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tillwatch.functions.numeric import is_finite
from tillwatch.functions.sql import Sql, to_column_map, literal, quoted
from tillwatch.scratch import materialize
from tillwatch.session import get_parallelism
from tillwatch.skew.joins import lookup

# Fraction of each series used for training; the remainder is the test set.
TRAIN_FRACTION = 0.8

# Number of trailing training values averaged for the naive baseline forecast.
BASELINE_DAYS = 7


def filter_valid_postings(
    postings: DataFrame, date_col: str, value_col: str
) -> DataFrame:
    """Return the postings with a non-null date and a finite value."""
    return postings.filter(
        f"{quoted(date_col)} IS NOT NULL AND {is_finite(quoted(value_col))}"
    )


def compute_daily_totals(
    postings: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Sum the valid postings by series and date."""
    valid_postings = filter_valid_postings(postings, date_col, value_col)
    return valid_postings.groupBy(*keys, date_col).agg(
        F.sum(value_col).alias(value_col)
    )


def fill_missing_dates(
    daily: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Zero-fill the missing dates in each series across the date range of the whole table."""
    daily = materialize(daily, "daily")
    date_range = daily.agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last")
    )
    series = lookup(daily.select(*keys).distinct(), date_range) if keys else date_range
    measure_cols = [name for name in daily.columns if name not in (*keys, date_col)]
    date_spine = series.select(
        *keys,
        explode(sequence("_first", "_last")).alias(date_col),
        *(lit(0).alias(name) for name in measure_cols),
    )
    grouped = daily.unionByName(date_spine).groupBy(*keys, date_col)
    return grouped.agg(*(F.sum(name).alias(name) for name in measure_cols))


def collect_series_arrays(
    daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collect each series into one row, with ``dates`` and ``values`` arrays sorted by date."""
    if keys:
        # Modelling costs far more per byte than AQE assumes when it coalesces partitions.
        daily = daily.repartition(get_parallelism(daily.sparkSession), *keys)
    points = sort_array(collect_list(struct(date_col, value_col))).alias("points")
    return (
        daily.groupBy(*keys)
        .agg(points)
        .select(
            *keys,
            col("points")[date_col].alias("dates"),
            col("points")[value_col].alias("values"),
        )
    )


def train_size_expr(count: Sql, train_fraction: float = TRAIN_FRACTION) -> Sql:
    """Return SQL for the training set size. Uses decimals so that 0.7 * 90 floors to 63, not 62."""
    return f"int(floor({count} * CAST({literal(train_fraction)} AS DECIMAL(10, 9))))"


def split_chronologically(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    train_fraction: float = TRAIN_FRACTION,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Add each observation's ``position``, train/test ``role`` and ``in_baseline`` flag."""
    date_window = Window.partitionBy(*keys).orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_cols = {
        "position": row_number().over(date_window).cast("long"),
        "n": F.count("*").over(full_window),
    }
    split_cols = to_column_map(
        role="IF(position <= n_train, 'train', 'test')",
        in_baseline=f"position BETWEEN n_train - {baseline_days - 1} AND n_train",
    )
    return (
        daily.withColumns(count_cols)
        .withColumns(to_column_map(n_train=train_size_expr("n", train_fraction)))
        .withColumns(split_cols)
        .drop("n", "n_train")
    )
