"""Feature standardization using the mean and population standard deviation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    literal,
    to_aliased_columns,
    quoted,
    struct,
)
from tillwatch.skew.joins import lookup

# Features with a standard deviation below this are treated as constant: centred but not scaled.
_MIN_STDDEV = 1e-9


def fit_scaler(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``n_rows`` and a struct of statistics per feature, ignoring nulls."""

    def stats_expr(feature: Sql) -> Sql:
        return _stats_struct(
            f"count({feature})", f"avg({feature})", f"stddev_pop({feature})"
        )

    scale = struct(**{name: stats_expr(quoted(name)) for name in features})
    return df.groupBy(*keys).agg(*to_aliased_columns(n_rows="count(*)", scale=scale))


def merge_prior_scalers(period_scalers: DataFrame, period_col: str) -> DataFrame:
    """For each period after the first, merge the materialized scalers of all prior periods."""
    periods = period_scalers.agg(
        *to_aliased_columns(periods="sort_array(collect_list(struct(*)))")
    )
    prior_periods = (
        f"filter(periods, other -> other.{quoted(period_col)} < {quoted(period_col)})"
    )

    def merged_stats_expr(feature: Sql) -> Sql:
        prior_stats = f"earlier.scale.{feature}"
        count = f"aggregate({prior_stats}, 0L, (total, part) -> total + part.n_values)"

        def weighted_mean_expr(value: Sql) -> Sql:
            weighted = f"zeroifnull(part.n_values * ({value}))"
            return f"try_divide(aggregate({prior_stats}, 0D, (sum, part) -> sum + {weighted}), {count})"

        mean = weighted_mean_expr("part.mean")
        variance = weighted_mean_expr(f"pow(part.std, 2) + pow(part.mean - {mean}, 2)")
        return _stats_struct(count, mean, f"sqrt({variance})")

    scale = struct(
        **{
            name: merged_stats_expr(quoted(name))
            for name in get_scaler_features(period_scalers)
        }
    )
    scaler_cols = to_aliased_columns(
        n_rows="aggregate(earlier.n_rows, 0L, (total, n) -> total + n)", scale=scale
    )
    with_prior_periods = lookup(period_scalers.select(period_col), periods).withColumns(
        to_column_map(earlier=prior_periods)
    )
    return with_prior_periods.filter("size(earlier) > 0").select(
        period_col, *scaler_cols
    )


def get_scaler_features(scaler: DataFrame) -> list[str]:
    """Return the names of the features the scaler was fitted on, in order."""
    return scaler.schema["scale"].dataType.names


def apply_scaler(
    df: DataFrame, scaler: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace features with scaled values, preserving nulls, and add the scaler's other columns."""

    def scaled_expr(feature: Sql) -> Sql:
        return f"({feature} - scale.{feature}.mean) / scale.{feature}.divisor"

    scaled_features = {
        name: scaled_expr(quoted(name)) for name in get_scaler_features(scaler)
    }
    return (
        lookup(df, scaler, keys)
        .withColumns(to_column_map(**scaled_features))
        .drop("scale")
    )


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler and apply it to the same data. Scans the input twice."""
    return apply_scaler(df, fit_scaler(df, features).select("scale"))


def describe_scaler(scaler: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the scaler's statistics to one row per group and feature."""
    feature_stats = scaler.select(*keys, "scale.*").unpivot(
        list(keys), None, "feature", "statistics"
    )
    return feature_stats.select(*keys, "feature", "statistics.*")


def _stats_struct(count: Sql, mean: Sql, stddev: Sql) -> Sql:
    divisor = f"IF({stddev} >= {literal(_MIN_STDDEV)}, {stddev}, 1)"
    return struct(n_values=count, mean=mean, std=stddev, divisor=divisor)
