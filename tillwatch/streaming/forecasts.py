"""Streaming updates of the Holt-Winters state and next forecast for each series.

Each batch is aggregated by day and joined to the stored states; the recurrence is a Spark SQL fold.
Each series also stores its ``pending`` values and ``settled``, the state before applying them.
``pending`` holds the last date's value, which may still change, or all values during warm-up.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwatch.functions.numeric import array_mean
from tillwatch.functions.sql import Sql, to_column_map, literal, struct
from tillwatch.operators.holt_winters import (
    DEFAULT_SMOOTHING,
    WEEKLY_PERIOD,
    SmoothingParams,
)
from tillwatch.operators.series import collect_series_arrays, compute_daily_totals
from tillwatch.schema import CASH_POSTINGS
from tillwatch.skew.joins import semi_join_batch
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import MicroBatch, Run

_SERIES_KEY = ["series_key"]

_STATE_SCHEMA = """
    series_key string, n_obs bigint, last_date date, level double, trend double,
    next_forecast double, late_flow double,
    settled struct<level: double, trend: double, seasonals: array<double>>, pending array<double>"""


def maintain_forecasts(
    postings: DataFrame,
    state_table: Table,
    run: Run,
    params: SmoothingParams = DEFAULT_SMOOTHING,
    period: int = WEEKLY_PERIOD,
) -> StreamingQuery:
    """Update forecasts from a date-ordered stream of postings. A date may span multiple batches.

    A series needs two full seasons to produce a forecast. Smoothing is not retroactive, so postings
    before a series' latest date are added to ``late_flow`` to signal that it needs a batch rerun.
    """

    def aggregate_daily_series(df: DataFrame) -> DataFrame:
        daily_totals = compute_daily_totals(df, _SERIES_KEY, "flow_date", "net_flow")
        return collect_series_arrays(daily_totals, _SERIES_KEY, "flow_date", "net_flow")

    def upsert_states(batch: MicroBatch) -> None:
        stored_states = semi_join_batch(state_table.read(), batch.rows, _SERIES_KEY)
        batch.upsert(
            state_table,
            update_forecast_states(
                batch.rows.join(stored_states, _SERIES_KEY, "left"), params, period
            ),
            _SERIES_KEY,
        )

    state_table.create(StructType.fromDDL(_STATE_SCHEMA))
    return run.start(
        postings.select(*CASH_POSTINGS.names),
        upsert_states,
        prepare=aggregate_daily_series,
    )


def update_forecast_states(
    series: DataFrame, params: SmoothingParams, period: int
) -> DataFrame:
    """Apply new ``dates`` and ``values`` to each series' state, which is null for a new series."""

    def filter_values(condition: Sql) -> Sql:
        return f"filter(values, (value, i) -> {condition})"

    def array_sum(values: Sql) -> Sql:
        return f"aggregate({values}, 0D, (total, value) -> total + value)"

    new_values = filter_values("last_date IS NULL OR dates[i] > last_date")
    last_date_increment = f"IF(at = size(pending) - 1, {array_sum(filter_values('dates[i] = last_date'))}, 0)"
    posting_columns = to_column_map(
        n_obs=f"zeroifnull(n_obs) + size({new_values})",
        last_date="greatest(last_date, array_max(dates))",
        late_flow=f"zeroifnull(late_flow) + {array_sum(filter_values('dates[i] < last_date'))}",
        pending=f"coalesce(transform(pending, (old, at) -> old + {last_date_increment}), array()) || {new_values}",
    )
    has_two_seasons = f"n_obs >= {2 * period}"
    start_state = f"coalesce(settled, {_initial_state('pending', period)})"
    settled_state = _apply_smoothing(
        start_state, "slice(pending, 1, size(pending) - 1)", params
    )
    state_columns = to_column_map(
        settled=f"IF({has_two_seasons}, {settled_state}, NULL)",
        pending=f"IF({has_two_seasons}, slice(pending, -1, 1), pending)",
    )
    forecast_columns = to_column_map(
        level="now.level",
        trend="now.trend",
        next_forecast="now.level + now.trend + now.seasonals[0]",
    )
    return (
        series.withColumns(posting_columns)
        .withColumns(state_columns)
        .withColumns(to_column_map(now=_apply_smoothing("settled", "pending", params)))
        .withColumns(forecast_columns)
        .drop("dates", "values", "now")
    )


def _initial_state(values: Sql, period: int) -> Sql:
    first_season, second_season = (
        f"slice({values}, {start}, {period})" for start in (1, period + 1)
    )
    return struct(
        level=array_mean(first_season),
        trend=f"({array_mean(second_season)} - {array_mean(first_season)}) / {period}",
        seasonals=f"transform({first_season}, value -> value - {array_mean(first_season)})",
    )


def _apply_smoothing(state: Sql, values: Sql, params: SmoothingParams) -> Sql:
    alpha, beta, gamma = map(literal, params)
    error = "(value - (at.level + at.trend + at.seasonals[0]))"
    remaining_seasonals = "slice(at.seasonals, 2, size(at.seasonals))"
    next_state = struct(
        level=f"at.level + (at.trend + {alpha} * {error})",
        trend=f"at.trend + {alpha} * {beta} * {error}",
        seasonals=f"array_append({remaining_seasonals}, at.seasonals[0] + {gamma} * {error})",
    )
    return f"aggregate({values}, {state}, (at, value) -> {next_state})"
