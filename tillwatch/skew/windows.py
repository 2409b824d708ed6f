"""Exact window aggregates over groups of any size.

A standard Spark window processes each group in one task, which fails for a clearing account with a
third of all transactions, or for a global ranking. This module splits such groups into slices of
consecutive rows and adds auxiliary rows to each slice to represent the rest of its group:

    slice 1:                           own rows ........ x y z
    slice 2:   total of slice 1        x y z    own rows ........ u v w
    slice 3:   total of slices 1, 2             u v w    own rows ........

Standard windows over the slices then give the same result as over the whole group. The auxiliary
rows are dropped afterwards, and the table is still shuffled only once.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    column_list,
    to_aliased_columns,
    quoted,
)
from tillwatch.scratch import materialize
from tillwatch.skew.layout import IS_OWN, SLICE, Layout, group_hash, plan_layout

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class GroupAggregate:
    """An aggregate of ``value`` over each group, output as the column ``name``."""

    name: str
    value: Sql

    within: tuple[str, ...] = ()
    """Additional columns to partition the window by."""

    running: bool = False
    """Whether the aggregate is cumulative, up to and including the current row."""

    aggregate: str = "sum"
    """A function that ignores nulls and can merge its own partial results: sum, min or max."""

    @property
    def combined(self) -> Sql:
        """SQL expression aggregating the input values or subtotals in the column ``name``."""
        return f"{self.aggregate}({quoted(self.name)})"


@dataclass(frozen=True)
class RollingAggregate:
    """Rolling aggregates of ``column`` over the last ``rows`` rows, including the current row."""

    column: str
    rows: int
    aggregates: Mapping[str, str]


@dataclass(frozen=True)
class SlicedWindow:
    """Window aggregates partitioned by ``keys``; without keys the whole table is one group.

    The ``order`` columns sort ascending and must uniquely identify each row within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    totals: Sequence[GroupAggregate] = ()
    trailing: RollingAggregate | None = None

    def apply(self, df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Add the aggregate columns to every row.

        The input is counted and sampled first, so it should be cheap to read. If it is not, pass
        the ``layout`` of a cheaper table with the same keys and order.
        """
        return self.combine(self.contributions(df), layout)

    def contributions(self, df: DataFrame) -> DataFrame:
        """Add each group aggregate's input value as a column named after the aggregate."""
        return df.withColumns(
            to_column_map(**{agg.name: agg.value for agg in self.totals})
        )

    def combine(self, values_df: DataFrame, layout: Layout | None = None) -> DataFrame:
        """Compute the aggregates from input values, optionally preceded by earlier subtotals."""
        overlap = self.trailing.rows - 1 if self.trailing else 0
        layout = layout or plan_layout(values_df, self.keys, self.order, overlap)
        df = layout.sliced(values_df)
        if layout.hot_groups and self.totals:
            df = self._with_totals_of_other_slices(df, layout)
        df = df.withColumns(
            to_column_map(_task=layout.task, _hash=group_hash([*self.keys, SLICE]))
        )
        if layout.tasks > 1:
            df = df.repartitionById(layout.tasks, "_task")
        aggregated_df = df.withColumns(to_column_map(**self._aggregates_over_slices()))
        return aggregated_df.filter(IS_OWN).drop("_task", "_hash", SLICE, IS_OWN)

    def subtotals(self, values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each subtotal by ``keys`` and its ``within`` columns in a single aggregation.

        Each output row belongs to one grouping set, identified by ``_scope``. Aggregates and
        ``within`` columns outside that set are null.
        """
        columns = [*keys, *self.within_columns]

        def build_subtotal_expr(agg: GroupAggregate) -> Sql:
            grouping_bits = "".join(
                "0" if name in (*keys, *agg.within) else "1" for name in columns
            )
            return f"IF(grouping_id() = {int(grouping_bits, 2)}, {agg.combined}, NULL)"

        grouped = values_df.groupingSets(
            [[*keys, *within] for within in self.scopes], *columns
        )
        subtotal_exprs = {agg.name: build_subtotal_expr(agg) for agg in self.totals}
        return grouped.agg(
            *to_aliased_columns(_scope="grouping_id()", **subtotal_exprs)
        )

    @property
    def scopes(self) -> list[tuple[str, ...]]:
        """The distinct ``within`` tuples of the group aggregates."""
        return list(dict.fromkeys(agg.within for agg in self.totals))

    @property
    def within_columns(self) -> list[str]:
        """The sorted names of all columns used in any scope."""
        return sorted({name for within in self.scopes for name in within})

    def _aggregates_over_slices(self) -> dict[str, Sql]:
        # The hash comes first because Spark sorts by a prefix of the first column.
        slice_keys = ["_hash", "_task", SLICE, *self.keys]
        order_clause = f"ORDER BY {column_list(self.order)}"
        window_exprs = {}
        for agg in self.totals:
            window = f"PARTITION BY {column_list([*slice_keys, *agg.within])}"
            # Use the same ordering for all whole-slice windows so that they share one sort.
            if agg.running or not agg.within:
                window += (
                    f" {order_clause} {_RUNNING_FRAME if agg.running else _FULL_FRAME}"
                )
            window_exprs[agg.name] = f"{agg.combined} OVER ({window})"
        if self.trailing:
            frame = f"ROWS BETWEEN {self.trailing.rows - 1} PRECEDING AND CURRENT ROW"
            window = f"PARTITION BY {column_list(slice_keys)} {order_clause} {frame}"
            for name, function in self.trailing.aggregates.items():
                window_exprs[name] = (
                    f"{function}({quoted(self.trailing.column)}) OVER ({window})"
                )
        return window_exprs

    def _with_totals_of_other_slices(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Add rows carrying other slices' totals. Their null order columns make them sort first."""
        partition_cols = column_list([*self.keys, "_scope", *self.within_columns])
        cross_slice_window = f"PARTITION BY {partition_cols} ORDER BY {SLICE}"
        carryover_exprs, masked_exprs = {}, {}
        for agg in self.totals:
            frame = _PRECEDING_FRAME if agg.running else _FULL_FRAME
            carryover_exprs[agg.name] = (
                f"{agg.combined} OVER ({cross_slice_window} {frame})"
            )
            # Avoid double counting: every carried-over total already includes the replicated rows,
            # and a whole-group total also includes the slice's own rows.
            already_counted = f"NOT {IS_OWN}" if agg.running else layout.is_hot
            masked_exprs[agg.name] = f"IF({already_counted}, NULL, {quoted(agg.name)})"

        subtotals_df = self.subtotals(
            df.filter(f"{layout.is_hot} AND {IS_OWN}"), [*self.keys, SLICE]
        )
        carryover_df = subtotals_df.withColumns(
            to_column_map(**carryover_exprs, **{IS_OWN: "false"})
        ).drop("_scope")
        masked_df = df.withColumns(to_column_map(**masked_exprs))
        return masked_df.unionByName(carryover_df, allowMissingColumns=True)


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a column's exact ``median`` per group without holding a whole group in one task."""
    counts_df = materialize(
        df.dropna(subset=column).groupBy(*keys, column).count(), "values"
    )
    aggregates = [
        GroupAggregate("up_to", "count", running=True),
        GroupAggregate("size", "count"),
    ]
    ranked_df = SlicedWindow(keys, [column], aggregates).apply(counts_df)
    middle_df = ranked_df.filter("size / 2 BETWEEN up_to - count AND up_to")
    return middle_df.groupBy(*keys).agg(
        *to_aliased_columns(median=f"avg({quoted(column)})")
    )
