"""Parallel merging of multiline CSV records whose quoted fields contain line breaks.

Spark's multiline reader assigns a whole file to one task. However, the only state a line needs from
preceding lines is whether it starts inside quotes, and each line preserves, toggles or overwrites
that state. Each block of lines is evaluated for both start states, then joined to its actual one.

A quote only opens a field at the start of that field; elsewhere, as in ``5" pipe``, it is literal.
If a quote is never properly closed, later lines are parsed individually, so only its line is lost.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.csv_text import (
    closes_multiline_record,
    opens_multiline_record,
    normalize_quoting,
    continues_multiline_record,
)
from tillwatch.functions.sql import Sql, to_column_map, to_aliased_columns
from tillwatch.scratch import materialize
from tillwatch.skew.joins import lookup
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

# Number of lines per window partition. Does not affect results.
BLOCK_LINES = 2**16

_BLOCK = ["file_name", "block"]
_RECORD = ["file_name", "first_line"]
_LINE_COLUMNS = ["file_name", "line_no", "line_text"]

# Lines end in LF or CRLF. A CR in any other position is treated as data.
LINE_WITHOUT_CR = "IF(endswith(line_text, chr(13)), left(line_text, length(line_text) - 1), line_text)"


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge numbered lines into records and normalize their quoting to RFC 4180.

    A record can span any number of lines and takes the line number of its first line.
    """
    line_states = _with_quote_states(lines)
    fragments = materialize(line_states.filter("continues OR is_open"), "pieces")
    first_line = GroupAggregate(
        "first_line", "IF(continues, NULL, line_no)", running=True, aggregate="max"
    )
    fragments = SlicedWindow(["file_name"], ["line_no"], [first_line]).apply(fragments)
    fragments = materialize(fragments, "pieces")
    closed_records = fragments.filter("NOT is_open").selectExpr(
        *_RECORD, "true AS is_closed"
    )
    fragments = lookup(fragments, closed_records, _RECORD)

    merged_text = "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, chr(10))"
    records = (
        line_states.filter("NOT (continues OR is_open)")
        .select(*_LINE_COLUMNS)
        .union(fragments.filter("is_closed IS NULL").select(*_LINE_COLUMNS))
        .union(
            fragments.filter("is_closed")
            .groupBy(*_RECORD)
            .agg(*to_aliased_columns(line_text=merged_text))
        )
        .withColumns(to_column_map(line_text=LINE_WITHOUT_CR))
    )
    normalized = records.withColumns(
        to_column_map(line_text=normalize_quoting("line_text"))
    )
    return materialize(normalized, "records")


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag lines that continue a record (``continues``) or end inside quotes (``is_open``)."""
    classification_cols = to_column_map(
        block=f"line_no DIV {BLOCK_LINES}",
        opens=opens_multiline_record("line_text"),
        stays=continues_multiline_record("line_text"),
        closes=closes_multiline_record("line_text"),
    )
    # A line that neither continues nor closes the open field starts a new record.
    transition_cols = to_column_map(
        from_outside="opens", from_inside="stays OR (opens AND NOT closes)"
    )
    block_window = "PARTITION BY file_name, block ORDER BY line_no"
    previous_state_cols = to_column_map(
        was_from_outside=f"lag(from_outside, 1, false) OVER ({block_window})",
        was_from_inside=f"lag(from_inside, 1, true) OVER ({block_window})",
    )
    transitions = _compose_transitions(
        lines.withColumns(classification_cols).withColumns(transition_cols),
        block_window,
    )
    transitions = materialize(transitions.withColumns(previous_state_cols), "states")

    end_state_aggs = {
        name: f"max_by({name}, line_no)" for name in ("from_outside", "from_inside")
    }
    file_window = "PARTITION BY file_name ORDER BY block"
    start_states = _compose_transitions(
        transitions.groupBy(*_BLOCK).agg(*to_aliased_columns(**end_state_aggs)),
        file_window,
    ).select(
        *_BLOCK,
        *to_aliased_columns(inside=f"lag(from_outside, 1, false) OVER ({file_window})"),
    )
    state_cols = to_aliased_columns(
        continues="IF(inside, was_from_inside, was_from_outside) AND (stays OR closes)",
        is_open="IF(inside, from_inside, from_outside)",
    )
    return lookup(transitions, materialize(start_states, "blocks"), _BLOCK).select(
        *_LINE_COLUMNS, *state_cols
    )


def _compose_transitions(transitions: DataFrame, window: Sql) -> DataFrame:
    """Compose the ``from_outside`` and ``from_inside`` transitions cumulatively over ``window``."""
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    last_set = f"last(IF(from_outside = from_inside, from_outside != flipped, NULL), true) {running_window}"
    composed_cols = to_column_map(
        from_outside="coalesce(last_set, false) != flipped",
        from_inside="coalesce(last_set, true) != flipped",
    )
    toggle_count = f"count_if(from_outside AND NOT from_inside) {running_window}"
    return (
        transitions.withColumns(to_column_map(flipped=f"{toggle_count} % 2 = 1"))
        .withColumns(to_column_map(last_set=last_set))
        .withColumns(composed_cols)
        .drop("flipped", "last_set")
    )
