"""Format conversations as training text with a loss mask, validated by round-trip parsing.

Turns are rendered and validated map-side, before any grouping, so even a very large conversation
is spread across all tasks. A single shuffle then orders the rendered turns. A conversation too
large for one task is ordered in slices instead, and only its turns need an additional shuffle.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.sql import (
    to_column_map,
    column_list,
    literal,
    to_aliased_columns,
    struct,
)
from tillwatch.llm.chat_template import ChatTemplate
from tillwatch.llm.frames import map_rows
from tillwatch.skew.layout import plan_layout
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

_TURN_NUMBER_ORDER = ("unnumbered", "turn")
_TURN_SORT_KEYS = (*_TURN_NUMBER_ORDER, "role", "text")

_RENDERED_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "escaped": pa.bool_(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    part_chars: int = 1_000_000,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``loss_spans`` (``start`` and ``stop``
    code point offsets of each message from ``loss_roles``), ``n_turns`` and ``n_escaped_turns``.
    To bound row size, a new part starts at the first turn after every ``part_chars`` characters.
    Each part is a valid rendered conversation, and turns are never split or dropped.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, with ties broken
    by role and then text. Duplicate rows are kept as duplicate turns. Rows with a null id form one
    conversation. Empty input produces empty output.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        "role",
        "text",
        *to_aliased_columns(unnumbered="turn IS NULL"),
    )
    layout = plan_layout(turns, ["conv_id"], _TURN_NUMBER_ORDER)
    is_hot = layout.is_hot if layout.hot_groups else "false"

    window_spec = f"PARTITION BY conv_id ORDER BY {column_list(_TURN_SORT_KEYS)} ROWS UNBOUNDED PRECEDING"
    regular_turns = _render_turns(turns.where(f"NOT {is_hot}"), template, loss_roles)
    offset_dfs = [
        regular_turns.withColumns(
            to_column_map(through=f"sum(length(text)) OVER ({window_spec})")
        )
    ]
    if layout.hot_groups:
        sliced_window = SlicedWindow(
            ["conv_id"],
            _TURN_SORT_KEYS,
            [GroupAggregate("through", "length(text)", running=True)],
        )
        hot_turns = _render_turns(turns.where(is_hot), template, loss_roles)
        offset_dfs.append(sliced_window.apply(hot_turns, layout))
    return reduce(
        DataFrame.union,
        (_concat_into_parts(df, template, part_chars) for df in offset_dfs),
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation counts and checksums from the rendered text and loss mask alone.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so a
    single task reads a conversation's parts in order, one batch at a time.
    """

    def audit_partition(parts: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
            yield {"conv_id": conv_id, **_audit_conversation(conv_parts, template)}

    sorted_parts = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return map_rows(
        sorted_parts.select("conv_id", "formatted", "loss_spans"),
        audit_partition,
        _AUDIT_SCHEMA,
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, loss_roles: Collection[str]
) -> DataFrame:
    """Render each turn to ``_RENDERED_SCHEMA``: ``text`` with markers, plus content offsets."""

    @arrow_udf(from_arrow_schema(_RENDERED_SCHEMA))
    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for role, text in zip(roles.to_pylist(), texts.to_pylist()):
            rendered, turn = template.render(role, text)
            rows.append(
                (rendered, turn.start, turn.stop, turn.stop - turn.start > len(text))
            )
        return pa.array(rows, pa.struct(_RENDERED_SCHEMA))

    role, text = (coalesce(make_valid_utf8(name), lit("")) for name in ("role", "text"))
    return turns.select(
        "conv_id",
        *_TURN_NUMBER_ORDER,
        role.alias("role"),
        role.isin(*loss_roles).alias("in_loss"),
        render(role, text).alias("rendered"),
    ).select("conv_id", *_TURN_NUMBER_ORDER, "role", "in_loss", "rendered.*")


def _concat_into_parts(
    turns: DataFrame, template: ChatTemplate, part_chars: int
) -> DataFrame:
    """Concatenate rendered turns into parts, using each turn's cumulative end offset ``through``."""
    turns = turns.withColumns(to_column_map(at="through - length(text)"))
    parts = turns.groupBy(
        "conv_id", *to_aliased_columns(part=f"at DIV {part_chars:d}")
    ).agg(
        *to_aliased_columns(
            turns="sort_array(collect_list(struct(at, text, start, stop, in_loss, escaped)))"
        )
    )
    offset = f"one.at - turns[0].at + {len(template.begin)}"
    span = struct(start=f"one.start + {offset}", stop=f"one.stop + {offset}")
    output_cols = to_aliased_columns(
        formatted=f"{literal(template.begin)} || array_join(turns.text, '')",
        loss_spans=f"transform(filter(turns, one -> one.in_loss), one -> {span})",
        n_turns="size(turns)",
        n_escaped_turns="size(filter(turns, one -> one.escaped))",
    )
    return parts.select("conv_id", "part", *output_cols)


def _audit_conversation(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for turn in template.parse(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in part["loss_spans"]:
            text = template.unescape(part["formatted"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
