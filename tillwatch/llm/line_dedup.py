"""Deduplicate blocks of lines, such as menus and licence text, using content-defined chunking.

Chunk boundaries come from a rolling hash over the last few line hashes. They depend only on local
content, so a shared block is split at the same lines regardless of its position in a document.

Chunking alone would miss short blocks and the ends of long ones, which share a chunk with adjacent
lines. To catch these, every sliding window of ``min_lines`` non-blank lines is also compared,
including any blank lines in between. Windows cover a duplicate block regardless of chunk boundaries.

Windows also cover a line or pattern repeated many times in a row, where the rolling hash may never
produce a boundary. A window is only removed if a complete copy precedes it without overlap, so such
a run keeps its first lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    literal,
    to_aliased_columns,
    struct,
)
from tillwatch.llm.formulas import total_span_length, complement_spans, let
from tillwatch.llm.frames import (
    Corpus,
    salted_join,
    materialize,
    materialize_with_cleanup,
    unpack_row,
)

_NOT_BLANK = literal(r"\S")
_CHUNK_HASH = "xxhash64(chunk)"


@dataclass(frozen=True)
class LineChunking:
    """Content-defined chunking settings. The defaults give an average of four lines per chunk."""

    window: int = 2
    """Number of lines in the rolling hash window."""

    divisor: int = 2
    """A chunk may end where the rolling hash is divisible by this value."""

    min_lines: int = 2
    """Minimum number of lines per chunk, and of non-blank lines per removable block."""

    def __post_init__(self) -> None:
        if min(self.window, self.divisor, self.min_lines) < 1:
            raise ValueError("window, divisor and min_lines must be positive")

    def blocks(self, text: Sql) -> Sql:
        """Return SQL for a text's removable chunks and windows.

        Each has a zero-based line range ``[start, stop)`` and its content in ``chunk``.
        """
        chunk = struct(start="zeroifnull(get(stops, i - 1))", stop="stop")
        window = struct(
            start="first", stop=f"get(filled, i + {self.min_lines - 1}) + 1"
        )
        block = struct(
            start="span.start",
            stop="span.stop",
            chunk=_join_lines(_slice_lines("span")),
        )
        return let(
            f"transform(concat(chunks, windows), span -> {block})",
            lines=_split_lines(text),
            has_text=f"transform(lines, one -> one RLIKE {_NOT_BLANK})",
            hashes="transform(lines, one -> xxhash64(one))",
            hits=f"transform(hashes, (own, i) -> pmod({self._rolling_hash}, {self.divisor}) = 0)",
            stops=f"filter(sequence(1, size(lines)), stop -> stop = size(lines) OR {self._is_cut})",
            chunks=f"filter(transform(stops, (stop, i) -> {chunk}), span -> {self._tops_window})",
            filled="filter(sequence(0, size(lines) - 1), i -> has_text[i])",
            windows=f"filter(transform(filled, (first, i) -> {window}), w -> w.stop IS NOT NULL)",
        )

    @property
    def _tops_window(self) -> Sql:
        """Whether ``span`` strictly contains a window. A span equal to one is already emitted."""
        non_blank_count = "size(filter(slice(has_text, span.start + 1, span.stop - span.start), has -> has))"
        has_blank_end = "NOT (has_text[span.start] AND has_text[span.stop - 1])"
        return f"{non_blank_count} + int({has_blank_end}) > {self.min_lines}"

    @property
    def _rolling_hash(self) -> Sql:
        """Cyclic polynomial hash: XOR of line hashes, each rotated by its distance from line ``i``."""
        terms = ["own"]
        for lag in range(1, self.window):
            lagged_hash = f"zeroifnull(get(hashes, i - {lag}))"
            wrapped_bits = f"shiftrightunsigned({lagged_hash}, {64 - lag})"
            terms.append(f"(shiftleft({lagged_hash}, {lag}) | {wrapped_bits})")
        return " ^ ".join(terms)

    @property
    def _is_cut(self) -> Sql:
        # Measure from the last hash hit, not the last boundary, to keep boundaries independent.
        no_recent_hit = [
            f"NOT hits[stop - {lag}]" for lag in range(2, self.min_lines + 1)
        ]
        in_bounds = (
            f"stop >= {self.min_lines} AND stop <= size(lines) - {self.min_lines}"
        )
        return f"IF({in_bounds}, {' AND '.join(['hits[stop - 1]', *no_recent_hit])}, false)"


def remove_repeated_chunks(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove duplicate blocks, keeping the first occurrence by ``doc_id`` and then line number.

    Hashes only select candidates: a chunk or window is removed if it is byte-identical to one that
    ends before it starts. Returns every document with ``text`` replaced, and adds ``removed_chunks``
    (zero-based line spans, merged where adjacent or overlapping) and ``n_removed_lines``.

    Lines are split on line feeds. Null, empty and single-line texts of any length are unchanged,
    and a text with all its lines removed becomes empty. Among duplicate rows, one is treated as the
    first occurrence; null ids sort last. Empty input gives empty output.
    """
    return unpack_row(
        _remove_duplicate_spans(docs, chunking),
        text="kept",
        removed_chunks="coalesce(spans, array())",
        n_removed_lines=f"zeroifnull({total_span_length('spans')})",
    )


def dedup_and_drop_empty(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove duplicate blocks without adding columns, and drop documents that become empty."""
    return unpack_row(
        _remove_duplicate_spans(docs, chunking).filter("spans IS NULL OR kept != ''"),
        text="kept",
    )


def _remove_duplicate_spans(docs: DataFrame, chunking: LineChunking) -> DataFrame:
    """Return each ``row`` with its removed ``spans``, if any, and remaining text in ``kept``."""
    rows = Corpus.of(docs).rows
    duplicate_spans = materialize_with_cleanup(
        docs.sparkSession,
        "removals",
        lambda: _find_duplicate_spans(_find_candidate_blocks(rows, chunking)),
    )
    remaining_lines = f"flatten(transform({complement_spans('spans', 'size(lines)')}, gap -> {_slice_lines('gap')}))"
    deduped_text = f"IF(spans IS NULL, row.text, {let(_join_lines(remaining_lines), lines=_split_lines('row.text'))})"
    return rows.join(duplicate_spans.hint("shuffle_hash"), "key", "left").withColumns(
        to_column_map(kept=deduped_text)
    )


def _find_candidate_blocks(rows: DataFrame, chunking: LineChunking) -> DataFrame:
    """Find and materialize the blocks whose hash occurs more than once.

    Overlapping blocks contain each line several times, so content is shuffled only for candidates.
    """
    texts = rows.select("key", "row.text")
    blocks = texts.selectExpr("key", f"inline({chunking.blocks('text')})")
    block_hashes = materialize(
        blocks.withColumns(to_column_map(chunk_hash=_CHUNK_HASH)).drop("chunk"),
        "blocks",
    )
    duplicate_hashes = materialize(
        block_hashes.groupBy("chunk_hash").count().filter("count > 1"), "hashes"
    )
    candidate_spans = (
        salted_join(block_hashes, duplicate_hashes, "chunk_hash", "key, start")
        .groupBy("key")
        .agg(*to_aliased_columns(spans="collect_list(struct(start, stop, chunk_hash))"))
    )
    block = struct(
        start="span.start",
        stop="span.stop",
        chunk_hash="span.chunk_hash",
        chunk=_join_lines(_slice_lines("span")),
    )
    blocks_with_text = let(
        f"transform(spans, span -> {block})", lines=_split_lines("text")
    )
    candidate_docs = texts.join(
        materialize(candidate_spans, "places").hint("shuffle_hash"), "key"
    )
    return materialize(
        candidate_docs.selectExpr("key", f"inline({blocks_with_text})"), "candidates"
    )


def _find_duplicate_spans(candidates: DataFrame) -> DataFrame:
    """Return the sorted ``spans`` that duplicate an earlier block, for each ``key`` with any."""
    first_occurrences = (
        candidates.groupBy("chunk_hash", "chunk")
        .agg(
            *to_aliased_columns(
                ending="min(struct(key, stop AS line))", count="count(*)"
            )
        )
        .groupBy("chunk_hash")
        .agg(
            *to_aliased_columns(
                firsts="collect_list(struct(chunk, ending))", count="sum(count)"
            )
        )
    )
    is_earlier = "one.ending <= struct(key, start AS line)"
    return (
        salted_join(
            candidates,
            materialize(first_occurrences, "firsts"),
            "chunk_hash",
            "key, start",
        )
        .filter(f"exists(firsts, one -> one.chunk = chunk AND {is_earlier})")
        .select("key", *to_aliased_columns(line="explode(sequence(start, stop - 1))"))
        .groupBy("key")
        .agg(*to_aliased_columns(lost="sort_array(collect_set(line))"))
        .select("key", *to_aliased_columns(spans=_line_numbers_to_spans("lost")))
    )


def _line_numbers_to_spans(line_numbers: Sql) -> Sql:
    """Return SQL that merges sorted, distinct line numbers into maximal contiguous spans."""
    starts = f"filter({line_numbers}, (n, i) -> get({line_numbers}, i - 1) IS DISTINCT FROM n - 1)"
    ends = f"filter({line_numbers}, (n, i) -> get({line_numbers}, i + 1) IS DISTINCT FROM n + 1)"
    return f"zip_with({starts}, {ends}, (low, high) -> {struct(start='low', stop='high + 1')})"


def _split_lines(text: Sql) -> Sql:
    return f"split({text}, chr(10))"


def _join_lines(lines: Sql) -> Sql:
    return f"array_join({lines}, chr(10))"


def _slice_lines(span: Sql) -> Sql:
    return f"slice(lines, {span}.start + 1, {span}.stop - {span}.start)"
