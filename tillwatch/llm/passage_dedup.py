"""Exact substring deduplication: remove long passages that occur earlier in the corpus.

A large corpus does not fit in a single run-length index, so it is sharded by content:

1. Assign an anchor to every byte window. A window with a unique anchor cannot be a duplicate.
2. For each remaining anchor, select one text block containing it and route all its windows to that
   block's shard. The anchors of a copied passage select the same block, keeping it contiguous.
3. Each shard is therefore small and highly repetitive. A task builds its ``RunLengthIndex`` and
   flags the windows whose matching statistics lead to an earlier occurrence.
4. Hot anchors are salted across many shards instead. Windows that were the first occurrence in
   their shard are compared in further passes, anchored on the full window, until all are resolved.

Hashes are used only for partitioning. Duplicates are found by comparing bytes, so results are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.functions.sql import to_column_map, to_aliased_columns, struct
from tillwatch.llm.anchors import find_anchor_runs
from tillwatch.llm.formulas import total_span_length, complement_spans, let
from tillwatch.llm.frames import (
    Corpus,
    salted_join,
    map_rows,
    materialize,
    materialize_with_cleanup,
    unpack_row,
)
from tillwatch.llm.run_length_index import RunLengthIndex
from tillwatch.llm.texts import iter_slices

_ANCHOR_BYTES = 32
_BLOCK_BYTES = 4096

# Maximum windows per passage chunk, and target size in bytes of a batch of shards indexed together.
_PIECE_WINDOWS = 1024
_INDEX_BATCH_BYTES = 2**19

_SETTLED, _REPEATED, _OPEN = 0, 1, 2

# A document's windows in [start, stop). ``data`` is null for duplicates and set if unresolved.
_MATCH_SCHEMA = pa.schema(
    {"key": pa.int64(), "start": pa.int32(), "stop": pa.int32(), "data": pa.binary()}
)


@dataclass(frozen=True)
class PassageDedup:
    """Removes every byte covered by a ``min_bytes`` substring that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller id, or at a lower offset in the same
    document. Texts are compared as UTF-8 bytes, and matches never cross document boundaries.
    Matching runs on the original input, not on the text remaining after removal.

    Null text is treated as empty, and text length is unbounded. Among duplicate rows, one is
    treated as the earliest; null ids sort last. Empty input produces empty output.
    """

    min_bytes: int = 100

    anchor_load: int = 400
    """Anchor salting threshold, as a multiple of ``min_bytes``. Does not affect results."""

    def __post_init__(self) -> None:
        if self.min_bytes < 1 or self.anchor_load < 4:
            raise ValueError("min_bytes must be at least 1, and anchor_load at least 4")

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``removed_spans`` (maximal byte spans), ``n_removed`` and ``kept_bytes`` to each row.

        ``text`` is replaced by the kept bytes, with U+FFFD where a removal splits a character.
        """
        spark = docs.sparkSession
        corpus_df = Corpus.of(docs).rows
        bytes_expr = "binary(coalesce(row.text, ''))"
        passages = corpus_df.select(
            "key", *to_aliased_columns(origin="0", data=bytes_expr)
        )
        removals = materialize_with_cleanup(
            spark, "removals", partial(self._removals, passages)
        )

        gap_expr = "string(substring(whole, gap.start + 1, gap.stop - gap.start))"
        kept_expr = f"binary(array_join(transform({complement_spans('spans', 'length(whole)')}, gap -> {gap_expr}), ''))"
        deduped_df = corpus_df.join(
            removals.hint("shuffle_hash"), "key", "left"
        ).withColumns(
            to_column_map(
                kept=f"IF(spans IS NULL, {bytes_expr}, {let(kept_expr, whole=bytes_expr)})"
            )
        )
        return unpack_row(
            deduped_df,
            text="IF(spans IS NULL, row.text, make_valid_utf8(string(kept)))",
            kept_bytes="kept",
            removed_spans="coalesce(spans, array())",
            n_removed=f"zeroifnull({total_span_length('spans')})",
        )

    def _removals(self, passages: DataFrame) -> DataFrame:
        """Return the sorted byte ``spans`` to remove for each ``key`` that has duplicates."""
        duplicate_dfs = []
        anchor_width = min(_ANCHOR_BYTES, (self.min_bytes + 1) // 2)
        while not (duplicate_dfs and passages.isEmpty()):
            run_pass = partial(self._verdicts, passages, anchor_width)
            matches_df = materialize_with_cleanup(
                passages.sparkSession, "verdicts", run_pass
            )
            duplicate_dfs.append(matches_df.filter("data IS NULL"))
            unresolved_df = matches_df.filter("data IS NOT NULL")
            passages = unresolved_df.selectExpr("key", "start AS origin", "data")
            anchor_width = self.min_bytes

        byte_span = struct(start="start", stop=f"stop + {self.min_bytes - 1}")
        first_runs = "filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].stop)"
        last_runs = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.stop < runs[i + 1].start)"
        merged_spans = f"zip_with({first_runs}, {last_runs}, (a, z) -> {struct(start='a.start', stop='z.stop')})"
        return (
            reduce(DataFrame.union, duplicate_dfs)
            .groupBy("key")
            .agg(*to_aliased_columns(runs=f"sort_array(collect_list({byte_span}))"))
            .select("key", *to_aliased_columns(spans=merged_spans))
        )

    def _verdicts(self, passages: DataFrame, anchor_width: int) -> DataFrame:
        """Run one matching pass. Each passage is ``data`` at byte ``origin`` of document ``key``."""
        window_size = self.min_bytes

        def find_duplicates(chunks: Iterator[dict]) -> Iterator[dict]:
            for batch in _batch_by_shard(chunks):
                yield from _find_duplicate_spans(batch, window_size)

        chunk_size = f"least({_PIECE_WINDOWS}, stop - first) + {window_size - 1}"
        chunk_columns = to_aliased_columns(
            start="origin + first", data=f"substring(data, first + 1, {chunk_size})"
        )
        return (
            passages.join(
                self._routes(passages, anchor_width).hint("shuffle_hash"),
                ["key", "origin"],
            )
            .withColumns(
                to_column_map(
                    first=f"explode(sequence(start, stop - 1, {_PIECE_WINDOWS}))"
                )
            )
            .select("shard", "is_spread", "key", *chunk_columns)
            .repartition("shard")
            .sortWithinPartitions("shard")
            .transform(map_rows, find_duplicates, _MATCH_SCHEMA)
        )

    def _routes(self, passages: DataFrame, anchor_width: int) -> DataFrame:
        """Assign a ``shard`` to each window range [start, stop) that may contain duplicates."""

        def compute_routes() -> DataFrame:
            anchor_runs = materialize(
                self._stretches(passages, anchor_width), "stretches"
            )
            block_key = f"key, (origin + start) DIV {_BLOCK_BYTES}"
            load_factor = f"sum(windows + {self.min_bytes - 1}) / {self.anchor_load * self.min_bytes}"
            aggregations = to_aliased_columns(
                count="sum(occurrences)",
                home=f"min(xxhash64({block_key}))",
                spread=f"bigint(pow(2, ceil(log2(greatest({load_factor}, 1)))))",
            )
            anchors = (
                anchor_runs.groupBy("anchor").agg(*aggregations).filter("count > 1")
            )
            anchors = materialize(anchors, "anchors")
            route_columns = to_aliased_columns(
                stop="start + windows",
                shard=f"xxhash64(home, spread, pmod(hash({block_key}), spread))",
                is_spread="spread > 1",
            )
            joined_df = salted_join(
                anchor_runs, anchors, "anchor", "key, origin, start"
            )
            over_clause = "OVER (PARTITION BY key, origin ORDER BY start)"
            is_continuation = (
                f"lag(stop) {over_clause} = start AND lag(shard) {over_clause} = shard"
            )
            return (
                joined_df.select("key", "origin", "start", *route_columns)
                .withColumns(to_column_map(opens=f"IF({is_continuation}, 0, 1)"))
                .withColumns(to_column_map(leg=f"sum(opens) {over_clause}"))
                .groupBy("key", "origin", "leg", "shard", "is_spread")
                .agg(*to_aliased_columns(start="min(start)", stop="max(stop)"))
            )

        return materialize_with_cleanup(passages.sparkSession, "routes", compute_routes)

    def _stretches(self, passages: DataFrame, anchor_width: int) -> DataFrame:
        window_size = self.min_bytes

        def extract_anchor_runs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_offset = 0
                for data_slice in iter_slices(batch["data"]):
                    columns = find_anchor_runs(
                        data_slice, window_size, anchor_width, _BLOCK_BYTES
                    )._asdict()
                    row_indices = row_offset + columns.pop("passage")
                    key_columns = {
                        name: batch[name].take(row_indices)
                        for name in ("key", "origin")
                    }
                    yield pa.record_batch(key_columns | columns)
                    row_offset += len(data_slice)

        schema = "key bigint, origin int, start int, windows int, anchor bigint, occurrences int"
        return passages.mapInArrow(extract_anchor_runs, schema)


def _batch_by_shard(chunks: Iterator[dict]) -> Iterator[list[dict]]:
    """Group chunks into batches large enough to amortize indexing, without splitting a shard."""
    batch, batch_bytes = [], 0
    for _, shard_chunks in groupby(chunks, itemgetter("shard")):
        for chunk in shard_chunks:
            batch.append(chunk)
            batch_bytes += len(chunk["data"])
        if batch_bytes >= _INDEX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _find_duplicate_spans(chunks: list[dict], window_size: int) -> Iterator[dict]:
    """Yield ``_MATCH_SCHEMA`` rows for a batch of shards. Identical chunks are indexed once."""

    def build_match(chunk: dict, start: int, stop: int, is_unresolved: bool) -> dict:
        data = chunk["data"][start : stop + window_size - 1] if is_unresolved else None
        offset = chunk["start"]
        return {
            "key": chunk["key"],
            "start": offset + start,
            "stop": offset + stop,
            "data": data,
        }

    unique_chunks: dict[bytes, dict] = {}
    for chunk in sorted(chunks, key=itemgetter("key", "start")):
        if unique_chunks.setdefault(chunk["data"], chunk) is not chunk:
            yield build_match(
                chunk, 0, len(chunk["data"]) - window_size + 1, is_unresolved=False
            )

    index = RunLengthIndex(list(unique_chunks))
    indexed_chunks = list(unique_chunks.values())
    states = np.full(index.starts[-1] + index.sizes[-1] + 1, _SETTLED, np.int8)
    for chunk, start in zip(indexed_chunks, index.starts.tolist()):
        if chunk["is_spread"]:
            states[start : start + len(chunk["data"]) - window_size + 1] = _OPEN
    states[index.repeats(window_size)] = _REPEATED

    boundaries = np.flatnonzero(np.diff(states, prepend=_SETTLED))
    chunk_indices = index.starts.searchsorted(boundaries[:-1], "right") - 1
    offsets = index.starts[chunk_indices]
    runs = np.column_stack(
        [
            chunk_indices,
            boundaries[:-1] - offsets,
            boundaries[1:] - offsets,
            states[boundaries[:-1]],
        ]
    )
    for chunk_index, start, stop, state in runs.tolist():
        if state != _SETTLED:
            yield build_match(
                indexed_chunks[chunk_index], start, stop, is_unresolved=state == _OPEN
            )
