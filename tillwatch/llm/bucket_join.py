"""Similarity self-join within buckets of candidate sets, with bounded task size.

Each task uses ``SetIndex`` to join a *tile*: either a whole bucket or a pair of chunks from a large
one. It returns a spanning forest and link counts instead of the matching pairs.

A large bucket is usually dominated by one cluster of near-duplicates. Members close enough to the
bucket's consensus that every pair must match form a *clique*. Their link counts follow from the
clique size, so they skip pairwise comparison, and only the remaining members are compared against
every chunk. If there are many of those as well, only one representative of each ``Twins`` group
is compared.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.functions.sql import Sql, to_column_map, to_aliased_columns, struct
from tillwatch.llm.frames import salted_join, map_rows, materialize
from tillwatch.llm.tile_work import (
    CLIQUE_SCHEMA,
    FOREST_SCHEMA,
    MEMBER_DIGEST_SCHEMA,
    TileProcessor,
)
from tillwatch.llm.twins import Twins

# Add a fixed overhead to each set's shingle count, which also caps the number of sets per chunk.
_WEIGHT_EXPR = "sum(n_shingles + 256)"

# Approximate sample size for the consensus vote. Affects performance only, not results.
_NUM_VOTERS = 9

# With at least this many non-clique chunks, joining a bucket's tiles costs more than grouping its
# equivalent members with ``Twins``.
_LOOSE_CHUNKS = 4

_NEEDS_COMPARISON = "stands_for IS DISTINCT FROM 0"


@dataclass(frozen=True)
class BucketJoin:
    """Links similar sets within each bucket.

    ``texts`` must have ``key``, ``text`` and ``copies`` (the number of duplicates it represents).
    ``entries`` has ``n_shingles`` for each ``key`` and ``bucket``. Both must be materialized.
    """

    work: TileProcessor
    chunk_shingles: int

    def forest(self, texts: DataFrame, entries: DataFrame) -> DataFrame:
        """Return rows of a linked ``node``, a reachable ``parent`` and a partial ``links`` count."""
        cliques = materialize(self._cliques(texts, entries), "cliques")
        entries = materialize(
            entries.join(cliques.drop("copies"), "key", "left"), "entries"
        )
        totals = to_aliased_columns(
            parent="min(key)", total="sum(copies)", count="count(*)"
        )
        totals = materialize(cliques.groupBy("clique").agg(*totals), "totals")
        intra_clique = salted_join(cliques, totals, "clique", "key")
        inter_clique = self._across_cliques(texts, entries)
        return inter_clique.union(
            intra_clique.selectExpr("key", "parent", "total - copies")
        )

    def _across_cliques(self, texts: DataFrame, entries: DataFrame) -> DataFrame:
        buckets = self._layout(entries)
        expensive_buckets = buckets.filter(f"other_chunks >= {_LOOSE_CHUNKS}")
        if expensive_buckets.isEmpty():
            entries = entries.withColumns(to_column_map(stands_for="bigint(NULL)"))
            return self._compared(texts, entries, buckets).drop("bucket")
        groups = Twins.of(
            self._marks(texts, entries, expensive_buckets), entries, self.work.threshold
        )
        entries = materialize(
            entries.join(groups.stand_ins(), ["bucket", "key"], "left"), "entries"
        )
        buckets = self._layout(entries.filter(_NEEDS_COMPARISON))
        tile_edges = materialize(self._compared(texts, entries, buckets), "compared")
        return tile_edges.drop("bucket").union(groups.forest(tile_edges))

    def _marks(
        self, texts: DataFrame, entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        chunk_cols = to_aliased_columns(
            chunk="pmod(hash(key), other_chunks + clique_chunks)"
        )
        assignments = salted_join(entries, buckets, "bucket", "key").select(
            "bucket", "key", *chunk_cols
        )
        members = texts.join(assignments.hint("shuffle_hash"), "key")
        return materialize(
            _apply_per_group(
                members, ["bucket", "chunk"], self.work.marks, MEMBER_DIGEST_SCHEMA
            ),
            "marks",
        )

    def _compared(
        self, texts: DataFrame, entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        tiles = self._tiles(texts, entries, buckets)
        return _apply_per_group(
            tiles, ["bucket", "low", "high"], self.work.join, FOREST_SCHEMA
        )

    def _chunks(self, weight: Sql, count: Sql) -> Sql:
        return f"int(least(ceil(({weight}) / {self.chunk_shingles:d}), {count}))"

    def _cliques(self, texts: DataFrame, entries: DataFrame) -> DataFrame:
        """Find sets close to the consensus of their largest bucket, if it spans multiple chunks."""
        size_aggs = to_aliased_columns(
            chunks=self._chunks(_WEIGHT_EXPR, "count(*)"), count="count(*)"
        )
        large_buckets = materialize(
            entries.groupBy("bucket").agg(*size_aggs).filter("chunks > 1"), "large"
        )
        if large_buckets.isEmpty():
            return large_buckets.selectExpr(
                *(f"0L AS {name}" for name in CLIQUE_SCHEMA.names)
            )
        largest_bucket_agg = to_aliased_columns(
            home="max(struct(count, bucket, chunks))"
        )
        primary_buckets = (
            salted_join(entries, large_buckets, "bucket", "key")
            .groupBy("key")
            .agg(*largest_bucket_agg)
        )
        assignment_cols = to_column_map(
            votes=f"pmod(xxhash64(key), count) < {_NUM_VOTERS}",
            own="pmod(hash(key), chunks)",
        )
        members = (
            texts.join(primary_buckets.hint("shuffle_hash"), "key")
            .select(*texts.columns, "home.*")
            .withColumns(assignment_cols)
            .withColumns(
                to_column_map(
                    chunk="explode(IF(votes, sequence(0, chunks - 1), array(own)))"
                )
            )
        )
        return _apply_per_group(
            members, ["bucket", "chunk"], self.work.near_consensus, CLIQUE_SCHEMA
        )

    def _layout(self, entries: DataFrame) -> DataFrame:
        """Find each bucket's largest clique by weight, and the chunk counts for it and the rest."""
        main_clique = "max(IF(clique IS NULL, NULL, struct(weight, count, clique)))"
        weight, count = (
            f"zeroifnull({main_clique}.{name})" for name in ("weight", "count")
        )
        layout_aggs = to_aliased_columns(
            main_clique=f"{main_clique}.clique",
            clique_chunks=self._chunks(weight, count),
            other_chunks=self._chunks(
                f"sum(weight) - {weight}", f"sum(count) - {count}"
            ),
            count="sum(count)",
        )
        clique_stats = entries.groupBy("bucket", "clique").agg(
            *to_aliased_columns(weight=_WEIGHT_EXPR, count="count(*)")
        )
        return materialize(clique_stats.groupBy("bucket").agg(*layout_aggs), "buckets")

    def _tiles(
        self, texts: DataFrame, entries: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Replicate each text to every tile of its chunk. Main-clique chunks are numbered last."""
        in_main_clique = "clique = main_clique"
        clique_chunk = "other_chunks + pmod(hash(key), clique_chunks)"
        assignment = struct(
            bucket="bucket",
            stands_for="stands_for",
            chunk=f"IF({in_main_clique}, {clique_chunk}, pmod(hash(key), other_chunks))",
            partners=f"other_chunks + IF({in_main_clique}, 0, clique_chunks)",
        )
        assignments = salted_join(entries, buckets, "bucket", "key").filter(
            "other_chunks > 0"
        )
        assignments = assignments.groupBy("key", "clique").agg(
            *to_aliased_columns(places=f"collect_list({assignment})")
        )
        bucket_cols = to_column_map(
            copies="coalesce(stands_for, copies)",
            earlier_buckets="filter(places.bucket, other -> other < bucket)",
            partner="explode(sequence(0, partners - 1))",
        )
        tile_cols = to_aliased_columns(
            low="least(chunk, partner)", high="greatest(chunk, partner)"
        )
        return (
            texts.join(assignments.hint("shuffle_hash"), "key")
            .selectExpr("*", "inline(places)")
            .filter(_NEEDS_COMPARISON)
            .withColumns(bucket_cols)
            .select(
                "bucket",
                *tile_cols,
                "chunk",
                "clique",
                "earlier_buckets",
                *texts.columns,
            )
        )


def _apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[list[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each bounded-size group, processing many groups per Arrow batch."""

    def process_partition(sorted_rows: Iterator[dict]) -> Iterator[dict]:
        for _, members in groupby(sorted_rows, itemgetter(*keys)):
            yield from func(list(members))

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys), process_partition, schema
    )
