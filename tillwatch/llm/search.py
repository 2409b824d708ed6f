"""Exact top-k search by integer inner product, over sharded posting lists.

A vector is a row of ``id``, distinct ``terms`` and their integer ``weights``: the impact scores of
a sparse retriever, or the components of a quantized embedding. Candidates are partitioned into
shards and queries into blocks. A task runs MaxScore on one tile (a block-shard pair), and Spark
merges the hits across shards.

Each shard is replicated per block, so blocks are as large as shards unless that leaves cores idle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.functions.sql import (
    Sql,
    to_column_map,
    literal,
    to_aliased_columns,
    quoted,
)
from tillwatch.llm.formulas import let
from tillwatch.llm.frames import materialize
from tillwatch.llm.max_score import ShardIndex
from tillwatch.session import get_parallelism

_HIT_COLUMNS = ("query_id", "id", "score")

# Minimum queries per block to amortize the cost of rebuilding a shard's index.
_MIN_BLOCK_QUERIES = 128


def quantize(
    embeddings: DataFrame,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Quantize embeddings to sparse vectors, keeping dimensions where ``floor(scale * x)`` is not 0.

    Embeddings that are null or have a null or non-finite component are dropped. Embeddings may
    differ in length; missing components are treated as 0.
    """
    vector_expr = quoted(vector_col)
    quantized_expr = (
        f"transform({vector_expr}, x -> floor({literal(scale)} * double(x)))"
    )
    terms_expr = (
        "array_compact(transform(levels, (level, i) -> IF(level = 0, NULL, i)))"
    )
    columns = to_aliased_columns(
        id=quoted(id_col),
        terms=let(terms_expr, levels=quantized_expr),
        weights=f"array_remove({quantized_expr}, 0L)",
    )
    return embeddings.filter(
        f"forall({vector_expr}, x -> abs(x) < double('inf'))"
    ).select(*columns)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_postings: int = 1_000_000,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Ties are broken by smaller id. Candidates scoring 0 or less are still ranked, so a query has
    fewer than ``k`` hits only if there are too few candidates. Scores over 62 bits raise an error.

    Rows with a null id, array or element are dropped. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are ignored. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _deduplicate_by_id(queries, "queries")
    candidates = _deduplicate_by_id(candidates, "candidates")
    (_, n_postings), (n_queries, n_query_postings) = _sizes(candidates), _sizes(queries)
    n_shards = n_postings // shard_postings + 1
    min_blocks = max(n_queries // block_queries, n_query_postings // shard_postings) + 1
    blocks_for_parallelism = -(-get_parallelism(queries.sparkSession) // n_shards)
    n_blocks = max(
        min_blocks, min(blocks_for_parallelism, n_queries // _MIN_BLOCK_QUERIES)
    )

    def replicate_to_tiles(
        df: DataFrame, is_query: Sql, tile_expr: Sql, n_replicas: int
    ) -> DataFrame:
        explode_expr = (
            f"explode(transform(sequence(0L, {n_replicas - 1}), other -> {tile_expr}))"
        )
        return df.withColumns(to_column_map(is_query=is_query, tile=explode_expr))

    def search(tile: pa.Table) -> pa.Table:
        hits = np.concatenate(
            [np.empty((3, 0), np.int64), *_search_tile(tile, k, skip_own_id)], axis=1
        )
        return pa.table(dict(zip(_HIT_COLUMNS, hits)))

    tiles = replicate_to_tiles(
        queries,
        "true",
        f"pmod(xxhash64(id), {n_blocks}) * {n_shards} + other",
        n_shards,
    )
    tiles = tiles.union(
        replicate_to_tiles(
            candidates,
            "false",
            f"other * {n_shards} + pmod(xxhash64(id), {n_shards})",
            n_blocks,
        )
    )
    # Tiles are small but compute-heavy, so give each a partition that Spark cannot coalesce.
    n_tasks = min(n_shards * n_blocks, 2**20)
    hits = (
        tiles.withColumns(to_column_map(task=f"int(tile % {n_tasks})"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(search, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS))
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
    return hits.select(
        "query_id", *to_aliased_columns(rank=rank_expr), "id", "score"
    ).filter(f"rank <= {k:d}")


def _deduplicate_by_id(vectors: DataFrame, name: str) -> DataFrame:
    is_valid_entry = "entry.terms IS NOT NULL AND entry.weights IS NOT NULL"
    valid_df = vectors.filter(
        f"forall(arrays_zip(terms, weights), entry -> {is_valid_entry})"
    )
    max_vector = to_aliased_columns(
        vector="max(struct(terms, CAST(weights AS ARRAY<BIGINT>) AS weights))"
    )
    grouped = valid_df.filter("id IS NOT NULL").groupBy(
        *to_aliased_columns(id="bigint(id)")
    )
    return materialize(grouped.agg(*max_vector).select("id", "vector.*"), name)


def _sizes(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the posting count, including one extra posting per vector."""
    return tuple(
        vectors.selectExpr("count(*)", "zeroifnull(sum(size(terms) + 1))").first()
    )


def _search_tile(tile: pa.Table, k: int, skip_own_id: bool) -> Iterator[np.ndarray]:
    """Yield each query's top ``k`` hits within a tile, as an array in ``_HIT_COLUMNS`` order."""
    shard = tile.filter(~pc.field("is_query")).sort_by("id")
    query_block = tile.filter(tile["is_query"])
    if not (len(shard) and len(query_block)):
        return
    ids = shard["id"].to_numpy()
    terms, weights = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("terms", "weights")
    )
    index = ShardIndex(pc.list_value_length(shard["terms"]).to_numpy(), terms, weights)
    for query_id, *vector in zip(
        query_block["id"].to_pylist(), query_block["terms"], query_block["weights"]
    ):
        rows, scores = index.search(
            *(field.values.to_numpy() for field in vector), k + skip_own_id
        )
        hits = np.stack([np.full(len(rows), query_id), ids[rows], scores])
        yield hits[:, ids[rows] != query_id][:, :k] if skip_own_id else hits
