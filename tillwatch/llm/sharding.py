"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its ID and the shard count, so no hash ring or lookup table is
needed. Growing from n to m shards moves (m - n) / m of the documents, all into the new shards.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.sql import Sql, to_aliased_columns, struct
from tillwatch.llm.formulas import let
from tillwatch.llm.frames import pack_row, unpack_row
from tillwatch.skew.windows import SlicedWindow, GroupAggregate

# The multiplier of the paper's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757

# A key makes about ln(n_shards) jumps; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128

_STABLE_KEY = "xxhash64(bigint(doc_id))"


def jump_hash(key: Sql, n_shards: int) -> Sql:
    """Return SQL for a 64-bit key's zero-based shard, matching other jump hash implementations."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer")

    def to_unsigned(value: Sql) -> Sql:
        # Emulate unsigned arithmetic with decimals, since bigint overflow raises an error.
        return f"CAST(pmod({value}, {2**64}BD) AS DECIMAL(20, 0))"

    target = f"bigint((at.target + 1) * ({2**31}D / (state DIV {2**33} + 1)))"
    jump = let(
        struct(state="state", shard="at.target", target=target),
        state=to_unsigned(f"at.state * {_LCG_MULTIPLIER}BD + 1"),
    )
    return f"""aggregate(
        sequence(1, {min(n_shards, _MAX_JUMPS)}),
        {struct(state=to_unsigned(key), shard="0L", target="0L")},
        (at, step) -> IF(at.target < {n_shards}, {jump}, at),
        at -> IF(at.target < {n_shards}, raise_error('A key made too many jumps'), int(at.shard)))"""


def shard_id_expr(n_shards: int) -> Sql:
    """Return SQL that maps ``doc_id`` to its shard."""
    return jump_hash(_STABLE_KEY, n_shards)


def assign_shards(docs_df: DataFrame, n_shards: int) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by ID hash, so each shard is in pseudorandom order, and rows that stay
    together when shards are added keep their relative order. Large shards are numbered across
    multiple tasks.

    Only ``doc_id`` is read. Rows with the same ID, or a null ID, share a shard and get adjacent
    slots. Empty input produces empty output.
    """
    packed_df = pack_row(docs_df, shard=shard_id_expr(n_shards), place=_STABLE_KEY)
    numbered_df = SlicedWindow(
        ["shard"], ["place"], [GroupAggregate("number", "1", running=True)]
    ).apply(packed_df)
    return unpack_row(numbered_df, shard="shard", slot="number - 1")


def write_shards(
    docs_df: DataFrame, output_dir: str, n_shards: int, first_shard: int = 0
) -> None:
    """Write Parquet to a new directory, with a ``shard=N`` partition for each non-empty shard.

    Each file is sorted by slot, and large shards span multiple files. When adding shards, pass the
    previous shard count as ``first_shard`` to shuffle and write only the rows that move. Use
    ``plan_resharding`` to identify those rows in the existing shards.
    """
    selected_df = (
        docs_df.filter(f"{shard_id_expr(n_shards)} >= {first_shard:d}")
        if first_shard
        else docs_df
    )
    sorted_df = assign_shards(selected_df, n_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def plan_resharding(docs_df: DataFrame, n_shards: int, new_n_shards: int) -> DataFrame:
    """Return ``doc_id``, ``shard`` and ``new_shard`` for the rows that move when resharding."""
    shard_cols = to_aliased_columns(
        shard=shard_id_expr(n_shards), new_shard=shard_id_expr(new_n_shards)
    )
    return docs_df.select("doc_id", *shard_cols).filter("shard != new_shard")
