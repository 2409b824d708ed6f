"""Byte-level BPE encoding and decoding with a published table of merge ranks.

Both operations map over Arrow batches. The ranks are broadcast once, and no shuffle is needed.
"""

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillwatch.llm.frames import pack_row, unpack_row
from tillwatch.llm.pre_tokens import pre_tokenize
from tillwatch.llm.rank_queue import PairMerger
from tillwatch.llm.texts import get_bytes_and_offsets, iter_slices
from tillwatch.skew.joins import fits_broadcast

# Pre-tokenizer regex for the 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Pre-tokens are deduplicated within each encode batch, then BPE-merged in smaller batches.
_ENCODE_BATCH_BYTES = 2**23
_MERGE_BATCH_BYTES = 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenizer regex."""

    ranks: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and rank per line from any Spark-readable file system.

        Defaults to the multilingual rank file in the ``TOKENIZER_DIR`` directory.
        """
        path = path or f"{os.environ['TOKENIZER_DIR']}/{MULTILINGUAL_RANKS}"
        ranks_df = spark.read.csv(
            path, "token STRING, rank INT", sep=" ", mode="FAILFAST"
        )
        if not fits_broadcast(ranks_df):
            raise ValueError(
                f"The vocabulary at {path} is too large to send to every executor"
            )
        tokens = ranks_df.selectExpr("unbase64(token)", "rank").collect()
        ranks = {bytes(token): rank for token, rank in tokens}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                f"The vocabulary at {path} lacks a token for some single byte"
            )
        return cls(spark.sparkContext.broadcast(ranks), pattern)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Pre-token length
    is unlimited. Duplicate rows are preserved, and empty input produces empty output.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pattern = vocabulary.pattern
        merger = PairMerger(vocabulary.ranks.value)
        for texts in batches:
            parts = [
                _encode(chunk, pattern, merger)
                for chunk in iter_slices(texts, _ENCODE_BATCH_BYTES)
            ]
            yield pa.concat_arrays(parts)
        # The Python worker is reused across tasks and would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return docs.withColumn("token_ids", encode(make_valid_utf8("text")))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary.ranks.value)
        for rows in batches:
            yield pa.array((decode_ids(row.values) for row in rows), pa.binary())

    return encoded.withColumn("decoded", decode("token_ids"))


def with_checksums(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add integrity and round-trip checksums to the output of ``encode_documents``.

    Adds ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and
    ``decoded_sha256``, which equals the digest of the text. Spark runs both encoding and decoding
    in the same Python worker.
    """

    @arrow_udf("token_ids array<int>, ids_sha256 string, decoded_sha256 string")
    def compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_ids = _make_decoder(vocabulary.ranks.value)
        for rows in batches:
            id_digests = [_sha256(row.values.to_numpy().astype("<u4")) for row in rows]
            text_digests = [_sha256(decode_ids(row.values)) for row in rows]
            columns = [
                rows,
                pa.array(id_digests, pa.string()),
                pa.array(text_digests, pa.string()),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["token_ids", "ids_sha256", "decoded_sha256"]
            )

    return unpack_row(
        pack_row(
            encoded.withColumn("token_ids", compute_checksums("token_ids")),
            sums="token_ids",
        ),
        token_ids="sums.token_ids",
        n_tokens="bigint(size(sums.token_ids))",
        ids_sha256="sums.ids_sha256",
        decoded_sha256="sums.decoded_sha256",
    )


def _encode(texts: pa.Array, pattern: str, merger: PairMerger) -> pa.Array:
    unique_pieces, indices, text_offsets = pre_tokenize(texts, pattern)
    merged = (
        merger.merge(chunk.to_pylist())
        for chunk in iter_slices(unique_pieces, _MERGE_BATCH_BYTES)
    )
    id_lists = [pa.ListArray.from_arrays(offsets, ids) for ids, offsets in merged]
    ids_by_piece = (
        pa.chunked_array(id_lists, pa.list_(pa.int32())).combine_chunks().take(indices)
    )
    return pa.ListArray.from_arrays(
        ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
    )


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array | None], bytes | None]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
    )

    def decode_ids(ids: pa.Array | None) -> bytes | None:
        if ids is None:
            return None
        try:
            pieces = tokens.take(ids)
        except pa.ArrowIndexError:
            return None
        return None if pieces.null_count else get_bytes_and_offsets(pieces)[0].tobytes()

    return decode_ids


def _sha256(data: bytes | np.ndarray) -> str:
    return hashlib.sha256(data).hexdigest()
