"""CLI with one command per corpus operator. Each reads Parquet and writes to a new directory.

A command's options come from its function's keyword parameters; any without a default are required.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tillwatch.llm import bpe, chat, line_dedup, mixing, quality, search, sharding
from tillwatch.llm.fingerprints import MinHash, fingerprint_documents
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.passage_dedup import PassageDedup
from tillwatch.session import get_session

_COMMANDS: list[Callable[..., None]] = []


def _command(job: Callable) -> Callable:
    _COMMANDS.append(job)
    return job


@_command
def filter_quality(
    docs: DataFrame, output: str, *, labels: str, min_score: float = quality.MIN_SCORE
) -> None:
    """Filter documents with a quality model trained on a table of doc_id and quality labels."""
    model = quality.fit_quality(docs, docs.sparkSession.read.parquet(labels))
    quality.filter_by_score(docs, model, min_score).write.parquet(output)


@_command
def dedup_lines(docs: DataFrame, output: str) -> None:
    """Deduplicate chunks of lines, keeping the first occurrence, and drop documents left empty."""
    line_dedup.dedup_and_drop_empty(docs).write.parquet(output)


@_command
def dedup_passages(
    docs: DataFrame, output: str, *, min_bytes: int = PassageDedup.min_bytes
) -> None:
    """Deduplicate long passages, keeping the first occurrence."""
    PassageDedup(min_bytes).apply(docs).drop("kept_bytes").write.parquet(output)


@_command
def dedup_documents(
    docs: DataFrame,
    output: str,
    *,
    shingle_words: int = JaccardJoin.shingle_words,
    threshold: float = JaccardJoin.threshold,
) -> None:
    """Keep the first document in each cluster of exact and near-duplicates."""
    JaccardJoin(shingle_words, threshold).keep_first(docs).write.parquet(output)


@_command
def fingerprint(
    docs: DataFrame, output: str, *, bins: int = MinHash.bins, bits: int = MinHash.bits
) -> None:
    """Replace each document's text with its MinHash fingerprint."""
    fingerprint_documents(docs, MinHash(bins=bins, bits=bits)).drop(
        "text"
    ).write.parquet(output)


@_command
def mix(
    docs: DataFrame,
    output: str,
    *,
    weights: str = "null",
    epochs: float = 1.0,
    seed: int = 0,
) -> None:
    """Resample and shuffle documents to match source weights given as a JSON object."""
    rates = mixing.compute_source_rates(docs, json.loads(weights), epochs=epochs)
    mixing.mix_sources(docs, rates, seed).write.parquet(output)


@_command
def tokenize(docs: DataFrame, output: str, *, ranks: str = "") -> None:
    """Replace text with token ids, using the given rank file or the default in TOKENIZER_DIR."""
    vocabulary = bpe.Vocabulary.load(docs.sparkSession, ranks)
    bpe.encode_documents(docs, vocabulary).drop("text").write.parquet(output)


@_command
def detokenize(encoded: DataFrame, output: str, *, ranks: str = "") -> None:
    """Replace token ids with text. Unknown ids give null; truncated characters become U+FFFD."""
    decoded = bpe.decode_documents(
        encoded, bpe.Vocabulary.load(encoded.sparkSession, ranks)
    )
    text = make_valid_utf8(col("decoded").cast("string"))
    decoded.withColumn("text", text).drop("token_ids", "decoded").write.parquet(output)


@_command
def shard(docs: DataFrame, output: str, *, shards: int, first_shard: int = 0) -> None:
    """Write one subdirectory per shard, or only for shards appended from --first-shard onward."""
    sharding.write_shards(docs, output, shards, first_shard)


@_command
def format_chats(turns: DataFrame, output: str) -> None:
    """Render rows of conv_id, turn, role and text as training text with a loss mask."""
    chat.format_conversations(turns).write.parquet(output)


@_command
def nearest(embeddings: DataFrame, output: str, *, queries: str, k: int = 5) -> None:
    """Find the exact top-k neighbors by inner product for each embedding in a query table."""
    query_vectors = search.quantize(embeddings.sparkSession.read.parquet(queries))
    search.top_k(
        query_vectors, search.quantize(embeddings), k, skip_own_id=False
    ).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    input_path = options.pop("table")
    job(
        (SparkSession.getActiveSession() or get_session()).read.parquet(input_path),
        **options,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm",
        description="Prepare text for language-model training",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _COMMANDS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("table", help="the Parquet file or folder to read")
        subparser.add_argument("output", help="the new folder to write")
        for option in list(inspect.signature(job).parameters.values())[2:]:
            is_required = option.default is option.empty
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=option.annotation,
                default=option.default,
                required=is_required,
                help=None if is_required else "default: %(default)r",
            )
    return parser
