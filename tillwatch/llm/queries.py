"""Predefined corpus queries. Each takes a SparkSession and a data directory, and reads full tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import to_aliased_columns
from tillwatch.llm import bpe, line_dedup, mixing, quality, search, sharding
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.passage_dedup import PassageDedup
from tillwatch.queries.datasets import get_table_path

NUM_SHARDS = 8
NUM_NEIGHBORS = 5

# Hold out a quarter of the documents from training so their labels can evaluate the classifier.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"

NEAREST_EMBEDDINGS_SQL = f"""
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.levels, c.levels)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
        AS rank, vec_id, score
    FROM scores QUALIFY rank <= {NUM_NEIGHBORS}
"""


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier on all labelled documents outside the holdout set."""
    training_labels = read(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return quality.fit_quality(read(spark, data_dir), training_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, predicted label and holdout flag."""
    scored_df = quality.score_quality(
        read(spark, data_dir), train_quality_model(spark, data_dir)
    )
    columns = to_aliased_columns(
        held_out=IS_HELD_OUT,
        score="score",
        predicted=f"int(score >= {quality.MIN_SCORE}D)",
    )
    return scored_df.select("doc_id", *columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size in bytes."""
    docs = read(spark, data_dir)
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at Jaccard similarity 0.9 over three-word shingles."""
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(read(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts and checksums after 100-byte substring deduplication."""
    deduped_df = PassageDedup(min_bytes=100).apply(
        read(spark, data_dir).select("doc_id", "text")
    )
    columns = to_aliased_columns(
        n_bytes="length(kept_bytes) + n_removed",
        n_removed="n_removed",
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept_bytes, 256)",
    )
    return deduped_df.select("doc_id", *columns)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that also occur in an earlier document."""
    return line_dedup.remove_repeated_chunks(
        read(spark, data_dir).select("doc_id", "text")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = search.quantize(read(spark, data_dir, "embeddings"))
    hits = search.top_k(vectors.filter("id % 50 = 0"), vectors, NUM_NEIGHBORS)
    return hits.withColumnRenamed("id", "vec_id")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after adding a shard."""
    columns = to_aliased_columns(
        size="zeroifnull(octet_length(text)) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
        law="'key'",
    )
    sharded_df = sharding.assign_shards(
        read(spark, data_dir).select("doc_id", *columns), NUM_SHARDS
    )
    return sharded_df.select(
        "*", *to_aliased_columns(grown_shard=sharding.shard_id_expr(NUM_SHARDS + 1))
    )


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(spark)
    encoded_df = bpe.encode_documents(read(spark, data_dir), vocabulary)
    checksums_df = bpe.with_checksums(encoded_df, vocabulary)
    return checksums_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
