"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Each output is written to Parquet and read back, so losing an executor recomputes at most part of
one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm import bpe, line_dedup, mixing, quality
from tillwatch.llm.frames import materialize_with_cleanup
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.queries import train_quality_model, read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null text is scored as an empty string. If no document is labelled bad, all documents are kept.
    """
    return quality.filter_by_score(docs, train_quality_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and drop documents that have no lines left.

    ``n_chars`` is recomputed. Documents whose text was already null or empty are kept.
    """
    return line_dedup.dedup_and_drop_empty(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8).

    Texts with no words never match, so they are kept. Duplicate rows are reduced to one.
    """
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size in bytes.

    Null counts as a source. Upsampled documents appear as identical rows with the same ``doc_id``.
    """
    return mixing.mix_sources(docs, mixing.compute_source_rates(docs), annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids and add a checksum of the decoded tokens.

    Null and empty texts produce no token ids.
    """
    vocabulary = bpe.Vocabulary.load(spark)
    return bpe.with_checksums(
        bpe.encode_documents(docs, vocabulary).drop("text"), vocabulary
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Extra columns and empty tables are supported.

    A stage's intermediate files are deleted as soon as the next stage has written its output.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read(spark, sf_dir)
        *upstream, (name, stage) = stages
        return materialize_with_cleanup(
            spark, name, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
