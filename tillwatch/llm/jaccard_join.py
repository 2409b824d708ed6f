"""Cluster near-duplicate documents with an exact Jaccard self-join on their word shingles.

1. Documents with identical shingle sets form an equivalence class, represented by its first member.
2. Any two similar sets share at least one signature, while unrelated sets almost never do.
3. Each shared signature is bucketed by the lowest class key that has it. Near-duplicates agree on
   that key for most signatures, so each text is shuffled to only one or a few buckets.
4. ``BucketJoin`` links similar pairs within each bucket. The groups are the connected components.

Shingles are compared by 59-bit hashes. There are no other approximations, and results are not
capped. At thresholds of 0.5 and below, signatures filter poorly, so the join is exact but slow.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc

from tillwatch.functions.sql import to_column_map, to_aliased_columns
from tillwatch.llm.bucket_join import BucketJoin
from tillwatch.llm.components import connected_components
from tillwatch.llm.frames import (
    Corpus,
    salted_join,
    materialize,
    materialize_with_cleanup,
    unpack_row,
)
from tillwatch.llm.shingles import Shingler, build_frequency_table, compute_signatures
from tillwatch.llm.texts import iter_slices
from tillwatch.llm.tile_work import TileProcessor
from tillwatch.skew.joins import lookup

# Count a shingle only in slices (of _COMMON_WITHIN_BYTES) where at least _COMMON_TEXTS texts have it.
_COMMON_TEXTS, _COMMON_WITHIN_BYTES = 3, 2**22
_MAX_COMMON_SHINGLES = 2**18


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A document's set contains its
    distinct shingles of ``shingle_words`` words, or a single shingle if it has fewer words. Null,
    empty and blank texts have an empty set and never match. Texts may be any length. Repeated rows
    count as duplicates of each other, and null ids sort last. Empty input gives empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    chunk_shingles: int = 400_000
    """Each task holds about twice this many shingles. Affects the plan but not the result."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self._fraction <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

        ``component_id`` is the smallest id in the document's connected component. ``n_links`` is
        the number of other documents directly linked to it, including exact duplicates.
        """
        corpus = Corpus.of(docs)
        members = self._members(corpus)
        if corpus.renumbered:
            component_ids = members.selectExpr(
                "key AS component", "doc_id AS component_id"
            )
            members = lookup(members, component_ids, ["component"])
        else:
            members = members.withColumnRenamed("component", "component_id")
        return members.select("doc_id", "n_shingles", "component_id", "n_links")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the first row of each component and all unlinked rows."""
        corpus = Corpus.of(docs)
        duplicate_keys = self._members(corpus).filter("key != component").select("key")
        return unpack_row(
            corpus.rows.join(duplicate_keys.hint("shuffle_hash"), "key", "left_anti")
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _members(self, corpus: Corpus) -> DataFrame:
        spark = corpus.rows.sparkSession
        texts = corpus.rows.select("key", "row.doc_id", "row.text")

        def assign_components() -> DataFrame:
            signed = materialize(self._signed(texts), "signed")
            class_aggs = to_aliased_columns(key="min(key)", count="count(*)")
            classes = signed.filter("n_shingles > 0").groupBy("digest").agg(*class_aggs)
            classes = materialize(classes, "classes")
            forest = materialize_with_cleanup(
                spark, "forest", partial(self._forest, texts, signed, classes)
            )

            components = connected_components(forest.filter("node != parent"))
            link_counts = forest.groupBy("node").agg(
                *to_aliased_columns(links="sum(links)")
            )
            linked = link_counts.join(components, "node").withColumnRenamed(
                "node", "key"
            )
            output_cols = to_aliased_columns(
                component="coalesce(component, key)",
                n_links="count - 1 + zeroifnull(links)",
            )
            classes = classes.join(linked, "key", "left").select(
                "digest", "count", *output_cols
            )
            classes = materialize(classes.filter("n_links > 0"), "linked")
            return salted_join(signed, classes, "digest", "key", "left").selectExpr(
                "key",
                "doc_id",
                "n_shingles",
                "coalesce(component, key) AS component",
                "zeroifnull(n_links) AS n_links",
            )

        return materialize_with_cleanup(spark, "members", assign_components)

    def _forest(
        self, texts: DataFrame, signed: DataFrame, classes: DataFrame
    ) -> DataFrame:
        entries = materialize_with_cleanup(
            texts.sparkSession, "entries", partial(_bucket_entries, signed)
        )
        candidate_classes = classes.selectExpr("key", "count AS copies").join(
            entries, "key", "left_semi"
        )
        # Cast to binary so that texts with invalid UTF-8 can be passed to Python.
        binary_texts = texts.selectExpr("key", "binary(text) AS text")
        candidates = binary_texts.join(candidate_classes.hint("shuffle_hash"), "key")
        candidates = materialize(candidates, "candidates")
        processor = TileProcessor(Shingler(self.shingle_words), self._fraction)
        return BucketJoin(processor, self.chunk_shingles).forest(candidates, entries)

    def _signed(self, texts: DataFrame) -> DataFrame:
        """Compute each document's ``n_shingles``, shingle set ``digest`` and ``signatures``."""
        frequency_table = texts.sparkSession.sparkContext.broadcast(
            self._common_shingles(texts)
        )
        shingle_words = self.shingle_words
        threshold = self._fraction

        def compute_slice_signatures(text_slice: pa.Array) -> pa.Array:
            tokens, offsets = Shingler(shingle_words, frequency_table.value).sets(
                text_slice
            )
            digests = (
                hashlib.blake2b(tokens[a:b], digest_size=16)
                for a, b in pairwise(offsets)
            )
            columns = {
                "n_shingles": np.diff(offsets),
                "digest": [digest.digest() for digest in digests],
                "signatures": compute_signatures(tokens, offsets, threshold),
            }
            return pa.record_batch(columns).to_struct_array()

        @arrow_udf("n_shingles bigint, digest binary, signatures array<bigint>")
        def signatures_udf(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_slice_signatures(text_slice)
                    for text_slice in iter_slices(batch)
                ]
            )

        signed = texts.select("key", "doc_id", signatures_udf("text").alias("set"))
        # Empty sets must not match each other, so give each one a unique digest.
        digest = to_column_map(digest="IF(n_shingles > 0, digest, binary(string(key)))")
        return signed.select("key", "doc_id", "set.*").withColumns(digest)

    def _common_shingles(self, texts: DataFrame) -> np.ndarray:
        """Build a frequency table of the most common shingles so signatures can avoid them."""
        shingler = Shingler(self.shingle_words)

        def count_common_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for text_slice in iter_slices(batch["text"], _COMMON_WITHIN_BYTES):
                    shingles = np.concatenate(
                        [
                            shingler.sets(subslice)[0]
                            for subslice in iter_slices(text_slice)
                        ]
                    )
                    tokens, counts = np.unique(shingles, return_counts=True)
                    is_common = counts >= _COMMON_TEXTS
                    yield pa.record_batch(
                        {"token": tokens[is_common], "n": counts[is_common]}
                    )

        partial_counts = texts.select("text").mapInArrow(
            count_common_shingles, "token bigint, n bigint"
        )
        totals = partial_counts.groupBy("token").agg(*to_aliased_columns(n="sum(n)"))
        top_shingles = (
            totals.orderBy(desc("n"), "token").limit(_MAX_COMMON_SHINGLES).toArrow()
        )
        return build_frequency_table(
            top_shingles["token"].to_numpy(), top_shingles["n"].to_numpy()
        )


def _bucket_entries(signed: DataFrame) -> DataFrame:
    """Assign classes to buckets, returning distinct ``(bucket, key, n_shingles)`` rows."""
    class_aggs = to_aliased_columns(
        key="min(key)", n_shingles="first(n_shingles)", signatures="first(signatures)"
    )
    classes = materialize(
        signed.groupBy("digest").agg(*class_aggs).drop("digest"), "classes"
    )
    postings = classes.selectExpr(
        "key", "n_shingles", "explode(signatures) AS signature"
    )
    signature_aggs = to_aliased_columns(bucket="min(key)", count="count(*)")
    shared_signatures = materialize(
        postings.groupBy("signature").agg(*signature_aggs).filter("count > 1"), "shared"
    )
    entries = salted_join(postings, shared_signatures, "signature", "key")
    return entries.select("bucket", "key", "n_shingles").distinct()
