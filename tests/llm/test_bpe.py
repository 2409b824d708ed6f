"""Test byte-level BPE against tiktoken and a reference that merges one pair at a time."""

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pytest
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force, samples
from tillwatch.llm import bpe, queries
from tillwatch.llm.rank_queue import PairMerger, RankQueue


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(spark)


def words(**size_limits: int) -> st.SearchStrategy:
    return st.text("ab", **size_limits).map(str.encode)


@given(st.lists(st.integers(0, 299_999), min_size=1))
def test_queue_drains_buckets_in_rank_order(ranks):
    queue = RankQueue(300_000)
    queue.push(np.array(ranks), np.arange(len(ranks)))
    drained = [
        (rank, position) for rank, bucket in queue.drain() for position in bucket
    ]
    assert drained == sorted(zip(ranks, range(len(ranks))))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(words(min_size=2, max_size=4), unique=True), st.lists(words(max_size=40))
)
@example([b"aaa", b"aa"], [b"aaaaa"])
def test_merge_matches_brute_force_for_arbitrary_rank_order(tokens, pieces):
    byte_tokens = [bytes([value]) for value in range(256)]
    ranks = {token: rank for rank, token in enumerate(byte_tokens + tokens)}
    ids, offsets = PairMerger(ranks).merge(pieces)
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [brute_force.bpe_merge(piece, ranks) for piece in pieces]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    characters = map(chr, range(sys.maxunicode))
    assigned_chars = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        *samples.EDGE_CASE_TEXTS,
        "it's  we'll\r\n\n  x\x1c \x85 y  ",
        "<|endoftext|>",
    ]
    texts += [
        "".join(rng.choices("etaoin", k=20_000)),
        "a" * 20_001,
        " " * 9999,
        "=" * 7777,
    ]
    texts += [
        samples.random_text(rng, 30_000),
        "".join(f"a{char} {char}1" for char in assigned_chars[::7]),
    ]
    docs = samples.with_conflicting_columns(
        samples.make_documents_df(spark, [*enumerate(texts)] * 2)
    )
    rows = bpe.decode_documents(
        bpe.encode_documents(docs, vocabulary), vocabulary
    ).collect()
    assert [row.text for row in rows] == texts * 2
    for row in rows:
        assert row.token_ids == brute_force.published_tokenizer().encode_ordinary(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode()
    samples.assert_conflicting_columns_preserved(rows)


def test_pre_tokenization_matches_tiktoken_for_newer_unicode_letters(spark, vocabulary):
    characters = "".join(map(chr, range(sys.maxunicode)))
    letters = regex.findall(r"[\p{L}\p{N}]", characters)
    new_letters = [char for char in letters if unicodedata.category(char) == "Cn"]
    texts = [
        "it's plain",
        *(f"a{char}'s {char}1 ({char})" for char in [*new_letters, "\u088f"]),
    ]
    encoded_df = bpe.encode_documents(
        samples.make_documents_df(spark, [*enumerate(texts)]), vocabulary
    )
    expected = map(brute_force.published_tokenizer().encode_ordinary, texts)
    assert [row.token_ids for row in encoded_df.collect()] == list(expected)


def test_multi_megabyte_pre_token_round_trips(spark, vocabulary):
    text = "".join(random.Random(1).choices("acgt", k=3_000_000))
    encoded_df = bpe.encode_documents(
        samples.make_documents_df(spark, [(1, text), (2, None)]), vocabulary
    )
    long_row, null_row = (
        bpe.with_checksums(encoded_df, vocabulary).drop("token_ids", "text").collect()
    )
    assert long_row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert long_row.n_tokens < 0.7 * len(text) and null_row.n_tokens == 0


def test_unknown_ids_decode_to_null(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([-1],), ([10**6],), ([None],), (None,)], "token_ids array<int>"
    )
    assert {
        row.decoded for row in bpe.decode_documents(ids_df, vocabulary).collect()
    } == {None}


def test_token_checksums_query_matches_tiktoken(spark, small_dir):
    expected = []
    for doc_id, text in (
        queries.read(spark, small_dir).select("doc_id", "text").collect()
    ):
        ids = np.array(brute_force.published_tokenizer().encode_ordinary(text), "<u4")
        digests = (hashlib.sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_checksums(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.encode_documents(samples.make_documents_df(spark, []), vocabulary).collect()
        == []
    )
