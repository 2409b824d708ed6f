"""Test passage deduplication against a brute-force reference that checks every window."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force, samples
from tillwatch.llm import queries
from tillwatch.llm.anchors import find_anchor_runs
from tillwatch.llm.passage_dedup import PassageDedup
from tillwatch.llm.run_length_index import RunLengthIndex

PASSAGE = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=60).map(bytes)
PASSAGES = st.lists(PASSAGE, min_size=1, max_size=8)


@settings(max_examples=200, deadline=None)
@given(PASSAGES)
def test_matching_statistics_are_valid_matches(passages):
    index = RunLengthIndex(passages)
    text = b"|".join(passages)
    sources, lengths = index.matching_statistics()
    suffixes = sorted(
        passage[pos:] for passage in passages for pos in range(len(passage))
    )
    assert lengths.sum() == sum(
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    )
    for pos, (source, length) in enumerate(zip(sources, lengths)):
        assert text[pos : pos + length] == text[source : source + length]


@settings(max_examples=300, deadline=None)
@given(PASSAGES, st.integers(1, 9))
def test_index_flags_exactly_the_duplicate_windows(passages, length):
    index = RunLengthIndex(passages)
    repeats = brute_force.find_duplicate_windows(passages, length)
    expected = [
        offset + pos for offset, starts in zip(index.starts, repeats) for pos in starts
    ]
    assert np.flatnonzero(index.repeats(length)).tolist() == expected


def test_index_size_scales_with_unique_content_not_input_length():
    original = random.Random(0).randbytes(2200)
    index = RunLengthIndex([original + str(i).encode() for i in range(1000)])
    assert index.runs < 10_000
    assert index.repeats(2200).sum() == 999 + 990 + 900


@settings(max_examples=200, deadline=None)
@given(PASSAGES, st.integers(1, 12), st.integers(0, 12))
def test_each_window_has_one_content_defined_anchor(passages, width, extra_bytes):
    length = width + extra_bytes
    anchors = {}
    covered = []
    passages = [b"", *passages, b""]
    anchor_runs = find_anchor_runs(pa.array(passages), length, width, block=7)
    for row, start, num_windows, anchor, _ in zip(*anchor_runs):
        for pos in range(start, start + num_windows):
            covered.append((row, pos))
            assert (
                anchors.setdefault(passages[row][pos : pos + length], anchor) == anchor
            )
    sizes = enumerate(map(len, passages))
    assert covered == [
        (row, pos) for row, size in sizes for pos in range(size - length + 1)
    ]


@pytest.mark.parametrize("min_bytes, anchor_load", [(100, 400), (100, 8), (17, 12)])
def test_removed_spans_match_brute_force(spark, min_bytes, anchor_load):
    rows = samples.make_corpus_with_duplicates(anchor_load)
    deduped_df = PassageDedup(min_bytes, anchor_load).apply(
        samples.make_documents_df(spark, rows)
    )
    actual = deduped_df.select("doc_id", "kept_bytes", "removed_spans")
    assert_same_rows(actual, brute_force.dedup_passages(rows, min_bytes))


def test_repeated_passage_report_matches_brute_force(spark, small_dir):
    rows = sorted(queries.read(spark, small_dir).select("doc_id", "text").collect())
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, kept_bytes, spans), size in zip(
            brute_force.dedup_passages(rows, 100),
            (len(text.encode()) for _, text in rows),
        )
    ]
    assert_same_rows(queries.repeated_passage_report(spark, small_dir), expected)


def test_handles_duplicate_rows_null_ids_and_split_multibyte_characters(spark):
    rows = [(None, "abcdef"), (2, "xbcdeé"), (2, "xbcdeé"), (5, "bcdeè!"), (6, None)]
    docs = samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    deduped = PassageDedup(min_bytes=4).apply(docs).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed) for row in deduped],
        [(None, "af", 4), (2, "xbcdeé", 0), (2, "", 7), (5, "�!", 5), (6, None, 0)],
    )
    samples.assert_conflicting_columns_preserved(deduped)


def test_empty_input_returns_empty_output(spark):
    assert PassageDedup().apply(samples.make_documents_df(spark, [])).collect() == []
