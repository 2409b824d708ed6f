"""Test line-chunk deduplication against a sequential reference implementation."""

import random

import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tillwatch.llm import line_dedup
from tillwatch.llm.line_dedup import LineChunking, remove_repeated_chunks


def random_lines(rng: random.Random, count: int) -> list[str]:
    return [
        samples.random_text(rng, rng.choice([0, 3, 3, 3, 3, 8])) for _ in range(count)
    ]


def find_duplicate_window_lines(
    lines: list[str], min_lines: int, seen: set
) -> set[int]:
    non_empty_indices = [i for i, line in enumerate(lines) if line]
    duplicate_indices, first_stops = set(), {}
    for start, last in zip(non_empty_indices, non_empty_indices[min_lines - 1 :]):
        window = tuple(lines[start : last + 1])
        if window in seen or first_stops.setdefault(window, last + 1) <= start:
            duplicate_indices.update(range(start, last + 1))
    seen.update(first_stops)
    return duplicate_indices


def dedup_sequentially(spark, rows: list[tuple], chunking: LineChunking) -> list[tuple]:
    lines = samples.make_documents_df(spark, rows).selectExpr(
        "explode(split(text, chr(10))) AS line"
    )
    line_hashes = dict(lines.selectExpr("line", "xxhash64(line)").collect())
    seen_chunks = set()
    seen_windows = set()
    results = []
    min_lines = chunking.min_lines
    for doc_id, text in sorted(rows):
        lines, start, last_candidate = text.split("\n"), 0, 0
        duplicate_indices = find_duplicate_window_lines(lines, min_lines, seen_windows)
        for stop in range(1, len(lines) + 1):
            rolling_hash = 0
            for line in lines[max(stop - chunking.window, 0) : stop]:
                rolling_hash = (
                    (rolling_hash << 1 | rolling_hash >> 63) ^ line_hashes[line]
                ) % 2**64
            is_boundary_candidate = rolling_hash % chunking.divisor == 0
            if (
                stop == len(lines)
                or is_boundary_candidate
                and last_candidate + min_lines <= stop <= len(lines) - min_lines
            ):
                chunk = tuple(lines[start:stop])
                if chunk in seen_chunks and sum(map(bool, chunk)) >= min_lines:
                    duplicate_indices.update(range(start, stop))
                seen_chunks.add(chunk)
                start = stop
            last_candidate = stop if is_boundary_candidate else last_candidate
        remaining_lines = [
            line for i, line in enumerate(lines) if i not in duplicate_indices
        ]
        results.append(
            (doc_id, "\n".join(remaining_lines), len(lines) - len(remaining_lines))
        )
    return results


@pytest.fixture(scope="module")
def shifted_blocks() -> list[tuple]:
    rng = random.Random(3)
    block = random_lines(rng, 40)
    long_block = random_lines(rng, 10_000)
    texts = [
        random_lines(rng, n % 7) + block + random_lines(rng, n % 3) for n in range(300)
    ]
    return list(
        enumerate(
            map(
                "\n".join,
                [*texts, texts[5], long_block + long_block, [""] * 9, [""] * 9],
            )
        )
    )


@pytest.mark.parametrize("chunking", [LineChunking(), LineChunking(3, 4, 3)])
@pytest.mark.usefixtures("as_if_huge")
def test_removes_later_duplicates_at_any_offset(spark, shifted_blocks, chunking):
    deduplicated_df = remove_repeated_chunks(
        samples.make_documents_df(spark, shifted_blocks), chunking
    )
    actual = sorted(
        deduplicated_df.select("doc_id", "text", "n_removed_lines").collect()
    )
    assert_same_rows(actual, dedup_sequentially(spark, shifted_blocks, chunking))
    assert actual[0].n_removed_lines == 0
    assert all(row.n_removed_lines >= 15 for row in actual[1:301])


@pytest.mark.parametrize("line_end", ["\n", "\n \n"])
def test_removes_entire_multiline_duplicate_block_between_unique_lines(spark, line_end):
    rng, rows, expected = random.Random(5), [], []
    for length in range(1, 13):
        block = line_end.join(samples.random_text(rng, 4) for _ in range(length)).split(
            "\n"
        )
        for copy_index in range(12):
            before, after = (
                [samples.random_text(rng, 4) for _ in range(n)]
                for n in divmod(copy_index, 3)
            )
            is_removed = copy_index > 0 and length > 1
            remaining_lines = before + after if is_removed else before + block + after
            spans = [(len(before), len(before + block))] if is_removed else []
            expected.append(
                (len(rows), "\n".join(remaining_lines), spans, len(block) * is_removed)
            )
            rows.append((len(rows), "\n".join(before + block + after)))
    assert (
        sorted(remove_repeated_chunks(samples.make_documents_df(spark, rows)).collect())
        == expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_highly_repeated_pattern_keeps_only_first_lines(spark):
    cases = []
    for pattern, first_lines in [
        ("a", "aa"),
        ("b", "bb"),
        ("cd", "cd"),
        ("ef", "ef"),
        ("ghi", "ghi"),
    ]:
        header_a, footer_a, header_b, footer_b = (
            f"neighbour {n} of {pattern}" for n in range(4)
        )
        cases += [
            ([header_a, *pattern * 501, footer_a], [header_a, *first_lines, footer_a]),
            ([header_b, *(pattern * 300)[1:], footer_b], [header_b, footer_b]),
            (pattern * 200, []),
        ]
    cases += [("x" * 1000, "xx"), ("yyy", "yyy"), ("zzzz", "zz")]
    docs = samples.make_documents_df(
        spark, enumerate("\n".join(lines) for lines, _ in cases)
    )
    actual_df = remove_repeated_chunks(docs).select("doc_id", "text")
    assert_same_rows(
        actual_df, enumerate("\n".join(expected_lines) for _, expected_lines in cases)
    )


def test_hash_collisions_do_not_remove_distinct_chunks(
    spark, shifted_blocks, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_CHUNK_HASH", "xxhash64(chunk) % 2")
    deduplicated_df = remove_repeated_chunks(
        samples.make_documents_df(spark, shifted_blocks[:20])
    )
    expected = dedup_sequentially(spark, shifted_blocks[:20], LineChunking())
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "n_removed_lines"), expected
    )


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    unchanged_rows = list(enumerate(samples.EDGE_CASE_TEXTS * 2, 10))
    rows = [*unchanged_rows, (None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (1, "c\nd")]
    deduplicated_df = remove_repeated_chunks(
        samples.with_conflicting_columns(samples.make_documents_df(spark, rows))
    )
    expected = [*unchanged_rows, (None, ""), (1, "a\nb"), (1, ""), (1, "c\nd")]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    samples.assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(samples.make_documents_df(spark, [])).isEmpty()
