"""End-to-end tests that chain the corpus CLI commands."""

import shlex
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from tests.llm import brute_force
from tillwatch.llm.cli import main


@pytest.fixture
def command(spark, small_dir, tmp_path):
    """Run a CLI command and return its output rows. "@" expands to ``small_dir``, "~" to ``tmp_path``."""

    def run(command_line: str) -> list:
        argv = shlex.split(
            command_line.translate({ord("@"): small_dir, ord("~"): str(tmp_path)})
        )
        main(argv)
        return spark.read.parquet(argv[2]).collect()

    return run


def test_pipeline_from_raw_documents_to_token_shards(command):
    filtered = command(
        "filter-quality @/documents.parquet ~/good --labels @/labels.parquet"
    )
    deduplicated = command("dedup-documents ~/good ~/distinct --threshold 0.7")
    groups = brute_force.jaccard_groups(
        [(row.doc_id, row.text) for row in filtered], 5, "0.7"
    )
    assert {row.doc_id for row in deduplicated} == {group[2] for group in groups}

    texts = {row.doc_id: row.text for row in command("dedup-lines ~/distinct ~/lines")}
    [(source, _)] = Counter(row.source for row in deduplicated).most_common(1)
    mixed = command(f"""mix ~/lines ~/mixed --weights '{{"{source}": 1}}'""")
    assert {row.source for row in mixed} == {source}

    command("tokenize ~/mixed ~/tokens")
    sharded = command("shard ~/tokens ~/shards --shards 3")
    assert len(sharded) == len(mixed) and {row.shard for row in sharded} == {0, 1, 2}
    decode = brute_force.published_tokenizer().decode
    assert all(decode(row.token_ids) == texts[row.doc_id] for row in sharded)
    restored = command("detokenize ~/shards ~/restored")
    assert len(restored) == len(mixed) and all(
        row.text == texts[row.doc_id] for row in restored
    )


def test_dedup_passages_fingerprint_and_nearest_respect_options(command):
    deduplicated = command("dedup-passages @/documents.parquet ~/cut --min-bytes 300")
    assert (
        min(stop - start for row in deduplicated for start, stop in row.removed_spans)
        >= 300
    )
    assert {
        len(row.fingerprint) for row in command("fingerprint ~/cut ~/marks --bits 2")
    } == {4}
    neighbours = command(
        "nearest @/embeddings.parquet ~/hits --queries @/embeddings.parquet --k 2"
    )
    assert {row.rank for row in neighbours} == {1, 2}


def test_existing_output_directory_is_not_overwritten(command):
    assert command("format-chats @/conversations.parquet ~/chats")[
        0
    ].formatted.startswith("<s>")
    with pytest.raises(AnalysisException, match="already exists"):
        command("format-chats @/conversations.parquet ~/chats")
