"""Test that results are unaffected by mid-task failures and input repartitioning."""

import pytest

from tests.llm import samples
from tests.test_recovery import inject_task_failure
from tillwatch.llm import chat, line_dedup, mixing, sharding
from tillwatch.llm.jaccard_join import JaccardJoin
from tillwatch.llm.passage_dedup import PassageDedup

OPERATORS = {
    "chats": chat.format_conversations,
    "mix": lambda docs: mixing.mix_sources(docs, mixing.compute_source_rates(docs)),
    "groups": JaccardJoin().groups,
    "passages": PassageDedup().apply,
    "lines": line_dedup.remove_repeated_chunks,
    "shards": lambda docs: sharding.assign_shards(docs, 3),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.usefixtures("as_if_huge")
def test_task_retries_produce_same_rows(spark, name):
    # The synthetic documents also serve as the turns of three conversations.
    docs = samples.make_documents_df(
        spark, samples.make_corpus_with_duplicates(0)
    ).selectExpr(
        "doc_id",
        "replace(text, 'a ', chr(10)) AS text",
        "string(pmod(doc_id, 3)) AS source",
        "pmod(doc_id, 3) AS conv_id",
        "doc_id AS turn",
        "'assistant' AS role",
    )
    baseline, retried = (
        OPERATORS[name](df).collect() for df in (docs, inject_task_failure(docs))
    )
    assert baseline and sorted(map(repr, retried)) == sorted(map(repr, baseline))
