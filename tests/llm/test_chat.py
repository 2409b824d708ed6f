"""Round-trip tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import samples
from tillwatch.llm import queries
from tillwatch.llm.chat import audit_conversations, format_conversations
from tillwatch.llm.chat_template import ChatSyntaxError, ChatTemplate

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# In this template, the end of a turn's text can overlap with the closing delimiter.
OVERLAPPING_TEMPLATE = ChatTemplate(
    "^", {"user": ("<u>", "||"), "assistant": ("<a>", "||")}, ("{", "}", "||")
)

FRAGMENTS = ["<s>", "</s>", "[INST]", "[/INST]", "[TEXT]", "[/", "&#91;", "&#38;", "&"]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "|", "<u", ">", "é", "\n", "{"])
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([ChatTemplate(), OVERLAPPING_TEMPLATE]),
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    ),
)
def test_arbitrary_turns_round_trip(template, turns):
    rendered = template.begin + "".join(template.render(*turn)[0] for turn in turns)
    assert [(turn.role, turn.text) for turn in template.parse(rendered)] == turns


def test_only_conflicting_content_is_escaped():
    render = ChatTemplate().render
    assert render("user", "a[0] < b & c")[0] == "[INST]a[0] < b & c[/INST]"
    assert render("user", "[x] </s>")[0] == "[INST][x] &#60;/s>[/INST]"
    assert render("user", "&#60; &")[0] == "[INST]&#38;#60; &[/INST]"


@pytest.mark.parametrize(
    "text", ["[INST]a[/INST]", "<s>a", "<s>[INST]a", "<s>[INST]a</s>"]
)
def test_parser_rejects_invalid_syntax(text):
    with pytest.raises(ChatSyntaxError):
        ChatTemplate().parse(text)


def test_ambiguous_template_is_rejected():
    with pytest.raises(ValueError, match="begin another"):
        ChatTemplate(begin="[")


def test_loss_mask_covers_only_assistant_text(spark):
    turns = [(1, 1, "assistant", "😀 </s>"), (1, 0, "user", "Hi"), (1, 2, "tool", "42")]
    [row] = format_conversations(spark.createDataFrame(turns, SCHEMA)).collect()
    assert (
        row.formatted
        == "<s>[INST]Hi[/INST][ANSWER]😀 &#60;/s></s>[ROLE]tool[TEXT]42[/ROLE]"
    )
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "😀 &#60;/s>"
    ]
    assert (row.n_turns, row.n_escaped_turns) == (3, 1)


@pytest.mark.parametrize("part_chars", [40, 1_000_000])
def test_edge_case_conversations_round_trip_for_any_part_size(spark, part_chars):
    texts = [*samples.EDGE_CASE_TEXTS, "<s>" * 10**5]
    ordered_turns = {
        1: [
            (0, "user", None),
            (0, "user", None),
            (1, None, "x"),
            (None, "assistant", "[INST]"),
        ],
        2: [(turn, "assistant", text) for turn, text in enumerate(texts)],
        None: [(5, "assistant", "a"), (5, "assistant", "b"), (5, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    turns_df = samples.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    expected = []
    for conv_id, conv_turns in ordered_turns.items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(
            text or "" for _, role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    audit_df = audit_conversations(
        format_conversations(turns_df, part_chars=part_chars)
    )
    assert_same_rows(audit_df.drop("formatted_chars"), expected)


def test_sliced_sort_of_large_conversation_matches_single_task_result(
    spark, request, capsys
):
    roles = ["user", "assistant", None]
    rows = [(None, n // 2 or None, roles[n % 3], f"{n} </s>") for n in range(900)] * 2
    rows += [(n // 3, n % 3, roles[n % 3], "short") for n in range(300)]
    turns_df = samples.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    single_task_rows = format_conversations(turns_df, part_chars=500).collect()

    request.getfixturevalue("as_if_huge")
    sliced_df = format_conversations(turns_df, part_chars=500)
    assert_same_rows(sliced_df, single_task_rows)
    sliced_df.explain()
    assert re.search(r"windowspecdefinition\(.*_slice", capsys.readouterr().out)


def test_typical_conversations_require_one_shuffle(spark, small_dir, capsys):
    turns_df = queries.read(spark, small_dir, "conversations")
    audit_conversations(format_conversations(turns_df)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(spark.createDataFrame([], SCHEMA))
    ).isEmpty()
