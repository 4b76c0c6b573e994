"""Tests for rebuilding messages from event logs and for reversible rendering. All turns are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratemill.llm.chat import (
    ChatTemplate,
    Message,
    turns_to_events,
    format_conversations,
    turn_to_page,
)
from cratemill.llm.queries import compute_conversation_digests, compute_chat_log_digests
from cratemill.sources.literals import create_small_dataframe
from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import assert_same_rows
from tests.support import settings as session_settings

EVENTS_SCHEMA = (
    "conv_id bigint, seq bigint, turn bigint, kind string, role string, text string"
)
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "<|say|>", "<|end|>\n", ("assistant", "")),
]

TEXT_FRAGMENTS = [
    "\\",
    "<",
    ">",
    "</turn>",
    "<turn>",
    "<text>",
    "turn>",
    "/",
    "<|end|>",
    "\n",
    "😀",
    "a",
]
adversarial_text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


def rebuild_conversations(spark, events):
    shuffled = random.Random(0).sample(events, len(events))
    events_df = with_clashing_columns(
        create_small_dataframe(spark, EVENTS_SCHEMA, shuffled).repartition(3)
    )
    conversations = {}
    for row in format_conversations(events_df).orderBy("page", "piece").collect():
        conversations.setdefault(row.conv_id, []).extend(ChatTemplate().parse(row.text))
    return conversations


@settings(deadline=None)
@given(
    st.sampled_from(TEMPLATES),
    st.lists(
        st.builds(
            Message,
            st.just("assistant") | adversarial_text_strategy,
            adversarial_text_strategy,
        )
    ),
)
def test_render_round_trips_and_spans_cover_only_trained_roles(template, messages):
    text, spans = template.render(messages)
    assert template.parse(text) == messages
    assert text.count(template.begin) == text.count(template.end) == len(messages)
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in messages if role in template.trained_roles
    ]


@pytest.mark.parametrize("end", ["###", ">", "<a\\b>", "<turn>", "<turn>x", "x<text>"])
def test_rejects_markers_vulnerable_to_injection(end):
    with pytest.raises(ValueError):
        ChatTemplate(end=end)


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    steps = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", "Go"),
        (1, "delta", None, " away"),
        (0, "edit", None, "Hello"),
        (1, "regenerate", None, None),
        (2, "message", "user", "Oops"),
        (1, "delta", None, "Ha"),
        (1, "delta", None, "Ha"),
        (2, "delete", None, None),
        (2, "delta", None, "too late"),
        (3, "message", "user", "Bye"),
        (3, "delete", None, None),
        (3, "edit", None, "Bye!"),
    ]
    events = [(1, seq, *step) for seq, step in enumerate(steps)]
    assert rebuild_conversations(spark, events * 2) == {
        1: [("user", "Hello"), ("assistant", "HaHa"), ("user", "Bye!")]
    }


def test_handles_edge_case_events(spark):
    events = [
        (None, None, None, "message", None, None),
        (None, 1, 5, "delta", "assistant", LONG_TEXT),
        (None, 2, -300, "message", "user", ""),
        (2, 1, 0, "delta", None, "b"),
        (2, 1, 0, "delta", None, "a"),
        (2, 1, 0, "message", "user", ">"),
        (2, None, 0, "delta", None, "!"),
        (2, None, 0, "delta", None, "!"),
        (3, 1, 0, None, "user", "no kind"),
        (3, 2, 0, "typing", "user", "unknown kind"),
    ]
    assert rebuild_conversations(spark, events) == {
        None: [("user", ""), ("assistant", LONG_TEXT), ("", "")],
        2: [("user", ">ab!!")],
    }
    assert rebuild_conversations(spark, []) == {}


def test_splits_large_conversation_into_rows_without_data_loss(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') role"
    turns_df = spark.range(3000).selectExpr(
        "bigint(NULL) conv_id", "id turn", role_expr, "string(id) text"
    )
    split_df = format_conversations(
        turns_to_events(turns_df), page_turns=100, piece_chars=500
    )
    unsplit_df = format_conversations(turns_to_events(turns_df), page_turns=10_000)
    assert unsplit_df.count() == 1 and split_df.filter("n_turns > 100").isEmpty()
    assert_same_rows(
        compute_conversation_digests(split_df), compute_conversation_digests(unsplit_df)
    )


def test_log_partitioned_by_page_is_not_reshuffled(spark):
    turns_df = spark.range(900).selectExpr(
        "id % 3 conv_id", "id turn", "'user' role", "'Hi' text"
    )
    formatted_df = format_conversations(
        turns_to_events(turns_df).repartition("conv_id", turn_to_page("turn"))
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_same_rows(formatted_df, format_conversations(turns_to_events(turns_df)))


@pytest.mark.parametrize("turns", [0, 30, 6000])
def test_chat_log_digests_match_formatted_conversation_digests(spark, turns):
    conv_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END conv_id"
    role_expr = "if(id % 2 = 0, 'user', 'assistant') role"
    events_df = turns_to_events(
        spark.range(turns).selectExpr(
            conv_id_expr, "id turn", role_expr, "string(id) text"
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        digests_df = compute_chat_log_digests(with_clashing_columns(events_df))
        assert_same_rows(
            digests_df, compute_conversation_digests(format_conversations(events_df))
        )
