"""Test message resolution against sequential event replay, and transcript round trips. All turns are synthetic."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from cardlake.llm.chats import ChatTemplate, resolve_final_messages
from tests.building import create_df
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.planning import get_physical_plan

EVENT_DDL = "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string, text string"
CHATML = ChatTemplate("<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=())


def create_events_df(spark, events):
    return create_df(spark, EVENT_DDL, events)


def test_final_messages_match_sequential_replay(spark, chance):
    kinds = ["delta"] * 6 + ["start", "edit", "regenerate", "delete", "typing", None]
    events, state = [], {}
    for seq in range(3000):
        message_key = (
            chance.choice([1, 2, None]),
            chance.choice([None, *range(0, 400, 9)]),
            chance.randrange(2),
        )
        kind, role, text = map(
            chance.choice, (kinds, [None] * 9 + ["user", "bot"], [*"abé", None])
        )
        events.append((*message_key, seq, kind, role, text))
        if kind not in ("typing", None):
            old_role, old_text, is_deleted = state.get(message_key, ("", "", False))
            updated = (
                (old_text + (text or ""), is_deleted)
                if kind == "delta"
                else (text or "", kind == "delete")
            )
            state[message_key] = (role or old_role, *updated)
    delivered_events = chance.sample(events * 2, 2 * len(events))
    messages_df = resolve_final_messages(
        with_conflicting_columns(create_events_df(spark, delivered_events)).withColumn(
            "part", lit("mine")
        )
    )
    assert_rows(
        messages_df.drop("part"),
        [
            (*key, role, text)
            for key, (role, text, deleted) in state.items()
            if not deleted
        ],
    )


def test_tied_and_null_sequence_numbers(spark):
    events = [
        (None, "start", "a"),
        (None, "delta", "b"),
        (1, "delta", "z"),
        (1, "edit", "x"),
        (1, "delta", "y"),
    ]
    messages_df = resolve_final_messages(
        create_events_df(
            spark, [(1, 0, 0, seq, kind, None, text) for seq, kind, text in events]
        )
    )
    assert_rows(messages_df.select("role", "text"), [("", "xyz")])


def test_renders_transcript_and_loss_mask(spark):
    turns = [("user", "</s>[INST] hi"), ("assistant", "😀 <\\s>")]
    events_df = create_events_df(
        spark,
        [
            (7, turn, 0, turn, "start", role, text)
            for turn, (role, text) in enumerate(turns)
        ],
    )
    rendered_df = ChatTemplate().render(resolve_final_messages(events_df))
    expected_transcript = (
        "<s>user<|text|><\\/s>[\\INST] hi</s><s>assistant<|text|>😀 <\\\\s></s>"
    )
    assert get_physical_plan(rendered_df).count("Exchange") == 1
    assert_rows(rendered_df, [(7, 0, expected_transcript, [(54, 61)])])


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["default", "chatml"]
)
def test_arbitrary_text_round_trips(spark, chance, template):
    fragments = [
        "<",
        "s>",
        "</s>",
        "<s>",
        "\\",
        "[",
        "/INST]",
        "|text|>",
        "|im_end|>",
        "\n",
        "$1",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "</s><|im_sep|>", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "long </s> " * 50_000,
        *("".join(chance.choices(fragments, k=6)) for _ in range(600)),
    ]
    conversations = {
        conv_id: [(chance.choice(roles), text) for text in texts[i::3]]
        for i, conv_id in enumerate([4, 5, None])
    }
    events = [
        (conv_id, turn, 0, turn, "start", *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    rendered_df = template.render(
        resolve_final_messages(create_events_df(spark, events), turns_per_part=16)
    )

    def compute_digests(turns):
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        assistant_text = "".join(
            text or "" for role, text in turns if role == "assistant"
        )
        return (
            len(turns),
            sha256(full_text.encode()).hexdigest(),
            len(assistant_text),
            sha256(assistant_text.encode()).hexdigest(),
        )

    assert_rows(
        template.digest(rendered_df).drop("formatted_chars"),
        [
            (conv_id, *compute_digests(turns))
            for conv_id, turns in conversations.items()
        ],
    )
    assert (
        rendered_df.agg(F.max(size(template.parse(col("formatted"))))).first()[0] == 16
    )


def test_empty_event_log(spark):
    assert (
        ChatTemplate()
        .digest(
            ChatTemplate().render(resolve_final_messages(create_events_df(spark, [])))
        )
        .isEmpty()
    )


@pytest.mark.parametrize("reserved", ["#", "###", "<s", "<\\x>", "sys", "<s>"])
def test_rejects_ambiguous_control_tokens(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
