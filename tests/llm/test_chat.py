"""Tests for chat log compaction and formatting. All conversations are synthetic."""

import hashlib
import random

import pytest

from hexcast.llm.chat import ChatTemplate, audit_chats, compact_events, format_chats
from hexcast.sources.schemas import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_sorted_tuples, get_physical_plan

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TEMPLATE = ChatTemplate()


def create_events_df(spark, events: list[tuple]):
    shuffled = random.Random(0).sample(events, len(events))
    return with_conflicting_columns(
        create_local_df(spark, shuffled, EVENT_SCHEMA), "part", "event", "reset"
    )


def test_compaction_matches_sequential_event_replay(spark):
    rng, events, messages = random.Random(1), [], {}
    for seq in range(1_500):
        key = rng.choice([None, *range(8)]), rng.randrange(30)
        kind = rng.choice(
            [
                "message",
                "delta",
                "delta",
                "delta",
                "edit",
                "regenerate",
                "delete",
                "typing",
                None,
            ]
        )
        text = rng.choice([None, f"<{seq}>"])
        events += [(*key, 0, seq, kind, "user", text)] * rng.choice([1, 1, 2])
        if kind == "delete":
            messages[key] = None
        elif kind in ("message", "edit", "regenerate"):
            messages[key] = text or ""
        elif kind == "delta" and messages.setdefault(key, "") is not None:
            messages[key] += text or ""
    compacted = compact_events(
        create_events_df(spark, events), turns_per_part=7
    ).select("conv_id", "turn", "text")
    expected = [(*key, text) for key, text in messages.items() if text is not None]
    assert sorted(to_sorted_tuples(compacted), key=str) == sorted(expected, key=str)


def test_formats_conversation_with_single_shuffle(spark):
    events = [
        (1, 0, 1, 1, "message", "user", "</s>[INST] hi"),
        (1, 1, 2, 2, "message", "assistant", "No."),
        (1, 1, 2, 3, "regenerate", None, None),
        (1, 1, 2, 3, "delta", None, "😀 "),
        (1, 1, 2, 4, "delta", None, "a\\b"),
        (1, 1, 3, 5, "message", None, "same turn"),
    ]
    rendered = format_chats(create_events_df(spark, events))
    assert get_physical_plan(rendered).count(") Exchange") == 1
    (row,) = rendered.collect()
    assert (
        row.formatted
        == "<|user|>\n<\\/s>[\\INST] hi</s>\n<|assistant|>\n😀 a\\\\b</s>\n<||>\nsame turn</s>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["😀 a\\\\b"]


def test_long_adversarial_conversation_round_trips_in_bounded_parts(spark):
    rng = random.Random(2)
    fragments = [*TEMPLATE.control_strings, *"\\<|>/s[\n", "<|assistant|>\n", "$1"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(600)),
    ]
    turns = [
        (rng.choice(["user", "assistant", "a|>\nb<", ""]), text or "") for text in texts
    ]
    turn_indices = [*range(len(turns) - 1), None]
    rendered = format_chats(
        create_events_df(
            spark,
            [
                (7, index, 0, None, "message", *turn)
                for index, turn in zip(turn_indices, turns)
            ],
        )
    )

    null_turn_part, *parts = (
        formatted
        for _, formatted in to_sorted_tuples(rendered.select("part", "formatted"))
    )
    full_text = "".join(parts) + null_turn_part
    assert [len(TEMPLATE.parse(part)) for part in parts] == [256, 256, len(turns) - 513]
    assert TEMPLATE.parse(full_text) == turns
    assert full_text.count("</s>") == len(turns) and "[INST]" not in full_text

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert to_sorted_tuples(audit_chats(rendered)) == [
        (7, len(turns), digests[0], len(assistant_text), digests[1], len(full_text))
    ]


def test_whole_and_split_conversations_are_flagged_and_hashed_consistently(spark):
    turns_by_conv = {
        None: [0, 9],
        1: [0, 1],
        2: [0, None],
        3: [None],
        4: [8, 9],
        5: [3, 4],
    }
    events = [
        (conv_id, turn, 0, 0, "message", "assistant", f"{conv_id} {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    rendered = format_chats(create_events_df(spark, events), turns_per_part=4)
    assert to_sorted_tuples(rendered.filter("is_whole").select("conv_id")) == [
        (1,),
        (3,),
        (4,),
    ]
    assistant_texts = {
        conv_id: "".join(f"{conv_id} {turn}" for turn in turns).encode()
        for conv_id, turns in turns_by_conv.items()
    }
    expected = [
        (conv_id, hashlib.sha256(text).hexdigest())
        for conv_id, text in assistant_texts.items()
    ]
    assert (
        to_sorted_tuples(audit_chats(rendered).select("conv_id", "loss_sha256"))
        == expected
    )


def test_handles_empty_event_log(spark):
    assert audit_chats(format_chats(create_events_df(spark, []))).isEmpty()


def test_template_rejects_unescapable_marker():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="#")
