"""Test conversation formatting and round-trip parsing. All turns are synthetic."""

import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256

import pytest

from orderlake.llm import chat
from orderlake.llm.chat_template import (
    INSTRUCT_TEMPLATE,
    ChatTemplate,
    Role,
    TemplateParser,
)
from orderlake.llm.jobs import read_table
from orderlake.operators import sequences
from tests.helpers import get_executed_plan, collect_as_dict, collect_rows
from tests.llm.corpora import create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def compute_digests(spark, rows, *extra_cols, turns_per_part=256) -> Counter:
    formatted_df = chat.format_turns(create_df(spark, rows, TURNS_SCHEMA, *extra_cols))
    digests_df = chat.digest_conversations(
        chat.render_conversations(formatted_df, turns_per_part)
    )
    return collect_rows(digests_df.drop("formatted_chars", "n_faults"))


def expected_digest(conv_id, turns) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    answers = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, answers_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, answers)
    )
    return conv_id, len(turns), transcript_hash, len(answers), answers_hash


def test_renders_markers_escapes_and_loss_spans(spark):
    rows = [
        (1, 2, "assistant", "🌿</s>"),
        (1, 0, "system", "a[b]\\"),
        (1, 1, "user", "[\\INST]"),
    ]
    (rendered,) = chat.render_conversations(
        chat.format_turns(create_df(spark, rows, TURNS_SCHEMA))
    ).collect()
    assert (
        rendered.text == r"<s>[SYS]a[b]\[/SYS][INST][\\INST][/INST][ANSWER]🌿<\/s></s>"
    )
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == [
        r"🌿<\/s>"
    ]


def test_adversarial_text_and_roles_round_trip(spark):
    rng = random.Random(4)
    fragments = [*INSTRUCT_TEMPLATE.controls, *"<[\\/]>s\n$🌿", "/s>", "INST]", "\\\\"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    conversations = {
        conv_id: [
            (rng.choice([*INSTRUCT_TEMPLATE.roles, fuzz_text()]), fuzz_text())
            for _ in range(rng.randint(1, 9))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    expected = Counter(
        expected_digest(*conversation) for conversation in conversations.items()
    )
    assert compute_digests(spark, rows, turns_per_part=4) == expected


def test_state_machine_reports_each_fault_type(spark):
    cases = {
        "system user assistant tool tool assistant": [None] * 6,
        "assistant user assistant": ["bad_start", None, None],
        "user user assistant system": [None, "out_of_order", None, "out_of_order"],
        "user narrator assistant": [None, "unknown_role", "out_of_order"],
        "user assistant user": [None, None, "unfinished"],
    }
    rows = [
        (conv_id, i, role, "")
        for conv_id, roles in enumerate(cases)
        for i, role in enumerate(roles.split())
    ]
    actual = collect_rows(
        chat.format_turns(create_df(spark, rows, TURNS_SCHEMA)),
        "conv_id",
        "turn_no",
        "fault",
    )
    assert [fault for *_, fault in sorted(actual)] == sum(cases.values(), [])


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "word " * 400_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, None, None),
        (None, 1, "assistant", long_text),
    ]
    rows += [(2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    assert compute_digests(spark, rows, "state", "place", "turn_no") == Counter(
        [
            expected_digest(
                chat.NULL_ID_SENTINEL,
                [("", ""), ("assistant", long_text), ("user", "last")],
            ),
            expected_digest(2, [("user", "a"), ("user", "a"), ("user", "b")]),
        ]
    )
    assert not compute_digests(spark, [])


def test_validates_large_conversation_in_slices(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MIN_SLICE_ROWS", 50)
    rows = [
        (1, i, ("user", "assistant")[i % 2], str(i)) for i in range(2000) if i != 1001
    ]
    faults = collect_as_dict(
        chat.format_turns(create_df(spark, rows, TURNS_SCHEMA)), "turn_no", "fault"
    )
    assert faults == dict.fromkeys(range(1999)) | {1001: "out_of_order"}


def test_typical_conversations_require_one_shuffle(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    rendered_df = chat.render_conversations(chat.format_turns(turns_df))
    assert (
        get_executed_plan(chat.digest_conversations(rendered_df)).count("Exchange") == 1
    )


def test_custom_template_includes_end_marker_in_loss_spans(spark):
    human_role = Role("<|q|>", "<|end|>", ("bot",), may_start=True)
    bot_role = Role(
        "<|a|>", "<|end|>", ("human",), loss_on_text=True, loss_on_closing=True
    )
    fallback_markers = ("<|r|>", "<|t|>", "<|end|>")
    template = ChatTemplate(
        {"human": human_role, "bot": bot_role}, "<|go|>", fallback_markers
    )
    turns_df = create_df(
        spark, [(1, 0, "human", "hi"), (1, 1, "bot", "yo")], TURNS_SCHEMA
    )
    (rendered,) = chat.render_conversations(
        chat.format_turns(turns_df, template)
    ).collect()
    assert [rendered.text[start:end] for start, end in rendered.loss_spans] == [
        "yo",
        "<|end|>",
    ]
    assert list(TemplateParser(template).turns(rendered.text)) == [
        ("human", "hi"),
        ("bot", "yo"),
    ]


@pytest.mark.parametrize("beginning", ["<<SYS>>", "", "<\\s>", "[INST]"])
def test_rejects_ambiguous_templates(beginning):
    with pytest.raises(ValueError):
        replace(INSTRUCT_TEMPLATE, beginning=beginning)
