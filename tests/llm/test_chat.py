"""Test chat layouts against hand-written expected turns, and templates with round trips. All chats are synthetic."""

import json
import random

import pytest

from dunlake.llm.chat_layouts import (
    LAYOUTS,
    Turn,
    field_paths,
    schema_fingerprint,
    with_turns,
)
from dunlake.llm.chat_template import ChatTemplate
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples

EXCHANGE = [("user", "Q"), ("assistant", "A")]
TURNS_SCHEMA = "n int, turns array<struct<role: string, text: string>>"

RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Q"}, {"text": "?"}]},
                {"role": None, "content": None},
            ]
        },
        "messages",
        [("user", "Q?"), ("", "")],
    ),
    (
        {
            "system": "S",
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "tool", "value": 7},
            ],
        },
        "speakers",
        [("system", "S"), ("user", "Q"), ("tool", "7")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "parts",
        [("assistant", "A")],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "meta": {"tags": [1]}},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "X", "output": None},
        "instruction",
        [("user", "Q\n\nX"), ("assistant", "")],
    ),
    ({"instruction": "Q", "response": "A"}, "instruction_context", EXCHANGE),
    ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
    ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
    (
        {"prompt": EDGE_CASE_TEXTS[-1], "completion": "😀\x00"},
        "prompt",
        [("user", EDGE_CASE_TEXTS[-1]), ("assistant", "😀\x00")],
    ),
    ({"prompt": "Q"}, None, None),
    ({"messages": []}, None, None),
]


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def test_normalizes_layouts_to_canonical_turns(spark):
    texts = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        "{broken",
        "[1]",
        "[" * 5_000,
    ]
    converted = with_turns(
        with_conflicting_columns(frame(spark, "n int, record string", enumerate(texts)))
    )
    actual = collect_sorted_tuples(
        converted, "n", "layout", "turns", "schema_fingerprint", "row"
    )
    assert [(row[1], to_role_text_pairs(row[2])) for row in actual] == [
        record[1:] for record in RECORDS
    ] + [(None, None)] * 5
    assert [row[3] is None for row in actual] == [False] * len(RECORDS) + [True] * 5
    assert {row[4] for row in actual} == {"extra"}


def test_schema_fingerprint_depends_only_on_field_paths():
    paths = field_paths(
        {"id": 1, "chat": {"turns": [{"who": "a"}, {"who": "b", "says": ["x"]}]}}
    )
    assert paths == {"id", "chat.turns[].who", "chat.turns[].says[]"}
    equivalent_paths = field_paths(
        {"chat": {"turns": [{"says": [], "who": None}]}, "id": "other"}
    )
    assert (
        schema_fingerprint(paths)
        == schema_fingerprint(equivalent_paths)
        != schema_fingerprint(paths - {"id"})
    )


def test_schema_fingerprint_can_be_pinned_to_custom_layout(spark):
    record = {"prompt": "Q", "completion": "draft", "review": {"better": "A"}}
    layouts = {
        **LAYOUTS,
        "reviewed": [Turn("user", "prompt"), Turn("assistant", "review.better")],
    }
    df = frame(spark, "record string, turns int", [(json.dumps(record), 0)])
    converted = with_turns(
        df, layouts, {schema_fingerprint(field_paths(record)): "reviewed"}
    )
    assert to_role_text_pairs(converted.first().turns) == EXCHANGE


def test_template_produces_expected_text_and_loss_spans(spark):
    template = ChatTemplate()
    df = frame(
        spark, TURNS_SCHEMA, [(0, [("user", "</s>\\"), ("assistant", "é<|end|>")])]
    )
    formatted = df.select(template.render("turns").alias("text"))
    assert collect_sorted_tuples(
        formatted.select("text", template.loss_spans("text"))
    ) == [
        (
            r"<|turn|>user<|text|><\/s>\\<|end|><|turn|>assistant<|text|>é<\|end|><|end|>",
            [{"start": 59, "end": 68}],
        )
    ]


def test_escaping_prevents_turn_injection(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        "<|turn|>",
        "<|text|>",
        "<|end|>",
        "assistant",
        "</s>",
        "[INST]",
        "\\",
        "<",
        "|>",
        "\n",
        "$0",
        "😀",
        "",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n % 5)
        ]
        for n in range(400)
    ]
    chats += [[(None, None), *(("assistant", text) for text in EDGE_CASE_TEXTS)]]
    formatted = frame(spark, TURNS_SCHEMA, enumerate([*chats, None])).select(
        "n", template.render("turns").alias("text")
    )
    masked_col = template.masked_text("text", template.loss_spans("text"))
    *actual, null_row = collect_sorted_tuples(
        formatted.select("n", "text", template.parse("text"), masked_col)
    )

    assert null_row[1:] == (None, None, None)
    for chat, (_, text, turns, masked) in zip(chats, actual, strict=True):
        assert to_role_text_pairs(turns) == [
            (role or "", content or "") for role, content in chat
        ]
        assert masked == "".join(
            content or "" for role, content in chat if role == "assistant"
        )
        assert (
            text.count("<|turn|>") == text.count("<|end|>") == len(chat)
            and "</s>" not in text
        )


@pytest.mark.parametrize(
    "markers", [{"end": "\n"}, {"end": "<\\end>"}, {"end": "##"}, {"body": "<|turn|>"}]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)


def test_empty_input(spark):
    assert (
        collect_sorted_tuples(
            with_turns(frame(spark, "record string", [])).select(
                ChatTemplate().render("turns")
            )
        )
        == []
    )
