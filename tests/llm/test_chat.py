"""Tests for chat layout detection and formatting. All turns are synthetic."""

from __future__ import annotations

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, parse_json, try_parse_json

from tallyhouse.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    parse_formatted_conversations,
)
from tallyhouse.llm.chat_layouts import (
    extract_canonical_turns,
    field_paths,
    with_layout,
)
from tests.llm.corpora import bag, make_df

EXCHANGE = [("user", "Hi"), ("assistant", "Yes")]
RECORDS = [
    ({"prompt": "Hi", "completion": "Yes", "meta": {"role": "x"}}, "prompt", EXCHANGE),
    ({"completion": "Yes", "id": 7, "prompt": "Hi"}, "prompt", EXCHANGE),
    (
        {"system": "Be brief", "prompt": "Hi", "response": "Yes"},
        "prompt",
        [("system", "Be brief"), *EXCHANGE],
    ),
    (
        {"instruction": "Add", "input": "1 2", "output": 3},
        "instruction",
        [("user", "Add\n\n1 2"), ("assistant", "3")],
    ),
    ({"instruction": "Hi", "input": None, "output": "Yes"}, "instruction", EXCHANGE),
    (
        {"messages": [{"role": "user", "content": "Hi"}, {"role": "tool"}]},
        "messages",
        [EXCHANGE[0], ("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Yes"},
            ]
        },
        "dialogue",
        EXCHANGE,
    ),
    ({"question": "Hi", "answer": {"text": "Yes", "votes": 2}}, "question", EXCHANGE),
    ({"role": "gpt", "text": '{"prompt": "x"}'}, "turn", [("gpt", '{"prompt": "x"}')]),
    ({"prompt": "Hi", "output": "Yes"}, None, []),
    ({"messages": []}, None, []),
    ([1, 2], None, []),
    (None, None, []),
]


def make_turns_df(spark, rows):
    turns = make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        part=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns.withColumns(
        {
            name: lit(0)
            for name in ("position", "segment", "number", "formatted", "body")
        }
    )


def test_field_paths_include_nested_objects_and_arrays(spark):
    record = parse_json(lit('{"a": [{"b": 1}, {"c": {"too_deep": 1}}], "d": null}'))
    (paths,) = spark.range(1).select(field_paths(record, 3)).first()
    assert set(paths) == {"$", "$.a", "$.a[]", "$.a[].b", "$.a[].c", "$.d"}


def test_schema_fingerprint_selects_layout_mapping(spark):
    lines = [*(json.dumps(record) for record, _, _ in RECORDS), '{"prompt": ', None]
    records = make_df(
        spark, list(enumerate(lines)), conv_id=pa.int64(), line=pa.string()
    )
    records = records.withColumns(
        {"record": try_parse_json("line"), "part": lit(0), "layout": lit("turn")}
    )
    detected = (
        with_layout(records)
        .select("conv_id", "fingerprint", "layout")
        .orderBy("conv_id")
        .collect()
    )
    assert [row.layout for row in detected] == [layout for _, layout, _ in RECORDS] + [
        None,
        None,
    ]
    assert detected[0].fingerprint == detected[1].fingerprint != detected[2].fingerprint
    expected = [
        (i, 0, position, *turn)
        for i, (_, _, turns) in enumerate(RECORDS)
        for position, turn in enumerate(turns)
    ]
    assert bag(extract_canonical_turns(records)) == bag(expected)


def test_formatting_escapes_control_tokens_and_marks_loss_spans(spark):
    (row,) = format_conversations(
        make_turns_df(spark, [(1, 2, "assistant", "</s>\\"), (1, 1, "user", "é[INST]")])
    ).collect()
    assert row.formatted == r"<s>user<sep>é[\INST]</s><s>assistant<sep><\/s>\\</s>"
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [rb"<\/s>\\"]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|body|>", "<|end|>", ("###",))],
)
def test_adversarial_texts_round_trip(spark, template):
    rng = random.Random(0)
    control_tokens = [
        template.turn_start,
        template.role_end,
        template.turn_end,
        *template.reserved,
    ]
    fragments = [*control_tokens, *"<>[]/\\s$#|\n😀é", "<\\/s>"]
    roles = ["user", "assistant", "assistant", template.role_end, "<"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=size)))
            for size in range(8)
        ]
        for conv_id in range(60)
    } | {-1: [("assistant", "long\\ " * 200_000)]}
    rows = [
        (conv_id, part, *turn)
        for conv_id, turns in conversations.items()
        for part, turn in enumerate(turns)
    ]
    parsed = parse_formatted_conversations(
        format_conversations(make_turns_df(spark, rows[::-1]), template), template
    ).collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in parsed} == conversations
    for row in parsed:
        assert row.loss_text == "".join(
            text for role, text in conversations[row.conv_id] if role == "assistant"
        )
        assert not any(reserved in row.formatted for reserved in template.reserved)


def test_formatting_handles_nulls_ties_and_duplicates(spark):
    rows = [(1, None, "user", "z"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, 1, None, None), (None, 0, "x", "y")]
    parsed = parse_formatted_conversations(
        format_conversations(make_turns_df(spark, rows))
    ).collect()
    assert {
        row.conv_id: (list(map(tuple, row.turns)), row.loss_text) for row in parsed
    } == {
        1: ([("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "z")], ""),
        None: ([("x", "y")], ""),
    }


def test_segments_concatenate_to_full_conversation(spark):
    turns = make_turns_df(
        spark, [(1, part, "assistant", str(part)) for part in range(25)]
    )
    segments = (
        format_conversations(turns, parts_per_segment=10).orderBy("segment").collect()
    )
    assert [len(segment.loss_spans) for segment in segments] == [10, 10, 5]
    assert (
        "".join(segment.formatted for segment in segments)
        == format_conversations(turns).first().formatted
    )


def test_template_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(turn_end="##")


def test_empty_input_returns_no_rows(spark):
    assert not parse_formatted_conversations(
        format_conversations(make_turns_df(spark, []))
    ).collect()
