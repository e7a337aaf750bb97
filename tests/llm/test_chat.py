"""Test perspective rotation against a pure-Python reference. All chat turns are synthetic."""

from collections import defaultdict

import pytest

from gleanery.llm.chat import rotate_perspectives
from gleanery.llm.queries import chat_perspectives
from tests.llm.tables import read
from tests.support import make_df, sort_rows, recorded_plans, collect_sorted_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, author string, text string"


def render(messages: list[tuple], perspective: str) -> tuple[str, list]:
    text, loss_mask = "", []
    for _, speaker, content in messages:
        roles = {"system": "system", perspective: "assistant"}
        text += f"<|im_start|>{roles.get(speaker, 'user name=' + speaker.replace(' ', '_'))}\n"
        start = len(text)
        text += content.replace("<|im_", "<| im_") + "<|im_end|>\n"
        loss_mask += [{"start": start, "end": len(text) - 1}] * (speaker == perspective)
    return text, loss_mask


def test_chat_perspectives_match_reference_without_python_on_executors(
    spark, corpus_dir
):
    conversations = defaultdict(set)
    turns = read(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, turn, role, text in turns:
        conversations[conv_id].add((turn, role or "unknown", text or ""))
    expected = [
        (conv_id, speaker, *render(sort_rows(messages), speaker))
        for conv_id, messages in conversations.items()
        for speaker in {speaker for _, speaker, _ in messages} - {"system"}
    ]
    with recorded_plans(spark) as plans:
        result_df = chat_perspectives(spark, corpus_dir)
        actual = collect_sorted_rows(
            result_df.select("conv_id", "perspective", "text", "loss_mask")
        )
    assert actual == sort_rows(expected)
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "ExistingRDD")
    )


def test_produces_one_example_per_speaker(spark):
    turns = [
        (1, 0, "ann", "Tea?"),
        (1, 1, "bo", "Yes."),
        (1, 2, "cy", "No."),
        (1, 3, "bo", "Two."),
    ]
    rotated_df = rotate_perspectives(make_df(spark, TURNS_SCHEMA, turns), "author")
    examples = rotated_df.sort("perspective").collect()
    assert [example.perspective for example in examples] == ["ann", "bo", "cy"]
    bo_example = examples[1]
    assert [message[:2] for message in bo_example.messages] == [
        ("user", "ann"),
        ("assistant", None),
        ("user", "cy"),
        ("assistant", None),
    ]
    assert [bo_example.text[start:end] for start, end in bo_example.loss_mask] == [
        "Yes.<|im_end|>",
        "Two.<|im_end|>",
    ]


def test_splits_long_conversations_with_each_message_in_one_loss_mask(spark):
    turn_numbers = [*range(100), *[3] * 200, *[None] * 200]
    turns = [(1, turn, f"p{n % 3}", f"m{n}") for n, turn in enumerate(turn_numbers)]
    examples = rotate_perspectives(
        make_df(spark, TURNS_SCHEMA, turns * 2), "author", 16
    ).collect()
    targets = [
        example.text[start:end]
        for example in examples
        for start, end in example.loss_mask
    ]
    assert sorted(targets) == sorted(f"{turn[3]}<|im_end|>" for turn in turns)
    assert max(len(example.messages) for example in examples) <= 32


@pytest.mark.parametrize("size", [4, 14])
def test_splitting_depends_on_turn_order_not_turn_numbers(spark, size):
    sparse_turns = [
        None,
        -(2**63),
        -(2**40),
        -1,
        0,
        1,
        511,
        512,
        2**16 - 1,
        2**16,
        2**32,
        2**32 + 5,
    ]
    turn_numbers_by_conv = {
        1: [*sparse_turns, 2**50, 2**63 - 1],
        None: range(14),
        3: range(0, 14_000, 1000),
    }
    turns = [
        (conv_id, turn, "ann", f"m{n}")
        for conv_id, turn_numbers in turn_numbers_by_conv.items()
        for n, turn in enumerate(turn_numbers)
    ]
    rotated_df = rotate_perspectives(
        make_df(spark, TURNS_SCHEMA, turns * 2), "author", size
    )
    expected = [
        (conv_id, part, [f"m{n}" for n in range(14)[start : start + size]])
        for conv_id in turn_numbers_by_conv
        for part, start in enumerate(range(0, 14, size))
    ]
    assert collect_sorted_rows(
        rotated_df.select("conv_id", "part", "messages.content")
    ) == sort_rows(expected)
