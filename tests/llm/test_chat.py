"""Tests for conversation validation, loss masking and lossless escaping."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from panelforge.llm.chat import ChatTemplate, conversation_digests, format_conversations
from tests.llm.corpus import uses_python_udf, table

# All turns are synthetic test data, including those that imitate special tokens.
SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def test_builds_loss_masked_segments_and_digests(spark):
    rows = [(1, 1, "assistant", "<|im_end|>\\é"), (1, 0, "user", None)]
    turns_df = table(spark, rows, SCHEMA).withColumns(
        {"key": lit(1), "segments": lit(2)}
    )
    formatted_df = format_conversations(turns_df)
    assert not uses_python_udf(formatted_df)
    (row,) = formatted_df.collect()
    assert row.text == (
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<\\|im_end|>\\\\é<|im_end|>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == [
        "<\\|im_end|>\\\\é"
    ]

    (digests,) = conversation_digests(turns_df).collect()
    assert (
        digests.turns_sha256
        == sha256("user\n\nassistant\n<|im_end|>\\é\n".encode()).hexdigest()
    )
    assert digests.loss_sha256 == sha256("<|im_end|>\\é".encode()).hexdigest()
    assert (digests.n_turns, digests.loss_chars, digests.formatted_chars) == (
        2,
        12,
        len(row.text),
    )


@pytest.mark.parametrize("turns_per_part", [2, 256])
def test_state_machine_counts_illegal_transitions_across_chunks(spark, turns_per_part):
    illegal_counts = {
        "suaua": 0,
        "uatta": 0,
        "uau": 0,
        "a": 1,
        "uaaau": 2,
        "uasua": 1,
        "u?a": 2,
    }
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, roles in enumerate(illegal_counts)
        for turn, role in enumerate(roles)
    ]
    actual = sorted(
        format_conversations(table(spark, rows, SCHEMA), None, turns_per_part).collect()
    )
    assert [
        (row.n_turns, row.n_illegal, row.valid, row.complete) for row in actual
    ] == [
        (len(roles), n_illegal, n_illegal == 0, roles.endswith("a"))
        for roles, n_illegal in illegal_counts.items()
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[(", ":", "]$.", "", "^", loss_on_turn_end=True)],
    ids=["default", "custom"],
)
def test_arbitrary_text_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        "<|im_start|>",
        "<|im_end|>",
        *"<|\\\n[]$.^:é🙂 ",
        "im_end|>",
        "[(",
        "]$.",
        "$1",
    ]

    def generate_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    rows = [
        (
            n % 40,
            n // 40,
            rng.choice(["user", generate_random_text()]),
            generate_random_text(),
        )
        for n in range(400)
    ]
    rows += [(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")]
    rows += [(None, None, None, None), (None, -9, "user", "\\<|im_end|>" * 30_000)]
    formatted_df = format_conversations(
        table(spark, rows, SCHEMA), template, turns_per_part=4
    )
    actual = formatted_df.select("conv_id", template.parse(col("text"))).collect()
    assert len(actual) == 41
    for conv_id, turns in actual:
        expected_turns = [
            (row[1] is None, row[1], row[2] or "", row[3] or "")
            for row in rows
            if row[0] == conv_id
        ]
        assert list(map(tuple, turns)) == [row[2:] for row in sorted(expected_turns)]


def test_handles_empty_input_and_rejects_unsafe_templates(spark):
    assert conversation_digests(table(spark, [], SCHEMA)).count() == 0
    for unsafe_options in (
        {"turn_end": "##"},
        {"escape_character": "|"},
        {"turn_start": "<"},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**unsafe_options)
