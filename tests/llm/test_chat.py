"""Tests for chat formatting and its lossless round trip. All conversations are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.llm.chat import format_conversations, parse_conversations
from rowtide.llm.chat_audit import compute_conversation_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (2, "assistant", "Fine <|x"),
        (0, "user", "Hi 🙂"),
        (1, "assistant", "Hello"),
        (3, "user", "Bye"),
    ]
    [row] = format_conversations(
        spark.createDataFrame([(1, *turn) for turn in turns], TURNS_SCHEMA)
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_sep|>Fine <\\|x<|im_end|>\n"
        "<|im_start|>user\nBye<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Hello",
        "Fine <\\|x",
    ]


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = Random(2)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        *"<|\\>\n$1%+ ",
        "assistant",
        "\ufeff",
        "🙂",
        "<\\|",
    ]
    roles = ["user", "assistant", "assistant", "", "a b+%\n<|im_end|>\n"]
    expected = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(conv_id + 1)
        ]
        for conv_id in range(40)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in expected.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    actual = parse_conversations(
        format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).collect()
    assert {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in actual
    } == expected
    for row in actual:
        assert row.trained == [
            text for role, text in expected[row.conv_id] if role == "assistant"
        ]


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "system", None),
        (1, 1, None, "who"),
        (None, 0, "user", "lost"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        {"part": F.lit("x"), "formatted": F.lit(1)}
    )
    actual = parse_conversations(format_conversations(turns_df)).collect()
    assert {row.conv_id: [tuple(turn) for turn in row.turns] for row in actual} == {
        1: [("system", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("", "who")],
        None: [("user", "lost")],
    }
    assert (
        compute_conversation_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )


def test_large_conversation_is_split_and_digest_covers_all_parts(spark):
    turns = [
        ("assistant" if i % 3 else "user", f"turn {i} " * 9) for i in range(10_000)
    ]
    turns[5] = ("assistant", "long " * 200_000)
    rows = [(7, i, *turn) for i, turn in enumerate(turns)] + [(8, 0, "user", "short")]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_bytes=1 << 20
    )
    assert formatted_df.where("conv_id = 7").count() == 3

    small, large = (
        compute_conversation_digests(formatted_df).orderBy("n_turns").collect()
    )
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert (small.n_turns, small.loss_chars, large.n_turns, large.loss_chars) == (
        1,
        0,
        len(turns),
        len(loss_text),
    )
    assert (
        large.turns_sha256
        == sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        ).hexdigest()
    )
    assert large.loss_sha256 == sha256(loss_text.encode()).hexdigest()


def test_turn_number_gaps_do_not_split_conversation(spark):
    rows = [
        (1, -5, "user", "a"),
        (1, 10_000, "user", "b"),
        (1, 2**62, "assistant", "c"),
    ]
    [row] = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).collect()
    assert (
        row.formatted
        == "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    )


@pytest.mark.parametrize("conv_id, number", [(1, 0), (None, None)])
def test_many_turns_with_same_number_are_split_by_size(
    spark, either_size, conv_id, number
):
    texts = [f"{i:04}" for i in range(100)] + ["same"] * 100
    rows = [(conv_id, number, "user", text) for text in reversed(texts)] + [
        (2, 0, "user", "short")
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, TURNS_SCHEMA), part_bytes=320
    )
    is_hot_key = F.col("conv_id").eqNullSafe(conv_id)
    parts = (
        parse_conversations(formatted_df).where(is_hot_key).orderBy("part").collect()
    )
    assert [[turn.text for turn in row.turns] for row in parts] == [
        texts[i : i + 10] for i in range(0, 200, 10)
    ]

    [digests] = compute_conversation_digests(formatted_df).where(is_hot_key).collect()
    assert (
        digests.turns_sha256
        == sha256("".join(f"user\n{text}\n" for text in texts).encode()).hexdigest()
    )
    assert (digests.n_turns, digests.loss_chars, digests.loss_sha256) == (
        200,
        0,
        sha256().hexdigest(),
    )
