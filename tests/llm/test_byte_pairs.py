"""Tests for byte-pair encoding, with tiktoken as the reference implementation."""

import base64
import os
from pathlib import Path
from random import Random

import pytest
import tiktoken

from rowtide.llm import jobs
from rowtide.llm.byte_pairs import SPLIT_PATTERN, BytePairCodec
from tests.llm.prose import prose


@pytest.fixture(scope="module")
def codec():
    return jobs.load_codec()


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_edge_case_texts():
    rng = Random(1)
    fragments = [
        *"ab'sdt 01\n\t\r-=.",
        "  ",
        "\u00a0",
        "\u0085",
        "\u2028",
        "\x1c",
        "\x00",
        "é",
        "e\u0301",
        "字",
        "🙂",
        "²",
    ]
    return [
        None,
        "",
        "It's <|endoftext|>, they'll say.\n\n  Twice.  ",
        "repeated",
        "repeated",
        *("".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(300)),
        prose(rng, 60_000, "él"),
        " " + "a" * 100_001,
        "=" * 5000 + " " * 3000 + "0" * 777 + "ab" * 4000,
        "".join(rng.choices("etaoinshr", k=3000)),
        "".join(letter * rng.randint(1, 300) for letter in rng.choices("aeos", k=30)),
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec, expected_ids):
    df = spark.createDataFrame(
        [(text, 0, 0) for text in make_edge_case_texts()],
        "text string, ids int, decoded int",
    )
    for text, result in (
        df.coalesce(2).select("text", codec.round_trip("text")).collect()
    ):
        assert result.ids == expected_ids(text or "")
        assert result.decoded == (text or "").encode()


def test_word_boundaries_match_tiktoken_for_recent_unicode(spark, codec, expected_ids):
    # Vithkuqi, Chinese and Garay letters, Kawi and Garay digits, a recent emoji and an unassigned code point.
    recent_chars = "\U00010570\U00031350\U00010d50\U00011f50\U00010d40\U0001fae9\u0378"
    texts = [f"a{char}'s 1{char}'ll ({char})." for char in recent_chars]
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    assert [row[0] for row in df.select(codec.encode("text")).collect()] == list(
        map(expected_ids, texts)
    )


def test_encode_and_decode_work_independently(spark, codec, expected_ids):
    text = "Señor 🙂 says hello"
    assert spark.createDataFrame([(text,)], "t string").select(
        codec.encode("t")
    ).first()[0] == expected_ids(text)

    hello_ids = expected_ids("hello")
    partial_char_ids = expected_ids("🙂")[:1]
    rows = [(None,), ([],), ([None, *hello_ids, 10**6, -1],), (partial_char_ids,)]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(codec.decode("ids"))
        .collect()
    )
    assert [bytes(row[0]) for row in decoded] == [b"", b"", b"hello", b"\xf0\x9f"]


def test_merges_leftmost_lowest_rank_pair_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
    }
    df = spark.createDataFrame([("aaa",), ("abc",), ("aaab",)], "text string").coalesce(
        1
    )
    ids = [row[0] for row in df.select(BytePairCodec(ranks).encode("text")).collect()]
    assert ids == [[257, ord("a")], [ord("a"), 256], [257, 258]]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert (
        spark.createDataFrame([], "text string")
        .select(codec.round_trip("text"))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
