"""Tests for guess cost estimation and secret scanning. All passwords and keys here are synthetic."""

from functools import cache
from random import Random
from string import ascii_lowercase

import pytest

from rowtide.llm.guess_cost import GuessCostEstimator, brute_force_bits
from rowtide.llm.secrets import (
    find_common_words,
    find_secrets,
    redact,
    find_secret_spans,
)

GUESSER = GuessCostEstimator(["patience", "horse", "battery"])
HEX = "9f86d081884c7d659a2f"


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("H0rseBattery", [("word", "H0rse"), ("word", "Battery")]),
        ("horse24.12.1987", [("word", "horse"), ("date", "24.12.1987")]),
        ("xkxkxkxk2019", [("repeat", "xkxkxkxk"), ("date", "2019")]),
        ("zxcvfdsaQ7#", [("keyboard_walk", "zxcvfdsaQ"), ("brute_force", "7#")]),
        ("mnopqrs", [("sequence", "mnopqrs")]),
        ("", []),
    ],
)
def test_segments_values_by_pattern(value, expected):
    assert [
        (segment.pattern, value[segment.start : segment.end])
        for segment in GUESSER.segments(value)
    ] == expected


def test_segmentation_minimises_guess_cost():
    @cache
    def enumerate_costs(value, start=0):
        if start == len(value):
            return {0.0}
        steps = [
            (match.end, match.bits)
            for match in GUESSER.matches(value)
            if match.start == start
        ]
        steps.append((start + 1, brute_force_bits(value[start])))
        return {
            round(bits + suffix_bits, 9)
            for end, bits in steps
            for suffix_bits in enumerate_costs(value, end)
        }

    rng = Random(1)
    tokens = [
        "horse",
        "pass",
        "word",
        "1999",
        "0101",
        "qwer",
        "aa",
        "abc",
        "X",
        "7",
        "_",
        "İ",
    ]
    for value in ("".join(rng.choices(tokens, k=4)) for _ in range(200)):
        assert GUESSER.bits(value) == pytest.approx(min(enumerate_costs(value)))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'🙂 Token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("AKIAXXXXEXAMPLEXXX AKIATOOSHORT", [("access", "AKIAXXXXEXAMPLEXXX")]),
        ("api_key: your_api_key_here", [("assign", "your_api_key_here")]),
        ("ſecret=abcdefghijklmnop 0123456789abcde", []),
        ("pwd = 'k8#Rv q2'", [("credential", "k8#Rv q2")]),
        ("my password is Tq7$wL9z.", [("credential", "Tq7$wL9z")]),
        ("db://ada:Zp4!mQ8x@db.example", [("credential", "Zp4!mQ8x")]),
        (
            "password=Xk29vLq07TzB!r4",
            [("assign", "Xk29vLq07TzB"), ("credential", "Xk29vLq07TzB!r4")],
        ),
        ("password=changeme pwd: ******** passwd=qwerty the secret: patience", []),
        ("password=${DB_PASSWORD} pwd=os.environ['X'] the password is <Zq8x7Lp>", []),
    ],
)
def test_detects_and_classifies_secret_spans(text, expected):
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_secret_spans(text, GUESSER, 20)
    ] == expected


def test_scans_and_redacts_full_documents(spark):
    filler = "plain words 🙂 " * 100_000
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        f"{filler}token={HEX}Z and {HEX}": f"{filler}token=[SECRET] and [SECRET]",
        "pwd=" + "Zq8!x7Lp2#mV5&kB0w" * 2000: "pwd=[SECRET]",
    }
    docs_df = spark.createDataFrame(
        [(text, 0) for text in [*expected, *expected]], "text string, found int"
    ).coalesce(2)
    rows = docs_df.select("text", redact("text"), find_secrets("text")).collect()
    assert (
        len(rows) == 2 * len(expected)
        and {text: redacted for text, redacted, _ in rows} == expected
    )
    assert [
        [span.start - len(filler) for span in spans] for _, _, spans in rows[:4]
    ] == [[], [], [], [6, 6, 32]]
    assert (
        docs_df.limit(0)
        .select(redact("text", find_common_words(docs_df.limit(0))))
        .collect()
        == []
    )


def test_common_words_exclude_frequently_leaked_passwords(spark):
    texts = [
        f"Patience, {'friend ' * (i % 2) * 9}password: vlorptang" for i in range(12)
    ] + [None, "rare"]
    docs_df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert find_common_words(docs_df) == ["patience", "friend"]


def test_dictionary_includes_every_word_that_affects_detection(spark):
    rng = Random(2)
    vocabulary = sorted(
        {"".join(rng.choices(ascii_lowercase, k=10)) for _ in range(40_000)}
    )
    docs_df = spark.createDataFrame([(" ".join(vocabulary),)] * 5, "text string")
    all_words = find_common_words(docs_df)
    assert (
        find_secret_spans(
            f"password: {vocabulary[-1]}", GuessCostEstimator(all_words), 20
        )
        == []
    )
    assert all_words == vocabulary == find_common_words(docs_df, min_bits=128)

    top_words = find_common_words(docs_df, min_bits=10)
    text = " ".join(f"pwd: {word}" for word in vocabulary[:600])
    actual, expected = (
        [span.start for span in find_secret_spans(text, GuessCostEstimator(words), 10)]
        for words in (top_words, all_words)
    )
    assert actual == expected and len(actual) == 600 - len(top_words) > 0
