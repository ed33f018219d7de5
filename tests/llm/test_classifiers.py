"""Tests for language identification and toxicity scoring on held-out text. The insults are synthetic test data."""

from itertools import pairwise, product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.llm.crf import Posterior
from rowtide.llm.frames import balanced_sample
from rowtide.llm.language import LanguageModel
from rowtide.llm.toxicity import ToxicityModel
from tests.llm.prose import SYLLABLES, prose, generate_words

INSULTS = ("blockhead", "nincompoop", "dunderwit")


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame(
        [(text, "x") for text in texts], "text string, score string"
    ).coalesce(1)
    return [row[0] for row in df.select(column_fn("text")).collect()]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3)) * 2
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for start, stop in pairwise(offsets):
        indices, paths = np.arange(start, stop), [
            np.array(path, int) for path in product(range(3), repeat=stop - start)
        ]
        weights = np.exp(
            [
                scores[indices, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = Posterior(scores, offsets, transitions)
    assert np.allclose(posterior.marginals(), marginals)
    assert np.allclose(posterior.expected_transitions(), transition_counts)


def test_sample_is_balanced_and_deduplicated(spark):
    df = spark.range(9000).selectExpr(
        "string(least(id, 6000)) AS text", "if(id < 300, 'rare', 'common') AS label"
    )
    sample = balanced_sample(df, 200, 2, seed=0).collect()
    assert len({row.text for row in sample}) == len(sample)
    assert all(
        50 < sum(row.label == label for row in sample) < 130
        for label in ("rare", "common")
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = Random(2)
    rows = [
        (prose(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    edge_cases = [(None, "xx"), ("12 34", "yy"), (prose(rng, 20), None), rows[0]]
    return LanguageModel.fit(
        spark.createDataFrame(rows + edge_cases, "text string, lang string"), steps=60
    )


def test_identifies_language_of_held_out_texts(spark, languages):
    rng = Random(3)
    expected = [language for language in SYLLABLES for _ in range(20)]
    predictions = apply_to_texts(
        spark, languages.identify, [prose(rng, 6, language) for language in expected]
    )
    assert sorted(languages.languages) == sorted(SYLLABLES)
    assert [row.lang for row in predictions] == expected
    assert all(0.8 < row.score <= 1 for row in predictions)


def test_code_switched_text_is_labelled_word_by_word(spark, languages):
    rng, langs = Random(4), ["ka", "él", "or", "ka"]
    [labels, null_result] = apply_to_texts(
        spark,
        languages.label_words,
        [" 1 ".join(prose(rng, 8, lang) for lang in langs), None],
    )
    assert [word.lang for word in labels] == [lang for lang in langs for _ in range(8)]
    assert null_result == []
    assert (languages.transitions.argmax(axis=1) == np.arange(3)).all()


def test_identify_uses_full_text_and_returns_undetermined_without_letters(
    spark, languages
):
    rng = Random(5)
    long_text = prose(rng, 10_000, "ka") + "\n" + prose(rng, 30_000, "or")
    predictions = apply_to_texts(
        spark, languages.identify, [long_text, None, "", "12 - 3 🙂 \u0301", "字"]
    )
    assert (predictions[0].lang, round(predictions[0].score, 2)) == ("or", 0.75)
    assert [tuple(row) for row in predictions[1:4]] == [("und", 0.0, 0.0)] * 3
    assert predictions[4].lang in SYLLABLES


def make_toxic_text(rng, n_words, insults=INSULTS):
    words = generate_words(rng, n_words)
    words[::15] = rng.choices(insults, k=len(words[::15]))
    return " ".join(words)


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = Random(6)
    rows = [(prose(rng, 60), 0) for _ in range(200)] + [
        (make_toxic_text(rng, 60), 1) for _ in range(40)
    ]
    edge_cases = [
        (None, 1),
        ("", 0),
        (make_toxic_text(rng, 60), None),
        (make_toxic_text(rng, 60), 7),
        rows[0],
    ]
    return ToxicityModel.fit(
        spark.createDataFrame(rows + edge_cases, "text string, toxic int").withColumn(
            "label", F.lit(1)
        )
    )


def test_detects_insults_and_misspellings_in_held_out_texts(spark, toxicity):
    rng = Random(7)
    clean = [None, "", "123", prose(rng, 100_000), *(prose(rng, 40) for _ in range(30))]
    toxic = [make_toxic_text(rng, 40) for _ in range(30)] + [
        prose(rng, 20_000) + " " + make_toxic_text(rng, 80_000)
    ]
    misspelt = [
        make_toxic_text(rng, 10, [word])
        for word in ("BLOCKHEADDD!", "nincomp00p", "dunderwitz", "bl0ckhead")
    ]
    assert all(
        0 <= score < 0.5 for score in apply_to_texts(spark, toxicity.score, clean)
    )
    assert all(
        0.5 <= score <= 1
        for score in apply_to_texts(spark, toxicity.score, toxic + misspelt)
    )


@pytest.fixture(scope="module")
def with_long_rant():
    """Return synthetic labelled texts, ending with a toxic outlier that has thousands of unique subwords."""
    rng = Random(8)
    outlier = (
        " ".join("".join(rng.choices(ascii_lowercase, k=8)) for _ in range(800))
        + " "
        + make_toxic_text(rng, 60)
    )
    rows = [(prose(rng, 60), 0) for _ in range(200)] + [
        (make_toxic_text(rng, 60), 1) for _ in range(40)
    ]
    return [*rows, (outlier, 1)]


def test_duplicates_of_long_toxic_text_do_not_change_model(spark, with_long_rant):
    baseline, model = (
        ToxicityModel.fit(
            spark.createDataFrame(rows, "text string, toxic int"), max_rows=400
        )
        for rows in (with_long_rant, with_long_rant + with_long_rant[-1:] * 1000)
    )
    assert np.array_equal(model.subwords, baseline.subwords) and np.allclose(
        model.vectors, baseline.vectors
    )
    rng = Random(9)
    assert (
        min(
            apply_to_texts(
                spark,
                model.score,
                [make_toxic_text(rng, 40, [insult]) for insult in INSULTS],
            )
        )
        >= 0.5
    )


def test_every_informative_subword_has_embedding(spark, with_long_rant):
    outlier, rng = with_long_rant[-1][0], Random(10)
    rows = with_long_rant + [(f"{outlier} {i}", 1) for i in range(50)]
    model = ToxicityModel.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert len(model.vectors) == len(model.subwords) > 10_000
    assert (
        min(
            apply_to_texts(
                spark,
                model.score,
                [make_toxic_text(rng, 40, [insult]) for insult in INSULTS],
            )
        )
        >= 0.5
    )
    assert (
        max(apply_to_texts(spark, model.score, [prose(rng, 40) for _ in range(30)]))
        < 0.5
    )


def test_models_fit_on_empty_or_single_class_input(spark):
    single_row_df = spark.createDataFrame(
        [("kaki", "ka", 0)], "text string, lang string, toxic int"
    )
    for df, expected in (
        (single_row_df.limit(0), ("und", 0.0, 0.0)),
        (single_row_df, ("ka", 1.0, 1.0)),
    ):
        assert [
            tuple(row)
            for row in apply_to_texts(spark, LanguageModel.fit(df).identify, ["mog"])
        ] == [expected]
        assert apply_to_texts(spark, ToxicityModel.fit(df).score, ["mog"])[0] < 0.01
