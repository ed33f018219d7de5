"""Test hierarchical token budgets against hand-computed values, and sampled prefixes against a sort-based reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rowtide.llm.mixing import Level, allocate_leaf_budgets, mix

LEVELS = [
    Level("domain", {"web": 3, "books": 1}, other=0),
    Level("lang", {"en": 2}),
    Level("source"),
]


@pytest.mark.parametrize(
    ("supply", "expected"),
    [
        pytest.param((900, 900, 900, 900), (300, 300, 300, 300), id="by weight"),
        pytest.param(
            (100, 900, 900, 900),
            (100, 500, 300, 300),
            id="a sibling makes up for a source",
        ),
        pytest.param(
            (100, 200, 900, 900), (100, 200, 600, 300), id="then another language"
        ),
        pytest.param(
            (100, 200, 250, 900), (100, 200, 250, 650), id="then another domain"
        ),
        pytest.param((100, 200, 250, 50), (100, 200, 250, 50), id="all run short"),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(
    spark, supply, expected
):
    paths = [
        ["web", "en", "a"],
        ["web", "en", None],
        ["web", None, "a"],
        ["books", "en", "a"],
        ["spam", "en", "a"],
    ]
    leaves_df = spark.createDataFrame(
        list(zip(paths, (*supply, 900))), "path array<string>, supply long"
    )
    budgets = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(
            leaves_df.coalesce(1), LEVELS, 1200, 1
        ).collect()
    }
    assert [budgets[tuple(path)] for path in paths] == [*expected, 0]


def test_samples_prefix_of_seeded_epoch_order_per_leaf(spark, either_size):
    rng = Random(1)
    rows = [
        (doc_id, "w " * rng.randint(1, 30), "hot" if doc_id < 900 else None)
        for doc_id in range(1000)
    ]
    rows += [
        rows[0],
        (None, "no id", "hot"),
        (2000, None, "hot"),
        (2001, " ", None),
        (2002, "w " * 50_000, "unwanted"),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    name_collision_df = docs_df.withColumns(
        {"epoch": F.lit("x"), "leaf": F.lit("kept")}
    )
    mixed_df = mix(
        name_collision_df,
        [Level("source", {"unwanted": 0})],
        total_tokens=7000,
        max_epochs=3,
        seed=5,
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    epochs_df = docs_df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(2))))
    hashed_df = epochs_df.withColumn(
        "draw", F.xxhash64(F.lit(5), "epoch", F.xxhash64("doc_id", "text"))
    )
    expected, used_tokens = Counter(), Counter()
    for row, count in Counter(hashed_df.orderBy("epoch", "draw").collect()).items():
        if (
            (n_tokens := len((row.text or "").split()))
            and row.source != "unwanted"
            and used_tokens[row.source] < 3500
        ):
            expected[row.doc_id, row.epoch, n_tokens, "kept"] += count
            used_tokens[row.source] += n_tokens * count
    assert (
        Counter(
            map(tuple, mixed_df.select("doc_id", "epoch", "n_tokens", "leaf").collect())
        )
        == expected
    )
    assert max(epoch for _, epoch, _, _ in expected) == 2


def test_handles_empty_corpus_and_rejects_invalid_config(spark):
    docs_df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(docs_df, [Level("source")]).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        Level("source", {"a": -1})
    with pytest.raises(ValueError, match="epochs"):
        mix(docs_df, [Level("source")], max_epochs=0)
