"""Tests for the Jaccard join, embedding deduplication and connected components, validated against brute force."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm.embedding_dedup import (
    cosine_upper_bounds,
    quantise,
    cluster_similar_vectors,
)
from rowtide.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    cluster_similar_documents,
)
from rowtide.llm.links import connect_in_tiles, connected_components
from tests.llm.prose import generate_words


def find_connected_components(ids, edges):
    """Map each id to its component id (the smallest reachable id) and its degree."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {node: (component_ids[node], len(neighbours[node])) for node in ids}


def get_shingles(text, n_words):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + n_words])
        for start in range(max(len(tokens) - n_words + 1, bool(tokens)))
    }


def make_corpus_with_duplicates():
    rng = Random(3)
    texts = [
        None,
        None,
        "",
        " \n",
        "A",
        "a",
        "a b",
        "a\x0bB",
        "a\u00a0b",
        "É",
        "é",
        "a b c",
        "a b c d",
    ]
    passage = generate_words(rng, 30)
    for length in (4, 6, 9, 12, 20, 40, 80, 200, 6000):
        for passage_repeats in range(2):
            versions = [generate_words(rng, length) + passage * passage_repeats]
            for _ in range(40 if length == 80 else 5):
                edited = list(rng.choice(versions))
                position = rng.randrange(len(edited) + 1)
                edited[position : position + rng.randint(0, 1)] = generate_words(
                    rng, rng.randint(0, 1)
                )
                versions.append(edited)
            texts += map(" ".join, versions)
    texts += [
        " ".join(passage[:12]),
        " ".join(passage[:11]),
        *[" ".join(passage)] * 100,
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def brute_force_similar_pairs(shingles, threshold):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(shingles.items(), 2)
        if (overlap := len(set_a & set_b))
        and Fraction(overlap, len(set_a) + len(set_b) - overlap) >= Fraction(threshold)
    ]


@pytest.mark.parametrize(
    ("n_words", "threshold", "plan"),
    [
        (3, "0.9", {}),
        (5, "0.8", {"boundary": 76, "block_rows": 8}),
        (2, "0.5", {"boundary": 3}),
    ],
)
def test_jaccard_join_finds_each_similar_pair_once(spark, n_words, threshold, plan):
    texts = make_corpus_with_duplicates()
    shingles = {doc: get_shingles(text, n_words) for doc, text in texts.items()}
    pairs = brute_force_similar_pairs(shingles, threshold)
    docs_df = spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).withColumn("size", F.lit("x"))
    results = cluster_similar_documents(
        docs_df, n_words=n_words, threshold=float(threshold), **plan
    ).collect()
    assert {
        row.doc_id: (row.component_id, row.n_links) for row in results
    } == find_connected_components(texts, pairs)
    assert sorted((row.doc_id, row.n_shingles) for row in results) == sorted(
        (doc, len(s)) for doc, s in shingles.items()
    )


@pytest.mark.parametrize(
    ("n_words", "threshold", "block_rows"), [(3, "0.9", 3), (5, "0.8", 8)]
)
def test_clusters_are_unchanged_without_link_counts(
    spark, n_words, threshold, block_rows
):
    texts = make_corpus_with_duplicates()
    pairs = brute_force_similar_pairs(
        {doc: get_shingles(text, n_words) for doc, text in texts.items()}, threshold
    )
    docs_df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    result_df = cluster_similar_documents(
        docs_df,
        n_words=n_words,
        threshold=float(threshold),
        count_links=False,
        block_rows=block_rows,
    )
    assert "n_links" not in result_df.columns
    expected = sorted(
        (doc, component_id)
        for doc, (component_id, _) in find_connected_components(texts, pairs).items()
    )
    assert (
        sorted((row.doc_id, row.component_id) for row in result_df.collect())
        == expected
    )


def test_connects_large_near_duplicate_cluster_without_comparing_all_pairs(
    spark, as_if_large
):
    # Positions within 1 are linked. A chain attaches to the large cluster; a pair and a singleton stay disconnected.
    positions = [*[0] * 3000, 1, 2, 3, 4, 10, 11, 20]
    members_df = spark.createDataFrame(
        list(enumerate(positions)), "id long, place long"
    ).selectExpr("*", "7L AS cell", "1L AS copies", "0.02D AS share")
    n_comparisons = spark.sparkContext.accumulator(0)

    def compute_adjacency(left, right):
        n_comparisons.add(left.num_rows * right.num_rows)
        return abs(left["place"].to_numpy()[:, None] - right["place"].to_numpy()) <= 1

    edges_df = connect_in_tiles(
        members_df, members_df.select("cell", "id", "share"), compute_adjacency
    )
    component_ids = dict(
        connected_components(edges_df.select("id", "anchor")).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 3004), 0) | {3005: 3004}
    assert len(positions) < n_comparisons.value < 100 * len(positions)


def test_size_boundary_grows_with_posting_list_length(spark):
    def get_boundary(frequency, copies=1):
        rows = [
            (size, list(range(size // 10 + 2)), frequency, copies)
            for size in range(10, 1000, 10)
        ]
        return choose_size_boundary(
            spark.createDataFrame(
                rows, "size int, rarest array<int>, frequency int, copies int"
            )
        )

    assert (
        get_boundary(2)
        == get_boundary(5000, copies=5000)
        < get_boundary(500)
        < get_boundary(5000)
        < 1000
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, as_if_large):
    text = " ".join(generate_words(Random(4), 50))
    rows = [
        (3, text, "b"),
        (3, text, "b"),
        (3, text, "a"),
        (4, text + " x", "c"),
        (None, text, "d"),
        (5, None, "e"),
    ]
    docs_df = spark.createDataFrame(
        [*rows, (6, None, "f")], "doc_id long, text string, id string"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.id for row in deduplicated_df.collect()) == ["b", "d", "e", "f"]


def test_quantised_cosine_upper_bounds_are_valid_and_tight():
    rng = np.random.default_rng(5)
    for n_dims in (1, 3, 64, 1500):
        vectors = rng.standard_cauchy((60, n_dims)) * 10.0 ** rng.integers(
            -30, 30, (60, 1)
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        block = pa.Table.from_struct_array(quantise(pa.array(vectors.tolist())))
        slack = cosine_upper_bounds(block, block) - unit_vectors @ unit_vectors.T
        max_error = n_dims**0.5 * 0.5 / 127
        assert 0 <= slack.min() and slack.max() < 2 * (2 * max_error + max_error**2)


def test_vector_clusters_match_brute_force(spark, either_size):
    rng = np.random.default_rng(6)
    vectors = (
        rng.normal(size=(4, 16))[rng.integers(4, size=150)]
        + rng.normal(size=(150, 16)) * 0.3
    )
    vectors = (
        np.vstack([vectors, np.tile(vectors[0], (70, 1)), vectors[:5] * 1e20])
        .astype(np.float32)
        .astype(float)
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
        )
    ).tolist()

    invalid = [
        None,
        [],
        [0.0] * 16,
        [None, *[1.0] * 15],
        [float("nan")] * 16,
        [float("inf")] * 16,
    ] * 2
    singletons = [
        *((vector, 0) for vector in invalid),
        *[(vectors[0].tolist(), None)] * 2,
        (vectors[0][:15].tolist(), 0),
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            [*zip(vectors.tolist(), labels.tolist()), *singletons]
        )
    ]
    duplicate_and_null_id_rows = [rows[1], (None, *rows[1][1:])]
    df = spark.createDataFrame(
        rows + duplicate_and_null_id_rows,
        "vec_id long, embedding array<float>, kept int",
    )
    results = cluster_similar_vectors(
        df.withColumn("n_links", F.lit("x")), label_column="kept", block_rows=20
    ).collect()
    assert len(results) == len(rows)
    assert {
        row.vec_id: (row.component_id, row.n_links) for row in results
    } == find_connected_components(range(len(rows)), pairs)
    assert all(row.kept == (row.vec_id == row.component_id) for row in results)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [3.0, 4.0]), (2, [0.0, 1e300]), (3, [-3.0, 3.9999999])]
    result_df = cluster_similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
        threshold=0.8,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    empty_df = spark.createDataFrame(
        [], "doc_id long, text string, vec_id long, embedding array<float>"
    )
    assert (
        cluster_similar_documents(empty_df).collect()
        == cluster_similar_vectors(empty_df).collect()
        == []
    )
    assert drop_near_duplicates(empty_df).collect() == []


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = Random(7).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    component_ids = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert component_ids == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


@pytest.mark.parametrize("block_rows", [1300, 5000])
def test_chains_stay_connected_across_sub_blocks_of_large_tile(spark, block_rows):
    # Points on an arc with one gap, each linked only to its neighbours, shuffled so position is independent of id.
    positions = np.random.default_rng(5).permutation(np.r_[0:1000, 1001:2501])
    vectors = np.stack([np.cos(positions / 1000), np.sin(positions / 1000)], axis=1)
    df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    results = sorted(
        cluster_similar_vectors(
            df, threshold=float(np.cos(0.0015)), block_rows=block_rows
        ).collect()
    )
    before_gap = positions < 1000
    assert [row.n_links for row in results] == np.where(
        np.isin(positions, [0, 999, 1001, 2500]), 1, 2
    ).tolist()
    assert [row.component_id for row in results] == np.where(
        before_gap, before_gap.argmax(), before_gap.argmin()
    ).tolist()
