"""Tests for exact top-k vector search, validated against brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rowtide.llm.pivot_search import Block, PivotTable, fixed_point

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def test_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    valid = dict(
        enumerate(
            (rng.integers(-2, 3, (300, 4)) * rng.integers(1, 4, (300, 1))).tolist()
        )
    )
    valid |= {
        300: [],
        301: [5],
        302: [0, 0, 0, 1, 7],
        303: [2**31, 1, 0, 0],
        304: [2**31, 0, 0, 0],
    }
    ignored = [
        (400, None),
        (401, [1, None, 1, 1]),
        (402, [2**62] * 4),
        (None, [9, 9, 9, 9]),
        (0, valid[0]),
    ]
    vectors_df = spark.createDataFrame(
        [*valid.items(), *ignored], VECTORS_SCHEMA
    ).withColumn("score", F.lit("x"))
    queries_df = vectors_df.where("vec_id % 20 = 0 OR vec_id > 300")
    result_df = PivotTable.build(vectors_df, n_pivots=6).search(
        queries_df, k=5, block_rows=120, query_block_rows=8
    )

    expected = []
    for query_id in (vec_id for vec_id in valid if vec_id % 20 == 0 or vec_id > 300):
        scores = {
            vec_id: sum(map(int.__mul__, valid[query_id], valid[vec_id]))
            for vec_id in valid
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, start=1)
        ]
    assert sorted(map(tuple, result_df.collect())) == expected


def test_pruning_skips_most_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (
        rng.normal(size=(20, 32))[rng.integers(20, size=2000)]
        + rng.normal(size=(2000, 32)) / 20
    ) * 100
    df = PivotTable.build(
        spark.createDataFrame(
            list(enumerate(vectors.astype(int).tolist())), VECTORS_SCHEMA
        )
    ).rows
    block = Block(df.toArrow(), 32)
    for query, distances in zip(block.vectors[:20], block.distances.T):
        _, scores, n_scored = block.best(query, distances, 10)
        assert scores.tolist() == sorted(block.vectors @ query, reverse=True)[:10]
        assert n_scored < 300


def test_score_floor_prunes_distant_rows_and_blocks_but_keeps_ties():
    def make_block(*vectors):
        distances = np.linalg.norm(
            np.array(vectors)[:, None] - [[100, 0], [0, 100]], axis=2
        )
        return Block(
            pa.table(
                {
                    "id": range(len(vectors)),
                    "vector": vectors,
                    "distances": distances.tolist(),
                }
            ),
            2,
        )

    queries = make_block([100, 1], [1, 100])
    distant_block = make_block([0, 100], [1, 99], [2, 100])
    assert distant_block.may_reach(queries, np.array([9000, 10_002])).tolist() == [
        False,
        True,
    ]
    assert (
        distant_block.best(queries.vectors[0], queries.distances[:, 0], 2, floor=9000)[
            2
        ]
        == 0
    )
    assert distant_block.best(
        queries.vectors[1], queries.distances[:, 1], 2, floor=10_002
    )[1].tolist() == [10_002]


def test_search_handles_clusters_and_many_duplicates_across_blocks(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-99, 99, (40, 16))[
        rng.integers(40, size=1500)
    ] + rng.integers(-3, 4, (1500, 16))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    results = (
        PivotTable.build(vectors_df)
        .search(vectors_df.where("vec_id % 50 = 0"), block_rows=100)
        .collect()
    )
    for query_id in range(0, 1500, 50):
        top_ids = [
            i
            for i in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if i != query_id
        ][:10]
        assert [
            row.vec_id for row in sorted(results) if row.query_id == query_id
        ] == top_ids


def test_search_handles_fewer_than_k_candidates(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    result_df = PivotTable.build(vectors_df).search(
        vectors_df.where("vec_id = 1"), skip_own_id=False
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert PivotTable.build(vectors_df.limit(0)).search(vectors_df).collect() == []


def test_to_fixed_point_rounds_down_and_nulls_non_finite_values(spark):
    components = [0.5, -0.0001, float("nan"), -float("inf"), 1e30, None]
    vectors_df = spark.createDataFrame([(1, components)], "vec_id long, v array<float>")
    assert vectors_df.select(fixed_point("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="fixed_point"):
        PivotTable.build(vectors_df, vector_column="v")
