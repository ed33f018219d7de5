"""Exact top-k integer inner product search using a pivot distance table (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a query and a candidate is at least the difference between their
distances to any pivot. Since ``2 * q·x = |q|² + |x|² - distance²``, the tightest such bound gives an upper bound on
their score. Candidates are scored in descending order of upper bound until the next bound is below the k-th best score.

Large tables are searched in blocks, and a block far from a query yields a k-th score too low for effective pruning.
Candidates and queries are therefore range-partitioned together by their nearest pivots. Each query searches its own
block first and uses that k-th score as a lower bound for all blocks. Most blocks can then be pruned entirely using
their min/max pivot distances.

Pruning depends on the data: it skips nearly all work for clustered vectors and none for uniformly random ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm import ragged
from rowtide.llm.frames import materialize

# Relative tolerance used to loosen the bounds, well above their double-precision rounding error.
_ROUNDING_TOLERANCE = 1e-9
_INITIAL_STEP_SIZE = 32
# Null if the vector or any component is null. The inner product of two valid vectors fits in 64 bits.
_IS_VALID_VECTOR = "aggregate(vector, 0D, (total, x) -> total + double(x) * x) < 9.2e18"
_NEAREST_PIVOTS_SQL = "slice(sort_array(transform(distances, (distance, i) -> struct(distance, i AS pivot))), 1, 8).pivot"
_NO_LOWER_BOUND = -(2**63)
_ROW_COLUMNS = ("id", "vector", "distances")


def fixed_point(vector: Column | str, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``, or null if it is non-finite or overflows."""

    def convert(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, convert)


@dataclass(frozen=True)
class PivotTable:
    """An index of ``size`` materialized ``rows``: ``id``, integer ``vector`` and ``distances`` to the ``pivots``.

    Candidate and query rows are dropped if the id, the vector or any component is null, or if the squared norm would
    overflow 64 bits. Short and empty vectors are treated as zero-padded. Rows are deduplicated by id, keeping the
    maximum vector. Other columns are ignored.
    """

    rows: DataFrame
    size: int
    pivots: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        n_pivots: int = 32,
        sample_rows: int = 2048,
    ) -> PivotTable:
        """Index all vectors. Pivots are selected from a sample of ``sample_rows``, which only affects performance."""
        valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
        sample = (
            valid_df.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()["vector"]
        )
        pivots = _select_farthest_points(ragged.to_matrix(sample, np.float64), n_pivots)
        index_df = materialize(_with_distances(_deduplicate_by_id(valid_df), pivots))
        return cls(index_df, index_df.count(), pivots)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
        block_rows: int = 8192,
        query_block_rows: int = 2048,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ranks start at 1 and ties are broken by ascending id. Every query block is searched against every index block,
        so neither side has to fit in a single task. The result is empty if there are no queries or the index is empty.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_df = materialize(
            _with_distances(
                _deduplicate_by_id(
                    _filter_valid_vectors(queries, id_column, vector_column)
                ),
                self.pivots,
            )
        )
        n_queries = query_df.count()
        partitioned_df = (
            self.rows.withColumn("is_query", F.lit(False))
            .union(query_df.withColumn("is_query", F.lit(True)))
            .withColumn("nearest", F.expr(_NEAREST_PIVOTS_SQL))
            .repartitionByRange(
                max(1, math.ceil((self.size + n_queries) / block_rows)),
                "nearest",
                F.xxhash64("id"),
            )
            .select(*_ROW_COLUMNS, "is_query", F.spark_partition_id().alias("block"))
        )
        blocks_schema = partitioned_df.selectExpr("*", "bigint(NULL) AS floor").schema
        blocks_df = materialize(
            partitioned_df.mapInArrow(
                partial(_add_score_lower_bounds, k=k + skip_own_id), blocks_schema
            )
        )
        n_blocks = (blocks_df.agg(F.max("block")).first()[0] or 0) + 1
        n_query_blocks = max(1, math.ceil(n_queries / query_block_rows))
        query_bounds_df = blocks_df.where("is_query").select(*_ROW_COLUMNS, "floor")
        query_tiles_df = query_bounds_df.selectExpr(
            "*",
            _hash_block_expr("query_block", n_query_blocks),
            _all_blocks_expr("block", n_blocks),
        )
        index_tiles_df = blocks_df.where("NOT is_query").selectExpr(
            *_ROW_COLUMNS, "block", _all_blocks_expr("query_block", n_query_blocks)
        )
        tile_top_k_df = (
            query_tiles_df.groupBy("query_block", "block")
            .cogroup(index_tiles_df.groupBy("query_block", "block"))
            .applyInArrow(
                partial(_search_tile, k=k, skip_own_id=skip_own_id),
                "query_id long, vec_id long, score long",
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return tile_top_k_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)


class Block:
    """A block of pivot table rows held in task memory."""

    def __init__(self, rows: pa.Table, width: int):
        self.ids = rows["id"].to_numpy()
        self.vectors = ragged.to_matrix(rows["vector"], np.int64, width)
        self.distances = np.ascontiguousarray(
            ragged.to_matrix(rows["distances"], np.float64).T
        )
        self._squares = np.square(self.vectors, dtype=np.float64).sum(axis=1)
        self._farthest = self.distances.max(initial=0)

    def may_reach(self, queries: Block, lower_bounds: np.ndarray) -> np.ndarray:
        """Return a mask of queries whose score lower bound this block could meet, given its min/max pivot distances."""
        min_distances = self.distances.min(axis=1, keepdims=True)
        max_distances = self.distances.max(axis=1, keepdims=True)
        distance_bounds = np.maximum(
            min_distances - queries.distances, queries.distances - max_distances
        ).max(axis=0, initial=0)
        return (
            _score_upper_bound(
                self._squares.max() + queries._squares,
                distance_bounds,
                self._farthest + queries._farthest,
            )
            >= lower_bounds
        )

    def score_ceilings(self, query: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's score, given a query and its ``distances`` to the pivots."""
        distance_bounds = np.abs(self.distances - distances[:, None]).max(
            axis=0, initial=0
        )
        squared_norm_sums = self._squares + np.square(query, dtype=np.float64).sum()
        return _score_upper_bound(
            squared_norm_sums,
            distance_bounds,
            self._farthest + distances.max(initial=0),
        )

    def best(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        floor: int = _NO_LOWER_BOUND,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows scoring at least ``floor``, and the number of rows scored."""
        upper_bounds = self.score_ceilings(query, distances)
        candidates = np.flatnonzero(upper_bounds >= floor)
        order = candidates[np.argsort(-upper_bounds[candidates])]
        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and (
            len(scores) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            batch = order[n_scored : n_scored + max(_INITIAL_STEP_SIZE, n_scored // 2)]
            batch_scores = self.vectors[batch] @ query
            meets_threshold = batch_scores >= (
                scores[-1] if len(scores) == k else floor
            )
            ids = np.append(ids, self.ids[batch][meets_threshold])
            scores = np.append(scores, batch_scores[meets_threshold])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            n_scored = n_scored + len(batch)
        return ids, scores, n_scored


def _score_upper_bound(
    squared_norm_sums: np.ndarray, distance_bounds: np.ndarray, scale: float
) -> np.ndarray:
    """Compute inner product upper bounds from summed squared norms and distance lower bounds.

    ``scale`` bounds the magnitude of the pivot distances and sets the allowance for rounding error.
    """
    return (
        squared_norm_sums * (1 + _ROUNDING_TOLERANCE)
        - np.maximum(distance_bounds - _ROUNDING_TOLERANCE * scale, 0) ** 2
    ) / 2


def _to_padded_blocks(*tables: pa.Table) -> list[Block]:
    width = max(np.diff(ragged.list_offsets(table["vector"])).max() for table in tables)
    return [Block(table, width) for table in tables]


def _add_score_lower_bounds(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Set each query's ``floor`` to its k-th best score in the partition (one block), given at least k candidates."""
    if not (buffered_batches := list(batches)):
        return
    rows = pa.Table.from_batches(buffered_batches)
    is_query = rows["is_query"].to_numpy()
    query_rows = rows.filter(is_query)
    index_rows = rows.filter(~is_query)
    lower_bounds = np.full(rows.num_rows, _NO_LOWER_BOUND)
    if query_rows.num_rows and index_rows.num_rows >= k:
        queries, block = _to_padded_blocks(query_rows, index_rows)
        lower_bounds[is_query] = [
            block.best(*query, k)[1][-1]
            for query in zip(queries.vectors, queries.distances.T)
        ]
    yield from rows.append_column("floor", pa.array(lower_bounds)).to_batches()


def _search_tile(
    query_rows: pa.Table, index_rows: pa.Table, *, k: int, skip_own_id: bool
) -> pa.Table:
    hits = [np.empty((3, 0), np.int64)]
    if query_rows.num_rows and index_rows.num_rows:
        (queries, block), lower_bounds = (
            _to_padded_blocks(query_rows, index_rows),
            query_rows["floor"].to_numpy(),
        )
        for row in np.flatnonzero(block.may_reach(queries, lower_bounds)):
            query_id = queries.ids[row]
            ids, scores, _ = block.best(
                queries.vectors[row],
                queries.distances[:, row],
                k + skip_own_id,
                lower_bounds[row],
            )
            query_hits = np.stack([np.full_like(ids, query_id), ids, scores])
            hits.append(
                query_hits[:, ids != query_id][:, :k] if skip_own_id else query_hits
            )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    if not vectors_df.schema["vector"].dataType.simpleString().endswith("int>"):
        raise TypeError(
            f"{vector_column} must hold integers; convert it with fixed_point()"
        )
    return vectors_df.where(f"id IS NOT NULL AND {_IS_VALID_VECTOR}")


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _select_farthest_points(sample: np.ndarray, n_points: int) -> np.ndarray:
    """Select up to ``n_points`` rows by greedy farthest-point sampling."""
    selected = []
    min_distances = np.full(len(sample), np.inf)
    while len(selected) < n_points and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[selected[-1]], axis=1)
        )
    return sample[selected]


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        width = np.diff(ragged.list_offsets(vectors)).max(initial=pivots.shape[1])
        matrix = ragged.to_matrix(vectors, np.float64, width)
        distances = np.empty((len(matrix), len(pivots)))
        for i, pivot in enumerate(pivots):
            distances[:, i] = np.linalg.norm(
                matrix - np.pad(pivot, (0, width - len(pivot))), axis=1
            )
        return ragged.from_matrix(distances)

    return rows.withColumn("distances", compute_distances("vector"))


def _hash_block_expr(alias: str, n_blocks: int) -> str:
    return f"int(pmod(xxhash64(id), {n_blocks})) AS {alias}"


def _all_blocks_expr(alias: str, n_blocks: int) -> str:
    return f"explode(sequence(0, {n_blocks - 1})) AS {alias}"
