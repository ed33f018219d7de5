"""Cluster similar records without materializing the matching pairs as rows.

Both near-duplicate searches use the same pipeline. Exact duplicates are reduced to one *representative*. Candidate
representatives are grouped into a *cell*, large cells are split into blocks, and each pair of blocks forms a *tile*.
Each tile's task finds its links (matching pairs) and emits one row per linked member. A connected components pass
then merges the results across tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.frames import materialize, materialize_lookup

# Returns a boolean matrix indicating which rows of one block match which rows of another.
Comparison = Callable[[pa.Table, pa.Table], np.ndarray]

# Tiles are compared in square sub-tiles of this size, so large blocks can reduce shuffling without large matrices.
_TILE_ROWS = 1024


def deduplicate_by_digest(df: DataFrame, shared_columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null ``digest`` with its minimum ``id``, number of ``copies`` and ``shared_columns``."""
    groups = df.where("digest IS NOT NULL").groupBy("digest")
    return groups.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in shared_columns),
    )


def link_in_tiles(
    members: DataFrame, shares: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare all pairs of ``members`` (``cell``, ``id``, ``copies`` and the inputs to ``compare``) within each cell.

    ``shares`` holds each member's ``cell`` and ``share``, the fraction of a block it occupies. Returns one row per tile
    and linked ``id``, with ``n_links`` (weighted by ``copies``) and ``anchor``, the minimum id in its local component.
    """
    return _compare_blocks(_assign_blocks(members, _find_large_cells(shares)), compare)


def connect_in_tiles(
    members: DataFrame, shares: DataFrame, compare: Comparison
) -> DataFrame:
    """Find enough links to produce the same components as :func:`link_in_tiles`, but not the same ``n_links``.

    The first pass compares each block only with its cell's first block, which connects most of a near-duplicate group.
    Further links within the cell's largest component are redundant, so the second pass compares only the members
    outside it against all blocks. The cost for such a group is therefore linear rather than quadratic in its size.
    ``shares`` must also include each member's ``id``.
    """
    large_cells = _find_large_cells(shares)
    first_pass = _assign_blocks(members, large_cells).withColumn(
        "meets", F.expr("if(block = 0, meets, 1)")
    )
    components = connected_components(
        _compare_blocks(first_pass, compare).select("id", "anchor")
    )
    links = components.selectExpr("id", "component_id AS anchor", "0L AS n_links")

    remaining = (
        _assign_blocks(shares, large_cells)
        .where("block > 0")
        .join(components, "id", "left")
    )
    assignments = _reassign_blocks_by_component(
        materialize(
            remaining.selectExpr(
                "cell", "id", "share", "nvl(component_id, id) AS class"
            )
        )
    )
    return (
        links
        if assignments.isEmpty()
        else links.union(
            _compare_blocks(members.join(assignments, ["cell", "id"]), compare)
        )
    )


def assign_components(
    df: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to each row. Rows with a null ``digest`` are singleton components."""
    components = connected_components(links.select("id", "anchor"))
    digest_stats = (
        representatives.selectExpr(
            "id", "digest", "copies - 1 AS n_links", "id AS component_id"
        )
        .unionByName(links.select("id", "n_links"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *map(
                F.expr,
                (
                    "max(digest) AS digest",
                    "sum(n_links) AS n_links",
                    "min(component_id) AS component_id",
                ),
            )
        )
    )
    clustered = df.join(materialize(digest_stats.drop("id")), "digest")
    singletons = df.where("digest IS NULL").selectExpr(
        "*", "0L AS n_links", "id AS component_id"
    )
    return singletons.unionByName(clustered).drop("digest")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``id`` in a two-column edge list to ``component_id``, the minimum id in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until each component is a star. Even a chain
    converges in a logarithmic number of steps, and no step collects a node's adjacency list.
    """
    edges = (
        pairs.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = materialize(edges.distinct())
        unconverged = materialize(
            edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
            .groupBy("node")
            .agg(F.min("smaller").alias("smallest"), F.count("*").alias("degree"))
            .where("smallest IS NOT NULL AND degree > 1")
        )
        if unconverged.isEmpty():
            return edges.toDF("id", "component_id")
        large_star = edges.join(unconverged, F.expr("low = node"), "left").selectExpr(
            "high", "nvl(smallest, low) AS low"
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("smallest"))
        edges = large_star.join(min_neighbours, "high").selectExpr(
            "if(low = smallest, high, low) AS high", "smallest AS low"
        )


def _find_large_cells(shares: DataFrame) -> DataFrame:
    """Return the number of ``blocks`` for each cell that needs more than one."""
    sizes = shares.groupBy(F.xxhash64("cell").alias("cell_hash")).agg(
        F.ceil(F.sum("share")).alias("blocks")
    )
    return materialize_lookup(sizes.where("blocks > 1"))


def _assign_blocks(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Hash each member to a ``block`` and set ``meets`` so that it is compared with every block in its cell."""
    with_block_counts = members.withColumn("cell_hash", F.xxhash64("cell")).join(
        large_cells, "cell_hash", "left"
    )
    block_exprs = ("pmod(xxhash64(id), blocks) AS block", "blocks AS meets")
    return with_block_counts.fillna(1, ["blocks"]).selectExpr(
        *members.columns, *block_exprs
    )


def _reassign_blocks_by_component(members: DataFrame) -> DataFrame:
    """Reassign blocks in cells with more than one component (``class``).

    The largest component's blocks are numbered last and compared only with the other components' blocks.
    """
    cells = materialize_lookup(
        members.groupBy("cell", "class")
        .agg(F.sum("share").alias("share"))
        .groupBy("cell")
        .agg(
            *map(
                F.expr,
                (
                    "max(struct(share, class)) AS largest",
                    "sum(share) AS total",
                    "count(*) AS n_classes",
                ),
            )
        )
        .where("n_classes > 1")
        .selectExpr(
            "cell",
            "largest.class AS largest",
            "ceil(largest.share) AS its_blocks",
            "greatest(ceil(total - largest.share), 1) AS other_blocks",
        )
    )
    hash_sql = "xxhash64(cell, id)"
    return materialize_lookup(
        members.join(cells, "cell").selectExpr(
            "cell",
            "id",
            f"if(class = largest, other_blocks + pmod({hash_sql}, its_blocks), pmod({hash_sql}, other_blocks)) AS block",
            "if(class = largest, other_blocks, other_blocks + its_blocks) AS meets",
        )
    )


def _compare_blocks(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each member's ``block`` with the first ``meets`` blocks of its cell."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids, copies, block_ids = (
            tile[column].to_numpy() for column in ("id", "copies", "block")
        )
        n_links = np.zeros(len(ids))
        roots = np.arange(len(ids))
        for rows, columns in _squares(
            block_ids, tile["low"][0].as_py(), tile["high"][0].as_py()
        ):
            is_match = compare(tile.take(rows), tile.take(columns))
            row, column = np.nonzero(
                np.triu(is_match, 1) if rows[0] == columns[0] else is_match
            )
            left, right = rows[row], columns[column]
            n_links += np.bincount(left, copies[right], len(ids)) + np.bincount(
                right, copies[left], len(ids)
            )
            roots = _merge_components(roots, roots[left], roots[right])
        return pa.table(
            {"id": ids, "anchor": ids[roots], "n_links": n_links.astype(np.int64)}
        ).filter(n_links > 0)

    tiles = (
        members.selectExpr("*", "explode(sequence(0, meets - 1)) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("meets", "other")
    )
    return materialize(
        tiles.groupBy("cell", "low", "high").applyInArrow(
            link_tile, "id long, anchor long, n_links long"
        )
    )


def _squares(
    block_ids: np.ndarray, low: int, high: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return the row and column indices of sub-tiles that cover each pair from blocks ``low`` and ``high`` once."""

    def split_block(block_id: int) -> list[np.ndarray]:
        indices = np.flatnonzero(block_ids == block_id)
        return [
            indices[start : start + _TILE_ROWS]
            for start in range(0, len(indices), _TILE_ROWS)
        ]

    return (
        combinations_with_replacement(split_block(low), 2)
        if low == high
        else product(split_block(low), split_block(high))
    )


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the ``left`` and ``right`` roots by union-find, mapping each member to its component's minimum index."""
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots
