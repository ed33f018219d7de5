"""Exact Jaccard self-join on word shingles, using the size-aware algorithm of Deng, Tao and Li (2018).

Similar sets share at least two of their rarest shingles (see :mod:`rowtide.llm.shingles`). A *small* set uses each pair
of these shingles as a blocking key and is compared only with sets that share a key. A *large* set would have too many
pairs, so it probes the inverted list of each rare shingle instead. The size boundary minimizes the total cost.

Near duplicates co-occur in many inverted lists, so lists with the same minimum id are merged into one cell. Each set is
shuffled once to each of its cells, where exact overlaps are computed.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import links, ragged
from rowtide.llm.frames import as_text, materialize, materialize_lookup
from rowtide.llm.shingles import build_shingle_sets

# Shuffling one row costs about as much as scanning this many entries of an inverted list inside a task.
_COST_PER_ROW = 256
# Sets of at least this size are large regardless of estimated cost, which bounds the array of pair keys per set.
_MAX_SIZE_BOUNDARY = 1024
_SHINGLES_PER_BLOCK = 500_000
_LISTS_PER_BATCH = 4096

_PAIR_KEYS_SQL = "flatten(transform(rarest, (a, i) -> transform(slice(rarest, i + 2, size(rarest)), b -> xxhash64(a, b))))"
_SINGLE_KEYS_SQL = "slice(rarest, 1, size(rarest) - 1)"


def cluster_similar_documents(
    docs: DataFrame,
    *,
    n_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = True,
    boundary: int | None = None,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs whose ``n_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per document: its id, ``n_shingles``, ``component_id`` (the minimum id in its connected component),
    ``n_links`` (the number of directly linked documents) and ``n_rows``. ``boundary`` (the minimum size of a large
    set) and ``block_rows`` affect performance only.

    Counting links requires comparing every pair in a group of near duplicates. With ``count_links=False``, ``n_links``
    is omitted and the same clusters are found at a cost linear in the group size.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``n_words`` words yields one
    shingle; a null or blank text yields none and matches nothing. Texts are never truncated, and the threshold is
    inclusive. Rows with the same id are treated as one document using their maximum text, and ``n_rows`` counts
    them. Rows with a null id are excluded, and other columns are ignored.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.nvl(as_text(text_column), F.lit("")).alias("text"),
    )
    shingle_sets = materialize(
        build_shingle_sets(texts.where("id IS NOT NULL"), n_words, ratio)
    )
    unique_sets = materialize(
        links.deduplicate_by_digest(shingle_sets, ["size", "rarest", "frequency"])
    )

    cells = _assign_cells(
        _build_postings(
            unique_sets,
            choose_size_boundary(unique_sets) if boundary is None else boundary,
            ratio,
        )
    )
    block_share = F.greatest(F.lit(1 / block_rows), F.col("size") / _SHINGLES_PER_BLOCK)
    shares = cells.select(
        "id", F.explode("cells").alias("cell"), block_share.alias("share")
    )
    members = (
        cells.join(
            shingle_sets.where("digest IS NOT NULL").select("id", "shingles"), "id"
        )
        .withColumn("cell", F.explode("cells"))
        .selectExpr(
            "cell",
            "id",
            "copies",
            "size",
            "shingles",
            "filter(cells, other -> other < cell) AS earlier_cells",
        )
    )
    find_links = links.link_in_tiles if count_links else links.connect_in_tiles
    matches = find_links(members, shares, partial(_match_by_jaccard, threshold=ratio))
    components = links.assign_components(
        shingle_sets.select("id", "digest", "size", "n_rows"), unique_sets, matches
    )
    count_columns = ("n_links", "n_rows") if count_links else ("n_rows",)
    return components.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        *count_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    n_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, the one with the minimum id, from each cluster found by :func:`cluster_similar_documents`.

    All columns are preserved. Rows with a null id belong to no cluster and are always kept.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.struct("*").alias("row"),
    )
    clusters = cluster_similar_documents(
        rows, n_words=n_words, threshold=threshold, id_column="id", count_links=False
    )
    duplicate_ids = clusters.where("id <> component_id OR n_rows > 1").selectExpr(
        "id", "id = component_id AS stays"
    )
    duplicate_ids = materialize_lookup(duplicate_ids)
    deduplicated = rows.join(duplicate_ids, "id", "left_anti").select("row")
    if not (repeated_ids := duplicate_ids.where("stays")).isEmpty():
        sort_key = F.struct("text", F.to_json("row"))
        representatives = (
            rows.join(repeated_ids, "id", "left_semi")
            .groupBy("id")
            .agg(F.max_by("row", sort_key).alias("row"))
        )
        deduplicated = deduplicated.union(representatives.select("row"))
    return deduplicated.select("row.*")


def choose_size_boundary(unique_sets: DataFrame) -> int:
    """Return the size boundary between small and large sets that minimizes the total estimated cost."""
    small_cost_sql = f"{_COST_PER_ROW} * n * (n - 1) / 2"
    large_cost_sql = f"(n - 1) * ({_COST_PER_ROW} + greatest(frequency - copies, 1))"
    savings = (
        unique_sets.where(F.col("size") < _MAX_SIZE_BOUNDARY)
        .withColumn("n", F.size("rarest").cast("double"))
        .groupBy("size")
        .agg(F.expr(f"sum({large_cost_sql} - {small_cost_sql})"))
    )
    cumulative_savings = np.zeros(_MAX_SIZE_BOUNDARY + 1)
    for size, saving in savings.collect():
        cumulative_savings[size + 1 :] += saving
    return int(cumulative_savings.argmax())


def _build_postings(
    unique_sets: DataFrame, boundary: int, threshold: Fraction
) -> DataFrame:
    """Build one posting per set and index ``key``; ``seeks`` marks the keys that the set probes for candidates.

    Small sets close enough to the boundary to match a large set are also indexed by single shingles, so that large
    sets can find them.
    """
    is_small = F.col("size") < boundary
    can_match_large = (
        F.col("size") * threshold.denominator >= boundary * threshold.numerator
    )
    keyed = unique_sets.withColumns(
        {
            "subsets": F.when(is_small, F.expr(_PAIR_KEYS_SQL)).otherwise(F.array()),
            "singles": F.when(can_match_large, F.expr(_SINGLE_KEYS_SQL)).otherwise(
                F.array()
            ),
        }
    )
    keyed = keyed.withColumn(
        "n_sought",
        F.size(F.when(is_small, F.col("subsets")).otherwise(F.col("singles"))),
    )
    postings = keyed.selectExpr(
        "id",
        "size",
        "copies",
        "n_sought",
        "posexplode(subsets || singles) AS (place, key)",
    )
    return postings.selectExpr(
        "key", "id", "size", "copies", "place < n_sought AS seeks"
    )


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Return the ``cells`` of each set that has candidates. A cell's id is the minimum set id in its inverted lists."""
    candidate_lists = (
        postings.groupBy("key")
        .agg(
            F.min("id").alias("cell"),
            F.expr("count(*) > 1 AND bool_or(seeks) AS has_candidates"),
        )
        .where("has_candidates")
    )
    candidates = postings.join(
        materialize(candidate_lists.select("key", "cell")), "key"
    )
    return materialize(
        candidates.groupBy("id", "size", "copies").agg(
            F.collect_set("cell").alias("cells")
        )
    )


def _match_by_jaccard(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> np.ndarray:
    """Return a boolean match matrix. A pair is reported only in its first shared cell to avoid double counting."""
    intersection = _count_overlaps(left["shingles"], right["shingles"])
    union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - intersection
    is_similar = intersection * threshold.denominator >= union * threshold.numerator
    return is_similar & (
        _count_overlaps(left["earlier_cells"], right["earlier_cells"]) == 0
    )


def _count_overlaps(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets.

    Each shared element's inverted list is a binary row vector, so one matrix product scans thousands of lists.
    """
    elements = pc.unique(pc.list_flatten(left))
    elements = elements.filter(pc.is_in(elements, pc.list_flatten(right)))
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(elements), _LISTS_PER_BATCH):
        batch = elements[start : start + _LISTS_PER_BATCH]
        counts += (
            _build_inverted_lists(left, batch).T @ _build_inverted_lists(right, batch)
        ).astype(np.int64)
    return counts


def _build_inverted_lists(sets: pa.ChunkedArray, elements: pa.Array) -> np.ndarray:
    element_indices = (
        pc.index_in(pc.list_flatten(sets), elements).fill_null(len(elements)).to_numpy()
    )
    inverted_lists = np.zeros((len(elements) + 1, len(sets)), np.float32)
    inverted_lists[
        element_indices, ragged.parent_indices(ragged.list_offsets(sets))
    ] = 1
    return inverted_lists[:-1]
