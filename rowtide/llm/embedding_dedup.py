"""Near-duplicate embedding detection by cosine similarity, with an int8 prefilter and float64 verification.

A unit vector ``u`` is quantized as ``scale * codes``, leaving a residual with L2 norm ``error``. By the
Cauchy-Schwarz inequality, the cosine similarity of two vectors exceeds the dot product of their quantized forms by at
most ``error_a + error_b + error_a * error_b``. The prefilter therefore has no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import links, ragged
from rowtide.llm.frames import materialize

_MAX_QUANTIZED_VALUE = 127
# Up to this many dimensions, dot products of codes stay below 2 ** 24 and are therefore exact in float32.
_MAX_EXACT_DIMENSIONS = 1024
# Well above the float32 rounding error that the prefilter itself can accumulate.
_ROUNDING_TOLERANCE = 1e-5
_VALUES_PER_BATCH = 1 << 20
_VALUES_PER_BLOCK = 4 << 20

_IS_VALID_VECTOR = """
    label IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> nvl(abs(x) < double('inf'), false))
"""


def cluster_similar_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    block_rows: int = 32_768,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold``, within each label if ``label_column`` is set.

    Returns one row per vector: its id, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). The cost is quadratic in the
    number of distinct vectors per label. Comparisons run in tiles of about ``block_rows`` by ``block_rows``, smaller
    for high-dimensional vectors, and each vector is shuffled once per block of its label.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    value. Vectors with different dimensions never link, and identical ones always do. Rows are deduplicated by id,
    keeping the maximum vector. Rows with a null id are dropped, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    label = F.lit(0) if label_column is None else F.col(label_column)
    row_struct = F.struct(F.col(vector_column).alias("vector"), label.alias("label"))
    hashed_df = materialize(
        vectors.select(
            F.col(id_column).cast("long").alias("id"), row_struct.alias("row")
        )
        .where("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max("row").alias("row"))
        .select("id", "row.*", F.unhex(F.sha2(F.to_json("row"), 256)).alias("digest"))
        .withColumn("digest", F.when(F.expr(_IS_VALID_VECTOR), F.col("digest")))
    )
    quantized = F.arrow_udf(
        quantise, "codes array<tinyint>, scale double, error double"
    )("vector")
    distinct_df = materialize(
        links.deduplicate_by_digest(hashed_df, ["label", "vector"]).withColumn(
            "quantised", quantized
        )
    )

    blocking_key = F.to_json(F.struct("label", F.size("vector"))).alias("cell")
    members_df = distinct_df.select(
        blocking_key, "id", "copies", "vector", "quantised.*"
    )
    block_shares_df = members_df.select(
        "cell",
        F.greatest(F.lit(1 / block_rows), F.size("codes") / _VALUES_PER_BLOCK).alias(
            "share"
        ),
    )
    links_df = links.link_in_tiles(
        members_df, block_shares_df, partial(_match_by_cosine, threshold=threshold)
    )
    components_df = links.assign_components(
        hashed_df.select("id", "digest"), distinct_df, links_df
    )
    return components_df.select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.expr("id = component_id AS kept"),
    )


def quantise(vectors: pa.Array) -> pa.Array:
    """Normalize and quantize non-zero vectors, returning int8 ``codes``, their ``scale`` and the L2 ``error``."""
    values, offsets = ragged.from_lists(vectors)
    vector_indices = ragged.parent_indices(offsets)
    scaled = (
        values.astype(np.float64)
        / np.maximum.reduceat(np.abs(values), offsets[:-1])[vector_indices]
        * _MAX_QUANTIZED_VALUE
    )
    codes = np.rint(scaled)
    scale = 1 / np.sqrt(ragged.segment_sums(scaled**2, offsets))
    error = scale * np.sqrt(ragged.segment_sums((scaled - codes) ** 2, offsets))
    fields = {
        "codes": ragged.to_lists(codes.astype(np.int8), offsets),
        "scale": scale,
        "error": error,
    }
    return pa.record_batch(fields).to_struct_array()


def cosine_upper_bounds(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return an upper bound on the cosine similarity of each left-right pair, using only the quantized vectors."""
    dtype = np.float32 if len(left["codes"][0]) <= _MAX_EXACT_DIMENSIONS else np.float64
    left_scale, left_error = (
        left[name].to_numpy().astype(dtype)[:, None] for name in ("scale", "error")
    )
    right_scale, right_error = (
        right[name].to_numpy().astype(dtype) for name in ("scale", "error")
    )
    upper_bounds = (
        ragged.to_matrix(left["codes"], dtype)
        @ ragged.to_matrix(right["codes"], dtype).T
    )
    upper_bounds *= left_scale
    upper_bounds *= right_scale
    upper_bounds += left_error * (1 + right_error)
    upper_bounds += right_error + _ROUNDING_TOLERANCE
    return upper_bounds


def _match_by_cosine(left: pa.Table, right: pa.Table, threshold: float) -> np.ndarray:
    match_mask = cosine_upper_bounds(left, right) >= threshold
    left_indices, right_indices = np.nonzero(match_mask)
    (a, a_sq_norms), (b, b_sq_norms) = _to_full_precision(left), _to_full_precision(
        right
    )
    batch_size = max(1, _VALUES_PER_BATCH // a.shape[1])
    for start in range(0, len(left_indices), batch_size):
        i = left_indices[start : start + batch_size]
        j = right_indices[start : start + batch_size]
        match_mask[i, j] = (
            np.einsum("pd,pd->p", a[i], b[j]) / np.sqrt(a_sq_norms[i] * b_sq_norms[j])
            >= threshold
        )
    return match_mask


def _to_full_precision(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors and their squared norms, after exact power-of-two scaling to prevent overflow."""
    vectors = ragged.to_matrix(block["vector"], np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.einsum("vd,vd->v", vectors, vectors)
