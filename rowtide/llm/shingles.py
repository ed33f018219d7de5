"""Build each document's word shingle set and find its rarest shingles using exact corpus-wide counts.

Shuffling one row per shingle would move many times more data than the corpus itself, so documents are hash-partitioned
into chunks. Each chunk's partial counts are shuffled as arrays to buckets for aggregation, and totals greater than one
are joined back to the chunk. A shingle costs at most one array entry per chunk, regardless of its frequency.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import ragged
from rowtide.llm.words import Words, extend_hashes

_CHUNKS_PER_BUCKET = 4
_COUNTS_SCHEMA = "chunk long, bucket long, fingerprints array<int>, counts array<int>"
_SETS_SCHEMA = "id long, n_rows long, size long, digest binary, shingles array<long>, rarest array<long>, frequency long"
_MAX_COUNT = np.iinfo(np.int32).max


def build_shingle_sets(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per ``id`` in ``texts``, with its input row count ``n_rows`` and shingle set ``size``.

    Prefix filtering relies on a matching set missing at most ``size - ceil(threshold * size)`` of a set's shingles.
    Under a global ordering, the first two shingles a matching pair shares therefore fall within a prefix of that length
    plus two in each set. Shingles are ordered by ascending frequency, and ``rarest`` holds this prefix, excluding
    shingles unique to the document.

    If too few shingles are shared to meet the threshold, the document has no match and its ``digest`` is null.
    Otherwise ``digest`` identifies the set, ``shingles`` holds its 64-bit hashes, and ``frequency`` is the mean count
    of the shingles in ``rarest``.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_chunks = max(parallelism, math.ceil(total_bytes / ragged.CHUNK_BYTES))
    n_buckets = max(parallelism, n_chunks // _CHUNKS_PER_BUCKET)

    def to_count_keys(hashes: np.ndarray) -> np.ndarray:
        """Pack the bucket id and low 32 hash bits into a key. Collisions inflate counts but never drop a match."""
        return (hashes >> 32) % n_buckets << 32 | hashes & 0xFFFFFFFF

    def count_shingles(chunk: pa.Table) -> pa.Table:
        hashes, _ = hash_shingles(
            _deduplicate_documents(chunk)["text"].combine_chunks(), n_words
        )
        keys, counts = np.unique(to_count_keys(hashes), return_counts=True)
        buckets, lengths = np.unique(keys >> 32, return_counts=True)
        shuffle_keys = pa.table(
            {
                "chunk": np.full(len(buckets), chunk["chunk"][0].as_py()),
                "bucket": buckets,
            }
        )
        return _with_counts(
            shuffle_keys,
            keys.astype(np.int32),
            counts,
            ragged.lengths_to_offsets(lengths),
        )

    def summarize_chunk(chunk: pa.Table, totals: pa.Table) -> pa.Table:
        documents = _deduplicate_documents(chunk)
        hashes, offsets = hash_shingles(documents["text"].combine_chunks(), n_words)
        set_columns = _summarize_sets(
            hashes, offsets, _look_up_counts(to_count_keys(hashes), totals), threshold
        )
        return pa.table(
            {"id": documents["id"], "n_rows": documents["n_rows"], **set_columns}
        )

    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks))
    ).groupBy("chunk")
    totals_df = (
        chunks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket, _COUNTS_SCHEMA)
    )
    return chunks.cogroup(totals_df.groupBy("chunk")).applyInArrow(
        summarize_chunk, _SETS_SCHEMA
    )


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as values and offsets.

    A text with at least one but fewer than ``n_words`` words produces a single shingle.
    """
    words = Words.of_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    ).without_empty()
    word_hashes = words.hashes()[words.ids]
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    starts = ragged.concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = np.zeros(len(starts), np.uint64)
    for shift in range(n_words):
        hashes = extend_hashes(
            hashes,
            word_hashes.take(starts + shift, mode="clip") * (starts + shift < ends),
        )

    hashes = hashes.view(np.int64)
    offsets = ragged.lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = (ragged.local_indices(offsets) == 0) | (
        hashes != np.roll(hashes, 1)
    )
    return hashes[is_first_occurrence], ragged.offsets_after_repeat(
        is_first_occurrence, offsets
    )


def _deduplicate_documents(chunk: pa.Table) -> pa.Table:
    """Deduplicate by id, keeping the maximum text and recording the input row count as ``n_rows``."""
    deduplicated = chunk.group_by("id", use_threads=False).aggregate(
        [("text", "max"), ([], "count_all")]
    )
    return deduplicated.rename_columns({"text_max": "text", "count_all": "n_rows"})


def _with_counts(
    shuffle_keys: pa.Table,
    fingerprints: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    with_fingerprints = shuffle_keys.append_column(
        "fingerprints", ragged.to_lists(fingerprints, offsets)
    )
    return with_fingerprints.append_column(
        "counts",
        ragged.to_lists(np.minimum(counts, _MAX_COUNT).astype(np.int32), offsets),
    )


def _aggregate_bucket(bucket: pa.Table) -> pa.Table:
    fingerprints, offsets = ragged.from_lists(bucket["fingerprints"])
    group_ids = np.unique(fingerprints, return_inverse=True)[1]
    totals = np.bincount(group_ids, ragged.from_lists(bucket["counts"])[0])[group_ids]
    is_shared = totals > 1
    shuffle_keys = bucket.select(["chunk", "bucket"])
    return _with_counts(
        shuffle_keys,
        fingerprints[is_shared],
        totals[is_shared],
        ragged.offsets_after_repeat(is_shared, offsets),
    )


def _look_up_counts(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up the corpus-wide count of each key, defaulting to 1 for keys missing from ``totals``."""
    fingerprints, offsets = ragged.from_lists(totals["fingerprints"])
    shared_keys = np.repeat(
        totals["bucket"].to_numpy(), np.diff(offsets)
    ) << 32 | fingerprints.view(np.uint32)
    return (
        pc.list_flatten(totals["counts"])
        .take(pc.index_in(keys, pa.array(shared_keys)))
        .fill_null(1)
        .to_numpy()
    )


def _summarize_sets(
    hashes: np.ndarray, offsets: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> dict[str, pa.Array]:
    sizes = np.diff(offsets)
    doc_indices = ragged.parent_indices(offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    n_shared = np.bincount(doc_indices[counts > 1], minlength=len(sizes))
    is_candidate = (n_shared >= min_overlap) & (sizes > 0)

    shared_indices = np.flatnonzero((counts > 1) & is_candidate[doc_indices])
    frequency_order = shared_indices[
        np.argsort(
            doc_indices[shared_indices] << 32 | counts[shared_indices], kind="stable"
        )
    ]
    prefix_lengths = np.minimum(n_shared - min_overlap + 2, n_shared) * is_candidate
    prefix_indices = frequency_order[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(n_shared * is_candidate)[:-1], prefix_lengths
        )
    ]
    prefix_offsets = ragged.lengths_to_offsets(prefix_lengths)
    # If one shared shingle is enough for a match, append a common sentinel to serve as the second.
    needs_sentinel = is_candidate & (min_overlap == 1)
    padded_prefixes = np.insert(
        hashes[prefix_indices], prefix_offsets[1:][needs_sentinel], 0
    )

    digests = [
        xxhash.xxh3_128_digest(hashes[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return {
        "size": pa.array(sizes),
        "digest": pa.array(digests, pa.binary(), mask=~is_candidate),
        "shingles": ragged.to_lists(
            hashes[is_candidate[doc_indices]],
            ragged.lengths_to_offsets(sizes * is_candidate),
        ),
        "rarest": ragged.to_lists(
            padded_prefixes, ragged.lengths_to_offsets(prefix_lengths + needs_sentinel)
        ),
        "frequency": pa.array(
            ragged.segment_sums(counts[prefix_indices].astype(np.int64), prefix_offsets)
            // np.maximum(prefix_lengths, 1)
        ),
    }
