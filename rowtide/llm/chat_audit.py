"""Conversation digests for validating a formatted training set against its source turns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.chat import parse_conversations
from rowtide.llm.frames import materialize_lookup

_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
# Maps each hashed text column to its output digest column.
_DIGESTS = {"transcript": "turns_sha256", "trained": "loss_sha256"}


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of the turns and training text parsed from each conversation.

    Hashing is order-dependent, so all parts of a multi-part conversation are streamed through a single task, which
    holds one batch in memory at a time. Rows with a null id form one conversation. Empty input yields no rows.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    trained_text = F.array_join("trained", "")
    parts_df = parse_conversations(conversations).select(
        "conv_id",
        "part",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(transcript, "").alias("transcript"),
        F.length(trained_text).cast("long").alias("loss_chars"),
        trained_text.alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    digests_df = parts_df.withColumns(
        {column: F.sha2(column, 256) for column in _DIGESTS}
    )
    multipart_keys_df = materialize_lookup(
        conversations.where("part > 0")
        .select(F.xxhash64("conv_id").alias("hash"))
        .distinct()
    )
    if not multipart_keys_df.isEmpty():
        join_condition = F.xxhash64("conv_id") == F.col("hash")
        multipart_df = parts_df.join(
            multipart_keys_df, join_condition, "left_semi"
        ).repartition("conv_id")
        multipart_digests_df = multipart_df.sortWithinPartitions(
            "conv_id", "part"
        ).mapInArrow(_digest_sorted_parts, parts_df.schema)
        digests_df = digests_df.join(
            multipart_keys_df, join_condition, "left_anti"
        ).union(multipart_digests_df)
    return digests_df.drop("part").withColumnsRenamed(_DIGESTS)


def _digest_sorted_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each conversation's consecutive parts into one row, summing the counts and hashing the texts."""
    parts = ((batch.schema, part) for batch in batches for part in batch.to_pylist())
    for (schema, conv_id), group in groupby(
        parts, lambda entry: (entry[0], entry[1]["conv_id"])
    ):
        counts, hashers = Counter(), {column: sha256() for column in _DIGESTS}
        for _, part in group:
            counts.update({column: part[column] for column in _COUNTS})
            for column, hasher in hashers.items():
                hasher.update(part[column].encode())
        digests = {column: hasher.hexdigest() for column, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, "part": 0, **counts, **digests}], schema
        )
