"""Byte-level BPE as relational queries, run by an in-process DuckDB in each Spark task.

Spark pre-tokenizes each text into words. Words not in the task's cache are expanded to one row per byte. A recursive
query joins these rows to the merge table and merges each word's leftmost lowest-rank pair, until no merge applies.
Decoding joins ids to the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.llm import ragged
from rowtide.llm.frames import as_text
from rowtide.llm.words import Words

# The pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_WORDS_PER_BATCH = 1_000_000
_ROWS_PER_BATCH = 250_000
_MAX_CACHE_BYTES = 16 << 20
_LONG_WORD_BYTES = 256

# A token's id is also the rank of every merge that produces it. Each row stores the next token, so an iteration needs
# no sort: the merged pair's left row is dropped, and the rows on both sides of it are updated with the new token.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, following, is_final) AS (
    SELECT word, place, token, following, false FROM byte_rows
    UNION ALL (
        WITH best AS (
            SELECT word, min((merged::BIGINT << 32) + place) AS pair
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT is_final
            GROUP BY word
        )
        SELECT word,
               CASE WHEN place > chosen THEN place - 1 ELSE place END,
               CASE WHEN place = chosen + 1 THEN merged ELSE token END,
               CASE WHEN place = chosen - 1 THEN merged ELSE following END,
               chosen IS NULL
        FROM tokens
        LEFT JOIN (SELECT word, (pair >> 32)::INT AS merged, (pair & 4294967295)::INT AS chosen FROM best) USING (word)
        WHERE NOT is_final AND place IS DISTINCT FROM chosen
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
"""

# One merge per iteration takes quadratic time on a long word, so this query applies all safe merges at once. In a
# trained vocabulary a merge only enables merges of higher rank. A pair is therefore safe if no lower rank occurs within
# the maximum token length. In a run of identical tokens, it must also be odd-numbered, with all earlier pairs safe too.
MERGE_LONG_WORD_PAIRS_SQL = """
WITH RECURSIVE tokens(word, place, token, is_final) AS (
    SELECT word, place, token, false FROM byte_rows
    UNION ALL (
        WITH paired AS (
            SELECT word, (row_number() OVER along)::INT AS place, token, lead(token) OVER along AS following
            FROM tokens WHERE NOT is_final WINDOW along AS (PARTITION BY word ORDER BY tokens.place)
        ), ranked AS (
            SELECT word, place, token, merged,
                   merged IS DISTINCT FROM lag(merged) OVER along AS starts_run,
                   merged = min(merged) OVER (along ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS is_least
            FROM paired LEFT JOIN merges USING (token, following) WINDOW along AS (PARTITION BY word ORDER BY place)
        ), runs AS (
            SELECT *, max(if(starts_run, place, 0)) OVER along AS run_start,
                      max(if(is_least, 0, place)) OVER along AS last_in_doubt
            FROM ranked WINDOW along AS (PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING)
        ), decided AS (
            SELECT *, last_in_doubt < run_start AND (place - run_start) % 2 = 0 AS is_chosen FROM runs
        )
        SELECT word, place, if(is_chosen, merged, token), count(merged) OVER (PARTITION BY word) = 0
        FROM decided QUALIFY NOT lag(is_chosen, 1, false) OVER (PARTITION BY word ORDER BY place)
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY word, place
"""

DECODE_TOKENS_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS bytes
FROM id_rows JOIN vocabulary USING (token)
GROUP BY text
"""


class BytePairCodec:
    """Column functions that encode and decode with a trained vocabulary, given as ``ranks`` of byte strings.

    Each match of ``pattern`` is encoded separately, and there are no special tokens. The pattern runs in the JVM, with
    Arrow's Unicode letter and number classes. Texts and words are never truncated; a null text is treated as empty and
    has no ids. Rows are processed independently, so duplicate rows get identical results regardless of other columns.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._pattern = pattern
        self._vocabulary = pa.table(
            {"bytes": list(ranks), "token": pa.array(ranks.values(), pa.int32())}
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._merges = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "merged"],
        )

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a file with one Base64-encoded token and its rank per line. Executors do not need access to the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text into token ids."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_TaskCodec(self._vocabulary, self._merges)) as codec:
                yield from codec.encode(batches)

        return encode(self._words(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a list of token ids into bytes. A null list is treated as empty; null and unknown ids are skipped."""

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_TaskCodec(self._vocabulary, self._merges)) as codec:
                yield from map(codec.decode, batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of a text's ``ids`` and their ``decoded`` bytes. One UDF avoids an extra JVM transfer."""

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with closing(_TaskCodec(self._vocabulary, self._merges)) as codec:
                for ids in codec.encode(batches):
                    yield pa.StructArray.from_arrays(
                        [ids, codec.decode(ids)], ["ids", "decoded"]
                    )

        return round_trip(self._words(text))

    def _words(self, text: Column | str) -> Column:
        return F.regexp_extract_all(
            as_text(text), F.lit(f"(?U){_extend_unicode_classes(self._pattern)}"), 0
        )


@cache
def _extend_unicode_classes(pattern: str) -> str:
    """Extend a pattern's letter and number classes with code points too recent for the JVM's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    for char_class, is_member in (
        (r"\p{L}", pc.utf8_is_alpha),
        (r"\p{N}", pc.utf8_is_numeric),
    ):
        members = code_points[is_member(characters).to_numpy(zero_copy_only=False)]
        runs = np.split(members, np.flatnonzero(np.diff(members) > 1) + 1)
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
        pattern = pattern.replace(char_class, rf"[{char_class}[\p{{Cn}}&&[{ranges}]]]")
    return pattern


class _TaskCodec:
    """Per-task codec with a DuckDB connection and a cache of token ids for recently seen words."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.register("given_merges", merges)
        self._database.register("given_vocabulary", vocabulary)
        self._database.execute("CREATE TABLE merges AS FROM given_merges")
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT token, hex(bytes) AS digits FROM given_vocabulary"
        )
        self._tokens = vocabulary["bytes"].combine_chunks()
        self._token_ids = vocabulary["token"].to_numpy()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = self._token_ids[
            pc.index_in(single_bytes, self._tokens).to_numpy()
        ]
        self._reach = pc.max(pc.binary_length(self._tokens)).as_py()
        self._forget()

    def close(self) -> None:
        self._database.close()

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Encode lists of words into lists of token ids."""
        for batch in batches:
            for chunk in ragged.iter_chunks(
                ragged.list_offsets(batch), _WORDS_PER_BATCH
            ):
                words = Words.of_lists(batch[chunk])
                ids = self._ids_of(words.vocabulary.cast(pa.binary())).take(words.ids)
                yield ragged.to_lists(
                    ids.flatten(), ragged.list_offsets(ids)[words.offsets]
                )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        decoded = [pa.array([], pa.binary())]
        for chunk in ragged.iter_chunks(ragged.list_offsets(id_lists), _ROWS_PER_BATCH):
            batch = id_lists[chunk]
            offsets = ragged.list_offsets(batch)
            text_indices, positions = np.array(
                [ragged.parent_indices(offsets), ragged.local_indices(offsets)],
                np.int32,
            )
            joined = self._run(
                DECODE_TOKENS_SQL,
                id_rows=pa.table(
                    {"text": text_indices, "place": positions, "token": batch.flatten()}
                ),
            )
            ordered_bytes = joined["bytes"].take(
                pc.index_in(np.arange(len(batch)), joined["text"])
            )
            decoded.append(
                ordered_bytes.combine_chunks().cast(pa.binary()).fill_null(b"")
            )
        return pa.concat_arrays(decoded)

    def _forget(self) -> None:
        """Reset the cache so it holds only single-token words."""
        self._known, self._known_ids = self._tokens, ragged.from_matrix(
            self._token_ids[:, None]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        is_uncached = cache_indices < 0
        is_long = pc.binary_length(words).to_numpy() > _LONG_WORD_BYTES
        query_masks = {
            MERGE_PAIRS_SQL: ~is_long,
            MERGE_LONG_WORD_PAIRS_SQL.format(reach=self._reach): is_long,
        }
        for query, mask in query_masks.items():
            uncached = words.filter(is_uncached & mask)
            cache_indices[is_uncached & mask] = len(self._known) + np.arange(
                len(uncached)
            )
            chunks = ragged.iter_chunks(ragged.text_offsets(uncached), _ROWS_PER_BATCH)
            self._known = pa.concat_arrays([self._known, uncached])
            self._known_ids = pa.concat_arrays(
                [
                    self._known_ids,
                    *(self._contract(uncached[chunk], query) for chunk in chunks),
                ]
            )
        return self._known_ids.take(cache_indices)

    def _contract(self, words: pa.Array, query: str) -> pa.Array:
        offsets = ragged.text_offsets(words)
        tokens = self._byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = np.array(
            [
                ragged.parent_indices(offsets),
                ragged.local_indices(offsets),
                tokens,
                next_tokens,
            ],
            np.int32,
        )
        merged = self._run(
            query,
            byte_rows=pa.table(list(columns), ["word", "place", "token", "following"]),
        )
        return ragged.to_lists(
            merged["token"].to_numpy(),
            ragged.lengths_to_offsets(np.bincount(merged["word"].to_numpy())),
        )

    def _run(self, query: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(query).to_arrow_table()
