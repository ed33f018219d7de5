"""Tokenization and subword hashing for a chunk of texts. Expensive operations run once per distinct word."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowtide.llm import ragged

# The odd 64-bit multiplier used in Fibonacci hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens: each text is a list of ``ids`` indexing into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Words:
        encoded = pc.list_flatten(lists).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), ragged.list_offsets(lists)
        )

    @classmethod
    def of_prose(cls, texts: pa.Array) -> Words:
        """Split on whitespace, lowercase, strip leading and trailing non-letters, and drop empty tokens."""
        tokens = cls.of_lists(pc.utf8_split_whitespace(texts))
        lowercased = pc.utf8_lower(tokens.vocabulary)
        non_letters = "".join(
            character
            for character in set(_concat_strings(lowercased))
            if not character.isalpha()
        )
        trimmed = pc.utf8_trim(lowercased, characters=non_letters).dictionary_encode()
        return cls(
            trimmed.dictionary, trimmed.indices.to_numpy()[tokens.ids], tokens.offsets
        ).without_empty()

    def without_empty(self) -> Words:
        is_nonempty = (pc.binary_length(self.vocabulary).to_numpy() > 0)[self.ids]
        return Words(
            self.vocabulary,
            self.ids[is_nonempty],
            ragged.offsets_after_repeat(is_nonempty, self.offsets),
        )

    def distinct(self) -> Words:
        """Deduplicate the words within each text. Word order is not preserved."""
        pairs = np.sort(ragged.parent_indices(self.offsets) << 32 | self.ids)
        is_first_occurrence = np.diff(pairs, prepend=-1) != 0
        return Words(
            self.vocabulary,
            pairs[is_first_occurrence].astype(np.int32),
            ragged.offsets_after_repeat(is_first_occurrence, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        encoded = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )


@dataclass(frozen=True)
class Subwords:
    """A feature hasher that maps a word and its character n-grams, prefixes and suffixes to ids in ``[0, buckets)``."""

    ngram_sizes: Collection[int]
    affix_sizes: Collection[int]
    buckets: int

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids of each vocabulary word as values and offsets."""
        # Pad each word with a space on both sides, so an affix is a window that includes one of the spaces.
        padded = pc.binary_join_element_wise(
            " ", words.vocabulary.cast(pa.string()), " ", ""
        )
        code_points = np.frombuffer(
            _concat_strings(padded).encode("utf-32-le"), np.uint32
        )
        offsets = ragged.lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        is_word_start = ragged.local_indices(offsets) == 0
        chars_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )

        max_width = max([*self.ngram_sizes, *(size + 1 for size in self.affix_sizes)])
        ids = np.full((len(code_points), max_width + 1), -1, np.int32)
        ids[is_word_start, 0] = self._bucket(words.hashes())
        window_hashes = np.zeros(len(code_points), np.uint64)
        for width in range(1, max_width + 1):
            window_hashes = extend_hashes(
                window_hashes, np.roll(code_points, 1 - width)
            )
            is_feature = np.where(
                is_word_start | (chars_remaining == width),
                width - 1 in self.affix_sizes,
                width in self.ngram_sizes,
            )
            ids[:, width] = np.where(
                is_feature & (chars_remaining >= width), self._bucket(window_hashes), -1
            )
        is_valid = ids >= 0
        return ids[is_valid], ragged.offsets_after_repeat(is_valid.sum(axis=1), offsets)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).astype(np.int32)


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one item to each sequence."""
    mixed = (hashes ^ items) * _GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    return mixed * _GOLDEN_RATIO_64


def _concat_strings(strings: pa.Array) -> str:
    return pc.binary_join(
        ragged.to_lists(strings.cast(pa.string()), np.array([0, len(strings)])), ""
    )[0].as_py()
