"""Estimate how hard a value is to guess from its minimum-cost segmentation into common patterns (Wheeler, 2016).

Costs are measured in bits (log2 of the number of guesses), so segment costs are additive.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from math import ceil, log2
from typing import NamedTuple

import ahocorasick

# Placeholders for secrets in examples and templates. Their guess cost is zero.
PLACEHOLDER_WORDS = """
    access api auth change changeme default dummy empty example fake false goes here hidden insert key me my none null
    optional pass passwd password placeholder redacted replace required sample secret string test the todo token true
    undefined value your
""".split()
# Common password base words, most likely first.
PASSWORD_WORDS = """
    admin letmein welcome login root user guest love iloveyou hello dragon monkey master shadow sunshine princess
    football baseball superman summer winter spring autumn
""".split()
# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
# Maps leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_KEY_POSITIONS = {
    key: (row, 2 * column + row)
    for row, layers in enumerate(KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERNS = [
    (re.compile(f"(?=({_YEAR}))"), log2(100)),
    *(
        (
            re.compile(f"(?=({'[-/._]?'.join(order).replace(_YEAR, year)}))"),
            log2(100 * 366),
        )
        for order in _DATE_ORDERS
        for year in (_YEAR, r"\d\d")
    ),
]
_REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1++", re.DOTALL)
# Per-match penalty for guessing which pattern comes next.
_PATTERN_BITS = 1.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


class GuessCostEstimator:
    """Models an attacker who tries placeholders, then common password words, then ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = ()):
        self._dictionary = ahocorasick.Automaton()
        ranked_words = chain(
            ((1, word) for word in PLACEHOLDER_WORDS),
            enumerate(chain(PASSWORD_WORDS, words), start=2),
        )
        for rank, word in ranked_words:
            if word not in self._dictionary:
                self._dictionary.add_word(word, (len(word), log2(rank)))
        self._dictionary.make_automaton()

    def bits(self, value: str) -> float:
        return sum(segment.bits for segment in self.segments(value))

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, using dynamic programming over its prefixes."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        # Track each prefix's minimum cost and final match. Prefixes that end in brute force have no final match.
        min_cost, last_match = [0.0], {}
        for end, character in enumerate(value, start=1):
            min_cost.append(min_cost[-1] + brute_force_bits(character))
            for match in matches_by_end.pop(end, ()):
                if min_cost[match.start] + match.bits < min_cost[end]:
                    min_cost[end], last_match[end] = (
                        min_cost[match.start] + match.bits,
                        match,
                    )

        path, end = [], len(value)
        while end:
            start = next(
                index
                for index in range(end, -1, -1)
                if index in last_match or index == 0
            )
            path.append(
                last_match.get(end)
                or Segment("brute_force", start, end, min_cost[end] - min_cost[start])
            )
            end = path[-1].start
        return path[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield all pattern matches in ``value``. Matches may overlap."""
        for match in chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
            _match_sequences(value),
        ):
            yield match._replace(bits=match.bits + _PATTERN_BITS)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = "".join(character.lower()[0] for character in value).translate(
            _LEET_TRANSLATION
        )
        for last_index, (length, rank_bits) in self._dictionary.iter(normalized):
            matched_text = value[last_index + 1 - length : last_index + 1]
            uppercase_bits = (
                1 if matched_text.isupper() else sum(map(str.isupper, matched_text))
            )
            leet_bits = sum(
                character in LEET_SUBSTITUTIONS for character in matched_text
            )
            yield Segment(
                "word",
                last_index + 1 - length,
                last_index + 1,
                rank_bits + uppercase_bits + leet_bits,
            )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT_PATTERN.finditer(value):
            yield Segment(
                "repeat",
                *match.span(),
                self.bits(match[1]) + log2(len(match[0]) / len(match[1])),
            )


def count_words_below_cost(bits: float, n_words: int) -> int:
    """Count how many of the ``n_words`` passed to :class:`GuessCostEstimator` cost less than ``bits``.

    Only those words can bring a value's cost below that threshold.
    """
    first_rank = 2 + len(PASSWORD_WORDS)
    if log2(first_rank + n_words) + _PATTERN_BITS <= bits:
        return n_words
    return max(0, ceil(2 ** (bits - _PATTERN_BITS)) - first_rank)


def brute_force_bits(character: str) -> float:
    """Return the cost of brute-forcing the character's class. Uppercase letters are tried after lowercase ones."""
    if character in " -_.":
        return 2.0
    return log2(
        10
        if character.isdigit()
        else 26 if character.islower() else 52 if character.isupper() else 33
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment("date", *match.span(1), bits)


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the start key, the length and each straight run's direction."""
    key_offsets = (
        a and b and (b[0] - a[0], b[1] - a[1])
        for a, b in pairwise(map(_KEY_POSITIONS.get, value))
    )
    start = 0
    for is_walk, group in groupby(key_offsets, _ADJACENT_KEY_OFFSETS.__contains__):
        run_lengths = [len(list(run)) for _, run in groupby(group)]
        if is_walk and sum(run_lengths) >= 2:
            bits = log2(len(_KEY_POSITIONS) / 2 * sum(run_lengths)) + len(
                run_lengths
            ) * log2(len(_ADJACENT_KEY_OFFSETS))
            yield Segment("keyboard_walk", start, start + sum(run_lengths) + 1, bits)
        start += sum(run_lengths)


def _match_sequences(value: str) -> Iterator[Segment]:
    """Yield ascending or descending runs of consecutive characters, such as "abc" or "321"."""
    start = 0
    for delta, run in groupby(ord(b) - ord(a) for a, b in pairwise(value)):
        n_steps = len(list(run))
        if abs(delta) == 1 and n_steps >= 2:
            yield Segment(
                "sequence",
                start,
                start + n_steps + 1,
                brute_force_bits(value[start]) + log2(2 * n_steps),
            )
        start += n_steps
