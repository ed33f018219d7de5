"""Secret detection and redaction.

Three kinds are detected by pattern alone: ``assign``, ``access`` and ``hex``. A fourth, ``credential``, covers any other
value that appears in a password or key context and whose guess cost is too high for a placeholder or ordinary word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.llm import ragged
from rowtide.llm.frames import as_text
from rowtide.llm.guess_cost import GuessCostEstimator, count_words_below_cost
from rowtide.llm.words import Words

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
_NAME_PATTERN = r"(?i:pass(?:word|wd|phrase|code|wort)|pwd|mot de passe|contraseña|secret|token|(?:api|access|secret)[_-]?key)"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
# Contexts that mark a value as a potential credential.
CONTEXT_PATTERNS = (
    rf"""{_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE_PATTERN}""",
    rf"(?i:pass(?:word|phrase|code) (?:is|was):?|--password) +{_VALUE_PATTERN}",
    r"://[^\s:/@]+:([^\s/@]+)@",
    r"(?i:authorization: *basic|bearer) +([A-Za-z0-9+/_.=~-]{16,})",
)
SECRET_KINDS = (*SECRET_PATTERNS, "credential")

# Variables, template fields and function calls reference a secret but are not secrets themselves.
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+$|\$?[{(]|<.*>$|%\w+%$|[A-Za-z_.]+[(\[](?:$|.*\]$)"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "bits": pa.float64(),
        "match_start": pa.int32(),
    }
)
_MAX_BUFFERED_WORDS = 1_000_000


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float
    match_start: int


def find_secrets(
    text: Column | str, words: Sequence[str] = (), min_bits: float = 20.0
) -> Column:
    """Find all secrets in a text: ``kind``, ``start`` and exclusive ``end`` in code points, and guess cost in ``bits``.

    For ``assign``, ``match_start`` is the start of the key name, such as ``token=``. Otherwise it equals ``start``.

    ``words`` lists common words by descending frequency, as returned by :func:`find_common_words`. A ``credential`` is
    reported only if its guess cost is at least ``min_bits``; other kinds are always reported. Spans may overlap and are
    sorted by start, then in ``SECRET_KINDS`` order. Null or empty text yields no spans. Rows are processed
    independently, so duplicate rows get identical results and other columns are ignored.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: int, end: int, bits: double, match_start: int>>"
    )
    def find_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, spans_per_text in _scan_batches(batches, words, min_bits):
            yield pa.array(spans_per_text, pa.list_(_SPAN_TYPE))

    return find_secrets(as_text(text))


def redact(
    text: Column | str,
    words: Sequence[str] = (),
    min_bits: float = 20.0,
    replacement: str = "[SECRET]",
) -> Column:
    """Replace the spans found by :func:`find_secrets` with ``replacement``, merging overlaps. Nulls are preserved."""

    @F.arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts, spans_per_text in _scan_batches(batches, words, min_bits):
            redacted = [
                _mask_spans(text.as_py(), spans, replacement) if spans else None
                for text, spans in zip(texts, spans_per_text)
            ]
            yield pa.array(redacted, pa.string())

    return F.coalesce(redact(as_text(text)), as_text(text))


def find_secret_spans(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> list[Span]:
    pattern_spans = [
        Span(kind, *match.span(match.lastindex), estimator.bits(value), match.start())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(value := match[match.lastindex]) >= min_length
    ]
    context_spans = {
        span
        for pattern in CONTEXT_PATTERNS
        for span in _find_value_spans(pattern, text)
    }
    credential_spans = [
        Span("credential", start, end, bits, start)
        for start, end in context_spans
        - {(span.start, span.end) for span in pattern_spans}
        if not _REFERENCE_PATTERN.match(text[start:end])
        and (bits := estimator.bits(text[start:end])) >= min_bits
    ]
    return sorted(
        pattern_spans + credential_spans,
        key=lambda span: (span.start, SECRET_KINDS.index(span.kind), span.end),
    )


def find_common_words(
    docs: DataFrame,
    *,
    text_column: str = "text",
    min_bits: float = 20.0,
    min_docs: int = 5,
) -> list[str]:
    """Return words of 3 to 32 letters that occur in at least ``min_docs`` documents, by descending document frequency.

    The list is truncated where a word's rank alone costs ``min_bits``. Later words cannot bring a value below that
    threshold, so a scan with the same ``min_bits`` finds exactly the same spans as with the full list.

    Values in a credential context are excluded, so frequently leaked passwords do not become common words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for texts in ragged.iter_text_chunks(batch["text"] for batch in batches):
            words = Words.of_prose(
                pc.replace_substring_regex(texts, "|".join(CONTEXT_PATTERNS), " ")
            ).distinct()
            counts = pa.table(
                {
                    "word": words.vocabulary,
                    "n": np.bincount(words.ids, minlength=len(words.vocabulary)),
                }
            )
            lengths = pc.utf8_length(words.vocabulary).to_numpy()
            partial_counts.append(
                counts.filter(
                    pc.and_(
                        pc.utf8_is_alpha(words.vocabulary),
                        (lengths >= 3) & (lengths <= 32),
                    )
                )
            )
            if sum(map(len, partial_counts)) > _MAX_BUFFERED_WORDS:
                yield from _sum_word_counts(partial_counts)
                partial_counts = []
        yield from _sum_word_counts(partial_counts)

    counts_df = docs.select(as_text(text_column).alias("text")).mapInArrow(
        count_words, "word string, n_sum long"
    )
    totals_df = (
        counts_df.groupBy("word")
        .agg(F.sum("n_sum").alias("n_docs"))
        .where(F.col("n_docs") >= min_docs)
    )
    with cached(totals_df):
        n_words = count_words_below_cost(min_bits, totals_df.count())
        return (
            totals_df.orderBy(F.desc("n_docs"), "word")
            .limit(n_words)
            .toArrow()["word"]
            .to_pylist()
        )


def _scan_batches(
    batches: Iterator[pa.Array], words: Sequence[str], min_bits: float
) -> Iterator[tuple[pa.Array, list[list[Span]]]]:
    estimator = GuessCostEstimator(words)
    combined_pattern = "|".join(
        [*(pattern for pattern, _ in SECRET_PATTERNS.values()), *CONTEXT_PATTERNS]
    )
    for texts in ragged.iter_text_chunks(batches):
        # Prefilter with a single regex pass to skip the many texts that match no pattern.
        prefilter_results = zip(
            texts, pc.match_substring_regex(texts, combined_pattern).to_pylist()
        )
        yield texts, [
            find_secret_spans(text.as_py(), estimator, min_bits) if has_match else []
            for text, has_match in prefilter_results
        ]


def _sum_word_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
    if not partial_counts:
        return []
    return (
        pa.concat_tables(partial_counts)
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
        .to_batches()
    )


def _find_value_spans(pattern: str, text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span(match.lastindex) for match in re.finditer(pattern, text, re.ASCII)
    )


def _mask_spans(text: str, spans: list[Span], replacement: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
