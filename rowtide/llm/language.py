"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for a language is the sum of the weights of its affixes, its character n-grams and its rank in
each language's lexicon. Learned transition weights model dependencies between adjacent words, and forward-backward
computes each word's marginal probabilities. Only document-level labels are available, so the CRF is trained on
synthetic code-switched sequences built by concatenating runs of words from the labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import ragged
from rowtide.llm.crf import Posterior
from rowtide.llm.frames import as_text, balanced_sample
from rowtide.llm.words import Subwords, Words

UNDETERMINED = "und"

_SUBWORDS = Subwords(ngram_sizes=(1, 2, 3), affix_sizes=(1, 2, 3), buckets=1 << 17)
# Upper bounds of the lexicon's frequency rank bands. Words ranked beyond the last band are out of vocabulary.
_RANK_BANDS = (10, 50, 300, 2000)
_SEQUENCE_WORDS = 48
_SEQUENCES_PER_STEP = 64
_MEAN_RUN_WORDS = 24
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF. ``weights`` has one row per language; ``lexicons`` holds each language's most frequent words.

    The column functions process each row independently and never truncate text, so duplicate rows get identical
    results and other columns have no effect.
    """

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "lang",
        max_rows: int = 4000,
        excerpt_chars: int = 1000,
        max_languages: int = 128,
        steps: int = 200,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the ``max_languages`` most frequent languages, sampling at most ``max_rows`` labelled documents.

        Each sampled document contributes ``excerpt_chars`` characters from a random offset, which bounds the sample's
        size in bytes. Rows with no label or no letters are skipped, and duplicates count once. If no rows remain, the
        model has no languages.
        """
        labelled = docs.select(
            as_text(text_column).alias("text"), as_text(label_column).alias("label")
        ).dropna()
        start = (
            F.pmod(
                F.xxhash64("text"),
                F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
            )
            + 1
        )
        sample = (
            balanced_sample(labelled, max_rows, max_languages, seed)
            .withColumn("text", F.substring("text", start.cast("int"), excerpt_chars))
            .orderBy("draw", "label", "text")
            .limit(max_rows)
            .toArrow()
            .sort_by("label")
        )
        words = Words.of_prose(sample["text"].combine_chunks())
        word_labels = (
            sample["label"]
            .combine_chunks()
            .take(ragged.parent_indices(words.offsets))
            .dictionary_encode()
        )
        languages = word_labels.dictionary.to_pylist()
        words_by_language = Words(
            words.vocabulary,
            words.ids,
            ragged.lengths_to_offsets(np.bincount(word_labels.indices.to_numpy())),
        )

        n_features = _SUBWORDS.buckets + len(languages) * (len(_RANK_BANDS) + 1)
        weights = np.zeros((len(languages), n_features), np.float32)
        model = cls(
            languages,
            _build_lexicons(words_by_language),
            weights,
            np.eye(len(languages), dtype=np.float32),
        )
        if len(languages) > 1:
            model._train(words_by_language, steps, np.random.default_rng(seed))
        return model

    def identify(self, text: Column | str) -> Column:
        """Predict the language of a text as a struct of ``lang``, ``score`` and ``confidence``.

        ``lang`` is the language with the highest expected fraction of the words, and ``score`` is that fraction.
        ``confidence`` is the mean probability of each word's most likely language. Unlike the score, it stays high for
        text that switches between known languages. Ties are broken alphabetically. The result is ``und`` with score and
        confidence 0 if the text is null or has no letters, or if the model has no languages.
        """

        @F.arrow_udf("lang string, score double, confidence double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array([UNDETERMINED, *self.languages])
            for words, marginals in self._labelled(batches):
                n_words = np.maximum(np.diff(words.offsets), 1)[:, None]
                scores = np.pad(
                    ragged.segment_sums(marginals.astype(np.float64), words.offsets)
                    / n_words,
                    ((0, 0), (1, 0)),
                )
                predictions = {
                    "lang": labels.take(scores.argmax(axis=1)),
                    "score": scores.max(axis=1).round(5),
                }
                confidence = ragged.segment_sums(
                    marginals.max(axis=1, initial=0).astype(np.float64), words.offsets
                )
                yield pa.record_batch(
                    {**predictions, "confidence": (confidence / n_words[:, 0]).round(5)}
                ).to_struct_array()

        return identify(as_text(text))

    def label_words(self, text: Column | str) -> Column:
        """Label each ``word`` with its most likely ``lang`` and its ``probability``. A null text yields no words."""

        @F.arrow_udf("array<struct<word: string, lang: string, probability: float>>")
        def label_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            labels = pa.array([UNDETERMINED, *self.languages])
            for words, marginals in self._labelled(batches):
                marginals = np.pad(marginals, ((0, 0), (1, 0)))
                fields = {
                    "word": words.vocabulary.take(words.ids),
                    "lang": labels.take(marginals.argmax(axis=1)),
                    "probability": marginals.max(axis=1),
                }
                yield ragged.to_lists(
                    pa.record_batch(fields).to_struct_array(), words.offsets
                )

        return label_words(as_text(text))

    def _labelled(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[Words, np.ndarray]]:
        """Yield the words in each chunk of texts, along with their marginal probabilities per language."""
        for texts in ragged.iter_text_chunks(
            batches, ragged.CHUNK_BYTES // (1 + len(self.languages) // 8)
        ):
            words = Words.of_prose(texts)
            if self.languages and len(words.ids):
                scores = self._scores(*self._features(words))[words.ids]
                yield words, Posterior(
                    scores, words.offsets, self.transitions
                ).marginals()
            else:
                yield words, np.zeros((len(words.ids), len(self.languages)), np.float32)

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return feature ids and offsets for each vocabulary word: its subwords and its rank band in each lexicon."""
        subwords, offsets = _SUBWORDS.of(words)
        ranks = [
            pc.index_in(words.vocabulary, lexicon).fill_null(_RANK_BANDS[-1]).to_numpy()
            for lexicon in self.lexicons
        ]
        band_offsets = _SUBWORDS.buckets + np.arange(len(ranks)) * (
            len(_RANK_BANDS) + 1
        )
        bands = band_offsets + np.searchsorted(
            _RANK_BANDS, np.transpose(ranks), side="right"
        )
        features = np.insert(
            subwords, np.repeat(offsets[1:], len(ranks)), bands.ravel()
        )
        return features, offsets + np.arange(len(offsets)) * len(ranks)

    def _scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ragged.segment_sums(lang_weights.take(features), offsets)
                for lang_weights in self.weights
            ],
            axis=1,
        )

    def _train(
        self, words_by_language: Words, steps: int, rng: np.random.Generator
    ) -> None:
        """Maximize the conditional likelihood of synthetic code-switched sequences with AdaGrad."""
        all_features, all_offsets = self._features(words_by_language)
        n_features = np.diff(all_offsets)
        one_hot = np.eye(len(self.languages))
        seq_offsets = np.arange(_SEQUENCES_PER_STEP + 1) * _SEQUENCE_WORDS
        transition_ends = np.flatnonzero(ragged.local_indices(seq_offsets))
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for _ in range(steps):
            ids, labels = _sample_mixed_sequences(words_by_language, seq_offsets, rng)
            features = all_features[
                ragged.concat_ranges(all_offsets[ids], n_features[ids])
            ]
            offsets = ragged.lengths_to_offsets(n_features[ids])
            posterior = Posterior(
                self._scores(features, offsets), seq_offsets, self.transitions
            )
            targets = one_hot[labels]

            active_features, inverse_indices = np.unique(features, return_inverse=True)
            errors = (targets - posterior.marginals())[ragged.parent_indices(offsets)]
            gradient = np.stack(
                [np.bincount(inverse_indices, lang_errors) for lang_errors in errors.T]
            )
            weight_grad_sq[:, active_features] += gradient**2
            self.weights[:, active_features] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
            )

            gradient = (
                targets[transition_ends - 1].T @ targets[transition_ends]
                - posterior.expected_transitions()
            )
            transition_grad_sq += gradient**2
            self.transitions[:] += (
                3 * _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )


def _build_lexicons(words_by_language: Words) -> list[pa.Array]:
    """Return each language's most frequent words.

    Rare words are excluded; otherwise lexicon coverage would be higher on training text than on unseen text.
    """
    lexicons = []
    for start, stop in zip(words_by_language.offsets, words_by_language.offsets[1:]):
        counts = np.bincount(words_by_language.ids[start:stop])
        top_ids = np.argsort(-counts, kind="stable")[: _RANK_BANDS[-1]]
        lexicons.append(words_by_language.vocabulary.take(top_ids[counts[top_ids] > 2]))
    return lexicons


def _sample_mixed_sequences(
    words_by_language: Words, seq_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample word ids and labels for sequences made of runs of consecutive words, each run from a random language."""
    is_run_start = (ragged.local_indices(seq_offsets) == 0) | (
        rng.random(seq_offsets[-1]) < 1 / _MEAN_RUN_WORDS
    )
    run_ids = np.cumsum(is_run_start) - 1
    word_counts = np.diff(words_by_language.offsets)
    run_labels = rng.integers(len(word_counts), size=run_ids[-1] + 1)
    labels = run_labels[run_ids]
    positions = (
        rng.integers(word_counts[run_labels])[run_ids] + np.arange(len(run_ids))
    ) % word_counts[labels]
    return words_by_language.ids[words_by_language.offsets[labels] + positions], labels
