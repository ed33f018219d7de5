"""Bag-of-subwords toxicity classifier, based on Joulin et al. (2017) and Bojanowski et al. (2017).

A text's embedding is the mean of its word and character n-gram embeddings, and a linear softmax layer maps it to a
probability. The embeddings and softmax layer are trained jointly. An unseen misspelling still shares most of its
n-grams with the correct spelling.

Only subwords associated with the label get their own embedding; all others map to the zero vector. This prevents
overfitting when there is little labelled data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import ragged
from rowtide.llm.frames import as_text, balanced_sample, materialize
from rowtide.llm.words import Subwords, Words

_BUCKET_BITS = 21
_SUBWORDS = Subwords(
    ngram_sizes=(3, 4, 5), affix_sizes=(3, 4, 5), buckets=1 << _BUCKET_BITS
)
_CHUNK_BYTES = 1 << 20
_BATCH_ROWS = 256
_LEARNING_RATE = 0.25
_MODERATE_EVIDENCE = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A binary classifier with embedding ``vectors`` for the selected ``subwords``, ``output`` weights and ``bias``."""

    subwords: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        label_column: str = "toxic",
        max_rows: int = 10_000,
        min_evidence: float = 6.6,
        dimensions: int = 16,
        steps: int = 400,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train on documents labelled 1 (toxic) or 0. Rows with any other label or null text are ignored.

        Subwords are counted over all distinct texts, so duplicates add no evidence. Every subword with a G statistic
        of at least ``min_evidence`` gets an embedding; the number of hash buckets caps the embedding count. Training
        uses a class-balanced sample of at most ``max_rows`` distinct texts, and only their bag-of-subwords features are
        collected to the driver. If there is no labelled text, every score is 0.
        """
        labelled_df = docs.select(
            as_text(text_column).alias("text"),
            F.col(label_column).cast("int").alias("label"),
        )
        labelled_df = materialize(
            labelled_df.where("text IS NOT NULL AND label IN (0, 1)").distinct()
        )
        subwords, g_statistics = _select_significant_subwords(labelled_df, min_evidence)

        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1, 1, (len(subwords), dimensions)) / dimensions
        model = cls(subwords, vectors, rng.uniform(-1, 1, (dimensions, 2)), np.zeros(2))
        sample_df = balanced_sample(labelled_df, max_rows, 2, seed).select(
            "draw", "label", model._bag("text").alias("bag")
        )
        model._train(
            sample_df.orderBy("draw", "label").limit(max_rows).toArrow().flatten(),
            g_statistics,
            steps,
            rng,
        )
        return model

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null text or text with no letters uses the zero vector.

        Rows are scored independently, so duplicate rows get identical scores and other columns are ignored.
        """
        # The model is linear up to the softmax, so embeddings can be projected before they are averaged.
        selected_subwords = self.subwords
        projected = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bias = self.bias[1] - self.bias[0]

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            margins = np.zeros(_SUBWORDS.buckets)
            margins[selected_subwords] = projected
            for texts in ragged.iter_text_chunks(batches):
                words = Words.of_prose(texts)
                subwords, offsets = _SUBWORDS.of(words)
                margin_sums = ragged.segment_sums(
                    ragged.segment_sums(margins[subwords], offsets)[words.ids],
                    words.offsets,
                )
                n_subwords = ragged.segment_sums(
                    np.diff(offsets)[words.ids], words.offsets
                )
                yield pa.array(
                    _softmax_of_margin(margin_sums / np.maximum(n_subwords, 1) + bias)
                )

        return score(as_text(text))

    def _bag(self, text_column: str) -> Column:
        """Encode each text as embedding indices (``rows``) and their mean-pooling weights (``shares``)."""
        selected_subwords = self.subwords

        @F.arrow_udf("rows array<int>, shares array<float>")
        def encode_bags(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            subword_to_row = np.full(_SUBWORDS.buckets, -1, np.int32)
            subword_to_row[selected_subwords] = np.arange(len(selected_subwords))
            for texts in ragged.iter_text_chunks(batches, _CHUNK_BYTES):
                words = Words.of_prose(texts)
                subwords, offsets = _SUBWORDS.of(words)
                n_subwords = ragged.segment_sums(
                    np.diff(offsets)[words.ids], words.offsets
                )
                has_vector = subword_to_row[subwords] >= 0
                offsets = ragged.offsets_after_repeat(has_vector, offsets)
                text_indices, rows, counts = _count_items_per_text(
                    words, subword_to_row[subwords[has_vector]], offsets
                )
                bag_offsets = ragged.lengths_to_offsets(
                    np.bincount(text_indices, minlength=len(texts))
                )
                fields = {
                    "rows": rows.astype(np.int32),
                    "shares": (counts / n_subwords[text_indices]).astype(np.float32),
                }
                yield pa.record_batch(
                    {
                        name: ragged.to_lists(v, bag_offsets)
                        for name, v in fields.items()
                    }
                ).to_struct_array()

        return encode_bags(text_column)

    def _train(
        self,
        sample: pa.Table,
        g_statistics: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with Adam, updating the embeddings and softmax layer jointly.

        Subwords with a lower G statistic get a lower learning rate.
        """
        if not sample.num_rows:
            self.bias[1] = -np.inf
            return
        labels, (all_weights, _) = sample["label"].to_numpy(), ragged.from_lists(
            sample["bag.shares"]
        )
        all_rows, bag_offsets = ragged.from_lists(sample["bag.rows"])
        bag_sizes = np.diff(bag_offsets)
        parameters = (self.vectors, self.output, self.bias)
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        lr_scales = (
            (g_statistics / (g_statistics + _MODERATE_EVIDENCE))[:, None] ** 3,
            1,
            1,
        )
        for step in range(steps):
            batch = rng.integers(len(labels), size=_BATCH_ROWS)
            entries = ragged.concat_ranges(bag_offsets[batch], bag_sizes[batch])
            offsets = ragged.lengths_to_offsets(bag_sizes[batch])
            rows, weights = all_rows[entries], all_weights[entries]
            projected = self.vectors @ (self.output[:, 1] - self.output[:, 0])
            margins = (
                ragged.segment_sums(projected[rows] * weights, offsets)
                + self.bias[1]
                - self.bias[0]
            )
            errors = np.outer(_softmax_of_margin(margins) - labels[batch], [-1, 1])

            entry_errors = errors[ragged.parent_indices(offsets)].T * weights
            vector_errors = np.stack(
                [
                    np.bincount(rows, class_errors, len(self.vectors))
                    for class_errors in entry_errors
                ],
                axis=1,
            )
            gradients = (
                vector_errors @ self.output.T,
                self.vectors.T @ vector_errors,
                errors.sum(axis=0),
            )
            for parameter, gradient, (first_moment, second_moment), lr_scale in zip(
                parameters, gradients, moments, lr_scales
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                parameter -= (
                    lr_scale
                    * _LEARNING_RATE
                    * (1 - step / steps)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )


def _softmax_of_margin(margin: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, i.e. the sigmoid of the logit difference."""
    return np.exp(-np.logaddexp(0, -margin))


def _count_items_per_text(
    words: Words, items: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, item and occurrence count, given a list of items per vocabulary word."""
    lengths = np.diff(offsets)[words.ids]
    text_keys = np.repeat(ragged.parent_indices(words.offsets) << _BUCKET_BITS, lengths)
    pairs, counts = np.unique(
        text_keys | items[ragged.concat_ranges(offsets[words.ids], lengths)],
        return_counts=True,
    )
    return pairs >> _BUCKET_BITS, pairs & (_SUBWORDS.buckets - 1), counts


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts that contain each subword within a partition."""
    counts = np.zeros((2, _SUBWORDS.buckets), np.int64)
    for batch in batches:
        for label, class_counts in enumerate(counts):
            class_texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for texts in ragged.iter_text_chunks([class_texts], _CHUNK_BYTES):
                words = Words.of_prose(texts).distinct()
                np.add.at(
                    class_counts,
                    _count_items_per_text(words, *_SUBWORDS.of(words))[1],
                    1,
                )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"subword": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _select_significant_subwords(
    labelled_df: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the subwords significantly overrepresented in the distinct toxic texts, and their G statistics."""
    class_sizes = dict(labelled_df.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.empty(0, np.int64), np.empty(0)

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.ln(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic = F.sum("toxic")
    clean = F.sum("clean")
    total_toxic = F.lit(class_sizes[1])
    total_clean = F.lit(class_sizes[0])
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    signed_g_statistic = (
        2
        * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
        * F.signum(toxic / total_toxic - clean / total_clean)
    )
    significant_subwords = (
        labelled_df.mapInArrow(
            _count_document_frequencies, "subword long, clean long, toxic long"
        )
        .groupBy("subword")
        .agg(signed_g_statistic.alias("evidence"))
        .where(F.col("evidence") >= min_evidence)
        .toArrow()
        .sort_by([("evidence", "descending"), ("subword", "ascending")])
    )
    return (
        significant_subwords["subword"].to_numpy(),
        significant_subwords["evidence"].to_numpy(),
    )
