"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
follow-the-regularised-leader (FTRL; McMahan et al., 2013), whose elastic net penalty leaves most n-gram weights
at exactly zero. Probabilities are calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fairsketch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from fairsketch.llm.frames import annotate_texts, sum_over_texts
from fairsketch.llm.texts import text_chunks
from fairsketch.llm.training import fit_temperature, log_softmax, sample_labelled

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

# Character n-grams are hashed into the low FEATURE_BITS of a 32-bit key. The high bits hold the row index in the chunk.
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

NGRAM_CHUNK_BYTES = 2**16
BATCH_SIZE = 16


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with one row per text: ``features`` holds the column indices and ``offsets`` the row pointers."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stacked(cls, parts: list[SparseRows]) -> SparseRows:
        features, values, lengths = zip(
            *((part.features, part.values, np.diff(part.offsets)) for part in parts)
        )
        return cls(
            np.concatenate(features),
            np.concatenate(values),
            lengths_to_offsets(np.concatenate(lengths)),
        )

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights`` (classes x features) and return a (texts x classes) matrix."""
        return np.column_stack(
            [
                row_sums(row[self.features] * self.values, self.offsets)
                for row in weights
            ]
        )


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams of each text, after lower-casing it and padding both ends with a space."""
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_starts = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
    row_bits = np.repeat(row_starts[:-1], lengths)
    ends = np.cumsum(lengths)
    hashes = np.ones(len(code_points), np.uint32)
    keys = []
    for shift in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = hashes[: len(code_points) - shift]
        hashes = ((hashes ^ (hashes >> 15)) + code_points[shift:]) * HASH_MULTIPLIER
        keys.append(row_bits[: len(hashes)] | (hashes >> (32 - FEATURE_BITS)))
        # Longer n-grams starting here would cross into the next text, so assign them to a trailing sentinel row.
        row_bits[ends - np.minimum(shift + 1, lengths)] = row_starts[-1]
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_offsets(keys[: np.searchsorted(keys, row_starts[-1])])
    unique_keys = keys[runs[:-1]]
    features = (unique_keys & (NUM_FEATURES - 1)).astype(np.int32)
    return SparseRows(
        features,
        np.diff(runs).astype(np.float32),
        np.searchsorted(unique_keys, row_starts),
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return an L2-normalised TF-IDF vector for each text, using sublinear term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values)) * idf[counts.features]
    norms = np.sqrt(row_sums(values * values, counts.offsets))
    return SparseRows(
        counts.features,
        values / np.repeat(norms, np.diff(counts.offsets)),
        counts.offsets,
    )


def inverse_document_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed n-gram over all of ``docs``."""

    def count_document_frequencies(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for texts in text_chunks(batches, NGRAM_CHUNK_BYTES):
            np.add.at(counts, ngram_counts(texts).features, 1)
            counts[NUM_FEATURES] += len(texts)
        return counts

    counts = sum_over_texts(docs, text, count_document_frequencies, NUM_FEATURES + 1)
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with a per-coordinate learning rate of ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def fit(
        self, examples: SparseRows, labels: np.ndarray, num_classes: int, seed: int
    ) -> np.ndarray:
        """Fit weights (one row per class) that minimise softmax cross-entropy with an elastic net penalty."""
        z, grad_sq_sum = np.zeros((2, num_classes, NUM_FEATURES), np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), -(-len(labels) // BATCH_SIZE)
            ):
                batch = examples.take(batch_indices)
                active_features, local_ids = np.unique(
                    batch.features, return_inverse=True
                )
                old_sq_sum = grad_sq_sum[:, active_features]
                weights = self._weights(z[:, active_features], old_sq_sum)
                errors = np.exp(
                    log_softmax(
                        SparseRows(local_ids, batch.values, batch.offsets).times(
                            weights
                        )
                    )
                )
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                lengths = np.diff(batch.offsets)
                gradient = np.array(
                    [
                        np.bincount(local_ids, np.repeat(e, lengths) * batch.values)
                        for e in errors.T
                    ]
                )
                new_sq_sum = old_sq_sum + gradient * gradient
                z[:, active_features] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                grad_sq_sum[:, active_features] = new_sq_sum
        return self._weights(z, grad_sq_sum)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``columns`` maps each hashed n-gram to its column of ``weights``; column 0 is all zero."""

    languages: list[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        vectors = tf_idf(texts, self.idf)
        logits = SparseRows(
            self.columns[vectors.features], vectors.values, vectors.offsets
        ).times(self.weights)
        scores = np.exp(
            log_softmax(logits.astype(np.float64) / self.temperature).max(axis=1)
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        class_ids = np.where(has_letter, logits.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(class_ids),
            scores * has_letter,
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred`` and its calibrated probability ``score``, using the full text as the only input.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had no training
        data. Ties go to the language that sorts first. Existing columns with these two names are overwritten.
        """
        return annotate_texts(
            docs,
            text,
            self.predict,
            "lang_pred string, score double",
            NGRAM_CHUNK_BYTES,
        )


def _augment_with_excerpts(
    texts: pa.Array, labels: np.ndarray, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Append a short random excerpt of each example. Long texts alone are too easy to generalise to short ones."""
    rng = np.random.default_rng(seed)
    excerpts = []
    for text in texts:
        words = text.as_py().split()
        start = rng.integers(len(words))
        excerpts.append(" ".join(words[start : start + rng.integers(1, 9)]))
    return pa.concat_arrays([texts, pa.array(excerpts, texts.type)]), np.tile(labels, 2)


def train_language_identifier(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_examples: int = 4000,
    max_example_bytes: int = 2**23,
    optimizer: Ftrl = Ftrl(),
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a classifier for the languages in ``label``. Rows with a null label or no letters are ignored.

    The weights and temperature are fitted on at most ``max_examples`` distinct, untruncated texts totalling at most
    ``max_example_bytes``. Both budgets are split evenly across languages, so raise them if there are many.
    """
    labelled_df = docs.select(
        col(text).cast("string").alias("text"), col(label).cast("string").alias("label")
    )
    labelled_df = labelled_df.where(
        col("label").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    idf = inverse_document_frequencies(labelled_df, "text")
    sample = sample_labelled(
        labelled_df, "text", "label", max_examples, max_example_bytes, seed
    )
    if not sample.classes:
        return LanguageIdentifier(
            [], idf, np.zeros(NUM_FEATURES, np.int64), np.zeros((0, 1), np.float32), 1.0
        )

    def build_examples(indices: np.ndarray) -> tuple[SparseRows, np.ndarray]:
        texts, labels = _augment_with_excerpts(
            sample.texts.take(indices), sample.labels[indices], seed
        )
        return (
            SparseRows.stacked(
                [
                    tf_idf(chunk, idf)
                    for chunk in text_chunks([texts], NGRAM_CHUNK_BYTES)
                ]
            ),
            labels,
        )

    train_indices, holdout_indices = sample.split()
    weights = optimizer.fit(*build_examples(train_indices), len(sample.classes), seed)
    temperature = 1.0
    if len(holdout_indices):
        vectors, labels = build_examples(holdout_indices)
        temperature = fit_temperature(vectors.times(weights), labels)
    is_nonzero = weights.any(axis=0)
    pruned_weights = np.pad(weights[:, is_nonzero], ((0, 0), (1, 0)))
    return LanguageIdentifier(
        sample.classes,
        idf,
        np.cumsum(is_nonzero) * is_nonzero,
        pruned_weights,
        temperature,
    )
