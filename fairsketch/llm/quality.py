"""Document quality classifier: a two-layer MLP over pooled random-indexing word vectors.

Every word has a sparse random *index vector*. Its *word vector* aggregates the index vectors of its context
words across the corpus, so words in similar contexts get similar vectors without supervision. Words are hashed
into a fixed number of buckets per word shape, so the model size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from fairsketch.llm.arrays import offsets_to_row_indices, row_sums, run_offsets
from fairsketch.llm.frames import annotate_texts, sample_distinct, sum_over_texts
from fairsketch.llm.texts import TextBatch, build_byte_class_table, text_chunks
from fairsketch.llm.training import Adam, fit_temperature, log_softmax, sample_labelled
from fairsketch.runtime import checkpoint_to_shared_dir

# Runs of alphanumeric characters, of punctuation and of line breaks each count as a word.
TOKEN_KINDS = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"\n", rb"[^\x20\x09-\x0D]"
)
BYTE_CLASSES = build_byte_class_table(rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]")
MARKS, LOWER_CASE, UPPER_CASE, NUMBER, CAPITALISED = range(5)

# Number of embedding table rows for each word shape, in the order above.
SHAPE_BUCKET_COUNTS = np.array([2**10, 2**14, 2**11, 2**8, 2**12], np.uint64)
SHAPE_OFFSETS = np.cumsum(SHAPE_BUCKET_COUNTS) - SHAPE_BUCKET_COUNTS
NUM_EMBEDDINGS = int(SHAPE_BUCKET_COUNTS.sum())

EMBEDDING_DIM = 64
INDEX_VECTOR_NONZEROS = 4
CONTEXT_RADIUS = 2

HIDDEN_UNITS = 32
TRAINING_STEPS = 400
WEIGHT_DECAY = 3e-3

# Downsample labels to this multiple of the sample size first, so they can be broadcast and no text is shuffled.
LABEL_OVERSAMPLING_FACTOR = 4


def embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table index of every word in ``texts``, and the per-text word offsets."""
    batch = TextBatch.of(texts)
    words = batch.words(TOKEN_KINDS)
    classes = batch.translated(BYTE_CLASSES)
    first_class = classes[words.starts]
    last_class = classes[words.ends - 1]
    shapes = np.where(
        (first_class == UPPER_CASE) & (last_class == LOWER_CASE),
        CAPITALISED,
        first_class,
    )
    return (
        SHAPE_OFFSETS[shapes] + (words.hashes() & (SHAPE_BUCKET_COUNTS - 1)[shapes])
    ).view(np.int64), words.offsets


def train_word_vectors(
    docs: DataFrame, text: str = "text", seed: int = 0
) -> np.ndarray:
    """Train word vectors on all of ``docs``: the mean index vector of a word's context, minus the global mean."""
    rng = np.random.default_rng(seed)
    nonzero_dims = rng.integers(
        EMBEDDING_DIM, size=(INDEX_VECTOR_NONZEROS, NUM_EMBEDDINGS), dtype=np.uint8
    )
    signs = rng.choice(
        np.array([-1, 1], np.int8), size=(INDEX_VECTOR_NONZEROS, NUM_EMBEDDINGS)
    )

    def accumulate(chunks: Iterator[pa.Array]) -> np.ndarray:
        # The last column counts context words. The last row is for the padding that separates texts.
        sums = np.zeros((NUM_EMBEDDINGS + 1) * (EMBEDDING_DIM + 1))
        entries = [
            *zip(nonzero_dims, signs),
            (np.full(NUM_EMBEDDINGS, EMBEDDING_DIM), np.ones(NUM_EMBEDDINGS)),
        ]
        entries = [(np.append(dim, 0), np.append(sign, 0.0)) for dim, sign in entries]
        for texts in chunks:
            word_ids, offsets = embedding_indices(texts)
            word_ids = np.insert(
                word_ids, np.repeat(offsets, CONTEXT_RADIUS), NUM_EMBEDDINGS
            )
            row_starts = word_ids * (EMBEDDING_DIM + 1)
            for dim, sign in entries:
                dim, sign = dim[word_ids], sign[word_ids]
                for distance in range(1, CONTEXT_RADIUS + 1):
                    np.add.at(
                        sums, row_starts[distance:] + dim[:-distance], sign[:-distance]
                    )
                    np.add.at(
                        sums, row_starts[:-distance] + dim[distance:], sign[distance:]
                    )
        return sums[: NUM_EMBEDDINGS * (EMBEDDING_DIM + 1)]

    table = sum_over_texts(
        docs, text, accumulate, NUM_EMBEDDINGS * (EMBEDDING_DIM + 1)
    ).reshape(NUM_EMBEDDINGS, -1)
    sums = table[:, :-1]
    context_counts = table[:, -1:]
    global_mean = sums.sum(axis=0) / max(context_counts.sum(), 1)
    # Shrink rare words towards zero, since their means are mostly noise.
    return (
        (sums - context_counts * global_mean) / (context_counts + EMBEDDING_DIM)
    ).astype(np.float32)


def pool_text_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute per-text features: word vector mean and standard deviation, log length, and three repetition metrics."""
    word_ids, offsets = embedding_indices(texts)
    lengths = np.maximum(np.diff(offsets), 1)
    keys = (offsets_to_row_indices(offsets) * NUM_EMBEDDINGS + word_ids).astype(
        np.uint32
    )
    adjacent_repeats = row_sums(keys == np.roll(keys, 1), offsets, np.int64) * (
        lengths > 1
    )
    keys.sort()
    runs = run_offsets(keys)
    text_indices, distinct_ids = np.divmod(keys[runs[:-1]], NUM_EMBEDDINGS)
    term_freqs = (np.diff(runs) / lengths[text_indices]).astype(np.float32)
    distinct_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    means, mean_squares = np.zeros((2, len(texts), EMBEDDING_DIM), np.float32)
    for i, (start, stop) in enumerate(pairwise(distinct_offsets.tolist())):
        word_vectors = vectors[distinct_ids[start:stop]]
        means[i], mean_squares[i] = term_freqs[start:stop] @ word_vectors, term_freqs[
            start:stop
        ] @ (word_vectors * word_vectors)
    stds = np.sqrt(np.maximum(mean_squares - means * means, 0))
    entropy = -row_sums(term_freqs * np.log(term_freqs), distinct_offsets)
    return np.column_stack(
        [
            means,
            stds,
            np.log(lengths),
            entropy,
            np.diff(distinct_offsets) / lengths,
            adjacent_repeats / lengths,
        ]
    )


@dataclass(frozen=True)
class MlpClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer, and two output logits."""

    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and logits."""
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        inputs = (features - self.center) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return (
            inputs,
            hidden,
            (hidden @ output_weights + output_bias) / self.temperature,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return np.exp(log_softmax(self.forward(features)[2])[:, 1])


def fit_mlp(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int
) -> MlpClassifier:
    """Minimise the weighted log loss on binary labels with mini-batch Adam. With no examples, both logits are 0."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden_weights = rng.normal(0, num_features**-0.5, (num_features, HIDDEN_UNITS))
    layers = (
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros((HIDDEN_UNITS, 2)),
        np.zeros(2),
    )
    if not len(labels):
        return MlpClassifier(np.zeros(num_features), np.ones(num_features), layers)
    network = MlpClassifier(features.mean(axis=0), features.std(axis=0) + 1e-3, layers)
    optimizer = Adam(layers, rate=0.01)
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(labels), size=256)
        inputs, hidden, logits = network.forward(features[batch])
        grad_logits = (
            (np.exp(log_softmax(logits)) - np.eye(2)[labels[batch]])
            * weights[batch, None]
            / len(batch)
        )
        grad_hidden = (grad_logits @ layers[2].T) * (hidden > 0)
        optimizer.rate = 0.01 * (1 - step / TRAINING_STEPS)
        grad_w1 = inputs.T @ grad_hidden + WEIGHT_DECAY * layers[0]
        grad_w2 = hidden.T @ grad_logits + WEIGHT_DECAY * layers[2]
        optimizer.step(
            [grad_w1, grad_hidden.sum(axis=0), grad_w2, grad_logits.sum(axis=0)]
        )
    return network


@dataclass(frozen=True)
class QualityClassifier:
    vectors: np.ndarray
    network: MlpClassifier

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        return [self.network.probabilities(pool_text_features(texts, self.vectors))]

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``, the calibrated probability of label 1, computed only from the full text.

        A null or empty text pools to the zero vector and is scored normally. If the model was trained without
        labels, every score is 0.5. Rows are scored independently, and an existing ``score`` column is replaced.
        """
        return annotate_texts(docs, text, self.predict, "score double")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    doc_id: str = "doc_id",
    text: str = "text",
    max_examples: int = 8000,
    max_example_bytes: int = 2**25,
    seed: int = 0,
) -> QualityClassifier:
    """Train word vectors on all ``docs``, and the network on the documents labelled 0 or 1 in ``labels``.

    The network and its temperature are fitted on at most ``max_examples`` distinct, untruncated texts totalling
    at most ``max_example_bytes``. Other label values, and labels with a null or unmatched id, are ignored.
    Labels are deduplicated, and a document with both labels is used as an example of each class.
    """
    texts_df = docs.select(col(doc_id).alias("doc_id"), col(text).alias("text"))
    labels_df = labels.select(
        col(doc_id).alias("doc_id"), col(label).cast("int").alias("label")
    )
    labels_df = (
        labels_df.where("label IN (0, 1)")
        .distinct()
        .join(texts_df.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    labels_df = checkpoint_to_shared_dir(
        sample_distinct(labels_df, LABEL_OVERSAMPLING_FACTOR * max_examples, seed)
    )
    examples_df = texts_df.join(broadcast(labels_df), "doc_id")
    sample = sample_labelled(
        examples_df, "text", "label", max_examples, max_example_bytes, seed
    )

    vectors = train_word_vectors(texts_df, "text", seed)
    features = np.concatenate(
        [
            pool_text_features(chunk, vectors)
            for chunk in [sample.texts[:0], *text_chunks([sample.texts])]
        ]
    )
    targets = np.array(sample.classes, np.int64)[sample.labels]
    train, holdout = sample.split()
    network = fit_mlp(features[train], targets[train], sample.weights[train], seed)
    temperature = fit_temperature(
        network.forward(features[holdout])[2], targets[holdout], sample.weights[holdout]
    )
    return QualityClassifier(vectors, replace(network, temperature=temperature))
