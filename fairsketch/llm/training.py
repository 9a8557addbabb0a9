"""Shared classifier training utilities: bounded stratified sampling, the Adam optimizer and temperature scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from fairsketch.llm.frames import sanitize_text
from fairsketch.runtime import (
    cached,
    collect_at_most,
    create_local_df,
    require_at_least,
)

MAX_CLASSES = 1000

# A text counts as long if it exceeds this fraction of its class's byte quota in a sample.
LONG_TEXT_FRACTION = 1 / 16

# Every fifth example of each class is held out from training for calibration.
CALIBRATION_STRIDE = 5
TEMPERATURE_GRID = np.geomspace(0.02, 20, 241)


@dataclass(frozen=True)
class LabelledSample:
    """Shuffled, untruncated texts. ``labels`` index ``classes``; ``weights`` restore the true class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray
    classes: list

    def split(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the training and calibration indices. The first examples of each class always go to training."""
        is_holdout = np.zeros(len(self.labels), bool)
        for label in range(len(self.classes)):
            is_holdout[
                np.flatnonzero(self.labels == label)[
                    CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
                ]
            ] = True
        return np.flatnonzero(~is_holdout), np.flatnonzero(is_holdout)


def sample_labelled(
    df: DataFrame, text: str, label: str, max_rows: int, max_bytes: int, seed: int
) -> LabelledSample:
    """Sample distinct labelled texts, up to ``max_rows`` and ``max_bytes`` in total, with an equal quota per class.

    Sampling is hash-based, so the result is independent of partitioning and of duplicate rows.
    Rows with a null label are skipped, as is any text that exceeds its class's remaining quota.
    Long texts are considered last, so that a few of them cannot exhaust the quota and exclude all other examples.
    """
    require_at_least(1, max_rows=max_rows, max_bytes=max_bytes)
    spark = df.sparkSession
    labelled = df.select(
        col(label).alias("label"), sanitize_text(text).alias("text")
    ).where("label IS NOT NULL")
    labelled = labelled.withColumn("draw", xxhash64(lit(seed), "label", "text"))
    with cached(
        labelled.select("label", "draw", octet_length("text").alias("size")).distinct()
    ) as metadata:
        counts = metadata.groupBy("label").count()
        class_counts = dict(
            collect_at_most(counts, min(MAX_CLASSES, max_rows), "classes")
        )
        row_quota = max_rows // max(len(class_counts), 1)
        fraction = (2 * row_quota + 20) / col("count")
        sampled = metadata.join(
            broadcast(create_local_df(spark, class_counts.items(), counts.schema)),
            "label",
        )
        sampled = (
            sampled.where(col("draw") / 2.0**64 + 0.5 <= fraction)
            .select("draw", "label", "size")
            .collect()
        )

    selected_keys = []
    byte_quota = max_bytes // max(len(class_counts), 1)
    remaining_quota = dict.fromkeys(class_counts, (row_quota, byte_quota))
    for key, name, size in sorted(
        sampled, key=lambda row: (row.size > LONG_TEXT_FRACTION * byte_quota, row.draw)
    ):
        rows_left, bytes_left = remaining_quota[name]
        if rows_left and size <= bytes_left:
            remaining_quota[name] = rows_left - 1, bytes_left - size
            selected_keys.append((key,))
    selected = labelled.join(
        broadcast(create_local_df(spark, selected_keys, "draw bigint")),
        "draw",
        "left_semi",
    )
    table = selected.distinct().toArrow().sort_by("draw")

    names = table["label"].to_pylist()
    classes = sorted(set(names))
    labels = np.array([classes.index(name) for name in names], np.int64)
    weights = (
        np.array([class_counts[name] for name in names], float)
        / np.bincount(labels)[labels]
    )
    return LabelledSample(
        table["text"].combine_chunks(),
        labels,
        weights * len(names) / max(weights.sum(), 1),
        classes,
    )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
) -> float:
    """Return the softmax temperature that minimizes log loss on held-out examples, or 1 if there are none.

    As in Platt scaling, the targets are smoothed to allow for one more error than was observed. Otherwise a
    model that happens to classify every example correctly would become overconfident.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    losses = [
        np.average(-(targets * log_softmax(logits / t)).sum(axis=1), weights=weights)
        for t in TEMPERATURE_GRID
    ]
    return float(TEMPERATURE_GRID[np.argmin(losses)])


class Adam:
    """Adam optimizer that updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, mean, square, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            # The 1e-20 terms keep zero-gradient entries from decaying into subnormal floats, which are slow.
            mean += 0.1 * (gradient - mean) + 1e-20
            square += 0.01 * (gradient * gradient - square) + 1e-20
            parameter -= rate * mean / (np.sqrt(square) + 1e-8)
