"""Coresets: small weighted point sets that approximate the clustering cost of any small set of centers.

Points are compressed into *cells*, each with a count ``n``, a ``mean`` and a per-axis ``scatter``.
Cells are mergeable, so per-task summaries combine into per-load summaries, and those into a global one.
A cell's cost is exact for any single center. Only cells that span a cluster boundary introduce error.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairsketch.runtime import require_at_least

# A task compresses its buffer at BUFFER_NUMBERS coordinates. The first merge level combines up to FAN_IN tasks.
BUFFER_NUMBERS = 2**21
FAN_IN = 512

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sum_by_cell(cell_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(cell_ids, column) for column in values.T])


def _compress_cells(
    n: np.ndarray, means: np.ndarray, scatters: np.ndarray, limit: int
) -> list[np.ndarray]:
    """Build at most ``limit`` cells by splitting the highest-scatter cells at the mean of their widest axis."""
    cell_ids = np.zeros(len(n), np.int64)
    row_indices = np.arange(len(n))
    while True:
        # Measure offsets from a member of the cell so that identical points have a scatter of exactly 0.
        anchors = np.zeros((cell_ids.max() + 1, means.shape[1]))
        anchors[cell_ids] = means
        offsets = means - anchors[cell_ids]
        counts = np.bincount(cell_ids, n)
        mean_offsets = _sum_by_cell(cell_ids, n[:, None] * offsets) / counts[:, None]
        offsets -= mean_offsets[cell_ids]
        axis_sse = _sum_by_cell(cell_ids, n[:, None] * offsets**2)
        above_mean = offsets[row_indices, axis_sse.argmax(axis=1)[cell_ids]] > 0
        n_above = np.bincount(cell_ids, above_mean)
        scores = axis_sse.sum(axis=1) * (
            (n_above > 0) & (n_above < np.bincount(cell_ids))
        )
        to_split = np.argsort(-scores, kind="stable")[
            : min(np.count_nonzero(scores > scores.max() / 4), limit - len(scores))
        ]
        if not len(to_split):
            return [
                np.rint(counts).astype(np.int64),
                anchors + mean_offsets,
                axis_sse + _sum_by_cell(cell_ids, scatters),
            ]
        split_ids = np.arange(len(scores))
        split_ids[to_split] = len(scores) + np.arange(len(to_split))
        cell_ids = np.where(above_mean, split_ids[cell_ids], cell_ids)


def _compress_cells_by_key(
    batches: list[pa.RecordBatch], keys: Sequence[str], limit: int
) -> Iterator[pa.RecordBatch]:
    combined = pa.concat_batches(batches)
    n = combined["n"].to_numpy()
    means, scatters = (
        combined[name].flatten().to_numpy().reshape(len(n), -1)
        for name in ("mean", "scatter")
    )
    key_codes = {
        key: combined[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        for key in keys
    }
    for row_indices in pd.DataFrame(key_codes).groupby(list(keys)).indices.values():
        counts, *vectors = _compress_cells(
            n[row_indices], means[row_indices], scatters[row_indices], limit
        )
        vector_columns = [
            pa.FixedSizeListArray.from_arrays(values.ravel(), means.shape[1])
            for values in vectors
        ]
        key_columns = (
            combined.select(keys).take(np.full(len(counts), row_indices[0])).columns
        )
        yield pa.record_batch(
            [*key_columns, counts, *vector_columns], combined.schema.names
        ).cast(combined.schema)


def merge_cells(cells: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Merge into at most ``limit`` cells per ``by`` key, compressing map-side before the shuffle."""
    require_at_least(1, limit=limit)
    keys = [*by, "branch"]
    cells = cells.selectExpr(
        *by, f"spark_partition_id() div {FAN_IN} AS branch", "n", "mean", "scatter"
    )

    def buffer_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            if (n_values := n_values + len(batch["mean"].flatten())) >= BUFFER_NUMBERS:
                yield buffer
                buffer, n_values = [], 0
        if n_values:
            yield buffer

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer in buffer_batches(batches):
            yield from _compress_cells_by_key(buffer, keys, limit)

    def compress_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = []
        for buffer in buffer_batches(batches):
            summary = list(_compress_cells_by_key(summary + buffer, keys, limit))
        yield from summary

    branches = (
        cells.mapInArrow(compress_partition, cells.schema)
        .groupBy(*keys)
        .applyInArrow(compress_group, cells.schema)
    )
    merged = (
        branches.withColumn("branch", expr("0L"))
        .groupBy(*by)
        .applyInArrow(compress_group, cells.schema)
    )
    return merged.drop("branch")


def build_coreset_cells(points: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Compress the points into at most ``limit`` cells per ``by`` key."""
    singleton_cells = points.selectExpr(
        *by, "1L AS n", "features AS mean", "transform(features, v -> v - v) AS scatter"
    )
    return merge_cells(singleton_cells, by, limit)


def to_weighted_points(cells: DataFrame) -> DataFrame:
    """Convert each cell to one or two points (``features``, integer ``weight``) with the same mean and scatter."""

    def point_sql(weight: str, other_weight: str, sign: str) -> str:
        features_sql = f"zip_with(mean, scatter, (m, s) -> m {sign} sqrt(s * ({other_weight}) / ({weight}) / n))"
        return f"struct({features_sql} AS features, {weight} AS weight)"

    pair_sql = f"array({point_sql('n div 2', 'n - n div 2', '+')}, {point_sql('n - n div 2', 'n div 2', '-')})"
    inline_sql = f"inline(if(array_max(scatter) > 0, {pair_sql}, array(struct(mean AS features, n AS weight))))"
    return cells.selectExpr("* EXCEPT (n, mean, scatter)", inline_sql)
