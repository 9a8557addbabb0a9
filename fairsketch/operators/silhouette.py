"""Exact silhouette scores under squared Euclidean distance, without pairwise comparisons.

A point's mean squared distance to a cluster equals its squared distance to the cluster mean plus the
cluster variance. Two passes therefore suffice: one to aggregate cluster moments and one to score points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fairsketch.operators.centers import Centers, validate_centers
from fairsketch.operators.moments import moment_columns
from fairsketch.operators.nearest import assign


def with_silhouette(points: DataFrame, centers: Centers) -> DataFrame:
    """Assign points and add a ``silhouette`` column, which is 0 in singleton clusters or if there is only one cluster."""
    centers = validate_centers(centers)
    assigned = assign(points, centers)
    moments = [
        tuple(row)
        for row in assigned.groupBy("cluster_idx")
        .agg(*moment_columns(centers.shape[1]))
        .collect()
    ]

    def compute_silhouette(features: pa.Array, cluster_idx: pa.Array) -> pa.Array:
        vectors = features.flatten().to_numpy().reshape(len(features), -1)
        assignments = cluster_idx.to_numpy()
        intra_dist = np.full(len(assignments), np.nan)
        inter_dist = np.full(len(assignments), np.nan)
        for idx, n, mean, sse in moments:
            sum_sq_dist = n * ((vectors - mean) ** 2).sum(axis=1) + sse
            inter_dist = np.where(
                assignments == idx, inter_dist, np.fmin(inter_dist, sum_sq_dist / n)
            )
            intra_dist = (
                np.where(assignments == idx, sum_sq_dist / (n - 1), intra_dist)
                if n > 1
                else intra_dist
            )
        max_dist = np.maximum(intra_dist, inter_dist)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                out=np.zeros(len(assignments)),
                where=max_dist > 0,
            )
        )

    return assigned.withColumn(
        "silhouette", arrow_udf(compute_silhouette, "double")("features", "cluster_idx")
    )
