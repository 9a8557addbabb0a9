"""Minimax k-means: centers that minimize the maximum cost across any number of groups.

With the assignment fixed, a group's cost depends only on its count, mean and scatter in each cluster, so each
iteration takes one pass to compute those moments. The optimal centers are group-weighted means, and the weights
come from Lawson's algorithm: groups that cost more than the weighted average gain weight. That average is a lower
bound on the optimum, so the stopping criterion guarantees a result within tolerance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairsketch.operators.centers import MAX_COORDINATES, Centers, validate_centers
from fairsketch.operators.moments import moment_columns
from fairsketch.operators.nearest import assign
from fairsketch.operators.training import cached_training_set
from fairsketch.runtime import collect_at_most, require_at_least

MAX_REWEIGHTINGS = 1_000_000


class MinimaxIteration(NamedTuple):
    """The result of one iteration: the centers, the maximum mean group cost ``phi``, and the number of groups."""

    centers: Centers
    phi: float
    n_groups: int


class GroupMoments:
    """Collected rows of ``cluster_idx``, ``grp``, ``n``, ``mean`` and ``sse``, stored as NumPy arrays."""

    def __init__(self, rows: list):
        clusters, labels, n, means, sse = zip(*sorted(rows))
        label_to_index = {
            label: index for index, label in enumerate(dict.fromkeys(labels))
        }
        self.clusters = np.array(clusters)
        self.means = np.array(means)
        self.groups = np.array([label_to_index[label] for label in labels])
        group_sizes = np.bincount(self.groups, n)
        self.shares, self.fixed = (
            n / group_sizes[self.groups],
            np.bincount(self.groups, sse) / group_sizes,
        )

    def costs(self, centers: Centers) -> np.ndarray:
        """Return each group's mean cost with the cluster assignments held fixed."""
        sq_dists = ((self.means - centers[self.clusters]) ** 2).sum(axis=1)
        return self.fixed + np.bincount(self.groups, self.shares * sq_dists)

    def minimax_centers(self, centers: Centers, tolerance: float) -> Centers:
        """Minimize the maximum group cost to within ``tolerance``. Centers of empty clusters are unchanged."""
        centers = centers.copy()
        non_empty, starts, inverse = np.unique(
            self.clusters, return_index=True, return_inverse=True
        )
        abs_tolerance = (np.abs(self.means).max() * 1e-14) ** 2
        # Work in log space: weights of low-cost groups would underflow, but still determine centers only they use.
        log_weights = np.zeros(len(self.fixed))
        for _ in range(MAX_REWEIGHTINGS):
            row_log_weights = log_weights[self.groups]
            weights = (
                self.shares
                * np.exp(
                    row_log_weights
                    - np.maximum.reduceat(row_log_weights, starts)[inverse]
                )
            )[:, None]
            centers[non_empty] = np.add.reduceat(
                weights * self.means, starts
            ) / np.add.reduceat(weights, starts)
            costs = self.costs(centers)
            if (
                costs.max()
                <= (1 + tolerance)
                * np.average(costs, weights=np.exp(log_weights - log_weights.max()))
                + abs_tolerance
            ):
                return centers
            log_weights += 0.5 * np.log(np.maximum(costs / costs.max(), 0.1))
        raise RuntimeError(f"found no centres within {tolerance} of the best")


def train_minimax(
    points: DataFrame,
    initial_centers: Centers,
    iterations: int,
    min_group_size: int = 5,
    tolerance: float = 5e-4,
) -> list[MinimaxIteration]:
    """Return the initial state and each iteration's result. Labels with at least ``min_group_size`` points form groups.

    Points with any other label or a null one are excluded. The collected moments must fit within ``MAX_COORDINATES``.
    """
    require_at_least(0, iterations=iterations)
    history = []
    centers = validate_centers(initial_centers)
    dim = centers.shape[1]
    with cached_training_set(points.where(col("grp").isNotNull())) as training_df:
        for iteration in range(iterations + 1):
            moments = (
                assign(training_df, centers)
                .groupBy("cluster_idx", "grp")
                .agg(*moment_columns(dim))
            )
            with_group_size = moments.withColumn(
                "size", F.sum("n").over(Window.partitionBy("grp"))
            )
            eligible = with_group_size.where(col("size") >= min_group_size)
            rows = collect_at_most(
                eligible.drop("size"),
                MAX_COORDINATES // dim,
                "pairs of cluster and group",
            )
            if not rows:
                return [MinimaxIteration(centers, 0.0, 0)] * (iterations + 1)
            group_moments = GroupMoments(rows)
            history.append(
                MinimaxIteration(
                    centers,
                    float(group_moments.costs(centers).max()),
                    len(group_moments.fixed),
                )
            )
            if iteration < iterations:
                centers = group_moments.minimax_centers(centers, tolerance)
    return history
