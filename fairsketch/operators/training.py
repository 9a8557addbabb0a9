"""Iterative training from given initial centers.

Each iteration is one pass over the cached points: assign them to clusters, aggregate them into one row
per cluster with a *step* function, and collect those rows. Points are never shuffled, the query plan does
not grow with the number of iterations, and losing an executor only requires recomputing its cached partitions.
Multiple models are trained in the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, expr

from fairsketch.functions.groups import (
    TOTAL_COLUMNS,
    TOTALS_SCHEMA,
    cost_total_aggs,
    objectives,
)
from fairsketch.functions.vectors import mean_vector
from fairsketch.operators.audit import left_join_centers
from fairsketch.operators.centers import (
    CENTER_SCHEMA,
    Centers,
    validate_centers,
    centers_to_df,
    collect_centers,
)
from fairsketch.operators.nearest import BY_MODEL, assign, assign_per_model
from fairsketch.runtime import cached, is_cached, create_local_df, require_at_least
from fairsketch.sources.versions import VersionedTable

# A step function takes the assigned points, their dimension and the model key columns. It returns
# the key columns, ``cluster_idx``, the updated ``center`` and the totals for every non-empty cluster.
StepFunction = Callable[[DataFrame, int, Sequence[str]], DataFrame]


class IterationResult(NamedTuple):
    """One model's result for one iteration: the updated centers and the collected row of each non-empty cluster."""

    centers: Centers
    clusters: list[Row]

    def totals(self, columns: Sequence[str] = TOTAL_COLUMNS) -> list:
        return [sum(cluster[name] for cluster in self.clusters) for name in columns]


def lloyd_step(
    assigned: DataFrame,
    dim: int,
    by: Sequence[str] = BY_MODEL,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Update each center to the mean of its assigned points, regardless of group label."""
    center = mean_vector("features", dim).alias("center")
    return assigned.groupBy(*by, "cluster_idx").agg(center, *cost_total_aggs(), *extra)


def move_centers(
    points: DataFrame, centers: Centers, step: StepFunction = lloyd_step
) -> DataFrame:
    """Apply one step lazily and return one row per center. Centers of empty clusters are unchanged."""
    centers = validate_centers(centers)
    updated = step(
        assign_per_model(points, [centers]), centers.shape[1], BY_MODEL
    ).withColumnRenamed("center", "moved")
    return (
        left_join_centers(updated, [centers])
        .withColumn("center", coalesce("moved", "center"))
        .drop("model", "moved")
    )


def cached_training_set(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager that caches the points for repeated passes. Already cached points are used as is."""
    return cached(points if is_cached(points) else points.select("features", "grp"))


def run_iteration(
    points: DataFrame,
    models: Sequence[Centers],
    step: StepFunction,
    metrics: Sequence[str] = (),
) -> list[IterationResult]:
    """Run one iteration for all models, collecting the step's ``metrics`` columns along with the centers."""
    results = [
        IterationResult(validate_centers(centers).copy(), []) for centers in models
    ]
    updated = step(
        assign_per_model(points, models), results[0].centers.shape[1], BY_MODEL
    )
    for cluster in updated.selectExpr(
        "model", "cluster_idx", "center", *metrics
    ).collect():
        results[cluster.model].centers[cluster.cluster_idx] = cluster.center
        results[cluster.model].clusters.append(cluster)
    return results


def train_models(
    points: DataFrame,
    initial_models: Sequence[Centers],
    iterations: int,
    step: StepFunction = lloyd_step,
) -> list[Centers]:
    """Train each model for exactly ``iterations`` steps and return its final centers."""
    require_at_least(0, iterations=iterations)
    models = [validate_centers(centers) for centers in initial_models]
    with cached_training_set(points) as train_df:
        for _ in range(iterations):
            models = [
                result.centers for result in run_iteration(train_df, models, step)
            ]
    return models


def train(
    points: DataFrame,
    initial_centers: Centers,
    iterations: int,
    step: StepFunction = lloyd_step,
) -> Centers:
    """Return the centers after exactly ``iterations`` steps, or the initial centers if ``iterations`` is 0."""
    return train_models(points, [initial_centers], iterations, step)[0]


def train_with_early_stopping(
    points: DataFrame, initial_centers: Centers, max_iterations: int, tolerance: float
) -> Centers:
    """Run Lloyd iterations and return the centers, stopping early once no center moves more than ``tolerance``."""
    centers = validate_centers(initial_centers)
    with cached_training_set(points) as train_df:
        for _ in range(max_iterations):
            previous, centers = centers, train(train_df, centers, 1)
            if np.linalg.norm(centers - previous, axis=1).max() <= tolerance:
                break
    return centers


def objective_trace(
    points: DataFrame,
    initial_models: Sequence[Centers],
    iterations: int,
    step: StepFunction,
) -> DataFrame:
    """Train and return each ``model``'s objectives after every iteration; ``round_no`` 0 is the initial state.

    Each pass also computes the cost of its input centers, so the trace needs only one more pass than training.
    """
    require_at_least(0, iterations=iterations)
    rows, models = [], initial_models
    with cached_training_set(points) as train_df:
        for round_no in range(iterations + 1):
            results = run_iteration(train_df, models, step, TOTAL_COLUMNS)
            rows += [
                (model, round_no, *result.totals())
                for model, result in enumerate(results)
            ]
            models = [result.centers for result in results]
    return _build_objectives_df(points.sparkSession, rows, "model int, round_no int")


def trace_until_convergence(
    points: DataFrame, initial_centers: Centers, tolerance: float, max_iterations: int
) -> tuple[Centers, DataFrame]:
    """Run Lloyd iterations until no center moves more than ``tolerance``; return the centers and a trace.

    The trace has one row per iteration: ``round_no``, ``n_moved`` (centers that moved more than ``tolerance``),
    ``n_switched`` (points reassigned by the update) and the objectives after the update.
    """
    require_at_least(1, max_iterations=max_iterations)
    step = partial(
        lloyd_step, extra=[expr("count_if(cluster_idx != previous_idx) AS n_switched")]
    )
    metrics = ("n_switched", *TOTAL_COLUMNS)
    rows = []
    current = validate_centers(initial_centers)
    with cached_training_set(points) as train_df:
        (lookahead,) = run_iteration(train_df, [current], lloyd_step)
        for round_no in range(1, max_iterations + 1):
            previous, current = current, lookahead.centers
            (lookahead,) = run_iteration(
                assign(train_df, previous, "previous_idx", "previous_cost"),
                [current],
                step,
                metrics,
            )
            n_moved = int(
                (np.linalg.norm(current - previous, axis=1) > tolerance).sum()
            )
            rows.append((round_no, n_moved, *lookahead.totals(metrics)))
            if n_moved == 0:
                break
    return current, _build_objectives_df(
        points.sparkSession, rows, "round_no int, n_moved int, n_switched bigint"
    )


def _build_objectives_df(
    spark: SparkSession, rows: list[tuple], schema_prefix: str
) -> DataFrame:
    return create_local_df(
        spark, rows, f"{schema_prefix}, {TOTALS_SCHEMA}"
    ).withColumns(objectives())


def train_resumable(
    points: DataFrame,
    initial_centers: Centers,
    iterations: int,
    step: StepFunction,
    path: str,
) -> DataFrame:
    """Train, checkpointing the centers of every iteration under ``path``, and return them by ``round_no``.

    A later call resumes from the last fully written iteration.
    """
    require_at_least(0, iterations=iterations)
    spark = points.sparkSession
    history = VersionedTable(spark, path, CENTER_SCHEMA)
    last_round = history.latest()
    centers = validate_centers(initial_centers)
    if last_round is None:
        last_round = 0
        history.write(centers_to_df(spark, centers).coalesce(1), last_round)
    elif np.array_equal(collect_centers(history.read(0)), centers):
        centers = collect_centers(history.read(last_round))
    else:
        raise ValueError(f"the training saved in {path} began with other centres")
    with cached_training_set(points) as train_df:
        for round_no in range(last_round + 1, iterations + 1):
            centers = run_iteration(train_df, [centers], step)[0].centers
            history.write(centers_to_df(spark, centers).coalesce(1), round_no)
    return history.log(range(iterations + 1)).selectExpr(
        "int(version) AS round_no", "cluster_idx", "center"
    )
