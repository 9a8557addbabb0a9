"""Center initialization and the standard k-means baseline. Group labels are ignored throughout."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from fairsketch.operators.centers import MAX_CENTERS, Centers, validate_centers
from fairsketch.operators.nearest import assign
from fairsketch.operators.training import train
from fairsketch.runtime import (
    cached,
    collect_at_most,
    create_local_df,
    require_at_least,
)

# Number of k-means|| initialization steps, and the center shift below which the baseline has converged.
SEEDING_STEPS = 2
CONVERGENCE_TOLERANCE = 1e-4


def sample_random_centers(
    points: DataFrame, k: int, seed: int, id_column: str, draws: int = 1
) -> DataFrame:
    """Draw independent uniform samples of ``k`` points, each without replacement.

    Returns ``draw_no`` (1-based), ``cluster_idx``, the unique ``id_column`` and ``center``. Each draw
    selects the points with the lowest seeded hash of their id, so it does not depend on partitioning.
    Only hashes below a threshold are ranked; in the rare case that too few qualify, the threshold is raised.
    """
    require_at_least(1, k=k, draws=draws)
    n_points = points.count()
    if n_points < k:
        raise ValueError(f"cannot draw {k} centres from {n_points} points")
    exploded = points.selectExpr(
        f"explode(sequence(1, {draws})) AS draw_no", id_column, "features AS center"
    )
    hashed = exploded.withColumn(
        "ticket", shiftrightunsigned(xxhash64(lit(seed), "draw_no", id_column), 1)
    )
    rank = (
        row_number().over(Window.partitionBy("draw_no").orderBy("ticket", id_column))
        - 1
    )
    n_candidates = 2 * k + 64
    while True:
        candidates = hashed.where(
            col("ticket") <= min(2**63 * n_candidates // n_points, 2**63 - 1)
        )
        sampled = candidates.select(
            "draw_no", rank.alias("cluster_idx"), id_column, "center"
        ).where(f"cluster_idx < {k}")
        rows = collect_at_most(sampled, MAX_CENTERS, "drawn centres")
        if len(rows) == k * draws:
            return create_local_df(points.sparkSession, rows, sampled.schema)
        if n_candidates >= n_points:
            raise RuntimeError("the points changed while centres were drawn from them")
        n_candidates *= 4


def fit_standard_centers(
    points: DataFrame, k: int, max_iterations: int, seed: int
) -> Centers:
    """Fit Spark ML k-means: k-means|| initialization, then Lloyd iterations until convergence or ``max_iterations``."""
    require_at_least(1, k=k)
    require_at_least(0, max_iterations=max_iterations)
    first_row = points.select("features").first()
    if first_row is None:
        raise ValueError(f"cannot choose {k} centres from no points")
    if k == 1:
        # Spark ML requires k >= 2. A single center converges to the mean in one iteration from any start.
        return train(points, [first_row.features], min(max_iterations, 1))
    estimator = KMeans(
        k=k,
        maxIter=max_iterations,
        initSteps=SEEDING_STEPS,
        tol=CONVERGENCE_TOLERANCE,
        seed=seed,
    )
    centers = validate_centers(
        estimator.fit(
            points.select(array_to_vector("features").alias("features"))
        ).clusterCenters()
    )
    unique_centers = np.unique(centers, axis=0)
    if len(unique_centers) == k:
        return centers
    return train(
        points, _pad_with_farthest_points(points, unique_centers, k), max_iterations
    )


def _pad_with_farthest_points(points: DataFrame, centers: Centers, k: int) -> Centers:
    """Pad to ``k`` centers with the farthest points. Sampling returns too few when a few outliers dominate the cost."""
    n_distinct = points.select("features").distinct().limit(k).count()
    if n_distinct < k:
        raise ValueError(f"cannot choose {k} centres from {n_distinct} distinct points")
    while len(centers) < k:
        centers = np.vstack(
            [
                centers,
                assign(points, centers)
                .orderBy(desc("sq_dist"), "features")
                .first()
                .features,
            ]
        )
    return centers


def seed_parallel_centers(points: DataFrame, k: int, seed: int) -> Centers:
    """Return well-spread initial centers from k-means|| initialization, without running any Lloyd iterations."""
    return fit_standard_centers(points, k, 0, seed)


def fit_centers_on_sample(
    points: DataFrame,
    k: int,
    max_iterations: int,
    seed: int,
    fraction: float,
    min_size: int,
) -> tuple[Centers, int]:
    """Fit standard k-means on a uniform sample and return the centers and the sample size.

    The target sample size is ``fraction`` of the points, with a lower bound of ``min_size``.
    """
    sample_rate = min(1.0, max(fraction, min_size / max(points.count(), 1)))
    with cached(points.select("features", "grp").sample(sample_rate, seed)) as sample:
        return fit_standard_centers(sample, k, max_iterations, seed), sample.count()
