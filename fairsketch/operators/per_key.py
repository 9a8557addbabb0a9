"""Train one k-means model per key, for high-cardinality, heavily skewed keys.

Models are kept in a table of ``key`` and ``centers``, which each iteration joins to the points. Training
a key is never confined to a single task. A small model table is broadcast. Otherwise, the points are
partitioned by key once, with large keys split into shards, so later joins shuffle only the models.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from fairsketch.functions.groups import COUNT_COLUMNS, group_count_aggs
from fairsketch.operators.centers import Centers, validate_centers
from fairsketch.operators.nearest import assign_with_row_centers
from fairsketch.operators.training import StepFunction, lloyd_step
from fairsketch.runtime import cached, checkpoint_to_shared_dir, require_at_least

MAX_BROADCAST_BYTES = 32 * 2**20
SHARDS_PER_PARTITION = 8
POINTS_PER_PARTITION = 4_000_000
MODEL_BYTES_PER_PARTITION = 64 * 2**20

# The points DataFrame to cache, and a function that joins a model table to it.
Layout = tuple[DataFrame, Callable[[DataFrame], DataFrame]]


def init_centers_per_key(
    points: DataFrame, key: str, id_column: str, k: int, dim: int
) -> DataFrame:
    """Initialize each key's centers from its first ``k`` distinct points by ID. Keys with fewer get no model."""
    axis_cols = [f"x{i}" for i in range(dim)]
    distinct_points = (
        points.where(col(key).isNotNull())
        .groupBy(
            key, *(col("features")[i].alias(axis) for i, axis in enumerate(axis_cols))
        )
        .agg(F.min(id_column).alias("first_id"))
    )
    return (
        distinct_points.withColumn(
            "position", row_number().over(Window.partitionBy(key).orderBy("first_id"))
        )
        .where(col("position") <= k)
        .groupBy(key)
        .agg(
            sort_array(
                collect_list(struct("position", array(*axis_cols).alias("place")))
            ).alias("places")
        )
        .where(size("places") == k)
        .select(key, col("places.place").alias("centers"))
    )


def init_shared_centers(points: DataFrame, key: str, centers: Centers) -> DataFrame:
    """Initialize every non-null key in ``points`` with the same centers."""
    return (
        points.select(key)
        .dropna()
        .distinct()
        .withColumn("centers", lit(validate_centers(centers).tolist()))
    )


def train_per_key(
    points: DataFrame,
    initial_models: DataFrame,
    key: str,
    iterations: int,
    step: StepFunction = lloyd_step,
    count_members: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train every key's model on that key's points; return ``key``, ``cluster_idx`` and ``center``.

    ``initial_models`` has one row per key, each with the same number of ``centers``. With ``count_members``,
    an extra pass adds ``n``, ``n_a`` and ``n_b`` for the final centers.
    """
    require_at_least(0, iterations=iterations)
    models = checkpoint_to_shared_dir(initial_models.select(key, "centers"))
    n_models, k, dim = models.selectExpr(
        "count(1)",
        "coalesce(max(size(centers)), 1)",
        "coalesce(max(size(centers[0])), 1)",
    ).first()
    keyed_points = points.dropna(subset=key)
    model_bytes = n_models * _estimate_model_bytes(k, dim)
    if model_bytes <= max_broadcast_bytes:
        training_df, join_models = _broadcast_layout(keyed_points, key)
    else:
        training_df, join_models = shard_by_key(
            keyed_points, key, math.ceil(model_bytes / MODEL_BYTES_PER_PARTITION)
        )
    with cached(training_df):
        for _ in range(iterations):
            updates = step(
                assign_with_row_centers(join_models(models), k, dim), dim, [key]
            )
            models = checkpoint_to_shared_dir(
                _update_model_centers(models, updates, key)
            )
        clusters = models.select(
            key, posexplode("centers").alias("cluster_idx", "center")
        )
        if not count_members:
            return clusters
        counts = (
            assign_with_row_centers(join_models(models), k, dim)
            .groupBy(key, "cluster_idx")
            .agg(*group_count_aggs())
        )
        return checkpoint_to_shared_dir(
            clusters.join(counts, [key, "cluster_idx"], "left").fillna(0, COUNT_COLUMNS)
        )


def _estimate_model_bytes(k: int, dim: int) -> int:
    """Estimate the size of one model row in bytes, including array headers."""
    return 64 + k * (24 + 8 * dim)


def _broadcast_layout(points: DataFrame, key: str) -> Layout:
    training_df = points.select(key, "features", "grp")
    return training_df, lambda models: training_df.join(broadcast(models), key)


def shard_by_key(points: DataFrame, key: str, min_partitions: int = 1) -> Layout:
    """Partition points by key and shard. Each shard is a fraction of a partition, regardless of key skew."""
    key_counts = checkpoint_to_shared_dir(points.groupBy(key).count())
    n_points = key_counts.agg(F.sum("count")).first()[0] or 1
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min_partitions, parallelism, math.ceil(n_points / POINTS_PER_PARTITION)
    )
    shard_size = math.ceil(n_points / (n_partitions * SHARDS_PER_PARTITION))
    # Fewer than n_partitions * SHARDS_PER_PARTITION keys can exceed shard_size, which bounds this broadcast.
    hot_keys = broadcast(
        key_counts.where(col("count") > shard_size).select(
            key, ceil(col("count") / shard_size).alias("shards")
        )
    )

    def with_shard(df: DataFrame, shard_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, key, "left")
            .fillna({"shards": 1})
            .withColumn("shard", expr(shard_sql))
            .drop("shards")
        )

    def join_models(models: DataFrame) -> DataFrame:
        replicated = with_shard(
            models, "explode(sequence(0L, shards - 1))"
        ).repartition(n_partitions, key, "shard")
        return training_df.join(replicated.hint("shuffle_hash"), [key, "shard"])

    # Hash the whole row, including IDs, so that a point gets the same shard when a task is retried.
    salted = points.select(
        key, "features", "grp", xxhash64(*points.columns).alias("salt")
    )
    training_df = (
        with_shard(salted, "pmod(salt, shards)")
        .drop("salt")
        .repartition(n_partitions, key, "shard")
    )
    return training_df, join_models


def _update_model_centers(models: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Merge the updated centers into their models. Centers of empty clusters are unchanged.

    This uses a union and an aggregation because Spark's size estimate for a join would be squared
    in every iteration, until computing the estimate takes longer than the training itself.
    """
    unioned = models.unionByName(
        updates.selectExpr(key, "struct(cluster_idx, center) AS move"),
        allowMissingColumns=True,
    )
    grouped = unioned.groupBy(key).agg(
        expr("any_value(centers, true) AS centers"),
        expr("map_from_entries(collect_list(move)) AS moves"),
    )
    return grouped.selectExpr(
        key, "transform(centers, (center, i) -> coalesce(moves[i], center)) AS centers"
    )
