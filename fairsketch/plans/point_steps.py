"""Individual clustering steps as standalone plans, for spot checks and as input to other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, expr, lit, spark_partition_id

from fairsketch.functions import groups, vectors
from fairsketch.operators.audit import score_models
from fairsketch.operators.fair import cluster_parameters
from fairsketch.operators.nearest import assign_per_model
from fairsketch.operators.training import move_centers
from fairsketch.plans.inputs import (
    PICKUP_DIM,
    PROFILE_DIM,
    pickups,
    read_profiles,
    load_centers,
)
from fairsketch.runtime import repartition_evenly
from fairsketch.sources import lines
from fairsketch.sources.tables import read_table


def parse_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid raw lines into typed points without writing any output."""
    parsed = lines.parse_points(read_table(spark, data_dir, "point_lines"), PICKUP_DIM)
    return lines.filter_accepted(parsed).select(
        "line_id", *vectors.to_xy_columns("features"), "grp"
    )


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickups without group labels, for models that must not use them."""
    return pickups(spark, data_dir).select(
        "point_id", *vectors.to_xy_columns("features")
    )


def filter_group(
    spark: SparkSession, data_dir: str, label: str = groups.GROUP_B
) -> DataFrame:
    """Return the pickups whose group label exactly matches ``label``."""
    return (
        pickups(spark, data_dir)
        .where(col("grp") == label)
        .select("point_id", *vectors.to_xy_columns("features"))
    )


def repartition_points(
    spark: SparkSession, data_dir: str, partitions: int | None = None
) -> DataFrame:
    """Repartition the pickups and return each partition's size, group counts and centroid.

    Defaults to one partition per core.
    """
    repartitioned = repartition_evenly(pickups(spark, data_dir), partitions)
    mean = vectors.mean_vector("features", PICKUP_DIM).alias("mean")
    partition_stats = repartitioned.groupBy(
        spark_partition_id().alias("partition_no")
    ).agg(*groups.group_count_aggs(), mean)
    return partition_stats.select(
        "partition_no", *groups.COUNT_COLUMNS, *vectors.to_xy_columns("mean", "mean_")
    )


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups, overall and per group."""
    return pickups(spark, data_dir).agg(*groups.group_count_aggs())


def standard_objective(
    spark: SparkSession, data_dir: str, center_set: str = "profile"
) -> DataFrame:
    """Compute the mean cost over all profiles for the given centers."""
    return score_models(
        read_profiles(spark, data_dir), [load_centers(spark, data_dir, center_set)]
    ).select("n", "delta")


def fair_objective(
    spark: SparkSession, data_dir: str, center_set: str = "profile"
) -> DataFrame:
    """Compute each group's mean cost over the profiles for the given centers, and the maximum of the two."""
    score = score_models(
        read_profiles(spark, data_dir), [load_centers(spark, data_dir, center_set)]
    )
    return score.select("cost_a", "cost_b", "phi")


def carry_empty_centers(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Return the centers after one standard k-means update on the pickups; ``carried`` flags empty clusters."""
    updated_centers = move_centers(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    return updated_centers.select(
        "cluster_idx",
        *vectors.to_xy_columns("center", "center_"),
        expr("n = 0 AS carried"),
    )


def _with_group_mean(points: DataFrame, dim: int) -> DataFrame:
    members = points.where(groups.in_either_group())
    group_means = members.groupBy("grp").agg(
        vectors.mean_vector("features", dim).alias("mean")
    )
    return members.join(broadcast(group_means), "grp")


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean distance from each pickup in group A or B to its group centroid."""
    distance = vectors.euclidean_distance("features", "mean").alias("distance")
    return _with_group_mean(pickups(spark, data_dir), PICKUP_DIM).select(
        "point_id", "grp", distance
    )


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from each profile in group A or B to its group centroid, to help find outliers."""
    distance = vectors.squared_distance("features", "mean").alias("sq_dist")
    return _with_group_mean(read_profiles(spark, data_dir), PROFILE_DIM).select(
        "profile_id", "grp", distance
    )


def interpolate_vectors(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city",
    percents: Sequence[int] = (0, 25, 50, 75, 100),
) -> DataFrame:
    """Interpolate from each mixed cluster's group A mean to its group B mean. Any fair center lies on this segment."""
    assigned = assign_per_model(
        pickups(spark, data_dir), [load_centers(spark, data_dir, center_set)]
    )
    return (
        cluster_parameters(assigned, PICKUP_DIM)
        .where("ell IS NOT NULL")
        .withColumn("pct", explode(lit(list(percents))))
        .withColumn("place", vectors.interpolate("mean_a", "mean_b", "pct / 100"))
        .select("cluster_idx", "pct", *vectors.to_xy_columns("place"))
    )
