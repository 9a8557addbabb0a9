"""Audit plans for supplied centres: nearest-centre assignment and per-group clustering costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    lit,
    row_number,
    sqrt,
    to_date,
    when,
)

from fairsketch.functions.groups import group_or_other
from fairsketch.functions.vectors import explode_vector, to_xy_columns
from fairsketch.jobs.clustering import format_audit_report
from fairsketch.operators import audit, coreset
from fairsketch.operators.balance import assign_balanced
from fairsketch.operators.fair import cluster_parameters
from fairsketch.operators.moments import DailyMoments, group_moments
from fairsketch.operators.nearest import assign, assign_per_model
from fairsketch.operators.silhouette import with_silhouette
from fairsketch.plans.inputs import (
    PICKUP_DIM,
    PROFILE_DIM,
    TRIAL_STARTS,
    pickups,
    read_profiles,
    load_centers,
    load_center_sets,
)
from fairsketch.runtime import cached, iter_distinct_values, resolve_run_dir
from fairsketch.sources.points import filter_invalid_points
from fairsketch.sources.reports import create_report_df, write_report
from fairsketch.sources.tables import read_table, write_table

# An SSE below this is floating-point error from merging identical points, and is reported as 0.
SSE_EPSILON = 1e-15

# A point with a silhouette below this would fit another cluster better.
MISASSIGNED_THRESHOLD = -1e-6


def assign_nearest_center(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "profile",
    output_dir: str | None = None,
) -> DataFrame:
    """Write every profile with its nearest centre and distance, partitioned by cluster.

    Rows with invalid features are written to a quarantine table.
    """
    run_dir = resolve_run_dir(spark, "assign_nearest_center", output_dir)
    write_table(
        filter_invalid_points(
            read_table(spark, data_dir, "profile_points"), PROFILE_DIM
        ),
        run_dir,
        "quarantine",
    )
    assigned = assign(
        read_profiles(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    clusters = write_table(
        assigned.withColumn("distance", sqrt("sq_dist")),
        run_dir,
        "clusters",
        ["cluster_idx"],
    )
    return clusters.select("profile_id", "grp", "cluster_idx", "distance", "sq_dist")


def assign_many_centers(
    spark: SparkSession, data_dir: str, center_set: str = "city_dense"
) -> DataFrame:
    """Return each pickup's exact nearest centre and distance, for sets with thousands of centres."""
    assigned = assign(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    return assigned.select("point_id", "cluster_idx", sqrt("sq_dist").alias("distance"))


def center_set_objectives(
    spark: SparkSession,
    data_dir: str,
    center_sets: Sequence[str] = ("city", "city_next", *TRIAL_STARTS),
) -> DataFrame:
    """Compute the standard objective, group costs and fair objective of each candidate centre set in one pass."""
    scores = audit.score_models(
        pickups(spark, data_dir), load_center_sets(spark, data_dir, center_sets)
    )
    set_name = lit(list(center_sets))[col("model")]
    return scores.select(
        set_name.alias("center_set"), "k", "delta", "cost_a", "cost_b", "phi"
    )


def group_objective(
    spark: SparkSession, data_dir: str, center_set: str = "profile"
) -> DataFrame:
    """Compute the mean profile cost per group label, to surface minority groups outside A and B."""
    return audit.label_costs(
        read_profiles(spark, data_dir), load_centers(spark, data_dir, center_set)
    )


def cluster_statistics(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Return each cluster's centre, size, group counts and B's share of the points in groups A and B."""
    cluster_stats = audit.cluster_audit(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    share_b = expr("try_divide(n_b, n_a + n_b) AS share_b")
    return cluster_stats.select(
        "cluster_idx", *to_xy_columns("center", "center_"), "n", "n_a", "n_b", share_b
    )


def cluster_group_moments(
    spark: SparkSession, data_dir: str, center_set: str = "profile"
) -> DataFrame:
    """Compute the count, mean vector and SSE of profiles per cluster and group, with one row per dimension."""
    assigned = assign(
        read_profiles(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    moments = group_moments(assigned, PROFILE_DIM).select(
        "*", explode_vector("mean", "mean_coord")
    )
    return moments.select("cluster_idx", "grp", "dim", "n", "mean_coord", "sse")


def fair_cluster_parameters(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Compute each cluster's inputs to the fair centre update: group weights, variances and distance between means."""
    models = load_center_sets(spark, data_dir, [center_set])
    parameters = cluster_parameters(
        assign_per_model(pickups(spark, data_dir), models), PICKUP_DIM
    )
    zero_fill_cols = ["n_a", "n_b", "alpha", "beta", "fixed_a", "fixed_b"]
    return audit.left_join_centers(parameters, models, zero_fill_cols).select(
        "cluster_idx", *zero_fill_cols, "ell"
    )


def group_cost_quantiles(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_next",
    percents: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute cost percentiles per group. Groups with equal means can still differ in their tails."""
    return audit.cost_quantiles(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set), percents
    )


def worst_served_points(
    spark: SparkSession, data_dir: str, center_set: str = "city_next", count: int = 20
) -> DataFrame:
    """Return the ``count`` pickups farthest from their centre for each cluster and group."""
    centers = load_centers(spark, data_dir, center_set)
    return audit.top_cost_points(pickups(spark, data_dir), centers, "point_id", count)


def daily_fairness_trend(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Compute the objectives of fixed centres per pickup date, plus the fair objective over a trailing 7-day window."""
    centers = load_centers(spark, data_dir, center_set)
    daily = audit.daily_objectives(
        pickups(spark, data_dir), centers, "picked_at", trailing_days=7
    )
    return daily.selectExpr(
        "date AS pickup_date",
        "n",
        "delta",
        "cost_a",
        "cost_b",
        "phi",
        "trailing_phi AS phi_7d",
    )


def cluster_migration(
    spark: SparkSession,
    data_dir: str,
    old_set: str = "city",
    new_set: str = "city_next",
) -> DataFrame:
    """Count cluster transitions from the old centres to the new by group, and the pickups whose distance decreases."""
    return audit.cluster_transitions(
        pickups(spark, data_dir), *load_center_sets(spark, data_dir, [old_set, new_set])
    )


def busiest_locations(
    spark: SparkSession, data_dir: str, center_set: str = "city", k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent exact locations per cluster, including ties, with counts by group."""
    return audit.top_locations_per_cluster(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set), k
    ).drop("rank")


def upsert_cluster_moments(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city",
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each load, in order, into the table of group moments per date and cluster, and return that table.

    All unapplied loads are aggregated in one pass, so the upserts only process moments, not raw points.
    """
    store = DailyMoments(
        spark, f"{resolve_run_dir(spark, 'upsert_cluster_moments', output_dir)}/moments"
    )
    new_points = store.unapplied(pickups(spark, data_dir)).where(
        col("picked_at").isNotNull()
    )
    assigned = assign(
        new_points.withColumn("date", to_date("picked_at")),
        load_centers(spark, data_dir, center_set),
    )
    with cached(group_moments(assigned, PICKUP_DIM, ["load_no", "date"])) as moments:
        for load_no in iter_distinct_values(moments, "load_no"):
            store.upsert(moments.where(col("load_no") == load_no), load_no)
    sse = when(col("sse") < SSE_EPSILON, 0.0).otherwise(col("sse")).alias("sse")
    return store.read().select(
        col("date").alias("pickup_date"),
        "cluster_idx",
        "grp",
        "n",
        *to_xy_columns("mean", "mean_"),
        sse,
        "last_load",
    )


def cluster_silhouette(
    spark: SparkSession, data_dir: str, center_set: str = "profile"
) -> DataFrame:
    """Compute the mean silhouette and misassigned profile count per cluster and group, plus the overall silhouette."""
    scored = with_silhouette(
        read_profiles(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    group_stats = scored.groupBy("cluster_idx", group_or_other()).agg(
        F.count("*").alias("n"),
        avg("silhouette").alias("mean_silhouette"),
        count_if(col("silhouette") < MISASSIGNED_THRESHOLD).alias("n_misplaced"),
    )
    return group_stats.selectExpr(
        "*", "sum(n * mean_silhouette) OVER () / sum(n) OVER () AS overall_silhouette"
    )


def balanced_assignment(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_next",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the minimum-cost assignment of A and B pickups that keeps each cluster's group mix roughly proportional."""
    assigned = assign_balanced(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set), "point_id"
    )
    stored = write_table(
        assigned, resolve_run_dir(spark, "balanced_assignment", output_dir), "clusters"
    )
    return stored.select("point_id", "grp", "cluster_idx", "sq_dist", "nearest_idx")


def group_coreset(
    spark: SparkSession, data_dir: str, size: int = 2000, output_dir: str | None = None
) -> DataFrame:
    """Write a summary of each load, then merge them into a coreset of at most ``size`` weighted pickups per group."""
    points = pickups(spark, data_dir).select("load_no", group_or_other(), "features")
    summaries = coreset.build_coreset_cells(points, ["load_no", "grp"], 2 * size)
    summaries = write_table(
        summaries,
        resolve_run_dir(spark, "group_coreset", output_dir),
        "summaries",
        ["load_no"],
    )
    weighted_points = coreset.to_weighted_points(
        coreset.merge_cells(summaries, ["grp"], size // 2)
    )
    group_window = Window.partitionBy("grp")
    rep_no = (row_number().over(group_window.orderBy("features", "weight")) - 1).alias(
        "rep_no"
    )
    return weighted_points.select(
        "grp",
        rep_no,
        *to_xy_columns("features"),
        "weight",
        F.sum("weight").over(group_window).alias("n"),
    )


def cluster_report_text(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_next",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the audit of supplied centres as the fixed-format text report, and return its numbered lines."""
    cluster_stats = audit.cluster_audit(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    report = create_report_df(spark, format_audit_report(cluster_stats.collect()))
    write_report(report, resolve_run_dir(spark, "cluster_report_text", output_dir))
    return report
