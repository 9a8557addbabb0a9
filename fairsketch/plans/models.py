"""Seeding, training and comparing standard and fair k-means models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from fairsketch.functions.groups import in_either_group
from fairsketch.functions.vectors import explode_vector, to_xy_columns
from fairsketch.operators import per_key, seeding, training
from fairsketch.operators.audit import cluster_audit, score_models
from fairsketch.operators.centers import validate_centers, write_centers
from fairsketch.operators.fair import (
    cluster_parameters,
    fair_step,
    shared_weight_step,
    solve_shared_gamma,
)
from fairsketch.operators.minimax import train_minimax
from fairsketch.operators.nearest import assign, assign_per_model
from fairsketch.plans.inputs import (
    DEFAULT_SEED,
    PICKUP_DIM,
    TRIAL_STARTS,
    pickups,
    read_profiles,
    load_centers,
    load_center_sets,
)
from fairsketch.runtime import create_local_df, resolve_run_dir, ensure_min_partitions
from fairsketch.sources.points import as_points
from fairsketch.sources.tables import read_table

EMBEDDING_DIM = 64

# Relative tolerance within which fair objectives are treated as tied during model selection.
OBJECTIVE_TOLERANCE = 1e-6


def _explode_coordinates(clusters: DataFrame, *columns) -> DataFrame:
    """Explode centers into one row per ``cluster_idx`` and ``dim``. ``columns`` may reference ``coord``."""
    return clusters.select("*", explode_vector("center")).select(
        "cluster_idx", "dim", *columns
    )


def init_random_centers(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    draws: int = 25,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw independent uniform samples of ``k`` pickups as initial centers for multiple restarts."""
    sampled_centers = seeding.sample_random_centers(
        pickups(spark, data_dir), k, seed, "point_id", draws
    )
    return sampled_centers.select(
        "draw_no", "cluster_idx", "point_id", *to_xy_columns("center", "center_")
    )


def init_parallel_centers(
    spark: SparkSession, data_dir: str, k: int = 12, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Initialize centers for the profiles with k-means|| and return them with cluster sizes and cost."""
    points = read_profiles(spark, data_dir)
    return _explode_coordinates(
        cluster_audit(points, seeding.seed_parallel_centers(points, k, seed)),
        "coord",
        "n",
        "delta",
    )


def cluster_means(
    spark: SparkSession, data_dir: str, center_set: str = "profile_dense"
) -> DataFrame:
    """Update each center once to the mean of its assigned profiles. Empty clusters keep their center."""
    updated_centers = training.move_centers(
        read_profiles(spark, data_dir), load_centers(spark, data_dir, center_set)
    )
    return _explode_coordinates(updated_centers, "n", "coord")


def lloyd_kmeans(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "profile",
    iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train k-means on the profiles from the given centers, save the model, and return it with cluster sizes."""
    points = read_profiles(spark, data_dir)
    centers = training.train(
        points, load_centers(spark, data_dir, center_set), iterations
    )
    write_centers(spark, centers, resolve_run_dir(spark, "lloyd_kmeans", output_dir))
    return _explode_coordinates(cluster_audit(points, centers), "coord", "n")


def standard_kmeans(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    max_iterations: int = 20,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save and score the label-agnostic baseline, with automatic initialization and early stopping."""
    points = read_profiles(spark, data_dir)
    centers = seeding.fit_standard_centers(points, k, max_iterations, seed)
    write_centers(spark, centers, resolve_run_dir(spark, "standard_kmeans", output_dir))
    return _explode_coordinates(
        cluster_audit(points, centers), "coord", "n", "delta", "phi"
    )


def sample_trained_kmeans(
    spark: SparkSession,
    data_dir: str,
    k: int = 12,
    max_iterations: int = 20,
    fraction: float = 0.1,
    min_sample: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on a uniform sample of the profiles to reduce training time, then audit it on the full dataset."""
    points = read_profiles(spark, data_dir)
    centers, n_sampled = seeding.fit_centers_on_sample(
        points, k, max_iterations, seed, fraction, min_sample
    )
    sample_size = lit(n_sampled).cast("bigint").alias("n_sampled")
    return _explode_coordinates(
        cluster_audit(points, centers),
        "coord",
        "n_a",
        "n_b",
        sample_size,
        "delta",
        "phi",
    )


def lloyd_until_stable(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "profile",
    tolerance: float = 1e-4,
    max_iterations: int = 30,
) -> DataFrame:
    """Return per-iteration k-means metrics on the profiles, showing how many iterations it takes to converge."""
    initial_centers = load_centers(spark, data_dir, center_set)
    _, trace = training.trace_until_convergence(
        read_profiles(spark, data_dir), initial_centers, tolerance, max_iterations
    )
    return trace.select("round_no", "n_moved", "n_switched", "delta", "phi")


def kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_dense",
    ks: Sequence[int] = (2, 4, 8, 16, 32),
    iterations: int = 10,
) -> DataFrame:
    """Return overall and per-group k-means costs for each ``k``, initialized from the first ``k`` given centers."""
    points = pickups(spark, data_dir)
    candidate_centers = load_centers(spark, data_dir, center_set)
    if max(ks) > len(candidate_centers):
        raise ValueError(f"centre set {center_set!r} has fewer than {max(ks)} centres")
    models = training.train_models(
        ensure_min_partitions(points), [candidate_centers[:k] for k in ks], iterations
    )
    return score_models(points, models).select("k", "delta", "cost_a", "cost_b", "phi")


def fairest_of_starts(
    spark: SparkSession,
    data_dir: str,
    center_sets: Sequence[str] = TRIAL_STARTS,
    iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train k-means from each center set and save the model with the lowest fair objective, breaking ties by name."""
    points = pickups(spark, data_dir)
    set_names = sorted(center_sets)
    with training.cached_training_set(ensure_min_partitions(points)) as training_set:
        models = training.train_models(
            training_set, load_center_sets(spark, data_dir, set_names), iterations
        )
        scores = score_models(training_set, models).collect()
    min_phi = min(score.phi for score in scores)
    best_idx = min(
        score.model
        for score in scores
        if score.phi <= min_phi * (1 + OBJECTIVE_TOLERANCE)
    )
    write_centers(
        spark, models[best_idx], resolve_run_dir(spark, "fairest_of_starts", output_dir)
    )
    rows = [
        (set_names[score.model], score.delta, score.phi, score.model == best_idx)
        for score in scores
    ]
    return create_local_df(
        spark, rows, "center_set string, delta double, phi double, chosen boolean"
    )


def embedding_fairness_audit(
    spark: SparkSession, data_dir: str, k: int = 16, iterations: int = 5
) -> DataFrame:
    """Cluster and audit the embeddings, initializing from the ``k`` lowest IDs. Labels below 3 map to group B."""
    points = as_points(
        read_table(spark, data_dir, "embeddings"),
        EMBEDDING_DIM,
        "embedding",
        "label >= 3",
        "label < 3",
    )
    seed_rows = points.orderBy("vec_id").select("features").take(k)
    if len(seed_rows) < k:
        raise ValueError(f"cannot start {k} centres from {len(seed_rows)} points")
    centers = training.train(
        points, validate_centers([row.features for row in seed_rows]), iterations
    )
    return cluster_audit(points, centers).select(
        "cluster_idx", "n", "n_a", "n_b", "delta", "phi"
    )


def kmeans_per_fleet(
    spark: SparkSession, data_dir: str, k: int = 4, iterations: int = 5
) -> DataFrame:
    """Train k-means for each fleet with at least ``k`` distinct locations; return centers and group counts."""
    points = pickups(spark, data_dir)
    initial_centers = per_key.init_centers_per_key(
        points, "fleet_id", "point_id", k, PICKUP_DIM
    )
    clusters = per_key.train_per_key(
        points, initial_centers, "fleet_id", iterations, count_members=True
    )
    return clusters.select(
        "fleet_id",
        "cluster_idx",
        *to_xy_columns("center", "center_"),
        "n",
        "n_a",
        "n_b",
    )


def fair_offsets(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Compute each mixed cluster's center offset from its group A mean that balances the overall group costs."""
    points = pickups(spark, data_dir).where(in_either_group())
    assigned = assign_per_model(points, load_center_sets(spark, data_dir, [center_set]))
    offsets = solve_shared_gamma(cluster_parameters(assigned, PICKUP_DIM)).where(
        col("ell").isNotNull()
    )
    return offsets.select("cluster_idx", "ell", "x_offset", "gamma", "cost_a", "cost_b")


def fair_center_update(
    spark: SparkSession, data_dir: str, center_set: str = "city"
) -> DataFrame:
    """Apply one fair update to the given centers and report the rule used for each: ``kept``, ``mean`` or ``fair``."""
    updated_centers = training.move_centers(
        pickups(spark, data_dir), load_centers(spark, data_dir, center_set), fair_step
    )
    rule = (
        when(col("n") == 0, "kept")
        .when(col("gamma").isNull(), "mean")
        .otherwise("fair")
    )
    return updated_centers.select(
        "cluster_idx",
        *to_xy_columns("center", "center_"),
        rule.alias("update_rule"),
        "gamma",
    )


def fair_lloyd(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "profile",
    iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train fair k-means on the profiles, balancing the groups within each cluster, and save the model."""
    points = read_profiles(spark, data_dir)
    centers = training.train(
        points, load_centers(spark, data_dir, center_set), iterations, fair_step
    )
    write_centers(spark, centers, resolve_run_dir(spark, "fair_lloyd", output_dir))
    return _explode_coordinates(cluster_audit(points, centers), "coord", "phi")


def fair_lloyd_shared_weight(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city",
    iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save fair k-means with one weight shared by all clusters to balance the overall group costs."""
    points = pickups(spark, data_dir).where(in_either_group())
    centers = training.train(
        points,
        load_centers(spark, data_dir, center_set),
        iterations,
        shared_weight_step,
    )
    write_centers(
        spark, centers, resolve_run_dir(spark, "fair_lloyd_shared_weight", output_dir)
    )
    return cluster_audit(points, centers).select(
        "cluster_idx", *to_xy_columns("center", "center_"), "cost_a", "cost_b"
    )


def minimax_label_clustering(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "profile",
    iterations: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save centers that minimize the maximum cost across all labels; return each iteration's centers."""
    history = train_minimax(
        read_profiles(spark, data_dir),
        load_centers(spark, data_dir, center_set),
        iterations,
    )
    write_centers(
        spark,
        history[-1].centers,
        resolve_run_dir(spark, "minimax_label_clustering", output_dir),
    )
    rows = [
        (round_no, i, center, phi, n_groups)
        for round_no, (centers, phi, n_groups) in enumerate(history)
        for i, center in enumerate(centers.tolist())
    ]
    schema = "round_no int, cluster_idx int, center array<double>, phi double, n_groups bigint"
    return create_local_df(spark, rows, schema).select(
        "round_no", "cluster_idx", explode_vector("center"), "phi", "n_groups"
    )


def fair_lloyd_per_fleet(
    spark: SparkSession, data_dir: str, center_set: str = "city", iterations: int = 5
) -> DataFrame:
    """Train fair k-means on each fleet's pickups from shared initial centers and return the trained centers."""
    points = pickups(spark, data_dir)
    initial_centers = per_key.init_shared_centers(
        points, "fleet_id", load_centers(spark, data_dir, center_set)
    )
    clusters = per_key.train_per_key(
        points, initial_centers, "fleet_id", iterations, fair_step
    )
    return clusters.select(
        "fleet_id", "cluster_idx", *to_xy_columns("center", "center_")
    )


def price_of_fairness(
    spark: SparkSession, data_dir: str, center_set: str = "city", iterations: int = 10
) -> DataFrame:
    """Return both objectives after each iteration of standard and fair k-means from the same initial centers."""
    model_names = ["standard", "fair"]

    def update_both_models(
        assigned: DataFrame, dim: int, by: Sequence[str]
    ) -> DataFrame:
        """Update both models in a single pass, reusing the cluster means that the fair step already computes."""
        is_standard = col("model") == model_names.index("standard")
        center = when(is_standard, col("mean")).otherwise(col("center"))
        return fair_step(assigned, dim, by).withColumn("center", center)

    initial_centers = load_centers(spark, data_dir, center_set)
    trace = training.objective_trace(
        pickups(spark, data_dir),
        [initial_centers, initial_centers],
        iterations,
        update_both_models,
    )
    return trace.where("round_no > 0").select(
        lit(model_names)[col("model")].alias("model"), "round_no", "delta", "phi"
    )


def holdout_fairness(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_next",
    iterations: int = 5,
    cutoff: str = "2031-04-14",
) -> DataFrame:
    """Train fair k-means on the pickups before ``cutoff`` and compare group costs on the train and holdout sets."""
    is_train = col("picked_at") < lit(cutoff).cast("timestamp_ntz")
    timestamped_points = pickups(spark, data_dir).where(col("picked_at").isNotNull())
    initial_centers = load_centers(spark, data_dir, center_set)
    centers = training.train(
        timestamped_points.where(is_train), initial_centers, iterations, fair_step
    )
    return (
        assign(timestamped_points.where(in_either_group()), centers)
        .groupBy(when(is_train, "train").otherwise("holdout").alias("phase"), "grp")
        .agg(count("*").alias("n"), avg("sq_dist").alias("mean_sq_dist"))
    )


def fair_training_resume(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city",
    stops: Sequence[int] = (3, 6),
    output_dir: str | None = None,
) -> DataFrame:
    """Train fair k-means in stages that end at the given iterations, and return each iteration's centers.

    Each stage resumes only from the checkpointed centers, as it would after a crash.
    """
    checkpoint_path = (
        f"{resolve_run_dir(spark, 'fair_training_resume', output_dir)}/centers"
    )
    initial_centers = load_centers(spark, data_dir, center_set)
    with training.cached_training_set(pickups(spark, data_dir)) as points:
        stages = [
            training.train_resumable(
                points, initial_centers, stop, fair_step, checkpoint_path
            )
            for stop in stops
        ]
    return stages[-1].select(
        "round_no", "cluster_idx", *to_xy_columns("center", "center_")
    )
