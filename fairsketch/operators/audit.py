"""Clustering cost metrics for a set of centres, overall and per group.

A point's cost is its squared distance ``sq_dist`` to the nearest centre. Costs are aggregated
map-side, so a large cluster or group shuffles no more data than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    date_add,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    row_number,
    to_date,
    try_divide,
)

from fairsketch.functions.groups import (
    TOTAL_COLUMNS,
    cost_total_aggs,
    group_count_aggs,
    in_either_group,
    objectives,
)
from fairsketch.functions.vectors import to_xy_columns
from fairsketch.operators.centers import CENTER_SCHEMA, Centers, validate_centers
from fairsketch.operators.nearest import assign, assign_per_model
from fairsketch.operators.ranking import top_k
from fairsketch.runtime import (
    cached,
    checkpoint_to_shared_dir,
    create_local_df,
    require_at_least,
)


def score_models(points: DataFrame, models: Sequence[Centers]) -> DataFrame:
    """Score all sets of centres in one pass, returning one row each with ``model``, ``k``, totals and objectives."""
    model_sizes = create_local_df(
        points.sparkSession, enumerate(map(len, models)), "model int, k int"
    )
    totals = assign_per_model(points, models).groupBy("model").agg(*cost_total_aggs())
    return (
        model_sizes.join(broadcast(totals), "model", "left")
        .fillna(0, TOTAL_COLUMNS)
        .withColumns(objectives())
    )


def left_join_centers(
    clusters: DataFrame,
    models: Sequence[Centers],
    zero_fill_columns: Sequence[str] = TOTAL_COLUMNS,
) -> DataFrame:
    """Return one row per centre, with its ``center``, left-joined to ``clusters`` on ``model`` and ``cluster_idx``.

    ``clusters`` has at most one row per centre, which bounds the broadcast size.
    """
    center_lists = [validate_centers(centers).tolist() for centers in models]
    rows = [
        (model, i, center)
        for model, centers in enumerate(center_lists)
        for i, center in enumerate(centers)
    ]
    centers_df = create_local_df(
        clusters.sparkSession, rows, f"model int, {CENTER_SCHEMA}"
    )
    return centers_df.join(
        broadcast(clusters), ["model", "cluster_idx"], "left"
    ).fillna(0, list(zero_fill_columns))


def with_overall_objectives(clusters: DataFrame, per: str) -> DataFrame:
    """Add model-level totals (``total_n`` etc.) and objectives to each cluster, partitioning by the column ``per``."""
    total_exprs = [
        f"sum({name}) OVER (PARTITION BY {per}) AS total_{name}"
        for name in TOTAL_COLUMNS
    ]
    return clusters.selectExpr("*", *total_exprs).withColumns(objectives("total_"))


def cluster_audit(points: DataFrame, centers: Centers) -> DataFrame:
    """Return one row per cluster, including empty ones, with its ``n``, ``n_a`` and ``n_b``.

    Every row also includes the overall counts ``total_n``, ``total_n_a`` and ``total_n_b`` and the
    objectives of the whole model.
    """
    totals = (
        assign_per_model(points, [centers])
        .groupBy("model", "cluster_idx")
        .agg(*cost_total_aggs())
    )
    return with_overall_objectives(
        left_join_centers(totals, [centers]), per="model"
    ).drop("model")


def label_costs(points: DataFrame, centers: Centers) -> DataFrame:
    """Return each non-null label's count, mean cost and ratio of that cost to the mean over all points."""
    # Wrapping the label in a struct blocks pushdown of the null filter below the aggregation, so both uses share one scan.
    label_totals = (
        assign(points, centers)
        .groupBy("grp")
        .agg(F.count("*").alias("n"), F.sum("sq_dist").alias("cost_sum"))
        .selectExpr("inline(array(struct(grp, n, cost_sum)))")
    )
    overall_mean = label_totals.agg(F.sum("cost_sum") / F.sum("n")).scalar()
    label_mean = col("cost_sum") / col("n")
    return label_totals.where(col("grp").isNotNull()).select(
        "grp",
        "n",
        label_mean.alias("mean_sq_dist"),
        try_divide(label_mean, overall_mean).alias("cost_ratio"),
    )


def cost_quantiles(
    points: DataFrame, centers: Centers, percents: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return each group's approximate cost percentiles, with a rank error of at most ``n / accuracy``."""
    quantiles = percentile_approx(
        "sq_dist", [percent / 100 for percent in percents], accuracy
    )
    return (
        assign(points.where(in_either_group()), centers)
        .groupBy("grp")
        .agg(F.count("*").alias("n"), quantiles.alias("sq_dist"))
        .select(
            "grp", "n", inline(arrays_zip(lit(list(percents)).alias("pct"), "sq_dist"))
        )
        .select("grp", "pct", "n", "sq_dist")
    )


def top_cost_points(
    points: DataFrame, centers: Centers, id_column: str, count: int
) -> DataFrame:
    """Return the ``count`` highest-cost points per cluster and group, breaking ties by ascending id.

    Spark applies the limit in each map task first, so a large cluster is not sorted in a single task.
    """
    require_at_least(1, count=count)
    window = Window.partitionBy("cluster_idx", "grp").orderBy(
        desc("sq_dist"), id_column
    )
    return (
        assign(points.where(in_either_group()), centers)
        .select(
            "cluster_idx",
            "grp",
            row_number().over(window).alias("rank_no"),
            id_column,
            "sq_dist",
        )
        .where(col("rank_no") <= count)
    )


def daily_objectives(
    points: DataFrame, centers: Centers, time_column: str, trailing_days: int
) -> DataFrame:
    """Return totals and objectives per ``date``, plus ``trailing_phi`` over all points in the trailing window."""
    require_at_least(1, trailing_days=trailing_days)
    daily_totals = (
        assign(points.where(col(time_column).isNotNull()), centers)
        .groupBy(to_date(time_column).alias("date"))
        .agg(*cost_total_aggs())
    )
    # Replicate each day's totals to every date whose trailing window includes that day.
    exploded = daily_totals.selectExpr(
        "*", f"explode(sequence(0, {trailing_days - 1})) AS days_ago"
    )
    rolling_totals = exploded.groupBy(date_add("date", "days_ago").alias("date")).agg(
        *(
            expr(f"sum({name}) FILTER (WHERE days_ago = 0) AS {name}")
            for name in TOTAL_COLUMNS
        ),
        *(expr(f"sum({name}) AS trailing_{name}") for name in TOTAL_COLUMNS),
    )
    return rolling_totals.where("n > 0").withColumns(
        {**objectives(), "trailing_phi": objectives("trailing_")["phi"]}
    )


def cluster_transitions(points: DataFrame, old: Centers, new: Centers) -> DataFrame:
    """Count points per old cluster, new cluster and group, with the number that get closer and both mean costs."""
    assigned = assign(
        assign(points.where(in_either_group()), old, "old_idx", "old_sq"),
        new,
        "new_idx",
        "new_sq",
    )
    return assigned.groupBy("old_idx", "new_idx", "grp").agg(
        F.count("*").alias("n"),
        count_if(col("new_sq") < col("old_sq")).alias("n_closer"),
        avg("old_sq").alias("old_cost"),
        avg("new_sq").alias("new_cost"),
    )


def top_locations_per_cluster(
    points: DataFrame, centers: Centers, k: int, min_freq: int = 2
) -> DataFrame:
    """Return the ``k`` most frequent 2D locations in each cluster, ties included, with their group counts.

    Locations are aggregated first, so only those occurring at least ``min_freq`` times need to be assigned.
    """
    locations = (
        points.groupBy(*to_xy_columns("features"))
        .agg(*group_count_aggs())
        .withColumnRenamed("n", "freq")
    )
    frequent = locations.where(col("freq") >= min_freq).withColumn(
        "features", array("x", "y")
    )
    with cached(
        assign(frequent, centers).select("cluster_idx", "x", "y", "freq", "n_a", "n_b")
    ) as assigned:
        return checkpoint_to_shared_dir(top_k(assigned, k, by=["cluster_idx"]))
