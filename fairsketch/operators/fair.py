"""The fair k-means update step: place each center between its two group means to balance the group costs.

For a weight ``gamma``, a center lies the fraction

    t = (1 - gamma) * beta / (gamma * alpha + (1 - gamma) * beta)

of the way from its A mean to its B mean, which are ``ell`` apart. Here ``alpha`` and ``beta`` are
the cluster's shares of all A and all B points. That position adds ``alpha * (t * ell)**2`` to the
cost of A and ``beta * ((1 - t) * ell)**2`` to the cost of B. Bisection finds the weight at which
the two costs are equal.

A step needs only the moments per cluster and group. It aggregates the points once and solves on
the aggregated rows, for any number of models at a time; ``by`` lists the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, collect_list, expr, sort_array, struct, when

from fairsketch.functions.groups import GROUP_A, GROUP_B, group_or_null, in_either_group
from fairsketch.functions.vectors import (
    euclidean_distance,
    interpolate,
    weighted_mean_vector,
)
from fairsketch.operators.moments import moment_columns
from fairsketch.operators.nearest import BY_MODEL

# The weight starts at 1/2 and moves in steps of 1/4, 1/8, ..., so it stays within [1/1024, 1023/1024].
BISECTION_STEPS = 9

# A cluster with fewer points than this in either group falls back to its overall mean.
MIN_GROUP_SIZE = 5


def _offset_fraction_sql(gamma: str, prefix: str = "") -> str:
    alpha, beta = f"{prefix}alpha", f"{prefix}beta"
    return f"((1 - {gamma}) * {beta} / ({gamma} * {alpha} + (1 - {gamma}) * {beta}))"


def _added_costs_sql(gamma: str, prefix: str = "") -> tuple[str, str]:
    t = _offset_fraction_sql(gamma, prefix)
    return (
        f"{prefix}alpha * pow({t} * {prefix}ell, 2)",
        f"{prefix}beta * pow((1 - {t}) * {prefix}ell, 2)",
    )


def _bisect_gamma(cost_a: str, cost_b: str) -> Column:
    """Bisect on ``g``, which both costs depend on: increase it if A's cost is higher, decrease it if B's is."""
    update_sql = f"g + signum(({cost_a}) - ({cost_b})) * pow(0.5D, i + 1)"
    return expr(
        f"aggregate(sequence(1, {BISECTION_STEPS}), 0.5D, (g, i) -> {update_sql})"
    )


def cluster_parameters(
    assigned: DataFrame, dim: int, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Return one row per non-empty cluster with the statistics that determine its fair center.

    These are the totals, the overall ``mean``, the per-group ``mean_*``, ``sse_*`` and ``fixed_*``
    (the mean squared distance to the group's own mean), and ``alpha``, ``beta`` and ``ell``.
    Ratios are 0 where the divisor is 0, and ``ell`` is null unless both groups are present.
    """
    moments = assigned.groupBy(*by, "cluster_idx", group_or_null()).agg(
        *moment_columns(dim), expr("sum(sq_dist) AS cost_sum")
    )
    agg_exprs = ["sum(n) AS n", "sum(cost_sum) AS cost_sum"]
    for suffix, group in (("a", GROUP_A), ("b", GROUP_B)):
        agg_exprs += [
            f"sum(if(grp = '{group}', {name}, 0)) AS {name}_{suffix}"
            for name in ("n", "cost_sum", "sse")
        ]
        agg_exprs.append(f"max(if(grp = '{group}', mean, NULL)) AS mean_{suffix}")
    # A model has at most three rows per center. Repartitioning by model once avoids further shuffles downstream.
    repartitioned = moments.repartition(*by)
    clusters = repartitioned.groupBy(*by, "cluster_idx").agg(
        weighted_mean_vector("mean", "n", dim).alias("mean"), *map(expr, agg_exprs)
    )
    model_window = f"PARTITION BY {', '.join(by)}"
    return clusters.select(
        "*",
        expr(f"coalesce(try_divide(n_a, sum(n_a) OVER ({model_window})), 0D) AS alpha"),
        expr(f"coalesce(try_divide(n_b, sum(n_b) OVER ({model_window})), 0D) AS beta"),
        expr("coalesce(try_divide(sse_a, n_a), 0D) AS fixed_a"),
        expr("coalesce(try_divide(sse_b, n_b), 0D) AS fixed_b"),
        euclidean_distance("mean_a", "mean_b").alias("ell"),
    )


def solve_gamma_per_cluster(
    parameters: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Add the ``gamma`` that balances each cluster independently, or null where a group is too small."""
    added_a, added_b = _added_costs_sql("g")
    is_solvable = expr(f"least(n_a, n_b) >= {max(min_group_size, 1)}")
    gamma = _bisect_gamma(f"fixed_a + {added_a}", f"fixed_b + {added_b}")
    return parameters.withColumn("gamma", when(is_solvable, gamma))


def solve_shared_gamma(
    parameters: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Add a single ``gamma`` per model that balances the groups' overall ``cost_a`` and ``cost_b``.

    ``x_offset`` is the resulting distance from a center to its A mean; it is null unless both groups are present.
    """

    def overall_costs_sql(gamma: str) -> list[str]:
        return [
            f"aggregate(filter(clusters, c -> c.ell IS NOT NULL), base_{suffix}, (cost, c) -> cost + {added_cost})"
            for suffix, added_cost in zip("ab", _added_costs_sql(gamma, "c."))
        ]

    models = parameters.groupBy(*by).agg(
        expr("coalesce(try_divide(sum(sse_a), sum(n_a)), 0D) AS base_a"),
        expr("coalesce(try_divide(sum(sse_b), sum(n_b)), 0D) AS base_b"),
        sort_array(collect_list(struct(*parameters.drop(*by).columns))).alias(
            "clusters"
        ),
    )
    cost_a, cost_b = overall_costs_sql("gamma")
    return (
        models.withColumn("gamma", _bisect_gamma(*overall_costs_sql("g")))
        .selectExpr(
            *by, "clusters", "gamma", f"{cost_a} AS cost_a", f"{cost_b} AS cost_b"
        )
        .selectExpr(*by, "inline(clusters)", "gamma", "cost_a", "cost_b")
        .selectExpr(
            "*",
            f"if(ell IS NULL, NULL, {_offset_fraction_sql('gamma')} * ell) AS x_offset",
        )
    )


def _with_center(clusters: DataFrame) -> DataFrame:
    """Add ``center`` based on ``gamma``, falling back to the cluster mean if ``gamma`` or a group is missing."""
    return clusters.withColumn(
        "center",
        coalesce(
            interpolate("mean_a", "mean_b", _offset_fraction_sql("gamma")), "mean"
        ),
    )


def fair_step(
    assigned: DataFrame,
    dim: int,
    by: Sequence[str] = BY_MODEL,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute the new ``center`` of every non-empty cluster, balancing group costs within each cluster.

    Clusters are solved independently, so the overall fair objective is not guaranteed to decrease.
    """
    return _with_center(
        solve_gamma_per_cluster(cluster_parameters(assigned, dim, by), min_group_size)
    )


def shared_weight_step(
    assigned: DataFrame, dim: int, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the new ``center`` of every cluster with A or B points, balancing the groups' overall costs."""
    return _with_center(
        solve_shared_gamma(
            cluster_parameters(assigned.where(in_either_group()), dim, by), by
        )
    )
