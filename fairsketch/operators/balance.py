"""Near-minimum-cost assignment of points to fixed centres, with both groups represented proportionally in each cluster.

This is a linear program (LP) with a row per point, but only two *dual prices* per centre: at the optimum, each point
takes the cheapest centre after adding its group's penalty. Points with the same choices under all prices so far
form a *cell*. The LP is solved on the cells' moments, and its dual prices refine the cells in the next pass. That
pass also computes each point's penalized cost, which gives a lower bound on the optimum and so bounds the optimality gap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from fairsketch.functions.groups import GROUP_B, in_either_group
from fairsketch.functions.vectors import squared_distance
from fairsketch.operators.balance_program import (
    round_preserving_sums,
    solve_assignment_lp,
)
from fairsketch.operators.centers import (
    MAX_COORDINATES,
    Centers,
    validate_centers,
    centers_to_df,
)
from fairsketch.operators.lookup import NUM_SALT_BUCKETS, look_up
from fairsketch.operators.moments import moment_columns
from fairsketch.operators.nearest import assign
from fairsketch.operators.training import cached_training_set
from fairsketch.runtime import collect_at_most, create_local_df

MAX_PASSES = 100
CELL_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _with_cells(
    points: DataFrame, centers: Centers, penalties: list[np.ndarray]
) -> DataFrame:
    """Add ``in_b``, the ``cell`` id under all ``penalties``, and ``priced``, the minimum cost under the last one."""
    penalties = list(penalties)

    def compute_cells(features: pa.Array, in_b: pa.Array) -> pa.Array:
        vectors = features.flatten().to_numpy().reshape(len(features), -1)
        group = in_b.to_numpy()
        distances = np.column_stack(
            [((vectors - center) ** 2).sum(axis=1) for center in centers]
        )
        cell = group.astype(np.uint64)
        for penalty in penalties:
            costs = distances + penalty[group]
            cell = cell * np.uint64(CELL_HASH_MULTIPLIER) + costs.argmin(axis=1).astype(
                np.uint64
            )
        return pa.StructArray.from_arrays(
            [cell.view(np.int64), costs.min(axis=1)], ["cell", "priced"]
        )

    cell_struct = arrow_udf(
        compute_cells, "cell bigint, priced double"
    ).asNondeterministic()("features", "in_b")
    flagged = points.withColumn("in_b", (col("grp") == GROUP_B).cast("int"))
    return flagged.withColumn("_chosen", cell_struct).selectExpr(
        "* EXCEPT (_chosen)", "_chosen.*"
    )


def _compute_quotas(
    points: DataFrame, centers: Centers, fairness: float, tolerance: float
) -> tuple[list, list[np.ndarray]]:
    """Return each cell with its cumulative point quotas per centre, and the penalties that define the cells."""
    penalties = [np.zeros((2, len(centers)))]
    lower_bound = -np.inf
    aggregates = [*moment_columns(centers.shape[1]), F.sum("priced")]
    with cached_training_set(points) as training_df:
        for _ in range(MAX_PASSES):
            moments = (
                _with_cells(training_df, centers, penalties)
                .groupBy("cell", "in_b")
                .agg(*aggregates)
            )
            rows = collect_at_most(
                moments, MAX_COORDINATES // max(centers.shape), "cells"
            )
            if not rows:
                return [], penalties
            cells, groups, n, means, sse, penalized_costs = map(
                np.array, zip(*sorted(rows))
            )
            lower_bound = max(lower_bound, penalized_costs.sum())
            costs = np.column_stack(
                [sse + n * ((means - center) ** 2).sum(axis=1) for center in centers]
            )
            fractions, penalty = solve_assignment_lp(
                costs, n, groups, fairness, tolerance / 10
            )
            if (fractions * costs).sum() <= (
                1 + tolerance
            ) * lower_bound + 1e-15 * costs.max():
                quotas, point_costs = fractions * n[:, None], costs / n[:, None]
                for group_mask in (groups == 0, groups == 1):
                    quotas[group_mask] = round_preserving_sums(
                        quotas[group_mask], point_costs[group_mask]
                    )
                return (
                    list(
                        zip(
                            cells.tolist(),
                            quotas.astype(np.int64).cumsum(axis=1).tolist(),
                        )
                    ),
                    penalties,
                )
            penalties.append(penalty)
    raise RuntimeError(
        f"found no assignment within {tolerance} of the best in {MAX_PASSES} passes"
    )


def assign_balanced(
    points: DataFrame,
    centers: Centers,
    id_column: str,
    fairness: float = 0.8,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign the points of both groups to balanced clusters, adding ``cluster_idx``, ``sq_dist`` and ``nearest_idx``.

    In every cluster, each group has at least ``fairness`` times its overall share, or falls short by less
    than two points. The total cost is within ``tolerance`` of the optimal fractional assignment.
    When a cell is split across centres, a hash of the unique ``id_column`` determines each point's centre.
    """
    if not 0 <= fairness <= 1 or tolerance <= 0:
        raise ValueError("fairness must be from 0 to 1, and tolerance above 0")
    spark = points.sparkSession
    centers = validate_centers(centers)
    points = points.where(in_either_group())
    quotas, penalties = _compute_quotas(points, centers, fairness, tolerance)
    cell_points = _with_cells(
        assign(points, centers, "nearest_idx").drop("sq_dist"), centers, penalties
    )
    cell_points = cell_points.join(
        broadcast(create_local_df(spark, quotas, "cell bigint, ends array<bigint>")),
        "cell",
    )

    # Only cells split across centres need row numbers. Salting spreads a large cell over many tasks.
    is_split = expr("exists(ends, e -> e > 0 AND e < element_at(ends, -1))")
    salted = cell_points.where(is_split).withColumn(
        "salt", pmod(xxhash64(id_column), lit(NUM_SALT_BUCKETS))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("cell").orderBy("salt")
    ) - col("count")
    offsets = (
        salted.groupBy("cell", "salt")
        .count()
        .select("cell", "salt", bucket_offset.alias("earlier"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("cell", "salt").orderBy(id_column)) - 1
    )
    numbered = look_up(salted, offsets, ["cell", "salt"]).withColumn(
        "number", col("earlier") + index_in_bucket
    )
    numbered = numbered.drop("salt", "earlier").unionByName(
        cell_points.where(~is_split).withColumn("number", lit(0))
    )

    assigned = numbered.withColumn(
        "cluster_idx", expr("size(filter(ends, e -> e <= number))")
    )
    assigned = assigned.join(broadcast(centers_to_df(spark, centers)), "cluster_idx")
    cost = squared_distance("features", "center").alias("sq_dist")
    return assigned.select(*points.columns, "cluster_idx", cost, "nearest_idx")
