"""Labels, aggregates and objectives for the two groups used to measure fairness.

A point belongs to a group if its ``grp`` is exactly ``A`` or ``B``. Points with any other label,
or a null label, are included in overall metrics but not in per-group metrics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

GROUP_A = "A"
GROUP_B = "B"

COUNT_COLUMNS = ("n", "n_a", "n_b")
COST_SUM_COLUMNS = ("cost_sum", "cost_sum_a", "cost_sum_b")
TOTAL_COLUMNS = COUNT_COLUMNS + COST_SUM_COLUMNS
TOTALS_SCHEMA = ", ".join(
    [f"{name} bigint" for name in COUNT_COLUMNS]
    + [f"{name} double" for name in COST_SUM_COLUMNS]
)


def in_either_group() -> Column:
    """Return a predicate that is true for points in group A or B."""
    return expr(f"grp IN ('{GROUP_A}', '{GROUP_B}')")


def group_or_null() -> Column:
    """Return ``grp`` with labels other than A and B replaced by null."""
    return expr(f"if(grp IN ('{GROUP_A}', '{GROUP_B}'), grp, NULL) AS grp")


def group_or_other() -> Column:
    """Return ``grp`` with nulls and labels other than A and B replaced by ``other``."""
    return coalesce(group_or_null(), lit("other")).alias("grp")


def group_count_aggs() -> list[Column]:
    """Return aggregates for the overall and per-group point counts: ``n``, ``n_a`` and ``n_b``."""
    return [
        expr("count(1) AS n"),
        expr(f"count_if(grp = '{GROUP_A}') AS n_a"),
        expr(f"count_if(grp = '{GROUP_B}') AS n_b"),
    ]


def cost_total_aggs() -> list[Column]:
    """Return aggregates for ``TOTAL_COLUMNS``: the point counts and the corresponding sums of ``sq_dist``."""
    return [
        *group_count_aggs(),
        expr("sum(sq_dist) AS cost_sum"),
        expr(f"sum(if(grp = '{GROUP_A}', sq_dist, 0D)) AS cost_sum_a"),
        expr(f"sum(if(grp = '{GROUP_B}', sq_dist, 0D)) AS cost_sum_b"),
    ]


def objectives(prefix: str = "") -> dict[str, Column]:
    """Return objective expressions computed from the ``TOTAL_COLUMNS``, each prefixed with ``prefix``.

    ``delta``, the standard objective, is the mean cost over all points. ``cost_a`` and ``cost_b``
    are the per-group mean costs, and ``phi``, the fair objective, is the larger of the two.
    A mean defaults to 0 when there are no points.
    """
    delta, cost_a, cost_b = (
        f"coalesce(try_divide({prefix}{cost_col}, {prefix}{count_col}), 0D)"
        for cost_col, count_col in zip(COST_SUM_COLUMNS, COUNT_COLUMNS)
    )
    sql_exprs = {
        "delta": delta,
        "cost_a": cost_a,
        "cost_b": cost_b,
        "phi": f"greatest({cost_a}, {cost_b})",
    }
    return {name: expr(sql_expr) for name, sql_expr in sql_exprs.items()}
