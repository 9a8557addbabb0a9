"""Expressions and aggregates over ``array<double>`` columns.

Aggregates are expanded per dimension so that Spark can use hash aggregation with map-side
combining. They take column names because they are built as SQL strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, posexplode, size, sqrt, when


def is_finite_vector(col_name: str, dim: int) -> Column:
    """Return a non-nullable predicate that is true if the array contains exactly ``dim`` finite numbers."""
    # array_contains returns null for an array with a null element, so those arrays are rejected too.
    return expr(
        f"coalesce(size({col_name}) = {dim} AND NOT array_contains({col_name}, double('NaN'))"
        f" AND array_min({col_name}) > double('-Infinity') AND array_max({col_name}) < double('Infinity'), false)"
    )


def vector_validation_error(col_name: str, dim: int) -> Column:
    """Return the validation error message, or null if the array is a valid ``dim``-dimensional point."""
    return (
        when(col(col_name).isNull(), "no features")
        .when(size(col_name) != dim, f"not {dim} coordinates")
        .when(~is_finite_vector(col_name, dim), "a coordinate is null or not finite")
    )


def squared_distance_sql(left: str, right: str) -> str:
    """Return ``squared_distance`` as a SQL string, for use inside another expression."""
    return f"aggregate(zip_with({left}, {right}, (u, v) -> (u - v) * (u - v)), 0D, (s, v) -> s + v)"


def squared_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between two vectors of equal length."""
    return expr(squared_distance_sql(left, right))


def euclidean_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors of equal length."""
    return sqrt(squared_distance(left, right))


def interpolate(start: str, end: str, fraction: str) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``. The result is null if any input is null."""
    interpolated_sql = f"zip_with({start}, {end}, (u, v) -> u + ({fraction}) * (v - u))"
    return expr(f"if(({fraction}) IS NULL, NULL, {interpolated_sql})")


def mean_vector(col_name: str, dim: int) -> Column:
    """Return an aggregate for the element-wise mean."""
    return expr(
        "array("
        + ", ".join(f"sum({col_name}[{i}]) / count(1)" for i in range(dim))
        + ")"
    )


def weighted_mean_vector(col_name: str, weight_col: str, dim: int) -> Column:
    """Return an aggregate for the element-wise mean, weighted by ``weight_col``."""
    return expr(
        "array("
        + ", ".join(
            f"sum({weight_col} * {col_name}[{i}]) / sum({weight_col})"
            for i in range(dim)
        )
        + ")"
    )


def scatter(col_name: str, dim: int) -> Column:
    """Return an aggregate for the sum of squared distances to the mean.

    Uses ``var_pop`` for numerical stability. Subtracting sums of squares would cause catastrophic
    cancellation on geographic coordinates, which are large relative to their spread.
    """
    return expr(
        "count(1) * ("
        + " + ".join(f"var_pop({col_name}[{i}])" for i in range(dim))
        + ")"
    )


def to_xy_columns(col_name: str, prefix: str = "") -> list[Column]:
    """Split a two-dimensional vector into the columns ``<prefix>x`` and ``<prefix>y``."""
    return [
        expr(f"get({col_name}, 0) AS {prefix}x"),
        expr(f"get({col_name}, 1) AS {prefix}y"),
    ]


def explode_vector(col_name: str, value_col: str = "coord") -> Column:
    """Explode a vector into one row per element, with the index in ``dim`` and the value in ``value_col``."""
    return posexplode(col_name).alias("dim", value_col)
