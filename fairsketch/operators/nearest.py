"""Exact Euclidean nearest-neighbor join of points to centers, with ties broken by lowest index.

This is a map step with no shuffle. Small sets of centers are inlined as arithmetic for whole-stage codegen.
The generated code grows with ``k`` and ``dim`` until the JVM no longer JIT-compiles it, so larger sets are
searched with matrix products on Arrow batches. Both paths give bit-identical results, and both raise
an error for a row whose features have the wrong dimension or contain a null or non-finite value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from fairsketch.functions.vectors import squared_distance_sql
from fairsketch.operators import center_search
from fairsketch.operators.centers import Centers, validate_centers

BY_MODEL = ("model",)
INVALID_POINT_MESSAGE = (
    "points and centres differ in dimension, or a coordinate is null or not finite"
)

# The JVM does not JIT-compile methods over 8,000 bytes. Leave headroom for the operators around the search.
MAX_CODEGEN_BYTES = 7000

# Pickle by value so that executors need only NumPy, not an installed copy of this package.
cloudpickle.register_pickle_by_value(center_search)


def assign(
    points: DataFrame,
    centers: Centers,
    cluster_col: str = "cluster_idx",
    cost_col: str = "sq_dist",
) -> DataFrame:
    """Add the index of each point's nearest center as ``cluster_col`` and the squared distance as ``cost_col``."""
    centers = validate_centers(centers)
    if not _fits_codegen_limit(*centers.shape):
        return _unpack_nearest(
            points.withColumn("_found", _find_nearest_with_udf(centers)),
            cluster_col,
            cost_col,
        )
    with_centers = points.selectExpr(
        "*", _center_rows_sql([centers], len(centers), "_model")
    )
    return _assign_with_codegen(
        with_centers, *centers.shape, cluster_col, cost_col
    ).drop("_model")


def assign_per_model(points: DataFrame, models: Sequence[Centers]) -> DataFrame:
    """Return one row per point and model, with ``model``, ``cluster_idx`` and ``sq_dist``.

    ``model`` is the index into ``models``. All models share a single scan of the points.
    """
    models = [validate_centers(centers) for centers in models]
    if len({centers.shape[1] for centers in models}) != 1:
        raise ValueError("all sets of centres must have the same dimension")
    k = max(len(centers) for centers in models)
    dim = models[0].shape[1]
    if _fits_codegen_limit(k, dim):
        return _assign_with_codegen(
            points.selectExpr("*", _center_rows_sql(models, k, "model")), k, dim
        )
    # Build the array inside the generator. From an array column, Catalyst would infer a filter that reruns the search.
    nearest_cols = {
        f"_found{model_idx}": _find_nearest_with_udf(centers)
        for model_idx, centers in enumerate(models)
    }
    col_names = ", ".join(nearest_cols)
    explode_sql = f"posexplode(array({col_names})) AS (model, _found)"
    return _unpack_nearest(
        points.withColumns(nearest_cols).selectExpr(
            f"* EXCEPT ({col_names})", explode_sql
        )
    )


def assign_with_row_centers(points: DataFrame, k: int, dim: int) -> DataFrame:
    """Replace each row's own ``centers``, an array of ``k`` vectors, with ``cluster_idx`` and ``sq_dist``."""
    if _fits_codegen_limit(k, dim, from_array=True):
        coordinate_exprs = [
            f"coalesce(centers[{i}][{j}], 0D) AS _c{i}_{j}"
            for i in range(k)
            for j in range(dim)
        ]
        return _assign_with_codegen(
            points.selectExpr("* EXCEPT (centers)", *coordinate_exprs), k, dim
        )
    candidate_sql = (
        f"struct({squared_distance_sql('features', 'c')} AS sq_dist, i AS cluster_idx)"
    )
    nearest_sql = _validate_point_sql(
        f"array_min(transform(centers, (c, i) -> {candidate_sql}))", dim
    )
    return _unpack_nearest(
        points.selectExpr("* EXCEPT (centers)", f"{nearest_sql} AS _found")
    )


def _fits_codegen_limit(k: int, dim: int, from_array: bool = False) -> bool:
    """Return whether the generated search code is small enough for the JVM to JIT-compile.

    The size estimates are fitted to ``explain("codegen")`` output. Reading centers ``from_array`` takes more bytecode.
    """
    validation_bytes = 280 * dim
    bytes_per_center = 160 + 240 * dim if from_array else 80 + 90 * dim
    return validation_bytes + k * bytes_per_center <= MAX_CODEGEN_BYTES


def _validate_point_sql(value_sql: str, dim: int) -> str:
    """Wrap ``value_sql`` to raise an error unless the features are ``dim`` finite numbers. NaN sorts above infinity."""
    magnitudes = ", ".join(f"abs({_coordinate_sql(j)})" for j in range(dim))
    is_valid = (
        f"size(features) = {dim} AND greatest({magnitudes}, 0D) < double('Infinity')"
    )
    return f"if({is_valid}, {value_sql}, raise_error('{INVALID_POINT_MESSAGE}'))"


def _coordinate_sql(j: int) -> str:
    """Return SQL for coordinate ``j``, or NaN if it is missing. This avoids a null check per term in generated code."""
    return f"coalesce(get(features, {j}), double('NaN'))"


def _center_rows_sql(models: Sequence[Centers], k: int, model_col: str) -> str:
    """Return a SQL generator of one row per model, with coordinate ``j`` of center ``i`` in column ``_ci_j``.

    As rows, the coordinates are data rather than constants in the generated code, so every training
    iteration reuses the same compiled class. Models with fewer than ``k`` centers are padded with
    duplicates of their own centers, which never win a tie.
    """
    structs = []
    for model_idx, centers in enumerate(models):
        padded = np.resize(centers, (k, centers.shape[1]))
        fields = ", ".join(
            f"{float(value)!r}D AS _c{i}_{j}"
            for (i, j), value in np.ndenumerate(padded)
        )
        structs.append(f"struct({model_idx} AS {model_col}, {fields})")
    return f"inline(array({', '.join(structs)}))"


def _assign_with_codegen(
    points: DataFrame,
    k: int,
    dim: int,
    cluster_col: str = "cluster_idx",
    cost_col: str = "sq_dist",
) -> DataFrame:
    """Compute differences, squared distances and their minimum as projections that compile to local variables."""
    index_pairs = [(i, j) for i in range(k) for j in range(dim)]

    def select_except_sql(prefix: str) -> str:
        return f"* EXCEPT ({', '.join(f'{prefix}{i}_{j}' for i, j in index_pairs)})"

    differences = [
        f"{_coordinate_sql(j)} - _c{i}_{j} AS _e{i}_{j}" for i, j in index_pairs
    ]
    distances = [
        " + ".join(f"_e{i}_{j} * _e{i}_{j}" for j in range(dim)) + f" AS _d{i}"
        for i in range(k)
    ]
    dist_cols = ", ".join(f"_d{i}" for i in range(k))
    argmin_cases = " ".join(f"WHEN _d{i} = _least THEN {i}" for i in range(k))
    min_dist_sql = _validate_point_sql(f"least({dist_cols}, double('Infinity'))", dim)
    return (
        points.selectExpr(select_except_sql("_c"), *differences)
        .selectExpr(select_except_sql("_e"), *distances)
        .selectExpr("*", f"{min_dist_sql} AS _least")
        .selectExpr(
            f"* EXCEPT ({dist_cols}, _least)",
            f"CASE {argmin_cases} ELSE 0 END AS {cluster_col}",
            f"_least AS {cost_col}",
        )
    )


def _unpack_nearest(
    points: DataFrame, cluster_col: str = "cluster_idx", cost_col: str = "sq_dist"
) -> DataFrame:
    # A non-nullable cluster column stops joins from pushing down a null filter that would rerun the search.
    non_null_cluster = f"coalesce(_found.cluster_idx, 0) AS {cluster_col}"
    return points.selectExpr(
        "* EXCEPT (_found)", non_null_cluster, f"_found.sq_dist AS {cost_col}"
    )


def _find_nearest_with_udf(centers: Centers) -> Column:
    search = center_search.CenterSearch(centers)
    dim = centers.shape[1]

    def nearest_center(features):
        values = features.flatten().to_numpy(zero_copy_only=False)
        if (
            features.value_lengths().fill_null(0).to_numpy() != dim
        ).any() or not np.isfinite(values).all():
            raise ValueError(INVALID_POINT_MESSAGE)
        result = search.nearest(values.reshape(-1, dim))
        return pa.StructArray.from_arrays(
            [pa.array(column) for column in result], ["cluster_idx", "sq_dist"]
        )

    return arrow_udf(nearest_center, "cluster_idx int, sq_dist double")("features")
