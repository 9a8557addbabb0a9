"""Validation and I/O for sets of centres. A set is a small ``k x dim`` array whose row index is the ``cluster_idx``."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike, NDArray
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairsketch.runtime import collect_at_most, create_local_df
from fairsketch.sources.tables import write_table

Centers = NDArray[np.float64]

CENTER_SCHEMA = "cluster_idx int, center array<double>"

# Centres are sent to every task, so a set is limited to 64 MB of coordinates.
MAX_CENTERS = 1_000_000
MAX_COORDINATES = 8 * 2**20


def validate_centers(values: ArrayLike) -> Centers:
    """Convert ``values`` to an array, requiring one or more finite vectors of equal length within the size limits."""
    centers = np.asarray(values, dtype=np.float64)
    if centers.ndim != 2 or centers.size == 0 or not np.isfinite(centers).all():
        raise ValueError(
            "centres must be one or more finite vectors of the same length"
        )
    if len(centers) > MAX_CENTERS or centers.size > MAX_COORDINATES:
        raise ValueError(
            f"{len(centers)} centres of {centers.shape[1]} coordinates are too many to send to each task"
        )
    return centers


def collect_center_sets(df: DataFrame, names: Sequence[str]) -> list[Centers]:
    """Collect the named sets of centres from a DataFrame of ``center_set``, ``cluster_idx`` and ``center``."""
    rows = collect_at_most(
        df.where(col("center_set").isin(*names)), MAX_CENTERS, "centres"
    )
    return [
        _rows_to_centers(
            [row for row in rows if row.center_set == name], f"centre set {name!r}"
        )
        for name in names
    ]


def collect_centers(df: DataFrame) -> Centers:
    """Collect a single set of centres from a DataFrame of ``cluster_idx`` and ``center``."""
    return _rows_to_centers(
        collect_at_most(df.select("cluster_idx", "center"), MAX_CENTERS, "centres"),
        "the table",
    )


def _rows_to_centers(rows: list, source_name: str) -> Centers:
    rows = sorted(rows, key=lambda row: row.cluster_idx)
    if not rows or [row.cluster_idx for row in rows] != list(range(len(rows))):
        raise ValueError(
            f"{source_name} must have centres numbered from 0 without gap or repeat"
        )
    return validate_centers([row.center for row in rows])


def centers_to_df(spark: SparkSession, centers: Centers) -> DataFrame:
    return create_local_df(
        spark, enumerate(validate_centers(centers).tolist()), CENTER_SCHEMA
    )


def write_centers(spark: SparkSession, centers: Centers, model_dir: str) -> None:
    """Write the centres to the table ``<model_dir>/centers`` with columns ``cluster_idx`` and ``center``."""
    write_table(centers_to_df(spark, centers).coalesce(1), model_dir, "centers")


def read_centers(spark: SparkSession, model_dir: str) -> Centers:
    return collect_centers(
        spark.read.schema(CENTER_SCHEMA).parquet(f"{model_dir}/centers")
    )
