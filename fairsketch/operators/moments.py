"""Moments of point sets: the count ``n``, the ``mean`` vector and the sum of squared errors ``sse`` around it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from fairsketch.functions.groups import in_either_group
from fairsketch.functions.vectors import (
    interpolate,
    mean_vector,
    scatter,
    squared_distance,
)
from fairsketch.sources.versions import VersionedTable


def moment_columns(dim: int) -> list[Column]:
    """Return the aggregate expressions for ``n``, ``mean`` and ``sse`` over ``features``."""
    return [
        count("*").alias("n"),
        mean_vector("features", dim).alias("mean"),
        scatter("features", dim).alias("sse"),
    ]


def group_moments(assigned: DataFrame, dim: int, by: Sequence[str] = ()) -> DataFrame:
    """Compute the moments of groups A and B within each cluster."""
    return (
        assigned.where(in_either_group())
        .groupBy(*by, "cluster_idx", "grp")
        .agg(*moment_columns(dim))
    )


class DailyMoments:
    """A persisted table of group moments per date and cluster, updated by numbered incremental loads.

    Moments merge exactly, so a load with late-arriving rows corrects earlier dates
    without rescanning their points.
    """

    KEYS = ("date", "cluster_idx", "grp")
    SCHEMA = "date date, cluster_idx int, grp string, n bigint, mean array<double>, sse double, last_load int"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def unapplied(self, points: DataFrame) -> DataFrame:
        """Return the rows of loads not yet applied. The ``load_no`` filter is pushed down to the scan."""
        return points.where(self.table.lacks(col("load_no")))

    def upsert(self, moments: DataFrame, load_no: int) -> None:
        """Upsert one load's per-date ``group_moments``. Loads that were already applied are skipped."""
        if not self.table.is_next(load_no):
            return
        join_inputs = {
            "old": self.read(),
            "new": moments.withColumn("last_load", lit(load_no)),
        }
        old, new = (
            df.select(*self.KEYS, struct("n", "mean", "sse", "last_load").alias(alias))
            for alias, df in join_inputs.items()
        )
        new_fraction = "new.n / (old.n + new.n)"
        between_sse = expr(f"old.n * ({new_fraction})") * squared_distance(
            "old.mean", "new.mean"
        )
        combined = struct(
            expr("old.n + new.n").alias("n"),
            interpolate("old.mean", "new.mean", new_fraction).alias("mean"),
            (expr("old.sse + new.sse") + between_sse).alias("sse"),
            "new.last_load",
        )
        is_matched = expr("old IS NOT NULL AND new IS NOT NULL")
        row = when(is_matched, combined).otherwise(coalesce("old", "new"))
        merged = old.join(new, list(self.KEYS), "full").select(
            *self.KEYS, row.alias("row")
        )
        self.table.write(merged.select(*self.KEYS, "row.*"), load_no)

    def read(self) -> DataFrame:
        return self.table.snapshot()
