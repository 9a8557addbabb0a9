"""Streaming jobs for points: scoring against fixed centers, and streaming k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from fairsketch.functions.groups import TOTAL_COLUMNS, TOTALS_SCHEMA, group_or_other
from fairsketch.operators.audit import with_overall_objectives
from fairsketch.operators.centers import Centers, validate_centers
from fairsketch.operators.nearest import assign
from fairsketch.operators.training import run_iteration, lloyd_step
from fairsketch.runtime import cached, iter_distinct_values, create_local_df
from fairsketch.sources.points import filter_invalid_points, filter_valid_points
from fairsketch.sources.versions import UpsertTable, VersionedTable
from fairsketch.streaming.job import StreamJob


class PointScoringJob(StreamJob):
    """Assigns a stream of ``point_id``, ``features`` and ``grp`` to fixed centers and maintains running cost totals."""

    def __init__(self, spark: SparkSession, path: str, centers: Centers):
        super().__init__(spark, path)
        self.centers = validate_centers(centers)
        self.pin(model=self.centers.tolist())
        point_schema = "point_id bigint, features array<double>, grp string"
        self.scored = VersionedTable(
            spark, f"{path}/scored", f"{point_schema}, cluster_idx int, sq_dist double"
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{point_schema}, reason string"
        )
        self.totals = VersionedTable(
            spark,
            f"{path}/totals",
            "cluster_idx int, grp string, n bigint, cost_sum double, max_sq_dist double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("point_id", "features", "grp")

    def commit(self, batch_df: DataFrame, version: int) -> None:
        dim = self.centers.shape[1]
        with cached(batch_df):
            self.scored.write(
                assign(filter_valid_points(batch_df, dim), self.centers), version
            )
            self.quarantine.write(filter_invalid_points(batch_df, dim), version)
        scored_df = self.scored.read(version).withColumn("grp", group_or_other())
        combined_df = self.totals.snapshot(before=version).unionByName(
            scored_df.selectExpr(
                "cluster_idx",
                "grp",
                "1L AS n",
                "sq_dist AS cost_sum",
                "sq_dist AS max_sq_dist",
            )
        )
        totals_df = combined_df.groupBy("cluster_idx", "grp").agg(
            F.sum("n").alias("n"),
            F.sum("cost_sum").alias("cost_sum"),
            F.max("max_sq_dist").alias("max_sq_dist"),
        )
        self.totals.write(totals_df, version)

    def result(self) -> DataFrame:
        """Return the count, mean cost and max cost per cluster and group. Labels other than A and B become ``other``."""
        totals_df = self.totals.snapshot()
        return totals_df.selectExpr(
            "cluster_idx", "grp", "n", "cost_sum / n AS mean_sq_dist", "max_sq_dist"
        )


class _LloydStepAccumulator:
    """Computes one Lloyd iteration incrementally for a load whose points may span several micro-batches."""

    SCHEMA = f"load_no int, cluster_idx int, start array<double>, center array<double>, {TOTALS_SCHEMA}"

    def __init__(self, load_no: int, start: Centers):
        self.load_no = load_no
        self.start = start
        self.centers = start.copy()
        self.totals = [dict.fromkeys(TOTAL_COLUMNS, 0) for _ in start]

    @classmethod
    def from_rows(cls, rows: list) -> _LloydStepAccumulator:
        rows = sorted(rows, key=lambda row: row.cluster_idx)
        accumulator = cls(
            rows[0].load_no, validate_centers([row.start for row in rows])
        )
        accumulator.centers = validate_centers([row.center for row in rows])
        accumulator.totals = [
            {name: row[name] for name in TOTAL_COLUMNS} for row in rows
        ]
        return accumulator

    def take_in(self, points_df: DataFrame) -> None:
        (step_result,) = run_iteration(
            points_df, [self.start], lloyd_step, TOTAL_COLUMNS
        )
        for cluster in step_result.clusters:
            totals, center = (
                self.totals[cluster.cluster_idx],
                self.centers[cluster.cluster_idx],
            )
            previous_weight = totals["n"] / (totals["n"] + cluster.n)
            center[:] = cluster.center + previous_weight * (
                center - np.array(cluster.center)
            )
            totals.update(
                {name: totals[name] + cluster[name] for name in TOTAL_COLUMNS}
            )

    def rows(self) -> list[tuple]:
        clusters = enumerate(
            zip(self.start.tolist(), self.centers.tolist(), self.totals)
        )
        return [
            (self.load_no, i, start, center, *totals.values())
            for i, (start, center, totals) in clusters
        ]


class StreamingKMeansJob(StreamJob):
    """Runs one Lloyd iteration per load in a stream of ``load_no``, ``features`` and ``grp``.

    Each load is scored against the centers from the previous load and then updates them. Loads must
    arrive in order but may span micro-batches: each load's initial centers are stored with its
    result, so all of its points are assigned to the same set of centers.
    """

    def __init__(self, spark: SparkSession, path: str, start: Centers):
        super().__init__(spark, path)
        self.start = validate_centers(start)
        self.pin(start=self.start.tolist())
        self.history = UpsertTable(
            spark,
            f"{path}/centers",
            _LloydStepAccumulator.SCHEMA,
            ["load_no", "cluster_idx"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_points(stream_df, self.start.shape[1]).select(
            "load_no", "features", "grp"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        accumulators = self._open_delivery(version)
        with cached(batch_df):
            for load_no in iter_distinct_values(batch_df, "load_no"):
                if not accumulators:
                    accumulators.append(_LloydStepAccumulator(load_no, self.start))
                elif load_no > accumulators[-1].load_no:
                    accumulators.append(
                        _LloydStepAccumulator(load_no, accumulators[-1].centers)
                    )
                elif load_no < accumulators[-1].load_no:
                    raise ValueError(
                        f"delivery {load_no} arrived after delivery {accumulators[-1].load_no}"
                    )
                accumulators[-1].take_in(batch_df.where(col("load_no") == load_no))
        rows = [row for accumulator in accumulators for row in accumulator.rows()]
        self.history.upsert(
            create_local_df(self.spark, rows, _LloydStepAccumulator.SCHEMA).coalesce(1),
            version,
        )

    def _open_delivery(self, version: int) -> list[_LloydStepAccumulator]:
        """Restore the accumulator for the last load before this micro-batch, if any.

        Every version rewrites the latest load, so only the previous version needs to be read.
        """
        if version == 0:
            return []
        rows = (
            self.history.changes.snapshot(before=version)
            .orderBy(desc("load_no"))
            .take(len(self.start))
        )
        return [_LloydStepAccumulator.from_rows(rows)] if rows else []

    def result(self) -> DataFrame:
        """Return totals and the updated ``center`` per load and cluster, with each load's objectives before the update."""
        return with_overall_objectives(self.history.read(), per="load_no")
