"""Clustering jobs for headerless text files of labelled points. Each writes ``quarantine`` and ``report`` to its output directory."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

from fairsketch.functions.groups import group_count_aggs
from fairsketch.jobs import formats
from fairsketch.operators.audit import cluster_audit, score_models
from fairsketch.operators.centers import Centers, collect_centers
from fairsketch.operators.fair import fair_step
from fairsketch.operators.seeding import (
    CONVERGENCE_TOLERANCE,
    sample_random_centers,
    seed_parallel_centers,
)
from fairsketch.operators.training import train_with_early_stopping, train
from fairsketch.runtime import (
    cached,
    repartition_evenly,
    create_local_df,
    require_at_least,
    ensure_min_partitions,
)
from fairsketch.sources.lines import (
    filter_accepted,
    infer_dimension,
    parse_points,
    filter_rejected,
)
from fairsketch.sources.points import read_point_lines
from fairsketch.sources.reports import create_report_df, write_report
from fairsketch.sources.tables import write_table

Result = TypeVar("Result")


class _TimedModel(NamedTuple):
    name: str
    start: list
    centers: list
    phi: float
    train_ms: int
    score_ms: int


@contextmanager
def _load_point_files(
    spark: SparkSession,
    path: str,
    dim: int | None,
    output_dir: str,
    partition: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the cached valid points, each with a ``line_id``, and the quarantine table of rejected lines.

    Lines are partitioned before parsing, and are parsed only once for both outputs.
    """
    lines_df = read_point_lines(spark, path)
    partitioned_df = partition(
        lines_df.withColumn("line_id", monotonically_increasing_id())
    )
    parsed_df = parse_points(partitioned_df, dim or infer_dimension(lines_df))
    rejected_only_cols = {
        name: when(col("reason").isNotNull(), col(name))
        for name in ("file_name", "line")
    }
    with cached(parsed_df.withColumns(rejected_only_cols)) as validated_df:
        quarantine_df = write_table(
            filter_rejected(validated_df).select("file_name", "line", "reason"),
            output_dir,
            "quarantine",
        )
        with cached(
            filter_accepted(validated_df).select("line_id", "features", "grp")
        ) as points_df:
            yield points_df, quarantine_df


def format_audit_report(clusters: Sequence[Row]) -> list[str]:
    """Format ``cluster_audit`` rows as report lines: totals, both objectives and one line per cluster."""
    totals = clusters[0]
    lines = [
        formats.POINT_TOTALS.format(
            n=totals.total_n, n_a=totals.total_n_a, n_b=totals.total_n_b
        ),
        formats.STANDARD_OBJECTIVE.format(delta=totals.delta),
        formats.FAIR_OBJECTIVE.format(phi=totals.phi),
    ]
    for cluster in sorted(clusters, key=lambda row: row.cluster_idx):
        center = ",".join(map(formats.COORDINATE.format, cluster.center))
        lines.append(
            formats.CLUSTER_LINE.format(
                i=cluster.cluster_idx, center=center, n_a=cluster.n_a, n_b=cluster.n_b
            )
        )
    return lines


def run_audit(
    spark: SparkSession,
    path: str,
    partitions: int,
    k: int,
    iterations: int,
    seed: int,
    output_dir: str,
    dim: int | None = None,
) -> DataFrame:
    """Train k-means from ``k`` random points, using at least ``partitions`` partitions, and audit the result.

    Returns the ``cluster_audit`` output plus each cluster's initial center (``start``) and the rejected line count.
    If ``dim`` is omitted, it is inferred as the most common coordinate count. Lines are sampled by
    position, so a seed is reproducible for the same files read with the same input splits.
    """
    require_at_least(1, partitions=partitions, k=k)
    require_at_least(0, iterations=iterations)
    with _load_point_files(
        spark, path, dim, output_dir, lambda df: ensure_min_partitions(df, partitions)
    ) as (points_df, quarantine_df):
        initial_centers = collect_centers(
            sample_random_centers(points_df, k, seed, "line_id")
        )
        audit_df = cluster_audit(
            points_df, train(points_df, initial_centers, iterations)
        )
        clusters = audit_df.collect()
    header = formats.POINT_ARGUMENTS.format(
        path=path, partitions=partitions, k=k, iterations=iterations
    )
    write_report(
        create_report_df(spark, [header, *format_audit_report(clusters)]), output_dir
    )
    n_rejected = quarantine_df.count()
    rows = [
        (*cluster, initial_centers[cluster.cluster_idx].tolist(), n_rejected)
        for cluster in clusters
    ]
    schema_fields = [
        *audit_df.dtypes,
        ("start", "array<double>"),
        ("n_rejected", "bigint"),
    ]
    return create_local_df(spark, rows, ", ".join(map(" ".join, schema_fields)))


def run_comparison(
    spark: SparkSession,
    path: str,
    partitions: int,
    k: int,
    iterations: int,
    seed: int,
    output_dir: str,
    dim: int | None = None,
) -> DataFrame:
    """Train standard and fair k-means on ``partitions`` partitions and compare their fair objectives and runtimes.

    Returns one row per ``model`` and cluster with its ``center`` and, for the fair model, its initial center (``start``).
    Points are parsed and cached up front, so timings exclude reading the input. Both models are
    initialized with the same k-means|| centers, and each training time includes that initialization.
    """
    require_at_least(1, partitions=partitions, k=k)
    require_at_least(0, iterations=iterations)

    with _load_point_files(
        spark, path, dim, output_dir, lambda df: repartition_evenly(df, partitions)
    ) as (points_df, _):
        totals = points_df.agg(*group_count_aggs()).first()
        initial_centers, seeding_ms = _timed(
            lambda: seed_parallel_centers(points_df, k, seed)
        )

        def fit_and_score(
            name: str, reported_initial_centers: list, fit_fn: Callable[[], Centers]
        ) -> _TimedModel:
            centers, fit_ms = _timed(fit_fn)
            phi, score_ms = _timed(
                lambda: score_models(points_df, [centers]).first().phi
            )
            return _TimedModel(
                name,
                reported_initial_centers,
                centers.tolist(),
                phi,
                seeding_ms + fit_ms,
                score_ms,
            )

        models = [
            fit_and_score(
                "standard",
                [None] * k,
                lambda: train_with_early_stopping(
                    points_df, initial_centers, iterations, CONVERGENCE_TOLERANCE
                ),
            ),
            fit_and_score(
                "fair",
                initial_centers.tolist(),
                lambda: train(points_df, initial_centers, iterations, fair_step),
            ),
        ]
    report_lines = [
        formats.POINT_ARGUMENTS.format(
            path=path, partitions=partitions, k=k, iterations=iterations
        ),
        formats.POINT_TOTALS.format(**totals.asDict()),
        *(
            formats.MODEL_OBJECTIVE.format(model=model.name.capitalize(), phi=model.phi)
            for model in models
        ),
        *(
            formats.TRAINING_TIME.format(model=model.name, ms=model.train_ms)
            for model in models
        ),
        *(
            formats.SCORING_TIME.format(model=model.name, ms=model.score_ms)
            for model in models
        ),
    ]
    write_report(create_report_df(spark, report_lines), output_dir)
    rows = [
        (
            model.name,
            i,
            model.start[i],
            model.centers[i],
            *totals,
            model.phi,
            model.train_ms,
            model.score_ms,
        )
        for model in models
        for i in range(k)
    ]
    return create_local_df(
        spark,
        rows,
        "model string, cluster_idx int, start array<double>, center array<double>,"
        " n bigint, n_a bigint, n_b bigint, phi double, train_ms bigint, score_ms bigint",
    )


def _timed(fn: Callable[[], Result]) -> tuple[Result, int]:
    """Call ``fn`` and return its result and the elapsed time in milliseconds."""
    start_time = time.perf_counter()
    return fn(), int(1000 * (time.perf_counter() - start_time))
