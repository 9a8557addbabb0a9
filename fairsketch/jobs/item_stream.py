"""Streaming jobs that read one integer per line until an item count threshold is reached, then write a report.

Each job's output directory holds its state, a ``quarantine`` table, a ``ledger`` with the time and size of every
ingested batch, and its ``report``. Rerunning with the same directory resumes the job. A job also stops
when the source is exhausted, or after ``timeout`` seconds, in which case the report notes the timeout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, format_string, lit

from fairsketch.jobs import formats
from fairsketch.operators.accuracy import heavy_hitter_errors, mean_error_aggs
from fairsketch.operators.frequency import summarize_counts
from fairsketch.operators.sketch_spec import SketchSpec
from fairsketch.runtime import cached, create_local_df, require_at_least
from fairsketch.sources.reports import create_report_df, write_listing, write_report
from fairsketch.streaming.job import Source
from fairsketch.streaming.threshold import LineItemCountJob

# Largest k for which the sketch report lists individual heavy hitters.
MAX_LISTED_K = 10


def compute_sketch_metrics(
    counts_df: DataFrame, heavy_hitters_df: DataFrame
) -> DataFrame:
    """Return a single row of sketch report metrics from item counts and their ``heavy_hitter_errors``."""
    count_stats = (
        summarize_counts(counts_df)
        .selectExpr("struct(n_items AS n_processed, n_distinct)")
        .scalar()
    )
    errors_df = heavy_hitters_df.agg(count("*").alias("n_hitters"), *mean_error_aggs())
    return errors_df.withColumn("sizes", count_stats).select(
        "sizes.*", *errors_df.columns
    )


def format_sketch_summary(metrics: Row) -> list[str]:
    """Format the ``compute_sketch_metrics`` row as report lines."""
    return [template.format(**metrics.asDict()) for template in formats.SKETCH_SUMMARY]


def _timeout_warnings(job: LineItemCountJob) -> list[str]:
    return [formats.TIMED_OUT] if job.timed_out else []


def run_sketch_report(
    spark: SparkSession,
    source: Source,
    threshold: int,
    spec: SketchSpec,
    k: int,
    output_dir: str,
    source_label: str = formats.SOURCE.format("stream"),
    interval: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Maintain exact counts, a Count-Min Sketch and a Count Sketch, and evaluate both sketches on the true top ``k``.

    ``spec`` sets the sketch depth and width. Returns the heavy hitters with their counts and estimates,
    with the report metrics repeated on every row.
    """
    require_at_least(1, k=k)
    job = LineItemCountJob(spark, output_dir, threshold, spec).run(
        source, interval, timeout
    )
    with cached(job.counts()) as counts_df:
        heavy_hitters_df = heavy_hitter_errors(counts_df, job.sketch(), k)
        metrics_df = compute_sketch_metrics(counts_df, heavy_hitters_df)
        metrics = metrics_df.first()

    header_args = {
        "source": source_label,
        "threshold": threshold,
        "depth": spec.depth,
        "width": spec.width,
        "k": k,
    }
    lines = [
        formats.SKETCH_ARGUMENTS.format(**header_args),
        *format_sketch_summary(metrics),
        *_timeout_warnings(job),
    ]
    if k <= MAX_LISTED_K:
        listing_df = heavy_hitters_df.select(
            "item",
            format_string(
                formats.HEAVY_HITTER_LINE, "item", "freq", "cm_estimate"
            ).alias("line"),
        )
        write_listing(
            create_report_df(spark, [*lines, formats.HEAVY_HITTER_HEADING]),
            listing_df,
            "item",
            output_dir,
        )
    else:
        write_report(create_report_df(spark, lines), output_dir)
    return heavy_hitters_df.withColumns(
        {name: lit(metrics[name]).cast(dtype) for name, dtype in metrics_df.dtypes}
    )


def run_distinct_report(
    spark: SparkSession,
    source: Source,
    threshold: int,
    output_dir: str,
    interval: str | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Return a single row with the ingested item count, exact distinct count, largest item and batch count."""
    job = LineItemCountJob(spark, output_dir, threshold).run(source, interval, timeout)
    metrics_df = summarize_counts(job.counts()).select(
        col("n_items").alias("n_processed"),
        "n_distinct",
        "largest_item",
        job.batches().agg(count("*")).scalar().alias("n_batches"),
    )
    metrics = metrics_df.first()
    lines = [
        template.format(threshold=threshold, **metrics.asDict())
        for template in formats.DISTINCT_SUMMARY
    ]
    write_report(create_report_df(spark, [*lines, *_timeout_warnings(job)]), output_dir)
    return create_local_df(spark, [metrics], metrics_df.schema)
