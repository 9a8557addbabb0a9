"""Plans that run the streaming jobs over recorded tables.

Jobs that do not depend on arrival order stream a table's files directly. Order-sensitive jobs read an
ordered replay of the table. Passing the ``output_dir`` of an earlier run resumes that run.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from fairsketch.functions.vectors import to_xy_columns
from fairsketch.jobs import formats
from fairsketch.jobs.item_stream import run_distinct_report, run_sketch_report
from fairsketch.operators.sketch_spec import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairsketch.plans.inputs import (
    read_events,
    load_sketch_spec,
    load_centers,
    drop_null_feeds,
)
from fairsketch.runtime import resolve_run_dir
from fairsketch.sources.streams import TableReplay
from fairsketch.sources.tables import read_table, stream_table
from fairsketch.streaming.items import (
    BatchStatsJob,
    FrequentItems,
    HourlyTopKItems,
    ItemIngestionJob,
    RunningHistogram,
    ItemDeduplicationJob,
)
from fairsketch.streaming.points import StreamingKMeansJob, PointScoringJob
from fairsketch.streaming.sketches import RunningSketch
from fairsketch.streaming.threshold import ItemCaptureJob, ShortBatchCaptureJob


def _row_threshold(n_rows: int, share: Fraction) -> int:
    return max(1, math.ceil(n_rows * share))


def stream_point_scoring(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city_next",
    output_dir: str | None = None,
) -> DataFrame:
    """Write incoming pickups with their cluster and cost; return running counts and costs per cluster and group."""
    centers = load_centers(spark, data_dir, center_set)
    job = PointScoringJob(
        spark, resolve_run_dir(spark, "stream_point_scoring", output_dir), centers
    )
    return job.run(stream_table(spark, data_dir, "geo_points")).result()


def stream_center_updates(
    spark: SparkSession,
    data_dir: str,
    center_set: str = "city",
    output_dir: str | None = None,
) -> DataFrame:
    """Run streaming k-means on the pickups; return each load's updated centers and pre-update fair objective."""
    run_dir = resolve_run_dir(spark, "stream_center_updates", output_dir)
    points = read_table(spark, data_dir, "geo_points").select(
        "load_no", "features", "grp"
    )
    job = StreamingKMeansJob(spark, run_dir, load_centers(spark, data_dir, center_set))
    history = job.run(TableReplay(points, "load_no", f"{run_dir}/replay")).result()
    return history.select(
        "load_no", "cluster_idx", "n", *to_xy_columns("center", "center_"), "phi"
    )


def ingest_item_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a text stream exactly once into typed item and quarantine tables; return each line's validation result."""
    job = ItemIngestionJob(
        spark, resolve_run_dir(spark, "ingest_item_stream", output_dir)
    )
    ingested = job.run(stream_table(spark, data_dir, "item_lines")).result()
    return ingested.selectExpr(
        "line_id", "batch_id", "reason IS NULL AS is_valid", "item", "reason"
    )


def stream_batch_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record each batch's timestamp, line count and item count; return them with the cumulative stream length."""
    job = BatchStatsJob(spark, resolve_run_dir(spark, "stream_batch_sizes", output_dir))
    return job.run(stream_table(spark, data_dir, "item_lines")).result()


def stream_length(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total number of items in the text stream, computed from its batch statistics."""
    batch_stats = stream_batch_sizes(spark, data_dir, output_dir)
    return batch_stats.selectExpr("coalesce(sum(batch_size), 0) AS stream_length")


def stream_item_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of exact item frequencies over all events, and return it."""
    job = RunningHistogram(
        spark, resolve_run_dir(spark, "stream_item_frequencies", output_dir)
    )
    return job.run(stream_table(spark, data_dir, "item_events")).result()


def stream_distinct_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate items per feed, append each first occurrence to a table, and return that table."""
    job = ItemDeduplicationJob(
        spark, resolve_run_dir(spark, "stream_distinct_items", output_dir), ["feed"]
    )
    return job.run(
        drop_null_feeds(stream_table(spark, data_dir, "item_events"))
    ).result()


def stream_frequent_items(
    spark: SparkSession,
    data_dir: str,
    support: float = 1 / 500,
    output_dir: str | None = None,
) -> DataFrame:
    """Find items with a relative frequency of at least ``support``, in a single pass with bounded memory."""
    job = FrequentItems(
        spark, resolve_run_dir(spark, "stream_frequent_items", output_dir), support
    )
    return job.run(stream_table(spark, data_dir, "item_events")).result()


def stream_hourly_heavy_hitters(
    spark: SparkSession, data_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Maintain the exact top ``k`` items per event-time hour, updating the results as late data arrives."""
    job = HourlyTopKItems(
        spark, resolve_run_dir(spark, "stream_hourly_heavy_hitters", output_dir), k
    )
    heavy_hitters = job.run(stream_table(spark, data_dir, "item_events")).result()
    return heavy_hitters.selectExpr(
        "hour_start", "item", "freq", "int(rank) AS freq_rank"
    )


def _stream_feed_sketches(
    spark: SparkSession, data_dir: str, spec: SketchSpec, run_dir: str
) -> DataFrame:
    job = RunningSketch(spark, run_dir, spec, ["feed"])
    sketch = job.run(
        drop_null_feeds(stream_table(spark, data_dir, "item_events"))
    ).result()
    return sketch.cells.withColumnRenamed(*sketch.counters, "counter").where(
        col("counter") != 0
    )


def stream_count_min(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 4,
    width: int = 512,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a Count-Min sketch per feed, and return the non-zero cells."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_MIN])
    return _stream_feed_sketches(
        spark, data_dir, spec, resolve_run_dir(spark, "stream_count_min", output_dir)
    )


def stream_count_sketch(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 5,
    width: int = 512,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a Count Sketch per feed, and return the non-zero cells."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_SKETCH])
    return _stream_feed_sketches(
        spark, data_dir, spec, resolve_run_dir(spark, "stream_count_sketch", output_dir)
    )


def stream_until_threshold(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(1, 20),
    output_dir: str | None = None,
) -> DataFrame:
    """Capture whole batches from each feed until it reaches ``share`` of the table's rows; return batch statistics."""
    run_dir = resolve_run_dir(spark, "stream_until_threshold", output_dir)
    events = read_events(spark, data_dir).select("batch_id", "feed", "item")
    n_rows, n_feeds = events.agg(count("*"), count_distinct("feed")).first()
    job = ItemCaptureJob(
        spark, run_dir, _row_threshold(n_rows, share), ["feed"], streams=n_feeds
    )
    return (
        job.run(TableReplay(events, "batch_id", f"{run_dir}/replay"))
        .batches()
        .drop("batch_time")
    )


def short_batch_capture(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(4, 5),
    interval_ms: int = 50,
    output_dir: str | None = None,
) -> DataFrame:
    """Capture events from all feeds in event-time batches of ``interval_ms`` until ``share`` of the rows is reached."""
    run_dir = resolve_run_dir(spark, "short_batch_capture", output_dir)
    events = read_events(spark, data_dir).select("batch_id", "sent_at", "item")
    job = ShortBatchCaptureJob(
        spark, run_dir, _row_threshold(events.count(), share), interval_ms
    )
    return job.run(TableReplay(events, "batch_id", f"{run_dir}/replay")).short_batches()


def _prepare_line_replay(
    spark: SparkSession, data_dir: str, share: Fraction, run_dir: str
) -> tuple[TableReplay, int]:
    lines = read_table(spark, data_dir, "item_lines").select(
        "batch_id", "batch_time", "line"
    )
    return TableReplay(lines, "batch_id", f"{run_dir}/replay"), _row_threshold(
        lines.count(), share
    )


def sketch_accuracy_report(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(4, 5),
    hashes: str = "main",
    depth: int = 6,
    width: int = 512,
    k: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the sketch accuracy report on the recorded text stream, with the threshold at ``share`` of its lines."""
    run_dir = resolve_run_dir(spark, "sketch_accuracy_report", output_dir)
    source, threshold = _prepare_line_replay(spark, data_dir, share, run_dir)
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width)
    heavy_hitters = run_sketch_report(
        spark, source, threshold, spec, k, run_dir, formats.SOURCE.format("item_lines")
    )
    return heavy_hitters.drop("rank", "cm_error", "cs_error")


def distinct_stream_summary(
    spark: SparkSession,
    data_dir: str,
    share: Fraction = Fraction(4, 5),
    output_dir: str | None = None,
) -> DataFrame:
    """Run the distinct items report on the recorded text stream, with the threshold at ``share`` of its lines."""
    run_dir = resolve_run_dir(spark, "distinct_stream_summary", output_dir)
    return run_distinct_report(
        spark, *_prepare_line_replay(spark, data_dir, share, run_dir), run_dir
    )
