"""Individual steps of the frequency pipeline as standalone plans, for spot checks and as input to other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fairsketch.jobs.item_stream import compute_sketch_metrics, format_sketch_summary
from fairsketch.operators import accuracy, frequency
from fairsketch.operators.sketch_spec import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairsketch.operators.sketches import Sketch, explode_to_cells, with_residue
from fairsketch.plans.inputs import (
    DEFAULT_SEED,
    read_events,
    item_counts,
    load_sketch_spec,
)
from fairsketch.runtime import cached
from fairsketch.sources import lines
from fairsketch.sources.reports import create_report_df
from fairsketch.sources.tables import read_table


def parse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded text stream and return the lines that are valid integers, without writing any output."""
    parsed = lines.parse_items(read_table(spark, data_dir, "item_lines"))
    return frequency.drop_null_items(parsed).select("line_id", "batch_id", "item")


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct item count across all feeds."""
    return frequency.summarize_items(read_events(spark, data_dir)).select("n_distinct")


def largest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum item value across all feeds."""
    return read_events(spark, data_dir).agg(F.max("item").alias("largest_item"))


def sort_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact histogram, sorted by descending frequency."""
    return frequency.order_by_frequency(item_counts(spark, data_dir))


def batch_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items within each batch."""
    return frequency.distinct_items(read_events(spark, data_dir), ["batch_id"])


def union_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of the items in ``item_history`` and the day's events."""
    return frequency.union_seen_items(
        read_table(spark, data_dir, "item_history"), read_events(spark, data_dir)
    )


def _map_items_to_cells(
    spark: SparkSession, data_dir: str, spec: SketchSpec
) -> DataFrame:
    return explode_to_cells(
        with_residue(frequency.distinct_items(read_events(spark, data_dir)), spec),
        [spec],
    )


def bucket_hash(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 4,
    width: int = 512,
) -> DataFrame:
    """Return each item's Count-Min bucket per sketch row, for tracing hash collisions."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_MIN])
    return _map_items_to_cells(spark, data_dir, spec).select(
        "item", "row_idx", "bucket"
    )


def sign_hash(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 4,
    width: int = 512,
) -> DataFrame:
    """Return each item's Count Sketch bucket and sign per sketch row, for tracing collisions that cancel out."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_SKETCH])
    return _map_items_to_cells(spark, data_dir, spec).selectExpr(
        "item", "row_idx", "bucket", "cs_step AS sign"
    )


def hash_family(
    spark: SparkSession,
    data_dir: str,
    depth: int = 7,
    width: int = 256,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample random hash functions and report how evenly each distributes the distinct items across its buckets."""
    spec = SketchSpec.draw(depth, width, seed, [COUNT_MIN])
    bucket_counts = Sketch.of_items(
        frequency.distinct_items(read_events(spark, data_dir)), spec
    ).cells
    hash_stats = bucket_counts.groupBy("row_idx").agg(
        count("*").alias("buckets_used"), F.max("cm_counter").alias("fullest_bucket")
    )
    return hash_stats.select(
        "row_idx", *spec.coefficient_columns(), "buckets_used", "fullest_bucket"
    )


def relative_error(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 6,
    width: int = 512,
) -> DataFrame:
    """Return each item's true count, Count-Min and Count Sketch estimates, and their relative errors."""
    sketch = Sketch.of_items(
        read_events(spark, data_dir),
        load_sketch_spec(spark, data_dir, hashes, depth, width),
    )
    return accuracy.with_relative_errors(sketch.estimate(item_counts(spark, data_dir)))


def sketch_average_error(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 6,
    width: int = 512,
    k: int = 30,
) -> DataFrame:
    """Compute the mean relative error of Count-Min and Count Sketch on the true top ``k`` items."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width)
    errors = accuracy.compare_specs(item_counts(spark, data_dir), [spec], [k])
    return errors.select("n_hitters", "avg_cm_error", "avg_cs_error")


def format_report(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 6,
    width: int = 512,
    k: int = 30,
) -> DataFrame:
    """Return the summary lines of the sketch report for the full day of recorded events."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width)
    with cached(item_counts(spark, data_dir)) as counts:
        metrics = compute_sketch_metrics(
            counts,
            accuracy.heavy_hitter_errors(counts, Sketch.of_counts(counts, spec), k),
        )
        return create_report_df(spark, format_sketch_summary(metrics.first()))
