"""Building, storing, merging and querying sketches of recorded item streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fairsketch.operators.frequency import distinct_items
from fairsketch.operators.membership import BlockedBloomFilter
from fairsketch.operators.sketch_analysis import (
    count_min_as_of,
    estimate_join_sizes,
    top_k_frequency_changes,
)
from fairsketch.operators.sketch_spec import COUNT_MIN, COUNT_SKETCH, SketchSpec
from fairsketch.operators.sketches import Sketch, count_min_for_error, merge_sketches
from fairsketch.plans.inputs import (
    DEFAULT_SEED,
    read_events,
    feed_counts,
    load_sketch_spec,
)
from fairsketch.runtime import resolve_run_dir
from fairsketch.sources.tables import read_table


def _save_and_reload(sketch: Sketch, job_name: str, output_dir: str | None) -> Sketch:
    """Save and reload a sketch so that downstream queries do not rescan the source items."""
    spark = sketch.cells.sparkSession
    run_dir = resolve_run_dir(spark, job_name, output_dir)
    sketch.save(run_dir)
    return Sketch.load(spark, run_dir)


def _estimate_probes(spark: SparkSession, data_dir: str, spec: SketchSpec) -> DataFrame:
    (kind,) = spec.kinds
    probes = (
        read_table(spark, data_dir, "item_probes").select("probe_id", "item").distinct()
    )
    estimates = Sketch.of_items(read_events(spark, data_dir), spec).estimate(probes)
    return estimates.withColumnRenamed(f"{kind}_estimate", "estimate")


def count_min_build(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 9,
    width: int = 2048,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a Count-Min sketch of all items with its hash functions, and return every cell."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_MIN])
    sketch = Sketch.of_items(read_events(spark, data_dir), spec)
    return (
        _save_and_reload(sketch, "count_min_build", output_dir)
        .dense()
        .withColumnRenamed("cm_counter", "counter")
    )


def count_sketch_build(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 9,
    width: int = 2048,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a Count Sketch of all items with its hash functions, and return every cell."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_SKETCH])
    sketch = Sketch.of_items(read_events(spark, data_dir), spec)
    return (
        _save_and_reload(sketch, "count_sketch_build", output_dir)
        .dense()
        .withColumnRenamed("cs_counter", "counter")
    )


def count_min_estimate(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 6,
    width: int = 4096,
) -> DataFrame:
    """Estimate each probed item's frequency with a Count-Min sketch. Retried probes are deduplicated."""
    return _estimate_probes(
        spark,
        data_dir,
        load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_MIN]),
    )


def count_sketch_estimate(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 6,
    width: int = 4096,
) -> DataFrame:
    """Estimate each probed item's frequency with a Count Sketch. Retried probes are deduplicated."""
    return _estimate_probes(
        spark,
        data_dir,
        load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_SKETCH]),
    )


def drawn_hash_sketches(
    spark: SparkSession,
    data_dir: str,
    depth: int = 7,
    width: int = 256,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Save both sketch types using random hash functions; return every cell with its row's hash coefficients."""
    sketch = Sketch.of_items(
        read_events(spark, data_dir), SketchSpec.draw(depth, width, seed)
    )
    saved_sketch = _save_and_reload(sketch, "drawn_hash_sketches", output_dir)
    return saved_sketch.dense().select(
        "row_idx",
        "bucket",
        *saved_sketch.spec.coefficient_columns(),
        *saved_sketch.counters,
    )


def merge_feed_sketches(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 7,
    width: int = 1024,
    output_dir: str | None = None,
) -> DataFrame:
    """Save both sketch types per feed and merge them; ``n_feeds`` counts the feeds in each Count-Min cell."""
    feed_sketches = Sketch.of_items(
        read_events(spark, data_dir),
        load_sketch_spec(spark, data_dir, hashes, depth, width),
        ["feed"],
    )
    n_feeds = count_if(col("cm_counter") > 0).alias("n_feeds")
    return merge_sketches(
        [_save_and_reload(feed_sketches, "merge_feed_sketches", output_dir)],
        extra=[n_feeds],
    ).dense()


def count_min_within_error(
    spark: SparkSession,
    data_dir: str,
    error: float = 1e-4,
    confidence: float = 0.999,
    seed: int = DEFAULT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Save a Count-Min sketch sized for an error bound relative to stream length; estimate probed item frequencies."""
    sketch = Sketch.of_items(
        read_events(spark, data_dir), count_min_for_error(error, confidence, seed)
    )
    probed_items = distinct_items(read_table(spark, data_dir, "item_probes"))
    estimates = _save_and_reload(sketch, "count_min_within_error", output_dir).estimate(
        probed_items
    )
    return estimates.withColumnRenamed("cm_estimate", "estimate")


def count_min_as_of_batch(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 4,
    width: int = 1024,
) -> DataFrame:
    """Return a point-in-time Count-Min estimate for each probe, as of the end of the probe's batch."""
    probes = read_table(spark, data_dir, "item_probes")
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_MIN])
    return (
        count_min_as_of(read_events(spark, data_dir), probes, spec)
        .select("probe_id", "estimate")
        .distinct()
    )


def heavy_changers(
    spark: SparkSession,
    data_dir: str,
    boundary: str = "2031-05-06 12:00:00",
    hashes: str = "wide",
    depth: int = 7,
    width: int = 8192,
    k: int = 50,
) -> DataFrame:
    """Return the top ``k`` items by absolute estimated frequency change across ``boundary``, with the exact change."""
    is_after_boundary = col("sent_at") >= lit(boundary).cast("timestamp_ntz")
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width, [COUNT_SKETCH])
    return top_k_frequency_changes(
        read_events(spark, data_dir), is_after_boundary, spec, k
    )


def feed_join_size_estimate(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "wide",
    depth: int = 5,
    width: int = 2048,
) -> DataFrame:
    """Return the exact join size and both sketch estimates for each pair of feeds. Self-join sizes measure skew."""
    join_sizes = estimate_join_sizes(
        feed_counts(spark, data_dir),
        "feed",
        load_sketch_spec(spark, data_dir, hashes, depth, width),
    )
    return join_sizes.withColumns(
        {name: col(name).cast("bigint") for name in join_sizes.columns[2:]}
    )


def seen_item_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all items seen, and test each probe's membership using only the saved filter."""
    seen_items = (
        read_table(spark, data_dir, "item_history")
        .select("item")
        .union(read_events(spark, data_dir).select("item"))
    )
    run_dir = resolve_run_dir(spark, "seen_item_membership", output_dir)
    BlockedBloomFilter.of_items(seen_items).save(run_dir)
    bloom_filter = BlockedBloomFilter.load(spark, run_dir)
    probes = (
        read_table(spark, data_dir, "item_probes").select("probe_id", "item").distinct()
    )
    return bloom_filter.ask(probes).withColumn(
        "summary_bits", lit(bloom_filter.bits).cast("bigint")
    )
