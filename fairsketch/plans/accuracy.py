"""Sketch accuracy analyses for tuning depth, width and prime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairsketch.functions.hashing import DEFAULT_PRIME
from fairsketch.operators import accuracy
from fairsketch.operators.sketch_spec import hash_set, load_hash_sets
from fairsketch.operators.sketches import Sketch
from fairsketch.plans.inputs import (
    read_events,
    feed_counts,
    item_counts,
    load_sketch_spec,
)
from fairsketch.sources.tables import read_table


def _lookup_by_spec_no(values: list) -> Column:
    return lit(values)[col("spec_no")]


def heavy_hitter_listing(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 5,
    width: int = 256,
    k: int = 10,
) -> DataFrame:
    """Return each feed's true top ``k`` items with their per-feed sketch estimates and relative errors."""
    counts = feed_counts(spark, data_dir)
    sketch = Sketch.of_counts(
        counts, load_sketch_spec(spark, data_dir, hashes, depth, width), ["feed"]
    )
    return accuracy.heavy_hitter_errors(counts, sketch, k).drop("rank")


def sketch_size_sweep(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depths: Sequence[int] = (3, 6, 9),
    widths: Sequence[int] = (64, 512, 4096),
    ks: Sequence[int] = (10, 100),
) -> DataFrame:
    """Return both sketches' mean error on the true heavy hitters for every combination of depth, width and ``k``."""
    hash_functions = hash_set(read_table(spark, data_dir, "hash_coeffs"), hashes)
    specs = [hash_functions.spec(depth, width) for depth in depths for width in widths]
    depth_col = _lookup_by_spec_no([spec.depth for spec in specs])
    width_col = _lookup_by_spec_no([spec.width for spec in specs])
    errors = accuracy.compare_specs(item_counts(spark, data_dir), specs, ks)
    return errors.select(
        depth_col.alias("d"),
        width_col.alias("w"),
        "k",
        "n_hitters",
        "avg_cm_error",
        "avg_cs_error",
    )


def sketch_error_by_hash_set(
    spark: SparkSession, data_dir: str, depth: int = 5, width: int = 16384, k: int = 100
) -> DataFrame:
    """Return the mean and maximum error on the true heavy hitters for each stored hash function set and its prime."""
    hash_sets = load_hash_sets(read_table(spark, data_dir, "hash_coeffs"))
    errors = accuracy.compare_specs(
        item_counts(spark, data_dir), [hs.spec(depth, width) for hs in hash_sets], [k]
    )
    return errors.select(
        _lookup_by_spec_no([hs.name for hs in hash_sets]).alias("hash_set"),
        _lookup_by_spec_no([hs.prime for hs in hash_sets])
        .cast("bigint")
        .alias("prime"),
        "avg_cm_error",
        "avg_cs_error",
        "max_cm_error",
        "max_cs_error",
    )


def sketch_error_by_frequency(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 7,
    width: int = 4096,
) -> DataFrame:
    """Return errors for all items, grouped by order of magnitude of frequency, to show where estimates become reliable."""
    return accuracy.error_by_frequency(
        item_counts(spark, data_dir),
        load_sketch_spec(spark, data_dir, hashes, depth, width),
    )


def sketch_error_by_threshold(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "main",
    depth: int = 5,
    width: int = 512,
    percents: Sequence[int] = (20, 40, 60, 80, 100),
    k: int = 30,
) -> DataFrame:
    """Return the length, distinct count and heavy hitter errors for increasingly long prefixes of the stream."""
    spec = load_sketch_spec(spark, data_dir, hashes, depth, width)
    return accuracy.error_by_threshold(read_events(spark, data_dir), spec, percents, k)


def sketch_top_k_recall(
    spark: SparkSession,
    data_dir: str,
    hashes: str = "wide",
    depth: int = 7,
    width: int = 4096,
    ks: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Return the precision and recall of the top-k items by sketch estimate against the true top-k."""
    return accuracy.top_k_recall(
        item_counts(spark, data_dir),
        load_sketch_spec(spark, data_dir, hashes, depth, width),
        ks,
    )


def residue_collisions(
    spark: SparkSession, data_dir: str, k: int = 100, prime: int = DEFAULT_PRIME
) -> DataFrame:
    """Return each heavy hitter's error floor from collisions modulo ``prime``, which only a larger prime can remove."""
    return accuracy.collision_floor(item_counts(spark, data_dir), k, prime)
