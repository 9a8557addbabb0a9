"""Helpers that read the standard tables and prepare them as operator inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairsketch.operators.centers import Centers, collect_center_sets
from fairsketch.operators.frequency import histogram
from fairsketch.operators.sketch_spec import ALL_SKETCH_KINDS, SketchSpec, hash_set
from fairsketch.sources.points import filter_valid_points
from fairsketch.sources.tables import read_table

PICKUP_DIM = 2
PROFILE_DIM = 16
DEFAULT_SEED = 1

TRIAL_STARTS = ("try_1", "try_2", "try_3", "try_4", "try_5", "try_6")


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``geo_points`` that have finite 2D coordinates."""
    return filter_valid_points(read_table(spark, data_dir, "geo_points"), PICKUP_DIM)


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``profile_points`` that have a complete, finite feature vector."""
    return filter_valid_points(
        read_table(spark, data_dir, "profile_points"), PROFILE_DIM
    )


def load_center_sets(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> list[Centers]:
    """Load the named centre sets from ``start_centers``."""
    return collect_center_sets(read_table(spark, data_dir, "start_centers"), names)


def load_centers(spark: SparkSession, data_dir: str, name: str) -> Centers:
    return load_center_sets(spark, data_dir, [name])[0]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_events")


def drop_null_feeds(events: DataFrame) -> DataFrame:
    """Drop events with a null ``feed``."""
    return events.where(col("feed").isNotNull())


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact histogram of ``item_events`` across all feeds."""
    return histogram(read_events(spark, data_dir))


def feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact histogram of each non-null feed."""
    return histogram(drop_null_feeds(read_events(spark, data_dir)), ["feed"])


def load_sketch_spec(
    spark: SparkSession,
    data_dir: str,
    hash_set_name: str,
    depth: int,
    width: int,
    kinds: Sequence[str] = ALL_SKETCH_KINDS,
) -> SketchSpec:
    """Build a sketch spec of the given depth and width from the named hash set in ``hash_coeffs``."""
    return hash_set(read_table(spark, data_dir, "hash_coeffs"), hash_set_name).spec(
        depth, width, kinds
    )
