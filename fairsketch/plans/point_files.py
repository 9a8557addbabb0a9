"""Profiling, ingesting and exporting text files of labelled points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from fairsketch.functions.groups import group_count_aggs
from fairsketch.functions.vectors import to_xy_columns
from fairsketch.plans.inputs import PICKUP_DIM, pickups
from fairsketch.runtime import resolve_run_dir
from fairsketch.sources.lines import filter_accepted, parse_points, filter_rejected
from fairsketch.sources.points import read_points, write_group_files
from fairsketch.sources.tables import read_table, write_table


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_points(read_table(spark, data_dir, "point_lines"), PICKUP_DIM).select(
        "*", *to_xy_columns("features")
    )


def point_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input file: line count, valid points per group, distinct locations and coordinate ranges.

    Run this before training to detect files that are malformed, skewed to one group or from the wrong region.
    """
    # Invalid lines have null coordinates, so they aggregate into one extra row per file.
    location_counts = (
        _read_parsed_lines(spark, data_dir)
        .groupBy("file_name", "x", "y")
        .agg(*group_count_aggs())
    )
    return location_counts.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        F.sum(when(col("x").isNotNull(), col("n")).otherwise(0)).alias("n"),
        F.sum("n_a").alias("n_a"),
        F.sum("n_b").alias("n_b"),
        count("x").alias("n_places"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )


def ingest_point_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into the ``points`` and ``quarantine`` tables and return each line's validation result."""
    run_dir = resolve_run_dir(spark, "ingest_point_files", output_dir)
    parsed = _read_parsed_lines(spark, data_dir)
    points = write_table(
        filter_accepted(parsed).select("line_id", "x", "y", "grp"), run_dir, "points"
    )
    quarantine = write_table(
        filter_rejected(parsed).select("line_id", "file_name", "line", "reason"),
        run_dir,
        "quarantine",
    )
    return points.unionByName(quarantine, allowMissingColumns=True).selectExpr(
        "line_id", "reason IS NULL AS is_valid", "x", "y", "grp", "reason"
    )


def split_points_by_group(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each group's pickups as text files for the clustering jobs, then read them back and return them."""
    path = write_group_files(
        pickups(spark, data_dir),
        resolve_run_dir(spark, "split_points_by_group", output_dir),
    )
    return read_points(spark, path, PICKUP_DIM).select(
        "grp", *to_xy_columns("features")
    )
