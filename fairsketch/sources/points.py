"""Load points from typed tables, and read and write them as headerless text files.

Clustering operators take *points*: a DataFrame with ``features``, a fixed-length array of finite
doubles, and the group label ``grp``. Extra columns are passed through. Rows are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from fairsketch.functions.groups import GROUP_A, GROUP_B, in_either_group
from fairsketch.functions.vectors import is_finite_vector, vector_validation_error
from fairsketch.sources.lines import filter_accepted, parse_points


def filter_valid_points(df: DataFrame, dim: int) -> DataFrame:
    """Return the rows whose ``features`` array has exactly ``dim`` values, all finite."""
    return df.where(is_finite_vector("features", dim))


def filter_invalid_points(df: DataFrame, dim: int) -> DataFrame:
    """Return the rows that ``filter_valid_points`` drops, with the validation error in ``reason``."""
    return df.where(~is_finite_vector("features", dim)).withColumn(
        "reason", vector_validation_error("features", dim)
    )


def as_points(
    df: DataFrame, dim: int, features_col: str, condition_a: str, condition_b: str
) -> DataFrame:
    """Convert a table with a numeric array column to valid points, given a SQL condition for each group."""
    group = when(expr(condition_a), GROUP_A).when(expr(condition_b), GROUP_B)
    return filter_valid_points(
        df.withColumns(
            {"features": col(features_col).cast("array<double>"), "grp": group}
        ),
        dim,
    )


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory recursively, into ``file_name`` and ``line`` columns."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line")
    )


def read_points(spark: SparkSession, path: str, dim: int) -> DataFrame:
    """Read points from a text file or directory, dropping invalid lines."""
    return filter_accepted(parse_points(read_point_lines(spark, path), dim)).select(
        "features", "grp"
    )


def write_group_files(points_df: DataFrame, output_dir: str) -> str:
    """Write points as ``x1,...,xd,label`` lines partitioned into ``grp=A`` and ``grp=B``; return the base path.

    Doubles are written with enough precision to round-trip exactly. Each task writes its own
    files, so the larger group is not bottlenecked on a single writer.
    """
    path = f"{output_dir}/groups"
    line = concat_ws(",", col("features").cast("array<string>"), "grp")
    writer = points_df.where(in_either_group()).select("grp", line).write
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "grp"
    ).text(path)
    return path
