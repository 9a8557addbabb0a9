"""Create, write and read text reports, represented as DataFrames of ``line_no`` and ``line``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from fairsketch.runtime import create_local_df
from fairsketch.sources.files import Folder

REPORT_DIR_NAME = "report"


def create_report_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Create a DataFrame from the lines of a short report, numbered from 1."""
    return create_local_df(spark, enumerate(lines, start=1), "line_no int, line string")


def write_report(report_df: DataFrame, output_dir: str) -> None:
    """Overwrite ``<output_dir>/report`` with a short report as a single text file, ordered by ``line_no``."""
    report_df.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite"
    ).text(f"{output_dir}/{REPORT_DIR_NAME}")


def write_listing(
    header_df: DataFrame, listing_df: DataFrame, order_by: str, output_dir: str
) -> None:
    """Write a short header followed by a listing of any length, sorted by its ``order_by`` column.

    The sort is distributed. A long listing spans several part files, which are ordered by file name.
    """
    lines_df = header_df.unionByName(
        listing_df.select(order_by, "line"), allowMissingColumns=True
    )
    sorted_df = lines_df.orderBy(asc_nulls_last("line_no"), order_by).select("line")
    sorted_df.write.mode("overwrite").text(f"{output_dir}/{REPORT_DIR_NAME}")


def read_report(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the lines of a saved report in order, without loading the whole report into memory."""
    report_dir = Folder(spark, f"{output_dir}/{REPORT_DIR_NAME}")
    for file_name in report_dir.names("part-"):
        yield from report_dir.read_lines(file_name)
