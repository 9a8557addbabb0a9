"""Spark runtime helpers for the shared working directory, caching, and bounded collects to the driver."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, a local session falls back to a temporary directory. A cluster
    session raises instead, because data on a node's local disk would be lost with the node.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairsketch-"))
    return sc.getCheckpointDir()


def resolve_run_dir(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    if output_dir:
        return output_dir.rstrip("/")
    return f"{get_shared_dir(spark).rstrip('/')}/fairsketch/{job}-{uuid.uuid4().hex}"


def checkpoint_to_shared_dir(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow join input and broadcast it if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Larger inputs are returned unchanged for a shuffle join, where adaptive query execution handles skewed keys.
    """
    head = frame.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return frame
    return broadcast(frame.sparkSession.createDataFrame(head, frame.schema))


def is_cached(frame: DataFrame) -> bool:
    level = frame.storageLevel
    return level.useMemory or level.useDisk


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. An already cached DataFrame is not unpersisted on exit."""
    if is_cached(frame):
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def ensure_min_partitions(frame: DataFrame, partitions: int | None = None) -> DataFrame:
    """Ensure that ``frame`` has at least ``partitions`` partitions, by default one per core.

    Large inputs already have enough splits and are not shuffled.
    """
    partitions = partitions or frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame
        if frame.rdd.getNumPartitions() >= partitions
        else frame.repartition(partitions)
    )


def repartition_evenly(frame: DataFrame, partitions: int | None = None) -> DataFrame:
    """Repartition round-robin into exactly ``partitions`` partitions, by default one per core."""
    return frame.repartition(
        partitions or frame.sparkSession.sparkContext.defaultParallelism
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a parameter table, raising ``ValueError`` if there are more than ``limit``."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def iter_distinct_values(frame: DataFrame, col_name: str) -> Iterator:
    """Iterate over a column's distinct values in ascending order, fetching one partition at a time."""
    return (
        row[0]
        for row in frame.select(col_name).distinct().orderBy(col_name).toLocalIterator()
    )


def require_at_least(minimum: int, **arguments: int) -> None:
    """Raise ``ValueError`` for the first keyword argument that is below ``minimum``."""
    for name, value in arguments.items():
        if value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, got {value}")
