"""Spark helpers for the corpus operators: per-text annotations, corpus-wide sums and intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairsketch.llm.texts import CHUNK_BYTES, text_chunks
from fairsketch.runtime import MAX_BROADCAST_ROWS, resolve_run_dir
from fairsketch.sources.tables import write_table

# Tree aggregation: arrays are summed in blocks of SUM_BLOCK_SIZE values, first within groups of SUM_FAN_IN tasks.
SUM_BLOCK_SIZE = 2**11
SUM_FAN_IN = 2**10

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add or replace one column per named field of ``struct``."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def annotate_texts(
    docs: DataFrame,
    text: str,
    annotate_fn: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using ``annotate_fn``, which maps a chunk of texts to one array per column.

    No shuffle is needed, and only the text column leaves the JVM. Each task gets its own copy of ``annotate_fn``.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, chunk_bytes):
            columns = [
                pa.array(values).cast(field.type)
                for values, field in zip(annotate_fn(texts), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF as nondeterministic, or Catalyst inlines it into a downstream filter and evaluates it twice.
    return with_struct_fields(
        docs,
        arrow_udf(annotate_batches, struct_type).asNondeterministic()(
            sanitize_text(text)
        ),
        struct_type.names,
    )


def filter_by_annotation(
    docs: DataFrame,
    annotate_fn: Callable[[DataFrame], DataFrame],
    condition: Column,
    text: str = "text",
) -> DataFrame:
    """Filter rows by ``condition`` on the columns ``annotate_fn`` derives from ``text``, returning them unchanged."""
    return (
        annotate_fn(docs.select(text, F.struct("*").alias("row")))
        .where(condition)
        .select("row.*")
    )


def map_text_partitions(
    docs: DataFrame,
    text: str,
    partition_fn: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's text chunks. It must yield batches with one array per column."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(
            text_chunks((batch[0] for batch in batches), chunk_bytes)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return docs.select(sanitize_text(text).alias("text")).mapInArrow(
        map_batches, schema
    )


def sum_over_texts(
    docs: DataFrame,
    text: str,
    partition_fn: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Sum the arrays of length ``size`` that ``partition_fn`` computes from each partition's text chunks.

    Aggregation runs on the executors, so the driver collects only one array regardless of the number of tasks.
    """
    schema = "block int, branch int, numbers binary"

    def compute_partial_sums(chunks: Iterator[pa.Array]) -> Iterator[Sequence]:
        blocks = np.split(
            partition_fn(chunks).astype(np.float64, copy=False),
            range(SUM_BLOCK_SIZE, size, SUM_BLOCK_SIZE),
        )
        nonzero_ids = [block_id for block_id, block in enumerate(blocks) if block.any()]
        branch = TaskContext.get().partitionId() // SUM_FAN_IN
        yield nonzero_ids, [branch] * len(nonzero_ids), [
            blocks[block_id].tobytes() for block_id in nonzero_ids
        ]

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block_sum = sum(
            np.frombuffer(block.as_py())
            for batch in batches
            for block in batch["numbers"]
        )
        yield pa.record_batch(
            {
                "block": [key[0]],
                "branch": pa.array([0], pa.int32()),
                "numbers": [block_sum.tobytes()],
            }
        )

    branch_sums = (
        map_text_partitions(docs, text, compute_partial_sums, schema, chunk_bytes)
        .groupBy("block", "branch")
        .applyInArrow(sum_blocks, schema)
    )
    total = np.zeros(size)
    for row in branch_sums.groupBy("block").applyInArrow(sum_blocks, schema).collect():
        total[row.block * SUM_BLOCK_SIZE : (row.block + 1) * SUM_BLOCK_SIZE] = (
            np.frombuffer(row.numbers)
        )
    return total


def sample_distinct(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample up to ``limit`` distinct rows, selected and ordered by hash. Only slightly more than that are shuffled."""
    row_hash = xxhash64(lit(seed), *df.columns)
    fraction = (1.2 * limit + 20) / max(
        df.agg(approx_count_distinct(row_hash)).first()[0], 1
    )
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(limit)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is small; otherwise a join will shuffle the table.

    This triggers a count and ignores row width, so ``df`` should be materialized and have narrow rows.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each query in the block as soon as that query finishes."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous)


class CheckpointScope:
    """Context manager that stores intermediate tables in a temporary directory under ``spark.checkpoint.dir``.

    Stored tables survive executor loss and truncate lineage. The directory is deleted on exit, so results
    must be checkpointed separately to be used outside the block.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = resolve_run_dir(spark, "scratch")
        self._tables = 0

    def store(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        with _shuffle_cleanup(self.spark):
            return write_table(df, self._folder, f"{self._tables}-{name}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
