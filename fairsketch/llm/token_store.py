"""Token ids stored as Parquet list columns, laid out for predicate pushdown and column pruning.

A store has two tables. ``tokens`` has one row per document, sorted by document id within and across its
files (shards). Small row groups and pages, with their statistics and page indexes, let readers skip to a
document id or token position. ``shards`` has one row per shard with its offset in the global token
stream. It is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

import gc
import math
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from fairsketch.llm.arrays import flat_lists, to_list_array
from fairsketch.llm.frames import broadcast_if_small, sanitize_text
from fairsketch.llm.texts import text_chunks
from fairsketch.llm.tokenizing import ENCODING_CHUNK_BYTES, make_document_encoder
from fairsketch.runtime import require_at_least
from fairsketch.sources.tables import write_table

ENCODINGS = ("dictionary", "delta")

# Approximate upper bound on input text per shard, used when no shard count is given.
SHARD_TEXT_BYTES = 2**27

SMALL_BATCH_CONF = {
    # A batch still includes the row that exceeds this limit. The headroom lets most batches be encoded as one chunk.
    "spark.sql.execution.arrow.maxBytesPerBatch": ENCODING_CHUNK_BYTES * 7 // 8,
    "spark.sql.parquet.columnarReaderBatchSize": 64,
}


@contextmanager
def use_small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes to a few megabytes of documents.

    Spark's default of thousands of rows per batch suits narrow rows. With full texts or their token ids, it
    uses hundreds of megabytes per task, much of it off-heap.
    """
    previous_conf = {name: spark.conf.get(name, None) for name in SMALL_BATCH_CONF}
    try:
        for name, value in SMALL_BATCH_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout options. Dictionary encoding suits skewed text token ids; delta suits steadily increasing ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 2**24
    page_bytes: int = 2**18
    page_rows: int = 2**8
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ENCODINGS:
            raise ValueError(
                f"encoding must be one of {', '.join(ENCODINGS)}, got {self.encoding}"
            )
        require_at_least(
            1,
            row_group_bytes=self.row_group_bytes,
            page_bytes=self.page_bytes,
            page_rows=self.page_rows,
        )

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers wherever dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """Reader for a token store. The ``start`` column is a document's offset in the global token stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.shards = spark.read.parquet(f"{path}/shards")
        self.tokens = spark.read.parquet(f"{path}/tokens")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. Filters on ``doc_id`` skip row groups and pages.

        To limit memory usage on large reads, run the query inside ``use_small_batches``.
        """
        return self._placed(self.tokens)

    def metadata(self) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``n_tokens`` without reading the ``ids`` column."""
        return self.documents().drop("ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global positions ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``."""
        overlapping_shards = self.shards.where(
            f"shard_start < {stop:d} AND shard_start + n_tokens > {start:d}"
        )
        shard_key = struct("shard", "shard_start")
        first, last = overlapping_shards.agg(F.min(shard_key), F.max(shard_key)).first()
        predicate = lit(False)
        if first is not None and start < stop:
            shard = col("shard")
            predicate = (
                shard.between(first.shard, last.shard)
                & (
                    (shard > first.shard)
                    | (col("local_stop") > start - first.shard_start)
                )
                & (
                    (shard < last.shard)
                    | (col("local_start") < stop - last.shard_start)
                )
            )
        slice_start = greatest("start", lit(start))
        slice_stop = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return self._placed(self.tokens.where(predicate)).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        return tokens_df.join(
            broadcast_if_small(self.shards.select("shard", "shard_start")), "shard"
        ).selectExpr(
            "doc_id",
            "shard_start + local_start AS start",
            "local_stop - local_start AS n_tokens",
            "ids",
        )


def _estimate_shard_count(texts_df: DataFrame) -> int:
    cores = texts_df.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1)
        / SHARD_TEXT_BYTES
        / cores
    )


def _release_memory() -> None:
    """Release unused Python worker memory. Workers are reused, so it would otherwise accumulate across tasks."""
    gc.collect()
    pa.default_memory_pool().release_unused()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: StorageLayout = StorageLayout(),
    shards: int | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
) -> TokenStore:
    """Tokenize each full text, append ``end_id``, and write a new store at ``path`` in ascending document id order.

    Texts are shuffled once into ``shards`` range partitions (by default a multiple of the core count) and encoded
    once. A null or empty text encodes to just ``end_id``. Null document ids sort first. Rows with duplicate ids
    are all kept, ordered by text hash. Other columns are ignored. Empty input produces an empty store. If the
    store already exists, an error is raised and nothing is overwritten.
    """
    encode = make_document_encoder(tokenizer_path, end_id)
    texts_df = docs.select(
        col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(
        shards or _estimate_shard_count(texts_df), *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        position = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in text_chunks([batch["text"]], ENCODING_CHUNK_BYTES):
                ids, offsets = encode(texts)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(texts)],
                        "shard": np.full(
                            len(texts), TaskContext.get().partitionId(), np.int32
                        ),
                        "local_start": position + offsets[:-1],
                        "local_stop": position + offsets[1:],
                        "ids": to_list_array(offsets, ids),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                position = position + len(ids)
        _release_memory()

    schema = f"doc_id {texts_df.dtypes[0][1]}, shard int, local_start bigint, local_stop bigint, ids array<int>"
    with use_small_batches(docs.sparkSession):
        sorted_df.mapInArrow(encode_partition, schema).write.options(
            **layout.writer_options()
        ).parquet(f"{path}/tokens")

    tokens_df = docs.sparkSession.read.schema(schema).parquet(f"{path}/tokens")
    shard_stats = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.max("local_stop").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    write_table(shard_stats.withColumn("shard_start", shard_start), path, "shards")
    return TokenStore(docs.sparkSession, path)


def ids_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of each id list as little-endian uint32 values, to validate a store against its source."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = flat_lists(id_lists)
        values = values.astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return arrow_udf(compute_checksums, "bigint")(ids)
