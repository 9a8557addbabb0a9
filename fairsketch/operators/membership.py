"""A blocked Bloom filter stored as a table, for approximate membership tests using a few bits per item.

An item sets one bit in each word of one block. The filter is built with an aggregation and queried with a
join on the block number, so it can be far larger than a single machine's memory.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr

from fairsketch.operators.frequency import drop_null_items
from fairsketch.operators.lookup import look_up
from fairsketch.runtime import require_at_least
from fairsketch.sources.files import Folder
from fairsketch.sources.tables import write_table

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)
SHAPE_FILE = "_shape.json"

# Extra blocks greatly reduce the false positive rate for small sets.
EXTRA_BLOCKS = 32

# SQL for an item's bit mask in each word. Each mask uses a different six bits of the same hash.
BIT_MASK_EXPRS = [
    f"shiftleft(1L, int(shiftright(xxhash64(bigint(item), 1), {6 * n}) & 63))"
    for n in range(len(WORD_COLUMNS))
]


def _with_block_no(df: DataFrame, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*", f"pmod(xxhash64(bigint(item)), {n_blocks:d}L) AS block_no"
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``n_blocks`` blocks. ``blocks`` holds the ``block_no`` and words of each non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of_items(cls, items: DataFrame, bits_per_item: int = 15) -> BlockedBloomFilter:
        """Build a filter sized by approximate distinct count. At 15 bits, the false positive rate is about 1 in 800."""
        require_at_least(1, bits_per_item=bits_per_item)
        items = drop_null_items(items).select("item")
        approx_distinct = items.agg(approx_count_distinct("item", 0.01)).first()[0]
        n_blocks = approx_distinct * bits_per_item // BLOCK_BITS + EXTRA_BLOCKS
        word_aggs = [
            expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(WORD_COLUMNS, BIT_MASK_EXPRS)
        ]
        return cls(
            _with_block_no(items, n_blocks).groupBy("block_no").agg(*word_aggs),
            n_blocks,
        )

    @property
    def bits(self) -> int:
        return self.n_blocks * BLOCK_BITS

    def ask(self, queries: DataFrame) -> DataFrame:
        """Add ``maybe_seen`` for each row's ``item``. It is always true for seen items, and null for null items."""
        all_bits_set = " AND ".join(
            f"{word} & {mask} != 0" for word, mask in zip(WORD_COLUMNS, BIT_MASK_EXPRS)
        )
        joined = look_up(
            _with_block_no(queries, self.n_blocks), self.blocks, ["block_no"], "left"
        )
        maybe_seen = expr(f"if(item IS NULL, NULL, coalesce({all_bits_set}, false))")
        return joined.select(*queries.columns, maybe_seen.alias("maybe_seen"))

    def save(self, folder: str) -> None:
        """Write the blocks to the table ``<folder>/seen_filter``, with ``n_blocks`` in a JSON sidecar file."""
        write_table(self.blocks, folder, "seen_filter")
        table_dir = Folder(self.blocks.sparkSession, f"{folder}/seen_filter")
        table_dir.create_text(SHAPE_FILE, json.dumps({"n_blocks": self.n_blocks}))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BlockedBloomFilter:
        table_dir = Folder(spark, f"{folder}/seen_filter")
        return cls(
            spark.read.parquet(table_dir.path),
            **json.loads(table_dir.read_text(SHAPE_FILE)),
        )
