"""Streaming sources for text lines and for replaying a stored table in arrival order."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, least, lit, pmod, xxhash64

from fairsketch.operators.lookup import look_up
from fairsketch.runtime import require_at_least
from fairsketch.sources.files import Folder
from fairsketch.sources.tables import write_table

DELIVERY_ROWS_PER_CORE = 20_000_000


def is_socket(source: str) -> bool:
    return urlsplit(source).scheme == "tcp"


def stream_lines(
    spark: SparkSession, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream with a ``line`` column, read from ``tcp://host:port`` or a directory of text files.

    Socket sources are not replayable, so only file streams can resume after a restart.
    """
    if is_socket(source):
        address = urlsplit(source)
        if not address.hostname or address.port is None:
            raise ValueError(f"a socket source reads tcp://host:port, got {source}")
        stream_df = (
            spark.readStream.format("socket")
            .options(host=address.hostname, port=address.port)
            .load()
        )
    else:
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        stream_df = spark.readStream.options(**options).text(source)
    return stream_df.select(col("value").alias("line"))


class TableReplay:
    """Replays a stored table as a sequence of file streams, in ascending order of a column.

    A table's files are unordered, but some jobs depend on arrival order. The rows are therefore
    range-partitioned into deliveries (batches of similar size) under ``staging_dir``, which takes two scans
    regardless of the number of deliveries. Each has at most roughly ``delivery_rows`` rows, by default scaled
    to the core count, and rows with the same sort key may span several. Iterating yields one stream per
    delivery. A job's checkpoint tracks which ones it has processed, so it can resume on the same directory.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: str,
        staging_dir: str,
        min_deliveries: int = 2,
        delivery_rows: int | None = None,
    ):
        self.table = df
        self.order_by = order_by
        self.min_deliveries = min_deliveries
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        self.delivery_rows = delivery_rows or DELIVERY_ROWS_PER_CORE * num_cores
        require_at_least(
            1, min_deliveries=min_deliveries, delivery_rows=self.delivery_rows
        )
        self.inbox = staging_dir

    def __iter__(self) -> Iterator[DataFrame]:
        spark = self.table.sparkSession
        deliveries_dir = Folder(spark, f"{self.inbox}/deliveries")
        if not deliveries_dir.exists("_SUCCESS"):
            write_table(
                self._numbered().hint("rebalance", "delivery"),
                self.inbox,
                "deliveries",
                ["delivery"],
            )
        for partition in sorted(
            deliveries_dir.names("delivery="),
            key=lambda name: int(name.removeprefix("delivery=")),
        ):
            yield spark.readStream.schema(self.table.schema).parquet(
                f"{deliveries_dir.path}/{partition}/*.parquet"
            )

    def _numbered(self) -> DataFrame:
        """Add the ``delivery`` partition column. The windows run over per-key counts, never the full table."""
        ordered_window = Window.orderBy(self.order_by)
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        even_split_size = ceil(
            F.sum("_rows").over(unbounded_window) / self.min_deliveries
        )
        counts_df = self.table.groupBy(self.order_by).agg(count("*").alias("_rows"))
        ranges_df = counts_df.select(
            "*",
            (F.sum("_rows").over(ordered_window) - col("_rows")).alias("_first"),
            least(even_split_size, lit(self.delivery_rows)).alias("_size"),
        )
        joined_df = look_up(self.table, ranges_df, [self.order_by])
        joined_df = joined_df.withColumn(
            "_place", col("_first") + pmod(xxhash64(*self.table.columns), "_rows")
        )
        return joined_df.select(
            *self.table.columns, expr("_place div _size AS delivery")
        )
