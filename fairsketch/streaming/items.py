"""Streaming jobs for items: ingestion, batch statistics, exact counts, deduplication and frequent items."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, expr, inline

from fairsketch.operators.frequency import histogram, drop_null_items
from fairsketch.operators.ranking import top_k
from fairsketch.runtime import cached, require_at_least
from fairsketch.sources.lines import filter_accepted, parse_items, filter_rejected
from fairsketch.sources.versions import UpsertTable, VersionedTable
from fairsketch.streaming.job import StreamJob


def key_schema(by: Sequence[str]) -> str:
    """Return a DDL schema prefix that declares the grouping keys ``by`` as string columns."""
    return "".join(f"{name} string, " for name in by)


class ItemIngestionJob(StreamJob):
    """Ingests a stream of ``line_id``, ``batch_id`` and ``line`` as typed items, quarantining invalid lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        id_schema = "line_id bigint, batch_id bigint"
        self.items = VersionedTable(spark, f"{path}/items", f"{id_schema}, item bigint")
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", f"{id_schema}, line string, reason string"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_items(stream_df.select("line_id", "batch_id", "line"))

    def commit(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            self.items.write(filter_accepted(batch_df), version)
            self.quarantine.write(filter_rejected(batch_df), version)

    def result(self) -> DataFrame:
        """Return every ingested line, with either its parsed ``item`` or its raw ``line`` and a rejection ``reason``."""
        return (
            self.items.log()
            .unionByName(self.quarantine.log(), allowMissingColumns=True)
            .drop("version")
        )


class BatchStatsJob(StreamJob):
    """Tracks the timestamp and size of each batch in a stream of ``batch_id``, ``batch_time`` and ``line``."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "batch_id bigint, batch_time timestamp_ntz, n_lines bigint, batch_size bigint"
        self.ledger = UpsertTable(spark, f"{path}/ledger", schema, ["batch_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_items(stream_df)
            .groupBy("batch_id")
            .agg(
                F.min("batch_time").alias("batch_time"),
                count("*").alias("n_lines"),
                count("item").alias("batch_size"),
            )
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.ledger.upsert(batch_df, version)

    def result(self) -> DataFrame:
        """Return batch statistics with a cumulative ``stream_length``, computed on read because late data changes it."""
        return self.ledger.read().withColumn(
            "stream_length", F.sum("batch_size").over(Window.orderBy("batch_id"))
        )


class RunningHistogram(StreamJob):
    """Maintains an exact count per item. Each micro-batch upserts only the counts that changed."""

    output_mode = "update"
    unbounded_state = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = UpsertTable(
            spark, f"{path}/counts", "item bigint, freq bigint", ["item"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return histogram(stream_df)

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.counts.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self.counts.read()


class ItemDeduplicationJob(StreamJob):
    """Deduplicates items per ``by`` key, appending each to a table when first seen. State never expires.

    Streaming ``dropDuplicates`` has no map-side combine and would send every occurrence of a hot
    key to one task, so this job uses an aggregation instead. It tracks the timestamps of the first
    and latest micro-batch containing each item, which are equal if and only if the item is new.
    """

    output_mode = "update"
    unbounded_state = True

    def __init__(self, spark: SparkSession, path: str, by: Sequence[str] = ()):
        super().__init__(spark, path)
        self.by = by
        self.seen = VersionedTable(
            spark, f"{path}/seen", f"{key_schema(by)}item bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = drop_null_items(stream_df).withColumn(
            "micro_batch_time", current_timestamp()
        )
        return timestamped_df.groupBy(*self.by, "item").agg(
            expr("min(micro_batch_time) = max(micro_batch_time) AS is_new")
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        self.seen.write(batch_df.where("is_new"), version)

    def result(self) -> DataFrame:
        return self.seen.log().drop("version")


class FrequentItems(StreamJob):
    """Finds items whose relative frequency in a stream is at least ``support``, in a single pass.

    The state is one mergeable Misra-Gries sketch whose size depends only on ``support``.
    Estimates are accurate to within ``support / 2`` times the stream length, and items whose count is
    below that bound are never reported.
    """

    output_mode = "complete"

    # With m counters, the error is at most 3.5 / m of the stream length. This value keeps it below support / 4.
    COUNTERS_PER_FREQUENT_ITEM = 16

    def __init__(self, spark: SparkSession, path: str, support: float):
        super().__init__(spark, path)
        if not 0 < support <= 1:
            raise ValueError(f"support must be above 0 and at most 1, got {support}")
        self.pin(support=support)
        self.support = support
        self.frequent = VersionedTable(
            spark, f"{path}/frequent", "item bigint, estimate bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        max_frequent_items = math.ceil(1 / self.support)
        sketch_expr = f"approx_top_k(item, {2 * max_frequent_items}, {self.COUNTERS_PER_FREQUENT_ITEM * max_frequent_items})"
        return drop_null_items(stream_df).selectExpr(
            "count(1) AS length", f"{sketch_expr} AS candidates"
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        candidates_df = batch_df.select(
            "length", inline("candidates").alias("item", "estimate")
        )
        self.frequent.write(
            candidates_df.where(col("estimate") >= 0.75 * self.support * col("length")),
            version,
        )

    def result(self) -> DataFrame:
        return self.frequent.snapshot()


class HourlyTopKItems(StreamJob):
    """Maintains the exact top ``k`` items for each hour of ``sent_at``, including ties.

    There is no watermark, so late events always update the results for their hour.
    """

    output_mode = "update"
    unbounded_state = True

    def __init__(self, spark: SparkSession, path: str, k: int):
        super().__init__(spark, path)
        require_at_least(1, k=k)
        self.pin(k=k)
        self.k = k
        schema = "hour_start timestamp_ntz, item bigint, freq bigint"
        self.changes = VersionedTable(spark, f"{path}/changed_counts", schema)
        self.hitters = VersionedTable(
            spark, f"{path}/hitters", f"{schema}, rank bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Avoid date_trunc: it converts through the session time zone, where DST transitions skip some hours.
        hour_start = expr(
            "timestampadd(HOUR, hour(sent_at), CAST(to_date(sent_at) AS timestamp_ntz))"
        )
        return histogram(
            stream_df.where(col("sent_at").isNotNull()).withColumn(
                "hour_start", hour_start
            ),
            ["hour_start"],
        )

    def commit(self, batch_df: DataFrame, version: int) -> None:
        # Counts only increase, so a top-k item was either already in the top k or updated in this micro-batch.
        self.changes.write(batch_df, version)
        changed_df = self.changes.read(version)
        unchanged_df = self.hitters.snapshot(before=version).join(
            changed_df, ["hour_start", "item"], "left_anti"
        )
        self.hitters.write(
            top_k(
                changed_df.unionByName(unchanged_df.drop("rank")),
                self.k,
                by=["hour_start"],
            ),
            version,
        )

    def result(self) -> DataFrame:
        return self.hitters.snapshot()
