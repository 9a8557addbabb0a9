"""Exact frequencies, heavy hitters and distinct sets of recorded item streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairsketch.operators import frequency
from fairsketch.operators.ranking import top_k, with_rank
from fairsketch.plans.inputs import (
    read_events,
    feed_counts,
    item_counts,
    drop_null_feeds,
)
from fairsketch.runtime import cached, checkpoint_to_shared_dir, resolve_run_dir
from fairsketch.sources.tables import read_table, write_table


def item_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the exact histogram, sorted by descending frequency, with each item's rank."""
    with cached(item_counts(spark, data_dir)) as counts:
        ranked = with_rank(counts).withColumnRenamed("rank", "freq_rank")
        return write_table(
            frequency.order_by_frequency(ranked),
            resolve_run_dir(spark, "item_frequencies", output_dir),
            "histogram",
        )


def feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item, null and exact distinct counts, max item and max frequency per feed, including the null feed."""
    return frequency.summarize_items(read_events(spark, data_dir), ["feed"])


def kth_frequency(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (1, 10, 100, 1_000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """For each ``k``, return the top-k frequency threshold, how many items meet it, and their share of traffic."""
    return frequency.top_k_thresholds(item_counts(spark, data_dir), ks)


def top_k_heavy_hitters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the exact top ``k`` items per feed, including ties."""
    with cached(feed_counts(spark, data_dir)) as counts:
        heavy_hitters = checkpoint_to_shared_dir(top_k(counts, k, by=["feed"]))
    return heavy_hitters.selectExpr("feed", "item", "freq", "int(rank) AS freq_rank")


def unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day's items that are not in ``item_history``, with their count and first batch ID."""
    counts = frequency.histogram(
        read_events(spark, data_dir), extra=[F.min("batch_id").alias("first_batch_id")]
    )
    return frequency.filter_unseen(counts, read_table(spark, data_dir, "item_history"))


def upsert_item_history(
    spark: SparkSession, data_dir: str, day_no: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Upsert the day's items into a stored copy of ``item_history``, and return it with each row's merge outcome."""
    history = frequency.ItemHistory(
        spark, f"{resolve_run_dir(spark, 'upsert_item_history', output_dir)}/history"
    )
    history.initialize(read_table(spark, data_dir, "item_history"))
    history.upsert(read_events(spark, data_dir), day_no)
    return history.read()


def distinct_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, new and cumulative distinct item counts per batch."""
    return frequency.distinct_growth_by_batch(read_events(spark, data_dir))


def approx_distinct_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per feed, and estimate per-feed and total distinct counts from the sketches alone."""
    hll_sketches = frequency.build_hll_sketches(
        drop_null_feeds(read_events(spark, data_dir)), ["feed"]
    )
    stored = write_table(
        hll_sketches,
        resolve_run_dir(spark, "approx_distinct_items", output_dir),
        "summaries",
    )
    return frequency.estimate_distinct_counts(stored)
