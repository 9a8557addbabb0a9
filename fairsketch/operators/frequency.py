"""Exact counts and distinct sets of 64-bit items.

Operators take *items*: rows with an ``item`` column, one per occurrence. Null items are skipped.
Every operator starts with a map-side aggregation, so a hot key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from fairsketch.operators.ranking import rank_distinct_scores
from fairsketch.runtime import require_at_least
from fairsketch.sources.versions import VersionedTable

# 2**14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def drop_null_items(items: DataFrame) -> DataFrame:
    """Drop rows whose ``item`` is null."""
    return items.where("item IS NOT NULL")


def histogram(
    items: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return one row per item with its exact ``freq`` and any ``extra`` aggregates. Supports streaming input."""
    return (
        drop_null_items(items)
        .groupBy(*by, "item")
        .agg(count("*").alias("freq"), *extra)
    )


def order_by_frequency(counts: DataFrame) -> DataFrame:
    """Order by descending count. Breaking ties by item spreads the long tail of rare items across tasks."""
    return counts.orderBy(desc("freq"), "item")


def distinct_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate the non-null items within each ``by`` group."""
    return drop_null_items(items).select(*by, "item").dropDuplicates()


def union_seen_items(seen: DataFrame, items: DataFrame) -> DataFrame:
    """Return the deduplicated union of the seen items and the incoming items."""
    return distinct_items(seen.select("item").unionByName(items.select("item")))


def filter_unseen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the rows whose item is not in ``seen``. Callers should aggregate by item first to avoid join skew."""
    return df.join(seen.select("item"), "item", "left_anti")


def summarize_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_items``, ``n_unreadable``, exact ``n_distinct``, ``largest_item`` and ``top_freq``."""
    return summarize_counts(
        items.groupBy(*by, "item").agg(count("*").alias("freq")), by
    )


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the same statistics as ``summarize_items`` from pre-aggregated counts."""
    return counts.groupBy(*by).agg(
        expr("coalesce(sum(freq) FILTER (WHERE item IS NOT NULL), 0) AS n_items"),
        expr("coalesce(sum(freq) FILTER (WHERE item IS NULL), 0) AS n_unreadable"),
        expr("count(item) AS n_distinct"),
        expr("max(item) AS largest_item"),
        expr("max(freq) FILTER (WHERE item IS NOT NULL) AS top_freq"),
    )


def top_k_thresholds(counts: DataFrame, ks: Sequence[int]) -> DataFrame:
    """For each ``k``, return the k-th highest count as ``kth_freq``, or the lowest count if there are fewer items.

    ``n_hitters`` is the number of items with at least that count, and ``coverage`` is their share of all occurrences.
    The cost does not depend on ``k``.
    """
    require_at_least(1, k=min(ks))
    in_top_k = col("rank") <= col("k")
    occurrences = col("freq") * col("n_tied")
    return (
        rank_distinct_scores(counts)
        .withColumn("k", explode(lit(sorted(set(ks)))))
        .groupBy("k")
        .agg(
            F.min(when(in_top_k, col("freq"))).alias("kth_freq"),
            F.sum(when(in_top_k, col("n_tied"))).alias("n_hitters"),
            (F.sum(when(in_top_k, occurrences)) / F.sum(occurrences)).alias("coverage"),
        )
    )


def distinct_growth_by_batch(items: DataFrame) -> DataFrame:
    """Per ``batch_id``, compute the size, distinct and new item counts, and cumulative distinct count and maximum.

    An item is new in the earliest batch that contains it. The input is scanned once, and each window
    partition has at most one row per batch, regardless of item frequency.
    """
    is_new = col("batch_id") == F.min("batch_id").over(Window.partitionBy("item"))
    batch_stats = (
        histogram(items, ["batch_id"])
        .withColumn("new", is_new)
        .groupBy("batch_id")
        .agg(
            F.sum("freq").alias("batch_size"),
            count("*").alias("n_distinct"),
            count_if("new").alias("n_new"),
            F.max("item").alias("largest_item"),
        )
    )
    cumulative_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return batch_stats.select(
        "batch_id",
        "batch_size",
        "n_distinct",
        "n_new",
        F.sum("n_new").over(cumulative_window).alias("n_seen"),
        F.max("largest_item").over(cumulative_window).alias("largest_item"),
    )


def build_hll_sketches(items: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, compute the exact ``n_items`` and a mergeable, bounded-size HyperLogLog sketch in ``summary``."""
    sketch = hll_sketch_agg("item", HLL_LG_CONFIG_K)
    return (
        drop_null_items(items)
        .groupBy(*by)
        .agg(count("*").alias("n_items"), sketch.alias("summary"))
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Replace each ``summary`` with its ``distinct_estimate`` and the ``union_estimate`` across all sketches."""
    union_estimate = sketches.agg(
        hll_sketch_estimate(hll_union_agg("summary"))
    ).scalar()
    estimates = {
        "distinct_estimate": hll_sketch_estimate("summary"),
        "union_estimate": union_estimate,
    }
    return sketches.withColumns(estimates).drop("summary")


class ItemHistory:
    """A persisted item histogram, updated by numbered daily upserts, that also serves as the set of seen items.

    ``outcome`` records the effect of the latest upsert on each row: inserted, updated or unchanged.
    """

    SCHEMA = "item bigint, freq bigint, last_seen timestamp_ntz, outcome string"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, self.SCHEMA)

    def initialize(self, history: DataFrame) -> None:
        """Seed the table with ``history`` as day 0, unless it is already initialized."""
        if self.table.latest() is None:
            self.table.write(history.withColumn("outcome", lit("unchanged")), 0)

    def upsert(self, items: DataFrame, day_no: int) -> None:
        """Upsert one day's item counts and latest ``sent_at``. Days that were already applied are skipped."""
        require_at_least(1, day_no=day_no)
        if not self.table.is_next(day_no):
            return
        daily_counts = histogram(items, extra=[F.max("sent_at").alias("last_seen")])
        merged = (
            self.read()
            .alias("stored")
            .join(daily_counts.alias("day"), "item", "full")
            .selectExpr(
                "item",
                "coalesce(stored.freq, 0) + coalesce(day.freq, 0) AS freq",
                "greatest(stored.last_seen, day.last_seen) AS last_seen",
                "CASE WHEN stored.freq IS NULL THEN 'inserted' WHEN day.freq IS NULL THEN 'unchanged'"
                " ELSE 'updated' END AS outcome",
            )
        )
        self.table.write(merged, day_no)

    def read(self) -> DataFrame:
        return self.table.snapshot()
