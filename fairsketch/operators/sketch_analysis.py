"""Queries that rely on sketch linearity: frequency changes, inner products and point-in-time estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    when,
)

from fairsketch.operators.frequency import drop_null_items
from fairsketch.operators.lookup import look_up
from fairsketch.operators.ranking import top_k
from fairsketch.operators.sketch_spec import SketchSpec
from fairsketch.operators.sketches import (
    CELL_KEY_COLUMNS,
    Sketch,
    explode_to_cells,
    with_residue,
)
from fairsketch.runtime import cached, checkpoint_to_shared_dir

END_OF_STREAM = 2**63 - 1
MAX_PAIRED_STREAMS = 1000


def top_k_frequency_changes(
    items: DataFrame, is_later_period: Column, spec: SketchSpec, k: int
) -> DataFrame:
    """Return the top ``k`` items, ties included, by absolute Count Sketch frequency change between two periods.

    Weighting occurrences +1 in the later period and -1 in the earlier one gives the difference of the
    two periods' sketches in one pass. Rows where ``is_later_period`` is null are excluded.
    """
    changes = (
        drop_null_items(items)
        .where(is_later_period.isNotNull())
        .groupBy("item")
        .agg(F.sum(when(is_later_period, 1).otherwise(-1)).alias("freq"))
    )
    with cached(changes):
        estimates = (
            Sketch.of_counts(changes, spec)
            .estimate(changes)
            .withColumn("size", F.abs("cs_estimate"))
        )
        top_changes = checkpoint_to_shared_dir(top_k(estimates, k, "size"))
    return top_changes.selectExpr(
        "item", "cs_estimate AS est_change", "freq AS true_change"
    )


def estimate_join_sizes(
    counts: DataFrame, key: str, spec: SketchSpec, max_streams: int = MAX_PAIRED_STREAMS
) -> DataFrame:
    """Return the exact and estimated size of the join on item for every pair of streams, including self-joins.

    ``counts`` holds one histogram per ``key``. The result has one row per pair of streams, so more than
    ``max_streams`` streams raise an error. The joins are keyed on item or cell, and each join key has at
    most one row per stream, so frequent items cause no skew. Sizes are ``decimal(38,0)``, which holds the
    square of any 64-bit count.
    """
    left_key, right_key = f"{key}_1", f"{key}_2"

    def inner_products(
        df: DataFrame,
        join_keys: list[str],
        group_keys: list[str],
        value_columns: list[str],
    ) -> DataFrame:
        return (
            df.alias("l")
            .join(df.alias("r"), join_keys)
            .where(f"l.{key} <= r.{key}")
            .groupBy(
                col(f"l.{key}").alias(left_key),
                col(f"r.{key}").alias(right_key),
                *group_keys,
            )
            .agg(
                *(
                    expr(f"sum(CAST(l.{name} AS decimal(38,0)) * r.{name}) AS {name}")
                    for name in value_columns
                )
            )
        )

    with cached(counts):
        sketch = Sketch.of_counts(counts, spec, [key])
        cells = checkpoint_to_shared_dir(sketch.cells)
        if cells.select(key).distinct().count() > max_streams:
            raise ValueError(
                f"more than {max_streams} streams are too many to list all their pairs"
            )
        # Add a zero-valued sentinel cell to every stream so that pairs with no cell in common yield 0.
        sentinel_values = {"bucket": lit(-1), **dict.fromkeys(sketch.counters, lit(0))}
        sentinels = cells.select(key, "row_idx").distinct().withColumns(sentinel_values)
        row_products = inner_products(
            cells.unionByName(sentinels),
            list(CELL_KEY_COLUMNS),
            ["row_idx"],
            sketch.counters,
        )
        estimates = row_products.groupBy(left_key, right_key).agg(
            F.min("cm_counter").alias("cm_estimate"),
            sort_array(collect_list("cs_counter"))[spec.depth // 2].alias(
                "cs_estimate"
            ),
        )
        sizes = checkpoint_to_shared_dir(
            estimates.join(
                inner_products(counts, ["item"], [], ["freq"]),
                [left_key, right_key],
                "left",
            )
        )
    return sizes.selectExpr(
        left_key,
        right_key,
        "coalesce(freq, 0) AS exact_size",
        "cm_estimate",
        "cs_estimate",
    )


def count_min_as_of(items: DataFrame, probes: DataFrame, spec: SketchSpec) -> DataFrame:
    """Add the Count-Min ``estimate`` of each probe's ``item`` as of its ``batch_id``, inclusive.

    A null ``batch_id`` covers the whole stream. Queries and per-batch increments share a running sum
    partitioned by cell. Both are pre-aggregated, so a hot item does not skew the window partitions.
    Duplicate queries are evaluated only once.
    """
    queries = with_residue(probes, spec).withColumn(
        "as_of", coalesce("batch_id", lit(END_OF_STREAM))
    )
    estimates = checkpoint_to_shared_dir(estimate_residues_as_of(items, queries, spec))
    return look_up(queries, estimates, ["residue", "as_of"], "left").select(
        *probes.columns, "estimate"
    )


def estimate_residues_as_of(
    items: DataFrame, queries: DataFrame, spec: SketchSpec
) -> DataFrame:
    """Return the Count-Min ``estimate`` for each distinct ``residue`` and ``as_of`` (the last batch to include)."""
    increments = Sketch.of_items(items, spec, ["batch_id"]).cells.withColumnRenamed(
        "batch_id", "as_of"
    )
    query_keys = ["residue", "as_of"]
    query_cells = explode_to_cells(
        queries.select(*query_keys).dropna().distinct(), [spec]
    ).where(col("cm_step") == 1)
    cumulative_window = (
        Window.partitionBy(*CELL_KEY_COLUMNS)
        .orderBy("as_of")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        query_cells.select(*CELL_KEY_COLUMNS, *query_keys)
        .unionByName(increments, allowMissingColumns=True)
        .withColumn(
            "reading", coalesce(F.sum("cm_counter").over(cumulative_window), lit(0))
        )
        .where(col("residue").isNotNull())
        .groupBy(*query_keys)
        .agg(F.min("reading").alias("estimate"))
    )
