"""Accuracy of sketch estimates against exact counts.

Operators take *counts*, an exact histogram of ``item`` and ``freq``. Heavy hitters come from the
exact counts, ties included, and their errors are averaged without weights. Each evaluation reads the
histogram several times, so it caches the histogram and eagerly materializes its small result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    struct,
    when,
)

from fairsketch.functions.hashing import relative_error, residue_sql
from fairsketch.operators.frequency import drop_null_items
from fairsketch.operators.ranking import rank_distinct_scores, top_k
from fairsketch.operators.sketch_spec import ALL_SKETCH_KINDS, SketchSpec
from fairsketch.operators.sketches import Sketch, build_cells, estimate_by_join
from fairsketch.runtime import cached, checkpoint_to_shared_dir, require_at_least


def with_relative_errors(
    estimates: DataFrame, kinds: Sequence[str] = ALL_SKETCH_KINDS
) -> DataFrame:
    """Add ``cm_error`` and ``cs_error`` to a DataFrame that has ``freq`` and the estimate columns."""
    return estimates.withColumns(
        {f"{kind}_error": relative_error(f"{kind}_estimate", "freq") for kind in kinds}
    )


def mean_error_aggs() -> list[Column]:
    """Return the aggregate expressions for ``avg_cm_error`` and ``avg_cs_error``."""
    return [
        avg(f"{kind}_error").alias(f"avg_{kind}_error") for kind in ALL_SKETCH_KINDS
    ]


def heavy_hitter_errors(counts: DataFrame, sketch: Sketch, k: int) -> DataFrame:
    """Return the top ``k`` items of each sketched group, with ``rank``, estimates and errors."""
    with cached(counts):
        return checkpoint_to_shared_dir(
            with_relative_errors(
                sketch.estimate(top_k(counts, k, by=sketch.by)), sketch.spec.kinds
            )
        )


def compare_specs(
    counts: DataFrame, specs: Sequence[SketchSpec], ks: Sequence[int]
) -> DataFrame:
    """Return the number of heavy hitters and both sketches' mean and max error on them, per ``spec_no`` and ``k``.

    Specs with the same prime are built in one aggregation and queried in one join.
    """
    require_at_least(1, k=min(ks))

    def estimate_for_prime(prime: int) -> DataFrame:
        spec_indices = [i for i, spec in enumerate(specs) if spec.prime == prime]
        prime_specs = [specs[i] for i in spec_indices]
        estimates = estimate_by_join(
            hitters,
            build_cells(counts, prime_specs, ["spec_no"]),
            prime_specs,
            ["spec_no"],
        )
        return estimates.withColumn("spec_no", lit(spec_indices)[col("spec_no")])

    with cached(counts):
        hitters = top_k(counts, max(ks))
        estimates = reduce(
            DataFrame.unionByName,
            map(estimate_for_prime, sorted({spec.prime for spec in specs})),
        )
        max_error_aggs = [
            F.max(f"{kind}_error").alias(f"max_{kind}_error")
            for kind in ALL_SKETCH_KINDS
        ]
        return checkpoint_to_shared_dir(
            with_relative_errors(estimates)
            .withColumn("k", explode(lit(sorted(set(ks)))))
            .where("rank <= k")
            .groupBy("spec_no", "k")
            .agg(count("*").alias("n_hitters"), *mean_error_aggs(), *max_error_aggs)
        )


def error_by_frequency(counts: DataFrame, spec: SketchSpec) -> DataFrame:
    """Aggregate errors over all items by ``band``, the number of decimal digits in the true count."""
    with cached(counts):
        return checkpoint_to_shared_dir(
            with_relative_errors(Sketch.of_counts(counts, spec).estimate(counts))
            .groupBy(length(col("freq").cast("string")).alias("band"))
            .agg(
                count("*").alias("n_items"),
                *mean_error_aggs(),
                expr("count_if(cm_estimate = freq) AS n_cm_exact"),
                expr("count_if(cs_estimate < freq) AS n_cs_under"),
            )
        )


def error_by_threshold(
    items: DataFrame, spec: SketchSpec, percents: Sequence[int], k: int
) -> DataFrame:
    """Return the length, distinct count and errors of the stream prefix at each ``pct`` of the total length.

    A prefix includes whole batches until it reaches that percentage. A single aggregation by item
    computes the counts for all prefixes.
    """
    require_at_least(1, percent=min(percents))
    percents = sorted(set(percents))
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = (
        drop_null_items(items)
        .groupBy("batch_id")
        .agg(count("*").alias("size"))
        .select(
            "batch_id",
            F.sum("size").over(preceding_window).alias("before"),
            expr("sum(size) OVER () AS total"),
        )
    )
    last_batch_ids = batches.selectExpr(
        *(
            f"max(batch_id) FILTER (WHERE 100 * coalesce(before, 0) < {pct} * total)"
            for pct in percents
        )
    ).first()
    aggs = [
        count_if(col("batch_id") <= last).alias(f"at_{pct}")
        for pct, last in zip(percents, last_batch_ids)
    ]
    with cached(drop_null_items(items).groupBy("item").agg(*aggs)) as prefix_counts:
        structs_sql = ", ".join(
            f"struct({pct} AS pct, at_{pct} AS freq)" for pct in percents
        )
        counts = prefix_counts.selectExpr(
            "item", f"inline(array({structs_sql}))"
        ).where("freq > 0")
        sizes = counts.groupBy("pct").agg(
            F.sum("freq").alias("n_processed"), count("*").alias("n_distinct")
        )
        hitters = with_relative_errors(
            Sketch.of_counts(counts, spec, ["pct"]).estimate(
                top_k(counts, k, by=["pct"])
            )
        )
        errors = hitters.groupBy("pct").agg(
            count("*").alias("n_hitters"), *mean_error_aggs()
        )
        return checkpoint_to_shared_dir(sizes.join(errors, "pct"))


def top_k_recall(counts: DataFrame, spec: SketchSpec, ks: Sequence[int]) -> DataFrame:
    """Return precision and recall of the estimated vs. true top k, ties included, per ``sketch`` and ``k``."""
    require_at_least(1, k=min(ks))
    ks = sorted(set(ks))
    score_columns = ["freq", *(f"{kind}_estimate" for kind in spec.kinds)]
    with cached(counts), cached(
        Sketch.of_counts(counts, spec).estimate(counts).select(*score_columns)
    ) as scored:
        ranks = rank_distinct_scores(
            scored.unpivot([], score_columns, "measure", "score"), "score", ["measure"]
        )
        minima = array(*(F.min(when(col("rank") <= k, col("score"))) for k in ks))
        cutoffs = {
            measure: dict(zip(ks, values))
            for measure, values in ranks.groupBy("measure").agg(minima).collect()
        }

        def in_top_k(measure: str, k: int) -> Column:
            return col(measure) >= cutoffs[measure][k] if cutoffs else lit(False)

        overlap_aggs = [
            struct(
                lit(kind).alias("sketch"),
                lit(k).alias("k"),
                count_if(in_top_k("freq", k)).alias("n_true"),
                count_if(in_top_k(f"{kind}_estimate", k)).alias("n_reported"),
                count_if(in_top_k("freq", k) & in_top_k(f"{kind}_estimate", k)).alias(
                    "n_both"
                ),
            )
            for kind in spec.kinds
            for k in ks
        ]
        overlaps = checkpoint_to_shared_dir(
            scored.select(inline(array(*overlap_aggs))).where(col("n_true") > 0)
        )
    return overlaps.selectExpr(
        "*", "n_both / n_reported AS hit_precision", "n_both / n_true AS hit_recall"
    )


def collision_floor(counts: DataFrame, k: int, prime: int) -> DataFrame:
    """Count the other items sharing each heavy hitter's residue modulo ``prime``, which collide at any sketch size."""
    residue = expr(f"int({residue_sql('item', prime)}) AS residue")
    with cached(counts):
        classes = counts.groupBy(residue).agg(
            count("*").alias("class_size"), F.sum("freq").alias("class_freq")
        )
        hitters = checkpoint_to_shared_dir(
            top_k(counts, k).select("item", "freq", residue).join(classes, "residue")
        )
    return hitters.selectExpr(
        "item",
        "freq",
        "residue",
        "class_size - 1 AS n_colliding",
        "class_freq - freq AS colliding_freq",
        "(class_freq - freq) / freq AS error_floor",
    )
