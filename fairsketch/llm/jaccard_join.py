"""An exact Jaccard self-join of distinct sets that finds connected components without enumerating all similar pairs.

1. PartEnum signatures place similar sets in a common bucket. Each set is assigned only to the buckets of its rarest
   signatures, as many as exactness requires, so a passage shared by many texts does not cause bucket skew.
2. Each set is verified against the most central set in one of its buckets, its *pivot*. This connects
   a cluster of near-duplicates with one comparison per member, regardless of cluster size.
3. Sets that share a bucket but are still in different components are compared in tiles of bounded size,
   so no connection is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    element_at,
    lit,
    log,
    row_number,
    size,
    struct,
)

from fairsketch.llm.arrays import flat_lists, lengths_to_offsets, iter_row_chunks
from fairsketch.llm.components import connected_components
from fairsketch.llm.frames import CheckpointScope, broadcast_if_small
from fairsketch.llm.partenum import PartEnum
from fairsketch.llm.set_tiles import find_cross_label_edges, count_cross_label_matches

SIGNATURE_CHUNK_SIZE = 2**17

# Maximum pivot rounds. If the sets that fail to match a pivot exceed one tile, they retry with their most central member.
PIVOT_ROUNDS = 3


def _compute_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_chunks(
                lengths_to_offsets(batch["elements"].value_lengths().to_numpy()),
                SIGNATURE_CHUNK_SIZE,
            ):
                elements, offsets = flat_lists(batch["elements"][rows])
                columns = scheme.sign(elements.view(np.uint64), offsets)
                yield pa.record_batch(
                    {"node": batch["node"][rows].take(columns.pop("row")), **columns}
                )

    schema = "node bigint, band bigint, spare bigint, group bigint, signature bigint"
    return sets.select("node", "elements").mapInArrow(generate_signatures, schema)


def _build_buckets(
    sets: DataFrame, scheme: PartEnum, scratch: CheckpointScope
) -> DataFrame:
    """Return (``signature``, ``node``, ``centrality``) rows such that any two similar sets share a signature.

    Consider the rarest signature that two similar sets share. Every rarer signature of either set must mismatch,
    which requires a minimum number of differing elements. A set therefore keeps a signature only if the cost of
    mismatching all its rarer ones fits within the allowed set difference.
    """
    signatures = _compute_signatures(sets, scheme)
    signature_counts = scratch.store(
        signatures.groupBy("signature").count().where("count > 1"), "holders"
    )
    set_window = Window.partitionBy("node", "band")
    frequency_desc = [desc("count"), "signature"]
    rank_in_group = row_number().over(
        Window.partitionBy("node", "band", "group").orderBy(*frequency_desc)
    )
    marginal_costs = lit(np.diff(scheme.spoiling_costs())[::-1].tolist())
    shared_signatures = signatures.join(signature_counts, "signature").repartition(
        "node", "band"
    )
    ranked = shared_signatures.withColumn(
        "cost", element_at(marginal_costs, rank_in_group)
    ).select(
        "*",
        F.sum("cost")
        .over(
            set_window.orderBy(*frequency_desc).rowsBetween(
                Window.unboundedPreceding, 0
            )
        )
        .alias("spent"),
        # A set is central if many others share its signatures. Normalize so that scores are comparable across bands.
        (F.sum(log("count")).over(set_window) / F.pow(2, "band"))
        .cast("float")
        .alias("centrality"),
    )
    return scratch.store(
        ranked.where("spent >= spare").select("signature", "node", "centrality"),
        "buckets",
    )


def _most_central_node() -> Column:
    return F.max(struct("centrality", "node"))["node"]


def _assign_pivots(buckets: DataFrame, scratch: CheckpointScope) -> DataFrame:
    """Return one row per ``node`` and distinct ``pivot`` of its buckets. Similar sets share at least one pivot."""
    pivots = buckets.groupBy("signature").agg(
        _most_central_node().alias("pivot"), count("*").alias("members")
    )
    buckets_with_pivot = buckets.join(
        scratch.store(pivots.where("members > 1"), "pivots"), "signature"
    )
    node_pivots = buckets_with_pivot.groupBy("node", "pivot").agg(
        F.max("centrality").alias("centrality"), count("*").alias("buckets")
    )
    return scratch.store(node_pivots, "meetings")


def _find_pivot_edges(
    sets: DataFrame,
    node_pivots: DataFrame,
    percent: int,
    tile_elements: int,
    scratch: CheckpointScope,
) -> DataFrame:
    """Return verified edges from sets to pivots, starting with each set's most frequent pivot."""
    pairs = node_pivots.groupBy("node").agg(
        F.max(struct("buckets", "pivot", "centrality")).alias("best")
    )
    pairs = pairs.select("node", "best.pivot", "best.centrality")
    node_sets = sets.select("node", "elements")
    pivot_sets = sets.selectExpr("node AS pivot", "elements AS theirs")
    intersection_size = size(array_intersect("elements", "theirs")).cast("bigint")
    is_similar = (100 + percent) * intersection_size >= percent * (
        size("elements").cast("bigint") + size("theirs")
    )
    edges = []
    for _ in range(PIVOT_ROUNDS):
        compared = (
            pairs.where("node != pivot")
            .join(node_sets, "node")
            .join(pivot_sets, "pivot")
        )
        compared = compared.select(
            *pairs.columns, size("elements").alias("size"), is_similar.alias("similar")
        )
        compared = scratch.store(compared, "compared")
        edges.append(compared.where("similar").selectExpr("node", "pivot AS root"))
        unmatched = compared.where("NOT similar")
        retry_groups = unmatched.groupBy("pivot").agg(
            _most_central_node().alias("next"), F.sum("size").alias("load")
        )
        retry_groups = retry_groups.where(col("load") > tile_elements)
        if not retry_groups.count():
            break
        retry_groups = broadcast_if_small(scratch.store(retry_groups, "crowds"))
        pairs = unmatched.join(retry_groups, "pivot").selectExpr(
            "node", "next AS pivot", "centrality"
        )
    return reduce(DataFrame.union, edges)


def _with_component_label(
    df: DataFrame, components: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    labels = components.select(
        col("node").alias(node_col), col("root").alias(label_col)
    )
    return df.join(labels, node_col, "left").withColumn(
        label_col, coalesce(label_col, node_col)
    )


def _find_cross_component_edges(
    sets: DataFrame,
    node_pivots: DataFrame,
    components: DataFrame,
    percent: int,
    tile_elements: int,
    scratch: CheckpointScope,
) -> DataFrame:
    """Return edges between ``components`` that contain similar sets.

    The sets assigned to any pivot of a component form its candidate group (the ``circle`` column). Two similar sets
    share a group, and if they are not yet connected, at least one of them is outside that component. It is therefore
    enough to compare each group's ``outside`` members with all of its members.
    """
    components = broadcast_if_small(components)
    members = _with_component_label(
        _with_component_label(node_pivots, components, "pivot", "circle"),
        components,
        "node",
        "label",
    )
    members = (
        members.select("circle", "node", "label")
        .distinct()
        .join(sets.select("node", "size"), "node")
    )
    members = scratch.store(
        members.withColumn("outside", col("label") != col("circle")), "circles"
    )
    return find_cross_label_edges(members, sets, percent, tile_elements, scratch)


def find_similarity_components(
    sets: DataFrame, scheme: PartEnum, tile_elements: int, scratch: CheckpointScope
) -> DataFrame:
    """Add a ``root`` column with the representative node of each set's connected component.

    ``sets`` must be a materialized table of distinct sets with a unique ``node``, at least one hash in ``elements``,
    the element count in ``size``, and the number of documents the set represents in ``copies``.
    """
    node_pivots = _assign_pivots(_build_buckets(sets, scheme, scratch), scratch)
    components = connected_components(
        _find_pivot_edges(sets, node_pivots, scheme.percent, tile_elements, scratch),
        scratch,
    )
    cross_edges = _find_cross_component_edges(
        sets, node_pivots, components, scheme.percent, tile_elements, scratch
    )
    merged_components = broadcast_if_small(connected_components(cross_edges, scratch))
    return _with_component_label(
        _with_component_label(sets, broadcast_if_small(components), "node", "label"),
        merged_components,
        "label",
        "root",
    ).drop("label")


def count_similar_documents(
    labeled_sets: DataFrame, percent: int, tile_elements: int, scratch: CheckpointScope
) -> DataFrame:
    """Add ``partners``, the number of documents in all other similar sets. The cost is quadratic in component size."""
    non_singleton_roots = scratch.store(
        labeled_sets.groupBy("root").count().where("count > 1").select("root"), "shared"
    )
    members = labeled_sets.join(broadcast_if_small(non_singleton_roots), "root")
    members = members.selectExpr(
        "root AS circle", "node", "size", "node AS label", "true AS outside"
    )
    counts = count_cross_label_matches(
        members, labeled_sets, percent, tile_elements, scratch
    ).withColumnRenamed("label", "node")
    return labeled_sets.join(counts, "node", "left").fillna({"partners": 0})
