"""Set similarity joins within groups of any size, using bounded-size tiles. Pairs are never materialized as rows.

Members have the columns ``circle`` (the group key), ``node``, ``size``, ``label`` and ``outside``.
Each member flagged ``outside`` is a probe: it is compared with all members of its group that have a different label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, when

from fairsketch.llm.arrays import (
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from fairsketch.llm.frames import CheckpointScope, broadcast_if_small

# Replicate each member across one column of its group's tile grid. Probes are also replicated across one row.
TILE_ASSIGNMENTS_SQL = """concat(
    transform(sequence(0L, rows - 1), r -> struct(r AS r, pmod(xxhash64(node), columns) AS c, false AS probes)),
    if(NOT outside, array(), transform(
        sequence(0L, columns - 1), c -> struct(pmod(xxhash64(node), rows) AS r, c AS c, true AS probes))))"""


def _compute_grid_sizes(members: DataFrame, tile_elements: int) -> DataFrame:
    num_rows = ceil(F.sum(when(col("outside"), col("size"))) / tile_elements)
    return members.groupBy("circle").agg(
        num_rows.alias("rows"), ceil(F.sum("size") / tile_elements).alias("columns")
    )


def _prune_candidates(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Keep members that share enough elements with other labels to match at least their group's smallest candidate."""
    exploded = members.join(sets.select("node", "elements"), "node").withColumn(
        "element", explode("elements")
    )
    element_flags = exploded.groupBy("circle", "element").agg(
        (F.min("label") < F.max("label")).alias("bridges")
    )
    overlaps = exploded.join(
        checkpoints.store(element_flags.where("bridges"), "bridges"),
        ["circle", "element"],
    )
    overlaps = checkpoints.store(
        overlaps.groupBy(*members.columns)
        .count()
        .where(f"100 * count >= {threshold_pct} * size"),
        "useful",
    )
    min_sizes = checkpoints.store(
        overlaps.groupBy("circle").agg(F.min("size").alias("smallest")), "smallest"
    )
    candidates = overlaps.join(broadcast_if_small(min_sizes), "circle")
    return candidates.where(
        f"{100 + threshold_pct} * count >= {threshold_pct} * (size + smallest)"
    ).select(*members.columns)


def _group_by_tile(
    members: DataFrame,
    sets: DataFrame,
    tile_elements: int,
    checkpoints: CheckpointScope,
) -> GroupedData:
    grids = checkpoints.store(
        _compute_grid_sizes(members, tile_elements).where("rows > 0"), "grids"
    )
    joined = members.join(broadcast_if_small(grids), "circle").join(
        sets.drop("size"), "node"
    )
    return joined.selectExpr(
        "circle", "label", "copies", "elements", f"inline({TILE_ASSIGNMENTS_SQL})"
    ).groupBy("circle", "r", "c")


def _iter_tile_matches(
    tile: pa.Table, labels: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the rows of other labels that meet the Jaccard similarity threshold.

    The caller may merge ``labels`` in place during iteration.
    """
    elements, offsets = flat_lists(tile["elements"])
    sizes = np.diff(offsets)
    is_probe = tile["probes"].to_numpy()
    unique_elements, codes = np.unique(elements, return_inverse=True)

    # Only elements shared by two or more labels can contribute to a match. Prune sets with too few of them.
    element_labels = np.repeat(labels, sizes)
    reference_label = np.empty(len(unique_elements), np.int64)
    is_shared = np.zeros(len(unique_elements), bool)
    reference_label[codes] = element_labels
    is_shared[codes[reference_label[codes] != element_labels]] = True
    shared_counts = row_sums(is_shared[codes], offsets, np.int64)
    codes = codes[is_shared[codes]]
    offsets = lengths_to_offsets(shared_counts)
    is_candidate = 100 * shared_counts >= threshold_pct * sizes

    build_rows = np.flatnonzero(is_candidate & ~is_probe)
    in_probe_set = np.zeros(len(unique_elements), bool)
    for row in np.flatnonzero(is_candidate & is_probe):
        min_overlap = -(
            -threshold_pct * (sizes[row] + sizes[build_rows]) // (100 + threshold_pct)
        )
        can_match = (labels[build_rows] != labels[row]) & (
            np.minimum(shared_counts[build_rows], shared_counts[row]) >= min_overlap
        )
        candidates = build_rows[can_match]
        probe_codes = codes[offsets[row] : offsets[row + 1]]
        in_probe_set[probe_codes] = True
        hits = in_probe_set[
            codes[concat_ranges(offsets[candidates], shared_counts[candidates])]
        ]
        in_probe_set[probe_codes] = False
        is_match = (
            row_sums(hits, lengths_to_offsets(shared_counts[candidates]), np.int64)
            >= min_overlap[can_match]
        )
        if is_match.any():
            yield row, candidates[is_match]


def find_cross_label_edges(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    tile_elements: int,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """Return ``node``-``root`` edges that form, per tile, a spanning forest of the labels connected by similar sets.

    Groups whose probes span multiple tile rows are first pruned by overlap count, at a cost linear in group size.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy().copy()
        edges = []
        for row, matches in _iter_tile_matches(tile, labels, threshold_pct):
            matched_labels = np.unique(labels[matches])
            edges += [(labels[row], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels) | (labels == labels[row])] = (
                matched_labels[0]
            )
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )

    large_groups = (
        _compute_grid_sizes(members, tile_elements).where("rows > 1").select("circle")
    )
    if large_groups.count():
        large_groups = broadcast_if_small(checkpoints.store(large_groups, "crowded"))
        pruned = _prune_candidates(
            members.join(large_groups, "circle"), sets, threshold_pct, checkpoints
        )
        members = pruned.unionByName(members.join(large_groups, "circle", "left_anti"))
    return _group_by_tile(members, sets, tile_elements, checkpoints).applyInArrow(
        build_edges, "node bigint, root bigint"
    )


def count_cross_label_matches(
    members: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    tile_elements: int,
    checkpoints: CheckpointScope,
) -> DataFrame:
    """For each ``label`` with matches, sum ``copies`` over the similar sets of other labels as ``partners``."""

    def count_matches(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        copies = tile["copies"].to_numpy()
        counts = [
            (labels[row], copies[matches].sum())
            for row, matches in _iter_tile_matches(tile, labels, threshold_pct)
        ]
        return pa.table(
            list(np.array(counts, np.int64).reshape(-1, 2).T), ["label", "partners"]
        )

    partial_counts = _group_by_tile(
        members, sets, tile_elements, checkpoints
    ).applyInArrow(count_matches, "label bigint, partners bigint")
    return partial_counts.groupBy("label").agg(F.sum("partners").alias("partners"))
