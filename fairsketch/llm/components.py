"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, least

from fairsketch.llm.frames import CheckpointScope, broadcast_if_small


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, true, root, node, false) AS (node, other, upward)"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an outgoing edge to a root has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or("upward").alias("points"))
    )
    return degrees_df.where("points AND degree > 1").count() == 0


def _with_min_neighbour(edges_df: DataFrame, checkpoints: CheckpointScope) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours. Needs only an aggregation and a join at any degree."""
    min_neighbour_df = edges_df.groupBy("node").agg(
        F.min(least("node", "other")).alias("least")
    )
    return edges_df.join(
        broadcast_if_small(checkpoints.store(min_neighbour_df, "least")), "node"
    )


def connected_components(
    edges_df: DataFrame, checkpoints: CheckpointScope
) -> DataFrame:
    """Reduce ``(node, root)`` edges to a star forest, mapping each non-root node to the root of its component.

    Input that is already a star forest needs no iterations. Otherwise the iteration count is logarithmic in the node count.
    """
    edges_df = checkpoints.store(edges_df.where("node != root").distinct(), "edges")
    while not _is_star_forest(edges_df):
        large_star_df = _with_min_neighbour(
            _symmetrize_edges(edges_df), checkpoints
        ).where("other > node")
        small_star_df = _with_min_neighbour(
            large_star_df.selectExpr("other AS node", "least AS other"), checkpoints
        )
        edges_df = small_star_df.selectExpr(
            "explode(array(node, other)) AS node", "least AS root"
        )
        edges_df = checkpoints.store(edges_df.where("node != root").distinct(), "edges")
    return edges_df
