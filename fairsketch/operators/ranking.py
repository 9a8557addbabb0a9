"""Ranking and top-k with ties, without sorting all rows in a single task.

Ranks are computed on the distinct scores and joined back. Counts that sum to N have fewer than
sqrt(2 N) distinct values, so the rank table stays small regardless of the number of ties or the
size of a group. The input is scanned twice, so cache it if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, lit

from fairsketch.operators.lookup import join_null_safe, look_up
from fairsketch.runtime import MAX_BROADCAST_ROWS, require_at_least


def rank_distinct_scores(
    df: DataFrame, score_col: str = "freq", by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct score with its row count ``n_tied`` and ``rank`` (1 plus the number of higher-scoring rows)."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    score_counts = df.groupBy(*by, score_col).agg(count("*").alias("n_tied"))
    return score_counts.withColumn(
        "rank", coalesce(F.sum("n_tied").over(preceding_window), lit(0)) + 1
    )


def with_rank(
    df: DataFrame, score_col: str = "freq", by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` by descending score. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    score_ranks = rank_distinct_scores(df, score_col, by).drop("n_tied")
    return look_up(df, score_ranks, [*by, score_col])


def top_k(
    df: DataFrame, k: int, score_col: str = "freq", by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows per group by score, with their ``rank``.

    All rows tied with the k-th are kept, and groups with fewer than ``k`` rows are returned in full.
    At most ``k`` distinct scores per group qualify, so for small ``k`` only grouped input needs a broadcast size check.
    """
    require_at_least(1, k=k)
    score_ranks = (
        rank_distinct_scores(df, score_col, by).where(f"rank <= {k}").drop("n_tied")
    )
    if not by and k <= MAX_BROADCAST_ROWS:
        return join_null_safe(df, broadcast(score_ranks), [score_col])
    return look_up(df, score_ranks, [*by, score_col])
