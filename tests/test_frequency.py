"""Tests for top-k ranking with ties, sorted output and approximate distinct counts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fairsketch import runtime
from fairsketch.operators.frequency import top_k_thresholds, histogram
from fairsketch.operators.lookup import look_up
from fairsketch.operators.ranking import top_k
from fairsketch.plans import frequencies, item_steps
from fairsketch.plans.inputs_sql import FEED_COUNTS
from fairsketch.runtime import create_local_df
from tests.helpers import (
    assert_rows_equal,
    make_items_df,
    override_spark_conf,
    fetch_sql_rows,
)

ITEMS = [1] * 5 + [2] * 3 + [3] * 3 + [4, None]


@pytest.mark.parametrize(("k", "kept"), [(1, 1), (2, 3), (3, 3), (4, 4), (10**9, 4)])
def test_top_k_keeps_ties_and_handles_fewer_than_k_items(spark, k, kept):
    assert_rows_equal(
        top_k(histogram(make_items_df(spark, ITEMS)), k),
        [(1, 5, 1), (2, 3, 2), (3, 3, 2), (4, 1, 4)][:kept],
    )


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="k must be at least 1"):
        top_k(histogram(make_items_df(spark, ITEMS)), 0)


@pytest.mark.parametrize(
    "limit", [0, runtime.MAX_BROADCAST_ROWS], ids=["too many groups", "few groups"]
)
def test_top_k_per_group_treats_null_as_a_group(spark, monkeypatch, limit):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", limit)
    rows = [("x", 1, 2), ("x", 2, 1), (None, 1, 1), (None, 2, 1)]
    counts_df = create_local_df(spark, rows, "feed string, item int, freq int")
    assert_rows_equal(
        top_k(counts_df, 1, by=["feed"]),
        [("x", 1, 2, 1), (None, 1, 1, 1), (None, 2, 1, 1)],
    )


def test_top_k_thresholds_are_empty_without_non_null_items(spark):
    assert top_k_thresholds(histogram(make_items_df(spark, [None])), [1, 10]).isEmpty()


def test_histogram_is_written_in_descending_frequency_order(
    spark, sample_dir, tmp_path
):
    frequencies.item_frequencies(spark, sample_dir, str(tmp_path))
    files = sorted((tmp_path / "histogram").glob("part-*"))
    stored_freqs = [
        freq for file in files for freq in pq.read_table(file)["freq"].to_pylist()
    ]
    assert stored_freqs and stored_freqs == sorted(stored_freqs, reverse=True)


def test_distinct_estimates_are_within_five_percent(spark, data_dir, tmp_path):
    feed_rows = fetch_sql_rows(
        data_dir, f"SELECT feed, sum(freq), count(*) FROM {FEED_COUNTS} GROUP BY feed"
    )
    exact_counts = {feed: counts for feed, *counts in feed_rows}
    ((union_count,),) = fetch_sql_rows(
        data_dir, f"SELECT count(DISTINCT item) FROM {FEED_COUNTS}"
    )
    rows = frequencies.approx_distinct_items(spark, data_dir, str(tmp_path)).collect()
    assert sorted(row.feed for row in rows) == sorted(exact_counts)
    for row in rows:
        assert row.n_items == exact_counts[row.feed][0]
        assert row.distinct_estimate == pytest.approx(
            exact_counts[row.feed][1], rel=0.05, abs=2
        )
        assert row.union_estimate == pytest.approx(union_count, rel=0.05, abs=2)
    assert (
        max(map(len, pq.read_table(tmp_path / "summaries")["summary"].to_pylist()))
        < 17_000
    )


def test_histogram_is_sorted_by_descending_frequency_then_item(spark, data_dir):
    rows = item_steps.sort_by_frequency(spark, data_dir).collect()
    assert rows == sorted(rows, key=lambda row: (-row.freq, row.item))


def test_skewed_join_key_is_spread_across_partitions_when_lookup_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(0, 6400, 1, 64).selectExpr("if(id % 10 = 0, id, 1) AS freq")
    lookup_df = spark.range(6400).selectExpr("id AS freq", "-id AS rank")
    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = look_up(skewed_df, lookup_df, ["freq"]).where("rank = -freq")
        partition_sizes = [
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 6400
        and len(partition_sizes) == 4
        and max(partition_sizes) < 3000
    )
