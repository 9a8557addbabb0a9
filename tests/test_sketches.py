"""Tests for sketch counters, frequency estimates, persistence and error bounds."""

from collections import Counter
from dataclasses import replace
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, lit

from fairsketch.functions.hashing import MAX_PRIME, relative_error
from fairsketch.operators.accuracy import compare_specs
from fairsketch.operators.frequency import histogram
from fairsketch.operators.membership import BlockedBloomFilter
from fairsketch.operators.sketch_analysis import estimate_join_sizes
from fairsketch.operators.sketch_spec import IncompatibleSketchesError, SketchSpec
from fairsketch.operators.sketches import (
    MAX_ARRAY_COUNTERS,
    Sketch,
    count_min_for_error,
    merge_sketches,
)
from fairsketch.plans import item_steps, item_steps_sql, sketches
from fairsketch.plans.inputs import load_sketch_spec
from fairsketch.runtime import create_local_df
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, make_items_df, fetch_sql_rows

ITEMS = [1, 2, 3, 1, 5, 2, 1, -7, 3, 1, 8192, 2, 3, 1]


def make_small_spec(depth=4):
    return SketchSpec(
        width=4,
        cm=[(3, 1), (4099, 17), (6007, 101), (1543, 4000)][:depth],
        cs=[(5, 2), (2731, 9), (7001, 55), (3571, 600)][:depth],
        sign=[(7, 0), (4097, 3), (1237, 8), (5003, 77)][:depth],
    )


def load_event_items(data_dir):
    return [
        row["item"]
        for row in bf.table(data_dir, "item_events")
        if row["item"] is not None
    ]


def test_cells_match_hand_computed_values(spark):
    cm_counters = [[7, 0, 3, 4], [10, 0, 1, 3], [12, 0, 1, 1], [1, 0, 7, 6]]
    cs_counters = [[3, -3, 1, -7], [6, 2, 0, 0], [-10, 0, 2, 0], [-1, -1, 0, 6]]
    expected = [
        (row, bucket, cm_counters[row][bucket], cs_counters[row][bucket])
        for row in range(4)
        for bucket in range(4)
    ]
    assert_rows_equal(
        Sketch.of_items(
            make_items_df(spark, [*ITEMS, None]), make_small_spec()
        ).dense(),
        expected,
    )


@pytest.mark.parametrize("by", [(), ("feed",)], ids=["arrays", "join on a null key"])
@pytest.mark.parametrize(
    ("depth", "expected"),
    [
        (
            4,
            [
                (-7, 1, 1),
                (1, 6, 7),
                (2, 4, 2),
                (3, 3, 3),
                (5, 1, 7),
                (8192, 6, 7),
                (None, None, None),
            ],
        ),
        (
            3,
            [
                (-7, 1, 1),
                (1, 7, 7),
                (2, 4, 2),
                (3, 3, 3),
                (5, 1, 7),
                (8192, 7, 7),
                (None, None, None),
            ],
        ),
    ],
)
def test_estimates_match_hand_computed_values(spark, by, depth, expected):
    items_df, probes_df = (
        make_items_df(spark, values).withColumn("feed", lit(None).cast("string"))
        for values in (ITEMS, [row[0] for row in expected])
    )
    assert_rows_equal(
        Sketch.of_items(items_df, make_small_spec(depth), by)
        .estimate(probes_df)
        .drop("feed"),
        expected,
    )


def test_average_error_includes_all_tied_heavy_hitters(spark):
    errors_df = compare_specs(
        histogram(make_items_df(spark, ITEMS)), [make_small_spec()], [2]
    )
    assert_rows_equal(
        errors_df.select("n_hitters", "avg_cm_error", "avg_cs_error"),
        [(3, 8 / 45, 11 / 45)],
    )


def test_relative_error_is_zero_when_true_count_is_zero(spark):
    df = create_local_df(spark, [(5, 0), (-2, 4)], "estimate bigint, truth bigint")
    assert_rows_equal(df.select(relative_error("estimate", "truth")), [(0.0,), (1.5,)])


@pytest.mark.parametrize("width", [1, MAX_ARRAY_COUNTERS])
def test_empty_sketch_estimates_zero(spark, width):
    sketch = Sketch.of_items(
        make_items_df(spark, []), SketchSpec.draw(1, width, seed=1)
    )
    assert_rows_equal(sketch.estimate(make_items_df(spark, [3])), [(3, 0, 0)])


@pytest.mark.parametrize("prime", [8191, MAX_PRIME])
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    items=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=30),
    seed=st.integers(0, 99),
)
def test_merged_sketch_matches_reference_and_count_min_never_underestimates(
    spark, prime, items, seed
):
    items, spec = [*items, 2**63 - 1, -(2**63)], SketchSpec.draw(
        3, 7, seed, prime=prime
    )
    merged = merge_sketches(
        [
            Sketch.of_items(make_items_df(spark, part), spec)
            for part in (items[:9], items[9:])
        ]
    )
    assert_rows_equal(merged.dense(), bf.compute_sketch_cells(items, spec))
    assert (
        merged.estimate(histogram(make_items_df(spark, items)))
        .where("cm_estimate < freq")
        .isEmpty()
    )


def test_random_spec_is_deterministic_per_seed_and_has_unique_coefficient_pairs():
    assert (
        SketchSpec.draw(7, 16, 1)
        == SketchSpec.draw(7, 16, 1)
        != SketchSpec.draw(7, 16, 2)
    )
    spec = SketchSpec.draw(2, 16, 1, prime=3)
    assert sorted(spec.cm + spec.cs + spec.sign) == [
        (a, b) for a in (1, 2) for b in (0, 1, 2)
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"width": 0},
        {"prime": 2**31},
        {"prime": 8192},
        {"prime": 7},
        {"sign": ()},
        {"cm": [(1, 1)]},
    ],
    ids=str,
)
def test_rejects_invalid_spec(change):
    with pytest.raises(ValueError):
        replace(make_small_spec(), **change)


@pytest.mark.parametrize(
    ("hashes", "depth"), [("absent", 1), ("main", 17), ("main", 0)]
)
def test_load_sketch_spec_rejects_missing_hashes_or_invalid_depth(
    spark, sample_dir, hashes, depth
):
    with pytest.raises(ValueError):
        load_sketch_spec(spark, sample_dir, hashes, depth, 8)


@pytest.mark.parametrize(
    "change",
    [{"width": 5}, {"prime": MAX_PRIME}, {"sign": make_small_spec().cm}],
    ids=str,
)
def test_merge_rejects_saved_sketches_with_different_hash_functions(
    spark, tmp_path, change
):
    for name, spec in (
        ("one", make_small_spec()),
        ("other", replace(make_small_spec(), **change)),
    ):
        Sketch.of_items(make_items_df(spark, ITEMS), spec).save(f"{tmp_path}/{name}")
    with pytest.raises(IncompatibleSketchesError, match=next(iter(change))):
        merge_sketches(
            [Sketch.load(spark, f"{tmp_path}/{name}") for name in ("one", "other")]
        )


def test_random_hash_sketches_match_saved_coefficients(spark, data_dir, tmp_path):
    result_df = sketches.drawn_hash_sketches(spark, data_dir, output_dir=str(tmp_path))
    spec = Sketch.load(spark, str(tmp_path)).spec
    expected = [
        (row, bucket, *spec.cm[row], *spec.cs[row], *spec.sign[row], cm_count, cs_count)
        for row, bucket, cm_count, cs_count in bf.compute_sketch_cells(
            load_event_items(data_dir), spec
        )
    ]
    assert (spec.depth, spec.width, spec.prime) == (7, 256, 8191)
    assert_rows_equal(result_df, expected)


def test_count_min_estimates_stay_within_error_bound(spark, data_dir):
    counts = Counter(load_event_items(data_dir))
    estimates = dict(sketches.count_min_within_error(spark, data_dir).collect())
    assert estimates.keys() == {
        row["item"] for row in bf.table(data_dir, "item_probes")
    } - {None}
    errors = [estimate - counts[item] for item, estimate in estimates.items()]
    assert min(errors) >= 0
    assert sum(
        error <= ceil(counts.total() / 10_000) for error in errors
    ) >= 0.99 * len(errors)


def test_count_min_is_sized_from_error_and_confidence():
    spec = count_min_for_error(0.01, 0.99, seed=1)
    assert (spec.depth, spec.width, spec.kinds) == (5, 272, ("cm",))


def test_hash_family_reports_bucket_loads(spark, awkward_dir):
    rows = item_steps.hash_family(spark, awkward_dir).collect()
    assert sorted(row.row_idx for row in rows) == list(range(7))
    for row in rows:
        bucket_loads = Counter(
            (row.cm_a * item + row.cm_b) % 8191 % 256
            for item in set(load_event_items(awkward_dir))
        )
        assert (row.buckets_used, row.fullest_bucket) == (
            len(bucket_loads),
            max(bucket_loads.values()),
        )


def test_report_lists_item_counts_and_average_errors(spark, awkward_dir):
    items = load_event_items(awkward_dir)
    lines = item_steps.format_report(spark, awkward_dir).orderBy("line_no").collect()
    expected = [
        len(items),
        len(set(items)),
        *fetch_sql_rows(awkward_dir, item_steps_sql.SKETCH_AVERAGE_ERROR)[0],
    ]
    assert [float(row.line.split(" = ")[1]) for row in lines] == pytest.approx(expected)


@pytest.mark.parametrize(
    ("width", "by"),
    [
        (MAX_ARRAY_COUNTERS // 2, ()),
        (MAX_ARRAY_COUNTERS // 2 + 1, ()),
        (9999, ["feed"]),
    ],
)
def test_estimate_preserves_duplicate_probes(spark, width, by):
    def make_null_feed_df(items):
        return make_items_df(spark, items).withColumn("feed", lit(None).cast("string"))

    sketch = Sketch.of_items(
        make_null_feed_df([1, 1, 2]), SketchSpec.draw(1, width, seed=1), by
    )
    expected = (
        [(1, None, 2, 2)] * 3 + [(2, None, 1, 1)] + [(None, None, None, None)] * 2
    )
    assert_rows_equal(
        sketch.estimate(make_null_feed_df([1, 1, 1, 2, None, None])), expected
    )


def test_join_size_estimation_avoids_int64_overflow_and_enforces_max_streams(spark):
    large_freq = 3_100_000_000
    counts_df = create_local_df(
        spark,
        [("x", 7, large_freq), ("y", 7, 2)],
        "feed string, item bigint, freq bigint",
    )
    expected = [
        ("x", "x", *[large_freq**2] * 3),
        ("x", "y", *[2 * large_freq] * 3),
        ("y", "y", 4, 4, 4),
    ]
    assert_rows_equal(
        estimate_join_sizes(counts_df, "feed", make_small_spec()), expected
    )
    with pytest.raises(ValueError, match="more than 1 streams"):
        estimate_join_sizes(counts_df, "feed", make_small_spec(), max_streams=1)


def test_membership_covers_all_probes_within_size_and_false_positive_bounds(
    spark, data_dir
):
    seen = {
        row["item"]
        for name in ("item_history", "item_events")
        for row in bf.table(data_dir, name)
    } - {None}
    membership_df = sketches.seen_item_membership(spark, data_dir)
    probes = {
        (row["probe_id"], row["item"]) for row in bf.table(data_dir, "item_probes")
    }
    assert_rows_equal(membership_df.select("probe_id", "item"), probes)
    rows = membership_df.collect()
    assert all(row.maybe_seen for row in rows if row.item in seen)
    assert all((row.maybe_seen is None) == (row.item is None) for row in rows)
    assert all(row.summary_bits <= 16 * len(seen) + 2**15 for row in rows)
    unseen_results = {
        row.item: row.maybe_seen
        for row in rows
        if row.item is not None and row.item not in seen
    }
    assert sum(unseen_results.values()) <= 0.01 * len(unseen_results) + 2


def test_bloom_filter_at_capacity_has_low_false_positive_rate(spark):
    items_df = spark.range(200_000).selectExpr(
        "id * 8191 AS item", "id % 2 = 0 AS seen"
    )
    membership_df = BlockedBloomFilter.of_items(items_df.where("seen")).ask(items_df)
    positive_rates = dict(
        membership_df.groupBy("seen").agg(avg(col("maybe_seen").cast("int"))).collect()
    )
    assert positive_rates[True] == 1 and 0 < positive_rates[False] < 0.003
