"""Test the physical plan properties that let the operators scale to large, skewed data."""

import re

import numpy as np
import pytest

from fairsketch.operators import per_key
from fairsketch.operators.audit import cluster_audit
from fairsketch.operators.fair import fair_step, shared_weight_step
from fairsketch.operators.nearest import (
    assign,
    assign_per_model,
    assign_with_row_centers,
)
from fairsketch.operators.ranking import top_k
from fairsketch.operators.sketch_analysis import estimate_residues_as_of
from fairsketch.operators.sketch_spec import COUNT_MIN, SketchSpec
from fairsketch.operators.sketches import Sketch
from fairsketch.operators.training import lloyd_step, move_centers
from fairsketch.plans import audits, frequencies, point_steps
from fairsketch.plans.inputs import read_events, feed_counts, pickups, load_centers
from fairsketch.runtime import cached, checkpoint_to_shared_dir
from tests.helpers import get_executed_plan, count_shuffled_rows


def get_operator_names(plan):
    """Return the plan's operator names, from the root down to the scans."""
    return re.findall(r"^[ :+-]*(?:\*\(\d+\) )?([A-Z]\w+)", plan, re.MULTILINE)


def get_shuffle_input_operators(plan):
    """Return the names of the operators whose output is shuffled."""
    names = get_operator_names(plan)
    return [child for name, child in zip(names, names[1:]) if name == "Exchange"]


@pytest.mark.parametrize(
    ("center_set", "uses_python"), [("city", False), ("city_dense", True)]
)
def test_assignment_is_map_only(spark, sample_dir, center_set, uses_python):
    plan = get_executed_plan(
        assign(pickups(spark, sample_dir), load_centers(spark, sample_dir, center_set))
    )
    assert not re.search("Exchange|Join|Cartesian|BatchEvalPython", plan)
    assert get_operator_names(plan).count("ArrowEvalPython") == uses_python


@pytest.mark.parametrize(
    ("k", "dim"),
    [
        (10, 2),
        (24, 2),
        (32, 2),
        (16, 1),
        (39, 1),
        (64, 1),
        (8, 6),
        (4, 16),
        (1, 13),
        (1, 18),
        (1, 64),
    ],
)
def test_assignment_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys, k, dim
):
    points = pickups(spark, sample_dir)
    centers = np.random.default_rng(0).normal(size=(k, dim))
    with_centers_df = points.selectExpr("*", f"array_repeat(features, {k}) AS centers")
    for assigned_df in (
        assign(points, centers),
        assign_per_model(points, [centers[:1], centers]),
        assign_with_row_centers(with_centers_df, k, dim),
    ):
        assigned_df.explain("codegen")
        assert (
            0
            < max(
                map(
                    int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
                )
            )
            <= 8000
        )


def test_multiple_large_center_sets_share_one_arrow_eval(spark, sample_dir):
    centers = load_centers(spark, sample_dir, "city_dense")[:100]
    assigned_df = assign(
        pickups(spark, sample_dir), centers, "earlier_idx", "earlier_cost"
    )
    assert (
        get_operator_names(
            get_executed_plan(assign_per_model(assigned_df, [centers + 1, centers + 2]))
        ).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("operator", [cluster_audit, move_centers])
def test_joining_clusters_to_centers_does_not_recompute_assignment(
    spark, sample_dir, operator
):
    plan = get_executed_plan(
        operator(
            pickups(spark, sample_dir),
            load_centers(spark, sample_dir, "city_dense")[:100],
        )
    )
    assert get_operator_names(plan).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("step", [lloyd_step, fair_step, shared_weight_step])
def test_iteration_scans_points_once_and_shuffles_only_aggregates(
    spark, sample_dir, step
):
    centers = load_centers(spark, sample_dir, "city")
    plan = get_executed_plan(
        step(
            assign_per_model(pickups(spark, sample_dir), [centers, centers + 1]),
            2,
            ["model"],
        )
    )
    assert get_operator_names(plan).count("FileScan") == 1
    assert set(get_shuffle_input_operators(plan)) == {"HashAggregate"}
    assert "ReadSchema: struct<features:array<double>,grp:string>" in plan
    assert "Python" not in plan


def test_joining_models_does_not_reshuffle_sharded_points(spark, sample_dir):
    points = pickups(spark, sample_dir).dropna(subset="fleet_id")
    models = checkpoint_to_shared_dir(
        per_key.init_shared_centers(points, "fleet_id", [[0.0, 0.0]])
    )
    sharded_df, join_models = per_key.shard_by_key(points, "fleet_id")
    with cached(sharded_df):
        sharded_df.count()
        names = get_operator_names(get_executed_plan(join_models(models)))
    assert "ShuffledHashJoin" in names
    assert "Exchange" not in names[: names.index("InMemoryTableScan")]


def test_worst_served_points_applies_limit_before_shuffle(spark, sample_dir):
    assert get_shuffle_input_operators(
        get_executed_plan(audits.worst_served_points(spark, sample_dir))
    ) == ["WindowGroupLimit"]


def test_group_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(grp,B)" in get_executed_plan(
        point_steps.filter_group(spark, sample_dir)
    )


@pytest.mark.parametrize("by", [(), ("feed",)])
def test_top_k_uses_broadcast_join_and_shuffles_only_aggregates(spark, sample_dir, by):
    plan = get_executed_plan(top_k(feed_counts(spark, sample_dir), 10, by=by))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert set(get_shuffle_input_operators(plan)) == {"HashAggregate"}


def test_distinct_growth_scans_items_once_and_shuffles_only_aggregates(
    spark, sample_dir
):
    plan = get_executed_plan(frequencies.distinct_growth(spark, sample_dir))
    assert get_operator_names(plan).count("FileScan") == 1 and "Join" not in plan
    assert set(get_shuffle_input_operators(plan)) == {"HashAggregate"}


def test_sketch_build_scans_one_column_and_estimate_avoids_shuffle(spark, sample_dir):
    sketch = Sketch.of_items(
        read_events(spark, sample_dir), SketchSpec.draw(3, 16, seed=1)
    )
    build_plan = get_executed_plan(sketch.cells)
    assert (
        "ReadSchema: struct<item:bigint>" in build_plan
        and "hashpartitioning(item" not in build_plan
    )
    assert set(get_shuffle_input_operators(build_plan)) == {"HashAggregate"}
    assert not re.search(
        "Exchange|Join|Python",
        get_executed_plan(sketch.estimate(spark.range(100).toDF("item"))),
    )


def test_repartition_distributes_all_points_evenly(spark, sample_dir):
    partitions = point_steps.repartition_points(
        spark, sample_dir, partitions=5
    ).collect()
    sizes = [row.n for row in partitions]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    totals = point_steps.group_counts(spark, sample_dir).first()
    assert (
        tuple(sum(row[name] for row in partitions) for name in ("n", "n_a", "n_b"))
        == totals
    )


def test_duplicate_as_of_queries_do_not_increase_shuffled_rows(spark, sample_dir):
    spec = SketchSpec.draw(3, 16, 1, [COUNT_MIN])
    query_dfs = (
        spark.range(0, 50 * repeats, 1, 1).selectExpr(
            "id % 50 AS residue", "9L AS as_of"
        )
        for repeats in (1, 400)
    )
    baseline_count, repeated_count = (
        count_shuffled_rows(
            estimate_residues_as_of(read_events(spark, sample_dir), query_df, spec)
        )
        for query_df in query_dfs
    )
    assert baseline_count == repeated_count > 0
