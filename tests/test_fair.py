"""Test the fair k-means solver and update step against hand-computed results."""

import numpy as np
import pytest

from fairsketch.operators.audit import cluster_audit, label_costs, score_models
from fairsketch.operators.fair import (
    fair_step,
    shared_weight_step,
    solve_gamma_per_cluster,
    solve_shared_gamma,
)
from fairsketch.operators.training import train
from fairsketch.runtime import create_local_df
from tests.helpers import assert_rows_equal, make_points_df

PARAMETERS_SCHEMA = "model int, n_a int, n_b int, sse_a double, sse_b double, alpha double, beta double, ell double"


@pytest.mark.parametrize(
    ("fixed", "clusters", "gamma", "offsets"),
    [
        pytest.param((0, 0), [(1, 1, 4)], 1 / 2, [2], id="balanced at once"),
        pytest.param((1, 0), [(1, 1, 2)], 5 / 8, [0.75], id="balanced after two moves"),
        pytest.param((9, 0), [(1, 1, 1)], 1023 / 1024, [1 / 1024], id="upper limit"),
        pytest.param((0, 9), [(1, 1, 1)], 1 / 1024, [1023 / 1024], id="lower limit"),
        pytest.param(
            (0, 0), [(0.5, 0.25, 3)], 425 / 1024, [1.2401656315], id="unequal shares"
        ),
        pytest.param(
            (0, 0), [(0.75, 0.25, 4), (0.25, 0.75, 4)], 1 / 2, [1, 3], id="two clusters"
        ),
    ],
)
def test_solver(spark, fixed, clusters, gamma, offsets):
    parameters_df = create_local_df(
        spark, [(0, 1, 1, *fixed, *cluster) for cluster in clusters], PARAMETERS_SCHEMA
    )
    solution_rows = solve_shared_gamma(parameters_df).collect()
    assert {row.gamma for row in solution_rows} == {gamma}
    assert sorted(row.x_offset for row in solution_rows) == pytest.approx(
        offsets, abs=1e-10
    )
    if len(clusters) == 1:
        per_cluster_df = solve_gamma_per_cluster(
            parameters_df.selectExpr("*", "sse_a AS fixed_a", "sse_b AS fixed_b"),
            min_group_size=1,
        )
        assert per_cluster_df.first().gamma == gamma


@pytest.mark.parametrize(
    ("a", "b", "others", "center"),
    [
        pytest.param(
            [(0, 0)] * 15,
            [(4, 0)] * 5,
            [(9, 9)],
            (2, 0),
            id="five is enough and other labels do not pull",
        ),
        pytest.param(
            [(0, 0)] * 15,
            [(4, 0)] * 4,
            [(0, 20)],
            (0.8, 1),
            id="four falls back to the mean of all labels",
        ),
        pytest.param(
            [(0, -3), (0, 3)] * 3,
            [(1, 0)] * 5,
            [],
            (1 / 1024, 0),
            id="solver at its limit",
        ),
        pytest.param(
            [(0, -1), (0, 1)] * 3, [(0, 0)] * 5, [], (0, 0), id="equal group means"
        ),
        pytest.param([], [], [(1, 1), (3, 1)], (2, 1), id="neither group"),
    ],
)
def test_fair_step(spark, a, b, others, center):
    points_df = make_points_df(
        spark,
        [(p, "A") for p in a] + [(p, "B") for p in b] + [(p, None) for p in others],
    )
    updated_centers = train(points_df, [[0.3, 0.1], [500, 500]], 1, fair_step)
    np.testing.assert_allclose(updated_centers, [center, (500, 500)], atol=1e-12)


def test_shared_weight_step_ignores_other_labels_and_uses_mean_for_single_group_clusters(
    spark,
):
    points_df = make_points_df(
        spark,
        [([0], "A"), ([4], "B"), ([1], "C"), ([50], "A"), ([100], "B"), ([205], "C")],
    )
    assert train(
        points_df, [[1], [51], [101], [201]], 1, shared_weight_step
    ).tolist() == [[2], [50], [100], [201]]


def test_audit_includes_other_labels_in_totals_and_missing_group_has_zero_cost(spark):
    points_df = make_points_df(spark, [([1, 0], "A"), ([0, 3], " A"), ([0, 2], None)])
    audit_df = cluster_audit(points_df, [[0, 0], [2, 0]]).select(
        "cluster_idx", "n", "n_a", "n_b", "delta", "cost_b", "phi"
    )
    assert_rows_equal(
        audit_df, [(0, 3, 1, 0, 14 / 3, 0.0, 1.0), (1, 0, 0, 0, 14 / 3, 0.0, 1.0)]
    )


def test_empty_input_has_zero_cost(spark):
    assert_rows_equal(
        score_models(make_points_df(spark, []), [[[0.0]]]).select(
            "k", "n", "delta", "phi"
        ),
        [(1, 0, 0.0, 0.0)],
    )


def test_cost_ratio_is_null_when_every_point_lies_on_a_center(spark):
    assert_rows_equal(
        label_costs(make_points_df(spark, [([1], ""), ([1], None)]), [[1.0]]),
        [("", 1, 0.0, None)],
    )
