"""Test balanced assignment, minimax training and coresets against independently computed bounds."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairsketch.operators import coreset
from fairsketch.operators.balance import assign_balanced
from fairsketch.operators.balance_program import round_preserving_sums
from fairsketch.operators.centers import read_centers
from fairsketch.operators.minimax import train_minimax
from fairsketch.plans import audits, models
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, make_points_df


def squared_distances(coords, centers):
    return ((coords[:, None] - centers) ** 2).sum(axis=2)


def balanced_lower_bound(distances, is_group_b):
    """Return a lower bound on the cost of any balanced assignment, using subgradient ascent on the Lagrangian dual."""
    group = is_group_b.astype(int)
    constraints = np.eye(2) - 0.8 * (np.bincount(group) / len(group))[:, None]
    multipliers, mean_sq_slack, best_bound = (
        np.zeros((2, distances.shape[1])),
        1e-9,
        -np.inf,
    )
    for step in np.geomspace(0.2, 1e-4, 3000) * distances.min(axis=1).mean():
        costs = distances - (constraints.T @ multipliers)[group]
        best_bound = max(best_bound, costs.min(axis=1).sum())
        counts = [
            np.bincount(costs.argmin(axis=1)[group == g], minlength=len(multipliers.T))
            for g in (0, 1)
        ]
        slack = constraints @ counts
        mean_sq_slack = 0.9 * mean_sq_slack + 0.1 * slack**2 + 1e-12
        multipliers = np.maximum(
            multipliers - 10 * step * slack / np.sqrt(mean_sq_slack), 0
        )
    return best_bound


def test_balanced_assignment_satisfies_constraints_at_near_optimal_cost(
    spark, data_dir
):
    points = bf.pickups(data_dir).where(lambda row: row["grp"] in ("A", "B"))
    centers = bf.start(data_dir, "city_next")
    result = audits.balanced_assignment(spark, data_dir)
    cluster_by_point_id = dict(result.select("point_id", "cluster_idx").collect())
    clusters = np.array([cluster_by_point_id[row["point_id"]] for row in points.rows])
    distances = squared_distances(points.x, centers)
    costs = distances[np.arange(len(clusters)), clusters]
    records = zip(
        points.rows,
        clusters.tolist(),
        costs.tolist(),
        distances.argmin(axis=1).tolist(),
    )
    assert_rows_equal(
        result, [(row["point_id"], row["grp"], *rest) for row, *rest in records]
    )
    for group_mask in (points.a, points.b):
        assert (
            np.bincount(clusters, group_mask)
            > 0.8 * group_mask.mean() * np.bincount(clusters) - 2
        ).all()
    assert costs.sum() <= 1.02 * balanced_lower_bound(distances, points.b)


def test_balanced_assignment_splits_duplicate_points_across_clusters(spark):
    points = make_points_df(
        spark,
        [([0], "A")] * 300
        + [([0], "B")] * 100
        + [([10], "A")] * 100
        + [([10], "B")] * 300,
    )
    n_reassigned = (
        assign_balanced(points, [[0], [10]], "point_id")
        .where("cluster_idx != nearest_idx")
        .count()
    )
    assert n_reassigned == pytest.approx(120, abs=3)


@pytest.mark.parametrize("labels", ["", "AAA", "CC"])
def test_balanced_assignment_uses_nearest_center_with_at_most_one_group(spark, labels):
    points = make_points_df(spark, [([n], label) for n, label in enumerate(labels)])
    assigned_df = assign_balanced(points, [[0], [2]], "point_id")
    assert assigned_df.where(
        "cluster_idx = nearest_idx OR point_id = 1"
    ).count() == labels.count("A")


@settings(deadline=None)
@given(st.integers(0, 10**6))
def test_rounding_preserves_sums_without_increasing_cost(seed):
    rng = np.random.default_rng(seed)
    amounts = rng.dirichlet([0.3] * 5, size=20) * rng.integers(0, 9, (20, 1))
    costs = rng.random((20, 5))
    rounded = round_preserving_sums(amounts, costs)
    np.testing.assert_allclose(rounded.sum(axis=1), amounts.sum(axis=1))
    assert (rounded == np.rint(rounded)).all() and np.abs(rounded - amounts).max() < 1
    assert (
        np.abs((rounded - amounts).sum(axis=0)).max() < 1
        and ((rounded - amounts) * costs).sum() < 1e-5
    )


def test_minimax_training_reduces_max_group_cost_and_saves_model(
    spark, data_dir, tmp_path
):
    rows = sorted(
        models.minimax_label_clustering(
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()
    )
    groups = [
        points
        for points in bf.load_profile_points(data_dir).by("grp").values()
        if len(points.x) >= 5
    ]
    history = np.array([row.coord for row in rows]).reshape(11, 12, 16)
    phis = [
        max(points.nearest(centers)[1].mean() for points in groups)
        for centers in history
    ]
    assert all(
        row.phi == pytest.approx(phis[row.round_no], rel=1e-9)
        and row.n_groups == len(groups)
        for row in rows
    )
    assert (
        all(current <= 1.001 * previous for previous, current in zip(phis, phis[1:]))
        and phis[-1] < phis[0]
    )
    np.testing.assert_array_equal(history[0], bf.start(data_dir, "profile"))
    np.testing.assert_array_equal(history[-1], read_centers(spark, str(tmp_path)))


def test_single_minimax_center_matches_minimum_enclosing_circle(spark):
    groups = {
        "a": ([3, 4], 500),
        "b": ([-5, 0], 5),
        "": ([3, -4], 50),
        "inside": ([1, 1], 900),
    }
    groups |= {"few": ([90, 0], 4), None: ([9, 9], 9)}
    points = make_points_df(
        spark,
        [
            (point, label)
            for label, (point, count) in groups.items()
            for _ in range(count)
        ],
    )
    last_round = train_minimax(points, [[2, 2], [1000, 1000]], iterations=1)[-1]
    assert (
        last_round.n_groups == 4
        and 25 <= last_round.phi <= 25.025
        and last_round.centers[1].tolist() == [1000, 1000]
    )
    assert train_minimax(points, [[2, 2]], 2, min_group_size=1000)[-1][1:] == (0.0, 0)


def test_coreset_approximates_full_cost_for_trained_and_random_centers(
    spark, data_dir, tmp_path
):
    result = audits.group_coreset(spark, data_dir, output_dir=str(tmp_path)).collect()
    points = bf.pickups(data_dir)
    rng = np.random.default_rng(0)
    for label in ("A", "B", "other"):
        group_points = points.where(
            lambda row: (row["grp"] if row["grp"] in ("A", "B") else "other") == label
        )
        _, indices, *coords, weights, totals = map(
            np.array, zip(*sorted(row for row in result if row.grp == label))
        )
        assert indices.tolist() == list(range(len(indices))) and len(indices) <= 2000
        assert weights.min() >= 1 and {*totals} == {weights.sum()} == {
            len(group_points.x)
        }
        for k, iterations in [(1, 0), (3, 0), (12, 0), (12, 20), (12, 20)]:
            centers = bf.train(
                group_points,
                group_points.x[rng.choice(len(group_points.x), k)],
                iterations,
            )
            coreset_cost = np.average(
                squared_distances(np.transpose(coords), centers).min(axis=1),
                weights=weights,
            )
            assert coreset_cost == pytest.approx(
                group_points.nearest(centers)[1].mean(), rel=0.01
            )
    assert len(list(tmp_path.glob("summaries/load_no=*"))) == len(points.by("load_no"))


def test_coreset_cells_preserve_count_mean_and_variance_across_merges(
    spark, monkeypatch
):
    monkeypatch.setattr(coreset, "BUFFER_NUMBERS", 1)
    coords = np.random.default_rng(1).normal(1e6, 1, (900, 3))
    points = make_points_df(
        spark, [(point, None) for point in coords] + [([0.1, 0.2, 0.3], "same")] * 77
    ).repartition(9)
    coreset_df = coreset.to_weighted_points(
        coreset.build_coreset_cells(points, ["grp"], 10)
    )
    assert_rows_equal(coreset_df.where("grp = 'same'"), [("same", [0.1, 0.2, 0.3], 77)])
    _, features, weights = map(
        np.array, zip(*coreset_df.where("grp IS NULL").collect())
    )
    expanded = np.repeat(features, weights, axis=0)
    assert len(weights) <= 20 and len(expanded) == 900
    np.testing.assert_allclose(
        [expanded.mean(axis=0), expanded.var(axis=0)],
        [coords.mean(axis=0), coords.var(axis=0)],
    )
