"""Test training plans against a single-machine reference, and randomized plans against their guarantees."""

from functools import cache

import numpy as np
import pytest

from fairsketch.operators.centers import read_centers
from fairsketch.plans import audits, models
from fairsketch.plans.inputs import TRIAL_STARTS
from tests import brute_force as bf
from tests.helpers import assert_rows_equal


def centers_to_rows(centers):
    return [
        (i, dim, value)
        for i, center in enumerate(centers.tolist())
        for dim, value in enumerate(center)
    ]


def rows_to_centers(rows):
    return np.array(
        [row.coord for row in sorted(rows, key=lambda row: (row.cluster_idx, row.dim))]
    ).reshape(12, 16)


def compute_objectives(points, centers):
    objectives = points.objectives(centers)
    return objectives["delta"], objectives["phi"]


@cache
def best_profile_delta(data_dir):
    return bf.best_known_delta(bf.load_profile_points(data_dir), 12)


def test_lloyd_kmeans(spark, data_dir, tmp_path):
    points = bf.load_profile_points(data_dir)
    centers = bf.train(points, bf.start(data_dir, "profile"), 10)
    sizes = points.sizes(centers)
    result = models.lloyd_kmeans(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        result, [(*row, sizes[row[0]][0]) for row in centers_to_rows(centers)]
    )
    np.testing.assert_allclose(read_centers(spark, str(tmp_path)), centers, rtol=1e-9)


def test_lloyd_until_stable(spark, data_dir):
    points = bf.load_profile_points(data_dir)
    history = bf.history(points, bf.start(data_dir, "profile"), 30)
    expected = []
    for round_no, (old_centers, new_centers) in enumerate(
        zip(history, history[1:]), start=1
    ):
        n_moved = int((np.linalg.norm(new_centers - old_centers, axis=1) > 1e-4).sum())
        n_reassigned = int(
            (points.nearest(old_centers)[0] != points.nearest(new_centers)[0]).sum()
        )
        expected.append(
            (round_no, n_moved, n_reassigned, *compute_objectives(points, new_centers))
        )
        if not n_moved:
            break
    assert_rows_equal(models.lloyd_until_stable(spark, data_dir), expected)


def test_kmeans_k_sweep(spark, data_dir):
    points = bf.pickups(data_dir)
    initial_centers = bf.start(data_dir, "city_dense")
    expected = [
        (k, *points.objectives(bf.train(points, initial_centers[:k], 10)).values())
        for k in (2, 4, 8, 16, 32)
    ]
    assert_rows_equal(models.kmeans_k_sweep(spark, data_dir), expected)


def test_fairest_of_starts(spark, data_dir, tmp_path):
    points = bf.pickups(data_dir)
    trained_centers = {
        name: bf.train(points, bf.start(data_dir, name), 10) for name in TRIAL_STARTS
    }
    scores = {
        name: compute_objectives(points, centers)
        for name, centers in trained_centers.items()
    }
    best_name = min(
        name
        for name in scores
        if scores[name][1] <= 1.000001 * min(phi for _, phi in scores.values())
    )
    result = models.fairest_of_starts(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(
        result, [(name, *score, name == best_name) for name, score in scores.items()]
    )
    np.testing.assert_allclose(
        read_centers(spark, str(tmp_path)), trained_centers[best_name], rtol=1e-9
    )


def test_embedding_fairness_audit(spark, data_dir):
    rows = [
        {
            "features": row["embedding"],
            "grp": None if row["label"] is None else "AB"[row["label"] < 3],
        }
        for row in sorted(
            bf.table(data_dir, "embeddings"), key=lambda row: row["vec_id"]
        )
    ]
    points = bf.Points.usable(rows, 64)
    centers = bf.train(points, points.x[:16], 5)
    expected = [
        (i, *size, *compute_objectives(points, centers))
        for i, size in enumerate(points.sizes(centers))
    ]
    assert_rows_equal(models.embedding_fairness_audit(spark, data_dir), expected)


def test_kmeans_per_fleet(spark, data_dir):
    expected = []
    for fleet_id, points in bf.pickups(data_dir).by("fleet_id").items():
        distinct_coords = list(
            dict.fromkeys(
                tuple(row["features"])
                for row in sorted(points.rows, key=lambda r: r["point_id"])
            )
        )
        if len(distinct_coords) >= 4:
            centers = bf.train(points, distinct_coords[:4], 5)
            expected += [
                (fleet_id, i, *centers[i].tolist(), *size)
                for i, size in enumerate(points.sizes(centers))
            ]
    assert_rows_equal(models.kmeans_per_fleet(spark, data_dir), expected)


def test_fair_offsets(spark, data_dir):
    mixed_clusters, gamma, costs = bf.compute_shared_weight(
        bf.pickups(data_dir), bf.start(data_dir, "city")
    )
    expected = [
        (
            i,
            *(
                float(np.linalg.norm(end - a.mean))
                for end in (b.mean, bf.weighted_center(a, b, gamma))
            ),
            gamma,
            *costs,
        )
        for i, (a, b) in mixed_clusters.items()
    ]
    assert_rows_equal(models.fair_offsets(spark, data_dir), expected)


def test_fair_center_update(spark, data_dir):
    points = bf.pickups(data_dir)
    initial_centers = bf.start(data_dir, "city")
    weights = bf.compute_fair_weights(points, initial_centers)
    sizes = points.sizes(initial_centers)
    expected = [
        (
            i,
            *center,
            *(
                ("fair", weights[i][2])
                if i in weights
                else ("mean" if sizes[i][0] else "kept", None)
            ),
        )
        for i, center in enumerate(bf.fair_step(points, initial_centers).tolist())
    ]
    assert_rows_equal(models.fair_center_update(spark, data_dir), expected)


def test_fair_lloyd(spark, data_dir, tmp_path):
    points = bf.load_profile_points(data_dir)
    centers = bf.train(points, bf.start(data_dir, "profile"), 10, bf.fair_step)
    phi = points.objectives(centers)["phi"]
    result = models.fair_lloyd(spark, data_dir, output_dir=str(tmp_path))
    assert_rows_equal(result, [(*row, phi) for row in centers_to_rows(centers)])
    np.testing.assert_allclose(read_centers(spark, str(tmp_path)), centers, rtol=1e-9)


def test_fair_lloyd_shared_weight(spark, data_dir):
    points = bf.pickups(data_dir).where(lambda row: row["grp"] in ("A", "B"))
    centers = bf.train(points, bf.start(data_dir, "city"), 10, bf.shared_weight_step)
    costs = points.objectives(centers)
    expected = [
        (i, *center, costs["cost_a"], costs["cost_b"])
        for i, center in enumerate(centers.tolist())
    ]
    assert_rows_equal(models.fair_lloyd_shared_weight(spark, data_dir), expected)


def test_fair_lloyd_per_fleet(spark, data_dir):
    initial_centers = bf.start(data_dir, "city")
    expected = [
        (fleet_id, i, *center)
        for fleet_id, points in bf.pickups(data_dir).by("fleet_id").items()
        for i, center in enumerate(
            bf.train(points, initial_centers, 5, bf.fair_step).tolist()
        )
    ]
    assert_rows_equal(models.fair_lloyd_per_fleet(spark, data_dir), expected)


def test_price_of_fairness(spark, data_dir):
    points = bf.pickups(data_dir)
    initial_centers = bf.start(data_dir, "city")
    expected = [
        (model, round_no, *compute_objectives(points, centers))
        for model, step in (("standard", bf.lloyd_step), ("fair", bf.fair_step))
        for round_no, centers in enumerate(
            bf.history(points, initial_centers, 10, step)[1:], start=1
        )
    ]
    assert_rows_equal(models.price_of_fairness(spark, data_dir), expected)


def test_holdout_fairness(spark, data_dir):
    timestamped_points = bf.pickups(data_dir).where(
        lambda row: row["picked_at"] is not None
    )
    train_points = timestamped_points.where(
        lambda row: row["picked_at"].isoformat() < "2031-04-14"
    )
    holdout_points = timestamped_points.where(
        lambda row: row["picked_at"].isoformat() >= "2031-04-14"
    )
    centers = bf.train(train_points, bf.start(data_dir, "city_next"), 5, bf.fair_step)
    expected = [
        (
            phase,
            group,
            int(group_mask.sum()),
            points.objectives(centers)[f"cost_{group.lower()}"],
        )
        for phase, points in (("train", train_points), ("holdout", holdout_points))
        for group, group_mask in (("A", points.a), ("B", points.b))
    ]
    assert_rows_equal(models.holdout_fairness(spark, data_dir), expected)


def test_fair_training_resume_matches_uninterrupted_run(spark, data_dir):
    history = bf.history(
        bf.pickups(data_dir), bf.start(data_dir, "city"), 6, bf.fair_step
    )
    expected = [
        (n, i, *center)
        for n, centers in enumerate(history)
        for i, center in enumerate(centers.tolist())
    ]
    assert_rows_equal(models.fair_training_resume(spark, data_dir), expected)


def test_random_centers_are_sampled_uniformly_from_input_points(spark, sample_dir):
    coords_by_id = {
        row["point_id"]: tuple(row["features"]) for row in bf.pickups(sample_dir).rows
    }
    rows = models.init_random_centers(spark, sample_dir).collect()
    assert sorted((row.draw_no, row.cluster_idx) for row in rows) == [
        (d, i) for d in range(1, 26) for i in range(16)
    ]
    assert all(
        coords_by_id[row.point_id] == (row.center_x, row.center_y) for row in rows
    )
    samples = {
        frozenset(row.point_id for row in rows if row.draw_no == d)
        for d in range(1, 26)
    }
    assert [len(sample) for sample in samples] == [16] * 25
    assert (
        0.35
        <= np.mean([row.point_id for row in rows] < np.median(list(coords_by_id)))
        <= 0.65
    )
    assert (
        0.35
        <= np.mean(
            [row.center_x for row in rows]
            < np.median([x for x, _ in coords_by_id.values()])
        )
        <= 0.65
    )


@pytest.mark.parametrize(
    ("plan", "factor"),
    [
        (models.init_parallel_centers, 3.0),
        (models.standard_kmeans, 1.6),
        (models.sample_trained_kmeans, 1.7),
    ],
)
def test_randomly_initialized_models_report_exact_metrics_near_best_known_cost(
    spark, data_dir, plan, factor
):
    rows = plan(spark, data_dir).collect()
    points = bf.load_profile_points(data_dir)
    centers = rows_to_centers(rows)
    objectives = points.objectives(centers)
    sizes = points.sizes(centers)
    target_sample_size = min(len(points.x), max(1000, len(points.x) / 10))
    for row in rows:
        expected = objectives | dict(zip(("n", "n_a", "n_b"), sizes[row.cluster_idx]))
        assert all(
            row[name] == pytest.approx(value, rel=1e-9)
            for name, value in expected.items()
            if name in row
        )
        assert "n_sampled" not in row or row.n_sampled == pytest.approx(
            target_sample_size, rel=0.2
        )
    assert len(np.unique(centers, axis=0)) == 12
    assert (points.x.min(axis=0) - 1e-9 <= centers).all() and (
        centers <= points.x.max(axis=0) + 1e-9
    ).all()
    assert objectives["delta"] <= factor * best_profile_delta(data_dir)


def test_cost_quantiles_are_observed_costs_within_rank_tolerance(spark, data_dir):
    points = bf.pickups(data_dir)
    _, costs = points.nearest(bf.start(data_dir, "city_next"))
    rows = audits.group_cost_quantiles(spark, data_dir).collect()
    assert sorted((row.grp, row.pct) for row in rows) == [
        (group, pct) for group in "AB" for pct in (50, 90, 99)
    ]
    for row in rows:
        sorted_costs = np.sort(costs[points.a if row.grp == "A" else points.b])
        ranks = np.flatnonzero(sorted_costs == row.sq_dist) + 1
        assert row.n == len(sorted_costs)
        assert np.abs(ranks - row.n * row.pct / 100).min() <= row.n / 1000 + 1


def test_saved_centers_match_plan_output(spark, awkward_dir, tmp_path):
    standard_rows = models.standard_kmeans(
        spark, awkward_dir, output_dir=f"{tmp_path}/standard"
    ).collect()
    np.testing.assert_array_equal(
        read_centers(spark, f"{tmp_path}/standard"), rows_to_centers(standard_rows)
    )
    shared_weight_df = models.fair_lloyd_shared_weight(
        spark, awkward_dir, iterations=2, output_dir=f"{tmp_path}/shared"
    )
    reported_centers = (
        shared_weight_df.orderBy("cluster_idx").select("center_x", "center_y").collect()
    )
    np.testing.assert_array_equal(
        read_centers(spark, f"{tmp_path}/shared"), reported_centers
    )
