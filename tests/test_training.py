"""Tests for k-means training loops, center initialization and per-key models."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from fairsketch.operators import per_key
from fairsketch.operators.centers import centers_to_df
from fairsketch.operators.fair import fair_step
from fairsketch.operators.seeding import (
    sample_random_centers,
    seed_parallel_centers,
    fit_standard_centers,
)
from fairsketch.operators.training import (
    lloyd_step,
    objective_trace,
    train_with_early_stopping,
    train,
    train_resumable,
)
from fairsketch.plans.inputs import pickups
from fairsketch.runtime import cached, is_cached
from tests import brute_force as bf
from tests.helpers import assert_rows_equal, make_points_df, collect_rows


@pytest.fixture
def blobs(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(240, 2)) + rng.choice([-4, 0, 4], size=(240, 1))
    return make_points_df(spark, zip(features, "AAB" * 80))


INITIAL_CENTERS = [[0.0, 0.0], [0.5, 0.0], [1.0, 0.0]]


def with_call_counter(step, calls):
    def wrapper(*args):
        calls.append(args)
        return step(*args)

    return wrapper


def test_zero_iterations_return_initial_centers(blobs):
    assert train(blobs, INITIAL_CENTERS, 0).tolist() == INITIAL_CENTERS


def test_standard_objective_is_non_increasing_and_bounded_by_fair_objective(blobs):
    trace = (
        objective_trace(blobs, [INITIAL_CENTERS], 5, lloyd_step)
        .orderBy("round_no")
        .collect()
    )
    assert all(
        curr.delta <= prev.delta * (1 + 1e-12) for prev, curr in zip(trace, trace[1:])
    )
    assert all(row.delta <= row.phi for row in trace)


@pytest.mark.parametrize("step", [lloyd_step, fair_step])
def test_model_is_independent_of_partitioning(blobs, step):
    with cached(blobs.repartition(1)) as single_partition_df, cached(
        blobs.repartition(7)
    ) as multi_partition_df:
        np.testing.assert_allclose(
            train(single_partition_df, INITIAL_CENTERS, 3, step),
            train(multi_partition_df, INITIAL_CENTERS, 3, step),
            rtol=1e-12,
        )
        assert is_cached(single_partition_df)


def test_training_releases_its_cache(spark, blobs):
    spark.catalog.clearCache()
    train(blobs, INITIAL_CENTERS, 1)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_resume_skips_completed_iterations_and_ignores_partial_checkpoint(
    spark, blobs, tmp_path
):
    train_resumable(blobs, INITIAL_CENTERS, 2, fair_step, str(tmp_path))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    centers_to_df(spark, [[9.0, 9.0]]).write.options(**no_success_marker).parquet(
        f"{tmp_path}/version=3"
    )
    calls = []
    history_df = train_resumable(
        blobs, INITIAL_CENTERS, 4, with_call_counter(fair_step, calls), str(tmp_path)
    )
    assert len(calls) == 2
    assert history_df.count() == 5 * len(INITIAL_CENTERS)
    final_centers = [
        row.center
        for row in history_df.where("round_no = 4").orderBy("cluster_idx").collect()
    ]
    np.testing.assert_allclose(
        final_centers, train(blobs, INITIAL_CENTERS, 4, fair_step), rtol=1e-12
    )
    with pytest.raises(ValueError, match="other centres"):
        train_resumable(blobs, INITIAL_CENTERS[::-1], 5, fair_step, str(tmp_path))


def test_random_centers_depend_on_seed_but_not_partitioning(blobs):
    def sample_centers(points_df, seed):
        return sorted(
            collect_rows(sample_random_centers(points_df, 5, seed, "point_id", draws=3))
        )

    assert (
        sample_centers(blobs, 1)
        == sample_centers(blobs.repartition(5), 1)
        != sample_centers(blobs, 2)
    )


def test_random_centers_allow_k_up_to_point_count(spark):
    points_df = make_points_df(spark, [([1, 1], "A")] * 3)
    assert sorted(
        row.point_id
        for row in sample_random_centers(points_df, 3, 1, "point_id").collect()
    ) == [0, 1, 2]
    with pytest.raises(ValueError, match="cannot draw 4 centres from 3 points"):
        sample_random_centers(points_df, 4, 1, "point_id")


def test_parallel_seeding_is_deterministic_per_seed(blobs):
    assert (
        seed_parallel_centers(blobs, 3, 5).tolist()
        == seed_parallel_centers(blobs, 3, 5).tolist()
    )


@pytest.mark.parametrize("places", [[], [[1, 1]] * 20 + [[2, 2]] * 20])
def test_parallel_seeding_requires_k_distinct_points(spark, places):
    with pytest.raises(ValueError, match="cannot choose 3 centres"):
        seed_parallel_centers(
            make_points_df(spark, [(vector, "A") for vector in places]), 3, 1
        )


def test_parallel_seeding_selects_all_distinct_points_when_exactly_k_exist(spark):
    features = [[0.0]] * 50 + [[100.0**i] for i in range(7)]
    centers = seed_parallel_centers(
        make_points_df(spark, [(vector, "A") for vector in features]), 8, 1
    )
    assert sorted(centers.tolist()) == features[49:]


def test_single_standard_center_equals_mean(spark):
    assert fit_standard_centers(
        make_points_df(spark, [([0], "A"), ([4], None)]), 1, 10, 1
    ).tolist() == [[2.0]]


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [0, per_key.MAX_BROADCAST_BYTES],
    ids=["sharded", "broadcast"],
)
def test_per_key_models_match_reference_when_sharded_or_broadcast(
    spark, awkward_dir, max_broadcast_bytes
):
    initial_centers = bf.start(awkward_dir, "city")
    expected = []
    for fleet_id, fleet_points in bf.pickups(awkward_dir).by("fleet_id").items():
        centers = bf.train(fleet_points, initial_centers, 2, bf.fair_step)
        expected += [
            (fleet_id, i, *size, *centers[i].tolist())
            for i, size in enumerate(fleet_points.sizes(centers))
        ]
    points_df = pickups(spark, awkward_dir)
    initial_centers_df = per_key.init_shared_centers(
        points_df, "fleet_id", initial_centers
    )
    trained_df = per_key.train_per_key(
        points_df,
        initial_centers_df,
        "fleet_id",
        2,
        fair_step,
        True,
        max_broadcast_bytes,
    )
    assert_rows_equal(
        trained_df.selectExpr("* EXCEPT (center)", "center[0]", "center[1]"), expected
    )


def test_skewed_key_is_spread_across_partitions(spark):
    skewed_key_expr = "if(id % 4 = 0, id, -1) AS owner"
    points_df = spark.range(8000).selectExpr(
        "id", skewed_key_expr, "array(1D) AS features", "'A' AS grp"
    )
    sharded_df, _ = per_key.shard_by_key(points_df, "owner")
    assert (
        sharded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8000 / 2
    )


def test_per_key_training_supports_many_iterations(blobs):
    points_df = blobs.withColumn("owner", length("grp"))
    trained_df = per_key.train_per_key(
        points_df,
        per_key.init_shared_centers(points_df, "owner", INITIAL_CENTERS),
        "owner",
        28,
    )
    centers = [row.center for row in trained_df.orderBy("cluster_idx").collect()]
    np.testing.assert_allclose(centers, train(blobs, INITIAL_CENTERS, 28), rtol=1e-9)


def test_train_runs_all_iterations_even_after_convergence(spark):
    points_df = make_points_df(spark, [([0], "A"), ([2], "B")])
    calls = []

    def counting_step(*args):
        calls.append(1)
        return lloyd_step(*args)

    assert (
        train(points_df, [[1.0]], 4, counting_step).tolist() == [[1.0]]
        and len(calls) == 4
    )


def test_early_stopping_ends_at_tolerance_or_max_iterations(blobs):
    np.testing.assert_allclose(
        train_with_early_stopping(blobs, INITIAL_CENTERS, 3, tolerance=0),
        train(blobs, INITIAL_CENTERS, 3),
    )
    np.testing.assert_allclose(
        train_with_early_stopping(blobs, INITIAL_CENTERS, 3, tolerance=100),
        train(blobs, INITIAL_CENTERS, 1),
    )
