"""Test that every nearest-center assignment implementation is exact and breaks ties consistently."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import lit

from fairsketch.operators.center_search import CenterSearch
from fairsketch.operators.centers import validate_centers, collect_center_sets
from fairsketch.operators.nearest import (
    INVALID_POINT_MESSAGE,
    assign,
    assign_per_model,
    assign_with_row_centers,
)
from fairsketch.plans import audits
from fairsketch.runtime import create_local_df
from tests import brute_force as bf
from tests.helpers import make_points_df, collect_rows


def brute_force_nearest(points, centers):
    clusters, costs = bf.Points(
        [{"features": point, "grp": None} for point in points]
    ).nearest(centers)
    return list(zip(clusters.tolist(), costs.tolist()))


def generate_grid_points(rng, count, dim):
    """Generate points on a 0.1-spaced grid far from the origin, so that ties and near ties are common."""
    return 1e6 + rng.integers(0, 4, size=(count, dim)) / 10


@pytest.mark.parametrize(
    ("k", "dim"),
    [(1, 1), (5, 2), (32, 2), (33, 2), (4, 16), (40, 5), (1, 100), (24, 2)],
)
def test_all_assignment_variants_match_brute_force_exactly(spark, k, dim):
    rng = np.random.default_rng(k)
    coords = generate_grid_points(rng, 300, dim)
    centers = generate_grid_points(rng, k, dim)
    points = make_points_df(spark, [(point, "A") for point in coords]).repartition(2)

    def collect_assignments(assigned_df):
        return collect_rows(
            assigned_df.orderBy("point_id").select("cluster_idx", "sq_dist")
        )

    per_model_df = assign_per_model(points, [centers[:1], centers])
    assert collect_assignments(per_model_df.where("model = 0")) == brute_force_nearest(
        coords, centers[:1]
    )
    assert collect_assignments(per_model_df.where("model = 1")) == brute_force_nearest(
        coords, centers
    )
    assert collect_assignments(assign(points, centers)) == brute_force_nearest(
        coords, centers
    )
    per_row_df = assign_with_row_centers(
        points.withColumn("centers", lit(centers.tolist())), k, dim
    )
    assert collect_assignments(per_row_df) == brute_force_nearest(coords, centers)
    assert (
        per_row_df.columns
        == assign(points, centers).columns
        == [*points.columns, "cluster_idx", "sq_dist"]
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    data=st.data(), dim=st.integers(1, 4), offset=st.sampled_from([0.0, -141.5, 1e12])
)
def test_batch_search_matches_brute_force(data, dim, offset):
    values = (
        st.integers(-3, 3).map(lambda v: v / 10)
        | st.floats(-1e3, 1e3)
        | st.sampled_from([1e200, 1e-170])
    )
    coords, centers = (
        offset + data.draw(arrays(float, (count, dim), elements=values))
        for count in (20, 7)
    )
    clusters, costs = CenterSearch(centers).nearest(coords)
    with np.errstate(over="ignore"):
        assert list(zip(clusters.tolist(), costs.tolist())) == brute_force_nearest(
            coords, centers
        )


@pytest.mark.parametrize("dim", [1, 2, 3])
def test_batch_search_matches_brute_force_with_thousands_of_centers(dim):
    rng = np.random.default_rng(dim)
    centers = np.round(rng.normal(size=(3000, dim)), 1)
    coords = np.vstack(
        [
            np.round(rng.normal(size=(3000, dim)) * 20) / 20,
            rng.normal(size=(200, dim)) * 1e3,
        ]
    )
    coords[:1000] = coords[0]
    clusters, costs = CenterSearch(centers).nearest(coords)
    assert list(zip(clusters.tolist(), costs.tolist())) == brute_force_nearest(
        coords, centers
    )


@pytest.mark.parametrize("k", [1, 100])
def test_assign_rejects_dimension_mismatch(spark, k):
    with pytest.raises(Exception, match="differ in dimension"):
        assign(make_points_df(spark, [([1, 2, 3], "A")]), np.zeros((k, 2))).collect()


@pytest.mark.parametrize("k", [10, 24, 32, 33])
@pytest.mark.parametrize(
    "features",
    [
        [[None, 1.0]],
        [[1.0, float("nan")]],
        [[float("-inf"), 1.0]],
        [None],
        [[]],
        [[1.0], [1.0, 2.0, 3.0]],
    ],
    ids=["null coordinate", "NaN", "infinite", "null", "empty", "ragged"],
)
def test_all_assignment_variants_reject_invalid_points(spark, k, features):
    df = create_local_df(
        spark,
        [(vector,) for vector in [[0.0, 0.0], *features]],
        "features array<double>",
    ).coalesce(1)
    centers = np.zeros((k, 2))
    with_centers_df = df.selectExpr("*", f"array_repeat(array(0D, 0D), {k}) AS centers")
    for assigned_df in (
        assign(df, centers),
        assign_per_model(df, [centers]),
        assign_with_row_centers(with_centers_df, k, 2),
    ):
        with pytest.raises(Exception, match=INVALID_POINT_MESSAGE):
            assigned_df.select("cluster_idx").collect()


@pytest.mark.parametrize(
    "values", [[], [1.0, 2.0], [[1.0], [1.0, 2.0]], [[float("nan")]], [[None]]]
)
def test_validate_centers_rejects_invalid_input(values):
    with pytest.raises(ValueError):
        validate_centers(values)


@pytest.mark.parametrize("name", ["gap", "absent"])
def test_collect_center_sets_rejects_incomplete_or_missing_set(spark, name):
    centers_df = create_local_df(
        spark,
        [("gap", 1, [0.0])],
        "center_set string, cluster_idx int, center array<double>",
    )
    with pytest.raises(ValueError, match=name):
        collect_center_sets(centers_df, [name])


def test_assignments_are_partitioned_by_cluster_and_invalid_rows_quarantined(
    spark, awkward_dir, tmp_path
):
    rows = audits.assign_nearest_center(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    partition_dirs = {
        path.name for path in (tmp_path / "clusters").glob("cluster_idx=*")
    }
    assert partition_dirs == {f"cluster_idx={row.cluster_idx}" for row in rows}
    assert len(rows) + pq.read_table(tmp_path / "quarantine").num_rows == len(
        bf.table(awkward_dir, "profile_points")
    )
