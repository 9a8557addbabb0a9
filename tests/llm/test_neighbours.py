"""Test multi-index nearest neighbour search against brute-force k-NN."""

import numpy as np
import pytest

from fairsketch.llm import queries
from fairsketch.llm.neighbours import Codebooks, build_multi_index
from fairsketch.runtime import create_local_df
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import read_table_rows


def make_vectors_df(spark, vectors):
    return create_local_df(
        spark, enumerate(map(list, vectors)), "vec_id bigint, embedding array<double>"
    )


def brute_force_knn(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        candidates = sorted(
            (float(np.linalg.norm(v - vectors[query_id])), vec_id)
            for vec_id, v in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(candidates[:k], start=1)
        ]
    return rows


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_nearest_embeddings(spark, corpus_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_table_rows(corpus_dir, "embeddings")
    }
    vectors = {
        vec_id: v
        for vec_id, v in vectors.items()
        if vec_id is not None and len(v) > 1 and v.any() and np.isfinite(v).all()
    }
    expected = brute_force_knn(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0), 10
    )
    actual = sorted(collect_rows(queries.nearest_embeddings(spark, corpus_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, neighbour_id, score, reported_recall in actual:
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbour_id]), rel=1e-14
        )
        assert (
            recall(actual, expected) == pytest.approx(reported_recall)
            and reported_recall >= 0.9
        )


def test_calibrated_depth_is_small_for_clustered_vectors_and_generalizes_to_new_queries(
    spark,
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 1, (60, 15))[rng.integers(60, size=4000)] + rng.normal(
        0, 0.3, (4000, 15)
    )
    vectors_df = make_vectors_df(spark, vectors)
    index = build_multi_index(vectors_df, max_sample=1500)
    depth = index.calibrate(vectors_df.where("vec_id % 20 = 1"), 10)
    assert index.cell_sizes.sum() == 4000 and depth.entries < 400
    actual = collect_rows(
        index.search(
            vectors_df.where("vec_id % 40 = 0"),
            10,
            depth.entries,
            shard_entries=300,
            block_queries=8,
        )
    )
    assert (
        recall(
            actual, brute_force_knn(dict(enumerate(vectors)), range(0, 4000, 40), 10)
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_when_duplicate_vectors_span_shards(spark):
    vectors = np.random.default_rng(1).integers(1, 4, (600, 6)).astype(float)
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, vectors)
    neighbours_df = build_multi_index(vectors_df).search(
        vectors_df.where("vec_id % 20 = 0"), 7, 600, shard_entries=32, block_queries=9
    )
    assert_rows_equal(
        neighbours_df, brute_force_knn(dict(enumerate(vectors)), range(0, 600, 20), 7)
    )


def test_search_handles_few_candidates_one_dimension_and_duplicate_rows(spark):
    vectors = [(0, [1.0]), (0, [1.0]), (1, [3.0]), (1, [3.0]), (2, [-1.0])]
    vectors_df = create_local_df(spark, vectors, "vec_id int, embedding array<float>")
    neighbours_df = build_multi_index(vectors_df).search(
        vectors_df.where("vec_id = 0"), 10, 20
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0)])


def test_traversal_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(2)
    first_codebook = rng.normal(size=(9, 2))
    second_codebook = rng.normal(size=(9, 3))
    query = rng.normal(size=5)
    distances = [
        np.linalg.norm(np.append(first_centroid, second_centroid) - query)
        for first_centroid in first_codebook
        for second_centroid in second_codebook
    ]
    assert [
        cell for _, cell in Codebooks(first_codebook, second_codebook).traverse(query)
    ] == np.argsort(distances).tolist()
