"""Tests for high-dimensional nearest neighbors and label spreading, checked against dense distance matrices."""

from contextlib import nullcontext

import numpy as np
import pyarrow.parquet as pq
import pytest
from panelrank.operators.projections import ProjectionHash, Vectors, find_nearest_points
from panelrank.operators.wide_neighbors import HashingConfig, approximate_neighbors
from panelrank.plans.vectors.votes import (
    approx_wide_neighbor_vote,
    classify_by_approx_knn,
)
from panelrank.sources.schemas import EMBEDDINGS
from panelrank.sources.tables import create_local_dataframe
from tests.support import (
    to_pandas,
    force_large_scale_plans,
    to_sorted_records,
    sample_dir,
)

KEYS = ["srch_id", "prop_id"]


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with an infinite diagonal to exclude self-matches."""
    return np.array(
        [np.linalg.norm(points - point, axis=1) for point in points]
    ) + np.diag([np.inf] * len(points))


def neighbor_recall(
    points: np.ndarray, indices: np.ndarray, reported_distances: np.ndarray
) -> float:
    distances = pairwise_distances(points)
    k = indices.shape[1]
    np.testing.assert_allclose(
        reported_distances, np.take_along_axis(distances, indices, 1), atol=1e-9
    )
    assert (np.diff(reported_distances) >= 0).all() and np.diff(np.sort(indices)).all()
    return (reported_distances <= np.sort(distances)[:, k - 1 : k] + 1e-9).mean()


def make_points_with_duplicates(n_rows: int) -> np.ndarray:
    """Generate points far from the origin: one third each of duplicates, near-duplicates and scattered points."""
    rng = np.random.default_rng(8)
    centers = rng.normal(100, 1, (3, 24))
    scales = np.array([[0], [1e-3], [1]])
    clusters = np.arange(n_rows) % 3
    return (
        (centers[clusters] + scales[clusters] * rng.normal(size=(n_rows, 24)))
        .astype(np.float32)
        .astype(float)
    )


def test_approx_knn_has_high_recall_and_predicts_by_majority_vote(spark):
    table = (
        pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pandas()
    )
    votes = to_pandas(
        approx_wide_neighbor_vote(spark, sample_dir("sf0.1")).orderBy("vec_id")
    )
    indices = np.searchsorted(table.vec_id, np.stack(votes.neighbor_ids))
    assert votes.label.tolist() == table.label.tolist() and indices.shape[1] == 5
    assert (
        neighbor_recall(
            np.stack(table.embedding).astype(float), indices, np.stack(votes.distances)
        )
        > 0.92
    )
    assert votes.predicted_label.tolist() == [
        np.bincount(labels).argmax() for labels in table.label.to_numpy()[indices]
    ]


@pytest.mark.parametrize("splits_buckets", [False, True])
def test_recall_stays_high_with_duplicates_and_dense_clusters(spark, splits_buckets):
    points = make_points_with_duplicates(1200)
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id long, vector array<float>"
    )
    with (
        force_large_scale_plans(spark, slice_rows=60)
        if splits_buckets
        else nullcontext()
    ):
        neighbors_df = approximate_neighbors(
            df, "id", "vector", 3, HashingConfig(n_probes=2)
        )
    neighbors = to_pandas(
        neighbors_df.orderBy("id").select("neighbors.id", "neighbors.distance")
    )
    indices = np.stack(neighbors.id)
    distances = np.stack(neighbors.distance)
    assert (
        neighbor_recall(points, indices, distances) > 0.92 and not distances[::3].any()
    )


def test_buckets_stay_balanced_with_duplicates_and_small_training_sample():
    vectors = Vectors(np.arange(60_000), make_points_with_duplicates(60_000))
    hash_table = ProjectionHash.fit(vectors.take(slice(2000)), n_bits=8, seed=[0])
    probes = hash_table.buckets(vectors, 3)
    assert np.bincount(probes[:, 0]).max() < 4 * 60_000 / 256
    assert (probes[:, :1] == hash_table.buckets(vectors)).all() and np.diff(
        np.sort(probes)
    ).all()


def test_outlier_vector_does_not_reduce_distance_precision():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(50, 8)), np.full(8, 1e30)]
    )
    _, distances = find_nearest_points(points, points, 2)
    np.testing.assert_allclose(
        distances.max(axis=1), pairwise_distances(points).min(axis=1)
    )


def test_knn_drops_invalid_vectors_and_matches_only_equal_dimensions(spark):
    invalid = [None, [], [1.0, None], [1.0, float("nan")], [float("-inf"), 1.0]]
    valid = [
        ([0.0, 0.0], 7),
        ([0.0, 0.0], 3),
        ([3.0, 4.0], None),
        ([9.0], 1),
        ([1.0] * 3, None),
        ([1.0] * 3, 2),
    ]
    rows = [
        (vec_id, *record)
        for vec_id, record in enumerate([*valid, *((vector, 0) for vector in invalid)])
    ]
    assert to_sorted_records(
        classify_by_approx_knn(create_local_dataframe(spark, rows, EMBEDDINGS))
    ) == [
        (0, 7, [1, 2], [0, 5], 3),
        (1, 3, [0, 2], [0, 5], 7),
        (2, None, [0, 1], [5, 5], 3),
        (3, 1, [], [], None),
        (4, None, [5], [0], 2),
        (5, 2, [4], [0], None),
    ]
    assert classify_by_approx_knn(
        create_local_dataframe(spark, [], EMBEDDINGS)
    ).isEmpty()


def test_small_buckets_yield_k_neighbors_and_unmet_recall_target_raises(spark):
    points = np.random.default_rng(0).normal(size=(300, 30))
    df = create_local_dataframe(
        spark, enumerate(points.tolist()), "id long, vector array<double>"
    )
    neighbors_df = approximate_neighbors(
        df, "id", "vector", 5, HashingConfig(recall=0.01, bucket_rows=2, n_probes=1)
    )
    assert neighbors_df.where("size(array_distinct(neighbors.id)) = 5").count() == 300
    with pytest.raises(ValueError, match="find only"):
        approximate_neighbors(df, "id", "vector", 5, HashingConfig(max_tables=1))


def reference_normalized_adjacency(points: np.ndarray, k: int) -> np.ndarray:
    adjacency = np.zeros((len(points), len(points)))
    np.put_along_axis(
        adjacency,
        np.argsort(pairwise_distances(points).round(9), axis=1, kind="stable")[:, :k],
        1,
        1,
    )
    degrees = np.maximum(adjacency.sum(axis=0), 1)
    return adjacency / np.sqrt(np.outer(degrees, degrees))
