"""Test k-means with heap-ordered bounds against a naive implementation using exact Python integers."""

import hashlib
import math

import numpy as np
import pytest

from panelrank.llm import centroids
from panelrank.llm.corpus import read_corpus_table
from panelrank.session import map_concurrently
from tests.llm.support import documents, sort_rows, collect_sorted_rows
from tests.support import sample_dir

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_kmeans(
    rows: list[tuple], dimensions: int, k: int, n_iterations: int
) -> tuple[list[tuple], list[list[int]]]:
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    by_hash = sorted(
        valid_rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"3:{row[0]}".encode()).hexdigest(),
            row[1],
        ),
    )
    points, means = (
        np.array([point for _, point in subset], object)
        for subset in (valid_rows, by_hash[:k])
    )
    for iteration in range(n_iterations + 1):
        sq_dists = np.stack(
            [((points - mean) ** 2).sum(axis=1) for mean in means], axis=1
        )
        nearest = sq_dists.argmin(axis=1)
        for cluster in set(nearest) if iteration < n_iterations else ():
            means[cluster] = points[nearest == cluster].sum(axis=0) // int(
                (nearest == cluster).sum()
            )
    return [
        (row[0], int(cluster), dists[cluster])
        for row, cluster, dists in zip(valid_rows, nearest, sq_dists)
    ], means.tolist()


def test_matches_reference_kmeans_on_sample_and_edge_case_vectors(spark, tmp_path):
    rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir("sf0.001"), "embeddings"),
        "vec_id",
        "embedding",
    )
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([0.5] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows += [
        *enumerate(invalid_vectors, 9000),
        (None, [0.0] * 64),
        (-1, [-1e-9] * 64),
        *[rows[0]] * 200,
    ]
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assignments, means = reference_kmeans(rows, 64, 8, 10)
    inertias = [
        sum(sq_dist for _, label, sq_dist in assignments if label == cluster)
        for cluster in range(8)
    ]
    digests = [
        hashlib.sha256(",".join(map(str, mean)).encode()).hexdigest() for mean in means
    ]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert collect_sorted_rows(
        centroids.embedding_clusters(spark, str(tmp_path))
    ) == sort_rows(expected)


def test_bounds_prune_most_scans_without_changing_results(spark):
    rng = np.random.default_rng(0)
    rows = list(
        enumerate(
            (rng.normal(size=(3000, 2)) + 6 * rng.integers(0, 3, (3000, 2))).tolist()
        )
    )
    result = centroids.cluster_vectors(documents(spark, rows, SCHEMA), 2, 6, 7)
    assignments, means = reference_kmeans(rows, 2, 6, 7)
    assert (
        collect_sorted_rows(result.assignments) == sort_rows(assignments)
        and result.centroids == means
    )
    assert result.n_scanned[0] == 3000 and result.n_scanned[-1] < 1000
    assert [row.n_vectors for row in result.clusters.collect()] == np.bincount(
        [row[1] for row in assignments]
    ).tolist()


def test_handles_ties_empty_clusters_too_few_vectors_and_overflow(spark):
    grid = list(
        enumerate((np.random.default_rng(1).integers(-3, 4, (300, 2)) / 1024).tolist())
    )
    cases = [
        (grid, 9),
        ([(n, [0.25, -0.5]) for n in range(20)], 3),
        ([(1, [0.0, 1.0])], 4),
        (
            [*grid[:30], (400, [1e5, 3.3e5]), (401, [-3e38, 1.0]), (402, [-2e38, 7.0])],
            3,
        ),
    ]

    def assert_matches_reference(case: tuple) -> None:
        rows, k = case
        result = centroids.cluster_vectors(documents(spark, rows, SCHEMA), 2, k, 3)
        assignments, means = reference_kmeans(rows, 2, k, 3)
        expected = [
            (vec_id, cluster, sq_dist if sq_dist < 2**63 else None)
            for vec_id, cluster, sq_dist in assignments
        ]
        assert (
            collect_sorted_rows(result.assignments) == sort_rows(expected)
            and result.centroids == means
        )
        inertia = sum(sq_dist for *_, sq_dist in assignments)
        assert result.clusters.first().inertia == (inertia if inertia < 2**63 else None)

    map_concurrently(spark, assert_matches_reference, cases)


def test_all_invalid_vectors_return_no_rows(spark, tmp_path):
    documents(spark, [(1, None), (2, [1.0])], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(centroids.embedding_clusters(spark, str(tmp_path))) == []
    with pytest.raises(ValueError, match="Clusters times dimensions"):
        centroids.cluster_vectors(documents(spark, [], SCHEMA), 64, 0, 1)
