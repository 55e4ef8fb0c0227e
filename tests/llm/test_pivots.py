"""Test the pivot index against brute-force pairwise cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pytest

from panelrank.llm import pivots
from panelrank.llm.pivots import PivotIndexConfig, embedding_groups
from tests.llm.support import (
    documents,
    reference_components,
    sort_rows,
    collect_sorted_rows,
)

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def make_vectors_with_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return one random unit vector per input vector, with exactly the given cosine similarity to it."""
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=normalized.shape)
    orthogonal -= (orthogonal * normalized).sum(axis=1, keepdims=True) * normalized
    return cosine * normalized + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


@pytest.mark.parametrize("width", [3, 64])
def test_high_recall_just_above_threshold_and_no_links_below(spark, width):
    rng = np.random.default_rng(width)
    originals = rng.normal(size=(1000, width))
    vectors = np.vstack(
        [
            originals,
            make_vectors_with_cosine(rng, originals[:500], 0.9801),
            make_vectors_with_cosine(rng, originals[500:], 0.9799),
        ]
    )
    rows = [
        (vec_id, vector, str(vec_id % 1000))
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    n_links = (
        embedding_groups(documents(spark, rows, SCHEMA))
        .orderBy("vec_id")
        .toArrow()["n_links"]
        .to_numpy()
    )
    assert n_links[1000:1500].mean() >= 0.97 and not n_links[1500:].any()
    assert (n_links[:1000] == n_links[1000:]).all()


@pytest.mark.parametrize(
    "cosines", [[0.991] * 3, [0.999, 0.995, 0.986]], ids=["loose", "core and fringe"]
)
def test_cluster_split_into_small_tiles_matches_brute_force(spark, cosines):
    rng = np.random.default_rng(0)
    centres = np.tile(rng.normal(size=32), (50, 1))
    cluster = np.vstack(
        [make_vectors_with_cosine(rng, centres, cosine) for cosine in cosines]
    )
    vectors = rng.permutation(
        np.vstack(
            [
                cluster,
                cluster[:20],
                np.tile(cluster[0], (60, 1)),
                rng.normal(size=(20, 32)),
            ]
        )
    )
    labels = rng.choice(["a", "b"], len(vectors), p=[0.8, 0.2])
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_link = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    component_ids = [
        min(group)
        for group in reference_components(
            range(len(normalized)), np.argwhere(is_link).tolist()
        ).values()
    ]

    df = documents(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert collect_sorted_rows(
        embedding_groups(df, index=PivotIndexConfig(tile_rows=25))
    ) == sort_rows(
        (i, int(is_link[i].sum()), component_id, component_id == i)
        for i, component_id in enumerate(component_ids)
    )


def test_dense_cluster_is_linked_without_tiled_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(1)
    index = PivotIndexConfig(tile_rows=50)
    tiled_row_counts = []
    vectors = np.vstack(
        [
            make_vectors_with_cosine(
                rng, np.tile(rng.normal(size=32), (3000, 1)), 0.997
            ),
            rng.normal(size=(500, 32)),
        ]
    )

    def spy_on_tiles(*args, original_tiles=pivots._tiles):
        tiled_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(pivots, "_tiles", spy_on_tiles)
    df = documents(
        spark,
        [(vec_id, vector, "a") for vec_id, vector in enumerate(vectors.tolist())],
        SCHEMA,
    )
    assert collect_sorted_rows(
        embedding_groups(df, index=index), "vec_id", "n_links", "component_id"
    ) == sort_rows(
        (vec_id, 2999, 0) if vec_id < 3000 else (vec_id, 0, vec_id)
        for vec_id in range(len(vectors))
    )
    assert tiled_row_counts[0] <= len(vectors) * math.comb(index.posted_pivots, 2)


def test_exhaustive_index_finds_all_links_at_threshold_too_low_for_pivots(spark):
    normalized = make_vectors_with_cosine(
        rng := np.random.default_rng(2), rng.normal(size=(400, 48)), 0.5
    )
    df = documents(
        spark,
        [(vec_id, vector, "a") for vec_id, vector in enumerate(normalized.tolist())],
        SCHEMA,
    )
    actual = (
        embedding_groups(df, 0.45, replace(pivots.EXHAUSTIVE, tile_rows=90))
        .orderBy("vec_id")
        .toArrow()
    )
    assert (
        actual["n_links"].to_pylist()
        == ((normalized @ normalized.T >= 0.45).sum(axis=1) - 1).tolist()
        != [0] * 400
    )


def test_edge_case_rows(spark):
    unlinked_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 2.0, 0.0], [-1.0, -2.0]]
    rows = [(vec_id, vector, "a") for vec_id, vector in enumerate(unlinked_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], "b"),
        (None, [1.0, 2.0], "a"),
    ]
    linked_rows = [
        (31, [1.0, 2.0], "a"),
        (31, [1.0, 2.0], "a"),
        (30, [1e300, 2e300], "a"),
        (32, [1e-300, 2e-300], "a"),
    ]
    assert collect_sorted_rows(
        embedding_groups(documents(spark, rows + linked_rows, SCHEMA))
    ) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
        + [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in linked_rows]
    )


def test_empty_table_has_no_groups(spark):
    assert not embedding_groups(documents(spark, [], SCHEMA)).collect()
