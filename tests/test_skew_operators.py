"""Tests for skew-aware operators, checked against brute force under the default and large-scale plans."""

from contextlib import nullcontext

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelrank.operators import expanding, skew
from panelrank.operators.expanding import (
    select_in_ranges,
    with_approximate_quartiles,
    with_expanding_statistics,
)
from panelrank.operators.inner_products import search_boxes, top_inner_products
from panelrank.operators.joins import join_lookup
from panelrank.operators.ordering import dense_index, with_running_totals
from panelrank.operators.quantiles import describe_groups
from panelrank.operators.skew import (
    SLICE,
    slice_count,
    slice_in_order,
    split_large_groups,
)
from panelrank.sources.workspace import materialize
from tests.support import (
    to_pandas,
    is_near_quantile,
    force_large_scale_plans,
    options,
    to_sorted_records,
)

FEATURES = ["flag", "x", "y"]


def table(spark, pdf: pd.DataFrame):
    return materialize(
        spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    )


@pytest.fixture(params=["plain", "large scale"])
def plans(request, spark):
    plan_context = (
        force_large_scale_plans(spark, slice_rows=150)
        if request.param == "large scale"
        else nullcontext()
    )
    with plan_context, options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 64}
    ):
        yield


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Return skewed data: hot keys with increasing, decreasing and heavily tied values, plus many small groups."""
    rng = np.random.default_rng(0)
    groups = {
        "rising": np.arange(900) + rng.normal(0, 20, 900),
        "falling": 1e9 - np.arange(600) * 0.25,
        "tied": rng.choice([0.0, 5.0, 5.0, 5.0, -7.5], 900),
        **{f"small {size}": rng.normal(size=size).round(1) for size in range(1, 30)},
    }
    pdf = pd.concat(
        pd.DataFrame({"key": key, "step": np.arange(len(values)), "x": values})
        for key, values in groups.items()
    )
    return pdf.sample(frac=1, random_state=1)


def sort_by_key_and_step(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["key", "step"], ignore_index=True)


def test_hot_keys_are_detected_and_split_evenly(spark, skewed):
    with force_large_scale_plans(spark, slice_rows=150):
        df = table(spark, skewed)
        split = split_large_groups(df, ["key"])
        sliced = to_pandas(
            slice_in_order(
                split.large, ["key"], ["step"], slice_count(df, split.large_rows)
            )
        )
    assert set(sliced.key) == {"rising", "falling", "tied"}
    assert len(sliced) + split.regular.count() == len(skewed)
    assert sliced[SLICE].value_counts().max() < 200


def test_running_totals_treat_null_as_a_key(spark, skewed, plans):
    pdf = skewed.assign(key=skewed.key.replace("tied", None))
    actual = sort_by_key_and_step(
        to_pandas(
            with_running_totals(
                table(spark, pdf), ["key"], [F.desc("step")], {"place": "1"}, {"n": "1"}
            )
        )
    )
    sizes = actual.groupby("key", dropna=False).step.transform("size")
    assert len(actual) == len(pdf)
    assert (actual.n == sizes).all() and (actual.place == sizes - actual.step).all()


def test_dense_index(spark, skewed):
    assert to_sorted_records(dense_index(table(spark, skewed), "key", "index")) == [
        (k, i) for i, k in enumerate(sorted(set(skewed.key)))
    ]


def test_exact_quantiles(spark, skewed, plans):
    quantiles = {"least": 0.0, "low": 0.01, "middle": 0.5, "most": 1.0}
    actual = (
        to_pandas(describe_groups(table(spark, skewed), ["key"], "x", quantiles))
        .set_index("key")
        .sort_index()
    )
    for name, q in quantiles.items():
        np.testing.assert_allclose(
            actual[name], skewed.groupby("key").x.quantile(q), rtol=1e-14, atol=1e-12
        )
    np.testing.assert_allclose(actual.std_value, skewed.groupby("key").x.std())


def test_expanding_statistics(spark, skewed, plans):
    actual = sort_by_key_and_step(
        to_pandas(
            with_expanding_statistics(table(spark, skewed), ["key"], ["step"], "x", "x")
        )
    )
    groups = sort_by_key_and_step(skewed).groupby("key").x
    window = groups.expanding()
    exact = {
        "min": window.min(),
        "max": window.max(),
        "count": window.count(),
        "last": groups.shift().fillna(actual.x),
    }
    exact |= {
        "p25": window.quantile(0.25),
        "median": window.median(),
        "p75": window.quantile(0.75),
        "mean": window.mean(),
    }
    for name, expected in exact.items():
        np.testing.assert_allclose(
            actual[f"{name}_x"], expected, rtol=1e-13, atol=1e-12, err_msg=name
        )
    np.testing.assert_allclose(
        actual.std_x, window.std().fillna(0), rtol=1e-7, atol=1e-7
    )


def test_expanding_quartiles_are_exact_with_deep_band_tree(spark, skewed, monkeypatch):
    monkeypatch.setattr(expanding, "_BAND_TREE_BITS", 2)
    with force_large_scale_plans(spark, slice_rows=150):
        actual = sort_by_key_and_step(
            to_pandas(
                with_expanding_statistics(
                    table(spark, skewed), ["key"], ["step"], "x", "x"
                )
            )
        )
    for name, q in {"p25_x": 0.25, "median_x": 0.5, "p75_x": 0.75}.items():
        np.testing.assert_allclose(
            actual[name],
            actual.groupby("key").x.expanding().quantile(q),
            rtol=1e-13,
            atol=1e-12,
        )


def test_approx_quartiles_are_within_rank_error_and_independent_of_size_options(
    spark, skewed
):
    def compute_quartiles() -> pd.DataFrame:
        return sort_by_key_and_step(
            to_pandas(
                with_approximate_quartiles(
                    table(spark, skewed), ["key"], ["step"], "x", "x"
                )
            )
        )

    with force_large_scale_plans(spark, slice_rows=150):
        actual = compute_quartiles()
    pd.testing.assert_frame_equal(actual, compute_quartiles(), check_exact=True)
    for _, history in actual.groupby("key"):
        for name, q in {"p25_x": 0.25, "median_x": 0.5, "p75_x": 0.75}.items():
            assert all(
                is_near_quantile(estimate, history.x[: n + 1], q, 0.008)
                for n, estimate in enumerate(history[name])
            )
    assert ((actual.p25_x <= actual.median_x) & (actual.median_x <= actual.p75_x)).all()
    assert not np.allclose(
        actual.median_x, actual.groupby("key").x.expanding().median(), rtol=0, atol=1e-6
    )


def test_approx_quartiles_are_within_rank_error_after_compaction(spark):
    increasing_df = materialize(
        spark.range(600_000).selectExpr("0 AS key", "id", "double(id) AS x")
    )
    actual = to_pandas(
        with_approximate_quartiles(increasing_df, ["key"], ["id"], "x", "x")
    )
    assert len(actual) == 600_000 and (actual.count_x == actual.id + 1).all()
    for name, q in {"p25_x": 0.25, "median_x": 0.5, "p75_x": 0.75}.items():
        assert ((actual[name] - q * actual.id).abs() <= 0.008 * actual.count_x).all()


def test_large_groups_are_split_when_broadcast_limit_is_exceeded(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", 1)
    with force_large_scale_plans(spark, slice_rows=150):
        split = split_large_groups(table(spark, skewed), ["key"])
    assert (
        set(to_pandas(split.large).key) == {"rising", "falling", "tied"}
        and split.regular.count() == len(skewed) - 2400
    )


def test_weighted_selection():
    rng = np.random.default_rng(1)
    values = rng.integers(-9, 9, 200).astype(float)
    weights = rng.integers(1, 5, 200)
    starts = rng.integers(0, 199, 500)
    ends = rng.integers(starts + 1, 201)
    ranges = [
        np.sort(np.repeat(values[start:end], weights[start:end]))
        for start, end in zip(starts, ends)
    ]
    ranks = rng.integers([len(segment) for segment in ranges])
    assert select_in_ranges(values, weights, starts, ends, ranks).tolist() == [
        segment[k] for segment, k in zip(ranges, ranks)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join(spark, skewed, plans, how):
    lookup = pd.DataFrame(
        {"key": ["rising", "tied", "small 3", "absent"], "extra": [1.0, 2.0, 3.0, 4.0]}
    )
    actual = sort_by_key_and_step(
        to_pandas(join_lookup(table(spark, skewed), table(spark, lookup), ["key"], how))
    )
    pd.testing.assert_frame_equal(
        actual, sort_by_key_and_step(skewed.merge(lookup, how))
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with force_large_scale_plans(spark, slice_rows=50), options(
        spark, shuffle_join_conf
    ):
        joined = join_lookup(
            table(spark, skewed),
            table(spark, skewed[["key"]].drop_duplicates()),
            ["key"],
            "inner",
        )
        partitions = to_pandas(
            joined.select("key", F.spark_partition_id().alias("task"))
        )
    assert partitions[partitions.key == "tied"].task.value_counts().max() < 450


@pytest.fixture(scope="module")
def clouds() -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return query and reference points on a grid, so that distances tie.

    A third of each set shares a single location, and one query is an outlier.
    """
    rng = np.random.default_rng(2)
    queries, points = (
        np.column_stack([rng.integers(0, 2, n), rng.integers(0, 40, (n, 2)) / 40])
        for n in (450, 1200)
    )
    queries[::3], points[::3], queries[1] = [1, 0.5, 0.5], [1, 0.5, 0.5], [9, -9, 9]
    return (
        pd.DataFrame(queries, columns=FEATURES).assign(query=np.arange(450)),
        pd.DataFrame(points, columns=FEATURES).assign(point=np.arange(1200)),
    )


def pairwise_distances(point_clouds, norm_order: float) -> np.ndarray:
    queries, points = (pdf[FEATURES].to_numpy() for pdf in point_clouds)
    return np.linalg.norm(queries[:, None] - points, ord=norm_order, axis=2).round(9)


def test_top_inner_products(spark, plans):
    rng = np.random.default_rng(3)
    users = rng.integers(-3, 4, (80, 4)).astype(np.float32)
    items = (
        rng.integers(-3, 4, (700, 4)) * rng.choice([0, 1, 1, 2, 5], (700, 1))
    ).astype(np.float32)
    users[0] = 0
    seen = rng.random((80, 700)) < np.array([0.5, 1.0, 0.99] + [0.1] * 77)[:, None]
    actual = top_inner_products(
        table(spark, pd.DataFrame({"user_id": np.arange(80), "factors": list(users)})),
        table(spark, pd.DataFrame({"item_id": np.arange(700), "factors": list(items)})),
        table(spark, pd.DataFrame(np.argwhere(seen), columns=["user_id", "item_id"])),
        n_factors=4,
        k=10,
    )
    scores = users @ items.T
    assert to_sorted_records(actual) == [
        (user, rank, item, scores[user, item])
        for user in range(80)
        for rank, item in enumerate(
            sorted(np.flatnonzero(~seen[user]), key=lambda i: -scores[user, i])[:10], 1
        )
    ]


def test_scored_pair_fraction_decreases_as_item_count_grows(spark):
    def compute_scored_fraction(n_items: int) -> float:
        # Use unit vectors so that norm-based bounds cannot prune any items.
        item_factors = np.random.default_rng(n_items).normal(size=(n_items, 8))
        item_factors /= np.linalg.norm(item_factors, axis=1, keepdims=True)
        items_df = table(
            spark,
            pd.DataFrame(
                {"item_id": np.arange(n_items), "factors": list(item_factors)}
            ),
        )
        return to_pandas(
            search_boxes(users_df, items_df, empty_seen_df, n_factors=8, k=10)
        ).n_scored.sum() / (50 * n_items)

    user_factors = np.random.default_rng(4).normal(size=(50, 8))
    users_df = table(
        spark, pd.DataFrame({"user_id": np.arange(50), "factors": list(user_factors)})
    )
    empty_seen_df = users_df.selectExpr("user_id", "user_id AS item_id").where("false")
    small_catalog_fraction = compute_scored_fraction(4_000)
    large_catalog_fraction = compute_scored_fraction(128_000)
    assert (
        large_catalog_fraction < small_catalog_fraction / 2
        and large_catalog_fraction < 0.1
    )
