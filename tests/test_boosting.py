"""Tests for both boosting variants and extra trees, using naive reference implementations."""

import json
from unittest import mock

import numpy as np
import pytest

from panelrank.learning import histogram_boosting
from panelrank.learning.bins import fit_bins
from panelrank.learning.data import is_validation_row
from panelrank.learning.histogram_boosting import (
    TreeGrowthParams,
    fit_histogram_boosting,
)
from panelrank.learning.trees import extra_trees_importance
from panelrank.operators import blocks
from tests.support import to_pandas, make_training_rows


@pytest.fixture(scope="module")
def problem() -> tuple[np.ndarray, np.ndarray]:
    """Return a noisy three-class dataset with ties, nulls, a duplicate feature and a constant feature."""
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(0, [[60], [25], [2]], (3, 1500))
    noisy_logits = np.stack(
        [a / 20 - 1, (b > 12) * (a < 30) * 2.0, c * 1.0]
    ) + rng.gumbel(size=(3, 1500))
    return np.column_stack(
        [a / 7, np.where(b == 3, np.nan, -b), c, c, np.ones(1500)]
    ), noisy_logits.argmax(axis=0)


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def enumerate_splits(inputs: np.ndarray) -> list[np.ndarray]:
    """Return a mask of the rows above each candidate threshold, feature by feature. Nulls sort first."""
    return [
        column > value
        for column in np.nan_to_num(inputs, nan=-1e9).T
        for value in np.unique(column)[:-1]
    ]


def reference_tree_updates(
    splits: list[np.ndarray],
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: TreeGrowthParams,
) -> np.ndarray:
    """Return each row's score update from one tree grown leaf-wise with an exhaustive split search."""

    def leaf_value(mask: np.ndarray) -> float:
        return -gradients[mask].sum() / (hessians[mask].sum() + params.ridge)

    def make_leaf(mask: np.ndarray, depth: int) -> tuple:
        candidates = [
            (mask & ~split, mask & split)
            for split in splits
            if depth < params.max_depth
        ]
        candidates = [
            pair
            for pair in candidates
            if min(child.sum() for child in pair) >= params.min_leaf_rows
        ]
        gains = [
            gradients[mask].sum() * leaf_value(mask)
            - sum(gradients[child].sum() * leaf_value(child) for child in pair)
            for pair in candidates
        ]
        return (
            (max(gains), candidates[np.argmax(gains)], mask, depth)
            if candidates
            else (0, (), mask, depth)
        )

    leaves = [make_leaf(np.ones(len(gradients), bool), 0)]
    while (
        len(leaves) < params.max_leaves
        and max(gains := [leaf[0] for leaf in leaves]) > 0
    ):
        _, children, _, depth = leaves.pop(np.argmax(gains))
        leaves += [make_leaf(child, depth + 1) for child in children]
    return params.learning_rate * sum(
        mask * leaf_value(mask) for _, _, mask, _ in leaves
    )


@pytest.mark.parametrize(
    "settings",
    [{"max_depth": 9, "max_leaves": 7}, {"max_depth": 2, "learning_rate": 0.7}],
)
def test_histogram_trees_match_exhaustive_leaf_wise_reference(spark, problem, settings):
    inputs, targets = problem
    with mock.patch.object(histogram_boosting, "_ROUNDS_PER_STORE", 2):
        model = fit_histogram_boosting(
            make_training_rows(spark, *problem),
            max_rounds=3,
            stopping_share=0,
            **settings,
        )
    scores = np.tile(np.log(np.bincount(targets) / len(targets)), (len(targets), 1))
    for _ in range(3):
        derivatives = [
            (probs - (targets == k), probs * (1 - probs))
            for k, probs in enumerate(softmax(scores).T)
        ]
        scores += np.column_stack(
            [
                reference_tree_updates(
                    enumerate_splits(inputs), *grad_hess, TreeGrowthParams(**settings)
                )
                for grad_hess in derivatives
            ]
        )
    np.testing.assert_allclose(model.probabilities(inputs), softmax(scores), atol=1e-6)
    assert model.stopping_losses == []


def test_histogram_boosting_is_independent_of_partitioning(spark, problem):
    baseline_model = fit_histogram_boosting(
        make_training_rows(spark, *problem), max_rounds=2, max_depth=3
    )
    with mock.patch.object(blocks, "FETCHED_BYTES", 0), mock.patch.object(
        blocks, "_RESULTS_PER_MERGE", 3
    ):
        partitioned_model = fit_histogram_boosting(
            make_training_rows(spark, *problem, n_tasks=7), max_rounds=2, max_depth=3
        )
    assert partitioned_model.describe() == baseline_model.describe()


def test_early_stopping_uses_rows_held_out_from_training(spark, problem):
    (inputs, targets), training = problem, make_training_rows(spark, *problem)
    val_mask = to_pandas(
        training.rows.orderBy("id").selectExpr(f"{is_validation_row(['id'])} AS stops")
    ).stops.to_numpy()
    settings = {"learning_rate": 0.8, "max_depth": 3, "min_leaf_rows": 5}
    model = fit_histogram_boosting(training, patience=3, **settings)
    losses = model.stopping_losses
    best_round = len(model.rounds)
    assert 0 < best_round == np.argmin(losses) == len(losses) - 4
    class_priors = np.bincount(targets[~val_mask]) / np.sum(~val_mask)
    assert losses[0] == pytest.approx(
        -np.log(class_priors[targets[val_mask]]).mean(), rel=1e-11
    )
    assert losses[best_round] == pytest.approx(
        -np.log(model.probabilities(inputs)[val_mask, targets[val_mask]]).mean(),
        rel=1e-11,
    )

    assert (
        model.limited(1).describe()
        == fit_histogram_boosting(training, max_rounds=1, **settings).describe()
    )
    train_split = make_training_rows(spark, inputs[~val_mask], targets[~val_mask])
    baseline_model = fit_histogram_boosting(
        train_split, max_rounds=1, stopping_share=0, **settings
    )
    assert baseline_model.describe()["rounds"] == model.limited(1).describe()["rounds"]


def test_bins_are_balanced_and_bounded_with_separate_null_bin(spark):
    inputs = np.random.default_rng(0).lognormal(size=(4000, 1)) * [1, np.nan]
    inputs[:50, 0] = np.nan
    bins = fit_bins(
        make_training_rows(spark, inputs, np.zeros(4000, int)),
        max_bins=11,
        edge_rows=2000,
    )
    sizes = np.bincount(bins.codes(inputs)[:, 0])
    assert (
        sizes[0] == 50
        and len(sizes) == 11
        and 300 < sizes[1:].min() < sizes[1:].max() < 500
    )
    assert not bins.codes(inputs)[:, 1].any()


def test_extra_trees_select_informative_features_and_share_importance_between_duplicates(
    spark,
):
    noise_exprs = [f"pmod(xxhash64(id, {i}), 1000) AS noise{i}" for i in range(8)]
    df = spark.range(3000).selectExpr(
        *noise_exprs, "id % 2 AS flag", "id % 2 AS twin", "double(NULL) AS nothing"
    )
    labelled_df = df.selectExpr("*", "300 * flag + noise5 / 4 AS target")
    ranked = to_pandas(
        extra_trees_importance(
            labelled_df, df.columns, "target", n_trees=40, depth=4, n_selected=3
        )
    )
    by_name = ranked.set_index("feature_name")
    assert set(ranked.feature_name[ranked.selected]) == {"flag", "twin", "noise5"}
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert (
        min(by_name.importance[["flag", "twin"]]) > 0.2
        and by_name.n_splits[["flag", "twin"]].sum() == 40
    )
    assert (by_name.importance["nothing"], by_name.n_splits["nothing"]) == (0, 0)


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_importance_is_zero_for_constant_target(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id AS b", "id AS a", "0.1D AS target")
    ranked = extra_trees_importance(
        df, ["b", "a"], "target", n_trees=2, n_selected=1
    ).collect()
    assert ranked == [("a", 0, 0, 1, True), ("b", 0, 0, 2, False)]
