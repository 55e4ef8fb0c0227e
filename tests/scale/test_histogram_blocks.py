"""Tests for the large, column-major blocks used by histogram boosting."""

from dataclasses import replace

import numpy as np

from panelrank.learning.histogram_boosting import BinnedRows, build_binned_blocks
from panelrank.learning.predictors import Tree
from panelrank.operators.blocks import add_each
from tests.support import make_training_rows


def test_blocks_span_batches_and_sums_are_exact_at_max_hessian(spark):
    training = make_training_rows(
        spark, np.ones((40_000, 1)), np.arange(40_000) % 4 // 3
    )
    training = replace(training, rows=training.rows.coalesce(1))
    bins, blocks = build_binned_blocks(training, "false", n_scores=2, max_bins=3)
    with blocks:
        assert blocks.combine(lambda block: len(block["targets"]), merge=max) == 32_767
        root_histograms, _ = blocks.combine(
            BinnedRows(bins, np.zeros(2)).open_round, merge=add_each
        )
    assert root_histograms[:, :, 1].tolist() == [
        [sign * 10_000 << 24, 10_000 << 24, 40_000] for sign in (-1, 1)
    ]


def test_columnar_and_row_wise_traversal_reach_same_leaves():
    rng = np.random.default_rng(0)
    inputs = np.where(rng.random((500, 4)) < 0.1, np.nan, rng.random((500, 4)))
    for n_splits in (0, 5, 127, 200):
        nodes = np.arange(2 * n_splits + 1)
        tree = Tree(
            nodes % 4,
            rng.random(len(nodes)),
            np.where(nodes < n_splits, 2 * nodes + 1, 0),
            nodes,
        )
        assert (tree.column_leaves(inputs.T) == tree.leaves(inputs)).all()
