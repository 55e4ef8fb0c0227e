"""Histogram-based regression trees, trained jointly for many folds and feature sets.

The algorithm matches Spark ML's ``DecisionTreeRegressor``: 32 bins per feature are fitted on a sample, and each node
takes the split that most reduces the squared error over all training rows. Spark ML scans and projects the table
several times per tree. Here it is scanned and binned once, and each pass over the binned data grows all trees a level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa

from panelrank.functions.draws import uniform
from panelrank.functions.sql import literal
from panelrank.learning.bins import Bins, fit_midpoint_bins
from panelrank.learning.data import TrainingRows
from panelrank.learning.histogram_boosting import TreeGrowthParams, TreeGrower
from panelrank.learning.kernel import RegressionProblem
from panelrank.learning.predictors import Tree
from panelrank.learning.trees import MIN_LEAF_ROWS, TREE_DEPTH
from panelrank.operators.blocks import Block, add_each

# Spark ML's 32 bins plus the null bin, which stays empty, and the approximate sample size for fitting bin edges.
_BINS, _EDGE_ROWS = 33, 12_000

# Targets are quantized to this many levels so that their sums are exact under any partitioning.
_TARGET_QUANTIZATION_LEVELS = 1 << 24

_BLOCK_ROWS = 4096
_ROOT_ONLY_TREE = Tree(*np.zeros((4, 1), int))


@dataclass(frozen=True)
class TreeModel:
    """A regression `tree` over a problem's inputs, with node values in quantized target units."""

    problem: RegressionProblem
    tree: Tree

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return predictions on the original target scale."""
        (low, high), quantized = self.problem.target_range, self.tree.predict(
            self.problem.inputs.apply(batch)
        )
        return np.clip(
            low + (high - low) * quantized / _TARGET_QUANTIZATION_LEVELS, low, high
        )


def fit_fold_trees(
    training: TrainingRows,
    problems: Sequence[RegressionProblem],
    depth: int = TREE_DEPTH,
    min_leaf_rows: int = MIN_LEAF_ROWS,
) -> list[TreeModel]:
    """Fit one tree per problem. Rows need a ``fold`` column, and the features must include every problem's columns."""
    sample_filter = f"{uniform(training.keys, 'bin edges')} < {literal(_EDGE_ROWS / max(training.n_rows, 1))}"
    sample = (
        training.rows.filter(sample_filter).select("fold", *training.features).toArrow()
    )
    folds = sample["fold"].to_numpy()
    bins = [
        fit_midpoint_bins(
            problem.inputs.apply(sample)[folds != problem.held_out], _BINS
        )
        for problem in problems
    ]
    build_block = partial(_build_binned_block, list(training.features), problems, bins)
    with training.blocks(
        build_block, "fold", "target", block_rows=_BLOCK_ROWS
    ) as blocks:

        def aggregate_histograms(
            trees: Sequence[Tree], places: Sequence[Sequence[int]]
        ) -> list[np.ndarray]:
            n_bytes = (
                3
                * 8
                * sum(
                    len(leaves) * int(tree_bins.starts[-1])
                    for leaves, tree_bins in zip(places, bins)
                )
            )
            return blocks.combine(
                partial(_compute_leaf_histograms, bins, trees, places),
                n_bytes,
                add_each,
            )

        params = TreeGrowthParams(1.0, depth, 1 << depth, min_leaf_rows, ridge=0.0)
        root_hists = aggregate_histograms(
            [_ROOT_ONLY_TREE] * len(problems), [[0]] * len(problems)
        )
        growers = [
            TreeGrower(hist, tree_bins, params)
            for (hist,), tree_bins in zip(root_hists, bins, strict=True)
        ]
        while any(pending := [grower.wanted() for grower in growers]):
            hists = aggregate_histograms(
                [grower.tree(by_bins=True) for grower in growers],
                list(map(list, pending)),
            )
            for grower, parents, tree_hists in zip(
                growers, pending, hists, strict=True
            ):
                for parent, hist in zip(parents.values(), tree_hists, strict=True):
                    grower.learn(parent, hist)
    return [
        TreeModel(problem, grower.tree()) for problem, grower in zip(problems, growers)
    ]


def _build_binned_block(
    features: Sequence[str],
    problems: Sequence[RegressionProblem],
    bins: Sequence[Bins],
    inputs: np.ndarray,
    folds: np.ndarray,
    targets: np.ndarray,
) -> Block:
    """Build a block of each problem's training rows: feature-major bin `codes` and quantized targets (`steps`)."""
    batch = pa.record_batch(list(inputs.T), names=features)
    block = {"codes": [], "steps": []}
    for problem, tree_bins in zip(problems, bins, strict=True):
        (low, high), is_training = problem.target_range, folds != problem.held_out
        block["codes"].append(
            np.ascontiguousarray(
                tree_bins.codes(problem.inputs.apply(batch)[is_training]).T
            )
        )
        scaled_targets = (targets[is_training] - low) / ((high - low) or 1.0)
        block["steps"].append(
            np.rint(scaled_targets * _TARGET_QUANTIZATION_LEVELS).astype(np.int32)
        )
    return block


def _compute_leaf_histograms(
    bins: Sequence[Bins],
    trees: Sequence[Tree],
    places: Sequence[Sequence[int]],
    block: Block,
) -> list[np.ndarray]:
    """Compute each tree's histograms for the leaf indices in `places`, using gradient -target and Hessian 1."""
    hists = []
    for tree_bins, tree, leaves, codes, targets in zip(
        bins, trees, places, block["codes"], block["steps"], strict=True
    ):
        node_to_slot, shape = np.full(len(tree.left), -1), (
            len(leaves),
            tree_bins.starts[-1],
        )
        node_to_slot[leaves] = np.arange(len(leaves))
        slots = node_to_slot.take(tree.column_leaves(codes))
        row_idx = np.flatnonzero(slots >= 0)
        flat_idx = (
            codes.take(row_idx, axis=1)
            + tree_bins.starts[:-1, None]
            + slots[row_idx] * shape[1]
        ).ravel()
        gradients, counts = (
            np.bincount(flat_idx, weights, np.prod(shape))
            .reshape(shape)
            .astype(np.int64)
            for weights in (np.tile(-1.0 * targets[row_idx], len(codes)), None)
        )
        hists.append(np.stack([gradients, counts, counts], axis=1))
    return hists
