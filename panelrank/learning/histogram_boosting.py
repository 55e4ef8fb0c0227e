"""Histogram-based gradient-boosted trees for multiclass classification (Friedman, 2001; Ke et al., 2017).

Rows are binned once and stay on their executors. Each pass aggregates gradients, Hessians and counts per bin for the
pending nodes of every class's tree, so the data transferred does not grow with the row count. Only the smaller of two
siblings is aggregated: the other is derived by subtracting it from the parent. The sums are integers, which makes the
histogram subtraction exact and the trees independent of partitioning.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, repeat

import numpy as np

from panelrank.learning.bins import EDGE_SAMPLE_ROWS, MAX_BINS, Bins, fit_bins
from panelrank.learning.bundles import Bundles
from panelrank.learning.data import (
    MAX_ROWS_PER_TASK,
    VALIDATION_FRACTION,
    TrainingRows,
    is_validation_row,
)
from panelrank.learning.predictors import Predictor, Tree, log_softmax
from panelrank.operators.blocks import Block, Blocks, add_each

ROUNDS_WITHOUT_EARLY_STOPPING = 100

# Fixed-point scales: gradients and Hessians are summed in units of 1 / `_UNIT`, losses in units of 1 / `_LOSS_UNIT`.
_UNIT, _LOSS_UNIT = 1 << 24, 1 << 40

# Exclusive limit on rows per block, so one double can pack the count (low bits) and the exact Hessian sum (high bits).
_COUNT_LIMIT = 1 << 15

# Rounds between updates of the stored row scores. In between, every pass applies the newer trees on the fly.
_ROUNDS_PER_STORE = 8

# Prior for a class that appears only in the validation set.
_MIN_CLASS_PRIOR = 1e-15


@dataclass(frozen=True)
class BoostedTrees(Predictor):
    """A boosted ensemble: initial scores, one tree per round and class, and validation losses from round 0 onwards."""

    start: np.ndarray
    rounds: Sequence[Sequence[Tree]]
    stopping_losses: Sequence[float]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        scores = np.repeat(self.start[:, None], len(inputs), axis=1)
        columns = np.ascontiguousarray(inputs.T, float)
        return np.exp(log_softmax(add_tree_scores(scores, self.rounds, columns).T))

    def limited(self, max_rounds: int) -> "BoostedTrees":
        """Return the model that training for at most `max_rounds` rounds would produce."""
        losses = self.stopping_losses[: max_rounds + 1]
        return BoostedTrees(
            self.start,
            self.rounds[: np.argmin(losses) if losses else max_rounds],
            losses,
        )

    @classmethod
    def restore(cls, description: dict) -> "BoostedTrees":
        rounds = [
            [Tree.restore(tree) for tree in trees] for trees in description["rounds"]
        ]
        return cls(
            np.array(description["start"]), rounds, description["stopping_losses"]
        )


@dataclass(frozen=True)
class TreeGrowthParams:
    """Tree hyperparameters. `ridge` is an L2 penalty added to each leaf's Hessian, shrinking small leaves' values."""

    learning_rate: float = 0.1
    max_depth: int = 5
    max_leaves: int = 31
    min_leaf_rows: int = 20
    ridge: float = 1.0

    def __post_init__(self):
        if (
            min(self.learning_rate, self.max_depth, self.max_leaves, self.min_leaf_rows)
            <= 0
            or self.ridge < 0
        ):
            raise ValueError(f"The settings of the trees must be positive: {self}.")


def fit_histogram_boosting(
    training: TrainingRows,
    max_rounds: int = 500,
    patience: int = 10,
    stopping_share: float = VALIDATION_FRACTION,
    max_bins: int = MAX_BINS,
    edge_rows: int = EDGE_SAMPLE_ROWS,
    **growth_kwargs,
) -> BoostedTrees:
    """Fit boosted trees that minimise log loss, starting from the class priors. Extra kwargs go to `TreeGrowthParams`.

    A fraction `stopping_share` of the groups is held out for early stopping. Training stops after `patience`
    consecutive rounds without a new best validation loss, and the model is truncated to the best round. Without
    validation rows, training is capped at 100 rounds.
    """
    params = TreeGrowthParams(**growth_kwargs)
    is_validation = is_validation_row(training.keys, stopping_share)
    bins, blocks = build_binned_blocks(
        training, is_validation, training.n_classes, max_bins, edge_rows
    )
    with blocks:
        counts, n_validation = blocks.combine(_count_rows, merge=add_each)
        log_priors = np.log(np.maximum(counts / max(counts.sum(), 1), _MIN_CLASS_PRIOR))
        round_limit = (
            max_rounds
            if n_validation
            else min(max_rounds, ROUNDS_WITHOUT_EARLY_STOPPING)
        )
        rounds, losses = [], []
        for rounds, loss in iter_boosting_rounds(
            blocks, BinnedRows(bins, log_priors), repeat(params) if counts.any() else ()
        ):
            losses += [loss / n_validation] if n_validation else []
            if len(rounds) >= round_limit or (
                losses and len(rounds) - np.argmin(losses) >= patience
            ):
                break
    return BoostedTrees(log_priors, rounds, losses).limited(max_rounds)


def build_binned_blocks(
    training: TrainingRows,
    stops: str,
    n_scores: int,
    max_bins: int,
    edge_rows: int = EDGE_SAMPLE_ROWS,
) -> tuple[Bins, Blocks]:
    """Fit bins on the training split, then bin all rows. Rows matching the predicate `stops` are validation-only."""
    bins = fit_bins(
        replace(training, rows=training.rows.filter(f"NOT {stops}")),
        max_bins,
        edge_rows,
    )
    # Binned rows are compact, so running more tasks than cores only adds overhead unless the dataset is very large.
    cores = training.rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = training.n_rows // MAX_ROWS_PER_TASK
    partitioned = replace(
        training, n_tasks=min(training.n_tasks, max(cores, min_tasks))
    )
    return bins, partitioned.blocks(
        partial(_build_binned_block, bins, n_scores),
        "target",
        f"int({stops})",
        block_rows=_COUNT_LIMIT - 1,
    )


def iter_boosting_rounds(
    blocks: Blocks, rows: "BinnedRows", param_schedule: Iterable[TreeGrowthParams]
) -> Iterator[tuple[list[list[Tree]], float]]:
    """Yield the trees fitted so far and the total validation loss before each round."""
    rounds = []
    for params in param_schedule:
        root_hists, loss = blocks.combine(
            rows.open_round, rows.histogram_bytes * len(rows.start), add_each
        )
        yield rounds, loss / _LOSS_UNIT
        growers = _grow_trees(
            blocks, rows, [TreeGrower(hist, rows.bins, params) for hist in root_hists]
        )
        rounds = [*rounds, [grower.tree() for grower in growers]]
        rows = replace(
            rows,
            unstored=[
                *rows.unstored,
                [grower.tree(by_bins=True) for grower in growers],
            ],
        )
        if len(rows.unstored) == _ROUNDS_PER_STORE:
            blocks.update(rows.with_scores)
            rows = replace(rows, unstored=[])


@dataclass
class _Node:
    """A node's aggregates and, once its `histogram` is known, its best split (after bin `cell`) and split `gain`."""

    sums: np.ndarray
    depth: int
    histogram: np.ndarray | None = None
    cell: int = 0
    gain: float = 0.0
    children: Sequence["_Node"] = ()


class TreeGrower:
    """Grow a tree leaf-wise (highest gain first) using only about one data pass per level.

    Splits are planned from the gains known so far, and histograms for all planned leaves are requested in one batch.
    The results may change the plan. Once no leaf is pending, the plan matches sequential leaf-wise growth.
    """

    def __init__(self, histogram: np.ndarray, bins: Bins, params: TreeGrowthParams):
        self.bins, self.growth = bins, params
        self.root = _Node(histogram[:, : bins.starts[1]].sum(axis=1), depth=0)
        self._find_cut(self.root, histogram)

    def plan(self) -> tuple[list[_Node], list[int]]:
        """Return the tree's nodes and the indices of the split nodes, in split order."""
        nodes = [self.root]
        split_indices = []
        heap = [(-self.root.gain, 0)]
        while len(split_indices) + 1 < self.growth.max_leaves and heap[0][0] < 0:
            split_indices.append(heapq.heappop(heap)[1])
            for child in nodes[split_indices[-1]].children:
                heapq.heappush(heap, (-child.gain, len(nodes)))
                nodes.append(child)
        return nodes, split_indices

    def wanted(self) -> dict[int, _Node]:
        """Map the index of each smaller sibling whose histogram could change the plan to its parent."""
        nodes, split_indices = self.plan()
        parents = enumerate(
            nodes[node_idx] for node_idx in split_indices[: self.growth.max_leaves - 2]
        )
        return {
            2 * i + 1 + _smaller_child_index(parent): parent
            for i, parent in parents
            if parent.children[0].histogram is None
            and any(map(self._may_split, parent.children))
        }

    def learn(self, parent: _Node, smaller_hist: np.ndarray) -> None:
        smaller_idx = _smaller_child_index(parent)
        self._find_cut(parent.children[smaller_idx], smaller_hist)
        self._find_cut(
            parent.children[1 - smaller_idx], parent.histogram - smaller_hist
        )

    def tree(self, by_bins: bool = False) -> Tree:
        """Build a tree from the current plan. Thresholds are bin codes if `by_bins` is set, otherwise raw values."""
        nodes, split_indices = self.plan()
        (feature, left), threshold = np.zeros((2, len(nodes)), int), np.zeros(
            len(nodes)
        )
        for i, node_idx in enumerate(split_indices):
            feature[node_idx], code, edge = self.bins.cut_after(nodes[node_idx].cell)
            threshold[node_idx], left[node_idx] = code if by_bins else edge, 2 * i + 1
        sums = np.column_stack([node.sums for node in nodes])
        return Tree(
            feature,
            threshold,
            left,
            self.growth.learning_rate * self._newton_steps(sums),
        )

    def _may_split(self, node: _Node) -> bool:
        return (
            node.depth < self.growth.max_depth
            and node.sums[2] >= 2 * self.growth.min_leaf_rows
        )

    def _newton_steps(self, sums: np.ndarray) -> np.ndarray:
        return -sums[0] / np.maximum(sums[1] + self.growth.ridge * _UNIT, 1)

    def _find_cut(self, node: _Node, histogram: np.ndarray) -> None:
        node.histogram, total = histogram, node.sums[:, None]
        left = histogram.cumsum(axis=1) - total * self.bins.features
        right = total - left
        parent_score, *child_scores = (
            -sums[0] * self._newton_steps(sums) for sums in (total, left, right)
        )
        gains = np.where(
            np.minimum(left[2], right[2]) >= self.growth.min_leaf_rows,
            sum(child_scores) - parent_score,
            0,
        )
        if self._may_split(node) and gains.max() > 0:
            node.cell, node.gain = int(gains.argmax()), gains.max()
            node.children = [
                _Node(side[:, node.cell].copy(), node.depth + 1)
                for side in (left, right)
            ]


@dataclass(frozen=True)
class BinnedRows:
    """Executor-side operations on a block. Training rows come first, and `scores` excludes the `unstored` rounds.

    Blocks are transposed so that the codes of each of the `bundles` and the scores of each class are contiguous.
    """

    bins: Bins
    start: np.ndarray
    unstored: Sequence[Sequence[Tree]] = ()

    @property
    def histogram_bytes(self) -> int:
        return 3 * 8 * int(self.bins.starts[-1])

    def with_scores(self, block: Block) -> Block:
        columns = Bundles(**block["bundles"]).columns(chain(*self.unstored))
        return {"scores": add_tree_scores(block["scores"], self.unstored, columns)}

    def open_round(self, block: Block) -> tuple[np.ndarray, int]:
        """Return the root histogram of each class and the total validation loss."""
        scores = self.start[:, None] + self.with_scores(block)["scores"]
        n_train = block["n_fitted"]
        row_idx = np.arange(n_train)
        slots = np.zeros(n_train, np.intp)
        root_hists = [
            self._histograms(block, row_idx, slots, stats, 1)
            for stats in self._slopes(block, scores)
        ]
        losses = self.losses(scores[:, n_train:], block["targets"][n_train:])
        return np.concatenate(root_hists), int(np.rint(losses * _LOSS_UNIT).sum())

    def sum_nodes(
        self, trees: Sequence[Tree], places: Sequence[Sequence[int]], block: Block
    ) -> list[np.ndarray]:
        """Compute the histograms of each class's tree for the leaf indices in `places`."""
        columns = Bundles(**block["bundles"]).columns(chain(trees, *self.unstored))
        hists = []
        grad_stats = self._slopes(
            block,
            self.start[:, None]
            + add_tree_scores(block["scores"], self.unstored, columns),
        )
        for tree, leaves, stats in zip(trees, places, grad_stats, strict=True):
            node_to_slot = np.full(len(tree.left), -1)
            node_to_slot[leaves] = np.arange(len(leaves))
            slots = node_to_slot.take(
                tree.column_leaves(columns[:, : block["n_fitted"]])
            )
            row_idx = np.flatnonzero(slots >= 0)
            hists.append(
                self._histograms(
                    block,
                    row_idx,
                    slots.take(row_idx),
                    stats.take(row_idx),
                    len(leaves),
                )
            )
        return hists

    def derivatives(
        self, scores: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray | float]:
        """Return the gradient and Hessian of the loss for each score. The Hessian is at most 1/4."""
        probs = np.exp(log_softmax(scores.T).T)
        return probs - (targets == np.arange(len(scores))[:, None]), probs * (1 - probs)

    def losses(self, scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return -log_softmax(scores.T)[np.arange(len(targets)), targets]

    def _slopes(self, block: Block, scores: np.ndarray) -> np.ndarray:
        """Return each training row's contribution to the histograms of each class.

        Each is packed into a complex number: the gradient in the real part, and the Hessian and a count of 1 in the
        imaginary part.
        """
        gradients, hessians = self.derivatives(
            scores[:, : block["n_fitted"]], block["targets"][: block["n_fitted"]]
        )
        grad_stats = np.empty(gradients.shape, complex)
        grad_stats.real = np.rint(gradients * _UNIT)
        grad_stats.imag = np.rint(hessians * _UNIT) * _COUNT_LIMIT + 1
        return grad_stats

    def _histograms(
        self,
        block: Block,
        rows: np.ndarray,
        slots: np.ndarray,
        grad_stats: np.ndarray,
        n_slots: int,
    ) -> np.ndarray:
        sums = Bundles(**block["bundles"]).histograms(
            rows, slots, grad_stats, (n_slots, self.bins.starts[-1])
        )
        packed = sums.imag.astype(np.int64)
        return np.stack(
            [
                sums.real.astype(np.int64),
                packed // _COUNT_LIMIT,
                packed & _COUNT_LIMIT - 1,
            ],
            axis=1,
        )


def add_tree_scores(
    scores: np.ndarray, rounds: Sequence[Sequence[Tree]], columns: np.ndarray
) -> np.ndarray:
    """Return `scores` (one row per class) plus the predictions of `rounds` for the transposed inputs `columns`."""
    scores = scores.copy()
    for trees in rounds:
        for class_scores, tree in zip(scores, trees, strict=True):
            class_scores += tree.value.take(tree.column_leaves(columns))
    return scores


def _grow_trees(
    blocks: Blocks, rows: BinnedRows, growers: list[TreeGrower]
) -> list[TreeGrower]:
    while any(pending := [grower.wanted() for grower in growers]):
        map_fn = partial(
            rows.sum_nodes,
            [grower.tree(by_bins=True) for grower in growers],
            list(map(list, pending)),
        )
        hists = blocks.combine(
            map_fn, rows.histogram_bytes * sum(map(len, pending)), add_each
        )
        for grower, parents, tree_hists in zip(growers, pending, hists, strict=True):
            for parent, hist in zip(parents.values(), tree_hists, strict=True):
                grower.learn(parent, hist)
    return growers


def _smaller_child_index(parent: _Node) -> int:
    return int(parent.children[1].sums[2] < parent.children[0].sums[2])


def _build_binned_block(
    bins: Bins,
    n_scores: int,
    inputs: np.ndarray,
    targets: np.ndarray,
    stops: np.ndarray,
) -> Block:
    order = np.argsort(stops, kind="stable")
    return {
        "bundles": vars(
            Bundles.of(
                np.ascontiguousarray(bins.codes(inputs)[order].T), bins.starts[:-1]
            )
        ),
        "targets": targets[order].astype(np.int16),
        "scores": np.zeros((n_scores, len(inputs))),
        "n_fitted": np.count_nonzero(stops == 0),
    }


def _count_rows(block: Block) -> tuple[np.ndarray, int]:
    """Return the training row count per class and the validation row count."""
    (n_classes, n_rows), n_train = block["scores"].shape, int(block["n_fitted"])
    return (
        np.bincount(block["targets"][:n_train], minlength=n_classes),
        n_rows - n_train,
    )
