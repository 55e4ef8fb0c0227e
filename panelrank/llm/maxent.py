"""A hashed maximum-entropy model of the next word, with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

A word's probability is the product of the softmaxes along its path in the `word_classes` tree. Each softmax adds one
row of weights per context feature to its log priors. Each (feature, node) pair is hashed to a row of a fixed-size
table, so a token costs a few row lookups regardless of the number of words and contexts in the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from panelrank.llm.arrays import hash_columns
from panelrank.llm.word_classes import BRANCHING_FACTOR

# Context window size: the number of preceding tokens used by the features.
REACH = 3

_N_CLASS_FEATURES, _N_WORD_FEATURES = 5, 2
_TOKENS_PER_BATCH = 4096

# Damping pseudo-count: a weight supported by this many tokens gets half of its undamped update.
_PRIOR_COUNT = 8.0


class Run(NamedTuple):
    """Hashes, classes, leaves and end-of-text flags of consecutive tokens. The first `REACH` are context only."""

    words: np.ndarray
    classes: np.ndarray
    leaves: np.ndarray
    is_end: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature keys for predicting each token's class, and its word within that class.

        Class features are the word bigram, the class bigram and trigram, and class skip-grams that skip one and two
        tokens. Word features are the word bigram and the class bigram. No feature crosses a document boundary.
        """
        prev_word = self.words[2:-1].view(np.int64)
        classes = self.classes.astype(np.int64)
        class_lag1 = classes[2:-1]
        class_lag2 = np.where(self.is_end[2:-1], class_lag1, classes[1:-2])
        class_lag3 = np.where(
            self.is_end[2:-1] | self.is_end[1:-2], class_lag2, classes[:-3]
        )
        class_features = np.stack(
            [
                prev_word,
                class_lag1,
                hash_columns(class_lag2, class_lag1).view(np.int64),
                class_lag2,
                class_lag3,
            ]
        )
        return class_features * (BRANCHING_FACTOR + 1), np.stack(
            [prev_word, hash_columns(class_lag1 + 1).view(np.int64)]
        )


def initial_weights(hash_bits: int) -> np.ndarray:
    """Return zero weights: 2 ** `hash_bits` rows per class feature, plus a larger table shared by word features."""
    return np.zeros(
        (_N_CLASS_FEATURES + 2 * _N_WORD_FEATURES << hash_bits, BRANCHING_FACTOR),
        np.float32,
    )


def apply_gradient_step(
    weights: np.ndarray,
    curvature: np.ndarray,
    observed: np.ndarray,
    expected: np.ndarray,
) -> None:
    """Update the weights in place, scaling the gradient by a running estimate of each weight's curvature.

    A token's features are highly correlated, so each takes only half of a Newton step.
    """
    curvature[:] = curvature * 0.3 + (observed + expected) / 2
    weights += (observed - expected) / (curvature + _PRIOR_COUNT) / 2


class MaxEntropyModel:
    """A `WordClasses` tree and its weights. The weights are exponentiated once, so a softmax only multiplies rows."""

    def __init__(
        self, parents: np.ndarray, log_priors: np.ndarray, weights: np.ndarray
    ):
        self.parents = parents
        self.log_priors = log_priors
        self.weights = weights
        self._priors = np.exp(log_priors)
        self._factors = np.exp(weights)
        # Reuse buffers for the odds and their factors, since allocating them would cost more than the arithmetic.
        self._buffers = np.empty((2, _TOKENS_PER_BATCH, BRANCHING_FACTOR), np.float32)

    def log_ratios(self, run: Run) -> np.ndarray:
        """Return the natural log of the ratio of each token's conditional probability to its prior probability."""
        ratios = np.zeros(len(run.leaves) - REACH)
        for positions, branches, rows in self._decisions(run):
            odds, totals = self._odds(branches, rows)
            probs = (
                odds.take(
                    np.arange(0, odds.size, BRANCHING_FACTOR)
                    + (branches & BRANCHING_FACTOR - 1)
                )
                / totals
            )
            branch_log_ratios = np.log(np.maximum(probs, 1e-30)) - self.log_priors.take(
                branches
            )
            np.add.at(ratios, positions, branch_log_ratios.astype(float))
        return ratios

    def add_counts(self, run: Run, counts: np.ndarray) -> None:
        """Accumulate each weight's observed and expected count into `counts`. Their difference is the gradient."""
        observed = counts[0].reshape(-1)
        expected = counts[1].reshape(-1).view(np.complex64)
        for _, branches, rows in self._decisions(run):
            probs, totals = self._odds(branches, rows)
            probs /= totals[:, None]
            np.add.at(
                observed,
                (rows * BRANCHING_FACTOR + (branches & BRANCHING_FACTOR - 1)).ravel(),
                np.float32(1),
            )
            # View the values as complex numbers to scatter-add two columns in one operation.
            columns = (
                self._buffers[1, : len(branches)]
                .view(np.complex64)
                .reshape(BRANCHING_FACTOR // 2, -1)
            )
            columns[:] = probs.view(np.complex64).T
            for row_offsets in rows * (BRANCHING_FACTOR // 2):
                for column_index, column in enumerate(columns):
                    np.add.at(expected[column_index:], row_offsets, column)

    def _decisions(
        self, run: Run
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the token position, branch and weight rows of every softmax, in batches that fit in the CPU cache."""
        table_size = len(self.weights) // (_N_CLASS_FEATURES + 2 * _N_WORD_FEATURES)
        table_starts = np.arange(_N_CLASS_FEATURES + 1)[:, None] * table_size
        n_word_rows = 2 * _N_WORD_FEATURES * table_size
        for start in range(0, len(run.leaves) - REACH, _TOKENS_PER_BATCH):
            batch = Run(
                *(column[start : start + REACH + _TOKENS_PER_BATCH] for column in run)
            )
            (class_features, word_features), branches, word_levels = (
                batch.features(),
                batch.leaves[REACH:].astype(np.int64),
                [],
            )
            positions = np.arange(len(branches))
            word_branches = branches
            word_positions = positions
            while len(
                active_indices := np.flatnonzero(
                    word_branches >= BRANCHING_FACTOR * (BRANCHING_FACTOR + 1)
                )
            ):
                word_positions = word_positions.take(active_indices)
                word_branches = word_branches.take(active_indices)
                word_levels.append((word_positions, word_branches))
                branches[word_positions] = word_branches = self.parents.take(
                    word_branches // BRANCHING_FACTOR
                )
            if word_levels:
                word_positions, word_branches = map(
                    np.concatenate, zip(*word_levels, strict=True)
                )
                yield start + word_positions, word_branches, (
                    word_features.take(word_positions, 1)
                    + word_branches // BRANCHING_FACTOR
                    & n_word_rows - 1
                ) + table_starts[-1]
            # A key's rows for the root and its children are contiguous and may extend into the next table.
            nodes = branches // BRANCHING_FACTOR
            root_rows = (class_features & table_size - 1) + table_starts[:-1]
            yield start + positions, nodes - 1, root_rows
            yield start + positions, branches, root_rows + nodes

    def _odds(
        self, branches: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the odds of each branch and its siblings, and their sum. The next call overwrites the odds buffer."""
        if len(branches) > self._buffers.shape[1]:
            self._buffers = np.empty(
                (2, 2 * len(branches), BRANCHING_FACTOR), np.float32
            )
        odds, factors = self._buffers[:, : len(branches)]
        # Indices are always in range; mode="clip" only avoids the temporary copy that `take` makes by default.
        self._priors.take(branches // BRANCHING_FACTOR, axis=0, out=odds, mode="clip")
        for feature_rows in rows:
            odds *= self._factors.take(feature_rows, axis=0, out=factors, mode="clip")
        return odds, np.einsum("ij->i", odds) + np.float32(1e-30)
