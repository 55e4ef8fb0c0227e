"""Hierarchical softmax tree over a vocabulary of any size, so that predicting a word takes a few small softmaxes.

The first two levels select one of 256 classes. The most frequent tokens each get a singleton class. Other tokens are
grouped by their two-byte suffix, a strong signal of a word's language and part of speech. Within a class, frequent words
are the leaves of a Huffman tree, so common words have short paths. The class's rare words share one additional leaf.

Each node has `BRANCHING_FACTOR` branches. Branch `b` of node `n` has the ID ``n * BRANCHING_FACTOR + b``.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.arrays import find, offsets
from panelrank.llm.tasks import find_frequency_threshold
from panelrank.llm.words import hash_words

BRANCHING_FACTOR = 16
N_CLASSES = BRANCHING_FACTOR * BRANCHING_FACTOR

# Log prior assigned to unused branches.
_LOG_ZERO = -1e4


@dataclass(frozen=True)
class WordClasses:
    """The class tree and its token index. Each node has a parent branch (`parents`) and per-branch `log_priors`.

    Frequent tokens are indexed by sorted `hashes`, aligned with `counts`, `classes` and `leaves`. Those three arrays end
    with a sentinel entry for rare tokens, which get their class from their suffix and use that class's rare-word leaf.
    """

    parents: np.ndarray
    log_priors: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    leaves: np.ndarray
    ending_classes: np.ndarray
    rare_leaves: np.ndarray

    def look_up(
        self, tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, class, leaf and count of each token. Rare tokens have a count of 0."""
        hashes = hash_words(tokens)
        order = np.argsort(hashes)
        indices = np.empty_like(order)
        indices[order] = find(self.hashes, hashes[order])
        counts = self.counts[indices]
        classes = np.where(
            counts > 0,
            self.classes[indices],
            self.ending_classes[_suffix_codes(tokens)],
        )
        return (
            hashes,
            classes,
            np.where(counts > 0, self.leaves[indices], self.rare_leaves[classes]),
            counts,
        )


def build_classes(
    counts_df: DataFrame, max_frequent: int
) -> tuple[WordClasses, int, int]:
    """Build word classes from a materialized (`token`, `n`) table and return them with total and distinct token counts.

    Priors use add-one smoothing. Only per-suffix totals and at most `max_frequent` tokens are collected to the driver.
    """
    suffix = F.expr("substring(token, greatest(length(token) - 1, 1)) AS ending")
    # Safe to collect: there are fewer than 66,000 possible suffixes.
    by_suffix = (
        counts_df.groupBy(suffix)
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
        .toArrow()
    )
    n_tokens, n_distinct = (by_suffix[name].to_numpy() for name in ("n", "n_distinct"))
    min_count, _ = find_frequency_threshold(counts_df, "n", max_frequent)
    frequent = (
        counts_df.filter(F.col("n") >= min_count)
        .select(F.xxhash64("token"), "n", suffix)
        .toArrow()
    )
    order = np.argsort(frequent[0].to_numpy().view(np.uint64))
    hashes = frequent[0].to_numpy().view(np.uint64)[order]
    counts = frequent["n"].to_numpy()[order]
    suffixes = _suffix_codes(frequent["ending"].combine_chunks())[order]

    singletons = np.argsort(-counts, kind="stable")[: N_CLASSES // 3]
    weights = np.bincount(
        _suffix_codes(by_suffix["ending"].combine_chunks()),
        n_tokens + n_distinct,
        1 << 16,
    )
    shared_weights = weights - np.bincount(
        suffixes[singletons], counts[singletons] + 1, 1 << 16
    )
    suffix_classes = np.minimum(
        len(singletons) + np.argsort(np.argsort(-shared_weights, kind="stable")),
        N_CLASSES - 1,
    )
    classes = suffix_classes[suffixes]
    classes[singletons] = np.arange(len(singletons))
    rare_weights = np.bincount(
        suffix_classes, weights - np.bincount(suffixes, counts + 1, 1 << 16), N_CLASSES
    )

    parents, log_priors, leaves = _build_tree(
        np.append(classes, np.arange(N_CLASSES)), np.append(counts + 1, rare_weights)
    )
    token_arrays = (
        np.append(counts, 0),
        np.append(classes, 0).astype(np.int16),
        leaves[: len(hashes) + 1],
    )
    tree = WordClasses(
        parents,
        log_priors,
        hashes,
        *token_arrays,
        suffix_classes.astype(np.int16),
        leaves[len(hashes) :]
    )
    return tree, int(n_tokens.sum()), int(n_distinct.sum())


def _build_tree(
    classes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a Huffman tree per class and return each node's parent branch and log priors, and each word's leaf."""
    class_weights = np.bincount(classes, weights, N_CLASSES).reshape(
        BRANCHING_FACTOR, BRANCHING_FACTOR
    )
    branch_weights = [class_weights.sum(axis=1), *class_weights]
    # Words are listed first, followed by the nodes. A word in a singleton class uses that class's branch.
    parent_branches = [
        *(BRANCHING_FACTOR + classes).tolist(),
        -1,
        *range(BRANCHING_FACTOR),
    ]
    for class_id in range(N_CLASSES):
        members = np.flatnonzero((classes == class_id) & (weights > 0))
        heap = sorted(zip(weights[members].tolist(), members.tolist(), strict=True))
        while len(heap) > 1:
            # Only the first (deepest) node of a class may have unused branches.
            children = [
                heapq.heappop(heap)
                for _ in range((len(heap) - 2) % (BRANCHING_FACTOR - 1) + 2)
            ]
            for branch, (_, child) in enumerate(
                children, len(branch_weights) * BRANCHING_FACTOR
            ):
                parent_branches[child] = branch
            branch_weights.append(
                [weight for weight, _ in children]
                + [0.0] * (BRANCHING_FACTOR - len(children))
            )
            heapq.heappush(heap, (sum(branch_weights[-1]), len(parent_branches)))
            parent_branches.append(BRANCHING_FACTOR + class_id)
    priors = branch_weights / np.maximum(
        np.sum(branch_weights, axis=1, keepdims=True), 1
    )
    log_priors = np.log(
        priors, where=priors > 0, out=np.full(priors.shape, _LOG_ZERO)
    ).astype(np.float32)
    leaves, parents = np.split(np.array(parent_branches, np.int32), [len(classes)])
    return parents, log_priors, leaves


def _suffix_codes(tokens: pa.Array) -> np.ndarray:
    """Encode the last two bytes of each token as an integer."""
    lengths = pc.binary_length(tokens).to_numpy()
    data = np.frombuffer(
        bytes(2) + (tokens.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), np.uint8
    )
    ends = offsets(lengths)[1:]
    return data[ends].astype(np.int64) * (lengths > 1) << 8 | data[ends + 1] * (
        lengths > 0
    )
