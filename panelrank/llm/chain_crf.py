"""A linear-chain conditional random field (CRF) with binary labels, over concatenated sequences.

A labeling's score is the sum of the `emissions` of its positive tokens, plus `coupling` per adjacent positive pair.
With binary labels and negative boundary states, a transition matrix reduces to this one parameter and a bias.
"""

from collections.abc import Callable

import numpy as np

_MAX_LOG_ODDS = 30.0

# Batch whole sequences into roughly this many tokens so the working arrays fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 15


def marginals(
    emissions: np.ndarray, is_sequence_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Use forward-backward to compute the probability that each token, and each adjacent pair, is positive."""
    starts = np.flatnonzero(is_sequence_start)
    split_indices = starts[np.diff(starts // _TOKENS_PER_BATCH, prepend=0) > 0]
    batches = zip(
        np.split(emissions, split_indices),
        np.split(is_sequence_start, split_indices),
        strict=True,
    )
    token_probs, pair_probs = zip(
        *(_forward_backward(*batch, coupling) for batch in batches), strict=True
    )
    return np.concatenate(token_probs), np.concatenate(pair_probs)[1:]


def _forward_backward(
    emissions: np.ndarray, is_sequence_start: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    unary = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    pairwise = np.where(is_sequence_start, 1.0, np.exp(coupling))
    forward = _message_odds(unary, pairwise)
    backward = _message_odds(unary[::-1], np.roll(pairwise, -1)[::-1])[::-1]
    odds = forward * backward / unary
    prev_forward = np.roll(forward, 1) * ~is_sequence_start
    pair_weight = pairwise * prev_forward * backward
    return odds / (1 + odds), pair_weight / (1 + prev_forward + backward + pair_weight)


def _message_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the odds of a positive label given the tokens so far, from the unary and pairwise potentials.

    ``odds[t] = unary[t] * (pairwise[t] * odds[t-1] + 1) / (odds[t-1] + 1)``
    """
    return _solve_recurrence(unary * pairwise, unary, np.ones(len(unary)))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] * x[t-1] + b[t]) / (c[t] * x[t-1] + 1)``, starting from 0, in O(log n) vectorized steps.

    Two consecutive steps compose into one of the same form, so odd indices are solved recursively and even
    indices are derived from them.
    """
    if len(a) < 2:
        return b.copy()
    (a0, b0, c0), (a1, b1, c1) = (
        [coeffs[start : len(a) // 2 * 2 : 2] for coeffs in (a, b, c)]
        for start in (0, 1)
    )
    scale = 1 / (c1 * b0 + 1)
    values = np.empty(len(a))
    values[1::2] = _solve_recurrence(
        (a1 * a0 + b1 * c0) * scale, (a1 * b0 + b1) * scale, (c1 * a0 + c0) * scale
    )
    prev_values = values[1:-1:2]
    values[0], values[2::2] = b[0], (a[2::2] * prev_values + b[2::2]) / (
        c[2::2] * prev_values + 1
    )
    return values


def maximize(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    max_steps: int,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Maximize a concave function with Rprop, stopping after `max_steps` or once all steps are below `tolerance`."""
    weights = initial_weights.copy()
    step_sizes = np.full(len(initial_weights), 0.5)
    prev_direction = np.zeros(len(initial_weights))
    for _ in range(max_steps):
        direction = np.sign(gradient(weights))
        step_sizes = np.minimum(
            step_sizes
            * np.choose((direction * prev_direction).astype(int) + 1, [0.5, 1.0, 1.2]),
            1.0,
        )
        prev_direction = np.where(direction * prev_direction < 0, 0.0, direction)
        weights += prev_direction * step_sizes
        if np.abs(direction * step_sizes).max() < tolerance:
            break
    return weights
