"""Deterministic random sampling based on a hash of each row's keys.

Each value depends only on the keys, a salt that identifies the use case, and the seed. Results are therefore
reproducible across reruns, task retries and row orderings, and different salts give independent values.
"""

from collections.abc import Mapping, Sequence

from panelrank.functions.sql import let, listed, literal

DEFAULT_SEED = 42


def random_bits(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> str:
    """Generate a random 64-bit integer."""
    return f"xxhash64({literal(f'{salt}/{seed}')}, {listed(keys)})"


def uniform(keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED) -> str:
    """Generate a uniform random double in ``[0, 1)``."""
    return f"(shiftrightunsigned({random_bits(keys, salt, seed)}, 11) / {literal(2.0**53)})"


def random_int_below(
    bound: int | str, keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> str:
    """Generate a random integer in ``[0, bound)``."""
    return f"pmod({random_bits(keys, salt, seed)}, {bound})"


def choice(
    probabilities: Mapping[object, float],
    keys: Sequence[str],
    salt: str,
    seed: int = DEFAULT_SEED,
) -> str:
    """Sample one value with the given probabilities. The last value gets the remaining probability mass."""
    *leading_values, last_value = probabilities
    draw = uniform(keys, salt, seed)
    cumulative_prob = 0.0
    branches = []
    for value in leading_values:
        cumulative_prob += probabilities[value]
        branches.append(
            f"WHEN {draw} < {literal(cumulative_prob)} THEN {literal(value)}"
        )
    return (
        f"CASE {' '.join(branches)} ELSE {literal(last_value)} END"
        if branches
        else literal(last_value)
    )


def split_name(
    keys: Sequence[str],
    holdout_fractions: Mapping[str, float],
    seed: int = DEFAULT_SEED,
) -> str:
    """Assign rows to holdout splits by fraction, and the rest to 'train'. Rows with equal keys share a split."""
    return choice(
        {**holdout_fractions, "train": 1 - sum(holdout_fractions.values())},
        keys,
        "split",
        seed,
    )


def assign_fold(keys: Sequence[str], n_folds: int, seed: int = DEFAULT_SEED) -> str:
    """Assign a zero-based cross-validation fold, independent of the split."""
    return f"int({random_int_below(n_folds, keys, 'fold', seed)})"


def sample_distinct_ints(
    bound: str, count: int, keys: Sequence[str], salt: str, seed: int = DEFAULT_SEED
) -> str:
    """Sample an array of ``min(count, bound)`` integers from ``[0, bound)`` without replacement.

    Every ordered sample is equally likely. Oversampling slightly and deduplicating almost always yields
    enough distinct values; otherwise this falls back to a slower method that always succeeds.
    """
    draw = random_int_below(f"greatest({bound}, 1)", [*keys, "attempt"], salt, seed)
    distinct_draws = f"array_distinct(transform(sequence(1, {count + count // 4}), attempt -> {draw}))"
    fallback = _sample_by_insertion(bound, count, keys, f"{salt} by insertion", seed)
    return let(
        "tried",
        distinct_draws,
        f"if(size(tried) >= {count}, slice(tried, 1, {count}), {fallback})",
    )


def _sample_by_insertion(
    bound: str, count: int, keys: Sequence[str], salt: str, seed: int
) -> str:
    """Sample without replacement by random insertion.

    Each step extends the range by one, draws a position and increments the earlier draws at or above it.
    """
    n_draws = f"least({count}, {bound})"
    draw = random_int_below("width", [*keys, "width"], salt, seed)
    positions = f"transform(sequence(bigint({bound} - {n_draws} + 1), bigint({bound})), width -> {draw})"
    insert_lambda = "(drawn, place) -> concat(array(place), transform(drawn, other -> other + int(other >= place)))"
    empty_array = "CAST(array() AS ARRAY<BIGINT>)"
    return f"if({n_draws} > 0, aggregate({positions}, {empty_array}, {insert_lambda}), {empty_array})"
