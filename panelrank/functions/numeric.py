"""Arithmetic that keeps nulls and never fails on a zero divisor."""

from collections.abc import Iterable, Mapping, Sequence

from panelrank.functions.sql import array, listed, literal


def relative_change(value: str, base: str) -> str:
    """``(value - base) / base``, and 0 where the base is 0."""
    return f"if({base} = 0, 0D, ({value} - {base}) / {base})"


def clip(value: str, lower: float | None = None, upper: float | None = None) -> str:
    """The value as a double, held within the bounds that are given. A null stays null."""
    clipped = f"double({value})"
    if lower is not None:
        clipped = f"greatest({clipped}, {literal(lower)})"
    if upper is not None:
        clipped = f"least({clipped}, {literal(upper)})"
    return f"if({value} IS NULL, NULL, {clipped})"


def stable_mean(value: str) -> str:
    """The aggregate mean, which for equal values is exactly that value and not one with rounding noise."""
    return f"if(min({value}) = max({value}), double(min({value})), avg({value}))"


def signed_log(value: str) -> str:
    """A logarithm that tames heavy tails on both sides of zero."""
    return f"signum({value}) * log1p(abs({value}))"


def null_filled_array(values: Iterable[str], kind: str = "double") -> str:
    """An array of numbers of one type, with 0 for null."""
    return f"transform({array(values)}, x -> {kind}(coalesce(x, 0)))"


def sorted_median(values: str) -> str:
    """The interpolated median of a sorted array, null for an empty one."""
    lower = f"get({values}, int((size({values}) - 1) div 2))"
    upper = f"get({values}, int(size({values}) div 2))"
    return f"({lower} + ({upper} - {lower}) / 2)"


def weighted_sum(values: Sequence[str], weights: Sequence[float]) -> str:
    """The sum of products from left to right, null if any value is null."""
    products = (
        f"{literal(float(weight))} * {value}"
        for value, weight in zip(values, weights, strict=True)
    )
    return f"({' + '.join(products)})"


def greatest(values: Sequence[str]) -> str:
    """The largest non-null value, also of a single expression."""
    return values[0] if len(values) == 1 else f"greatest({listed(values)})"


def arg_max(scores: Mapping[int, str]) -> str:
    """The label whose score is largest. Null scores are skipped and ties go to the lowest label."""
    best = greatest(list(scores.values()))
    return f"CASE {' '.join(f'WHEN {scores[label]} = {best} THEN {label}' for label in sorted(scores))} END"


def unsigned_bits(smallest: str, largest: str) -> str:
    """The narrowest unsigned width that holds a range of integers; 64 if some are negative."""
    narrow = " ".join(
        f"WHEN {largest} < {1 << bits} THEN {bits}" for bits in (8, 16, 32)
    )
    return f"CASE WHEN {largest} IS NULL THEN NULL WHEN {smallest} < 0 THEN 64 {narrow} ELSE 64 END"
