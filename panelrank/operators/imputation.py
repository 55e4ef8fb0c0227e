"""Null imputation and outlier clipping, with statistics fitted on training data and applied to any DataFrame."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.numeric import clip
from panelrank.functions.sql import assign, literal, to_aliased_columns
from panelrank.operators.joins import symmetrize_pairs, join_lookup
from panelrank.operators.quantiles import describe_groups
from panelrank.operators.reshape import stack_columns
from panelrank.operators.skew import is_small

# Lower and upper bound per column; both are None for a column without training values.
ClipBounds = Mapping[str, Sequence[float | None]]


def fit_pair_medians(
    df: DataFrame, first_key: str, second_key: str, value_col: str
) -> DataFrame:
    """Return the median per unordered key pair, in both directions, as (first_key, second_key, n_values, fill)."""
    pairs_df = df.selectExpr(
        f"least({first_key}, {second_key}) AS {first_key}",
        f"greatest({first_key}, {second_key}) AS {second_key}",
        value_col,
    )
    medians_df = describe_groups(
        pairs_df, [first_key, second_key], value_col, {"fill": 0.5}
    )
    return symmetrize_pairs(
        medians_df.select(first_key, second_key, "n_values", "fill"),
        first_key,
        second_key,
    )


def fit_group_quantile(
    df: DataFrame, key: str, value_col: str, quantile: float
) -> DataFrame:
    """Return the given quantile for each key that has values, as (key, n_values, fill)."""
    return describe_groups(df, [key], value_col, {"fill": quantile}).select(
        key, "n_values", "fill"
    )


def median_fill(fitted: DataFrame) -> DataFrame:
    """Return one row with the median of the fitted fill values, as a fallback for unseen keys."""
    if is_small(fitted):
        return fitted.agg(F.expr("median(fill) AS fill"))
    return describe_groups(fitted, [], "fill", {"fill": 0.5}).select("fill")


def mean_fill(fitted: DataFrame) -> DataFrame:
    """Return one row with the unweighted mean of the fitted fill values, as a fallback for unseen keys."""
    return fitted.agg(*to_aliased_columns({"fill": "avg(fill)"}))


def fill_by_key(
    df: DataFrame,
    column: str,
    fitted: DataFrame,
    keys: Sequence[str],
    fallback: float | None,
) -> DataFrame:
    """Impute nulls in a column with the fitted fill value for the row's key, or `fallback` if there is none."""
    joined_df = join_lookup(df, fitted.selectExpr(*keys, "fill AS _fill"), keys)
    return assign(
        joined_df, {column: f"coalesce({column}, _fill, {literal(fallback)})"}
    ).select(*df.columns)


def fit_clip_bounds(
    df: DataFrame, columns: Sequence[str], tail_fraction: float = 0.01
) -> ClipBounds:
    """Compute each column's exact quantiles at `tail_fraction` and 1 - `tail_fraction` in a single pass."""
    bounds_df = describe_groups(
        stack_columns(df, columns),
        ["column_no"],
        "value",
        {"low": tail_fraction, "high": 1 - tail_fraction},
    )
    bounds = {
        columns[i]: (low, high)
        for i, low, high in bounds_df.select("column_no", "low", "high").collect()
    }
    return {name: bounds.get(name, (None, None)) for name in columns}


def clip_columns(df: DataFrame, bounds: ClipBounds) -> DataFrame:
    """Winsorize columns to their fitted bounds, casting them to double."""
    return assign(
        df, {name: clip(name, low, high) for name, (low, high) in bounds.items()}
    )


def find_clipped_values(
    df: DataFrame, keys: Sequence[str], bounds: ClipBounds
) -> DataFrame:
    """Return one row per value changed by clipping, with the raw value, the clipped value and both bounds."""
    stack_args = ", ".join(
        f"{literal(name)}, double({name}), {clip(name, low, high)}, {literal(low)}, {literal(high)}"
        for name, (low, high) in bounds.items()
    )
    stack_expr = f"stack({len(bounds)}, {stack_args}) AS (column_name, raw_value, clipped_value, lower_bound, upper_bound)"
    return df.selectExpr(*keys, stack_expr).filter("raw_value != clipped_value")
