"""Exact, linearly interpolated quantiles of groups of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. Here rows are first
aggregated to value counts, and cumulative counts locate each quantile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from panelrank.functions.numeric import sorted_median, stable_mean
from panelrank.functions.sql import assign, literal, to_aliased_columns
from panelrank.operators.joins import join_lookup
from panelrank.operators.ordering import with_running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Whiskers extend up to this many interquartile ranges beyond the box; the tolerance absorbs floating-point error.
WHISKER_IQR_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count occurrences of each non-null value per group, returning (keys, value, frequency)."""
    values_df = df.selectExpr(*keys, f"double({value_col}) AS value").filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy(*keys, "value").agg(
        *to_aliased_columns({"frequency": "count(*)"})
    )


def describe_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute summary statistics per group from value counts.

    Returns the keys, ``n_values``, ``n_distinct``, ``min_value``, ``max_value``, ``sum_value``,
    ``mean_value``, the sample ``std_value`` and the named quantiles. Any extra columns of `counts_df`
    distinguish values that are equal as doubles.
    """
    tiebreaker_cols = [
        name for name in counts_df.columns if name not in (*keys, "value", "frequency")
    ]
    cumulative_df = with_running_totals(
        counts_df,
        keys,
        ["value", *tiebreaker_cols],
        running={"_through": "frequency"},
        overall={"_n": "frequency", "_sum": "value * frequency"},
    )
    is_constant = "min(value) = max(value)"
    sum_of_squares = (
        f"if({is_constant}, 0D, sum(frequency * pow(value - _sum / _n, 2)))"
    )
    agg_exprs = {
        "n_values": "coalesce(max(_n), 0)",
        "n_distinct": "count(*)",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "sum_value": "max(_sum)",
        "mean_value": f"if({is_constant}, min(value), max(_sum) / max(_n))",
        "std_value": f"sqrt(try_divide({sum_of_squares}, max(_n) - 1))",
    }
    return cumulative_df.groupBy(*keys).agg(
        *to_aliased_columns(
            agg_exprs | {name: _quantile_expr(q) for name, q in quantiles.items()}
        )
    )


def describe_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute counts, moments and exact quantiles for every group that has a non-null value."""
    return describe_counts(count_values(df, keys, value_col), keys, quantiles)


def describe_small_groups(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute counts, moments and the median ``p50`` in one aggregation. Each group must fit in a single task."""
    agg_exprs = {
        "n_values": f"count({value_col})",
        "min_value": f"min({value_col})",
        "max_value": f"max({value_col})",
        "sum_value": f"sum({value_col})",
        "mean_value": stable_mean(value_col),
        "std_value": f"stddev_samp({value_col})",
        "_sorted": f"sort_array(collect_list({value_col}))",
    }
    stats_df = df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs))
    return assign(stats_df, {"p50": sorted_median("_sorted")}).drop("_sorted")


def box_statistics(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute box plot statistics per group: min, max, whiskers, quartiles and outlier count."""
    counts_df = count_values(df, keys, value_col)
    quartiles_df = describe_counts(counts_df, keys, QUARTILES).select(*keys, *QUARTILES)
    fence_offset = (
        f"({literal(WHISKER_IQR_FACTOR)} * (p75 - p25) + {literal(FENCE_TOLERANCE)})"
    )
    is_inlier = f"value BETWEEN p25 - {fence_offset} AND p75 + {fence_offset}"
    agg_exprs = {
        "n_values": "sum(frequency)",
        "min_value": "min(value)",
        "lower_whisker": f"min(if({is_inlier}, value, NULL))",
        **{name: f"max({name})" for name in QUARTILES},
        "upper_whisker": f"max(if({is_inlier}, value, NULL))",
        "max_value": "max(value)",
        "n_outliers": f"sum(if({is_inlier}, 0, frequency))",
    }
    return (
        join_lookup(counts_df, quartiles_df, keys, "inner")
        .groupBy(*keys)
        .agg(*to_aliased_columns(agg_exprs))
    )


def _quantile_expr(q: float) -> str:
    lower, upper = (
        f"min(if(_through > {round_fn}({literal(q)} * (_n - 1)), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    position = f"{literal(q)} * (max(_n) - 1)"
    return f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
