"""Single-pass Pearson correlations for many column pairs."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.batches import columns_to_matrix

_PARTIAL_SCHEMA = (
    "column_a string, column_b string, n long, products double, "
    "mean_a double, squares_a double, low_a double, high_a double, "
    "mean_b double, squares_b double, low_b double, high_b double"
)


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return (column_a, column_b, n_rows, correlation) per pair, using rows where both columns are non-null.

    The correlation is null if either column is constant in those rows. Thousands of ``corr`` aggregates
    would overwhelm code generation, so each task computes its moments with a few matrix products,
    and the partial moments are then merged by pair.
    """
    columns = sorted({name for pair in pairs for name in pair})
    numeric_df = df.selectExpr(*[f"double({name}) AS {name}" for name in columns])
    # Append an all-null row so that at least one task emits every pair, even for empty input.
    padded_df = numeric_df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    partials_df = padded_df.mapInArrow(
        lambda batches: _pair_moments(batches, columns, pairs), _PARTIAL_SCHEMA
    )

    window = "OVER (PARTITION BY column_a, column_b)"
    offsets = [
        f"mean_{x} - try_divide(sum(n * mean_{x}) {window}, sum(n) {window}) AS offset_{x}"
        for x in "ab"
    ]
    norm_a, norm_b = (
        f"sqrt(sum(squares_{x} + n * offset_{x} * offset_{x}))" for x in "ab"
    )
    pearson = (
        f"try_divide(sum(products + n * offset_a * offset_b), {norm_a} * {norm_b})"
    )
    is_defined = f"min(low_a) < max(high_a) AND min(low_b) < max(high_b) AND {pearson} IS NOT NULL"
    aggregations = {
        "n_rows": "sum(n)",
        "correlation": f"if({is_defined}, greatest(-1D, least(1D, {pearson})), NULL)",
    }
    return (
        partials_df.selectExpr("*", *offsets)
        .groupBy("column_a", "column_b")
        .agg(*to_aliased_columns(aggregations))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute correlations for all pairs of distinct columns, with each pair's names in code point order."""
    return correlations(df, list(combinations(sorted(columns), 2)))


def screen_features(
    df: DataFrame, features: Sequence[str], target: str, k: int
) -> DataFrame:
    """Return the top `k` features by absolute correlation with `target`, with their univariate regression F-scores."""
    correlations_df = (
        correlations(df, [(feature, target) for feature in features])
        .where("correlation IS NOT NULL AND n_rows >= 3")
        .selectExpr(
            "-round(abs(correlation), 9) AS weakness",
            "column_a AS feature_name",
            "correlation",
            "n_rows",
        )
    )
    top_k_df = correlations_df.agg(
        F.expr(f"posexplode(slice(sort_array(collect_list(struct(*))), 1, {k}))")
    )
    return top_k_df.selectExpr("pos", "col.*").selectExpr(
        "feature_name",
        "pos + 1 AS feature_rank",
        "correlation",
        "if(weakness = -1, NULL, pow(correlation, 2) / (1 - pow(correlation, 2)) * (n_rows - 2)) AS f_score",
        "n_rows",
    )


def _pair_moments(
    batches: Iterator[pa.RecordBatch],
    columns: Sequence[str],
    pairs: Sequence[tuple[str, str]],
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's moments. Entry [a, b] of each matrix covers column a in rows where b is non-null."""
    shape = (len(columns), len(columns))
    counts, sums, squares, products = np.zeros((4, *shape))
    mins, maxs = np.full((2, *shape), np.nan)
    shift = np.full(len(columns), np.nan)
    for batch in batches:
        values = columns_to_matrix(batch, columns)
        not_null = ~np.isnan(values)
        is_complete = not_null.all(axis=0)
        mins[:, is_complete] = np.fmin(
            mins[:, is_complete], np.fmin.reduce(values, initial=np.nan)[:, None]
        )
        maxs[:, is_complete] = np.fmax(
            maxs[:, is_complete], np.fmax.reduce(values, initial=np.nan)[:, None]
        )
        for b in np.flatnonzero(~is_complete):
            valid_rows = values[not_null[:, b]]
            mins[:, b] = np.fmin(mins[:, b], np.fmin.reduce(valid_rows, initial=np.nan))
            maxs[:, b] = np.fmax(maxs[:, b], np.fmax.reduce(valid_rows, initial=np.nan))
        # Shift each column by a typical value to avoid catastrophic cancellation in the sums of squares.
        for a in np.flatnonzero(np.isnan(shift) & not_null.any(axis=0)):
            shift[a] = np.median(values[not_null[:, a], a])
        centred = np.where(not_null, values - shift, 0.0)
        mask = not_null.astype(float)
        counts += mask.T @ mask
        sums += centred.T @ mask
        squares += (centred * centred).T @ mask
        products += centred.T @ centred

    means = sums / np.maximum(counts, 1)
    names_a, names_b = zip(*pairs)
    a, b = (np.searchsorted(columns, names) for names in (names_a, names_b))
    moments = {
        "column_a": names_a,
        "column_b": names_b,
        "n": counts[a, b].astype(np.int64),
    }
    moments["products"] = products[a, b] - sums[a, b] * means[b, a]
    for side, index in (("a", (a, b)), ("b", (b, a))):
        moments[f"mean_{side}"] = means[index] + np.nan_to_num(shift)[index[0]]
        moments[f"squares_{side}"] = np.maximum(
            squares[index] - sums[index] * means[index], 0.0
        )
        moments[f"low_{side}"] = pa.array(mins[index], from_pandas=True)
        moments[f"high_{side}"] = pa.array(maxs[index], from_pandas=True)
    yield pa.record_batch(moments)
