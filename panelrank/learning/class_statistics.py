"""Classifiers fitted with a single aggregation by class and evaluated as SQL expressions.

Each ``fit_`` function takes a DataFrame with a ``label`` column and returns one score expression per
distinct label.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from panelrank.functions.numeric import arg_max, greatest, weighted_sum
from panelrank.functions.sql import array, assign, literal, to_aliased_columns

Scores = dict[int, str]


def fit_centroids(df: DataFrame, features: Sequence[str]) -> Scores:
    """Fit a nearest-centroid classifier and return the Euclidean distance to each class mean."""
    labels, _, means = _aggregate_by_class(df, [f"avg({name})" for name in features])
    return {
        label: f"sqrt({_sum(f'pow({x}, 2)' for x in _centre_features(features, mean))})"
        for label, mean in zip(labels, means)
    }


def fit_gaussian_bayes(
    df: DataFrame, features: Sequence[str], smoothing: float = 1e-9
) -> Scores:
    """Fit Gaussian naive Bayes and return joint log densities.

    `smoothing` is the fraction of the largest feature variance that is added to every variance.
    """
    labels, counts, statistics = _aggregate_by_class(
        df, [f"{f}({name})" for f in ("avg", "var_pop") for name in features]
    )
    if not labels:
        return {}
    (means, variances), priors = np.hsplit(statistics, 2), counts / counts.sum()
    max_variance = (priors @ (variances + (means - priors @ means) ** 2)).max()
    scores = {}
    for label, prior, mean, variance in zip(
        labels, priors, means, variances + smoothing * (max_variance or 1.0)
    ):
        squared_deviations = [f"pow({x}, 2)" for x in _centre_features(features, mean)]
        constant = math.log(prior) - np.log(2 * np.pi * variance).sum() / 2
        scores[label] = (
            f"{literal(constant)} + {weighted_sum(squared_deviations, -0.5 / variance)}"
        )
    return scores


def fit_bernoulli_bayes(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = 0.0,
    smoothing: float = 1.0,
) -> Scores:
    """Fit Bernoulli naive Bayes on features binarized as ``x > threshold`` and return joint log probabilities."""
    if smoothing <= 0:
        raise ValueError("The smoothing must be positive.")
    indicators = [f"{name} > {literal(threshold)}" for name in features]
    labels, counts, feature_counts = _aggregate_by_class(
        df, [f"count_if({indicator})" for indicator in indicators]
    )
    scores = {}
    for label, count, positive_counts in zip(labels, counts, feature_counts):
        probs = (positive_counts + smoothing) / (count + 2 * smoothing)
        terms = (
            f"if({x}, {literal(math.log(p))}, {literal(math.log1p(-p))})"
            for x, p in zip(indicators, probs)
        )
        scores[label] = f"{literal(math.log(count / counts.sum()))} + {_sum(terms)}"
    return scores


def fit_complement_bayes(
    df: DataFrame, features: Sequence[str], smoothing: float = 1.0
) -> Scores:
    """Fit complement naive Bayes, which scores a row by how poorly it matches all other classes.

    Training features must be non-negative.
    """
    labels, _, sums = _aggregate_by_class(df, [f"sum({name})" for name in features])
    complement_sums = smoothing + sums.sum(axis=0) - sums
    return {
        label: weighted_sum(features, -np.log(totals / totals.sum()))
        for label, totals in zip(labels, complement_sums)
    }


def fit_discriminant(
    df: DataFrame, features: Sequence[str], quadratic: bool = False, ridge: float = 1e-6
) -> Scores:
    """Fit LDA (pooled covariance), or QDA (per-class covariance) if `quadratic`, and return joint log densities."""
    covariances = [f"covar_pop({a}, {b})" for a, b in product(features, repeat=2)]
    labels, counts, statistics = _aggregate_by_class(
        df, [f"avg({name})" for name in features] + covariances
    )
    dim, scores = len(features), {}
    for label, count, class_stats in zip(labels, counts, statistics):
        covariance = (class_stats if quadratic else counts @ statistics / counts.sum())[
            dim:
        ].reshape(dim, dim)
        cholesky = np.linalg.cholesky(covariance + ridge * np.eye(dim))
        whitened = (
            weighted_sum(_centre_features(features, class_stats[:dim]), axis)
            for axis in np.linalg.inv(cholesky)
        )
        constant = math.log(count / counts.sum()) - np.log(np.diag(cholesky)).sum()
        scores[label] = (
            f"{literal(constant)} - {_sum(f'pow({z}, 2)' for z in whitened)} / 2"
        )
    return scores


def with_probabilities(
    df: DataFrame, log_scores: Scores, columns: Mapping[int, str]
) -> DataFrame:
    """Add ``predicted_label`` and a softmax probability column per label, named according to `columns`.

    Labels without a score get probability 0. Returns an empty DataFrame if `log_scores` is empty.
    """
    scored_df = assign(
        df,
        {name: log_scores.get(label, literal(None)) for label, name in columns.items()},
    )
    max_score = greatest(list(columns.values()))
    exp_scores = {
        name: f"coalesce(exp({name} - {max_score}), 0D)" for name in columns.values()
    }
    scored_df = assign(scored_df, {**exp_scores, "predicted_label": arg_max(columns)})
    normalized_df = assign(
        scored_df,
        {
            name: f"try_divide({name}, {_sum(columns.values())})"
            for name in columns.values()
        },
    )
    return normalized_df if log_scores else normalized_df.filter("false")


def _aggregate_by_class(
    df: DataFrame, aggregates: Sequence[str]
) -> tuple[list[int], np.ndarray, np.ndarray]:
    agg_exprs = {
        "n_rows": "count(*)",
        "statistics": array(f"double({aggregate})" for aggregate in aggregates),
    }
    class_rows = sorted(
        df.groupBy("label").agg(*to_aliased_columns(agg_exprs)).collect()
    )
    statistics = np.array([row.statistics for row in class_rows]).reshape(
        len(class_rows), len(aggregates)
    )
    return (
        [row.label for row in class_rows],
        np.array([row.n_rows for row in class_rows]),
        statistics,
    )


def _centre_features(features: Sequence[str], means: np.ndarray) -> list[str]:
    return [f"({name} - {literal(mean)})" for name, mean in zip(features, means)]


def _sum(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"
