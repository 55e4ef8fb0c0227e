"""Regression, classification and ranking metrics for evaluating predictions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import array, assign, to_aliased_columns


def regression_errors(
    df: DataFrame,
    keys: Sequence[str] = (),
    target: str = "target",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_pairs``, ``mae`` and ``mse`` per group, over rows with both a target and a prediction."""
    error = f"({prediction} - {target})"
    metric_aggs = {
        "n_pairs": f"count({error})",
        "mae": f"avg(abs({error}))",
        "mse": f"avg({error} * {error})",
    }
    return df.groupBy(*keys).agg(*to_aliased_columns(metric_aggs))


def summarize_folds(
    scores_df: DataFrame, keys: Sequence[str], metric: str
) -> DataFrame:
    """Compute the mean and sample standard deviation of a metric across folds, ignoring nulls."""
    summary_aggs = {
        f"{metric}_mean": f"avg({metric})",
        f"{metric}_std": f"stddev_samp({metric})",
    }
    return scores_df.groupBy(*keys).agg(*to_aliased_columns(summary_aggs))


def accuracy(df: DataFrame, is_correct: str) -> float | None:
    """Return the fraction of correct predictions, which equals the micro-averaged F1 score for single-label data."""
    return df.agg(F.expr(f"avg(double({is_correct}))")).first()[0]


def confusion_counts(
    df: DataFrame, keys: Sequence[str], labels: Sequence[int]
) -> DataFrame:
    """Return ``n_rows`` for every (``label``, ``predicted_label``) pair, including zeros, with the group's accuracy."""
    matrix_expr = array(
        f"struct({actual} AS label, {predicted} AS predicted_label, "
        f"count_if(label = {actual} AND predicted_label = {predicted}) AS n_rows)"
        for actual, predicted in product(labels, repeat=2)
    )
    counts_df = df.groupBy(*keys).agg(
        *to_aliased_columns(
            {"cells": matrix_expr, "accuracy": "avg(double(label = predicted_label))"}
        )
    )
    return counts_df.selectExpr(*keys, "inline(cells)", "accuracy")


def mean_hit_metrics(ranks_df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Compute ``hit_ratio`` and ``mean_ndcg`` at `k`, where each row holds the rank of one relevant item."""
    return _with_hits(ranks_df, rank_col, k).agg(
        *to_aliased_columns({"hit_ratio": "avg(double(hit))", "mean_ndcg": "avg(ndcg)"})
    )


def with_hit_metrics(ranks_df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Add each row's ``hit`` and ``ndcg`` at `k`, and their means over all rows."""
    scored_df = _with_hits(ranks_df, rank_col, k)
    means_df = mean_hit_metrics(ranks_df, rank_col, k).selectExpr("struct(*)")
    return scored_df.withColumn("_means", means_df.scalar()).select(
        *scored_df.columns, "_means.*"
    )


def _with_hits(ranks_df: DataFrame, rank_col: str, k: int) -> DataFrame:
    return assign(
        ranks_df,
        {
            "hit": f"{rank_col} <= {k}",
            "ndcg": f"if({rank_col} <= {k}, 1 / log2({rank_col} + 1), 0D)",
        },
    )
