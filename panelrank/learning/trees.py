"""Regression trees and feature importance from tree ensembles."""

from collections.abc import Sequence

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.draws import DEFAULT_SEED
from panelrank.learning.data import TrainingRows, arranged, choose_num_partitions
from panelrank.learning.extra_trees import fit_extra_trees
from panelrank.operators.encoding import with_vector
from panelrank.sources.tables import create_local_dataframe

TREE_DEPTH, MIN_LEAF_ROWS = 4, 10


def fit_regression_tree(
    rows: DataFrame, depth: int = TREE_DEPTH, min_leaf_rows: int = MIN_LEAF_ROWS
) -> DecisionTreeRegressionModel:
    """Fit a regression tree that predicts ``target`` from the ``features`` vector column."""
    estimator = DecisionTreeRegressor(
        labelCol="target",
        maxDepth=depth,
        minInstancesPerNode=min_leaf_rows,
        seed=DEFAULT_SEED,
    )
    return estimator.fit(rows)


def forest_importance(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    n_trees: int = 100,
    depth: int = 3,
    n_selected: int = 20,
) -> DataFrame:
    """Rank features by random forest importance (their fraction of the total reduction in squared error).

    Returns (feature_name, importance, feature_rank, selected). Nulls are treated as 0.
    """
    importances = [0.0] * len(features)
    if n_rows := rows.count():
        assembled_df = with_vector(rows, features).select(*keys, "features", target)
        estimator = RandomForestRegressor(
            labelCol=target, numTrees=n_trees, maxDepth=depth, seed=DEFAULT_SEED
        )
        n_partitions = choose_num_partitions(
            n_rows, min_rows_per_task=1000, n_features=len(features)
        )
        model = estimator.fit(arranged(assembled_df, keys, n_partitions))
        importances = model.featureImportances.toArray().tolist()
    return _rank_features(
        rows.sparkSession, "importance double", n_selected, features, importances
    )


def extra_trees_importance(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    n_trees: int = 100,
    depth: int = 7,
    n_selected: int = 20,
) -> DataFrame:
    """Rank features like `forest_importance`, but with extremely randomised trees, and add an ``n_splits`` column.

    Random thresholds avoid bias towards high-cardinality features and spread splits across correlated features.
    """
    n_rows = rows.count()
    training = TrainingRows(
        rows,
        [],
        features,
        n_rows,
        choose_num_partitions(n_rows, min_rows_per_task=2000),
    )
    forest = fit_extra_trees(training, [target], n_trees, depth)
    metrics = forest.split_counts().tolist(), forest.importances().tolist()
    return _rank_features(
        rows.sparkSession,
        "n_splits bigint, importance double",
        n_selected,
        features,
        *metrics,
    )


def _rank_features(
    spark: SparkSession, fields: str, n_selected: int, *columns: Sequence
) -> DataFrame:
    """Build a DataFrame of feature names and `fields`, ranked by the last field (descending) and then by name."""
    sorted_records = sorted(
        zip(*columns, strict=True), key=lambda record: (-record[-1], record[0])
    )
    records = [
        (*record, rank, rank <= n_selected)
        for rank, record in enumerate(sorted_records, 1)
    ]
    return create_local_dataframe(
        spark,
        records,
        f"feature_name string, {fields}, feature_rank int, selected boolean",
    )
