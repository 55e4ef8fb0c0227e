"""Build the regression table of look-back features and next-day mood, and analyse its features."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.dates import WEEKDAY_FLAGS
from panelrank.functions.draws import assign_fold, split_name
from panelrank.functions.sql import array, assign
from panelrank.learning.components import FoldMoments, Projection
from panelrank.learning.trees import extra_trees_importance, forest_importance
from panelrank.operators.correlation import screen_features
from panelrank.operators.metrics import regression_errors
from panelrank.operators.ordering import dense_index
from panelrank.operators.reshape import unpack_arrays
from panelrank.operators.scaling import fit_min_max
from panelrank.operators.skew import repartition_by_keys
from panelrank.operators.timeseries import rolling_means, with_rolling, with_shifted
from panelrank.plans.mood import columns
from panelrank.plans.mood.columns import DAY_KEYS, LOOKBACK_FEATURES
from panelrank.plans.mood.panel import daily_panel, mood_daily_panel
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.tables import (
    Source,
    load_source,
    create_local_dataframe,
    read_table,
    write_table,
)
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

WINDOW_DAYS = 7
N_FOLDS = 10
N_SELECTED_FEATURES = 20

# Hold out 15% of the rows for testing and 18% of the remainder for validation.
TEST_SPLIT = {"test": 0.15}
THREE_WAY_SPLIT = {**TEST_SPLIT, "validation": 0.85 * 0.18}


def lookback_table(
    panel: DataFrame,
    window_days: int = WINDOW_DAYS,
    mean_columns: Sequence[str] = tuple(columns.PANEL_COLUMNS),
) -> DataFrame:
    """Compute rolling features over `window_days` panel rows per person, with the next mean mood as ``target``.

    Rows are dropped if they have no target, or if their window is incomplete or contains a null, regardless of
    which panel columns are in `mean_columns`.
    """
    if window_days < 2:
        raise ValueError(
            "A look-back window needs at least two days to have a deviation."
        )
    nullable_columns = [
        *columns.statistic_columns(columns.PANEL_SCORES, columns.LEVEL_STATISTICS),
        "sleep_mean",
    ]
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in nullable_columns)
    daily_df = with_shifted(
        repartition_by_keys(panel, ["person_id"]),
        *DAY_KEYS,
        {"target": ("mood_mean", 1)},
    )
    sleep_aggs = {
        f"sleep_{statistic}": ("sleep_mean", statistic)
        for statistic in columns.SLEEP_STATISTICS
    }
    daily_df = with_rolling(
        daily_df,
        *DAY_KEYS,
        window_days,
        sleep_aggs | {"n_complete": (f"int({is_complete})", "sum")},
    )

    complete_df = rolling_means(daily_df, *DAY_KEYS, mean_columns, window_days).filter(
        f"n_complete = {window_days}"
    )
    lookback_df = complete_df.selectExpr(
        *DAY_KEYS,
        *WEEKDAY_FLAGS,
        *mean_columns,
        f"{array(sleep_aggs)} AS sleep",
        "target",
    )
    return lookback_df.filter("target IS NOT NULL")


def lookback_features(panel: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Return the look-back table with its arrays unpacked into one column per feature."""
    return unpack_arrays(lookback_table(panel, window_days), columns.LOOKBACK_ARRAYS)


def select_lookback_features(
    panel: DataFrame, window_days: int, features: Sequence[str]
) -> DataFrame:
    """Compute only the keys, target and `features`, as Spark cannot prune unused features from a shared window."""
    features_by_column = {
        name: columns.LOOKBACK_ARRAYS.get(name, [name])
        for name in columns.PANEL_COLUMNS
    }
    lookback_df = lookback_table(
        panel,
        window_days,
        [
            name
            for name, derived in features_by_column.items()
            if set(derived) & set(features)
        ],
    )
    return unpack_arrays(lookback_df, columns.LOOKBACK_ARRAYS).select(
        *DAY_KEYS, *dict.fromkeys(features), "target"
    )


def run_lookback_table(
    spark: SparkSession, panel: Source, output_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build the look-back table from a stored daily panel and write it to ``lookback_table``."""
    lookback_df = lookback_table(load_source(spark, panel), window_days)
    return write_table(lookback_df, files.join_path(output_dir, "lookback_table"))


def persistence_errors(panel: DataFrame) -> DataFrame:
    """Compute error metrics for the persistence baseline, which predicts that mean mood stays unchanged."""
    return regression_errors(
        with_shifted(panel, *DAY_KEYS, {"target": ("mood_mean", 1)}),
        prediction="mood_mean",
    )


def listed_features(spark: SparkSession, feature_file: str | None = None) -> list[str]:
    """Read feature names from a text file, defaulting to the list bundled with the package."""
    return files.read_column_list(
        spark, feature_file, LOOKBACK_FEATURES, (__package__, "listed_features.txt")
    )


@dropping_intermediates()
def run_model_matrix(
    spark: SparkSession, panel: Source, output_dir: str, feature_file: str | None = None
) -> DataFrame:
    """Write ``model_matrix``: the listed features scaled to [-1, 1], with split, fold and person index.

    The scaler is fitted on the training split and saved as ``scaler.json``. Weekday flags stay 0 or 1.
    """
    features = listed_features(spark, feature_file)
    features_df = materialize(
        lookback_features(load_source(spark, panel)).select(
            *DAY_KEYS, *features, "target"
        )
    )
    features_df = assign(
        features_df,
        {
            "split_name": split_name(DAY_KEYS, THREE_WAY_SPLIT),
            "fold": assign_fold(DAY_KEYS, N_FOLDS),
        },
    )
    columns_to_scale = [name for name in features if name not in WEEKDAY_FLAGS]
    scaler, person_index_df = run_concurrently(
        spark,
        lambda: fit_min_max(
            features_df.filter("split_name = 'train'"), columns_to_scale, low=-1.0
        ),
        lambda: dense_index(features_df, "person_id", "person_index"),
    )
    scaler.save(spark, files.join_path(output_dir, "scaler.json"))
    matrix_df = scaler.transform(features_df).join(person_index_df, "person_id")
    output_df = matrix_df.select(
        *DAY_KEYS, "split_name", "fold", "person_index", *features, "target"
    )
    return write_table(output_df, files.join_path(output_dir, "model_matrix"))


def fit_components(
    lookback_df: DataFrame, features: Sequence[str] = tuple(sorted(LOOKBACK_FEATURES))
) -> Projection | None:
    """Fit PCA on the features scaled to [-1, 1]; return None if there are fewer than two rows."""
    moments = FoldMoments(lookback_df, features).without(None)
    if moments is None or moments.count < 2:
        return None
    return moments.components(features, width=2, unscaled=WEEKDAY_FLAGS)


def component_report(spark: SparkSession, components: Projection | None) -> DataFrame:
    """Return the explained variance and loadings of each principal component."""
    records = []
    if components is not None:
        total_variance = components.variances.sum()
        cumulative_variance = np.cumsum(components.variances)
        for i, (variance, loadings) in enumerate(
            zip(components.variances, components.axes.T)
        ):
            variance_ratios = (
                (
                    variance / total_variance,
                    cumulative_variance[i] / cumulative_variance[-1],
                )
                if total_variance
                else (None, None)
            )
            records.append((i + 1, variance, *variance_ratios, loadings.tolist()))
    schema = (
        "component int, explained_variance double, variance_share double, cumulative_share double, "
        "loadings array<double>"
    )
    return create_local_dataframe(spark, records, schema)


def _load_lookback_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookback_features(mood_daily_panel(spark, data_dir))


def mood_lookback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the seven-day look-back features with the next day's mean mood."""
    return run_lookback_table(
        spark, mood_daily_panel(spark, data_dir), new_scratch_path(spark, "mood")
    )


def mood_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the split and scaled feature matrix for the mood models."""
    return run_model_matrix(
        spark, mood_daily_panel(spark, data_dir), new_scratch_path(spark, "mood")
    )


def mood_persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the persistence baseline's error metrics, the benchmark for all mood models."""
    return persistence_errors(daily_panel(read_table(spark, data_dir, "mood_log")))


def mood_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 look-back features most correlated with next-day mood."""
    return screen_features(
        _load_lookback_features(spark, data_dir),
        LOOKBACK_FEATURES,
        "target",
        N_SELECTED_FEATURES,
    )


def mood_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all look-back features by random forest feature importance."""
    lookback_df = materialize(_load_lookback_features(spark, data_dir))
    return forest_importance(
        lookback_df,
        DAY_KEYS,
        LOOKBACK_FEATURES,
        "target",
        n_selected=N_SELECTED_FEATURES,
    )


def mood_extra_trees_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all look-back features by extra-trees (extremely randomised trees) feature importance."""
    lookback_df = materialize(_load_lookback_features(spark, data_dir))
    return extra_trees_importance(
        lookback_df, LOOKBACK_FEATURES, "target", n_selected=N_SELECTED_FEATURES
    )


def mood_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the principal components of the look-back features."""
    return component_report(
        spark, fit_components(materialize(_load_lookback_features(spark, data_dir)))
    )
