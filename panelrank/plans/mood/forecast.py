"""Next-day mood forecasting and cross-validation with regression trees and kernel regression.

Each model uses one of two feature sets: 'listed' (manually selected features plus the person) or
'components' (all principal components of all features). One-hot encoding persons would add columns as the
cohort grows, so each person is encoded by their mean mood in the training rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.dates import WEEKDAY_FLAGS
from panelrank.functions.draws import assign_fold, split_name
from panelrank.functions.numeric import clip
from panelrank.functions.sql import array, assign, literal
from panelrank.learning.components import FoldMoments, Projection
from panelrank.learning.data import TrainingRows, arranged, choose_num_partitions
from panelrank.learning.fold_trees import fit_fold_trees
from panelrank.learning.kernel import (
    Regression,
    RegressionProblem,
    fit_kernel_models,
    predict_kernel_models,
)
from panelrank.learning.trees import fit_regression_tree
from panelrank.operators.encoding import with_vector
from panelrank.operators.joins import union_all
from panelrank.operators.metrics import summarize_folds, regression_errors
from panelrank.plans.mood import lookback
from panelrank.plans.mood.columns import DAY_KEYS, LOOKBACK_FEATURES
from panelrank.plans.mood.panel import mood_daily_panel
from panelrank.session import map_concurrently, run_concurrently
from panelrank.sources import files
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import (
    Source,
    load_source,
    create_local_dataframe,
    write_table,
)
from panelrank.sources.workspace import (
    cached,
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

METHODS = ("listed", "components")
SWEPT_WINDOWS = (2, 3, 4, 7)

_MIN_TREE_ROWS = 5000
_PASSTHROUGH_COLUMNS = [*DAY_KEYS, "fold", "target"]

# Above this row count, the trees for all trials are trained in shared passes instead of one Spark ML fit each.
_MAX_ML_TREE_ROWS = 50_000


@dataclass(frozen=True)
class Trial:
    """A regression problem for one feature set and one held-out fold."""

    method: str
    problem: RegressionProblem


class Experiment:
    """A lookback table split into folds, with scaling and PCA fitted on the training rows for each held-out fold.

    `fold` is a SQL expression that assigns each row to a fold. Features are scaled to a range of the given `width`.
    """

    def __init__(
        self,
        features_df: DataFrame,
        fold: str,
        held_out_folds: Sequence[int],
        listed: Sequence[str],
        methods: Sequence[str],
        width: float = 2,
    ):
        self.methods = methods
        feature_cols = LOOKBACK_FEATURES if "components" in methods else listed
        person_mean_exprs = {
            _person_mean_column(fold_id): _person_mean_expr(fold_id)
            for fold_id in held_out_folds
            if "listed" in methods
        }
        folds_df = assign(assign(features_df, {"fold": fold}), person_mean_exprs)
        # Partition by fold so that rows are read only once when each fold is scored by its own model.
        self.rows = materialize(
            folds_df.selectExpr(
                *_PASSTHROUGH_COLUMNS, *feature_cols, *person_mean_exprs
            ),
            partition_by=["fold"],
        )

        moments = FoldMoments(
            self.rows, [*feature_cols, *person_mean_exprs, "target"], "fold"
        )
        self.fold_rows = moments.counts()
        self.trials = []
        for fold_id in held_out_folds:
            if train_moments := moments.without(fold_id):
                for method in methods:
                    if method == "listed":
                        projection = train_moments.scaling(
                            [*listed, _person_mean_column(fold_id)],
                            width,
                            WEEKDAY_FLAGS,
                        )
                    else:
                        projection = train_moments.components(
                            LOOKBACK_FEATURES, width, WEEKDAY_FLAGS
                        )
                    self.trials.append(
                        Trial(
                            method,
                            RegressionProblem(
                                projection, train_moments.extremes("target"), fold_id
                            ),
                        )
                    )

    def tree_predictions(self, held_out_only: bool) -> DataFrame:
        """Fit one regression tree per trial concurrently and return their predictions."""
        n_rows = sum(self.fold_rows.values())
        problems = [trial.problem for trial in self.trials]
        if problems and n_rows > _MAX_ML_TREE_ROWS:
            input_cols = [
                name for problem in problems for name in problem.inputs.columns
            ]
            n_partitions = choose_num_partitions(
                n_rows, _MIN_TREE_ROWS, len(set(input_cols))
            )
            train_data = TrainingRows(
                self.rows,
                DAY_KEYS,
                list(dict.fromkeys(input_cols)),
                n_rows,
                n_partitions,
            )
            return self._predictions(
                fit_fold_trees(train_data, problems), held_out_only
            )

        def fit_and_predict(trial: Trial) -> DataFrame:
            problem = trial.problem
            train_df = _assemble_features(
                partitioned_df.filter(f"fold != {problem.held_out}"),
                trial.method,
                problem.inputs,
            )
            tree = fit_regression_tree(train_df.select("features", "target"))
            scoring_df = (
                self.rows.filter(f"fold = {problem.held_out}")
                if held_out_only
                else self.rows
            )
            predictions_df = tree.transform(
                _assemble_features(scoring_df, trial.method, problem.inputs)
            )
            clipped_expr = clip("prediction", *problem.target_range)
            return predictions_df.selectExpr(
                f"'{trial.method}' AS method_name",
                *_PASSTHROUGH_COLUMNS,
                f"{clipped_expr} AS prediction",
            )

        n_partitions = choose_num_partitions(
            n_rows, _MIN_TREE_ROWS * max(1, len(self.trials))
        )
        with cached(arranged(self.rows, DAY_KEYS, n_partitions)) as partitioned_df:
            prediction_dfs = map_concurrently(
                self.rows.sparkSession, fit_and_predict, self.trials
            )
        return union_all(prediction_dfs) if prediction_dfs else self._no_predictions()

    def kernel_predictions(self, held_out_only: bool) -> DataFrame:
        """Fit kernel regressions for all trials in shared passes and return their predictions."""
        if not self.trials:
            return self._no_predictions()
        models = fit_kernel_models(
            self.rows, DAY_KEYS, [trial.problem for trial in self.trials]
        )
        return self._predictions(models, held_out_only)

    def _predictions(
        self, models: Sequence[Regression], held_out_only: bool
    ) -> DataFrame:
        methods_expr = array(literal(trial.method) for trial in self.trials)
        predictions_df = predict_kernel_models(
            self.rows, models, _PASSTHROUGH_COLUMNS, held_out_only
        )
        return predictions_df.selectExpr(
            f"{methods_expr}[int(model_no)] AS method_name",
            *_PASSTHROUGH_COLUMNS,
            "prediction",
        )

    def _no_predictions(self) -> DataFrame:
        methods_expr = array(map(literal, self.methods))
        return self.rows.selectExpr(
            f"explode({methods_expr}) AS method_name",
            *_PASSTHROUGH_COLUMNS,
            f"{literal(None)} AS prediction",
        )


@dropping_intermediates()
def run_tree_forecast(
    spark: SparkSession, panel: Source, output_dir: str, feature_file: str | None = None
) -> DataFrame:
    """Fit a tree per feature set on 85% of the rows, write ``tree_forecast`` and log the test errors."""
    split_expr = split_name(DAY_KEYS, lookback.TEST_SPLIT)
    features_df = lookback.lookback_features(load_source(spark, panel))
    listed = lookback.listed_features(spark, feature_file)
    experiment = Experiment(
        features_df, f"int({split_expr} != 'train')", [1], listed, METHODS
    )
    predictions_df = experiment.tree_predictions(held_out_only=False)
    forecast_df = predictions_df.selectExpr(
        "method_name", *DAY_KEYS, f"{split_expr} AS split_name", "target", "prediction"
    )
    forecast_df = write_table(forecast_df, files.join_path(output_dir, "tree_forecast"))
    errors = regression_errors(
        forecast_df.filter("split_name = 'test'"), ["method_name"]
    ).collect()
    append_scores(
        spark,
        output_dir,
        [(row.method_name, "tree", {"test_mae": row.mae}) for row in errors],
    )
    return forecast_df


def listed_tree_error(panel: DataFrame, listed: Sequence[str]) -> float | None:
    """Return the test MAE of the 'listed' tree from `run_tree_forecast`."""
    fold_expr = f"int({split_name(DAY_KEYS, lookback.TEST_SPLIT)} != 'train')"
    experiment = Experiment(
        lookback.lookback_features(panel), fold_expr, [1], listed, ["listed"]
    )
    return (
        regression_errors(experiment.tree_predictions(held_out_only=True)).first().mae
    )


@dropping_intermediates()
def run_kernel_forecast(
    spark: SparkSession, panel: Source, output_dir: str
) -> DataFrame:
    """Fit a kernel regression on PCA features, write ``kernel_forecast``, and log model and naive baseline errors."""
    panel = load_source(spark, panel)
    split_expr = split_name(DAY_KEYS, lookback.THREE_WAY_SPLIT)
    features_df = lookback.lookback_features(panel)
    experiment = Experiment(
        features_df, f"int({split_expr} != 'train')", [1], [], ["components"], width=1
    )
    predictions_df = experiment.kernel_predictions(held_out_only=False)
    forecast_df = predictions_df.selectExpr(
        *DAY_KEYS, f"{split_expr} AS split_name", "target", "prediction"
    )
    forecast_df = write_table(
        forecast_df, files.join_path(output_dir, "kernel_forecast")
    )
    error_dfs = {
        "kernel": regression_errors(forecast_df.filter("split_name = 'test'")),
        "naive": lookback.persistence_errors(panel),
    }
    metrics = zip(
        error_dfs, map_concurrently(spark, lambda df: df.first(), error_dfs.values())
    )
    append_scores(
        spark,
        output_dir,
        [
            ("components", name, {"mse": row.mse, "mae": row.mae})
            for name, row in metrics
        ],
    )
    return forecast_df


@dropping_intermediates()
def compare_models(
    panel: DataFrame, listed: Sequence[str], n_folds: int = lookback.N_FOLDS
) -> DataFrame:
    """Cross-validate tree and kernel models with both feature sets on the same folds, against the naive baseline."""
    spark, folds = panel.sparkSession, range(n_folds)
    experiment = Experiment(
        lookback.lookback_features(panel),
        assign_fold(DAY_KEYS, n_folds),
        folds,
        listed,
        METHODS,
    )
    tree_errors, kernel_errors, baseline_errors = run_concurrently(
        spark,
        lambda: _fold_errors(experiment.tree_predictions(held_out_only=True)),
        lambda: _fold_errors(experiment.kernel_predictions(held_out_only=True)),
        lambda: lookback.persistence_errors(panel).first(),
    )
    fold_sizes = experiment.fold_rows
    total_rows = sum(experiment.fold_rows.values())
    records = [
        (
            model,
            method,
            fold,
            fold_sizes.get(fold, 0),
            total_rows,
            *errors.get((method, fold), (None, None)),
            baseline_errors.mae,
        )
        for model, errors in (("tree", tree_errors), ("kernel", kernel_errors))
        for method in METHODS
        for fold in folds
    ]
    schema = (
        "model_name string, method_name string, fold int, fold_rows long, total_rows long, "
        "mae double, mse double, baseline_mae double"
    )
    return create_local_dataframe(spark, records, schema)


@dropping_intermediates()
def sweep_windows(
    panel: DataFrame,
    listed: Sequence[str],
    windows: Sequence[int] = SWEPT_WINDOWS,
    n_folds: int = lookback.N_FOLDS,
) -> DataFrame:
    """Cross-validate the 'listed' tree for each lookback window, against a baseline that predicts the target mean."""

    def evaluate_window(window_days: int) -> tuple:
        features_df = lookback.select_lookback_features(
            panel, window_days, [*listed, "mood_mean"]
        )
        experiment = Experiment(
            features_df,
            assign_fold(DAY_KEYS, n_folds),
            range(n_folds),
            listed,
            ["listed"],
        )
        n_rows, target_mean = experiment.rows.agg(
            F.expr("count(*)"), F.expr("avg(target)")
        ).first()
        baseline_errors = regression_errors(
            experiment.rows, prediction=literal(target_mean)
        ).first()
        errors_df = regression_errors(
            experiment.tree_predictions(held_out_only=True), ["fold"]
        )
        return (
            window_days,
            n_rows,
            target_mean,
            baseline_errors.mae,
            *summarize_folds(errors_df, [], "mae").first(),
        )

    schema = "window_days int, n_rows long, target_mean double, constant_mae double, mae_mean double, mae_std double"
    return create_local_dataframe(
        panel.sparkSession,
        map_concurrently(panel.sparkSession, evaluate_window, windows),
        schema,
    )


def _person_mean_column(held_out_fold: int) -> str:
    return f"usual_mood_without_{held_out_fold}"


def _person_mean_expr(held_out_fold: int) -> str:
    """Build SQL for a person's out-of-fold mean lookback mood, falling back to the row's own value if there is none."""
    return f"coalesce(avg(if(fold = {held_out_fold}, NULL, mood_mean)) OVER (PARTITION BY person_id), mood_mean)"


def _assemble_features(
    rows: DataFrame, method: str, projection: Projection
) -> DataFrame:
    """Assemble a tree's feature vector. Listed features stay unscaled, as per-column scaling does not affect splits."""
    if method == "listed":
        return with_vector(rows, projection.columns)
    return projection.transform(rows, _PASSTHROUGH_COLUMNS).withColumn(
        "features", array_to_vector("components")
    )


def _fold_errors(predictions_df: DataFrame) -> dict[tuple[str, int], tuple]:
    errors = regression_errors(predictions_df, ["method_name", "fold"]).collect()
    return {(row.method_name, row.fold): (row.mae, row.mse) for row in errors}


def mood_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day mood with a regression tree for each feature set."""
    return run_tree_forecast(
        spark, mood_daily_panel(spark, data_dir), new_scratch_path(spark, "mood")
    )


def mood_kernel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day mood on its original scale with support vector regression."""
    return run_kernel_forecast(
        spark, mood_daily_panel(spark, data_dir), new_scratch_path(spark, "mood")
    )


def mood_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10-fold cross-validation errors for tree and kernel models with both feature sets."""
    return compare_models(
        mood_daily_panel(spark, data_dir), lookback.listed_features(spark)
    )


def mood_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's 10-fold cross-validation errors for lookback windows of 2, 3, 4 and 7 days."""
    return sweep_windows(
        mood_daily_panel(spark, data_dir), lookback.listed_features(spark)
    )
