"""Kernel SVMs and online linear classifiers for search results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.operators.joins import union_with_source
from panelrank.plans.search.classifiers import (
    GRIDS,
    Settings,
    labelled_features,
    run_classifiers,
    train_one,
    training_table,
)
from panelrank.plans.search.columns import CORE_FEATURES, KEYS
from panelrank.sources.tables import Source
from panelrank.sources.workspace import new_scratch_path

ONLINE_MODELS = ("perceptron", "passive_aggressive", "gradient_descent")

_PASSTHROUGH_COLUMNS = [*KEYS, "split_name", "label"]


def run_kernel_svm(
    spark: SparkSession,
    train_features: Source,
    output_dir: str,
    run_name: str = "core",
    kernel: str = "rbf",
    degree: int = 3,
    inverse_strength: float = 1.0,
    n_landmarks: int = 64,
    tune: bool = False,
) -> DataFrame:
    """Fit kernel SVM classifiers on all training searches and calibrate them on out-of-fold predictions.

    With `tune`, cross-validation selects the kernel and regularization strength. Saves the 'kernel_svm' model and its
    validation probabilities. Returns every result with its per-class margins and probabilities.
    """
    settings = {
        "kernel": kernel,
        "degree": degree,
        "inverse_strength": inverse_strength,
        "n_landmarks": n_landmarks,
    }
    grid = GRIDS["kernel_svm"] if tune else None
    model = train_one(
        spark,
        train_features,
        output_dir,
        "kernel_svm",
        run_name,
        CORE_FEATURES,
        "none",
        settings,
        grid,
    )
    df = labelled_features(spark, train_features).withColumn(
        "margins", model.per_outcome(model.predictor.margins)
    )
    return model.predict(df, [*_PASSTHROUGH_COLUMNS, "margins"])


def run_online_classifiers(
    spark: SparkSession,
    train_features: Source,
    output_dir: str,
    run_name: str = "core",
    models: Sequence[str] = ONLINE_MODELS,
    settings: Mapping[str, Settings] | None = None,
    tune: bool = False,
) -> DataFrame:
    """Fit perceptron, passive-aggressive and SGD classifiers on the training searches.

    The data is not resampled, so the calibrated probabilities are on the scale that ranking weights expect. With
    `tune`, cross-validation selects the hyperparameters. Saves the models and validation probabilities. Returns every
    result's probabilities for each ``model_name``.
    """
    options = {
        "resample": "none",
        "settings": settings,
        "grids": GRIDS if tune else None,
    }
    fitted_models = run_classifiers(
        spark, train_features, output_dir, run_name, models, **options
    ).all_models()
    df = labelled_features(spark, train_features)
    return union_with_source(
        {
            name: model.predict(df, _PASSTHROUGH_COLUMNS)
            for name, model in fitted_models.items()
        },
        "model_name",
    )


def search_kernel_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RBF kernel SVM margins and calibrated probabilities for every labelled result."""
    return run_kernel_svm(
        spark,
        training_table(spark, data_dir, CORE_FEATURES),
        new_scratch_path(spark, "search"),
    )


def search_online_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calibrated probabilities from the three online linear classifiers for every labelled result."""
    features = training_table(spark, data_dir, CORE_FEATURES)
    return run_online_classifiers(spark, features, new_scratch_path(spark, "search"))
