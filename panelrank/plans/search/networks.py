"""Standard and deep factorization machines over the IDs and standardized numeric features of search results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.labels import PROBABILITIES
from panelrank.functions.numeric import null_filled_array
from panelrank.learning.classifiers import outcome_accuracy
from panelrank.learning.embeddings import EmbeddingModel, Shards, Training, slots_of
from panelrank.learning.networks import FactorizationMachine
from panelrank.operators.sampling import downsample
from panelrank.plans.search.columns import KEYS, MEASURE_COLUMNS, SEGMENT_COLUMNS
from panelrank.plans.search.matrices import search_standardized_split
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import Source, load_source, write_table
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

CATEGORICAL_COLUMNS = (*SEGMENT_COLUMNS, "prop_id")

_FACTORIZATION_MACHINE = FactorizationMachine(
    len(CATEGORICAL_COLUMNS), len(MEASURE_COLUMNS), n_classes=3
)

MODELS = {
    "factorization": (
        _FACTORIZATION_MACHINE,
        Training(learning_rate=0.03, dense_rate=0.3, ridge=20.0),
    ),
    "deep": (
        replace(_FACTORIZATION_MACHINE, hidden=(200, 200, 200), dropout=0.2),
        Training(tolerance=0.012, learning_rate=0.03, dense_rate=0.01, ridge=20.0),
    ),
}


@dropping_intermediates()
def run_network(
    spark: SparkSession,
    standardized: Source,
    output_dir: str,
    model_name: str = "factorization",
    epochs: int | None = None,
    tolerance: float | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Train one of `MODELS` on downsampled training searches and score every result.

    `standardized` must contain both standardized splits; when passing a path, use ``FOLDER/standardized/*``.
    Saves the model and probabilities under `model_name` and logs the validation accuracy.
    """
    network, config = MODELS[model_name]
    config = replace(
        config, epochs=epochs or config.epochs, tolerance=tolerance or config.tolerance
    )
    examples = load_source(spark, standardized).selectExpr(
        *KEYS,
        "split_name",
        f"{slots_of(CATEGORICAL_COLUMNS)} AS slots",
        f"{null_filled_array(MEASURE_COLUMNS, 'float')} AS numbers",
        "label AS target",
    )

    def train_model() -> EmbeddingModel:
        sample = materialize(
            downsample(examples.filter("split_name = 'train'"), KEYS, label="target")
        )
        return EmbeddingModel.untrained(network).train(
            Shards(sample, KEYS, 20_000, batch_rows), config
        )

    model, scoring_shards = run_concurrently(
        spark, train_model, lambda: Shards(examples, KEYS, min_rows=10_000)
    )
    model.save(files.join_path(output_dir, "models", model_name))
    probability_exprs = [
        f"probabilities[{index}] AS {name}" for index, name in enumerate(PROBABILITIES)
    ]
    predictions = model.predict(
        scoring_shards, [*KEYS, "split_name", "target"]
    ).selectExpr(*KEYS, "split_name", "target AS label", *probability_exprs)
    predictions = write_table(
        predictions, files.join_path(output_dir, "probabilities", model_name)
    )
    accuracy = outcome_accuracy(predictions.filter("split_name = 'validation'"))
    append_scores(
        spark,
        output_dir,
        [("downsampled", model_name, {"validation_accuracy": accuracy})],
    )
    return predictions


def search_factorization_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities for every labelled result with a three-class factorization machine."""
    return run_network(
        spark,
        search_standardized_split(spark, data_dir),
        new_scratch_path(spark, "search"),
    )


def search_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcome probabilities with a factorization machine and three-layer MLP trained on shared embeddings."""
    return run_network(
        spark,
        search_standardized_split(spark, data_dir),
        new_scratch_path(spark, "search"),
        "deep",
    )
