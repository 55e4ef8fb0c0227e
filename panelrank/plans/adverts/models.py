"""Click models: a factorization machine, optionally trained jointly with a two-layer network over its embeddings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.draws import split_name
from panelrank.functions.numeric import null_filled_array, signed_log
from panelrank.functions.sql import assign
from panelrank.learning.embeddings import EmbeddingModel, Shards, Training, slots_of
from panelrank.learning.networks import FactorizationMachine
from panelrank.operators.metrics import accuracy
from panelrank.operators.scaling import fit_standard
from panelrank.plans.adverts.encoding import (
    MIN_TOKEN_COUNT,
    N_NUMBERS,
    N_TOKENS,
    NUMBERS,
    encode_impressions,
    fit_vocabulary,
    parse_impressions,
)
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.logs import load_lines
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import Source, read_table, write_table
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

VALIDATION_SPLIT = {"validation": 0.1}

_BASE_MODEL = FactorizationMachine(N_TOKENS, N_NUMBERS)
_TRAINING_CONFIG = Training(learning_rate=0.05, ridge=20.0)

MODELS = {
    "factorization": (_BASE_MODEL, _TRAINING_CONFIG),
    "deep": (replace(_BASE_MODEL, hidden=(32, 32), dropout=0.5), _TRAINING_CONFIG),
}


@dropping_intermediates()
def run_click_model(
    spark: SparkSession,
    lines: Source,
    output_dir: str,
    model_name: str = "factorization",
    epochs: int | None = None,
    cutoff: int = MIN_TOKEN_COUNT,
) -> DataFrame:
    """Train one of `MODELS` on 90% of the valid lines and predict the click probability for all of them.

    Numeric features are log-transformed and standardized, and tokens are encoded as vocabulary ids. The vocabulary,
    scaler, model and predictions are saved under ``output_dir/model_name``, and the validation accuracy is logged.
    """
    (network, training_config), model_dir = MODELS[model_name], files.join_path(
        output_dir, model_name
    )
    impressions_df = materialize(parse_impressions(load_lines(spark, lines)))
    vocabulary_df = write_table(
        fit_vocabulary(impressions_df, cutoff), files.join_path(model_dir, "vocabulary")
    )
    column_exprs = {name: signed_log(name) for name in NUMBERS} | {
        "split_name": split_name(["line_no"], VALIDATION_SPLIT)
    }
    encoded_df = assign(
        materialize(encode_impressions(impressions_df, vocabulary_df)), column_exprs
    )
    scaler = fit_standard(encoded_df.filter("split_name = 'train'"), NUMBERS)
    scaler.save(spark, files.join_path(model_dir, "scaler.json"))
    examples_df = encoded_df.selectExpr(
        "line_no",
        "split_name",
        f"{slots_of([f'token_ids[{index}]' for index in range(N_TOKENS)])} AS slots",
        f"{null_filled_array(map(scaler.scaled, NUMBERS), 'float')} AS numbers",
        "label AS target",
    )

    def train_model() -> EmbeddingModel:
        train_shards = Shards(
            examples_df.filter("split_name = 'train'"), ["line_no"], min_rows=20_000
        )
        return EmbeddingModel.untrained(network).train(
            train_shards,
            replace(training_config, epochs=epochs or training_config.epochs),
        )

    model, scoring_shards = run_concurrently(
        spark, train_model, lambda: Shards(examples_df, ["line_no"], min_rows=10_000)
    )
    model.save(files.join_path(model_dir, "model"))
    predictions_df = model.predict(scoring_shards, ["line_no", "split_name", "target"])
    predictions_df = predictions_df.selectExpr(
        "line_no", "split_name", "target AS label", "probabilities[1] AS click_prob"
    )
    predictions_df = write_table(
        predictions_df, files.join_path(model_dir, "predictions")
    )
    validation_accuracy = accuracy(
        predictions_df.filter("split_name = 'validation'"),
        "label = int(click_prob > 0.5)",
    )
    append_scores(
        spark,
        output_dir,
        [("clicks", model_name, {"validation_accuracy": validation_accuracy})],
    )
    return predictions_df


def ad_click_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probabilities for the training and validation lines with a factorization machine."""
    return run_click_model(
        spark,
        read_table(spark, data_dir, "ad_train_lines"),
        new_scratch_path(spark, "adverts"),
    )


def ad_click_deep_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict click probabilities with a factorization machine and a two-layer network that share token embeddings."""
    return run_click_model(
        spark,
        read_table(spark, data_dir, "ad_train_lines"),
        new_scratch_path(spark, "adverts"),
        "deep",
    )
