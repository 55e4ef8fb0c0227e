"""Forecast each person's daily mood using only their own mood history.

A series has one value per calendar day regardless of the person's log volume, so it fits in a single row.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.learning.arima import one_step_forecasts
from panelrank.operators.metrics import regression_errors
from panelrank.plans.mood.forecast import listed_tree_error
from panelrank.plans.mood.lookback import listed_features
from panelrank.plans.mood.panel import mood_daily_panel
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import Source, load_source, write_table
from panelrank.sources.workspace import dropping_intermediates, new_scratch_path

TEST_PERCENT = 15


def temporal_forecast(panel: DataFrame, differences: int = 0) -> DataFrame:
    """Compute one-step ARIMA(1, `differences`, 1) forecasts for the last 15% of each person's non-null daily moods.

    Each person's model is fitted on their earlier days, which get a null prediction. If the training series is too
    short or constant, the prediction falls back to the naive forecast: the previous day's mood.
    """

    @F.arrow_udf("array<double>")
    def forecast_udf(moods: pa.Array, n_training: pa.Array) -> pa.Array:
        lengths = moods.value_lengths().to_numpy()
        valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        padded_series = np.zeros(valid_mask.shape)
        padded_series[valid_mask] = moods.flatten().to_numpy()
        forecasts = one_step_forecasts(
            padded_series, n_training.to_numpy(), differences
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(lengths)]), forecasts[valid_mask]
        )

    sorted_days = F.sort_array(F.collect_list(F.struct("log_date", "mood_mean"))).alias(
        "days"
    )
    series_df = (
        panel.filter("mood_mean IS NOT NULL").groupBy("person_id").agg(sorted_days)
    )
    split_df = series_df.selectExpr(
        "*", f"size(days) - size(days) * {TEST_PERCENT} div 100 AS n_training"
    )
    forecast_df = split_df.withColumn(
        "forecasts", forecast_udf("days.mood_mean", "n_training")
    )
    naive_expr = "get(days, place - 1).mood_mean"
    return forecast_df.selectExpr("*", "posexplode(days) AS (place, day)").selectExpr(
        "person_id",
        "day.log_date",
        "if(place < n_training, 'train', 'test') AS split_name",
        "day.mood_mean AS target",
        f"{naive_expr} AS naive_prediction",
        f"if(place < n_training, NULL, nanvl(forecasts[place], {naive_expr})) AS prediction",
    )


@dropping_intermediates()
def run_temporal_forecast(
    spark: SparkSession,
    panel: Source,
    output_dir: str,
    differences: int = 0,
    feature_file: str | None = None,
) -> DataFrame:
    """Write ``temporal_forecast`` and log the test MAE of the ARIMA, naive and 'listed' tree models."""
    panel = load_source(spark, panel)
    forecast_df, tree_mae = run_concurrently(
        spark,
        lambda: write_table(
            temporal_forecast(panel, differences),
            files.join_path(output_dir, "temporal_forecast"),
        ),
        lambda: listed_tree_error(panel, listed_features(spark, feature_file)),
    )
    test_df = forecast_df.filter("split_name = 'test'")
    prediction_columns = {"arima": "prediction", "naive": "naive_prediction"}
    mae_by_model = {
        name: regression_errors(test_df, prediction=column).first().mae
        for name, column in prediction_columns.items()
    }
    score_records = [
        ("temporal", name, {"test_mae": mae})
        for name, mae in {**mae_by_model, "tree": tree_mae}.items()
    ]
    append_scores(spark, output_dir, score_records)
    return forecast_df


def mood_temporal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's daily mood with the naive forecast and, for the test split, their ARIMA forecast."""
    return run_temporal_forecast(
        spark, mood_daily_panel(spark, data_dir), new_scratch_path(spark, "mood")
    )
