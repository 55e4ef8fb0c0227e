"""Tests comparing the large-table implementation of mood decision trees with Spark ML."""

from unittest import mock

import numpy as np
import pytest

from panelrank.operators.blocks import Blocks
from panelrank.plans.mood import forecast
from tests.support import to_pandas


@pytest.mark.parametrize("held_out_only", [True, False])
def test_trees_match_spark_ml_for_all_trials_with_one_pass_per_level(
    spark, monkeypatch, held_out_only
):
    # With so few distinct feature combinations, any binning yields the same candidate splits, even after PCA.
    monkeypatch.setattr(forecast, "LOOKBACK_FEATURES", ["x", "y"])
    daily_df = spark.range(1500).selectExpr(
        "string(id % 3) AS person_id",
        "date_add(DATE '2014-01-01', int(id)) AS log_date",
        "double(id % 3) AS mood_mean",
        "double(pmod(hash(id, 1), 6)) AS x",
        "double(pmod(hash(id, 2), 5)) AS y",
        "pmod(hash(id, 3), 1000) / 500D AS luck",
    )
    labelled_df = daily_df.selectExpr("*", "mood_mean + x * y / 5 + luck AS target")
    experiment = forecast.Experiment(
        labelled_df, "pmod(hash(log_date), 3)", range(3), ["x", "y"], forecast.METHODS
    )
    expected = to_pandas(experiment.tree_predictions(held_out_only))

    monkeypatch.setattr(forecast, "_MAX_ML_TREE_ROWS", 0)
    with mock.patch.object(
        Blocks, "combine", autospec=True, side_effect=Blocks.combine
    ) as combine_spy:
        actual = to_pandas(experiment.tree_predictions(held_out_only))
    actual, expected = (
        pdf.sort_values(list(pdf.columns), ignore_index=True)
        for pdf in (actual, expected)
    )
    assert combine_spy.call_count == 4 and actual.drop(columns="prediction").equals(
        expected.drop(columns="prediction")
    )
    np.testing.assert_allclose(actual.prediction, expected.prediction, atol=1e-6)
