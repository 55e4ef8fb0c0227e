"""Tests for pruning the lookback table to the features a model uses."""

from panelrank.plans.mood import lookback, panel
from tests.support import to_sorted_records


def test_feature_pruning_preserves_rows_and_values(spark, odd_dir):
    panel_df = panel.mood_daily_panel(spark, odd_dir)
    features = lookback.listed_features(spark)
    pruned_df = lookback.select_lookback_features(panel_df, 2, features)
    expected = to_sorted_records(
        lookback.lookback_features(panel_df, 2).select(pruned_df.columns)
    )
    assert (
        len(pruned_df.columns) == len(features) + 3
        and expected
        and to_sorted_records(pruned_df) == expected
    )
