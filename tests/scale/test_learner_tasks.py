"""Tests that learners use more partitions for wide rows."""

from unittest import mock

from panelrank.learning import data, trees


def test_forest_partition_count_scales_with_value_count(spark, monkeypatch):
    assert (
        60_000_000 / data.choose_num_partitions(60_000_000, 1000, n_features=73)
        < 220_000
    )
    monkeypatch.setattr(data, "_MAX_VALUES_PER_TASK", 200)
    df = spark.range(300).selectExpr(
        "id", "id % 2 AS a", "id % 7 AS b", "id % 2 AS target"
    )
    with mock.patch.object(trees, "arranged", wraps=trees.arranged) as arranged_spy:
        importances = trees.forest_importance(
            df, ["id"], ["a", "b"], "target", n_trees=10
        )
    assert (
        arranged_spy.call_args.args[2] == 3 and importances.first().feature_name == "a"
    )
