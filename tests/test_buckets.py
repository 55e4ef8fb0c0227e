"""Tests that bucketed history yields the same statistics as unbucketed history and is not shuffled."""

from collections.abc import Iterator

import pytest

from panelrank.operators.buckets import read_bucketed, write_bucketed
from panelrank.operators.expanding import IS_NEW, with_expanding_statistics
from panelrank.plans.search import features
from panelrank.plans.search.cleaning import CleaningState
from panelrank.sources.tables import read_tables
from panelrank.sources.workspace import materialize
from tests.support import (
    assert_rows,
    force_large_scale_plans,
    options,
    to_sorted_records,
)


def prices(spark, n_rows: int, key_expr: str, tag: int):
    columns = [
        f"{key_expr} AS key",
        "id % 50 AS time",
        f"2 * id + {tag} AS id",
        f"double(pmod(hash(id, {tag}), 30)) AS x",
    ]
    return materialize(spark.range(n_rows).selectExpr(*columns))


def iter_bucket_scan_exchanges(node, under_exchange: bool = False) -> Iterator[bool]:
    """For each bucketed table scan in a physical plan, yield whether it feeds an exchange or ignores the bucketing."""
    if node.nodeName().startswith("Scan") and "panelrank_" in node.nodeName():
        yield under_exchange or not node.bucketedScan()
    for i in range(node.children().size()):
        yield from iter_bucket_scan_exchanges(
            node.children().apply(i), under_exchange or "Exchange" in node.nodeName()
        )


@pytest.mark.parametrize("slice_rows", [100_000, 150])
def test_statistics_with_bucketed_history_match_full_recompute(
    spark, tmp_path, slice_rows
):
    # Key 0 is hot in the history and key 1 in the new rows. Some keys appear on only one side.
    history_df = prices(spark, 1500, "if(id % 3 = 0, 0, id % 20)", 0)
    new_df = prices(spark, 600, "if(id < 300, 1, id % 40 * 3)", 1)
    expected = with_expanding_statistics(
        history_df.union(new_df), ["key"], ["time", "id"], "x", "x"
    ).filter("id % 2 = 1")
    with force_large_scale_plans(spark, slice_rows):
        write_bucketed(history_df, str(tmp_path / "a past"), ["key"], ["time"])
        bucketed = read_bucketed(spark, str(tmp_path / "a past"))
        actual = with_expanding_statistics(
            new_df.union(new_df),
            ["key"],
            ["time", "id", IS_NEW],
            "x",
            "x",
            True,
            bucketed,
        )
    assert (bucketed.hot is not None) == (slice_rows == 150) and to_sorted_records(
        bucketed.rows
    ) == to_sorted_records(history_df)
    assert_rows(actual, to_sorted_records(expected))
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("panelrank_")
    ]


def test_unlabelled_features_do_not_shuffle_price_history(spark, odd_dir, tmp_path):
    train, test, calendar = read_tables(
        spark, odd_dir, "search_train", "search_test", "holiday_calendar"
    )
    features.fit_feature_state(spark, train, str(tmp_path))
    state = CleaningState.load(spark, str(tmp_path))
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with options(spark, static_plan_conf), force_large_scale_plans(
        spark, slice_rows=100_000
    ):
        features_df = features.build_unlabelled_features(
            test, state, calendar, state.price_history()
        )
        assert list(
            iter_bucket_scan_exchanges(features_df._jdf.queryExecution().executedPlan())
        ) == [False]


def test_key_lookup_prunes_to_one_bucket_and_empty_history_has_no_effect(
    spark, tmp_path
):
    df = prices(spark, 200, "id % 20", 0)
    assert read_bucketed(spark, str(tmp_path / "full")) is None
    write_bucketed(df, str(tmp_path / "full"), ["key"])
    lookup_df = (
        read_bucketed(spark, str(tmp_path / "full"))
        .rows.filter("key = 7")
        .groupBy("key")
        .count()
    )
    assert lookup_df.collect() == [(7, 10)]
    assert (
        "SelectedBucketsCount: 1 out of"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )

    write_bucketed(df.filter("false"), str(tmp_path / "empty"), ["key"])
    args = df, ["key"], ["id"], "x", "x"
    with_empty_history = with_expanding_statistics(
        *args, past=read_bucketed(spark, str(tmp_path / "empty"))
    )
    assert_rows(with_empty_history, to_sorted_records(with_expanding_statistics(*args)))
