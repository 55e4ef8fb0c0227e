"""Tests for the search data preparation jobs: ingestion, features, matrices, resampling and sketches."""

import json
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from panelrank.functions.labels import GRADED
from panelrank.operators.profiling import approx_distinct
from panelrank.operators.sampling import downsample
from panelrank.plans.search import (
    columns,
    exploration,
    features,
    holidays,
    ids,
    results,
    sql,
)
from panelrank.sources import files
from panelrank.sources.files import MissingStateError
from panelrank.sources.tables import (
    load_source,
    create_local_dataframe,
    read_table,
    read_tables,
)
from tests import made_up_tables
from tests.support import (
    assert_matches_sql,
    to_pandas,
    is_near_quantile,
    force_large_scale_plans,
    get_modified_times,
    to_sorted_records,
    run_sql,
    sample_dir,
)

KEYS = list(columns.KEYS)


@pytest.fixture(scope="module")
def cleaned(odd_dir) -> pd.DataFrame:
    table = run_sql(sql.cleaned("(SELECT DISTINCT * FROM search_train)"), odd_dir)
    return table.to_pandas().sort_values(KEYS, ignore_index=True)


def test_features_from_csv_and_column_pruned_table_share_persisted_state(
    spark, odd_dir, tmp_path
):
    lines = [
        made_up_tables.SEARCH_HEADER,
        *map(
            made_up_tables.search_line,
            made_up_tables.make_edge_case_tables()["search_train"],
        ),
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    test_log, calendar = read_tables(spark, odd_dir, "search_test", "holiday_calendar")
    state_dir = str(tmp_path / "state")
    output_dir = str(tmp_path / "output")
    with pytest.raises(MissingStateError, match="Run the training feature job"):
        features.run_test_features(spark, test_log, calendar, state_dir, output_dir)

    train = features.run_train_features(
        spark, str(tmp_path / "log.csv"), calendar, state_dir, output_dir
    )
    modified_times = get_modified_times(state_dir)
    test = features.run_test_features(
        spark, test_log.drop(*columns.SPARSE_COLUMNS), calendar, state_dir, output_dir
    )
    assert_matches_sql(train, sql.TRAIN_FEATURES, odd_dir)
    assert_matches_sql(test, sql.TEST_FEATURES, odd_dir)
    assert get_modified_times(state_dir) == modified_times


def test_unlabelled_csv_ingest_round_trips(spark, odd_dir, tmp_path):
    lines = [
        *map(
            made_up_tables.search_line,
            made_up_tables.make_edge_case_tables()["search_test"],
        ),
        "cut,short",
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    ingested = results.run_csv_ingest(
        spark, str(tmp_path / "log.csv"), str(tmp_path), labelled=False
    )
    assert to_sorted_records(ingested.accepted) == to_sorted_records(
        read_table(spark, odd_dir, "search_test")
    )
    assert to_sorted_records(ingested.quarantine) == [(len(lines), "cut,short")]


def test_generated_holiday_calendar_matches_stored_table(spark):
    assert to_sorted_records(
        holidays.generate_holiday_calendar(spark, 2012, 2016)
    ) == to_sorted_records(read_table(spark, sample_dir("sf0.001"), "holiday_calendar"))


@pytest.mark.parametrize(
    "ratio, replace", [(4, False), (0.5, False), (1000, False), (4, True)]
)
def test_downsampling_returns_uniform_sample_of_exact_size(spark, ratio, replace):
    labelled = results.deduplicate_results(
        read_table(spark, sample_dir("sf0.01"), "search_train"), label=GRADED
    )
    population = to_pandas(labelled)
    sample = to_pandas(downsample(labelled, KEYS, ratio, seed=3, replace=replace))
    n_positives = (population.label > 0).sum()
    negatives = population[population.label == 0]
    sampled_negatives = sample[sample.label == 0]
    assert (
        len(sample.merge(population))
        == len(sample)
        == n_positives + min(int(ratio * n_positives), len(negatives))
    )
    assert sample.duplicated().any() == replace
    assert (
        abs((sampled_negatives.srch_id < negatives.srch_id.median()).mean() - 0.5)
        < 2 / len(sampled_negatives) ** 0.5
    )


def test_upsampling_returns_exact_class_counts(spark, odd_dir):
    population = to_pandas(results.search_sample_weights(spark, odd_dir))
    sample = to_pandas(results.search_upsample(spark, odd_dir))
    assert (
        sample.label.value_counts() / population.label.value_counts()
    ).to_dict() == {0: 1, 1: 4, 5: 20}
    assert len(sample.merge(population)) == len(sample)
    assert sample[sample.label == 5].value_counts().nunique() > 3


@pytest.mark.parametrize("query", [results.search_downsample, results.search_upsample])
def test_sampling_is_independent_of_row_order_and_plan(
    spark, odd_dir, reordered_dir, query
):
    with force_large_scale_plans(spark, slice_rows=20):
        reordered = to_sorted_records(query(spark, reordered_dir))
    assert to_sorted_records(query(spark, odd_dir)) == reordered


def test_approx_price_quartiles_are_within_error_bound(spark, odd_dir):
    with force_large_scale_plans(spark, slice_rows=40):
        approx = to_pandas(features.approx_running_price_quartiles(spark, odd_dir))
    exact = run_sql(sql.PRICE_HISTORY, odd_dir).to_pandas()
    assert (
        len(approx.merge(exact, on=[*KEYS, "price_usd", "count_price"]))
        == len(approx)
        == len(exact)
    )
    for row in approx.itertuples():
        history = exact.price_usd[
            (exact.prop_id == row.prop_id) & (exact.count_price <= row.count_price)
        ]
        quartiles = {0.25: row.p25_price, 0.5: row.median_price, 0.75: row.p75_price}
        assert all(
            is_near_quantile(estimate, history, q, 0.01)
            for q, estimate in quartiles.items()
        )


def test_approx_profile_is_within_error_bounds(spark):
    log = to_pandas(read_table(spark, sample_dir("sf0.1"), "search_train"))
    profile = to_pandas(exploration.approx_search_profile(spark, sample_dir("sf0.1")))
    assert len(profile) == 53
    for row in profile.itertuples():
        values = log[row.column_name].dropna()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        assert all(
            is_near_quantile(getattr(row, name), values, q, 0.001)
            for name, q in exploration.PROFILE_QUANTILES.items()
        )


def test_approx_profile_handles_all_null_column(spark, odd_dir):
    profile = exploration.approx_search_profile(spark, odd_dir).where(
        "column_name = 'srch_query_affinity_score'"
    )
    assert to_sorted_records(profile) == [
        ("srch_query_affinity_score", 0, 0, *[None] * 7)
    ]


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    ids = spark.range(60_000, numPartitions=1)
    duplicated_ids = (
        ids.union(ids.where("id < 9000"))
        .repartition(5)
        .sortWithinPartitions("id", ascending=False)
    )
    baseline, with_duplicates = (
        to_sorted_records(
            df.selectExpr(approx_distinct("id"), approx_distinct("id div 40"))
        )
        for df in (ids, duplicated_ids)
    )
    assert baseline == with_duplicates and baseline[0] == pytest.approx(
        (60_000, 1500), rel=0.03
    )


def test_approx_segment_counts_and_shares_are_within_tolerance(spark):
    exact = run_sql(sql.SEGMENT_SHARES, sample_dir("sf0.1")).to_pandas()
    approx = to_pandas(exploration.approx_segment_searches(spark, sample_dir("sf0.1")))
    joined = exact.merge(
        approx, "outer", ["dimension_name", "segment_id"], suffixes=("", "_sketched")
    )
    np.testing.assert_allclose(joined.n_searches_sketched, joined.n_searches, rtol=0.05)
    np.testing.assert_allclose(
        joined.search_share_sketched, joined.search_share, rtol=0.05
    )


def test_interrupted_refit_preserves_previous_state(spark, odd_dir, tmp_path):
    train, test, calendar = read_tables(
        spark, odd_dir, "search_train", "search_test", "holiday_calendar"
    )
    features.fit_feature_state(spark, train, str(tmp_path))
    modified_train = train.withColumns(
        {name: train[name] * 2 for name in ("price_usd", "orig_destination_distance")}
    )
    with mock.patch.object(
        files, "write_json", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        features.fit_feature_state(spark, modified_train, str(tmp_path))
    features_df = features.run_test_features(
        spark, test, calendar, str(tmp_path), str(tmp_path)
    )
    assert_matches_sql(features_df, sql.TEST_FEATURES, odd_dir)


def test_one_hot_categories_are_persisted_and_applied_to_new_data(spark, tmp_path):
    train, test = (
        create_local_dataframe(spark, rows, "person_id string, site long")
        for rows in (
            [("b", 1), ("${a}", 2), (None, 3), ("b", 3)],
            [("${a}", 3), ("b", 9), ("c", 1), (None, None)],
        )
    )
    with pytest.raises(MissingStateError):
        ids.run_one_hot(spark, test, str(tmp_path), str(tmp_path))
    ids.run_one_hot_fit(
        spark, train, str(tmp_path), ["person_id", "site"], {"site": [9, 5, 3]}
    )
    assert json.loads((tmp_path / "value_lists.json").read_text())["person_id"] == {
        "size": 2,
        "values": ["${a}", "b"],
    }
    assert [
        row[2:]
        for row in to_sorted_records(
            ids.run_one_hot(spark, test, str(tmp_path), str(tmp_path))
        )
    ] == [
        ([1, 0], [0, 0, 1]),
        ([0, 1], [1, 0, 0]),
        ([0, 0], [0, 0, 0]),
        ([0, 0], [0, 0, 0]),
    ]


def test_downcast_ids_round_trip_types_and_values(spark, tmp_path):
    rows = [(-128, -129, 0, -(2**63), None), (127, 5, 32768, 2**31, 7)]
    df = create_local_dataframe(
        spark, rows * 2, "a long, b long, c long, d long, kept long"
    )
    ids.run_narrow_ids(spark, df, str(tmp_path), ["a", "b", "c", "d"])
    loaded_df = load_source(spark, tmp_path / "narrow_ids")
    assert [dtype for _, dtype in loaded_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "bigint",
    ]
    assert to_sorted_records(loaded_df) == rows
