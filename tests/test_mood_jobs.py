"""End-to-end tests for the smartphone mood study jobs, from input files to output tables."""

from datetime import date, datetime
from unittest import mock

import numpy as np
import pytest

from panelrank.operators.scaling import Scaler
from panelrank.plans.mood import (
    exploration,
    forecast,
    ingest,
    lookback,
    panel,
    sql,
    temporal,
)
from panelrank.plans.mood.columns import LOOKBACK_FEATURES
from panelrank.sources.files import MissingStateError
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.score_log import read_scores
from panelrank.sources.tables import load_source, read_table, read_tables
from tests import made_up_tables
from tests.support import (
    assert_matches_sql,
    to_pandas,
    get_modified_times,
    to_sorted_records,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def stored_panel(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("panel")
    panel.run_daily_panel(
        spark, f"{sample_dir('sf0.01')}/mood_log.parquet", str(output_dir)
    )
    return str(output_dir / "daily_panel")


def mean_absolute_error(pdf, prediction) -> float:
    return (pdf.target - prediction).abs().mean()


def test_panel_from_csv_overwrites_previous_run(spark, odd_dir, tmp_path):
    lines = [
        made_up_tables.MOOD_HEADER,
        *map(
            made_up_tables.mood_line, made_up_tables.make_edge_case_tables()["mood_log"]
        ),
    ]
    (tmp_path / "log.csv").write_text("\n".join(lines))
    late_start_df = panel.run_daily_panel(
        spark, str(tmp_path / "log.csv"), str(tmp_path), {"P0000000": date(2014, 4, 10)}
    )
    assert late_start_df.where(
        "person_id = 'P0000000' AND log_date < '2014-04-09'"
    ).isEmpty()
    assert_matches_sql(
        panel.run_daily_panel(spark, str(tmp_path / "log.csv"), str(tmp_path)),
        sql.DAILY_PANEL,
        odd_dir,
    )


def test_ingest_writes_accepted_and_quarantined_rows(spark, odd_dir, tmp_path):
    for _ in range(2):
        result = ingest.run_csv_ingest(
            spark, read_table(spark, odd_dir, "mood_csv_lines"), str(tmp_path)
        )
    accepted_df = result.lines.where("line_status = 'ok'").drop(
        "line_no", "line_status"
    )
    assert to_sorted_records(
        load_source(spark, tmp_path / "accepted")
    ) == to_sorted_records(accepted_df)
    rejected_df = result.lines.where("line_status = 'rejected'").select("line_no")
    assert to_sorted_records(result.quarantine) == to_sorted_records(
        read_table(spark, odd_dir, "mood_csv_lines").join(rejected_df, "line_no")
    )


@pytest.mark.usefixtures("restarted")
@pytest.mark.parametrize("unwritten", ["log", "daily_totals"])
def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, tmp_path, unwritten
):
    log, lines = read_tables(spark, odd_dir, "mood_log", "mood_csv_lines")
    store = ingest.MoodStore(spark, str(tmp_path))
    with pytest.raises(MissingStateError):
        store.merge(lines)
    store.initialize(log)
    totals_before = to_sorted_records(store.daily_totals())
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, changes, version):
        if table.path.endswith(unwritten):
            raise InterruptedError
        original_upsert(table, changes, version)

    with mock.patch.object(KeyedTable, "upsert", failing_upsert), pytest.raises(
        InterruptedError
    ):
        store.merge(lines)
    assert to_sorted_records(store.daily_totals()) == totals_before

    assert_matches_sql(
        ingest.run_upload_merge(spark, log, lines, str(tmp_path)),
        sql.UPLOAD_MERGE,
        odd_dir,
    )
    modified_times = get_modified_times(tmp_path)
    store.merge(lines)
    assert get_modified_times(tmp_path) == modified_times
    assert (
        store.log().count()
        == store.log().select("row_no").distinct().count()
        == log.count() + 30
    )


def test_constant_feature_has_null_correlation_regardless_of_cohort_size(
    spark, tmp_path
):
    readings = [
        (f"P{person}", datetime(2014, 4, day, 12, minute), *reading)
        for day, n_persons in enumerate([1, 3, 2, 3, 1], 1)
        for person in range(n_persons)
        for minute, reading in enumerate(
            [("mood", float(day + person)), *[("activity", 0.1)] * day]
        )
    ]
    data_dir = made_up_tables.write_tables(
        tmp_path, {"mood_log": [(n, *row) for n, row in enumerate(readings)]}
    )
    correlations = {
        row[:2]: row[-1]
        for row in to_sorted_records(
            exploration.mood_cohort_correlations(spark, data_dir)
        )
    }
    assert (
        correlations["activity_mean", "mood_mean"] is None
        and correlations["mood_max", "mood_mean"] > 0.9
    )


def test_shorter_windows_keep_more_rows(spark, stored_panel, tmp_path):
    two_day_count, week_count = (
        lookback.run_lookback_table(spark, stored_panel, str(tmp_path), days).count()
        for days in (2, 7)
    )
    assert two_day_count > week_count > 0
    with pytest.raises(ValueError, match="two days"):
        lookback.run_lookback_table(spark, stored_panel, str(tmp_path), 1)


def test_model_matrix_fits_scaler_on_training_rows(spark, stored_panel, tmp_path):
    (tmp_path / "features.txt").write_text("mood_mean \n\n sat\n")
    matrix = to_pandas(
        lookback.run_model_matrix(
            spark, stored_panel, str(tmp_path), str(tmp_path / "features.txt")
        )
    )
    raw = to_pandas(
        lookback.lookback_features(load_source(spark, stored_panel)).select(
            "person_id", "log_date", "mood_mean", "sat"
        )
    )
    joined = matrix.merge(
        raw, on=["person_id", "log_date"], suffixes=("", "_raw"), validate="1:1"
    )
    low, high = joined[joined.split_name == "train"].mood_mean_raw.agg(["min", "max"])
    assert len(joined) == len(raw) and (joined.sat == joined.sat_raw).all()
    np.testing.assert_allclose(
        joined.mood_mean,
        2 * (joined.mood_mean_raw - low) / (high - low) - 1,
        atol=1e-12,
    )
    assert (joined.person_index == joined.person_id.rank(method="dense") - 1).all()
    assert set(joined.fold) == set(range(10)) and set(joined.split_name) == {
        "train",
        "validation",
        "test",
    }
    assert Scaler.load(spark, str(tmp_path / "scaler.json")).ranges == {
        "mood_mean": [low, high]
    }


def test_unknown_features_are_rejected(spark, tmp_path):
    (tmp_path / "features.txt").write_text("mood_mean\nshoe_size\n")
    with pytest.raises(ValueError, match="shoe_size"):
        lookback.listed_features(spark, str(tmp_path / "features.txt"))


def test_principal_components_are_orthonormal_and_explain_all_variance(spark, odd_dir):
    components = to_pandas(lookback.mood_principal_components(spark, odd_dir))
    loadings = np.stack(components.loadings)
    np.testing.assert_allclose(
        loadings @ loadings.T, np.eye(len(LOOKBACK_FEATURES)), atol=1e-9
    )
    assert (
        components.explained_variance.is_monotonic_decreasing
        and components.cumulative_share.iloc[-1] == 1
    )


def test_forest_selects_most_correlated_feature(spark):
    ranked = to_pandas(
        lookback.mood_forest_importance(spark, sample_dir("sf0.01"))
    ).set_index("feature_name")
    screened = (
        run_sql(sql.FEATURE_SCREENING, sample_dir("sf0.01"))
        .to_pandas()
        .set_index("feature_rank")
    )
    assert ranked.selected[
        screened.feature_name[1]
    ] and ranked.importance.sum() == pytest.approx(1)


def test_trees_outperform_training_mean_baseline(spark, stored_panel, tmp_path):
    forecasts = to_pandas(
        forecast.run_tree_forecast(spark, stored_panel, str(tmp_path))
    )
    logged_mae = dict(
        to_sorted_records(
            read_scores(spark, str(tmp_path)).selectExpr("run_name", "scores.test_mae")
        )
    )
    assert set(logged_mae) == set(forecast.METHODS)
    for method, group in forecasts.groupby("method_name"):
        train = group[group.split_name == "train"]
        test = group[group.split_name == "test"]
        assert group.prediction.between(train.target.min(), train.target.max()).all()
        assert logged_mae[method] == pytest.approx(
            mean_absolute_error(test, test.prediction)
        )
        assert logged_mae[method] < mean_absolute_error(test, train.target.mean())


def test_pca_models_use_all_components(spark, stored_panel):
    features_df = lookback.lookback_features(load_source(spark, stored_panel))
    (trial,) = forecast.Experiment(
        features_df, "day(log_date) % 2", [1], [], ["components"]
    ).trials
    assert trial.problem.inputs.axes.shape == (len(LOOKBACK_FEATURES),) * 2


def test_arima_forecasts_final_days_per_person_from_their_history_only(spark, tmp_path):
    keys = ["person_id", "log_date"]
    panel_df = panel.mood_daily_panel(spark, sample_dir("sf0.1"))
    forecasts = to_pandas(
        temporal.run_temporal_forecast(spark, panel_df, str(tmp_path)).orderBy(*keys)
    )
    person_targets = forecasts.groupby("person_id").target
    is_test = forecasts.split_name == "test"
    assert (
        len(forecasts) == panel_df.where("mood_mean IS NOT NULL").count()
        and is_test.sum() >= 1000
    )
    assert (
        is_test
        == (
            person_targets.cumcount(ascending=False)
            < person_targets.transform("size") * 15 // 100
        )
    ).all()
    np.testing.assert_array_equal(forecasts.naive_prediction, person_targets.shift())
    assert (np.isfinite(forecasts.prediction) == is_test).all()
    assert (forecasts.prediction != forecasts.naive_prediction)[is_test].mean() > 0.9

    logged_mae = dict(
        to_sorted_records(
            read_scores(spark, str(tmp_path)).selectExpr(
                "model_name", "scores.test_mae"
            )
        )
    )
    assert set(logged_mae) == {"arima", "naive", "tree"}
    assert logged_mae["arima"] == pytest.approx(
        mean_absolute_error(forecasts, forecasts.prediction)
    )
    assert logged_mae["arima"] < min(
        logged_mae["naive"],
        mean_absolute_error(forecasts[is_test], forecasts.target[~is_test].mean()),
    )

    person, day = forecasts[is_test].iloc[2][keys]
    perturb_expr = f"if(person_id = '{person}' AND log_date < '{day}', mood_mean, -mood_mean) AS mood_mean"
    perturbed = to_pandas(
        temporal.temporal_forecast(panel_df.selectExpr(*keys, perturb_expr))
    ).set_index(keys)
    assert (
        perturbed.prediction[person, day]
        == forecasts.set_index(keys).prediction[person, day]
    )


def test_kernel_regression_outperforms_training_mean_baseline(
    spark, stored_panel, tmp_path
):
    forecasts = to_pandas(
        forecast.run_kernel_forecast(spark, stored_panel, str(tmp_path))
    )
    train = forecasts[forecasts.split_name == "train"]
    test = forecasts[forecasts.split_name == "test"]
    assert mean_absolute_error(test, test.prediction) < mean_absolute_error(
        test, train.target.mean()
    )
    assert to_sorted_records(
        read_scores(spark, str(tmp_path)).select("model_name")
    ) == [("kernel",), ("naive",)]


def test_model_comparison_and_window_sweep_use_same_folds(spark, stored_panel):
    panel_df = load_source(spark, stored_panel)
    features = lookback.listed_features(spark)
    comparison = to_pandas(forecast.compare_models(panel_df, features, n_folds=3))
    sweep = to_pandas(
        forecast.sweep_windows(panel_df, features, windows=(2, 7), n_folds=3)
    ).set_index("window_days")
    assert len(comparison) == 12 and (comparison.mae**2 <= comparison.mse).all()
    assert (
        comparison.groupby(["model_name", "method_name"]).fold_rows.sum()
        == sweep.n_rows[7]
    ).all()
    tree_mae = comparison.query("model_name == 'tree' and method_name == 'listed'").mae
    assert (sweep.mae_mean[7], sweep.mae_std[7]) == pytest.approx(
        (tree_mae.mean(), tree_mae.std())
    )
    assert (sweep.mae_mean < sweep.constant_mae).all()


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (lookback.mood_model_matrix, 0),
        (lookback.mood_principal_components, 0),
        (lookback.mood_forest_importance, 136),
        (forecast.mood_tree_forecast, 0),
        (forecast.mood_kernel_forecast, 0),
        (temporal.mood_temporal_forecast, 0),
        (forecast.mood_model_comparison, 40),
        (forecast.mood_window_sweep, 4),
    ],
)
def test_model_queries_handle_empty_log(spark, empty_dir, query, n_rows):
    assert len(to_sorted_records(query(spark, empty_dir))) == n_rows
