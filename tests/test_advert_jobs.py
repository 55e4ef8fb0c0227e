"""Tests for advert encoding and click model training."""

import json

import pytest

from panelrank.plans.adverts import encoding, models
from panelrank.sources.score_log import read_scores
from panelrank.sources.tables import read_table
from tests.support import (
    assert_rows,
    to_pandas,
    is_near_quantile,
    read_lines,
    to_sorted_records,
    sample_dir,
)


def test_text_files_are_encoded_in_order(spark, tmp_path):
    def make_line(first_number: str, first_token: str) -> str:
        return "\t".join([first_number, *[""] * 12, first_token, *[""] * 25])

    # Synthetic data: 'a' and 'b' tie at the frequency cutoff, and 'c' is frequent only in the test set.
    train_lines = [
        f"1\t{make_line('007', 'b')}",
        "junk",
        f"0\t{make_line('-0', 'a')}",
        f"0\t{make_line('-3', 'a')}",
        f"1\t{make_line('', 'b')}",
    ]
    (tmp_path / "train.txt").write_text("\n".join(train_lines))
    (tmp_path / "test.txt").write_text(
        "\n".join([make_line("1", "c"), make_line("2", "c"), make_line("3", "b")])
    )
    encoding.run_encoding(
        spark,
        str(tmp_path / "train.txt"),
        str(tmp_path / "test.txt"),
        str(tmp_path),
        cutoff=2,
    )

    def to_csv(number: int, token_id: int, *label: int) -> str:
        return ",".join(map(str, [number, *[0] * 12, token_id, *[0] * 25, *label]))

    assert read_lines(tmp_path / "train") == [
        to_csv(7, 2, 1),
        to_csv(0, 1, 0),
        to_csv(-3, 1, 0),
        to_csv(0, 2, 1),
    ]
    assert read_lines(tmp_path / "test") == [to_csv(1, 0), to_csv(2, 0), to_csv(3, 2)]
    assert (tmp_path / "feature_sizes.txt").read_text() == ",".join(
        "1" * 13 + "3" + "1" * 25
    ) + "\n"
    assert json.loads((tmp_path / "ignored_lines.json").read_text()) == {
        "train": 1,
        "test": 0,
    }


def test_approx_clip_points_are_within_error_bound(spark, empty_dir):
    impressions = to_pandas(
        encoding.parse_impressions(
            read_table(spark, sample_dir("sf0.1"), "ad_train_lines")
        )
    )
    for field, n_values, max_value, clip_point in to_sorted_records(
        encoding.approx_ad_clip_points(spark, sample_dir("sf0.1"))
    ):
        values = impressions[f"number{field}"].dropna()
        assert (n_values, max_value) == (
            len(values),
            values.max(),
        ) and is_near_quantile(clip_point, values, 0.95, 0.001)
    empty_input_result = to_sorted_records(
        encoding.approx_ad_clip_points(spark, empty_dir)
    )
    assert empty_input_result == [(field, 0, None, None) for field in range(1, 14)]


@pytest.mark.parametrize("model_name", models.MODELS)
def test_click_models_learn_predictive_token_without_validation_leakage(
    spark, odd_dir, reordered_dir, tmp_path, model_name
):
    scored_df = models.run_click_model(
        spark,
        read_table(spark, odd_dir, "ad_train_lines"),
        str(tmp_path / "honest"),
        model_name,
        epochs=3,
    )
    validation = to_pandas(scored_df.where("split_name = 'validation'"))
    positive_probs, negative_probs = (
        validation.click_prob[validation.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_probs[:, None] > negative_probs).mean() > 0.9
    accuracy = ((validation.click_prob > 0.5) == validation.label).mean()
    assert_rows(
        read_scores(spark, str(tmp_path / "honest")).select(
            "scores.validation_accuracy"
        ),
        [(accuracy,)],
    )

    is_validation = f"line_no IN {tuple(validation.line_no.tolist())}"
    relabel_expr = (
        f"if({is_validation}, '1' || substr(line_text, 2), line_text) AS line_text"
    )
    relabelled_df = read_table(spark, reordered_dir, "ad_train_lines").selectExpr(
        "line_no", relabel_expr
    )
    rescored_df = models.run_click_model(
        spark, relabelled_df, str(tmp_path / "spoiled"), model_name, epochs=3
    )
    assert_rows(rescored_df.drop("label"), to_sorted_records(scored_df.drop("label")))


def test_factorization_machine_meets_validation_auc_threshold_on_sample_data(spark):
    validation = to_pandas(
        models.ad_click_factorization(spark, sample_dir("sf0.1")).where(
            "split_name = 'validation'"
        )
    )
    positive_probs, negative_probs = (
        validation.click_prob[validation.label == label].to_numpy() for label in (1, 0)
    )
    assert (
        len(validation) >= 2000
        and (positive_probs[:, None] > negative_probs).mean() >= 0.62
    )
