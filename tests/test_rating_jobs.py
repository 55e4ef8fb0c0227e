"""Tests for rating splits, negative sampling and recommender training."""

from contextlib import nullcontext

import numpy as np
import pytest
from panelrank.plans.ratings import recommend, sql
from panelrank.sources.tables import read_table
from tests.support import (
    to_pandas,
    force_large_scale_plans,
    options,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def ratings(odd_dir):
    return run_sql(sql.LEAVE_LATEST_OUT, odd_dir).to_pandas()


@pytest.fixture(scope="module")
def unseen(ratings) -> dict[int, set]:
    return {
        user: set(ratings.item_id) - set(seen_items)
        for user, seen_items in ratings.groupby("user_id").item_id
    }


def test_recommendations_are_unseen_ranked_and_deterministic(
    spark, odd_dir, reordered_dir, unseen
):
    results = []
    for data_dir, plan_context in (
        (odd_dir, nullcontext()),
        (reordered_dir, force_large_scale_plans(spark, slice_rows=60)),
    ):
        with plan_context:
            recommendations = to_pandas(
                recommend.recommender_top_unseen(spark, data_dir)
            )
        results.append(
            recommendations.sort_values(["user_id", "item_rank"], ignore_index=True)
        )
    assert results[0].equals(results[1])
    for user, items in unseen.items():
        recs = results[0][results[0].user_id == user]
        assert (
            recs.item_rank.tolist() == list(range(1, 1 + min(10, len(items))))
            and (recs.n_unseen == len(items)).all()
        )
        assert (
            recs.item_id.is_unique
            and set(recs.item_id) <= items
            and recs.score.is_monotonic_decreasing
        )


def test_least_squares_recommender_beats_random_baseline(spark):
    assert (
        recommend.recommender_least_squares_metrics(spark, sample_dir("sf0.01"))
        .first()
        .hit_ratio
        > 0.25
    )
