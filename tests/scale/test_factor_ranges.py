"""Tests for least-squares factorization of range-partitioned user-item interactions."""

from panelrank.learning import least_squares
from tests.support import assert_rows, force_large_scale_plans, to_sorted_records


def test_range_partitioning_spreads_only_hot_ids_and_preserves_factors(spark):
    pairs = spark.range(1200).selectExpr("id div 6 AS user_id", "id % 6 AS item_id")
    interactions = pairs.filter("item_id = 0 OR pmod(hash(user_id, item_id), 5) = 0")
    baseline_factors = least_squares.fit_implicit_factors(
        interactions, n_factors=2, n_sweeps=1
    )
    with force_large_scale_plans(spark, slice_rows=25):
        partitioned_factors = least_squares.fit_implicit_factors(
            interactions, n_factors=2, n_sweeps=1
        )
        user_blocks, item_blocks = (
            least_squares._partition_by_range(interactions, *keys)
            ._contents.values()
            .collect()
            for keys in (interactions.columns, interactions.columns[::-1])
        )
    assert sum(len(block["ids"]) for block in user_blocks) < 200 + len(user_blocks)
    assert max(len(block["places"]) for block in item_blocks) < 150
    for actual, expected in zip(partitioned_factors, baseline_factors, strict=True):
        assert_rows(actual, to_sorted_records(expected))
