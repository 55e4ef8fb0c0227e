"""Tests comparing range joins and overlap sums with brute-force references."""

import random
from contextlib import nullcontext

import pytest

from panelrank.operators.intervals import join_overlapping, sum_overlapping
from panelrank.operators.joins import TILE_COLUMNS, salt_both_sides
from panelrank.sources.tables import create_local_dataframe
from tests.support import force_large_scale_plans, to_sorted_records


def make_intervals(seed: int, count: int) -> list[tuple]:
    """Generate (id, key, first, last) rows with a hot key, nulls, and duplicate, very long and inverted intervals."""
    rng = random.Random(seed)
    starts = [
        (rng.choice([1, 1, 2, 3, None]), rng.randint(-150, 150)) for _ in range(count)
    ]
    spans = [
        (key, start, start + rng.choice([-2, -1, 0, 0, 1, 3, 4, 15, 16, 70, 10**12]))
        for key, start in starts
    ]
    spans += [(1, 10, 12)] * (count // 3) + [
        (1, None, 5),
        (1, 5, None),
        (2, -(10**15), 10**15),
    ]
    return [(row_id, *span) for row_id, span in enumerate(spans)]


def overlap_length(a: tuple, b: tuple) -> int:
    return (
        0
        if None in a + b or a[1] != b[1]
        else max(0, min(a[3], b[3]) - max(a[2], b[2]) + 1)
    )


LEFT = make_intervals(1, 200)
RIGHT = make_intervals(2, 150)


@pytest.fixture(params=["plain", "sliced"])
def any_plan(spark, request):
    with (
        force_large_scale_plans(spark, slice_rows=20)
        if request.param == "sliced"
        else nullcontext()
    ):
        yield


def test_range_join_returns_each_overlapping_pair_once(spark, any_plan):
    left = create_local_dataframe(
        spark, LEFT, "a long, key int, a_first long, a_last long"
    )
    right = create_local_dataframe(
        spark, RIGHT, "b long, key int, b_first long, b_last long"
    )
    joined = join_overlapping(
        left, right, ["key"], (("a_first", "a_last"), ("b_first", "b_last"))
    )
    assert joined.columns == ["key", "a", "a_first", "a_last", "b", "b_first", "b_last"]
    assert to_sorted_records(joined.select("a", "b")) == [
        (a[0], b[0]) for a in LEFT for b in RIGHT if overlap_length(a, b)
    ]


def test_range_join_without_keys_uses_equi_join(spark):
    left = create_local_dataframe(
        spark, [(-(2**63), 2**63 - 1), (3, 4), (3, 4)], "first long, last long"
    )
    points = spark.range(6).selectExpr("int(id) AS at")
    joined = join_overlapping(left, points, [], (("first", "last"), ("at", "at")))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 10 and "NestedLoop" not in plan and "Cartesian" not in plan
    assert join_overlapping(
        left, points.filter("false"), [], (("first", "last"), ("at", "at"))
    ).isEmpty()


def test_overlap_sums_match_brute_force(spark, any_plan):
    left, right = (
        create_local_dataframe(spark, rows, "id long, key int, first long, last long")
        for rows in (LEFT, RIGHT)
    )
    sums_df = sum_overlapping(
        left, right, ["key"], ("first", "last"), {"n": "1", "ids": "id"}, "units"
    )
    matches_per_row = [[b for b in RIGHT if overlap_length(a, b)] for a in LEFT]
    assert to_sorted_records(sums_df) == [
        (
            *a,
            len(matches),
            sum(b[0] for b in matches),
            sum(overlap_length(a, b) for b in matches),
        )
        for a, matches in zip(LEFT, matches_per_row)
    ]


def test_salting_splits_hot_keys_on_either_side(spark):
    left = spark.range(900).selectExpr("id AS a", "if(id < 600, 0, id % 3) AS key")
    right = spark.range(900).selectExpr("id AS b", "if(id < 600, id % 2, id) AS key")
    with force_large_scale_plans(spark, slice_rows=100):
        salted = salt_both_sides(left, right, ["key"])
    assert all(
        max(size for *_, size in side.groupBy("key", *TILE_COLUMNS).count().collect())
        < 130
        for side in salted
    )
    joined = salted[0].join(salted[1], ["key", *TILE_COLUMNS]).select("a", "b")
    assert (
        joined.count() == joined.distinct().count() == left.join(right, "key").count()
    )
