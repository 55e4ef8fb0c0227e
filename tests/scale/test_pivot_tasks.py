"""Tests that pivoting a large table keeps partition sizes bounded."""

from panelrank.operators.reshape import pivot_mean
from tests.support import (
    assert_rows,
    to_pandas,
    force_large_scale_plans,
    to_sorted_records,
)


def test_pivot_bounds_partition_size_and_preserves_hot_key_means(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, NULL, id) AS key", "id % 2 AS variable", "double(id) AS value"
    )
    pivot_args = ["key"], "variable", "value", {0: "even", 1: "odd"}
    with force_large_scale_plans(spark, slice_rows=200):
        pivoted_df = pivot_mean(df, *pivot_args)
    assert (
        to_pandas(pivoted_df.selectExpr("spark_partition_id() AS task"))
        .task.value_counts()
        .max()
        <= 200
    )
    assert_rows(pivoted_df, to_sorted_records(pivot_mean(df, *pivot_args)))
