"""Tests that a successful rerun replaces previous outputs and an interrupted run leaves them unchanged."""

import subprocess
import sys

import pytest
from pyspark.errors import SparkRuntimeException
from panelrank.plans.search import features
from panelrank.session import map_concurrently
from panelrank.sources import outputs
from panelrank.sources.files import MissingStateError
from panelrank.sources.tables import (
    load_source,
    list_versions,
    read_table,
    write_splits,
    write_table,
)
from tests.support import to_sorted_records


def test_interrupted_run_keeps_previous_version_current(spark, tmp_path):
    path = str(tmp_path / "numbers")
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('stop'), id) AS id")
    with pytest.raises(SparkRuntimeException):
        write_table(failing_df, path)
    with pytest.raises(MissingStateError):
        load_source(spark, path)

    first_version_df = write_table(spark.range(2), path)
    with pytest.raises(InterruptedError), outputs.publishing(
        spark, path
    ) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise InterruptedError
    assert load_source(spark, path).count() == 2

    write_table(spark.range(3), path)
    assert (first_version_df.count(), load_source(spark, path).count()) == (2, 3)
    assert [row.state for row in list_versions(spark, path).collect()][:3] == [
        "superseded",
        "current",
        "unfinished",
    ]


def test_no_split_is_replaced_if_another_fails(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "if(id < 2, 'small', 'large') AS split_name")
    write_splits(df, str(tmp_path), ["small", "large"])
    failing_df = df.selectExpr(
        "if(id = 5, raise_error('stop'), -id) AS id", "split_name"
    )
    with pytest.raises(SparkRuntimeException):
        write_splits(failing_df, str(tmp_path), ["small", "large"])
    assert to_sorted_records(load_source(spark, f"{tmp_path}/*")) == to_sorted_records(
        df
    )


def test_concurrent_writes_leave_one_complete_current_version(spark, tmp_path):
    map_concurrently(
        spark,
        lambda n: write_table(spark.range(10).selectExpr(f"{n} AS run"), str(tmp_path)),
        range(6),
    )
    assert [
        count
        for _, count in to_sorted_records(
            load_source(spark, tmp_path).groupBy("run").count()
        )
    ] == [10]
    assert sorted(outputs.get_version_statuses(spark, tmp_path).values()) == [
        "current",
        *["superseded"] * 5,
    ]


def test_glob_reads_versioned_and_unversioned_tables(spark, tmp_path):
    for n_rows in (4, 1):
        write_table(spark.range(n_rows), str(tmp_path / "100% ours"))
    spark.range(7, 8).write.parquet(str(tmp_path / "plain"))
    assert to_sorted_records(load_source(spark, f"{tmp_path}/*")) == [(0,), (7,)]
