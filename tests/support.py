"""Shared test helpers for locating sample tables, building small inputs and comparing results with SQL."""

import math
import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelrank.learning.data import TrainingRows
from panelrank.session import session_options as options
from panelrank.settings import BROADCAST_BYTES, SLICE_ROWS, SMALL_TABLE_BYTES
from panelrank.sources import schemas


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def force_large_scale_plans(spark: SparkSession, slice_rows: int):
    """Lower the size thresholds so that small inputs use the plans meant for large, skewed data."""
    return options(
        spark,
        {
            SLICE_ROWS.key: slice_rows,
            SMALL_TABLE_BYTES.key: -1,
            BROADCAST_BYTES.key: -1,
        },
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_jobs_concurrently(
    **jobs: Callable[[], DataFrame],
) -> dict[str, Future[pd.DataFrame]]:
    """Run long jobs concurrently, since each uses only a core or two. Errors are raised by `Future.result()`."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return {
            name: pool.submit(lambda job: to_pandas(job()), job)
            for name, job in jobs.items()
        }


def make_training_rows(
    spark: SparkSession, inputs: np.ndarray, targets: np.ndarray, n_tasks: int = 1
) -> TrainingRows:
    """Build training rows from a feature matrix, converting NaN to null and using the row index as ``id``."""
    features = {
        f"x{i}": pa.array(values, from_pandas=True) for i, values in enumerate(inputs.T)
    }
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(inputs)), **features, "target": targets})
    )
    return TrainingRows(
        df, ["id"], list(features), len(inputs), n_tasks, int(targets.max()) + 1
    )


def get_current_version_dir(output: str | Path) -> Path:
    """Resolve the latest version directory from the manifest without using the library, as an external reader would."""
    return (
        Path(output)
        / max((Path(output) / "_manifest").glob("[0-9]*")).name.partition(".")[2]
    )


def read_lines(output: str | Path) -> list[str]:
    """Read the lines of all part files in filename order."""
    return [
        line
        for part in sorted(get_current_version_dir(output).glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def get_modified_times(directory: str | Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def mean_ndcg(results: pd.DataFrame, score) -> float:
    """Compute mean NDCG@5 of results ranked by `score`, independently of the library implementation."""
    results = results.assign(score=score, gain=results.label.replace(2, 5))

    def dcg(sort_col: str) -> pd.Series:
        ordered = results.sort_values([sort_col, "prop_id"], ascending=[False, True])
        rank = ordered.groupby("srch_id").cumcount() + 1
        return (
            (ordered.gain * (rank <= 5) / np.log2(rank + 1))
            .groupby(ordered.srch_id)
            .sum()
        )

    return (dcg("score") / dcg("gain")).fillna(0).mean()


def is_near_quantile(estimate: float, values, q: float, rank_error: float) -> bool:
    values = np.asarray(values, float)
    within_upper_bound = (values < estimate).sum() <= (q + rank_error) * len(values) + 1
    within_lower_bound = (values <= estimate).sum() >= (q - rank_error) * len(
        values
    ) - 1
    return (
        within_upper_bound
        and within_lower_bound
        and values.min() <= estimate <= values.max()
    )


def to_sorted_records(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order that tolerates small floating-point differences."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    exact_indices = [
        i
        for i, field in enumerate(table.schema)
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    float_indices = [
        i for i, field in enumerate(table.schema) if pa.types.is_floating(field.type)
    ]

    def sort_key(row: tuple) -> list:
        values = [row[i] for i in exact_indices] + [
            row[i] and round(row[i], 6) for i in float_indices
        ]
        return [(value is None, value) for value in values]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and (
            actual == expected or all(map(close, actual, expected))
        )
    return actual == expected


def assert_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows match within floating-point tolerance. `expected` must be in `to_sorted_records` order."""
    records = to_sorted_records(actual)
    assert len(records) == len(
        expected
    ), f"{len(records)} rows instead of {len(expected)}: {records[:3]}"
    for row, expected_row in zip(records, expected):
        diffs = {
            name: (a, b)
            for name, a, b in zip(actual.schema.names, row, expected_row, strict=True)
            if not close(a, b)
        }
        assert not diffs, f"{diffs} in {row[:4]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same columns, types and rows as the query run in DuckDB."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected), set(
        _column_types(actual)
    ) ^ set(_column_types(expected))
    assert_rows(actual, to_sorted_records(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]
