"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the optimizer
accurate size statistics. Each application uses its own directory, which is deleted when the application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from panelrank.session import session_options
from panelrank.sources import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}

_application_folders: dict[tuple[str, str | None], str] = {}
_folders_lock = threading.Lock()
_job_tables: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("job_tables")
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    key = (sc.applicationId, checkpoint_dir)
    with _folders_lock:
        if key not in _application_folders:
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            app_dir = files.join_path(
                checkpoint_dir or tempfile.gettempdir(), f"panelrank-{uuid.uuid4().hex}"
            )
            files.create_temp_folder(spark, app_dir)
            _application_folders[key] = app_dir
        return _application_folders[key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage for output that is needed only while the application runs."""
    return files.join_path(
        _get_application_folder(spark), f"{prefix}-{uuid.uuid4().hex[:16]}"
    )


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so that it is computed only once.

    The `partition_by` columns come last, and filters on them use partition pruning. Set `large_rows` to write small
    row groups for rows of up to several megabytes, because writers and readers buffer a whole row group in memory.
    """
    if rows in _materialized_paths:
        return rows
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    options = _SMALL_ROW_GROUPS if large_rows else {}
    rows.write.options(**options).parquet(path, partitionBy=list(partition_by) or None)
    _job_tables.get([]).append((spark, path))
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def drop_materialized(rows: DataFrame) -> None:
    """Delete the scratch table backing a `materialize` result, once a later iteration has superseded it."""
    if path := _materialized_paths.pop(rows, None):
        fs, hadoop_path = files.get_filesystem_and_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def dropping_intermediates() -> Iterator[None]:
    """On exit, delete the tables that `materialize` created inside the block.

    Use this in jobs that write out their results, so that intermediates do not accumulate in a long-lived session.
    """
    token = _job_tables.set([])
    try:
        yield
    finally:
        for spark, path in _job_tables.get():
            fs, hadoop_path = files.get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
        _job_tables.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step is written, so that files do not accumulate across iterations."""
    with session_options(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the context exits. Lost blocks are recomputed from its lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
