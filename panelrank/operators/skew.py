"""Data skew handling: detect groups too large for one task and range-partition them into ordered slices.

Operators run regular groups through a plain window or aggregate and large groups through a sliced
plan. Both return the same rows, so misclassifying a group affects performance but not correctness.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import listed
from panelrank.settings import SLICE_ROWS, SMALL_TABLE_BYTES
from panelrank.sources.workspace import materialize

GROUP = "_group"
SLICE = "_slice"
GROUP_ROWS = "_group_rows"

# Large partial aggregates are first merged by this key, so that no reducer receives the output of every task.
MERGE_GROUP = "spark_partition_id() div 1024"

# Only this many of the largest groups are broadcast. The rest are marked with a shuffle join, which they cannot
# skew because each holds less than a millionth of the rows.
MAX_BROADCAST_GROUPS = 1_000_000
SMALL_TABLE_TASKS = 8

# Expected number of sampled rows for a group at the size limit.
_PROBES_PER_SLICE = 100

# The minimum input size that justifies a task, and the minimum file split size (one row group).
_MIN_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 16 << 20

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@dataclass(frozen=True)
class LargeGroups:
    """Key hashes and estimated row counts of the large groups, and the sum of those counts."""

    keys: Sequence[str]
    largest: DataFrame
    others: DataFrame | None
    n_rows: int

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the estimated size of each row's group, or null for a regular group."""
        hashed_df = rows.selectExpr("*", f"xxhash64({listed(self.keys)}) AS _key_hash")
        marked_df = hashed_df.join(F.broadcast(self.largest), "_key_hash", "left")
        if self.others is not None:
            remaining_df = (
                marked_df.filter(f"{GROUP_ROWS} IS NULL")
                .drop(GROUP_ROWS)
                .join(self.others, "_key_hash", "left")
            )
            marked_df = marked_df.filter(f"{GROUP_ROWS} IS NOT NULL").unionByName(
                remaining_df
            )
        return marked_df.drop("_key_hash")

    def split(self, rows: DataFrame) -> "GroupSplit":
        marked_df = self.mark(rows)
        regular_df, large_df = (
            marked_df.filter(f"{GROUP_ROWS} {predicate}").drop(GROUP_ROWS)
            for predicate in ("IS NULL", "> 0")
        )
        return GroupSplit(regular_df, large_df, self.n_rows)


@dataclass(frozen=True)
class GroupSplit:
    """Rows split into regular and large groups; `large` is None if there are no large groups."""

    regular: DataFrame
    large: DataFrame | None = None
    large_rows: int = 0


def input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest table that a DataFrame reads, or a very large value if unknown."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(scans.apply(i).computeStats().sizeInBytes()) for i in range(scans.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether every table that a DataFrame reads would fit in a single task."""
    return input_bytes(rows) <= SMALL_TABLE_BYTES.get(rows.sparkSession)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that several steps read, unless it is cheaper to recompute."""
    return rows if is_small(rows) else materialize(rows)


def task_count(rows: DataFrame) -> int:
    """Return the number of tasks to use for work that is compute-intensive relative to its input size."""
    spark = rows.sparkSession
    size_bytes = input_bytes(rows)
    n_cores = spark.sparkContext.defaultParallelism
    if size_bytes <= SMALL_TABLE_BYTES.get(spark):
        return min(n_cores, SMALL_TABLE_TASKS)
    shuffle_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        n_cores, min(shuffle_partitions, size_bytes // SMALL_TABLE_BYTES.default)
    )


def repartition_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys with an explicit partition count, so that AQE does not coalesce small partitions."""
    return rows.repartition(task_count(rows), *keys)


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the input files are too small to give each core a split."""
    size_bytes = input_bytes(rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        rows.repartition(n_tasks, key)
        if n_tasks > 1 and size_bytes < n_cores * _ROW_GROUP_BYTES
        else rows
    )


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> LargeGroups | None:
    """Estimate which groups exceed the slice size from a small sample of the rows."""
    spark = rows.sparkSession
    max_rows = SLICE_ROWS.get(spark)
    sample_fraction = min(1.0, _PROBES_PER_SLICE / max_rows)
    group_sizes_df = (
        rows.selectExpr(f"xxhash64({listed(keys)}) AS _key_hash")
        .sample(fraction=sample_fraction, seed=0)
        .groupBy("_key_hash")
        .agg(F.expr(f"bigint(count(*) / {sample_fraction!r}D) AS {GROUP_ROWS}"))
        .filter(f"{GROUP_ROWS} > {max_rows}")
    )
    top_groups = (
        group_sizes_df.orderBy(F.desc(GROUP_ROWS)).limit(MAX_BROADCAST_GROUPS).toArrow()
    )
    if not top_groups.num_rows:
        return None
    largest_df = spark.createDataFrame(top_groups)
    others_df = None
    n_rows = int(top_groups[GROUP_ROWS].to_numpy().sum())
    if top_groups.num_rows == MAX_BROADCAST_GROUPS:
        others_df = materialize(
            group_sizes_df.join(F.broadcast(largest_df), "_key_hash", "left_anti")
        )
        n_rows += others_df.agg(F.sum(GROUP_ROWS)).first()[0] or 0
    return LargeGroups(keys, largest_df, others_df, n_rows)


def split_large_groups(
    rows: DataFrame,
    keys: Sequence[str],
    probe: DataFrame | None = None,
    is_cheap: bool = False,
) -> GroupSplit:
    """Separate the rows of large groups from the rest.

    `rows` is materialized before it is read twice, unless `is_cheap` marks it as cheap to recompute. Passing
    a `probe` usually avoids this: a table with a similar row count per key, such as the raw source log of `rows`.
    """
    if is_small(rows):
        return GroupSplit(rows)
    if probe is None:
        rows = probe = rows if is_cheap else materialize(rows)
    large_groups = find_large_groups(probe, keys)
    if large_groups is None:
        return GroupSplit(rows)
    return large_groups.split(rows if is_cheap or rows is probe else materialize(rows))


def slice_count(rows: DataFrame, n_rows: int) -> int:
    """Return the number of slices needed to keep each within the slice size and to use several cores."""
    return max(math.ceil(n_rows / SLICE_ROWS.get(rows.sparkSession)), SMALL_TABLE_TASKS)


def slice_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n_slices: int,
) -> DataFrame:
    """Range-partition and materialize the rows, adding `GROUP` (composite join key) and `SLICE` (0-based partition ID).

    Slices follow `order_by`: within a group, every row of a slice precedes every row of a later slice.
    Repartitioning directly by slice ID gives each slice its own task, whereas hash partitioning would cause collisions.
    """
    partitioned_df = rows.repartitionByRange(n_slices, *keys, *order_by)
    group_expr = f"struct({listed(keys)})" if keys else "0"
    return materialize(
        partitioned_df.selectExpr(
            "*", f"{group_expr} AS {GROUP}", f"spark_partition_id() AS {SLICE}"
        )
    )
