"""Rows stored as blocks of NumPy arrays, for iterative algorithms that scan the same data many times.

Each pass is one Spark job that does not shuffle the rows: every task reduces its blocks to one partial result, and
these are tree-reduced until few enough remain to collect. Blocks are written to the shared checkpoint directory and
cached, so losing an executor only requires rereading its blocks and replaying the last few updates. The cache is an RDD
because its bytes are passed to Python unchanged, whereas a cached DataFrame would be copied several times per pass.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.operators.batches import columns_to_matrix
from panelrank.operators.skew import input_bytes
from panelrank.sources.workspace import drop_materialized, materialize

Block = dict[str, np.ndarray]
Partial = TypeVar("Partial")
Merge = Callable[[Partial, Partial], Partial]

# Maximum total size of the partial results collected to the driver. A single result may exceed it.
FETCHED_BYTES = 16 << 20

_RESULTS_PER_MERGE = 32
_MIN_RESULT_BYTES = 4 << 10
_VALUES_PER_BLOCK = 1 << 19
_CONTENT_SCHEMA = "content binary"

# Number of updates between checkpoints to shared storage. In between, updated blocks are only cached.
_CHECKPOINT_INTERVAL = 8

# At or above this input size per task, there are enough blocks to repartition the blocks instead of the rows.
_MANY_BLOCKS_BYTES = 16 << 20


def combine(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[Partial]],
    n_tasks: int,
    result_bytes: int = 0,
    merge: Merge = np.add,
) -> Partial | None:
    """Apply `map_fn` to each batch and tree-reduce the partial results. Return None if there are none.

    `n_tasks` must be at least the number of partitions of `rows`. `result_bytes` is the estimated size of one result.
    """

    def make_reducer(
        get_partials: Callable[[pa.RecordBatch], Iterable[Partial]],
    ) -> Callable:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return map(
                _pack_record_batch,
                _folded(
                    merge,
                    (result for batch in batches for result in get_partials(batch)),
                ),
            )

        return reduce_partition

    partials_df = rows.mapInArrow(make_reducer(map_fn), _CONTENT_SCHEMA)
    for n_reducers in _merge_levels(n_tasks, result_bytes):
        repartitioned_df = partials_df.withColumn(
            "task", F.spark_partition_id()
        ).repartitionById(n_reducers, "task")
        partials_df = repartitioned_df.mapInArrow(
            make_reducer(unpacked), _CONTENT_SCHEMA
        )
    collected = [pickle.loads(row.content) for row in partials_df.collect()]
    return reduce(merge, collected) if collected else None


def add_each(first: Sequence, second: Sequence) -> list:
    """Merge two sequences of partial sums by element-wise addition."""
    return [a + b for a, b in zip(first, second, strict=True)]


def unpacked(batch: pa.RecordBatch | pa.Table, column: str = "content") -> Iterator:
    """Deserialize a column of arrays or blocks that were serialized with `pack`."""
    return (pickle.loads(content.as_buffer()) for content in batch[column])


def pack(arrays: object) -> bytes:
    """Serialize arrays, or plain containers of arrays, into one binary column value for an intermediate table."""
    return pickle.dumps(arrays, protocol=5)


class Blocks:
    """A cached table of blocks, used as a context manager that releases its storage on exit.

    `build_block` converts a matrix of numeric values from a slice of `rows` into a block. Empty input is treated as one
    empty block. If `block_rows` is set, batches are concatenated to fill blocks of that many rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        build_block: Callable[[np.ndarray], Block],
        n_tasks: int,
        block_rows: int | None = None,
    ):
        columns = rows.columns
        should_rebatch = block_rows is not None
        block_rows = block_rows or max(1, _VALUES_PER_BLOCK // len(columns))

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (
                rebatch_to_multiples(batches, block_rows) if should_rebatch else batches
            ):
                for offset in range(0, batch.num_rows, block_rows):
                    yield _pack_record_batch(
                        build_block(
                            columns_to_matrix(batch.slice(offset, block_rows), columns)
                        )
                    )

        self.n_tasks = n_tasks
        self._stored = None
        self._empty = build_block(np.empty((0, len(columns))))
        self._n_updates = 0
        # Without repartitioning, an input with few files would leave cores idle in every pass.
        if not 1 < n_tasks <= rows.sparkSession.sparkContext.defaultParallelism:
            self._store(rows.mapInArrow(split_into_blocks, _CONTENT_SCHEMA))
        elif input_bytes(rows) < n_tasks * _MANY_BLOCKS_BYTES:
            self._store(
                rows.repartition(n_tasks).mapInArrow(split_into_blocks, _CONTENT_SCHEMA)
            )
        else:
            self._store(
                rows.mapInArrow(split_into_blocks, _CONTENT_SCHEMA).repartition(n_tasks)
            )

    def combine(
        self,
        map_fn: Callable[[Block], Partial],
        result_bytes: int = 0,
        merge: Merge = np.add,
    ) -> Partial:
        """Apply `map_fn` to every block in one pass and reduce the results with `merge` (addition by default)."""
        partials_rdd = self._cached.map(map_fn).mapPartitions(partial(_folded, merge))
        for n_reducers in _merge_levels(self.n_tasks, result_bytes):
            keyed_rdd = partials_rdd.mapPartitionsWithIndex(
                lambda index, results: ((index, result) for result in results)
            )
            partials_rdd = (
                keyed_rdd.partitionBy(n_reducers)
                .values()
                .mapPartitions(partial(_folded, merge))
            )
        collected = partials_rdd.collect()
        return reduce(merge, collected) if collected else map_fn(self._empty)

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Update each block with the arrays returned by `update_fn`, replacing those with the same name."""
        updated_rdd = self._cached.map(lambda block: block | update_fn(block))
        previous_rdd = self._cached
        self._n_updates += 1
        if self._n_updates % _CHECKPOINT_INTERVAL:
            self._cache(updated_rdd)
            updated_rdd.count()
            previous_rdd.unpersist()
        else:
            self._store(
                self._stored.sparkSession.createDataFrame(
                    updated_rdd.map(lambda block: [pack(block)]), _CONTENT_SCHEMA
                )
            )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._release()

    def _store(self, blocks_df: DataFrame) -> None:
        materialized_df = materialize(blocks_df, large_rows=True)
        self._release()
        self._stored = materialized_df
        self._cache(
            materialized_df.coalesce(self.n_tasks).rdd.map(
                lambda row: pickle.loads(row.content)
            )
        )

    def _cache(self, blocks_rdd: RDD) -> None:
        self._cached = blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)

    def _release(self) -> None:
        if self._stored is not None:
            self._cached.unpersist()
            drop_materialized(self._stored)


def _folded(merge: Merge, results: Iterable[Partial]) -> Iterator[Partial]:
    """Reduce `results` with `merge` and yield the single result, or nothing if the input is empty."""
    results = iter(results)
    for first in results:
        yield reduce(merge, results, first)


def _merge_levels(n_tasks: int, result_bytes: int) -> Iterator[int]:
    """Yield the task count for each tree-reduce level, until few enough results remain to collect."""
    while (
        n_tasks > 1 and n_tasks * max(result_bytes, _MIN_RESULT_BYTES) > FETCHED_BYTES
    ):
        n_tasks = math.ceil(n_tasks / _RESULTS_PER_MERGE)
        yield n_tasks


def rebatch_to_multiples(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables whose row counts are multiples of `n_rows`, except for the last."""
    remainder = []
    for batch in batches:
        table = pa.Table.from_batches([*remainder, batch])
        n_aligned = len(table) - len(table) % n_rows
        yield table[:n_aligned]
        remainder = table[n_aligned:].to_batches()
    if remainder:
        yield pa.Table.from_batches(remainder)


def _pack_record_batch(arrays: object) -> pa.RecordBatch:
    return pa.record_batch({"content": pa.array([pack(arrays)], pa.binary())})
