"""Helpers for partitioning training data and aggregating per-partition results."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from panelrank.functions.draws import uniform
from panelrank.functions.sql import literal
from panelrank.operators.batches import matrix_to_list_column
from panelrank.operators.blocks import Block, Blocks
from panelrank.operators.skew import MERGE_GROUP, is_small

# Fraction of groups held out for early stopping. Boosting stops when their loss no longer decreases.
VALIDATION_FRACTION = 0.1

MAX_ROWS_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 16_000_000
_SHARED_TASKS = 8


@dataclass(frozen=True)
class TrainingRows:
    """Training data with `keys`, numeric `features` and a ``target``, in ``[0, n_classes)`` for classification.

    The first key identifies a row's group, such as its search. Holdout sets always contain whole groups.
    """

    rows: DataFrame
    keys: Sequence[str]
    features: Sequence[str]
    n_rows: int
    n_tasks: int
    n_classes: int = 0

    def blocks(
        self,
        prepare: Callable[..., Block],
        *extra_cols: str,
        block_rows: int | None = None,
    ) -> Blocks:
        """Materialize the rows as blocks for iterative training.

        `prepare` receives the feature matrix, followed by one array for each of `extra_cols`.
        """
        n_features = len(self.features)
        indexed_exprs = enumerate([*self.features, *extra_cols])
        df = self.rows.selectExpr(
            *(f"double({expr}) AS _{index}" for index, expr in indexed_exprs)
        )
        return Blocks(
            df,
            lambda matrix: prepare(matrix[:, :n_features], *matrix[:, n_features:].T),
            self.n_tasks,
            block_rows,
        )


def is_validation_row(
    keys: Sequence[str], fraction: float = VALIDATION_FRACTION
) -> str:
    """Return a SQL predicate for rows whose group is in the early-stopping validation set."""
    return f"({uniform(keys[:1], 'stopping')} < {literal(fraction)})"


def choose_num_partitions(
    n_rows: int, min_rows_per_task: int, n_features: int = 1
) -> int:
    """Choose the training partition count: fewer for small datasets, whose jobs are short, and more for wide rows."""
    min_partitions = math.ceil(
        max(n_rows / MAX_ROWS_PER_TASK, n_rows * n_features / _MAX_VALUES_PER_TASK)
    )
    return max(min_partitions, min(_SHARED_TASKS, n_rows // min_rows_per_task), 1)


def arranged(rows: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Repartition and sort within partitions by `keys` only, so seeded training is reproducible."""
    return rows.repartition(n_tasks, *keys).sortWithinPartitions(*keys)


def sum_arrays_by_key(
    rows: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Map each batch to (key, array) pairs with `map_batch` and return the flattened element-wise sum per key."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, values in map_batch(batch):
                sums[key] = sums.get(key, 0.0) + values.ravel()
        for key, values in sums.items():
            yield pa.record_batch(
                {"key": [int(key)], "sums": matrix_to_list_column(values[None])}
            )

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    partial_sums_df = rows.mapInArrow(sum_partition, "key long, sums array<double>")
    if not is_small(rows):
        partial_sums_df = (
            partial_sums_df.selectExpr("*", f"{MERGE_GROUP} AS tasks")
            .groupBy("key", "tasks")
            .agg(sum_expr)
        )
    totals = partial_sums_df.groupBy("key").agg(sum_expr).toArrow()
    return {key.as_py(): sums.values.to_numpy() for key, sums in zip(*totals.columns)}
