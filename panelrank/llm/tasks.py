"""Helpers for running Arrow functions on Spark in bounded batches and cleaning up after multi-stage jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.llm.arrays import bounded_slices
from panelrank.session import session_options
from panelrank.sources.tables import write_parquet
from panelrank.sources.workspace import (
    dropping_intermediates,
    freeing_shuffles,
    new_scratch_path,
)

Built = TypeVar("Built")
Columns = Mapping[str, object]

# Intermediate arrays are many times larger than the input text, so tasks split each batch into sub-batches.
PIECE_BYTES = 1 << 20
PIECE_ROWS = 1024


def iter_text_batches(
    texts: pa.Array, max_bytes: int = PIECE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, UTF-8 texts) for each sub-batch. Nulls become empty bytes, and texts are never split."""
    binary_texts = texts.cast(pa.large_binary())
    for row_slice in bounded_slices(
        pc.binary_length(binary_texts).fill_null(0).to_numpy(), max_bytes, PIECE_ROWS
    ):
        yield row_slice, [text or b"" for text in binary_texts[row_slice].to_pylist()]


def make_text_udf(
    func: Callable[..., Columns], schema_ddl: str, max_bytes: int = PIECE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct with the fields in `schema_ddl`.

    `func` receives a sub-batch of texts plus the matching rows of any other columns, and returns values by field name.
    """
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(
                func(texts, *(col[row_slice] for col in columns[1:])), schema=schema
            ).to_struct_array()
            for row_slice, texts in iter_text_batches(columns[0], max_bytes)
        ]
        return pa.concat_arrays(results or [pa.array([], pa.struct(schema))])

    return F.arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings from column name to list or array."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(cols, schema=schema) for cols in func(batches)
        ),
        schema_ddl,
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or (pending and pending[-1][key][0].as_py() != keys[-1]):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def find_frequency_threshold(
    counts_df: DataFrame, column: str, limit: int
) -> tuple[int, bool]:
    """Find the smallest power of two that at most `limit` counts meet or exceed.

    Counts must be positive. Return the threshold and whether any count falls below it.
    """
    histogram = dict(counts_df.groupBy(F.length(F.bin(column))).count().collect())
    bit_widths = range(max(histogram, default=0) + 1)
    bits = next(
        bits
        for bits in bit_widths
        if sum(n for width, n in histogram.items() if width > bits) <= limit
    )
    return 1 << bits, bits > 0


def cache_per_worker(
    spark: SparkSession, content: object, factory: Callable[..., Built]
) -> Callable[[], Built]:
    """Broadcast `content` and return a getter that lazily calls `factory` on it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": content})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["content"])
        return broadcast.value["built"]

    return get_or_create


@contextmanager
def tidying(spark: SparkSession) -> Iterator[None]:
    """Free shuffle files as each step is materialized, and drop intermediates on exit except those saved by `keep`."""
    with freeing_shuffles(spark), dropping_intermediates():
        yield


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at twice `PIECE_BYTES` to avoid large per-task buffers in both the JVM and Python."""
    with session_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 2 * PIECE_BYTES}
    ):
        yield


def keep(df: DataFrame) -> DataFrame:
    """Persist a result in the shared checkpoint directory until the application ends, and return a scan of it."""
    return write_parquet(df, new_scratch_path(df.sparkSession, "result"))
