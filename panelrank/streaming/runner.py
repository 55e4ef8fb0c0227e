"""File stream sources and exactly-once upserts into keyed tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from panelrank.operators.skew import task_count
from panelrank.session import session_options
from panelrank.sources import files, schemas
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.tables import read_table
from panelrank.sources.workspace import cached, dropping_intermediates, new_scratch_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# State grows with the number of keys, so store it on disk in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the schema declared for `table_name`."""
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


@contextmanager
def replayed(
    spark: SparkSession, data_dir: str, table_name: str, columns: Sequence[str] = ("*",)
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream of a few micro-batches, to backfill a streaming job.

    A file stream advances by whole files, so if the table has too few, the requested `columns` are first
    copied into more files. Spark never coalesces streaming state partitions, so the shuffle partition
    count is capped inside the block based on the table's size.
    """

    def count_parquet_files(path: str) -> int:
        return sum(name.endswith(".parquet") for name in files.list_names(spark, path))

    source_df = read_table(spark, data_dir, table_name)
    input_dir = files.join_path(data_dir, f"{table_name}.parquet")
    if count_parquet_files(input_dir) < REPLAY_BATCHES:
        input_dir = new_scratch_path(spark, "inbox")
        rows_per_file = math.ceil(source_df.count() / REPLAY_BATCHES)
        source_df.selectExpr(*columns).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(input_dir)

    with session_options(
        spark,
        {
            _SHUFFLE_PARTITIONS_KEY: min(
                int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), task_count(source_df)
            )
        },
    ):
        yield read_parquet_stream(
            spark,
            input_dir,
            table_name,
            max(1, round(count_parquet_files(input_dir) / REPLAY_BATCHES)),
        )


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, regardless of how late the duplicates arrive.

    Spark shuffles a stream before dropping duplicates. Deduplicating each Arrow batch first prevents
    a hot key from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Process all available data and return, or keep running if given a trigger `interval` such as '1 minute'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_options(
        spark,
        {key: spark.conf.get(key, default) for key, default in _STATE_DEFAULTS.items()},
    ):
        query = (
            writer.option(
                "checkpointLocation", files.join_path(output_dir, "checkpoint")
            )
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    table: KeyedTable,
    output_dir: str,
    interval: str | None = None,
    merge_fn: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch, using its batch ID as the table version, and return the resulting table.

    `merge_fn` takes a micro-batch and the previous version number and returns the rows to upsert. Writes are
    idempotent: a batch replayed after a restart is not applied again if its version is already committed.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == table.latest_version():
            # Spark commits streaming state only once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
        elif merge_fn is None:
            table.upsert(batch_df, batch_id)
        else:
            with cached(batch_df), dropping_intermediates():
                batch_df.count()
                table.upsert(merge_fn(batch_df, batch_id - 1), batch_id)

    run_stream(
        table.spark,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        interval,
    )
    return table.read()
