"""Bucketed tables that can be combined with new rows by key without shuffling the stored data.

Rows are written with Spark bucketing and sorted within each bucket. Layout metadata is saved next to the data files. A
reader registers the table in its session catalog just long enough to plan a scan, so no persistent metastore is needed.
Hot keys would skew bucket sizes, so their rows are stored in separate unbucketed files for skew-aware plans to split.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.sql import listed, literal
from panelrank.operators.joins import join_lookup, union_all
from panelrank.operators.skew import (
    GroupSplit,
    find_large_groups,
    is_small,
    split_large_groups,
    task_count,
)
from panelrank.sources import files
from panelrank.sources.tables import write_parquet

_LAYOUT_FILE = "layout.json"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


@dataclass(frozen=True)
class BucketedTable:
    """Scans of a table's bucketed rows (`buckets`) and its hot-key rows (`hot`), if any."""

    keys: Sequence[str]
    n_buckets: int
    buckets: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """All rows of the table. Filters on the keys benefit from bucket pruning."""
        return self.buckets if self.hot is None else self.buckets.unionByName(self.hot)

    def meet(self, new_df: DataFrame) -> GroupSplit:
        """Union new rows with the stored rows matching their non-null keys, filling missing columns with null.

        Regular (non-skewed) groups are returned partitioned by key. Only new rows are shuffled, to match the bucketing.
        """
        keys = list(self.keys)
        keys_df = new_df.select(*keys).distinct()
        stored_df = self.buckets.join(
            keys_df.repartition(self.n_buckets, *keys), keys, "left_semi"
        )
        unbucketed_df = (
            new_df
            if self.hot is None
            else union_all([new_df, join_lookup(self.hot, keys_df, keys, "left_semi")])
        )
        large_df = None
        large_groups = (
            None if is_small(unbucketed_df) else find_large_groups(unbucketed_df, keys)
        )
        if large_groups is not None:
            unbucketed = large_groups.split(unbucketed_df)
            stored = large_groups.split(stored_df)
            unbucketed_df = unbucketed.regular
            stored_df = stored.regular
            large_df = union_all([unbucketed.large, stored.large])
        regular_df = union_all(
            [unbucketed_df.repartition(self.n_buckets, *keys), stored_df]
        )
        return GroupSplit(
            regular_df, large_df, large_groups.n_rows if large_groups else 0
        )


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], order_by: Sequence[str] = ()
) -> None:
    """Write `df` to a new directory with a size-based bucket count. `df` should be cheap to scan twice."""
    spark = df.sparkSession
    split = split_large_groups(df, keys, is_cheap=True)
    n_buckets = min(task_count(df), int(spark.conf.get(_MAX_BUCKETS_CONF)))
    sort_columns = [*keys, *order_by]
    with _temp_table_name(spark) as table_name:
        writer = (
            split.regular.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*sort_columns)
        )
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(spark, files.join_path(path, "buckets")),
        )
    if split.large is not None:
        write_parquet(split.large, files.join_path(path, "hot"))
    layout = {
        "schema": df.schema.toNullable().toDDL(),
        "keys": keys,
        "sort": sort_columns,
        "n_buckets": n_buckets,
    }
    files.write_json(
        spark,
        files.join_path(path, _LAYOUT_FILE),
        layout | {"has_hot": split.large is not None},
    )


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable | None:
    """Read a bucketed table written by any Spark application. Return None if it is missing or incomplete."""
    if not files.exists(spark, files.join_path(path, _LAYOUT_FILE)):
        return None
    layout = files.read_json(spark, files.join_path(path, _LAYOUT_FILE))
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({layout["schema"]}) USING parquet
            CLUSTERED BY ({listed(layout["keys"])}) SORTED BY ({listed(layout["sort"])})
            INTO {layout["n_buckets"]} BUCKETS
            LOCATION {literal(files.qualify_path(spark, files.join_path(path, "buckets")))}"""
        )
        bucketed_df = spark.table(table_name)
    hot_df = (
        spark.read.schema(layout["schema"]).parquet(files.join_path(path, "hot"))
        if layout["has_hot"]
        else None
    )
    return BucketedTable(layout["keys"], layout["n_buckets"], bucketed_df, hot_df)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"panelrank_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
