"""Upserts into plain Parquet, for jobs that must be safe to interrupt and retry."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.cleaning import keep_last
from panelrank.operators.joins import join_lookup
from panelrank.settings import KEYED_TABLE_PARTITIONS
from panelrank.sources import files
from panelrank.sources.tables import create_local_dataframe, write_parquet
from panelrank.sources.workspace import dropping_intermediates, materialize

_VERSION_PREFIX = "version="
_PARTITION_COLUMN = "key_part"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as folders ``version=0``, ``version=1`` and so on.

    Each version stores only changed rows, so upsert cost scales with the size of the delta, and versions from
    earlier runs are never overwritten. Versions are hash-partitioned by `lookup_keys` (all keys by default), so
    lookups can prune partitions. Every `snapshot_every`-th version is a full snapshot, which limits the number
    of deltas a reader has to merge.

    Writing a snapshot deletes versions older than the previous snapshot, but only those written by this instance.
    Obsolete versions from earlier runs are retained and listed by `superseded`.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str
    snapshot_every: int = 32
    lookup_keys: Sequence[str] = ()
    _own_versions: set[int] = field(default_factory=set, init=False, repr=False)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        versions = reversed(
            files.list_numeric_suffixes(self.spark, self.path, _VERSION_PREFIX)
        )
        return next(
            (
                version
                for version in versions
                if files.is_complete(self.spark, self._folder(version))
            ),
            -1,
        )

    def superseded(self) -> list[int]:
        """List the stored versions that are no longer needed for reads or upsert retries."""
        min_retained_version = (
            self._snapshot_of(self.latest_version()) - self.snapshot_every
        )
        return [
            version
            for version in files.list_numeric_suffixes(
                self.spark, self.path, _VERSION_PREFIX
            )
            if version < min_retained_version
        ]

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version` (latest by default), optionally filtered to the lookup keys in `only`."""
        version = self.latest_version() if version is None else version
        if version < 0:
            return create_local_dataframe(self.spark, [], self.schema)
        snapshot = self._snapshot_of(version)
        if only is not None:
            keys_df = only.select(*(self.lookup_keys or self.keys))
            partitions = [
                row[0] for row in keys_df.select(self._part()).distinct().collect()
            ]
            stored_df = self._scan(snapshot, version, partitions)
            matched_df = join_lookup(
                stored_df, keys_df.distinct(), keys_df.columns, "left_semi"
            ).select(*stored_df.columns)
            return (
                matched_df
                if version == snapshot
                else keep_last(matched_df, self.keys, ["version"])
            ).drop("version")
        base_df = self._scan(snapshot, snapshot).drop("version")
        if version == snapshot:
            return base_df
        return self.overlay(
            base_df,
            keep_last(self._scan(snapshot + 1, version), self.keys, ["version"]).drop(
                "version"
            ),
        )

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert `changes_df` as the given version. Keys must be unique and versions must be consecutive."""
        if not files.exists(self.spark, self._folder(version)):
            self._own_versions.add(version)
        if version == 0:
            files.write_json(
                self.spark,
                self._layout(),
                {"n_parts": KEYED_TABLE_PARTITIONS.get(self.spark)},
            )
        if version == 0 or version % self.snapshot_every:
            self._write(changes_df, version)
            return
        with dropping_intermediates():
            self._write(
                self.overlay(self.read(version - 1), materialize(changes_df)), version
            )
        for expired_version in self._own_versions.intersection(self.superseded()):
            fs, hadoop_path = files.get_filesystem_and_path(
                self.spark, self._folder(expired_version)
            )
            fs.delete(hadoop_path, True)
            self._own_versions.remove(expired_version)

    def overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge `changes_df` into `base_df`, replacing rows with matching keys and inserting the rest."""
        unchanged_df = base_df.join(
            changes_df.select(*self.keys), list(self.keys), "left_anti"
        )
        return unchanged_df.select(*base_df.columns).unionByName(changes_df)

    def _part(self) -> Column:
        n_partitions = files.read_json(self.spark, self._layout())["n_parts"]
        return F.pmod(F.xxhash64(*(self.lookup_keys or self.keys)), n_partitions).cast(
            "int"
        )

    def _write(self, df: DataFrame, version: int) -> None:
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, self._part()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        write_parquet(
            rebalanced_df, self._folder(version), partition_by=[_PARTITION_COLUMN]
        )

    def _scan(
        self,
        first_version: int,
        last_version: int,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, version long, {_PARTITION_COLUMN} int"
        ).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, range(first_version, last_version + 1)))
        return (
            df
            if partitions is None
            else df.filter(F.col(_PARTITION_COLUMN).isin(list(partitions)))
        ).drop(_PARTITION_COLUMN)

    def _snapshot_of(self, version: int) -> int:
        return version - version % self.snapshot_every

    def _folder(self, version: int) -> str:
        return files.join_path(self.path, f"{_VERSION_PREFIX}{version}")

    def _layout(self) -> str:
        return files.join_path(self.path, "_layout.json")
