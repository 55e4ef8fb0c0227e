"""Ingest raw phone uploads and merge them into the stored log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.cleaning import keep_last
from panelrank.operators.joins import union_all
from panelrank.operators.skew import ensure_parallelism
from panelrank.session import map_concurrently
from panelrank.sources import files
from panelrank.sources.delimited import MOOD_CSV, parse_lines
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.logs import IngestResult, ingest_lines, load_lines, load_log
from panelrank.sources.tables import Source, read_table, read_tables
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

logger = logging.getLogger(__name__)

TOTAL_KEYS = ["person_id", "log_date", "variable_name"]
_LOG_SCHEMA = "row_no long, person_id string, logged_at timestamp_ntz, variable_name string, reading double, uploaded boolean"
_DAYS_SCHEMA = "person_id string, log_date date, variable_name string, row_no long, reading double, uploaded boolean"
_TOTALS_SCHEMA = (
    "person_id string, log_date date, variable_name string, "
    "n_rows long, uploaded_rows long, n_readings long, reading_sum double, reading_mean double"
)
_TOTAL_AGGREGATES = {
    "n_rows": "count(uploaded)",
    "uploaded_rows": "count_if(uploaded)",
    "n_readings": "count(reading)",
    "reading_sum": "coalesce(sum(reading), 0D)",
    "reading_mean": "avg(reading)",
}


class MoodStore:
    """Versioned store for the phone log and its daily totals, with one version per upload.

    The log is stored twice, for lookups by row number and by day. When an upload changes a row's key in the by-day
    table, the old key keeps a tombstone with a null ``uploaded``. A version is committed once all three tables have
    it, so after an interrupted run readers see the previous version until the next merge completes the write.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.store_dir = spark, store_dir
        self._log = KeyedTable(
            spark, files.join_path(store_dir, "log"), ["row_no"], _LOG_SCHEMA
        )
        self._days = KeyedTable(
            spark,
            files.join_path(store_dir, "log_by_day"),
            [*TOTAL_KEYS, "row_no"],
            _DAYS_SCHEMA,
            lookup_keys=TOTAL_KEYS,
        )
        self._totals = KeyedTable(
            spark,
            files.join_path(store_dir, "daily_totals"),
            TOTAL_KEYS,
            _TOTALS_SCHEMA,
        )

    def version(self) -> int:
        """Return the committed version (the number of uploads that changed data), or -1 if uninitialized."""
        return min(
            table.latest_version() for table in (self._log, self._days, self._totals)
        )

    def log(self) -> DataFrame:
        """Return the merged log; ``uploaded`` flags the rows that came from uploads."""
        return self._log.read(self.version())

    def daily_totals(self) -> DataFrame:
        """Return row counts and the sum and mean of the readings per person, day and variable."""
        return self._totals.read(self.version()).filter("n_rows > 0")

    def initialize(self, log: Source) -> None:
        """Write the initial log and its totals, unless the store is already initialized."""
        if self.version() < 0:
            log_df = load_log(self.spark, log, MOOD_CSV).selectExpr(
                "*", "false AS uploaded"
            )
            totals_df = (
                _with_log_date(log_df)
                .groupBy(*TOTAL_KEYS)
                .agg(*to_aliased_columns(_TOTAL_AGGREGATES))
            )
            self._store(0, log_df, _with_log_date(log_df), totals_df)

    def merge(self, lines: Source) -> None:
        """Upsert the last valid line for each row number and recompute totals for the affected days."""
        if self.version() < 0:
            raise files.MissingStateError(
                f"{self.store_dir} holds no phone log yet. Initialize it first."
            )
        version = self._finish_stopped_merge()
        lines = ensure_parallelism(load_lines(self.spark, lines), "line_no")
        parsed_df = parse_lines(lines, MOOD_CSV).drop("line_text", "line_status")
        upload_df = keep_last(
            materialize(parsed_df).dropna(subset="row_no"), ["row_no"], ["line_no"]
        )
        upload_df = materialize(
            upload_df.selectExpr("* EXCEPT (line_no)", "true AS uploaded")
        )
        replaced_df = materialize(self._log.read(version, only=upload_df))
        if upload_df.subtract(replaced_df).isEmpty():
            logger.info("The upload changes nothing.")
            return
        # Write the log first, because the other two tables can be recovered from it after an interruption.
        self._log.upsert(upload_df, version + 1)
        self._recount(version, upload_df, replaced_df)

    def _finish_stopped_merge(self) -> int:
        """Roll the by-day and totals tables forward to the log's version, and return that version."""
        version = self.version()
        if self._log.latest_version() == version:
            return version
        upload_df = materialize(
            self._log.read(version + 1)
            .filter("uploaded")
            .subtract(self._log.read(version))
        )
        self._recount(version, upload_df, self._log.read(version, only=upload_df))
        return version + 1

    def _recount(
        self, version: int, upload_df: DataFrame, replaced_df: DataFrame
    ) -> None:
        upserts_df = _with_log_date(upload_df)
        tombstones_df = (
            _with_log_date(replaced_df)
            .select(*self._days.keys)
            .join(upserts_df, self._days.keys, "left_anti")
        )
        changes_df = materialize(union_all([upserts_df, tombstones_df]))
        # Tombstones are not counted, but they ensure that a day with no remaining rows gets totals of 0.
        by_day_df = self._days.overlay(
            self._days.read(version, only=changes_df), changes_df
        )
        self._store(
            version + 1,
            upload_df,
            changes_df,
            by_day_df.groupBy(*TOTAL_KEYS).agg(*to_aliased_columns(_TOTAL_AGGREGATES)),
        )

    def _store(
        self,
        version: int,
        log_df: DataFrame,
        by_day_df: DataFrame,
        totals_df: DataFrame,
    ) -> None:
        updates = [
            (self._log, log_df),
            (self._days, by_day_df),
            (self._totals, totals_df),
        ]
        pending_updates = [
            update for update in updates if update[0].latest_version() < version
        ]
        map_concurrently(
            self.spark,
            lambda update: update[0].upsert(update[1], version),
            pending_updates,
        )


def run_csv_ingest(spark: SparkSession, lines: Source, output_dir: str) -> IngestResult:
    """Parse phone-log CSV lines into a typed table, quarantining invalid lines."""
    return ingest_lines(spark, lines, MOOD_CSV, output_dir)


@dropping_intermediates()
def run_upload_merge(
    spark: SparkSession, log: Source, lines: Source, store_dir: str
) -> DataFrame:
    """Initialize the store from `log` if needed, merge an upload into it and return the daily totals."""
    store = MoodStore(spark, store_dir)
    store.initialize(log)
    store.merge(lines)
    return store.daily_totals()


def _with_log_date(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "person_id",
        "date(logged_at) AS log_date",
        "variable_name",
        "row_no",
        "reading",
        "uploaded",
    )


def mood_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every uploaded line with its status and, if it is valid, its typed values."""
    return run_csv_ingest(
        spark,
        read_table(spark, data_dir, "mood_csv_lines"),
        new_scratch_path(spark, "mood"),
    ).lines


def mood_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into the log and return daily totals per person and variable."""
    log, lines = read_tables(spark, data_dir, "mood_log", "mood_csv_lines")
    return run_upload_merge(spark, log, lines, new_scratch_path(spark, "mood"))
