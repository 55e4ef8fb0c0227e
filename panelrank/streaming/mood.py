"""Streaming daily totals and sleep periods from phone readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.timeseries import activity_spans, merge_spans
from panelrank.plans.mood.panel import drop_negative_builtin_durations
from panelrank.plans.mood.sleep import (
    MAX_AWAKE_PAUSE_SECONDS,
    filter_readings,
    with_sleep_before,
)
from panelrank.sources import files
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.workspace import new_scratch_path
from panelrank.streaming.runner import replayed, upsert_stream

_TOTAL_KEYS = ["person_id", "log_date", "variable_name"]
_TOTALS_SCHEMA = (
    "person_id string, log_date date, variable_name string, n_readings long, "
    "reading_min double, reading_max double, reading_sum double, reading_mean double, reading_std double"
)
_SLEEPS_SCHEMA = (
    "person_id string, spans array<struct<began_at timestamp_ntz, ended_at timestamp_ntz>>, "
    "sleeps array<struct<slept_at timestamp_ntz, woke_at timestamp_ntz, sleep_date date, sleep_hours double>>"
)


def maintain_daily_totals(
    readings: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``daily_totals`` per person, day and variable. Each micro-batch rewrites only the affected days."""
    table = KeyedTable(
        readings.sparkSession,
        files.join_path(output_dir, "daily_totals"),
        _TOTAL_KEYS,
        _TOTALS_SCHEMA,
    )
    agg_exprs = {
        "n_readings": "count(*)",
        "reading_min": "min(reading)",
        "reading_max": "max(reading)",
        "reading_sum": "sum(reading)",
        "reading_mean": "avg(reading)",
        "reading_std": "stddev_samp(reading)",
    }
    valid_readings = drop_negative_builtin_durations(
        readings.filter("reading IS NOT NULL")
    ).selectExpr("*", "date(logged_at) AS log_date")
    return upsert_stream(
        valid_readings.groupBy(*_TOTAL_KEYS).agg(*to_aliased_columns(agg_exprs)),
        table,
        output_dir,
        interval,
    )


def maintain_sleeps(
    readings: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain the ``sleeps`` table and return one row per sleep period.

    Each person's row stores their sleep periods and awake spans, a few per day. New screen events are merged
    into the spans and the row is replaced, which retracts any sleep period that a late event interrupts.
    """
    table = KeyedTable(
        readings.sparkSession,
        files.join_path(output_dir, "sleeps"),
        ["person_id"],
        _SLEEPS_SCHEMA,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> DataFrame:
        new_spans = activity_spans(batch_df, "person_id", "logged_at")
        existing_spans = table.read(version, only=batch_df).selectExpr(
            "person_id", "inline(spans)"
        )
        merged_spans = merge_spans(
            existing_spans.unionByName(new_spans), "person_id", MAX_AWAKE_PAUSE_SECONDS
        )
        agg_exprs = {
            "spans": "collect_list(struct(began_at, ended_at))",
            "sleeps": "collect_list(sleep)",
        }
        return (
            with_sleep_before(merged_spans)
            .groupBy("person_id")
            .agg(*to_aliased_columns(agg_exprs))
        )

    screen_events = filter_readings(readings, "screen").select("person_id", "logged_at")
    return upsert_stream(
        screen_events, table, output_dir, interval, merge_batch
    ).select("person_id", F.inline("sleeps"))


def stream_mood_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the phone log as a stream and return the final daily totals."""
    with replayed(spark, data_dir, "mood_log") as readings:
        return maintain_daily_totals(readings, new_scratch_path(spark, "stream"))


def stream_sleep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the phone log as a stream and return the final sleep periods."""
    with replayed(spark, data_dir, "mood_log") as readings:
        return maintain_sleeps(readings, new_scratch_path(spark, "stream"))
