"""Infer sleep periods from long gaps in screen activity that end in the morning."""

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.sql import listed, literal
from panelrank.operators.cleaning import get_entity_spans, filter_within_spans
from panelrank.operators.timeseries import activity_spans, with_pause_before
from panelrank.sources.tables import read_table

MAX_AWAKE_PAUSE_SECONDS = 4 * 3600
FIRST_WAKING_HOUR, LAST_WAKING_HOUR = 5, 11


def filter_readings(log: DataFrame, variable: str) -> DataFrame:
    """Return the non-null readings of one variable."""
    return log.filter(f"variable_name = {literal(variable)} AND reading IS NOT NULL")


def mood_spans(log: DataFrame) -> DataFrame:
    """Return each person's study period, from their first mood report to their last."""
    return get_entity_spans(filter_readings(log, "mood"), "person_id", "logged_at")


def screen_spans(log: DataFrame) -> DataFrame:
    """Group screen readings into activity spans too short to contain a sleep period."""
    return activity_spans(filter_readings(log, "screen"), "person_id", "logged_at")


def with_sleep_before(spans_df: DataFrame) -> DataFrame:
    """Add a ``sleep`` struct to each screen activity span; it is null unless the preceding gap qualifies as sleep.

    ``sleep_date`` is the day before waking. ``sleep_hours`` is the full duration of the gap, and ``clock_hours``
    is that duration modulo 24 hours.
    """
    ends_in_the_morning = (
        f"hour(began_at) BETWEEN {FIRST_WAKING_HOUR} AND {LAST_WAKING_HOUR}"
    )
    is_sleep = f"pause_seconds > {MAX_AWAKE_PAUSE_SECONDS} AND {ends_in_the_morning}"
    fields = [
        "paused_at AS slept_at",
        "began_at AS woke_at",
        "date_sub(date(began_at), 1) AS sleep_date",
        "double(pause_seconds) / 3600 AS sleep_hours",
        "bigint(pause_seconds) % 86400 / 3600 AS clock_hours",
    ]
    return with_pause_before(spans_df, "person_id").selectExpr(
        "*", f"if({is_sleep}, struct({listed(fields)}), NULL) AS sleep"
    )


def extract_sleep_periods(spans_df: DataFrame) -> DataFrame:
    """Return one row per sleep period detected between screen activity spans."""
    return (
        with_sleep_before(spans_df)
        .filter("sleep IS NOT NULL")
        .select("person_id", "sleep.*")
    )


def mood_sleep_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sleep periods within each person's study period."""
    log = read_table(spark, data_dir, "mood_log")
    return extract_sleep_periods(
        screen_spans(
            filter_within_spans(log, mood_spans(log), "person_id", "logged_at")
        )
    )
