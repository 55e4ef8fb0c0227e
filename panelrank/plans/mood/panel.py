"""Aggregate the phone log into one row of statistics per person and day."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.dates import weekday_flags
from panelrank.functions.sql import array, assign, listed, literal, to_aliased_columns
from panelrank.operators.cleaning import (
    drop_before_start_dates,
    drop_negative,
    filter_within_spans,
)
from panelrank.operators.quantiles import describe_groups, describe_small_groups
from panelrank.operators.reshape import pivot_mean
from panelrank.operators.skew import (
    materialize_if_needed,
    split_large_groups,
    repartition_by_keys,
)
from panelrank.operators.timeseries import (
    activity_spans,
    fill_with_entity_mean,
    forward_fill,
)
from panelrank.plans.mood import columns
from panelrank.plans.mood.columns import (
    AROUSAL,
    AROUSAL_WEIGHT,
    DAY_KEYS,
    VALENCE,
    column_name,
)
from panelrank.plans.mood.sleep import mood_spans, extract_sleep_periods
from panelrank.sources import files
from panelrank.sources.delimited import MOOD_CSV
from panelrank.sources.logs import load_log
from panelrank.sources.tables import Source, read_table, write_table
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

# Forward-fill missing scores for at most this many of a person's daily rows.
FILL_LIMIT = 7

# Encode variables as small integers, which sort and compare faster than their names.
_VARIABLE_CODES = {
    variable: code
    for code, variable in enumerate((*columns.VARIABLES, "affect", "sleep"), 1)
}


def standard_readings(log: DataFrame) -> DataFrame:
    """Return the non-null readings of the 19 standard variables, with ``variable`` encoded as an integer."""
    code_expr = (
        f"int(array_position({array(map(literal, columns.VARIABLES))}, variable_name))"
    )
    encoded_df = log.selectExpr(
        "person_id", "logged_at", f"{code_expr} AS variable", "reading"
    )
    return encoded_df.filter("reading IS NOT NULL AND variable > 0")


def drop_negative_builtin_durations(log: DataFrame) -> DataFrame:
    """Drop the negative durations that the timer of built-in apps sometimes reports."""
    return drop_negative(log, "reading", where="variable_name = 'appCat.builtin'")


def daily_panel(
    log: DataFrame, start_dates: Mapping[str, date] = columns.START_DATES
) -> DataFrame:
    """Clean the log, derive affect and sleep, aggregate by person and day, and fill short gaps.

    Only readings between a person's first and last mood report are used. Readings with the same timestamp are
    averaged first. Unused apps are zero-filled, missing scores are forward-filled for up to seven rows,
    and nights without detected sleep are imputed with the person's mean.
    """
    log = drop_before_start_dates(log, "person_id", "logged_at", start_dates)
    in_study_df = filter_within_spans(log, mood_spans(log), "person_id", "logged_at")
    encoded_df = materialize(
        standard_readings(drop_negative_builtin_durations(in_study_df))
    )
    screen_spans_df = activity_spans(
        encoded_df.filter(f"variable = {_VARIABLE_CODES['screen']}"),
        "person_id",
        "logged_at",
    )
    sleep_df = extract_sleep_periods(screen_spans_df).selectExpr(
        "person_id",
        "woke_at - INTERVAL 1 DAY AS logged_at",
        f"{_VARIABLE_CODES['sleep']} AS variable",
        "sleep_hours AS reading",
    )
    daily_df = _summarise_days(
        encoded_df.unionByName(materialize_if_needed(sleep_df)),
        encoded_df,
        _average_duplicate_readings,
    )
    panel = _build_wide_panel(
        daily_df,
        columns.PANEL_SCORES,
        {"sleep_mean": _statistic_expr(_statistics_array_expr("sleep"), "mean")},
        FILL_LIMIT,
    )
    return fill_with_entity_mean(panel, "person_id", "sleep_mean")


def daily_statistics(log: DataFrame) -> DataFrame:
    """Aggregate the raw log by person and day, forward-filling scores without a limit."""
    daily_df = _summarise_days(standard_readings(log), log, lambda readings: readings)
    return _build_wide_panel(daily_df, columns.SCORES, {}, fill_limit=None)


@dropping_intermediates()
def run_daily_panel(
    spark: SparkSession,
    log: Source,
    output_dir: str,
    start_dates: Mapping[str, date] = columns.START_DATES,
) -> DataFrame:
    """Build the daily panel from a phone log (a table or CSV files) and write it to ``daily_panel``."""
    panel = daily_panel(load_log(spark, log, MOOD_CSV), start_dates)
    return write_table(panel, files.join_path(output_dir, "daily_panel"))


def _average_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Average duplicate readings and derive affect. Valence shares arousal's grouping key to avoid a join."""
    arousal_code = _VARIABLE_CODES[AROUSAL]
    valence_code = _VARIABLE_CODES[VALENCE]
    affect_code = _VARIABLE_CODES["affect"]
    variable_key = F.expr(
        f"if(variable = {valence_code}, {arousal_code}, variable) AS channel"
    )
    mean_exprs = {
        "own": f"avg(reading) FILTER (WHERE variable != {valence_code})",
        "valence": f"avg(reading) FILTER (WHERE variable = {valence_code})",
    }
    unpivot_expr = f"stack(3, channel, own, {valence_code}, valence, {affect_code}, {AROUSAL_WEIGHT} * own + valence)"
    averaged_df = readings.groupBy(*DAY_KEYS, "logged_at", variable_key).agg(
        *to_aliased_columns(mean_exprs)
    )
    return averaged_df.selectExpr(
        *DAY_KEYS, f"{unpivot_expr} AS (variable, reading)"
    ).filter("reading IS NOT NULL")


def _summarise_days(
    readings: DataFrame, log: DataFrame, preprocess: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate readings per person and day into a map from each variable to its array of statistics.

    Regular person-days need one shuffle for all steps. Those that are skewed in `log` use the distributed median.
    """
    group_keys = ["log_date", "variable", "person_id"]
    duration_codes = listed(str(_VARIABLE_CODES[name]) for name in columns.DURATIONS)
    std_expr = f"coalesce(std_value, if(variable IN ({duration_codes}), 0D, NULL))"
    entry_expr = f"(variable, array(min_value, max_value, p50, mean_value, {std_expr}, n_values, sum_value))"

    def aggregate_by_day(stats_df: DataFrame) -> DataFrame:
        return stats_df.groupBy(*DAY_KEYS).agg(
            F.expr(f"map_from_entries(collect_list({entry_expr})) AS statistics")
        )

    dated_df, skew_probe_df = (
        df.selectExpr("*", "date(logged_at) AS log_date") for df in (readings, log)
    )
    split = split_large_groups(dated_df, DAY_KEYS, skew_probe_df, is_cheap=True)
    daily_df = aggregate_by_day(
        describe_small_groups(
            preprocess(repartition_by_keys(split.regular, DAY_KEYS)),
            group_keys,
            "reading",
        )
    )
    if split.large is None:
        return daily_df
    return daily_df.unionByName(
        aggregate_by_day(
            describe_groups(
                preprocess(split.large), group_keys, "reading", {"p50": 0.5}
            )
        )
    )


def _statistics_array_expr(variable: str) -> str:
    return f"statistics[{_VARIABLE_CODES[variable]}]"


def _statistic_expr(array_expr: str, statistic: str) -> str:
    value_expr = f"get({array_expr}, {columns.DURATION_STATISTICS.index(statistic)})"
    return f"coalesce(bigint({value_expr}), 0)" if statistic == "count" else value_expr


def _build_wide_panel(
    daily_df: DataFrame,
    scores: tuple[str, ...],
    extra_exprs: Mapping[str, str],
    fill_limit: int | None,
) -> DataFrame:
    array_exprs = {
        column_name(name): _statistics_array_expr(name)
        for name in (*scores, *columns.DURATIONS, *columns.EVENTS)
    }
    partitioned_df = repartition_by_keys(
        daily_df.select(*DAY_KEYS, *to_aliased_columns({**array_exprs, **extra_exprs})),
        ["person_id"],
    )

    zeros_expr = array(["0D"] * len(columns.DURATION_STATISTICS))
    wide_exprs = {
        f"{score}_{name}": _statistic_expr(score, name)
        for score in map(column_name, scores)
        for name in columns.SCORE_STATISTICS
    }
    wide_exprs |= {
        name: f"coalesce({name}, {zeros_expr})" for name in columns.DAILY_ARRAYS
    }
    wide_exprs |= {
        f"{name}_count": _statistic_expr(name, "count") for name in columns.EVENTS
    }
    wide_df = partitioned_df.select(
        *DAY_KEYS, *to_aliased_columns(wide_exprs), *extra_exprs
    )
    filled_df = forward_fill(
        wide_df,
        *DAY_KEYS,
        columns.statistic_columns(scores, columns.LEVEL_STATISTICS),
        fill_limit,
    )
    return assign(filled_df, weekday_flags("log_date"))


def mood_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cleaned, gap-filled daily panel."""
    return run_daily_panel(
        spark, read_table(spark, data_dir, "mood_log"), new_scratch_path(spark, "mood")
    )


def mood_daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics from the raw log for exploratory analysis."""
    return daily_statistics(read_table(spark, data_dir, "mood_log"))


def mood_wide_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per person and timestamp, with each variable's mean reading and the affect score."""
    readings = standard_readings(
        drop_negative_builtin_durations(read_table(spark, data_dir, "mood_log"))
    )
    columns_by_code = {
        _VARIABLE_CODES[variable]: column_name(variable)
        for variable in columns.VARIABLES
    }
    wide_df = pivot_mean(
        readings, ["person_id", "logged_at"], "variable", "reading", columns_by_code
    )
    return assign(
        wide_df,
        {
            "affect": f"{AROUSAL_WEIGHT} * {column_name(AROUSAL)} + {column_name(VALENCE)}"
        },
    )
