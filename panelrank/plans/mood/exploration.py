"""Reports on coverage, data quality and cohort trends in the phone study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.dates import seconds_between, week_end
from panelrank.functions.numeric import stable_mean
from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.cleaning import find_duplicate_rows
from panelrank.operators.correlation import correlation_matrix
from panelrank.operators.joins import join_lookup
from panelrank.operators.reshape import (
    day_matrix,
    restore_column_names,
    stack_columns,
    unpack_arrays,
)
from panelrank.operators.timeseries import fill_calendar, with_shifted
from panelrank.plans.mood import columns
from panelrank.plans.mood.columns import DAILY_ARRAYS, DAILY_FEATURES
from panelrank.plans.mood.panel import mood_daily_statistics
from panelrank.plans.mood.sleep import mood_spans, filter_readings
from panelrank.sources.tables import read_table


def daily_moods(log_df: DataFrame) -> DataFrame:
    """Compute mean mood per person and day, first averaging readings with the same timestamp into one report."""
    reports_df = (
        filter_readings(log_df, "mood")
        .groupBy("person_id", "logged_at")
        .agg(F.expr("avg(reading) AS mood"))
    )
    return reports_df.groupBy("person_id", F.expr("date(logged_at) AS log_date")).agg(
        F.expr("avg(mood) AS mood")
    )


def cohort_means(daily_stats_df: DataFrame) -> DataFrame:
    """Average each daily feature across persons, returning (log_date, column_no, value, mood_mean)."""
    flattened_df = unpack_arrays(daily_stats_df, DAILY_ARRAYS)
    unpivoted_df = stack_columns(
        flattened_df,
        [f"double({name})" for name in DAILY_FEATURES],
        ["log_date", "mood_mean"],
    )
    mean_exprs = {name: stable_mean(name) for name in ("value", "mood_mean")}
    return unpivoted_df.groupBy("log_date", "column_no").agg(
        *to_aliased_columns(mean_exprs)
    )


def cohort_lag_table(daily_stats_df: DataFrame, n_lags: int = 3) -> DataFrame:
    """Build lagged cohort means per date and feature, with the next date's mean mood as the target."""
    complete_df = daily_stats_df.dropna(
        subset=columns.statistic_columns(columns.SCORES, columns.LEVEL_STATISTICS)
    )
    shifts = {f"lag_{lag}": ("value", -lag) for lag in range(1, n_lags + 1)} | {
        "target": ("mood_mean", 1)
    }
    lagged_df = with_shifted(
        cohort_means(complete_df), "column_no", "log_date", shifts
    ).dropna()
    return restore_column_names(lagged_df, DAILY_FEATURES, "feature_name").select(
        "log_date", "feature_name", *shifts
    )


def person_coverage(log_df: DataFrame) -> DataFrame:
    """Return each person's row count, reporting span and number of days with screen data.

    For a log with n persons, ids P0000001 through n are expected and are included even if missing from the log.
    """
    is_screen = "variable_name = 'screen' AND reading IS NOT NULL AND logged_at BETWEEN first_at AND last_at"
    daily_counts_df = (
        join_lookup(log_df, mood_spans(log_df), ["person_id"])
        .groupBy(
            "person_id",
            "first_at",
            "last_at",
            F.expr(f"if({is_screen}, date(logged_at), NULL) AS screen_day"),
        )
        .count()
    )
    observed_df = daily_counts_df.groupBy("person_id", "first_at", "last_at").agg(
        *to_aliased_columns(
            {"n_rows": "sum(count)", "screen_days": "count(screen_day)"}
        )
    )
    ids_df = log_df.sparkSession.range(
        1, log_df.select("person_id").distinct().count() + 1
    )
    expected_df = ids_df.selectExpr(
        "format_string('P%07d', id) AS person_id", "true AS is_expected"
    )
    return observed_df.join(expected_df, "person_id", "full").selectExpr(
        "person_id",
        "coalesce(is_expected, false) AS is_expected",
        "coalesce(n_rows, 0) AS n_rows",
        "first_at AS first_mood_at",
        "last_at AS last_mood_at",
        f"{seconds_between('first_at', 'last_at')} div 86400 AS reported_days",
        "coalesce(screen_days, 0) AS screen_days",
    )


def mood_person_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage for each person in the study."""
    return person_coverage(read_table(spark, data_dir, "mood_log"))


def mood_cohort_lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort forecasting table, with three lags of every daily feature."""
    return cohort_lag_table(mood_daily_statistics(spark, data_dir))


def mood_cohort_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the cohort's daily features, weighting each date equally."""
    means_df = cohort_means(mood_daily_statistics(spark, data_dir))
    daily_df = means_df.groupBy("log_date").agg(
        F.expr("map_from_entries(collect_list((column_no, value))) AS means")
    )
    wide_df = daily_df.selectExpr(
        *[f"means[{index}] AS {name}" for index, name in enumerate(DAILY_FEATURES)]
    )
    return correlation_matrix(wide_df, DAILY_FEATURES).toDF(
        "feature_a", "feature_b", "n_days", "correlation"
    )


def mood_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mood reports per week ending on Sunday, including weeks with no reports."""
    reports_df = (
        filter_readings(read_table(spark, data_dir, "mood_log"), "mood")
        .select("person_id", "logged_at")
        .distinct()
    )
    weekly_df = reports_df.groupBy(F.expr(f"{week_end('logged_at')} AS week_end")).agg(
        F.expr("count(*) AS n_reports")
    )
    return fill_calendar(weekly_df, "week_end", ["n_reports"], step_days=7)


def mood_cohort_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohort's mean mood for every date in the study, weighting each person equally."""
    moods_df = daily_moods(read_table(spark, data_dir, "mood_log"))
    daily_df = moods_df.groupBy("log_date").agg(
        *to_aliased_columns({"n_persons": "count(*)", "mood_mean": "avg(mood)"})
    )
    return fill_calendar(daily_df, "log_date", ["n_persons"])


def mood_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the person-by-day matrix of mean mood."""
    return day_matrix(
        daily_moods(read_table(spark, data_dir, "mood_log")),
        *columns.DAY_KEYS,
        "mood",
        "daily_moods",
    )


def mood_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate (person, timestamp, variable) key, with the group mean and a last-row flag."""
    log_df = read_table(spark, data_dir, "mood_log")
    agg_exprs = {
        "group_mean": "avg(reading)",
        "conflicting": "count(reading) > 0 AND (count(reading) < count(*) OR min(reading) < max(reading))",
        "last_row_no": "max(row_no)",
    }
    duplicates_df = find_duplicate_rows(
        log_df, ["person_id", "logged_at", "variable_name"], agg_exprs
    )
    return duplicates_df.selectExpr(
        *log_df.columns,
        "group_rows",
        "group_mean",
        "conflicting",
        "row_no = last_row_no AS is_last",
    )


def mood_variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each variable in the log with counts of rows, persons, null readings and negative readings."""
    count_exprs = {
        "n_rows": "count(*)",
        "null_readings": "count_if(reading IS NULL)",
        "negative_readings": "count_if(reading < 0)",
    }
    per_person_df = (
        read_table(spark, data_dir, "mood_log")
        .groupBy("variable_name", "person_id")
        .agg(*to_aliased_columns(count_exprs))
    )
    total_exprs = {
        "n_rows": "sum(n_rows)",
        "n_persons": "count(*)",
        "null_readings": "sum(null_readings)",
        "negative_readings": "sum(negative_readings)",
        "is_duration": "variable_name = 'screen' OR startswith(variable_name, 'appCat.')",
    }
    return per_person_df.groupBy("variable_name").agg(*to_aliased_columns(total_exprs))
