"""Public holiday calendars and counts of the stays that overlap each holiday."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.sql import listed
from panelrank.operators.intervals import join_overlapping
from panelrank.operators.skew import materialize_if_needed
from panelrank.plans.search.columns import HOLIDAY_NAMES
from panelrank.plans.search.stays import STAY_COLUMNS, extract_stays
from panelrank.sources.tables import read_table

# Dates used for holiday flags are embedded in the query plan, so their number is capped.
MAX_FLAGGED_DATES = 100_000

# Holidays on a fixed (month, day). Those that fall on a weekend are also observed on the nearest weekday.
FIXED_HOLIDAYS = {
    "new_year": (1, 1),
    "summer": (7, 4),
    "service": (11, 11),
    "midwinter": (12, 25),
}

# Holidays on the first given weekday on or after (month, day). For example, (1, 15, "Mon") is January's third Monday.
MOVING_HOLIDAYS = {
    "civic": (1, 15, "Mon"),
    "founders": (2, 15, "Mon"),
    "remembrance": (5, 25, "Mon"),
    "workers": (9, 1, "Mon"),
    "autumn": (10, 8, "Mon"),
    "harvest": (11, 22, "Thu"),
}


def generate_holiday_calendar(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Generate a holiday calendar for an inclusive range of years, for logs that come without one."""
    holiday_exprs = [
        f"'{name}', make_date(year, {month}, {day})"
        for name, (month, day) in FIXED_HOLIDAYS.items()
    ]
    holiday_exprs += [
        f"'{name}', next_day(make_date(year, {month}, {day}) - 1, '{weekday}')"
        for name, (month, day, weekday) in MOVING_HOLIDAYS.items()
    ]
    years = spark.range(first_year, last_year + 1).selectExpr("int(id) AS year")
    holidays = years.selectExpr(
        f"stack({len(holiday_exprs)}, {listed(holiday_exprs)}) AS (holiday_name, holiday_date)"
    )
    observed = holidays.filter("weekday(holiday_date) >= 5").selectExpr(
        "holiday_date + if(weekday(holiday_date) = 5, -1, 1) AS holiday_date",
        "holiday_name || '_observed' AS holiday_name",
    )
    return observed.unionByName(holidays)


def collect_holiday_dates(calendar: DataFrame) -> dict[str, list[date]]:
    """Collect the dates of each flagged holiday, raising ValueError if the total exceeds `MAX_FLAGGED_DATES`."""
    flagged = calendar.filter(F.col("holiday_name").isin(*HOLIDAY_NAMES)).select(
        "holiday_date", "holiday_name"
    )
    rows = flagged.head(MAX_FLAGGED_DATES + 1)
    dates_by_holiday = defaultdict(list)
    if len(rows) > MAX_FLAGGED_DATES:
        raise ValueError(
            f"The calendar has more than {MAX_FLAGGED_DATES} dates of flagged holidays."
        )
    for holiday_date, name in sorted(rows):
        dates_by_holiday[name].append(holiday_date)
    return dict(dates_by_holiday)


def count_holiday_stays(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the searches whose stay, from check-in through check-out, overlaps each holiday.

    Identical stays are pre-aggregated and then range-joined to the calendar, so the calendar can be any size.
    """
    stay_counts = materialize_if_needed(
        extract_stays(log).groupBy(*STAY_COLUMNS).count()
    )
    holidays = calendar.selectExpr("holiday_name", "unix_date(holiday_date) AS day")
    overlaps = (
        join_overlapping(stay_counts, holidays, [], (STAY_COLUMNS, ("day", "day")))
        .drop("day")
        .distinct()
    )
    zero_filled = overlaps.unionByName(
        calendar.selectExpr("holiday_name", "0L AS count"), allowMissingColumns=True
    )
    totals = zero_filled.groupBy("holiday_name").agg(F.sum("count").alias("n_searches"))
    return totals.withColumn(
        "search_share",
        F.try_divide("n_searches", stay_counts.agg(F.sum("count")).scalar()),
    )


def holiday_stay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled searches whose stay overlaps each public holiday."""
    return count_holiday_stays(
        read_table(spark, data_dir, "search_train"),
        read_table(spark, data_dir, "holiday_calendar"),
    )
