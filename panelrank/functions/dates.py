"""Calendar features for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

import json
from collections.abc import Iterable
from datetime import date

from panelrank.functions.sql import literal

WEEKDAY_FLAGS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

# Date part -> Spark SQL function that extracts it. Monday is weekday 0; weeks follow ISO 8601.
DATE_PARTS = {
    "weekday": "weekday",
    "monthday": "dayofmonth",
    "month": "month",
    "week": "weekofyear",
    "year": "year",
}


def date_parts(column: str) -> dict[str, str]:
    """Extract the weekday, day of month, month, week and year as expressions named ``COLUMN_PART``."""
    return {
        f"{column}_{part}": f"{function}({column})"
        for part, function in DATE_PARTS.items()
    }


def weekday_flags(date_expr: str) -> dict[str, str]:
    """One-hot encode the weekday as seven 0/1 columns, ``mon`` to ``sun``."""
    return {
        name: f"int(weekday({date_expr}) = {index})"
        for index, name in enumerate(WEEKDAY_FLAGS)
    }


def weekday_counts(start_date: str, n_days: str) -> str:
    """Return an array of counts per weekday, Monday first, over the `n_days` days starting at `start_date`."""
    count = f"int((greatest({n_days}, 0L) + 6 - pmod(wanted - weekday({start_date}), 7)) div 7)"
    return f"transform(sequence(0, 6), wanted -> {count})"


def date_coverage_flags(
    start_date: str, n_days: str, date_groups: Iterable[Iterable[date]]
) -> str:
    """Return a 0/1 array flagging the groups with a date in the `n_days` days starting at `start_date`."""
    epoch_days_json = json.dumps(
        [[(day - date(1970, 1, 1)).days for day in days] for days in date_groups]
    )
    in_range = (
        f"day >= unix_date({start_date}) AND day < unix_date({start_date}) + {n_days}"
    )
    return f"transform(from_json('{epoch_days_json}', 'array<array<int>>'), days -> int(exists(days, day -> {in_range})))"


def add_days(timestamp: str, days: str) -> str:
    """Add a possibly fractional number of days to a timestamp."""
    return f"({timestamp} + INTERVAL '1' DAY * {days})"


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds between two timestamps as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(20, 6))"


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    return f"bigint({seconds_between('TIMESTAMP_NTZ' + literal('1970-01-01'), timestamp)} * 1000000)"


def week_end(date_expr: str) -> str:
    """Return the Sunday that ends the week containing a date or timestamp."""
    return f"date_add(date({date_expr}), 6 - weekday({date_expr}))"
