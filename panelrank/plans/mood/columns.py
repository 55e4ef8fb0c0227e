"""Study variables and the daily table columns derived from them."""

from datetime import date

from panelrank.functions.dates import WEEKDAY_FLAGS

DAY_KEYS = ("person_id", "log_date")

AROUSAL = "circumplex.arousal"
VALENCE = "circumplex.valence"
APP_CATEGORIES = (
    "builtin",
    "communication",
    "entertainment",
    "finance",
    "game",
    "office",
    "other",
    "social",
    "travel",
    "unknown",
    "utilities",
    "weather",
)

# The 19 standard variables: scores, durations in seconds, and count-only events.
SCORES = ("mood", AROUSAL, VALENCE, "activity")
APP_DURATIONS = tuple(f"appCat.{category}" for category in APP_CATEGORIES)
DURATIONS = ("screen", *APP_DURATIONS)
EVENTS = ("call", "sms")
VARIABLES = (*SCORES, "screen", *EVENTS, *APP_DURATIONS)

# The daily panel adds affect, a weighted combination of arousal and valence.
PANEL_SCORES = ("mood", AROUSAL, VALENCE, "affect", "activity")
AROUSAL_WEIGHT = 5

# Per-person start dates. Earlier readings come from trial use and are not part of the study.
START_DATES = {"P0000001": date(2014, 3, 21)}

LEVEL_STATISTICS = ("min", "max", "median", "mean", "std")
SCORE_STATISTICS = (*LEVEL_STATISTICS, "count")
DURATION_STATISTICS = (*SCORE_STATISTICS, "sum")
SLEEP_STATISTICS = (*LEVEL_STATISTICS, "sum")


def column_name(variable: str) -> str:
    """Normalize a variable name by lowercasing it and replacing dots with underscores."""
    return variable.lower().replace(".", "_")


def statistic_columns(
    variables: tuple[str, ...], statistics: tuple[str, ...]
) -> list[str]:
    """Return a ``VARIABLE_STATISTIC`` column name for each combination of variable and statistic."""
    return [
        f"{column_name(variable)}_{statistic}"
        for variable in variables
        for statistic in statistics
    ]


# Stored tables pack each duration's statistics into one array column. These map each array to its element names.
DAILY_ARRAYS = {
    column_name(name): statistic_columns((name,), DURATION_STATISTICS)
    for name in DURATIONS
}
LOOKBACK_ARRAYS = {
    **DAILY_ARRAYS,
    "sleep": statistic_columns(("sleep",), SLEEP_STATISTICS),
}

_PANEL_SCORE_COLUMNS = statistic_columns(PANEL_SCORES, SCORE_STATISTICS)
_EVENT_COLUMNS = statistic_columns(EVENTS, ("count",))
_USAGE = [*statistic_columns(DURATIONS, DURATION_STATISTICS), *_EVENT_COLUMNS]

# The panel's statistic columns as stored, and with the arrays flattened into named columns.
PANEL_COLUMNS = [*_PANEL_SCORE_COLUMNS, *DAILY_ARRAYS, *_EVENT_COLUMNS]
PANEL_STATISTICS = [*_PANEL_SCORE_COLUMNS, *_USAGE]

DAILY_FEATURES = [*statistic_columns(SCORES, SCORE_STATISTICS), *_USAGE, *WEEKDAY_FLAGS]
LOOKBACK_FEATURES = [*WEEKDAY_FLAGS, *PANEL_STATISTICS, *LOOKBACK_ARRAYS["sleep"]]
