"""Column definitions for the search log and the feature tables derived from it."""

from panelrank.functions.dates import DATE_PARTS, WEEKDAY_NAMES
from panelrank.operators.expanding import STATISTICS
from panelrank.sources import schemas

# A result is one property listed by one search. Rows with the same keys are duplicates.
KEYS = ("srch_id", "prop_id")

SEGMENT_COLUMNS = (
    "site_id",
    "visitor_location_country_id",
    "prop_country_id",
    "srch_destination_id",
)
ID_COLUMNS = tuple(name for name in schemas.SEARCH_TRAIN.names if name.endswith("_id"))
COUNTRY_PAIR = ("visitor_location_country_id", "prop_country_id")
HOME_COUNTRY = 219

# Excluded from the features because they are mostly null.
SPARSE_COLUMNS = (
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "srch_query_affinity_score",
    *schemas.COMPETITOR_COLUMNS,
)

# Measures available before a result is displayed, in log schema order.
MEASURE_COLUMNS = tuple(
    name
    for name in schemas.SEARCH_TEST.names
    if name not in (*ID_COLUMNS, *SPARSE_COLUMNS, "date_time")
)
CLIPPED_COLUMNS = ("price_usd", "srch_length_of_stay", "srch_booking_window")

# Holidays encoded in ``holiday_flags``, in array order.
HOLIDAY_NAMES = (
    "new_year",
    "civic",
    "founders",
    "remembrance",
    "summer",
    "workers",
    "autumn",
    "service",
    "harvest",
    "midwinter",
    "new_year_observed",
    "summer_observed",
    "service_observed",
    "midwinter_observed",
)

PRICE_COLUMNS = (*KEYS, "date_time", "price_usd")
PRICE_STATISTICS = tuple(f"{statistic}_price" for statistic in STATISTICS)
PRICE_LEVELS = tuple(
    name for name in PRICE_STATISTICS if name not in ("std_price", "count_price")
)

# Feature tables store each of these groups as a single array column.
FEATURE_ARRAYS = {
    "checkin_parts": [f"checkin_{part}" for part in DATE_PARTS],
    "checkout_parts": [f"checkout_{part}" for part in DATE_PARTS],
    "weekday_counts": list(WEEKDAY_NAMES),
    "holiday_flags": [f"holiday_{name}" for name in HOLIDAY_NAMES],
}

FEATURE_COLUMNS = [
    *SEGMENT_COLUMNS,
    *MEASURE_COLUMNS,
    *[f"srchdate_{part}" for part in (*DATE_PARTS, "hour")],
    *FEATURE_ARRAYS,
    *PRICE_STATISTICS,
    *[f"diff_{name}" for name in PRICE_LEVELS],
]

# All feature names, with array columns flattened into their elements.
FEATURES = [
    feature for name in FEATURE_COLUMNS for feature in FEATURE_ARRAYS.get(name, [name])
]

# The eight features that carry most of the signal; the lightweight classifiers use only these.
CORE_FEATURES = (
    "random_bool",
    "prop_location_score1",
    "prop_location_score2",
    "promotion_flag",
    "price_usd",
    "max_price",
    "diff_median_price",
    "diff_p25_price",
)
