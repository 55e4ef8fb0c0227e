"""Declared schemas of the input tables. Non-nullable fields must have a value in every row."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_NUMBER = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType = _NUMBER) -> StructField:
    return StructField(name, data_type, nullable=True)


MOOD_LOG = StructType(
    [
        _required("row_no", _ID),
        _required("person_id", _TEXT),
        _required("logged_at", _TIME),
        _required("variable_name", _TEXT),
        _optional("reading"),
    ]
)

COMPETITOR_COLUMNS = tuple(
    f"comp{number}_{measure}"
    for number in range(1, 9)
    for measure in ("rate", "inv", "rate_percent_diff")
)

SEARCH_TRAIN = StructType(
    [
        _required("srch_id", _ID),
        _required("date_time", _TIME),
        _required("site_id", _ID),
        _required("visitor_location_country_id", _ID),
        _optional("visitor_hist_starrating"),
        _optional("visitor_hist_adr_usd"),
        _required("prop_country_id", _ID),
        _required("prop_id", _ID),
        _required("prop_starrating", _INT),
        _optional("prop_review_score"),
        _required("prop_brand_bool", _INT),
        _required("prop_location_score1", _NUMBER),
        _optional("prop_location_score2"),
        _required("prop_log_historical_price", _NUMBER),
        _required("list_position", _INT),
        _required("price_usd", _NUMBER),
        _required("promotion_flag", _INT),
        _required("srch_destination_id", _ID),
        _required("srch_length_of_stay", _INT),
        _required("srch_booking_window", _INT),
        _required("srch_adults_count", _INT),
        _required("srch_children_count", _INT),
        _required("srch_room_count", _INT),
        _required("srch_saturday_night_bool", _INT),
        _optional("srch_query_affinity_score"),
        _optional("orig_destination_distance"),
        _required("random_bool", _INT),
        *[_optional(name) for name in COMPETITOR_COLUMNS],
        _required("click_bool", _INT),
        _optional("gross_bookings_usd"),
        _required("booking_bool", _INT),
    ]
)

# Columns that are known only after the search results have been shown.
OUTCOME_COLUMNS = ("list_position", "click_bool", "gross_bookings_usd", "booking_bool")

SEARCH_TEST = StructType(
    [field for field in SEARCH_TRAIN if field.name not in OUTCOME_COLUMNS]
)

SCORES = StructType(
    [
        _required("srch_id", _ID),
        _required("prop_id", _ID),
        _required("model_name", _TEXT),
        _optional("nothing_prob"),
        _optional("click_prob"),
        _optional("booking_prob"),
    ]
)

HOLIDAY_CALENDAR = StructType(
    [_required("holiday_date", DateType()), _required("holiday_name", _TEXT)]
)

RATING_LOG = StructType(
    [
        _required("user_id", _ID),
        _required("item_id", _ID),
        _required("rating", _NUMBER),
        _required("rated_at", _TIME),
    ]
)

RAW_LINES = StructType([_required("line_no", _ID), _optional("line_text", _TEXT)])

EMBEDDINGS = StructType(
    [
        _required("vec_id", _ID),
        _optional("embedding", ArrayType(FloatType())),
        _optional("label", _INT),
    ]
)

TABLES = {
    "mood_log": MOOD_LOG,
    "mood_csv_lines": RAW_LINES,
    "search_train": SEARCH_TRAIN,
    "search_test": SEARCH_TEST,
    "search_csv_lines": RAW_LINES,
    "val_scores": SCORES,
    "test_scores": SCORES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "rating_log": RATING_LOG,
    "ad_train_lines": RAW_LINES,
    "ad_test_lines": RAW_LINES,
    "embeddings": EMBEDDINGS,
}
