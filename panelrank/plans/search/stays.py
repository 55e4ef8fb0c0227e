"""Stay date ranges per search, and overlapping demand from other searches for the same destination."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.intervals import sum_overlapping
from panelrank.operators.skew import materialize_if_needed
from panelrank.sources import files
from panelrank.sources.tables import Source, load_source, read_tables, write_table
from panelrank.sources.workspace import dropping_intermediates

# Inclusive start and end dates of a stay, in days since the Unix epoch.
STAY_COLUMNS = ("checkin", "checkout")


def extract_stays(
    log_df: DataFrame, extra_aggs: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per search with its destination, unclipped `STAY_COLUMNS` and any `extra_aggs`.

    The destination and dates come from the search's row with the lowest ``prop_id``.
    """
    checkin = "bigint(unix_date(date(date_time))) + srch_booking_window"
    stay_exprs = {"srch_destination_id": "srch_destination_id", "checkin": checkin}
    stay_exprs["checkout"] = f"{checkin} + srch_length_of_stay"
    stay_aggs = {name: f"min_by({expr}, prop_id)" for name, expr in stay_exprs.items()}
    return log_df.groupBy("srch_id").agg(
        *to_aliased_columns(stay_aggs | dict(extra_aggs or {}))
    )


def stay_overlaps(test_log: DataFrame, train_log: DataFrame) -> DataFrame:
    """For each test search, aggregate the training searches with the same destination and an overlapping stay.

    ``n_searches`` counts the matches, ``n_booked`` counts those with a booking, and ``shared_dates`` sums the
    overlapping days. ``n_dates`` counts the days from check-in to check-out inclusive, or is 0 for a negative length.
    """
    train_stays = extract_stays(train_log, {"is_booked": "max(int(booking_bool = 1))"})
    measures = {"n_searches": "1", "n_booked": "is_booked"}
    demand = sum_overlapping(
        materialize_if_needed(extract_stays(test_log)),
        train_stays,
        ["srch_destination_id"],
        STAY_COLUMNS,
        measures,
        "shared_dates",
    )
    n_dates = "greatest(checkout - checkin + 1, 0) AS n_dates"
    return demand.selectExpr(
        "srch_id", "srch_destination_id", n_dates, *measures, "shared_dates"
    )


@dropping_intermediates()
def run_stay_overlaps(
    spark: SparkSession, test_log: Source, train_log: Source, output_dir: str
) -> DataFrame:
    """Write ``stay_overlaps``: counts of training searches and bookings that overlap each test search's stay."""
    demand = stay_overlaps(load_source(spark, test_log), load_source(spark, train_log))
    return write_table(demand, files.join_path(output_dir, "stay_overlaps"))


def search_stay_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the demand for each test search's destination during its stay."""
    return stay_overlaps(*read_tables(spark, data_dir, "search_test", "search_train"))
