"""Feature engineering for search results: cleaned measures, date parts, holidays and price history."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.dates import (
    add_days,
    date_coverage_flags,
    date_parts,
    weekday_counts,
)
from panelrank.functions.labels import GRADED
from panelrank.functions.numeric import relative_change
from panelrank.functions.sql import array, assign
from panelrank.operators.buckets import BucketedTable
from panelrank.operators.expanding import (
    IS_NEW,
    with_approximate_quartiles,
    with_expanding_statistics,
)
from panelrank.plans.search import columns
from panelrank.plans.search.cleaning import CleaningState
from panelrank.plans.search.columns import KEYS, PRICE_COLUMNS
from panelrank.plans.search.holidays import collect_holiday_dates
from panelrank.plans.search.results import deduplicate_results
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.delimited import SEARCH_TEST_CSV, SEARCH_TRAIN_CSV
from panelrank.sources.logs import load_log
from panelrank.sources.tables import (
    Source,
    load_source,
    read_table,
    read_tables,
    write_table,
)
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

# Only these log columns are read. The others are mostly null or would cause target leakage.
INPUT_COLUMNS = ("date_time", *columns.SEGMENT_COLUMNS, *columns.MEASURE_COLUMNS)


def with_stay_features(
    results: DataFrame, holidays: Mapping[str, Sequence[date]]
) -> DataFrame:
    """Add search, check-in and check-out date parts, plus weekday counts and holiday flags for the stay."""
    checkin_expr = add_days("date_time", "srch_booking_window")
    stay_exprs = {
        "srchdate": "date(date_time)",
        "checkin": f"date({checkin_expr})",
        "checkout": f"date({add_days(checkin_expr, 'srch_length_of_stay')})",
        "n_dates": "floor(srch_length_of_stay) + 1",
    }
    feature_exprs = {
        **date_parts("srchdate"),
        "srchdate_hour": "hour(date_time)",
        "checkin_parts": array(date_parts("checkin").values()),
        "checkout_parts": array(date_parts("checkout").values()),
        "weekday_counts": weekday_counts("checkin", "n_dates"),
        "holiday_flags": date_coverage_flags(
            "checkin",
            "n_dates",
            [holidays.get(name, ()) for name in columns.HOLIDAY_NAMES],
        ),
    }
    return assign(assign(results, stay_exprs), feature_exprs).drop(*stay_exprs)


def with_price_history(
    results: DataFrame, history: BucketedTable | None = None, drop_copies: bool = True
) -> DataFrame:
    """Compare each price with the property's expanding-window price statistics, ordered by time and search ID.

    Stored prices in `history` are included in the window and sort first when timestamps tie.
    """
    order_by = ["date_time", IS_NEW, "srch_id"]
    enriched = with_expanding_statistics(
        results, ["prop_id"], order_by, "price_usd", "price", drop_copies, history
    )
    change_exprs = {
        f"diff_{baseline}": relative_change("price_usd", baseline)
        for baseline in columns.PRICE_LEVELS
    }
    return assign(enriched, change_exprs)


def train_features(
    results: DataFrame, state: CleaningState, calendar: DataFrame
) -> DataFrame:
    """Build the training feature table from deduplicated, labelled results."""
    enriched = with_price_history(state.apply(results), drop_copies=False)
    return with_stay_features(enriched, collect_holiday_dates(calendar)).selectExpr(
        *KEYS, *columns.FEATURE_COLUMNS, "label"
    )


def build_unlabelled_features(
    log: DataFrame,
    state: CleaningState,
    calendar: DataFrame,
    price_history: BucketedTable,
) -> DataFrame:
    """Build features for a log's distinct results, seeding the price history with the training prices."""
    enriched = with_price_history(state.apply(log), price_history)
    return with_stay_features(enriched, collect_holiday_dates(calendar)).selectExpr(
        *KEYS, *columns.FEATURE_COLUMNS
    )


def fit_feature_state(
    spark: SparkSession, log: Source, state_dir: str
) -> tuple[DataFrame, CleaningState]:
    """Save a labelled log's cleaning statistics and clipped price history; return its distinct results and state."""
    required_columns = [*KEYS, *INPUT_COLUMNS, "click_bool", "booking_bool"]
    results = materialize(
        deduplicate_results(
            load_log(spark, log, SEARCH_TRAIN_CSV, required_columns),
            INPUT_COLUMNS,
            GRADED,
        )
    )
    return results, CleaningState.fit(results, state_dir, with_prices=True)


@dropping_intermediates()
def run_train_features(
    spark: SparkSession, log: Source, calendar: Source, state_dir: str, output_dir: str
) -> DataFrame:
    """Fit and save the feature state from a labelled log (table or CSV files), then write ``train_features``."""
    results, state = fit_feature_state(spark, log, state_dir)
    features = train_features(results, state, load_source(spark, calendar))
    return write_table(features, files.join_path(output_dir, "train_features"))


@dropping_intermediates()
def run_test_features(
    spark: SparkSession,
    log: Source,
    calendar: Source,
    state_dir: str,
    output_dir: str,
    kept: Sequence[str] = tuple(columns.FEATURE_COLUMNS),
) -> DataFrame:
    """Write ``test_features`` for an unlabelled log, using the saved training state without modifying it.

    The output contains the key columns and the feature columns listed in `kept`.
    """
    state = CleaningState.load(spark, state_dir)
    results = load_log(spark, log, SEARCH_TEST_CSV, [*KEYS, *INPUT_COLUMNS])
    features = build_unlabelled_features(
        results, state, load_source(spark, calendar), state.price_history()
    )
    return write_table(
        features.select(*KEYS, *kept), files.join_path(output_dir, "test_features")
    )


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[str],
    kept: Sequence[str] = tuple(columns.FEATURE_COLUMNS),
) -> list[DataFrame]:
    """Fit the state once, then build the `kept` features concurrently for each source ('train' or 'test')."""
    scratch_dir = new_scratch_path(spark, "search")
    calendar = read_table(spark, data_dir, "holiday_calendar")
    results, state = fit_feature_state(
        spark, read_table(spark, data_dir, "search_train"), scratch_dir
    )
    builders = {
        "train": lambda: materialize(
            train_features(results, state, calendar).select(*KEYS, *kept, "label")
        ),
        "test": lambda: run_test_features(
            spark,
            read_table(spark, data_dir, "search_test"),
            calendar,
            scratch_dir,
            scratch_dir,
            kept,
        ),
    }
    return run_concurrently(spark, *[builders[source] for source in sources])


def search_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for the labelled searches."""
    log, calendar = read_tables(spark, data_dir, "search_train", "holiday_calendar")
    return run_train_features(
        spark,
        log,
        calendar,
        new_scratch_path(spark, "state"),
        new_scratch_path(spark, "search"),
    )


def search_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the unlabelled searches from the saved training state."""
    return build_feature_tables(spark, data_dir, ["test"])[0]


def property_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw price with the property's previous price and running min, max, mean and exact quartiles."""
    return with_price_history(
        read_table(spark, data_dir, "search_train").select(*PRICE_COLUMNS)
    )


def approx_running_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate running price quartiles within 1% rank error from a summary of each property's history."""
    prices = read_table(spark, data_dir, "search_train").select(*PRICE_COLUMNS)
    order_by = ["date_time", "srch_id"]
    enriched = with_approximate_quartiles(
        prices.distinct(), ["prop_id"], order_by, "price_usd", "price", probe=prices
    )
    return assign(
        enriched.drop("date_time"),
        {"diff_median_price": relative_change("price_usd", "median_price")},
    )
