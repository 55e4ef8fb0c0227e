"""Exploratory reports on the labelled search log: data profiles and click and booking patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.dates import add_days
from panelrank.functions.labels import GRADED, ORDINAL, STRICT
from panelrank.functions.sql import assign, to_aliased_columns
from panelrank.operators import profiling
from panelrank.operators.cleaning import first_non_null_values
from panelrank.operators.correlation import correlation_matrix
from panelrank.operators.imputation import clip_columns, fit_clip_bounds
from panelrank.operators.ordering import with_running_totals
from panelrank.operators.quantiles import box_statistics
from panelrank.operators.reshape import restore_column_names, stack_columns
from panelrank.plans.search.columns import (
    COUNTRY_PAIR,
    HOME_COUNTRY,
    ID_COLUMNS,
    SEGMENT_COLUMNS,
)
from panelrank.plans.search.results import deduplicate_results
from panelrank.sources import schemas
from panelrank.sources.tables import read_table

NUMERIC_COLUMNS = [name for name in schemas.SEARCH_TRAIN.names if name != "date_time"]
CORRELATED_COLUMNS = [
    name
    for name in NUMERIC_COLUMNS
    if name not in (*ID_COLUMNS, *schemas.COMPETITOR_COLUMNS)
]
PARTY_COLUMNS = (
    "srch_room_count",
    "srch_adults_count",
    "srch_children_count",
    "srch_length_of_stay",
)
RATING_COLUMNS = ("prop_review_score", "prop_starrating")
BOX_PLOT_COLUMNS = (
    "list_position",
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "visitor_hist_starrating",
)
COMPARED_COLUMNS = (
    "prop_starrating",
    "prop_review_score",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "promotion_flag",
    "random_bool",
)
PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
MAX_TYPICAL_STAY_NIGHTS = 14


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_train")


def compute_seasonality(log: DataFrame, home_country: int = HOME_COUNTRY) -> DataFrame:
    """Compute the share of searches by check-in week and by hour, also splitting hours by home and foreign visitors."""
    booking_window_col = "srch_booking_window"
    clipped = clip_columns(
        log,
        fit_clip_bounds(
            deduplicate_results(log, [booking_window_col]), [booking_window_col]
        ),
    )
    searches = clipped.selectExpr(
        "srch_id",
        f"weekofyear({add_days('date_time', booking_window_col)}) AS week",
        "hour(date_time) AS hour",
        f"if(visitor_location_country_id = {home_country}, 'hour_home', 'hour_abroad') AS origin",
    ).distinct()
    unpivoted = searches.selectExpr(
        "srch_id",
        "stack(3, 'checkin_week', week, 'hour_all', hour, origin, hour) AS (view_name, bucket_no)",
    )
    counts = unpivoted.groupingSets(
        [["view_name", "bucket_no"], ["view_name"]], "view_name", "bucket_no"
    ).agg(F.expr("count(DISTINCT srch_id) AS n_searches"))
    shares = counts.selectExpr(
        "*",
        "n_searches / max(n_searches) OVER (PARTITION BY view_name) AS search_share",
    )
    return shares.filter("bucket_no IS NOT NULL")


def search_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of searches by check-in week and search hour."""
    return compute_seasonality(_log(spark, data_dir))


def search_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics for every column."""
    return profiling.profile_columns(_log(spark, data_dir))


def approx_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column using sketches, for logs too large for exact value counts."""
    return profiling.sketch_columns(
        _log(spark, data_dir), NUMERIC_COLUMNS, PROFILE_QUANTILES
    )


def search_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites, visitor countries, property countries and destinations by their share of searches."""
    return profiling.distinct_shares(
        _log(spark, data_dir), "srch_id", SEGMENT_COLUMNS
    ).selectExpr(
        "column_name AS dimension_name",
        "value AS segment_id",
        "n_units AS n_searches",
        "share AS search_share",
        "place AS segment_rank",
    )


def approx_segment_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct searches per segment with HyperLogLog sketches to avoid shuffling search IDs."""
    log = _log(spark, data_dir)
    count_expr = profiling.approx_distinct("srch_id")
    unpivoted = stack_columns(log, SEGMENT_COLUMNS, ["srch_id"]).withColumnRenamed(
        "value", "segment_id"
    )
    counts = unpivoted.groupBy("column_no", "segment_id").agg(
        *to_aliased_columns({"n_rows": "count(*)", "n_searches": count_expr})
    )
    totals = counts.withColumn("total_searches", log.agg(F.expr(count_expr)).scalar())
    return restore_column_names(
        assign(totals, {"search_share": "n_searches / total_searches"}),
        SEGMENT_COLUMNS,
        "dimension_name",
    )


def search_party_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distributions of requested rooms, adults, children and nights (up to two weeks)."""
    typical_stay_expr = f"if(srch_length_of_stay <= {MAX_TYPICAL_STAY_NIGHTS}, srch_length_of_stay, NULL)"
    return profiling.value_shares(
        assign(_log(spark, data_dir), {"srch_length_of_stay": typical_stay_expr}),
        PARTY_COLUMNS,
    )


def search_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, label variants and promotion rates per outcome, flagging bookings without a click."""
    aggregations = {"n_rows": "count(*)", "promoted": "sum(promotion_flag)"}
    log = _log(spark, data_dir)
    outcomes = log.groupBy("click_bool", "booking_bool").agg(
        *to_aliased_columns(aggregations)
    )
    return outcomes.withColumn("total", log.groupBy().count().scalar()).selectExpr(
        "click_bool",
        "booking_bool",
        "n_rows",
        "n_rows / total AS row_share",
        f"{GRADED.of()} AS label",
        f"{ORDINAL.of()} AS ordinal_label",
        f"{STRICT.of()} AS strict_label",
        "booking_bool = 1 AND click_bool != 1 AS is_violation",
        "promoted / n_rows AS promotion_rate",
        *[
            f"sum(promoted) OVER (PARTITION BY {flag}_bool) / sum(n_rows) OVER (PARTITION BY {flag}_bool) "
            f"AS promotion_rate_by_{flag}"
            for flag in ("click", "booking")
        ],
    )


def search_class_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of `COMPARED_COLUMNS` for ignored, clicked and booked results."""
    class_filters = {
        "ignored_mean": "label = 0",
        "clicked_mean": "label = 1",
        "booked_mean": "label = 5",
    }
    return profiling.class_means(
        assign(_log(spark, data_dir), {"label": GRADED.of()}),
        COMPARED_COLUMNS,
        class_filters,
    )


def search_position_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and booking shares by list position, separately for ranked and randomly ordered lists."""
    aggregations = {
        "n_rows": "count(*)",
        "n_clicks": "sum(click_bool)",
        "n_bookings": "sum(booking_bool)",
    }
    positions = (
        _log(spark, data_dir)
        .groupBy("random_bool", "list_position")
        .agg(*to_aliased_columns(aggregations))
    )
    totals = {"all_clicks": "n_clicks", "all_bookings": "n_bookings"}
    shares = {
        "click_share": "try_divide(n_clicks, all_clicks)",
        "booking_share": "try_divide(n_bookings, all_bookings)",
    }
    return assign(
        with_running_totals(positions, ["random_bool"], ["list_position"], {}, totals),
        shares,
    ).drop(*totals)


def search_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per label for position, stars, reviews, location and visitor history."""
    unpivoted = stack_columns(
        _log(spark, data_dir), BOX_PLOT_COLUMNS, [f"{GRADED.of()} AS label"]
    )
    return restore_column_names(
        box_statistics(unpivoted, ["column_no", "label"], "value"), BOX_PLOT_COLUMNS
    )


def search_position_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of list position by review score and star rating, for site-ranked lists only."""
    unpivoted = stack_columns(
        _log(spark, data_dir).filter("random_bool = 0"),
        RATING_COLUMNS,
        ["list_position"],
    )
    box_stats = box_statistics(
        unpivoted.withColumnRenamed("value", "rating"),
        ["column_no", "rating"],
        "list_position",
    )
    return restore_column_names(box_stats, RATING_COLUMNS)


def search_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the measures, flags and outcomes."""
    return correlation_matrix(_log(spark, data_dir), CORRELATED_COLUMNS)


def search_id_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cardinalities of the six ID columns, for sizing their encodings."""
    return profiling.id_cardinalities(_log(spark, data_dir), ID_COLUMNS)


def property_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of properties whose review score is always null or zero."""
    properties = (
        _log(spark, data_dir)
        .groupBy("prop_id")
        .agg(F.expr("max(coalesce(prop_review_score, 0)) AS best"))
    )
    counts = properties.agg(
        *to_aliased_columns(
            {"n_properties": "count(*)", "n_unreviewed": "count_if(best = 0)"}
        )
    )
    return assign(
        counts, {"unreviewed_percent": "try_divide(100D * n_unreviewed, n_properties)"}
    )


def domestic_distance_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distance variation in each country's domestic searches, where constant imputation would be inaccurate."""
    distance_col = "orig_destination_distance"
    searches = first_non_null_values(
        _log(spark, data_dir), ["srch_id"], "prop_id", [*COUNTRY_PAIR, distance_col]
    )
    country_stats = profiling.variation(
        searches.filter(" = ".join(COUNTRY_PAIR)), ["prop_country_id"], distance_col
    )
    return country_stats.toDF(
        "country_id",
        "n_searches",
        "n_distances",
        "mean_distance",
        "std_distance",
        "variation",
    )
