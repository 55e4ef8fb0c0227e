"""Imputation and outlier clipping for search results, using statistics fitted once on the labelled log."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators import imputation
from panelrank.operators.buckets import BucketedTable, read_bucketed, write_bucketed
from panelrank.operators.imputation import ClipBounds
from panelrank.operators.joins import union_with_source
from panelrank.operators.skew import materialize_if_needed
from panelrank.plans.search.columns import (
    CLIPPED_COLUMNS,
    COUNTRY_PAIR,
    KEYS,
    PRICE_COLUMNS,
)
from panelrank.plans.search.results import deduplicate_results
from panelrank.session import run_concurrently
from panelrank.sources import files
from panelrank.sources.tables import (
    Source,
    load_source,
    read_table,
    write_csv,
    write_parquet,
)
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)

DISTANCE = "orig_destination_distance"
LOCATION_SCORE = "prop_location_score2"
COUNTRY = "prop_country_id"

# A property without a location score is assumed to be poorly located relative to others in its country.
LOCATION_QUANTILE = 0.25

# The columns that the statistics are fitted on.
FITTED_COLUMNS = (*COUNTRY_PAIR, DISTANCE, LOCATION_SCORE, *CLIPPED_COLUMNS)

FITTING_JOB = "the training feature job or the cleaning fit"

_FIT_PREFIX = "fit-"


@dataclass(frozen=True)
class CleaningState:
    """Cleaning statistics fitted on the labelled log. The fallbacks apply to keys missing from the lookup tables.

    Each fit is written to a new `folder` and committed by a completion marker, so an interrupted fit leaves the
    previous version active and readers never see a mix of versions.
    """

    folder: str
    pair_medians: DataFrame
    country_quartiles: DataFrame
    fallback_distance: float | None
    fallback_location_score: float | None
    clip_bounds: ClipBounds

    @classmethod
    def fit(
        cls, results: DataFrame, state_dir: str, with_prices: bool = False
    ) -> "CleaningState":
        """Fit on deduplicated results and save the state. If `with_prices`, also save the clipped price history."""
        spark = results.sparkSession
        version = (
            max(files.list_numeric_suffixes(spark, state_dir, _FIT_PREFIX), default=-1)
            + 1
        )
        folder = files.join_path(state_dir, f"{_FIT_PREFIX}{version}")

        def write_lookup(
            name: str, table: DataFrame, fallback_fn: Callable
        ) -> tuple[DataFrame, float | None]:
            lookup = write_parquet(table, files.join_path(folder, name))
            return lookup, fallback_fn(lookup).first().fill

        def fit_bounds() -> ClipBounds:
            bounds = imputation.fit_clip_bounds(results, CLIPPED_COLUMNS)
            if with_prices:
                prices = imputation.clip_columns(results, bounds).select(*PRICE_COLUMNS)
                write_bucketed(
                    prices,
                    files.join_path(folder, "price_history"),
                    ["prop_id"],
                    ["date_time", "srch_id"],
                )
            return bounds

        (pair_medians, fallback_distance), (quartiles, fallback_score), bounds = (
            run_concurrently(
                spark,
                lambda: write_lookup(
                    "pair_medians",
                    _fit_distance_medians(results),
                    imputation.median_fill,
                ),
                lambda: write_lookup(
                    "country_quartiles",
                    _fit_location_quartiles(results),
                    imputation.mean_fill,
                ),
                fit_bounds,
            )
        )
        constants = {
            "fallback_distance": fallback_distance,
            "fallback_location_score": fallback_score,
            "clip_bounds": bounds,
        }
        files.write_json(spark, files.join_path(folder, "constants.json"), constants)
        files.mark_complete(spark, folder)
        return cls(folder, pair_medians, quartiles, **constants)

    @classmethod
    def load(cls, spark: SparkSession, state_dir: str) -> "CleaningState":
        """Load the latest completed fit, or raise `MissingStateError` naming the job to run first."""
        versions = reversed(files.list_numeric_suffixes(spark, state_dir, _FIT_PREFIX))
        folders = (
            files.join_path(state_dir, f"{_FIT_PREFIX}{version}")
            for version in versions
        )
        folder = next(
            (folder for folder in folders if files.is_complete(spark, folder)), None
        )
        if folder is None:
            raise files.MissingStateError(
                f"{state_dir} holds no fitted statistics. Run {FITTING_JOB} first."
            )
        tables = [
            spark.read.parquet(files.join_path(folder, name))
            for name in ("pair_medians", "country_quartiles")
        ]
        return cls(
            folder,
            *tables,
            **files.read_json(spark, files.join_path(folder, "constants.json")),
        )

    def price_history(self) -> BucketedTable:
        """Return the clipped prices of the log that this state was fitted on, bucketed by property."""
        history = read_bucketed(
            self.pair_medians.sparkSession,
            files.join_path(self.folder, "price_history"),
        )
        if history is None:
            raise files.MissingStateError(
                f"{self.folder} holds no price history. Run the training feature job first."
            )
        return history

    def apply(self, results: DataFrame) -> DataFrame:
        """Impute review scores, location scores and distances, and clip price, length of stay and booking window."""
        imputed = results.fillna({"prop_review_score": 0.0})
        imputed = imputation.fill_by_key(
            imputed, DISTANCE, self.pair_medians, COUNTRY_PAIR, self.fallback_distance
        )
        imputed = imputation.fill_by_key(
            imputed,
            LOCATION_SCORE,
            self.country_quartiles,
            [COUNTRY],
            self.fallback_location_score,
        )
        return imputation.clip_columns(imputed, self.clip_bounds)


@dropping_intermediates()
def run_cleaning_fit(spark: SparkSession, log: Source, state_dir: str) -> CleaningState:
    """Fit and save the statistics used to impute and clip search results."""
    return CleaningState.fit(
        materialize_if_needed(
            deduplicate_results(load_source(spark, log), FITTED_COLUMNS)
        ),
        state_dir,
    )


@dropping_intermediates()
def run_pair_distances(spark: SparkSession, log: Source, output_dir: str) -> DataFrame:
    """Write ``country_pair_distances``, the symmetric CSV table of median distances between countries."""
    pair_medians = materialize(
        _fit_distance_medians(
            deduplicate_results(load_source(spark, log), [*COUNTRY_PAIR, DISTANCE])
        )
    )
    table = pair_medians.withColumn(
        "fallback", imputation.median_fill(pair_medians).scalar()
    )
    renamed = table.toDF(
        "country_a", "country_b", "n_distances", "median_distance", "fallback_distance"
    )
    return write_csv(renamed, files.join_path(output_dir, "country_pair_distances"))


@dropping_intermediates()
def run_location_quartiles(
    spark: SparkSession, log: Source, output_dir: str
) -> DataFrame:
    """Write ``country_location_quartiles``, the CSV table of per-country fill values for missing location scores."""
    results = materialize_if_needed(
        deduplicate_results(load_source(spark, log), [COUNTRY, LOCATION_SCORE])
    )
    null_counts = results.groupBy(COUNTRY).agg(
        F.expr(f"count_if({LOCATION_SCORE} IS NULL) AS n_missing")
    )
    country_stats = materialize(
        null_counts.join(_fit_location_quartiles(results), COUNTRY, "left")
    )
    table = country_stats.withColumn(
        "fallback", imputation.mean_fill(country_stats).scalar()
    ).selectExpr(
        COUNTRY,
        "coalesce(n_values, 0) AS n_scores",
        "n_missing",
        "fill AS lower_quartile",
        "coalesce(fill, fallback) AS fill_value",
    )
    return write_csv(table, files.join_path(output_dir, "country_location_quartiles"))


def _fit_distance_medians(results: DataFrame) -> DataFrame:
    return imputation.fit_pair_medians(results, *COUNTRY_PAIR, DISTANCE)


def _fit_location_quartiles(results: DataFrame) -> DataFrame:
    return imputation.fit_group_quantile(
        results, COUNTRY, LOCATION_SCORE, LOCATION_QUANTILE
    )


def country_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the median distances between countries."""
    return run_pair_distances(
        spark,
        read_table(spark, data_dir, "search_train"),
        new_scratch_path(spark, "search"),
    )


def country_location_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the lower quartile of ``prop_location_score2`` for each country."""
    return run_location_quartiles(
        spark,
        read_table(spark, data_dir, "search_train"),
        new_scratch_path(spark, "search"),
    )


def search_clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices, lengths of stay and booking windows in both logs that are outside the training clip bounds."""
    logs = {
        source: read_table(spark, data_dir, f"search_{source}")
        for source in ("train", "test")
    }
    bounds = imputation.fit_clip_bounds(
        deduplicate_results(logs["train"], CLIPPED_COLUMNS), CLIPPED_COLUMNS
    )
    return imputation.find_clipped_values(
        union_with_source(logs, "source_name"), ["source_name", *KEYS], bounds
    ).distinct()
