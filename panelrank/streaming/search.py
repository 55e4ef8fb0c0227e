"""Streaming jobs for cleaned search results, property prices and top-k rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.numeric import relative_change
from panelrank.functions.sql import to_aliased_columns
from panelrank.operators.ordering import top_rows
from panelrank.operators.ranking import best_first
from panelrank.plans.ranking.scores import EXPECTED_GAIN, SEARCH_KEYS
from panelrank.plans.search.cleaning import (
    DISTANCE,
    LOCATION_SCORE,
    CleaningState,
    run_cleaning_fit,
)
from panelrank.plans.search.columns import (
    CLIPPED_COLUMNS,
    COUNTRY_PAIR,
    KEYS,
    PRICE_COLUMNS,
)
from panelrank.sources import files
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.tables import read_table
from panelrank.sources.workspace import new_scratch_path
from panelrank.streaming.runner import (
    deduplicate_stream,
    replayed,
    run_stream,
    upsert_stream,
)

TOP_RESULTS = 5

CLEANED_COLUMNS = (
    *KEYS,
    "prop_review_score",
    LOCATION_SCORE,
    DISTANCE,
    *CLIPPED_COLUMNS,
)

_PRICES_SCHEMA = (
    "prop_id long, count_price long, min_price double, max_price double, mean_price double, squares double, "
    "newest array<struct<date_time timestamp_ntz, srch_id long, price_usd double>>"
)
_TOP_SCHEMA = "model_name string, srch_id long, results array<struct<result_rank int, prop_id long, score double>>"


def maintain_cleaned_results(
    results: DataFrame, state_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Impute and clip results using the statistics in `state_dir`, then deduplicate and append them to ``cleaned``."""
    spark = results.sparkSession
    path = files.join_path(output_dir, "cleaned")
    cleaned_df = deduplicate_stream(
        CleaningState.load(spark, state_dir).apply(results).select(*CLEANED_COLUMNS),
        KEYS,
    )
    run_stream(
        spark,
        cleaned_df.writeStream.format("parquet").option("path", path),
        output_dir,
        interval,
    )
    return spark.read.schema(cleaned_df.schema).parquet(path)


def maintain_property_prices(
    results: DataFrame, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Maintain ``property_prices`` and return each property's latest price and price statistics.

    Each property's row stores mergeable moments and its two latest prices, so its size is bounded.
    """
    table = KeyedTable(
        results.sparkSession,
        files.join_path(output_dir, "property_prices"),
        ["prop_id"],
        _PRICES_SCHEMA,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> DataFrame:
        new_summaries = _price_summaries(batch_df)
        # At most two summaries are merged per property, so min and max suffice for the between-group sum of squares.
        between_group_ss = "pow(max(mean_price) - min(mean_price), 2) * min(count_price) * max(count_price) / sum(count_price)"
        agg_exprs = {
            "count_price": "sum(count_price)",
            "min_price": "min(min_price)",
            "max_price": "max(max_price)",
            "mean_price": "sum(mean_price * count_price) / sum(count_price)",
            "squares": f"if(min(min_price) = max(max_price), 0D, sum(squares) + {between_group_ss})",
            "newest": "slice(sort_array(flatten(collect_list(newest)), false), 1, 2)",
        }
        return (
            table.read(version, only=batch_df)
            .unionByName(new_summaries)
            .groupBy("prop_id")
            .agg(*to_aliased_columns(agg_exprs))
        )

    prices = deduplicate_stream(results.select(*PRICE_COLUMNS), KEYS)
    latest_price = "newest[0].price_usd"
    previous_price = "element_at(newest, -1).price_usd"
    return upsert_stream(prices, table, output_dir, interval, merge_batch).selectExpr(
        "prop_id",
        "newest[0].date_time AS latest_at",
        f"{latest_price} AS latest_price",
        f"{previous_price} AS previous_price",
        f"{relative_change(latest_price, previous_price)} AS price_change",
        "count_price",
        "min_price",
        "max_price",
        "mean_price",
        "sqrt(squares / greatest(count_price - 1, 1)) AS std_price",
    )


def maintain_top_results(
    scores: DataFrame,
    output_dir: str,
    interval: str | None = None,
    k: int = TOP_RESULTS,
) -> DataFrame:
    """Maintain ``top_results`` and return the top `k` properties per model and search.

    The stored top-k lists are the only state needed, because a duplicate of an evicted row cannot re-enter them.
    """
    table = KeyedTable(
        scores.sparkSession,
        files.join_path(output_dir, "top_results"),
        SEARCH_KEYS,
        _TOP_SCHEMA,
    )

    def merge_batch(batch_df: DataFrame, version: int) -> DataFrame:
        existing_df = (
            table.read(version, only=batch_df)
            .selectExpr(*SEARCH_KEYS, "inline(results)")
            .drop("result_rank")
        )
        top_k_df = top_rows(
            existing_df.unionByName(batch_df).distinct(),
            SEARCH_KEYS,
            best_first("score", "prop_id"),
            k,
            "result_rank",
        )
        return top_k_df.groupBy(*SEARCH_KEYS).agg(
            F.expr("collect_list(struct(result_rank, prop_id, score)) AS results")
        )

    scored_df = scores.selectExpr(
        *SEARCH_KEYS, "prop_id", f"{EXPECTED_GAIN} AS score"
    ).filter("score IS NOT NULL")
    return upsert_stream(
        scored_df, table, output_dir, interval, merge_batch
    ).selectExpr(*SEARCH_KEYS, "inline(results)")


def _price_summaries(prices: DataFrame) -> DataFrame:
    agg_exprs = {
        "count_price": "count(*)",
        "min_price": "min(price_usd)",
        "max_price": "max(price_usd)",
        "mean_price": "avg(price_usd)",
        "squares": "var_pop(price_usd) * count(*)",
    }
    latest_two_df = top_rows(
        prices, ["prop_id"], [F.desc("date_time"), F.desc("srch_id")], 2, "age"
    )
    latest_prices = latest_two_df.groupBy("prop_id").agg(
        F.expr("collect_list(struct(date_time, srch_id, price_usd)) AS newest")
    )
    return (
        prices.groupBy("prop_id")
        .agg(*to_aliased_columns(agg_exprs))
        .join(latest_prices, "prop_id")
    )


def stream_search_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the unlabelled results as a stream and clean them using statistics fitted on the labelled log."""
    state_dir = new_scratch_path(spark, "state")
    run_cleaning_fit(spark, read_table(spark, data_dir, "search_train"), state_dir)
    with replayed(
        spark, data_dir, "search_test", [*CLEANED_COLUMNS, *COUNTRY_PAIR]
    ) as results:
        return maintain_cleaned_results(
            results, state_dir, new_scratch_path(spark, "stream")
        )


def stream_property_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the labelled search log as a stream and return the final price statistics per property."""
    with replayed(spark, data_dir, "search_train", PRICE_COLUMNS) as results:
        return maintain_property_prices(results, new_scratch_path(spark, "stream"))


def stream_top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the test scores as a stream and return the top five properties per model and search."""
    with replayed(spark, data_dir, "test_scores") as scores:
        return maintain_top_results(scores, new_scratch_path(spark, "stream"))
