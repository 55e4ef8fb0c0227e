"""Ranking and classification metrics for each model on the validation searches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.labels import GRADES, PROBABILITIES
from panelrank.functions.numeric import arg_max
from panelrank.functions.sql import array, assign, literal, to_aliased_columns
from panelrank.operators.metrics import confusion_counts
from panelrank.operators.ranking import ndcg_per_group
from panelrank.plans.ranking.scores import (
    EXPECTED_GAIN,
    SEARCH_KEYS,
    VALIDATION_TABLES,
    WEIGHTED_RULES,
    Rule,
    as_column,
    fetch_per_model,
    labelled_scores,
    scored_models,
)
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import (
    Source,
    load_source,
    create_local_dataframe,
    read_tables,
)
from panelrank.sources.workspace import dropping_intermediates, new_scratch_path

_METRICS = ("ndcg", "tied_ndcg")


def leaderboard(
    scores: DataFrame, log: DataFrame, rules: Mapping[str, Rule] = WEIGHTED_RULES
) -> DataFrame:
    """Compute the mean standard and tie-averaged NDCG@5 per model and named ranking rule."""
    scores_by_rule = F.map_from_arrays(
        F.expr(array(map(literal, rules))), F.array(*map(as_column, rules.values()))
    )
    rule_scores = F.explode(scores_by_rule).alias("weighting", "score")
    scored = labelled_scores(scores, log).select("*", rule_scores)
    search_ndcg = ndcg_per_group(
        scored,
        [*SEARCH_KEYS, "weighting"],
        "prop_id",
        probe=scores.select("*", rule_scores),
    )
    agg_exprs = {
        "n_searches": "count(*)",
        **{metric: f"avg({metric})" for metric in _METRICS},
    }
    return search_ndcg.groupBy("model_name", "weighting").agg(
        *to_aliased_columns(agg_exprs)
    )


@dropping_intermediates()
def run_leaderboard(
    spark: SparkSession,
    scores: Source,
    log: Source,
    output_dir: str,
    rules: Mapping[str, Rule] = WEIGHTED_RULES,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Evaluate the validation ranking of `models` (default: all) under each rule and append to the score log."""
    scores = load_source(spark, scores)
    if models is not None:
        scores = scores.filter(F.col("model_name").isin(scored_models(scores, models)))
    leaderboard_df = leaderboard(scores, load_source(spark, log), rules)
    rows = sorted(fetch_per_model(leaderboard_df, len(rules)))
    append_scores(
        spark,
        output_dir,
        [
            (row.weighting, row.model_name, {m: row[m] for m in _METRICS})
            for row in rows
        ],
    )
    return create_local_dataframe(spark, rows, leaderboard_df.schema)


def ranking_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's validation NDCG@5 under the default and tuned weights."""
    return run_leaderboard(
        spark,
        *read_tables(spark, data_dir, *VALIDATION_TABLES),
        new_scratch_path(spark, "ranking"),
    )


def ranking_ndcg_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five properties and NDCG@5 per model and validation search."""
    scores, log = read_tables(spark, data_dir, *VALIDATION_TABLES)
    scored = assign(labelled_scores(scores, log), {"score": EXPECTED_GAIN})
    search_ndcg = ndcg_per_group(scored, SEARCH_KEYS, "prop_id", probe=scores)
    return search_ndcg.drop("tied_ndcg").withColumnRenamed("top_items", "top_props")


def ranking_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix and accuracy, using the most probable class as the prediction."""
    non_null = labelled_scores(
        *read_tables(spark, data_dir, *VALIDATION_TABLES)
    ).dropna(subset=list(PROBABILITIES))
    predictions = assign(
        non_null, {"predicted_label": arg_max(dict(zip(GRADES, PROBABILITIES)))}
    )
    return confusion_counts(predictions, ["model_name"], GRADES)
