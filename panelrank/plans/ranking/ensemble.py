"""Soft-voting ensembles of the top models, with the ensemble size selected by validation NDCG."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelrank.functions.labels import GRADED
from panelrank.functions.sql import array, assign, literal, to_aliased_columns
from panelrank.operators.ranking import ndcg_per_group, rank_results
from panelrank.plans.ranking.evaluation import leaderboard
from panelrank.plans.ranking.scores import (
    EXPECTED_GAIN,
    TEST_TABLES,
    VALIDATION_TABLES,
    WEIGHTED_RULES,
    fetch_per_model,
    scored_models,
)
from panelrank.plans.ranking.submission import submission_path, write_submission
from panelrank.plans.search.columns import KEYS
from panelrank.plans.search.results import deduplicate_results
from panelrank.sources.score_log import append_scores
from panelrank.sources.tables import Source, load_source, read_tables
from panelrank.sources.workspace import materialize, new_scratch_path

# Round mean NDCG before comparing so that floating-point summation order cannot break a tie.
DECIMALS = 9

_GROUP_KEYS = ["n_models", "srch_id"]


def rank_models(
    val_scores: DataFrame, train_log: DataFrame, test_scores: DataFrame
) -> list[str]:
    """Return the models with both validation and test scores, sorted by descending expected-gain NDCG@5, then name."""
    test_models = set(scored_models(test_scores))
    leaderboard_rows = fetch_per_model(
        leaderboard(val_scores, train_log, {"simple": WEIGHTED_RULES["simple"]})
    )
    sorted_models = sorted(
        (-round(row.ndcg, DECIMALS), row.model_name) for row in leaderboard_rows
    )
    return [name for _, name in sorted_models if name in test_models]


def ensemble_scores(
    results: DataFrame, scores: DataFrame, models: Sequence[str], how: str
) -> DataFrame:
    """Return one row per result and ``n_models``, with the mean expected gain of the first n `models` as ``score``.

    Missing model scores are excluded from the mean. The scores are shuffled once for all ensembles. `how` is the
    join type: 'left' keeps results that no model has scored, and 'inner' drops them.
    """
    model_rank_expr = (
        f"array_position({_model_names_expr(models)}, model_name) AS place"
    )
    model_gains = scores.selectExpr(
        *KEYS, model_rank_expr, f"{EXPECTED_GAIN} AS gain"
    ).filter("place > 0")
    vote_aggs = to_aliased_columns(
        {
            "votes": "sort_array(collect_set(if(gain IS NULL, NULL, struct(place, gain))))"
        }
    )
    exploded = _explode_ensemble_sizes(
        results.join(model_gains.groupBy(*KEYS).agg(*vote_aggs), list(KEYS), how),
        models,
    )
    ensemble_gains = assign(
        exploded, {"gains": "filter(votes, vote -> vote.place <= n_models).gain"}
    )
    mean_expr = (
        "try_divide(aggregate(gains, 0D, (total, gain) -> total + gain), size(gains))"
    )
    return ensemble_gains.selectExpr(
        "n_models", *results.columns, f"{mean_expr} AS score"
    )


def run_ensemble(
    spark: SparkSession,
    val_scores: Source,
    train_log: Source,
    test_scores: Source,
    test_log: Source,
    output_dir: str,
    run_name: str = "vote",
) -> DataFrame:
    """Log the validation NDCG@5 of each top-n ensemble and write the submission for the best one.

    On a tie, the smallest ensemble is marked ``chosen``. Its submission overwrites that of any earlier run with the
    same name. Returns every ensemble's ranking of the unlabelled results.
    """
    val_scores, train_log, test_scores, test_log = (
        load_source(spark, source)
        for source in (val_scores, train_log, test_scores, test_log)
    )
    models = rank_models(val_scores, train_log, test_scores)
    labelled = ensemble_scores(
        deduplicate_results(train_log, label=GRADED), val_scores, models, "inner"
    )
    search_ndcg = ndcg_per_group(
        labelled,
        _GROUP_KEYS,
        "prop_id",
        probe=_explode_ensemble_sizes(train_log, models),
    )
    ndcgs = [
        mean
        for _, mean in sorted(search_ndcg.groupBy("n_models").avg("ndcg").collect())
    ]
    best_size = 1 + max(
        range(len(ndcgs)), key=lambda i: round(ndcgs[i], DECIMALS), default=0
    )
    log_entries = [
        (run_name, f"best_{size}_models", {"ndcg": ndcg})
        for size, ndcg in enumerate(ndcgs, 1)
    ]
    append_scores(spark, output_dir, log_entries)

    scored = ensemble_scores(deduplicate_results(test_log), test_scores, models, "left")
    ranked = materialize(
        rank_results(
            scored,
            _GROUP_KEYS,
            "prop_id",
            probe=_explode_ensemble_sizes(test_log, models),
        )
    )
    write_submission(
        ranked.filter(f"n_models = {best_size}"),
        submission_path(output_dir, "ensemble", run_name),
    )
    return ranked.selectExpr(
        "n_models",
        *KEYS,
        f"slice({_model_names_expr(models)}, 1, n_models) AS model_names",
        "score",
        "result_rank",
        f"double({array(map(literal, ndcgs))}[n_models - 1]) AS val_ndcg",
        f"n_models = {best_size} AS chosen",
    )


def _model_names_expr(models: Sequence[str]) -> str:
    return f"CAST({array(map(literal, models))} AS ARRAY<STRING>)"


def _explode_ensemble_sizes(df: DataFrame, models: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*", f"explode(slice(sequence(1, {len(models)}), 1, {len(models)})) AS n_models"
    )


def ranking_model_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the unlabelled searches with each top-n ensemble and flag the submitted ensemble."""
    tables = read_tables(spark, data_dir, *VALIDATION_TABLES, *TEST_TABLES)
    return run_ensemble(spark, *tables, new_scratch_path(spark, "ranking"))
