"""DuckDB reference SQL for the ranking queries. The tests compare the Spark jobs against these results."""

from panelrank.functions.labels import GRADED
from panelrank.functions.sql import listed
from panelrank.plans.ranking.scores import TUNED_WEIGHTS
from panelrank.plans.ranking.weights import GRID_CANDIDATES

_LABELLED_SCORES = f"""(
    SELECT DISTINCT s.*, {GRADED.of()} AS label FROM val_scores s JOIN search_train USING (srch_id, prop_id))"""
_WEIGHTED_SCORE = "w0 * nothing_prob + w1 * click_prob + w5 * booking_prob"


def _ranked_sql(relation: str, score_expr: str, partition_by: str) -> str:
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {score_expr} DESC NULLS LAST, prop_id) AS place,
               row_number() OVER (PARTITION BY {partition_by} ORDER BY label DESC, prop_id) AS ideal_place
        FROM {relation}"""


SUBMISSION = """
    SELECT model_name, srch_id, prop_id, click_prob + 5 * booking_prob AS score,
           row_number() OVER (PARTITION BY model_name, srch_id ORDER BY score DESC NULLS LAST, prop_id)::INT
               AS result_rank
    FROM (SELECT DISTINCT srch_id, prop_id, unnest((SELECT list(DISTINCT model_name) FROM test_scores)) AS model_name
          FROM search_test)
    LEFT JOIN (SELECT DISTINCT * FROM test_scores) USING (model_name, srch_id, prop_id)"""

NDCG_PER_SEARCH = f"""
    SELECT model_name, srch_id, count(*) AS n_results, list(prop_id ORDER BY place)[:5] AS top_props,
           sum(label / log2(place + 1)) FILTER (place <= 5) AS dcg,
           sum(label / log2(ideal_place + 1)) FILTER (ideal_place <= 5) AS ideal_dcg,
           CASE WHEN ideal_dcg > 0 THEN dcg / ideal_dcg ELSE 0 END AS ndcg
    FROM ({_ranked_sql(_LABELLED_SCORES, "click_prob + 5 * booking_prob", "model_name, srch_id")}) GROUP BY 1, 2"""

_SEARCH_KEYS = "model_name, weighting, srch_id"
_W0, _W1, _W5 = (f"'{weight}'::DOUBLE" for weight in TUNED_WEIGHTS)

LEADERBOARD = f"""
    WITH weighted AS (
        SELECT *, 'simple' AS weighting, 0 AS w0, 1 AS w1, 5 AS w5 FROM {_LABELLED_SCORES}
        UNION ALL SELECT *, 'tuned', {_W0}, {_W1}, {_W5} FROM {_LABELLED_SCORES}),
    placed AS ({_ranked_sql("weighted", _WEIGHTED_SCORE, _SEARCH_KEYS)}),
    blocks AS (
        SELECT {_SEARCH_KEYS}, label, avg(gain) AS mean_gain,
               sum((ideal_place <= 5)::INT / log2(ideal_place + 1)) AS ideal_discount,
               sum((place <= 5)::INT / log2(place + 1)) AS discount
        FROM placed JOIN (SELECT {_SEARCH_KEYS}, ideal_place AS place, label AS gain FROM placed) USING ({_SEARCH_KEYS}, place)
        GROUP BY ALL),
    searches AS (
        SELECT {_SEARCH_KEYS}, nullif(sum(label * ideal_discount), 0) AS ideal, sum(label * discount) AS dcg,
               sum(mean_gain * ideal_discount) AS tied
        FROM blocks GROUP BY ALL)
    SELECT model_name, weighting, count(*) AS n_searches, avg(coalesce(dcg / ideal, 0)) AS ndcg,
           avg(coalesce(tied / ideal, 0)) AS tied_ndcg
    FROM searches GROUP BY ALL"""


def _ensemble_scores_sql(results_table: str, scores_table: str) -> str:
    return f"""(
        SELECT n_models, r.*, avg(click_prob + 5 * booking_prob ORDER BY member) AS score
        FROM (SELECT *, unnest((SELECT list(member) FROM members)) AS n_models FROM {results_table})
             AS sized JOIN {results_table} r USING (srch_id, prop_id)
        LEFT JOIN (SELECT DISTINCT * FROM {scores_table} JOIN members USING (model_name)) s
          ON s.srch_id = r.srch_id AND s.prop_id = r.prop_id AND member <= n_models
        GROUP BY ALL)"""


MODEL_ENSEMBLE = f"""
    WITH members AS (
        SELECT model_name, row_number() OVER (ORDER BY round(ndcg, 9) DESC, model_name)::INT AS member
        FROM ({LEADERBOARD}) WHERE weighting = 'simple' AND model_name IN (SELECT model_name FROM test_scores)),
    validated AS (SELECT DISTINCT srch_id, prop_id, label FROM {_LABELLED_SCORES} JOIN members USING (model_name)),
    tested AS (SELECT DISTINCT srch_id, prop_id FROM search_test),
    searches AS (
        SELECT n_models, sum(label / log2(place + 1)) FILTER (place <= 5) AS dcg,
               nullif(sum(label / log2(ideal_place + 1)) FILTER (ideal_place <= 5), 0) AS ideal
        FROM ({_ranked_sql(_ensemble_scores_sql("validated", "val_scores"), "score", "n_models, srch_id")}) GROUP BY n_models, srch_id),
    ensembles AS (
        SELECT n_models, avg(coalesce(dcg / ideal, 0)) AS val_ndcg,
               row_number() OVER (ORDER BY round(val_ndcg, 9) DESC, n_models) = 1 AS chosen
        FROM searches GROUP BY n_models)
    SELECT n_models, srch_id, prop_id,
           (SELECT list(model_name ORDER BY member) FROM members)[:n_models] AS model_names, score,
           row_number() OVER (PARTITION BY n_models, srch_id ORDER BY score DESC NULLS LAST, prop_id)::INT
               AS result_rank,
           val_ndcg, chosen
    FROM {_ensemble_scores_sql("tested", "test_scores")} JOIN ensembles USING (n_models)"""


def build_fitness_sql(candidates: str) -> str:
    """Build the fitness query for `candidates`, a relation of distinct (model_name, w0, w1, w5) rows."""
    candidate_join = f"{_LABELLED_SCORES} JOIN {candidates} USING (model_name)"
    return f"""
        SELECT model_name, w0, w1, w5, count(*) AS n_searches, avg(reached / (0.0001 + ideal)) AS fitness
        FROM (SELECT model_name, w0, w1, w5, srch_id,
                     sum(label / greatest(log2(place), 1)) FILTER (place <= 4) AS reached,
                     sum(label / greatest(log2(ideal_place), 1)) FILTER (ideal_place <= 4) AS ideal
              FROM ({_ranked_sql(candidate_join, _WEIGHTED_SCORE, "model_name, w0, w1, w5, srch_id")}) GROUP BY ALL)
        GROUP BY ALL"""


_GRID = listed(f"{{w0: {w0}, w1: {w1}, w5: {w5}}}" for w0, w1, w5 in GRID_CANDIDATES)

WEIGHT_CANDIDATES = build_fitness_sql(
    f"(SELECT model_name, unnest([{_GRID}], recursive := true) FROM (SELECT DISTINCT model_name FROM val_scores))"
)

CONFUSION_COUNTS = f"""
    WITH predicted AS (
        SELECT model_name, label AS truth,
               CASE greatest(nothing_prob, click_prob, booking_prob)
                   WHEN nothing_prob THEN 0 WHEN click_prob THEN 1 ELSE 5 END AS guess
        FROM {_LABELLED_SCORES} WHERE nothing_prob + click_prob + booking_prob IS NOT NULL)
    SELECT model_name, label, predicted_label, count(*) FILTER (truth = label AND guess = predicted_label) AS n_rows,
           avg((truth = guess)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1, 5]) AS predicted_label FROM (SELECT *, unnest([0, 1, 5]) AS label FROM predicted))
    GROUP BY ALL"""


def _score_alignment_sql(
    source_name: str, scores_table: str, log_table: str, unscored_filter: str
) -> str:
    return f"""
        SELECT '{source_name}' AS source_name, model_name, count(*) AS n_rows,
               count(DISTINCT (srch_id, prop_id)) FILTER (listed) AS matched_pairs,
               count(DISTINCT (srch_id, prop_id)) FILTER (listed IS NULL) AS unknown_pairs,
               count(DISTINCT (srch_id, prop_id))
                   FILTER (listed AND nothing_prob + click_prob + booking_prob IS NULL) AS null_pairs,
               (SELECT count(DISTINCT (srch_id, prop_id)) FROM {log_table} r
                WHERE {unscored_filter} AND NOT EXISTS (
                    FROM {scores_table} o
                    WHERE o.model_name = s.model_name AND o.srch_id = r.srch_id AND o.prop_id = r.prop_id)
               ) AS unscored_pairs
        FROM {scores_table} s LEFT JOIN (SELECT DISTINCT srch_id, prop_id, true AS listed FROM {log_table}) USING (srch_id, prop_id)
        GROUP BY model_name"""


_SEARCH_IS_SCORED = "EXISTS (FROM val_scores o WHERE o.model_name = s.model_name AND o.srch_id = r.srch_id)"

SCORE_ALIGNMENT = f"""
    {_score_alignment_sql("validation", "val_scores", "search_train", _SEARCH_IS_SCORED)}
    UNION ALL {_score_alignment_sql("test", "test_scores", "search_test", "true")}"""
