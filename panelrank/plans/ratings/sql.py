"""DuckDB reference SQL for the rating queries. The tests compare the Spark jobs against these results."""

LEAVE_LATEST_OUT = """
    SELECT user_id, item_id, rated_at, rating, CASE WHEN rating > 0 THEN 1 ELSE rating END AS implicit_rating,
           rating / nullif(max(rating) OVER (), 0) AS scaled_rating,
           CASE row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, item_id)
               WHEN 1 THEN 'test' ELSE 'train' END AS split_name,
           count(*) OVER (PARTITION BY user_id) = 1 AS test_only
    FROM (SELECT * FROM rating_log
          QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1)"""


def _dense_index_join_sql(entity: str) -> str:
    return f"""(SELECT {entity}_id, row_number() OVER (ORDER BY min(rated_at), {entity}_id) - 1 AS {entity}_index
                FROM rating_log GROUP BY 1) USING ({entity}_id)"""


DENSE_IDS = f"""
    SELECT user_id, item_id, user_index, item_index, count(*) AS n_rows
    FROM rating_log JOIN {_dense_index_join_sql("user")} JOIN {_dense_index_join_sql("item")} GROUP BY ALL"""

POPULARITY_METRICS = f"""
    WITH ratings AS ({LEAVE_LATEST_OUT}),
    scores AS (SELECT item_id, count(*) FILTER (split_name = 'train' AND rating > 0) AS score FROM ratings GROUP BY 1),
    tests AS (SELECT user_id, item_id, score FROM ratings JOIN scores USING (item_id) WHERE split_name = 'test'),
    rivals AS (
        SELECT t.user_id, count(*) AS n_unseen, count(*) FILTER (s.score >= t.score) AS n_ahead
        FROM tests t JOIN scores s ON s.item_id != t.item_id
        ANTI JOIN ratings r ON r.user_id = t.user_id AND r.item_id = s.item_id GROUP BY 1)
    SELECT *, avg(hit::INT) OVER () AS hit_ratio, avg(ndcg) OVER () AS mean_ndcg
    FROM (SELECT user_id, item_id AS test_item_id, 1 + coalesce(n_unseen, 0) AS n_candidates,
                 1 + coalesce(n_ahead, 0) AS test_rank, test_rank <= 10 AS hit, hit::INT / log2(test_rank + 1) AS ndcg
          FROM tests LEFT JOIN rivals USING (user_id))"""
