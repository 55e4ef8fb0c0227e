"""DuckDB SQL reference implementations of the ad queries, used by the tests to validate the Spark jobs."""

from panelrank.plans.adverts.encoding import MIN_TOKEN_COUNT, NUMBER_CAPS

_NUMBERS_VALID = (
    "list_bool_and([regexp_full_match(x, '(-?[0-9]{1,15})?') FOR x IN f[:13]])"
)

_LINES_CTE = f"""
    lines AS (
        SELECT * FROM (
            SELECT 'train' AS source_name, line_no, try_cast(g[1] AS INT) AS label, g[2:] AS f
            FROM (SELECT line_no, string_split(line_text, chr(9)) AS g FROM ad_train_lines) WHERE g[1] IN ('0', '1')
            UNION ALL SELECT 'test', line_no, NULL, string_split(line_text, chr(9)) FROM ad_test_lines)
        WHERE len(f) = 39 AND {_NUMBERS_VALID}),
    cells AS (SELECT source_name, line_no, label, unnest(range(1, 40))::INT AS feature_no, unnest(f) AS token
              FROM lines),
    vocabulary AS (
        SELECT feature_no, token, count(*) AS n_lines,
               row_number() OVER (PARTITION BY feature_no ORDER BY n_lines DESC, token)::INT AS token_id
        FROM cells WHERE source_name = 'train' AND feature_no > 13 AND token != ''
        GROUP BY 1, 2 HAVING n_lines >= {MIN_TOKEN_COUNT}),
    encoded AS (
        SELECT source_name, line_no, label,
               list(coalesce(CASE WHEN feature_no <= 13 THEN try_cast(token AS BIGINT) ELSE token_id END, 0)
                    ORDER BY feature_no) AS codes
        FROM cells LEFT JOIN vocabulary USING (feature_no, token) GROUP BY ALL)"""

VOCABULARY = f"WITH {_LINES_CTE} SELECT feature_no - 13 AS field_no, token, n_lines, token_id FROM vocabulary"

LOG_ENCODE = f"""
    WITH {_LINES_CTE}
    SELECT source_name, line_no, label, concat_ws(',', array_to_string(codes, ','), label) AS encoded_text
    FROM encoded"""

FEATURE_SIZES = f"""
    WITH {_LINES_CTE}
    SELECT feature_no, 1 + count(DISTINCT token_id) AS feature_size, count(*) FILTER (token = '') AS empty_lines,
           count(*) FILTER (feature_no > 13 AND token != '' AND token_id IS NULL) AS rare_lines
    FROM (SELECT unnest(range(1, 40))::INT AS feature_no)
    LEFT JOIN (SELECT * FROM cells WHERE source_name = 'train') USING (feature_no)
    LEFT JOIN vocabulary USING (feature_no, token) GROUP BY 1"""

INDEX_VALUE_ARRAYS = f"""
    WITH {_LINES_CTE}
    SELECT line_no, label, (repeat([0], 13) || codes[14:])::INT[] AS feature_indices,
           (codes[:13] || repeat([1], 26))::DOUBLE[] AS feature_values,
           ([least(codes[i], {list(NUMBER_CAPS)}[i]) FOR i IN range(1, 14)] || repeat([1], 26))::DOUBLE[]
               AS capped_values
    FROM encoded WHERE source_name = 'train'"""
