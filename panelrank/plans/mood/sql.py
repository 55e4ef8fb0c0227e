"""DuckDB reference queries for the phone study. The tests validate the Spark jobs against their results."""

from panelrank.functions.dates import WEEKDAY_FLAGS
from panelrank.functions.sql import listed
from panelrank.plans.mood import columns
from panelrank.plans.mood.columns import column_name

_AGGREGATE_FUNCTIONS = {
    "min": "min",
    "max": "max",
    "median": "median",
    "mean": "avg",
    "std": "stddev_samp",
    "count": "count",
    "sum": "sum",
}
_IS_STANDARD_READING = f"reading IS NOT NULL AND variable_name IN {columns.VARIABLES}"
_IS_VALID_DURATION = "NOT (variable_name = 'appCat.builtin' AND reading < 0)"
_MOOD_READINGS = (
    "(SELECT * FROM mood_log WHERE variable_name = 'mood' AND reading IS NOT NULL)"
)
_SCREEN_READINGS = (
    "(SELECT * FROM mood_log WHERE variable_name = 'screen' AND reading IS NOT NULL)"
)
_SPANS = f"(SELECT person_id, min(logged_at) AS first_at, max(logged_at) AS last_at FROM {_MOOD_READINGS} GROUP BY 1)"


def _flat_daily_sql(
    readings_sql: str, scores: tuple[str, ...], preceding_rows: str, with_sleep: bool
) -> str:
    def build_agg_expr(variable: str, statistic: str) -> str:
        return f"{_AGGREGATE_FUNCTIONS[statistic]}(reading) FILTER (variable_name = '{variable}')"

    fill_window = f"OVER (PARTITION BY person_id ORDER BY log_date ROWS {preceding_rows} PRECEDING)"
    select_exprs = [
        f"last_value({build_agg_expr(variable, name)} IGNORE NULLS) {fill_window} AS {column_name(variable)}_{name}"
        for variable in scores
        for name in columns.SCORE_STATISTICS
    ]
    select_exprs += [
        f"coalesce({build_agg_expr(variable, name)}, 0)::DOUBLE AS {column_name(variable)}_{name}"
        for variable in columns.DURATIONS
        for name in columns.DURATION_STATISTICS
    ]
    select_exprs += [
        f"{build_agg_expr(variable, 'count')} AS {variable}_count"
        for variable in columns.EVENTS
    ]
    if with_sleep:
        sleep_expr = build_agg_expr("sleep", "mean")
        select_exprs.append(
            f"coalesce({sleep_expr}, avg({sleep_expr}) OVER (PARTITION BY person_id)) AS sleep_mean"
        )
    select_exprs += [
        f"(isodow(log_date) = {weekday})::INT AS {flag}"
        for weekday, flag in enumerate(WEEKDAY_FLAGS, 1)
    ]
    dated_sql = f"(SELECT *, logged_at::DATE AS log_date FROM {readings_sql})"
    return f"SELECT person_id, log_date, {listed(select_exprs)} FROM {dated_sql} GROUP BY 1, 2"


def _packed_columns_sql(column_names: list[str], arrays: dict[str, list[str]]) -> str:
    array_expr_by_column = {
        element: f"[{listed(elements)}] AS {name}"
        for name, elements in arrays.items()
        for element in elements
    }
    return listed(
        dict.fromkeys(
            array_expr_by_column.get(name, name)
            for name in ["person_id", "log_date", *column_names]
        )
    )


def sleep_periods_sql(screen_readings_sql: str) -> str:
    """Build the query that infers sleep periods from gaps between consecutive screen reading timestamps."""
    return f"""
        SELECT person_id, slept_at, woke_at, woke_at::DATE - 1 AS sleep_date,
               (epoch_us(woke_at) - epoch_us(slept_at)) / 3600e6 AS sleep_hours,
               (epoch_us(woke_at) - epoch_us(slept_at)) // 1000000 % 86400 / 3600 AS clock_hours
        FROM (SELECT person_id, lag(logged_at) OVER (PARTITION BY person_id ORDER BY logged_at) AS slept_at,
                     logged_at AS woke_at
              FROM (SELECT DISTINCT person_id, logged_at FROM {screen_readings_sql}))
        WHERE woke_at > slept_at + INTERVAL 4 HOUR AND hour(woke_at) BETWEEN 5 AND 11"""


_FLAT_STATISTICS = _flat_daily_sql(
    f"mood_log WHERE {_IS_STANDARD_READING}",
    columns.SCORES,
    "UNBOUNDED",
    with_sleep=False,
)

_FLAT_PANEL = f"""
    WITH instants AS (
        SELECT person_id, logged_at, variable_name, avg(reading) AS reading FROM mood_log
        WHERE {_IS_STANDARD_READING} AND {_IS_VALID_DURATION} AND NOT (person_id = 'P0000001' AND logged_at < '2014-03-21')
        GROUP BY ALL),
    kept AS (
        SELECT * FROM instants WINDOW person AS (PARTITION BY person_id)
        QUALIFY logged_at BETWEEN min(logged_at) FILTER (variable_name = 'mood') OVER person
                              AND max(logged_at) FILTER (variable_name = 'mood') OVER person),
    readings AS (
        SELECT * FROM kept
        UNION ALL
        SELECT person_id, logged_at, 'affect', 5 * a.reading + v.reading
        FROM kept a JOIN kept v USING (person_id, logged_at)
        WHERE a.variable_name = 'circumplex.arousal' AND v.variable_name = 'circumplex.valence'
        UNION ALL
        SELECT person_id, sleep_date::TIMESTAMP, 'sleep', sleep_hours
        FROM ({sleep_periods_sql("kept WHERE variable_name = 'screen'")}))
    {_flat_daily_sql("readings", columns.PANEL_SCORES, "7", with_sleep=True)}"""

_ANY_NULL = " + ".join([*columns.PANEL_STATISTICS, "sleep_mean"])
_FLAT_LOOKBACK = f"""
    SELECT * EXCLUDE (n_complete) FROM (
        SELECT person_id, log_date, {listed(WEEKDAY_FLAGS)},
               {listed(f"avg(p.{name}) OVER week AS {name}" for name in columns.PANEL_STATISTICS)},
               {listed(f"{_AGGREGATE_FUNCTIONS[s]}(p.sleep_mean) OVER week AS sleep_{s}" for s in columns.SLEEP_STATISTICS)},
               lead(p.mood_mean) OVER (PARTITION BY person_id ORDER BY log_date) AS target,
               count(total) OVER week AS n_complete
        FROM (SELECT *, {_ANY_NULL} AS total FROM ({_FLAT_PANEL})) p
        WINDOW week AS (PARTITION BY person_id ORDER BY log_date ROWS 6 PRECEDING))
    WHERE n_complete = 7 AND target IS NOT NULL"""

DAILY_STATISTICS = f"SELECT {_packed_columns_sql(columns.DAILY_FEATURES, columns.DAILY_ARRAYS)} FROM ({_FLAT_STATISTICS})"

DAILY_PANEL = f"""
    SELECT {_packed_columns_sql([*columns.PANEL_STATISTICS, "sleep_mean", *WEEKDAY_FLAGS], columns.DAILY_ARRAYS)}
    FROM ({_FLAT_PANEL})"""

LOOKBACK_TABLE = f"""
    SELECT {_packed_columns_sql([*columns.LOOKBACK_FEATURES, "target"], columns.LOOKBACK_ARRAYS)} FROM ({_FLAT_LOOKBACK})"""

PERSISTENCE_BASELINE = f"""
    SELECT count(error) AS n_pairs, avg(abs(error)) AS mae, avg(error * error) AS mse
    FROM (SELECT mood_mean - lead(mood_mean) OVER (PARTITION BY person_id ORDER BY log_date) AS error
          FROM ({_FLAT_PANEL}))"""

FEATURE_SCREENING = f"""
    WITH related AS (
        SELECT feature_name, corr(x, target) AS correlation, count(*) AS n_rows
        FROM (UNPIVOT ({_FLAT_LOOKBACK}) ON {listed(columns.LOOKBACK_FEATURES)} INTO NAME feature_name VALUE x)
        GROUP BY 1 HAVING min(x) < max(x) AND min(target) < max(target) AND count(*) >= 3)
    SELECT feature_name,
           row_number() OVER (ORDER BY round(abs(correlation), 9) DESC, feature_name)::INT AS feature_rank,
           correlation,
           CASE WHEN round(abs(correlation), 9) < 1
                THEN correlation ^ 2 / (1 - correlation ^ 2) * (n_rows - 2) END AS f_score,
           n_rows
    FROM related QUALIFY feature_rank <= 20"""


def _cohort_means_sql(condition: str) -> str:
    return f"""
        SELECT log_date, feature_name, avg(x) AS x
        FROM (UNPIVOT (SELECT * FROM ({_FLAT_STATISTICS}) WHERE {condition})
              ON {listed(columns.DAILY_FEATURES)} INTO NAME feature_name VALUE x)
        GROUP BY ALL"""


COHORT_LAG_TABLE = f"""
    WITH means AS ({_cohort_means_sql("COLUMNS(*) IS NOT NULL")})
    SELECT log_date, f.feature_name, lag(f.x, 1) OVER dates AS lag_1, lag(f.x, 2) OVER dates AS lag_2,
           lag(f.x, 3) OVER dates AS lag_3, lead(m.x) OVER dates AS target
    FROM means f JOIN means m USING (log_date) WHERE m.feature_name = 'mood_mean'
    WINDOW dates AS (PARTITION BY f.feature_name ORDER BY log_date)
    QUALIFY lag_3 IS NOT NULL AND target IS NOT NULL"""

COHORT_CORRELATIONS = f"""
    WITH means AS ({_cohort_means_sql("true")}),
    features AS (SELECT unnest({columns.DAILY_FEATURES}) AS name),
    related AS (
        SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS n_days,
               CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
        FROM means a JOIN means b USING (log_date) GROUP BY 1, 2)
    SELECT a.name AS feature_a, b.name AS feature_b, coalesce(n_days, 0) AS n_days, correlation
    FROM features a JOIN features b ON a.name < b.name
    LEFT JOIN related r ON r.feature_a = a.name AND r.feature_b = b.name"""

WIDE_READINGS = f"""
    SELECT person_id, logged_at,
           {listed(f"avg(reading) FILTER (variable_name = '{v}') AS {column_name(v)}" for v in columns.VARIABLES)},
           5 * circumplex_arousal + circumplex_valence AS affect
    FROM mood_log WHERE {_IS_STANDARD_READING} AND {_IS_VALID_DURATION} GROUP BY 1, 2"""

_SCREENS_IN_SPAN = f"{_SCREEN_READINGS} JOIN {_SPANS} USING (person_id) WHERE logged_at BETWEEN first_at AND last_at"

SLEEP_PERIODS = sleep_periods_sql(_SCREENS_IN_SPAN)

PERSON_COVERAGE = f"""
    WITH present AS (SELECT person_id, count(*) AS n FROM mood_log GROUP BY 1),
    expected AS (SELECT printf('P%07d', row_number() OVER ()) AS person_id, true AS listed FROM present),
    screens AS (SELECT person_id, count(DISTINCT logged_at::DATE) AS n_days FROM {_SCREENS_IN_SPAN} GROUP BY 1)
    SELECT person_id, coalesce(listed, false) AS is_expected, coalesce(n, 0) AS n_rows,
           first_at AS first_mood_at, last_at AS last_mood_at,
           (epoch_us(last_at) - epoch_us(first_at)) // 86400000000 AS reported_days,
           coalesce(n_days, 0) AS screen_days
    FROM present FULL JOIN expected USING (person_id)
    LEFT JOIN {_SPANS} USING (person_id) LEFT JOIN screens USING (person_id)"""

WEEKLY_COUNTS = f"""
    WITH reports AS (
        SELECT DISTINCT person_id, logged_at, date_trunc('week', logged_at)::DATE + 6 AS week_end FROM {_MOOD_READINGS}),
    weeks AS (SELECT unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
              FROM reports)
    SELECT week_end, count(person_id) AS n_reports FROM weeks LEFT JOIN reports USING (week_end) GROUP BY 1"""

_DAILY_MOODS = f"""
    moods AS (
        SELECT person_id, logged_at::DATE AS log_date, avg(mood) AS mood
        FROM (SELECT person_id, logged_at, avg(reading) AS mood FROM {_MOOD_READINGS} GROUP BY ALL) GROUP BY ALL),
    dates AS (SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
              FROM moods)"""

COHORT_DAILY_MEAN = f"""
    WITH {_DAILY_MOODS}
    SELECT log_date, count(person_id) AS n_persons, avg(mood) AS mood_mean
    FROM dates LEFT JOIN moods USING (log_date) GROUP BY 1"""

HEATMAP_MATRIX = f"""
    WITH {_DAILY_MOODS},
    places AS (SELECT person_id, unnest((SELECT list(log_date) FROM dates)) AS log_date
               FROM (SELECT DISTINCT person_id FROM moods))
    SELECT person_id, min(log_date) AS first_date, max(log_date) AS last_date,
           list(mood ORDER BY log_date) AS daily_moods
    FROM places LEFT JOIN moods USING (person_id, log_date) GROUP BY 1"""

REPEATED_READINGS = """
    SELECT *, count(*) OVER same AS group_rows, avg(reading) OVER same AS group_mean,
           count(DISTINCT [reading]) OVER same > 1 AS conflicting, row_no = max(row_no) OVER same AS is_last
    FROM mood_log WINDOW same AS (PARTITION BY person_id, logged_at, variable_name) QUALIFY group_rows > 1"""

VARIABLE_CATALOG = """
    SELECT variable_name, count(*) AS n_rows, count(DISTINCT person_id) AS n_persons,
           count(*) - count(reading) AS null_readings, count(*) FILTER (reading < 0) AS negative_readings,
           variable_name = 'screen' OR starts_with(variable_name, 'appCat.') AS is_duration
    FROM mood_log GROUP BY 1"""

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5)

CSV_INGEST = rf"""
    WITH split AS (
        SELECT *, regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS g FROM mood_csv_lines),
    unquoted AS (
        SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
                   FOR x IN [g.a, g.b, g.c, g.d, g.e]] AS f
        FROM split),
    accepted AS (
        SELECT line_no, try_cast(f[1] AS BIGINT) AS row_no, f[2] AS person_id,
               try_cast(f[3] AS TIMESTAMP) AS logged_at, f[4] AS variable_name, try_cast(f[5] AS DOUBLE) AS reading
        FROM unquoted
        WHERE regexp_full_match(f[1], '\d{{1,18}}') AND f[2] != '' AND f[4] != '' AND year(logged_at) > 0
          AND regexp_full_match(f[3], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
          AND (f[5] IN ('', 'NA')
               OR regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(reading)))
    SELECT line_no,
           CASE WHEN row_no IS NOT NULL THEN 'ok'
                WHEN line_text = '"","id","time","variable","value"' THEN 'header' ELSE 'rejected' END AS line_status,
           row_no, person_id, logged_at, variable_name, reading
    FROM mood_csv_lines LEFT JOIN accepted USING (line_no)"""

UPLOAD_MERGE = f"""
    WITH upload AS (
        SELECT row_no, person_id, logged_at, variable_name, reading FROM ({CSV_INGEST}) WHERE line_status = 'ok'
        QUALIFY line_no = max(line_no) OVER (PARTITION BY row_no))
    SELECT person_id, logged_at::DATE AS log_date, variable_name, count(*) AS n_rows,
           count(*) FILTER (uploaded) AS uploaded_rows, count(reading) AS n_readings,
           coalesce(sum(reading), 0) AS reading_sum, avg(reading) AS reading_mean
    FROM (SELECT *, true AS uploaded FROM upload
          UNION ALL SELECT *, false FROM mood_log ANTI JOIN upload USING (row_no))
    GROUP BY ALL"""
