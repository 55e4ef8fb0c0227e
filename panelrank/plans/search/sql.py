"""DuckDB SQL reference implementations of the search queries, used by tests to validate the Spark jobs."""

from itertools import combinations

from panelrank.functions.labels import GRADES, OUTCOMES
from panelrank.functions.sql import listed
from panelrank.plans.search import baselines, columns, exploration
from panelrank.sources import schemas

_LABEL = "if(booking_bool = 1, 5, (click_bool = 1)::INT) AS label"
_TRAIN = f"(SELECT DISTINCT *, {_LABEL} FROM search_train)"
_TEST = "(SELECT DISTINCT * FROM search_test)"


def _union_all(selects) -> str:
    return " UNION ALL ".join(selects)


def _train_quantile_sql(column: str, quantile: float) -> str:
    return f"(SELECT quantile_cont({column}::DOUBLE, {quantile}) FROM {_TRAIN})"


def _clip_sql(column: str) -> str:
    return f"least(greatest({column}::DOUBLE, {_train_quantile_sql(column, 0.01)}), {_train_quantile_sql(column, 0.99)})"


def _add_days_sql(timestamp: str, days: str) -> str:
    return f"({timestamp} + to_microseconds(round({days} * 86400e6)::BIGINT))"


COUNTRY_PAIR_DISTANCES = f"""
    WITH trips AS (
        SELECT visitor_location_country_id AS a, prop_country_id AS b, orig_destination_distance AS distance
        FROM {_TRAIN} WHERE distance IS NOT NULL)
    SELECT a AS country_a, b AS country_b, count(*) AS n_distances, median(distance) AS median_distance,
           median(median(distance)) OVER () AS fallback_distance
    FROM (SELECT * FROM trips UNION ALL SELECT b, a, distance FROM trips WHERE a != b) GROUP BY a, b"""

COUNTRY_LOCATION_QUARTILES = f"""
    SELECT *, coalesce(lower_quartile, avg(lower_quartile) OVER ()) AS fill_value
    FROM (SELECT prop_country_id, count(prop_location_score2) AS n_scores, count(*) - n_scores AS n_missing,
                 quantile_cont(prop_location_score2, 0.25) AS lower_quartile
          FROM {_TRAIN} GROUP BY 1)"""


def cleaned(relation: str) -> str:
    """Build a query that imputes nulls and clips outliers in search results using training set statistics."""
    return f"""
        WITH pairs AS ({COUNTRY_PAIR_DISTANCES}), countries AS ({COUNTRY_LOCATION_QUARTILES})
        SELECT r.* REPLACE (
            coalesce(prop_review_score, 0) AS prop_review_score,
            coalesce(prop_location_score2, lower_quartile, (SELECT avg(lower_quartile) FROM countries))
                AS prop_location_score2,
            coalesce(orig_destination_distance, median_distance, (SELECT max(fallback_distance) FROM pairs))
                AS orig_destination_distance,
            {listed(f"{_clip_sql(name)} AS {name}" for name in columns.CLIPPED_COLUMNS)})
        FROM {relation} r LEFT JOIN countries USING (prop_country_id)
        LEFT JOIN pairs ON country_a = visitor_location_country_id AND country_b = r.prop_country_id"""


def _price_history_sql(relation: str, order_by: str) -> str:
    diff_exprs = listed(
        f"coalesce((price_usd - {x}) / nullif({x}, 0), 0) AS diff_{x}"
        for x in columns.PRICE_LEVELS
    )
    return f"""
        SELECT *, {diff_exprs} FROM (
            SELECT *, lag(price_usd, 1, price_usd) OVER past AS last_price,
                   min(price_usd) OVER past AS min_price, max(price_usd) OVER past AS max_price,
                   median(price_usd) OVER past AS median_price, avg(price_usd) OVER past AS mean_price,
                   quantile_cont(price_usd, 0.25) OVER past AS p25_price,
                   quantile_cont(price_usd, 0.75) OVER past AS p75_price,
                   coalesce(stddev_samp(price_usd) OVER past, 0) AS std_price, count(*) OVER past AS count_price
            FROM {relation} WINDOW past AS (PARTITION BY prop_id ORDER BY {order_by} ROWS UNBOUNDED PRECEDING))"""


def _features_sql(price_history: str, label_clause: str) -> str:
    def date_parts_sql(column: str) -> str:
        return f"[isodow({column}) - 1, day({column}), month({column}), week({column}), year({column})]::INT[]"

    part_names = ("weekday", "monthday", "month", "week", "year")
    return f"""
        SELECT srch_id, prop_id, {listed(columns.SEGMENT_COLUMNS)}, {listed(columns.MEASURE_COLUMNS)},
               {listed(f"({date_parts_sql('date_time')})[{i}] AS srchdate_{part}" for i, part in enumerate(part_names, 1))},
               hour(date_time)::INT AS srchdate_hour,
               {date_parts_sql("checkin")} AS checkin_parts, {date_parts_sql("checkout")} AS checkout_parts,
               [len([d FOR d IN dates IF isodow(d) = n]) FOR n IN range(1, 8)]::INT[] AS weekday_counts,
               [coalesce(list_has_any(dates, holidays[name]), false)
                FOR name IN {list(columns.HOLIDAY_NAMES)}]::INT[] AS holiday_flags,
               {listed(columns.PRICE_STATISTICS)}, {listed(f"diff_{name}" for name in columns.PRICE_LEVELS)} {label_clause}
        FROM (SELECT *, {_add_days_sql("date_time", "srch_booking_window")} AS checkin,
                     {_add_days_sql("checkin", "srch_length_of_stay")} AS checkout,
                     [checkin::DATE + n::INT FOR n IN range(floor(srch_length_of_stay)::BIGINT + 1)] AS dates,
                     (SELECT map(list(holiday_name), list(days))
                      FROM (SELECT holiday_name, list(holiday_date) AS days
                            FROM holiday_calendar GROUP BY 1)) AS holidays
              FROM {price_history})"""


TRAIN_FEATURES = _features_sql(
    f"({_price_history_sql(f'({cleaned(_TRAIN)})', 'date_time, srch_id')})", ", label"
)

_TRAIN_AND_TEST = f"(SELECT *, false AS is_test FROM {_TRAIN} UNION ALL BY NAME SELECT *, true AS is_test FROM {_TEST})"

TEST_FEATURES = _features_sql(
    f"({_price_history_sql(f'({cleaned(_TRAIN_AND_TEST)})', 'date_time, is_test, srch_id')}) WHERE is_test",
    "",
)

PRICE_HISTORY = _price_history_sql(
    "(SELECT DISTINCT srch_id, prop_id, date_time, price_usd FROM search_train)",
    "date_time, srch_id",
)

CLIPPED_OUTLIERS = _union_all(
    f"""SELECT CASE WHEN is_test THEN 'test' ELSE 'train' END AS source_name, srch_id, prop_id,
               '{name}' AS column_name, {name}::DOUBLE AS raw_value, {_clip_sql(name)} AS clipped_value,
               {_train_quantile_sql(name, 0.01)} AS lower_bound, {_train_quantile_sql(name, 0.99)} AS upper_bound
        FROM {_TRAIN_AND_TEST} WHERE {name} NOT BETWEEN {_train_quantile_sql(name, 0.01)} AND {_train_quantile_sql(name, 0.99)}"""
    for name in columns.CLIPPED_COLUMNS
)

STAY_COUNTS = """
    WITH stays AS (
        SELECT srch_id, date_time::DATE + srch_booking_window AS checkin, checkin + srch_length_of_stay AS checkout
        FROM search_train QUALIFY row_number() OVER (PARTITION BY srch_id ORDER BY prop_id) = 1)
    SELECT holiday_name, count(DISTINCT srch_id) AS n_searches,
           n_searches / (SELECT nullif(count(*), 0) FROM stays) AS search_share
    FROM holiday_calendar LEFT JOIN stays ON holiday_date BETWEEN checkin AND checkout GROUP BY 1"""


def _stays_sql(table: str, summary_expr: str = "NULL") -> str:
    return f"""(
        SELECT srch_id, srch_destination_id, date_time::DATE + srch_booking_window AS checkin,
               checkin + srch_length_of_stay AS checkout, {summary_expr} AS summary
        FROM {table} QUALIFY row_number() OVER (PARTITION BY srch_id ORDER BY prop_id) = 1)"""


_OVERLAP_DAYS = (
    "least(own.checkout, other.checkout) - greatest(own.checkin, other.checkin) + 1"
)

STAY_OVERLAPS = f"""
    SELECT own.srch_id, own.srch_destination_id, greatest(own.checkout - own.checkin + 1, 0) AS n_dates,
           count(other.srch_id) AS n_searches, count(*) FILTER (other.summary = 1) AS n_booked,
           coalesce(sum({_OVERLAP_DAYS}) FILTER (other.srch_id IS NOT NULL), 0)::BIGINT AS shared_dates
    FROM {_stays_sql("search_test")} own
    LEFT JOIN {_stays_sql("search_train", "max(booking_bool) OVER (PARTITION BY srch_id)")} other
      ON own.srch_destination_id = other.srch_destination_id AND {_OVERLAP_DAYS} > 0
    GROUP BY 1, 2, 3"""

COLUMN_PROFILE = _union_all(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(v) AS n_values,
               count(DISTINCT v) AS n_distinct, 100 * avg((v IS NULL)::INT) AS null_percent, avg(x) AS mean_value,
               stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25, median(x) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT {field.name} AS v, {"NULL" if field.name == "date_time" else "v"}::DOUBLE AS x
              FROM search_train)"""
    for field in schemas.SEARCH_TRAIN
)

SEGMENT_SHARES = _union_all(
    f"""SELECT '{name}' AS dimension_name, {name} AS segment_id, count(DISTINCT srch_id) AS n_searches,
               n_searches / (SELECT count(DISTINCT srch_id) FROM search_train) AS search_share,
               row_number() OVER (ORDER BY n_searches DESC, {name}) AS segment_rank
        FROM search_train GROUP BY {name}"""
    for name in columns.SEGMENT_COLUMNS
)

SEASONALITY = _union_all(
    f"""SELECT '{view}' AS view_name, bucket_no, count(DISTINCT srch_id) AS n_searches,
               n_searches / (SELECT count(DISTINCT srch_id) FROM search_train WHERE {predicate}) AS search_share
        FROM (SELECT srch_id, {bucket}::INT AS bucket_no FROM search_train WHERE {predicate}) GROUP BY bucket_no"""
    for view, bucket, predicate in (
        (
            "checkin_week",
            f"week({_add_days_sql('date_time', _clip_sql('srch_booking_window'))})",
            "true",
        ),
        ("hour_all", "hour(date_time)", "true"),
        ("hour_home", "hour(date_time)", "visitor_location_country_id = 219"),
        ("hour_abroad", "hour(date_time)", "visitor_location_country_id != 219"),
    )
)

PARTY_SHARES = f"""
    SELECT column_name, column_value, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS row_share
    FROM (UNPIVOT search_train ON {listed(exploration.PARTY_COLUMNS)} INTO NAME column_name VALUE column_value)
    WHERE column_name != 'srch_length_of_stay' OR column_value <= 14 GROUP BY 1, 2"""

CLASS_BALANCE = f"""
    SELECT DISTINCT click_bool, booking_bool, count(*) OVER outcome AS n_rows, n_rows / count(*) OVER () AS row_share,
           {_LABEL}, if(booking_bool = 1, 2, (click_bool = 1)::INT) AS ordinal_label,
           if(click_bool = 1, if(booking_bool = 1, 5, 1), 0) AS strict_label,
           booking_bool > click_bool AS is_violation, avg(promotion_flag) OVER outcome AS promotion_rate,
           avg(promotion_flag) OVER (PARTITION BY click_bool) AS promotion_rate_by_click,
           avg(promotion_flag) OVER (PARTITION BY booking_bool) AS promotion_rate_by_booking
    FROM search_train WINDOW outcome AS (PARTITION BY click_bool, booking_bool)"""

CLASS_MEANS = _union_all(
    f"""SELECT '{name}' AS column_name, avg({name}) FILTER (click_bool = 0 AND booking_bool = 0) AS ignored_mean,
               avg({name}) FILTER (click_bool = 1 AND booking_bool = 0) AS clicked_mean,
               avg({name}) FILTER (booking_bool = 1) AS booked_mean
        FROM search_train"""
    for name in exploration.COMPARED_COLUMNS
)

POSITION_BIAS = """
    SELECT random_bool, list_position, count(*) AS n_rows, sum(click_bool)::BIGINT AS n_clicks,
           sum(booking_bool)::BIGINT AS n_bookings,
           n_clicks / nullif(sum(n_clicks) OVER (PARTITION BY random_bool), 0) AS click_share,
           n_bookings / nullif(sum(n_bookings) OVER (PARTITION BY random_bool), 0) AS booking_share
    FROM search_train GROUP BY 1, 2"""


def _box_statistics_sql(values_query: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, count(*) AS n_values, min(x) AS min_value, min(x) FILTER (inside) AS lower_whisker,
               max(q[1]) AS p25, max(q[2]) AS p50, max(q[3]) AS p75, max(x) FILTER (inside) AS upper_whisker,
               max(x) AS max_value, count(*) FILTER (NOT inside) AS n_outliers
        FROM (SELECT *, 1.5 * (q[3] - q[1]) + 1e-9 AS reach, x BETWEEN q[1] - reach AND q[3] + reach AS inside
              FROM (SELECT *, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY {group_keys}) AS q FROM ({values_query})))
        GROUP BY ALL"""


BOX_STATISTICS = _box_statistics_sql(
    _union_all(
        f"SELECT '{name}' AS column_name, {_LABEL}, {name}::DOUBLE AS x FROM search_train WHERE x IS NOT NULL"
        for name in exploration.BOX_PLOT_COLUMNS
    ),
    "column_name, label",
)

POSITION_BY_RATING = _box_statistics_sql(
    _union_all(
        f"""SELECT '{name}' AS column_name, {name}::DOUBLE AS rating, list_position::DOUBLE AS x
            FROM search_train WHERE random_bool = 0 AND rating IS NOT NULL"""
        for name in exploration.RATING_COLUMNS
    ),
    "column_name, rating",
)

_PAIR_CORRELATIONS = listed(
    f"""{{column_a: '{a}', column_b: '{b}', n_rows: count({a} * 0 + {b}),
          correlation: CASE WHEN min({a} + {b} * 0) < max({a} + {b} * 0) AND min({b} + {a} * 0) < max({b} + {a} * 0)
                            THEN corr({a}, {b}) END}}"""
    for a, b in combinations(sorted(exploration.CORRELATED_COLUMNS), 2)
)

CORRELATION_MATRIX = f"""
    SELECT unnest(pairs, recursive := true) FROM (SELECT [{_PAIR_CORRELATIONS}] AS pairs FROM search_train)"""

ID_CARDINALITIES = _union_all(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS n_distinct, max({name}) AS max_id,
               max_id + 1 AS embedding_size,
               CASE WHEN min({name}) < 0 OR max_id > 4294967295 THEN 64 WHEN max_id > 65535 THEN 32
                    WHEN max_id > 255 THEN 16 WHEN max_id >= 0 THEN 8 END AS unsigned_bits
        FROM search_train"""
    for name in columns.ID_COLUMNS
)

REVIEW_COVERAGE = """
    SELECT count(*) AS n_properties, count(*) FILTER (best = 0) AS n_unreviewed,
           100 * avg((best = 0)::INT) AS unreviewed_percent
    FROM (SELECT max(coalesce(prop_review_score, 0)) AS best FROM search_train GROUP BY prop_id)"""

DISTANCE_VARIATION = """
    SELECT country_id, count(*) AS n_searches, count(distance) AS n_distances, avg(distance) AS mean_distance,
           stddev_samp(distance) AS std_distance, std_distance / nullif(mean_distance, 0) AS variation
    FROM (SELECT first(prop_country_id ORDER BY prop_id) AS country_id,
                 first(visitor_location_country_id ORDER BY prop_id) AS origin,
                 any_value(orig_destination_distance ORDER BY prop_id) AS distance
          FROM search_train GROUP BY srch_id)
    WHERE country_id = origin GROUP BY 1"""

SAMPLE_WEIGHTS = f"""
    SELECT srch_id, prop_id, label, count(*) OVER (PARTITION BY label) AS class_rows, 1 / class_rows AS sample_weight
    FROM {_TRAIN}"""

_FIELD_FORMATS = {
    "int": ("INT", r"[+-]?\d+"),
    "bigint": ("BIGINT", r"[+-]?\d+"),
    "double": ("DOUBLE", r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    "timestamp_ntz": ("TIMESTAMP", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}
_FIELDS = [
    (i, field, *_FIELD_FORMATS[field.dataType.simpleString()])
    for i, field in enumerate(schemas.SEARCH_TRAIN, 1)
]
_ALL_FIELDS_VALID = " AND ".join(
    f"(regexp_full_match(f[{i}], '{pattern}') AND isfinite({field.name}) OR {field.nullable} AND f[{i}] IN ('', 'NULL'))"
    for i, field, _, pattern in _FIELDS
)

CSV_INGEST = f"""
    WITH split AS (SELECT line_no, string_split(line_text, ',') AS f FROM search_csv_lines),
    accepted AS (
        SELECT line_no, {listed(f"try_cast(f[{i}] AS {sql_type}) AS {field.name}" for i, field, sql_type, _ in _FIELDS)}
        FROM split WHERE len(f) = 54 AND {_ALL_FIELDS_VALID})
    SELECT line_no,
           CASE WHEN srch_id IS NOT NULL THEN 'ok'
                WHEN f[1] = 'srch_id' THEN 'header' ELSE 'rejected' END AS line_status,
           accepted.* EXCLUDE (line_no)
    FROM split LEFT JOIN accepted USING (line_no)"""

# The five min-max scaled features in long format: `train` and `test` have one row per search result and feature.
_FEATURE_CTES = f"""
    cells AS (
        UNPIVOT (SELECT is_test, srch_id, prop_id, label, random_bool::DOUBLE AS random_bool,
                        promotion_flag::DOUBLE AS promotion_flag, prop_location_score1,
                        coalesce(prop_location_score2, 0) AS prop_location_score2, {_clip_sql("price_usd")} AS price_usd
                 FROM {_TRAIN_AND_TEST})
        ON {listed(baselines.FEATURES)} INTO NAME feature VALUE raw),
    scaled AS (
        SELECT *, (raw - low) / coalesce(nullif(high - low, 0), 1) AS x
        FROM cells JOIN (SELECT feature, min(raw) AS low, max(raw) AS high FROM cells WHERE NOT is_test GROUP BY 1)
        USING (feature)),
    train AS (SELECT srch_id, prop_id, label, feature, x FROM scaled WHERE NOT is_test),
    test AS (SELECT srch_id, prop_id, feature, x FROM scaled WHERE is_test)"""


def _format_per_outcome(template: str) -> str:
    return listed(
        template.format(label=label, outcome=outcome)
        for label, outcome in zip(GRADES, OUTCOMES)
    )


def _naive_bayes_sql(statistics: str, log_score: str) -> str:
    return f"""
        WITH {_FEATURE_CTES},
        fitted AS (SELECT label, feature, count(*) AS n, {statistics} FROM train GROUP BY label, feature),
        scored AS (SELECT srch_id, prop_id, label, {log_score} AS score
                   FROM test JOIN fitted USING (feature) GROUP BY ALL),
        odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY srch_id, prop_id)) AS odd FROM scored)
        SELECT srch_id, prop_id,
               {_format_per_outcome("coalesce(sum(odd) FILTER (label = {label}), 0) / sum(odd) AS {outcome}_prob")},
               first(label ORDER BY score DESC, label) AS predicted_label
        FROM odds GROUP BY ALL"""


GAUSSIAN_BAYES = _naive_bayes_sql(
    """avg(x) AS mean, var_pop(x) + 1e-9 * (
        SELECT coalesce(nullif(max(v), 0), 1) FROM (SELECT var_pop(x) AS v FROM train GROUP BY feature)) AS variance""",
    "ln(max(n)) - sum(ln(2 * pi() * variance) + (x - mean) ^ 2 / variance) / 2",
)

BERNOULLI_BAYES = _naive_bayes_sql(
    "(count(*) FILTER (x > 0) + 1) / (count(*) + 2) AS chance",
    "ln(max(n)) + sum(ln(CASE WHEN x > 0 THEN chance ELSE 1 - chance END))",
)

COMPLEMENT_BAYES = _naive_bayes_sql(
    """(1 + sum(sum(x)) OVER (PARTITION BY feature) - sum(x))
       / (5 + sum(sum(x)) OVER () - sum(sum(x)) OVER (PARTITION BY label)) AS share""",
    "sum(-x * ln(share))",
)

NEAREST_CENTROID = f"""
    WITH {_FEATURE_CTES},
    distances AS (
        SELECT srch_id, prop_id, label, sqrt(sum((x - mean) ^ 2)) AS d
        FROM test JOIN (SELECT label, feature, avg(x) AS mean FROM train GROUP BY ALL) USING (feature) GROUP BY ALL)
    SELECT srch_id, prop_id, {_format_per_outcome("max(d) FILTER (label = {label}) AS {outcome}_distance")},
           first(label ORDER BY d, label) AS predicted_label
    FROM distances GROUP BY ALL"""

_ONE_HOT_TEMPLATE = """list_transform(
    (SELECT coalesce(list(DISTINCT {0} ORDER BY {0}), []) FROM search_train), lambda v: (v = r.{0})::INT)"""

DENSE_ONE_HOT = f"""
WITH results AS (
    SELECT 'train' AS source_name, srch_id, prop_id, site_id, visitor_location_country_id, prop_country_id
    FROM search_train
    UNION
    SELECT 'test', srch_id, prop_id, site_id, visitor_location_country_id, prop_country_id FROM search_test
)
SELECT source_name, srch_id, prop_id, {_ONE_HOT_TEMPLATE.format("site_id")} AS site_flags,
    {_ONE_HOT_TEMPLATE.format("visitor_location_country_id")} AS visitor_country_flags,
    {_ONE_HOT_TEMPLATE.format("prop_country_id")} AS prop_country_flags
FROM results r
"""

_ID_COLUMNS = (
    "srch_id",
    "site_id",
    "visitor_location_country_id",
    "prop_country_id",
    "prop_id",
    "srch_destination_id",
)
_NARROWEST_TYPE_TEMPLATE = """CASE WHEN bool_and({0} BETWEEN -128 AND 127) OVER () THEN 'tinyint'
    WHEN bool_and({0} BETWEEN -32768 AND 32767) OVER () THEN 'smallint'
    WHEN bool_and({0} BETWEEN -2147483648 AND 2147483647) OVER () THEN 'int' ELSE 'bigint' END AS {0}_type"""

NARROW_IDS = f"SELECT DISTINCT {', '.join(_ID_COLUMNS)}, {', '.join(map(_NARROWEST_TYPE_TEMPLATE.format, _ID_COLUMNS))} FROM search_train"
