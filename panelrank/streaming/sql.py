"""DuckDB reference queries that the tests use to check the final contents of the streaming tables."""

from panelrank.functions.sql import listed
from panelrank.plans.adverts.sql import VOCABULARY
from panelrank.plans.mood.sql import sleep_periods_sql
from panelrank.plans.search.sql import PRICE_HISTORY, cleaned
from panelrank.streaming.search import CLEANED_COLUMNS

MOOD_DAILY_TOTALS = """
    SELECT person_id, logged_at::DATE AS log_date, variable_name, count(*) AS n_readings, min(reading) AS reading_min,
           max(reading) AS reading_max, sum(reading) AS reading_sum, avg(reading) AS reading_mean,
           stddev_samp(reading) AS reading_std
    FROM mood_log WHERE reading >= 0 OR reading < 0 AND variable_name != 'appCat.builtin' GROUP BY ALL"""

SLEEP_PERIODS = f"""
    SELECT * EXCLUDE (clock_hours)
    FROM ({sleep_periods_sql("mood_log WHERE variable_name = 'screen' AND reading IS NOT NULL")})"""

PROPERTY_PRICES = f"""
    SELECT prop_id, date_time AS latest_at, price_usd AS latest_price, last_price AS previous_price,
           diff_last_price AS price_change, count_price, min_price, max_price, mean_price, std_price
    FROM ({PRICE_HISTORY}) QUALIFY count_price = max(count_price) OVER (PARTITION BY prop_id)"""

SEARCH_CLEANING = (
    f"SELECT DISTINCT {listed(CLEANED_COLUMNS)} FROM ({cleaned('search_test')})"
)

TOP_RESULTS = """
    SELECT model_name, srch_id,
           row_number() OVER (PARTITION BY model_name, srch_id ORDER BY score DESC, prop_id)::INT AS result_rank,
           prop_id, score
    FROM (SELECT DISTINCT *, click_prob + 5 * booking_prob AS score FROM test_scores)
    WHERE score IS NOT NULL QUALIFY result_rank <= 5"""

AD_TOKEN_COUNTS = f"SELECT field_no, token, n_lines FROM ({VOCABULARY})"
