"""Test that streaming output matches batch SQL over all rows, regardless of arrival order or failures."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelrank.plans.search.cleaning import run_cleaning_fit
from panelrank.settings import BROADCAST_BYTES
from panelrank.sources.files import MissingStateError
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.tables import read_table
from panelrank.streaming import adverts, mood, search, sql
from panelrank.streaming.runner import read_parquet_stream
from tests import made_up_tables
from tests.support import assert_matches_sql, options, to_sorted_records

QUERIES = {
    mood.stream_mood_daily_totals: sql.MOOD_DAILY_TOTALS,
    mood.stream_sleep_periods: sql.SLEEP_PERIODS,
    search.stream_property_prices: sql.PROPERTY_PRICES,
    search.stream_search_cleaning: sql.SEARCH_CLEANING,
    search.stream_top_results: sql.TOP_RESULTS,
    adverts.stream_ad_token_counts: sql.AD_TOKEN_COUNTS,
}


def write_input_batch(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        made_up_tables.to_arrow(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )


def frequent_tokens(lines, output_dir: str):
    return adverts.maintain_token_counts(lines, output_dir).filter(
        f"n_lines >= {adverts.MIN_TOKEN_COUNT}"
    )


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("tables", ["reordered_dir", "empty_dir"])
def test_streaming_query_matches_sql(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)


@pytest.mark.parametrize(
    "job, table_name, statement",
    [
        pytest.param(
            mood.maintain_daily_totals, "mood_log", sql.MOOD_DAILY_TOTALS, id="totals"
        ),
        pytest.param(mood.maintain_sleeps, "mood_log", sql.SLEEP_PERIODS, id="sleeps"),
        pytest.param(
            search.maintain_property_prices,
            "search_train",
            sql.PROPERTY_PRICES,
            id="prices",
        ),
        pytest.param(
            search.maintain_top_results,
            "test_scores",
            sql.TOP_RESULTS,
            id="top results",
        ),
        pytest.param(
            frequent_tokens, "ad_train_lines", sql.AD_TOKEN_COUNTS, id="tokens"
        ),
    ],
)
@pytest.mark.usefixtures("restarted")
def test_restart_is_idempotent_after_failure_between_write_and_commit(
    spark, odd_dir, tmp_path, job, table_name, statement
):
    rows = made_up_tables.make_edge_case_tables()[table_name]
    original_upsert = KeyedTable.upsert

    def run():
        return job(
            read_parquet_stream(
                spark, str(tmp_path / "inbox"), table_name, files_per_batch=1
            ),
            str(tmp_path / "output"),
        )

    def fail_after_second_upsert(table, changes, version):
        original_upsert(table, changes, version)
        if version == 1:
            raise RuntimeError("stopped")

    for batch_index in range(2):
        write_input_batch(tmp_path / "inbox", table_name, rows[batch_index::3])
    with mock.patch.object(
        KeyedTable, "upsert", fail_after_second_upsert
    ), pytest.raises(StreamingQueryException):
        run()
    write_input_batch(tmp_path / "inbox", table_name, rows[2::3])
    assert_matches_sql(run(), statement, odd_dir)


@pytest.mark.usefixtures("restarted")
def test_cleaning_requires_fitted_statistics_and_resumes_after_restart(
    spark, odd_dir, tmp_path
):
    def run():
        stream_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "search_test")
        return search.maintain_cleaned_results(
            stream_df, str(tmp_path / "state"), str(tmp_path / "output")
        )

    rows = made_up_tables.make_edge_case_tables()["search_test"]
    write_input_batch(tmp_path / "inbox", "search_test", rows[::2])
    with pytest.raises(MissingStateError, match="no fitted statistics"):
        run()
    run_cleaning_fit(
        spark, read_table(spark, odd_dir, "search_train"), str(tmp_path / "state")
    )
    run()
    write_input_batch(tmp_path / "inbox", "search_test", rows[1::2])
    assert_matches_sql(run(), sql.SEARCH_CLEANING, odd_dir)
    assert (
        "RocksDB" in (tmp_path / "output" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_streaming_cleaning_matches_sql_with_salted_joins(spark, odd_dir):
    with options(spark, {BROADCAST_BYTES.key: -1}):
        assert_matches_sql(
            search.stream_search_cleaning(spark, odd_dir), sql.SEARCH_CLEANING, odd_dir
        )


def test_streaming_query_matches_sql_across_snapshots(spark, odd_dir):
    with mock.patch.object(mood, "KeyedTable", partial(KeyedTable, snapshot_every=2)):
        assert_matches_sql(
            mood.stream_mood_daily_totals(spark, odd_dir),
            sql.MOOD_DAILY_TOTALS,
            odd_dir,
        )


def test_late_events_shorten_then_retract_sleep_period(spark, tmp_path):
    def ingest_and_get_sleep_periods(*hours: int) -> list[tuple]:
        write_input_batch(
            tmp_path / "inbox",
            "mood_log",
            [(hour, "P1", datetime(2014, 3, 9, hour), "screen", 1.0) for hour in hours],
        )
        sleep_periods_df = mood.maintain_sleeps(
            read_parquet_stream(spark, str(tmp_path / "inbox"), "mood_log"),
            str(tmp_path / "output"),
        )
        return to_sorted_records(sleep_periods_df.select("sleep_date", "sleep_hours"))

    assert ingest_and_get_sleep_periods(0, 9) == [(date(2014, 3, 8), 9.0)]
    assert ingest_and_get_sleep_periods(1) == [(date(2014, 3, 8), 8.0)]
    assert ingest_and_get_sleep_periods(5) == []
