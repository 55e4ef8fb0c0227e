"""Tests for line parsing, table storage and scratch directories for intermediate results."""

from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from panelrank.sources import files, schemas
from panelrank.sources.delimited import MOOD_CSV, RATING_LINES, parse_lines
from panelrank.sources.keyed_table import KeyedTable
from panelrank.sources.logs import load_lines, load_log
from panelrank.sources.score_log import append_scores, read_scores
from panelrank.sources.tables import (
    create_local_dataframe,
    write_csv,
    write_parquet,
    write_table,
)
from panelrank.sources.workspace import (
    dropping_intermediates,
    materialize,
    new_scratch_path,
)
from tests.support import options, to_sorted_records

# Falls in a daylight saving time gap in the session time zone.
SAMPLE_TIMESTAMP = datetime(2014, 3, 9, 2, 30)

# Synthetic lines, most deliberately malformed, mapped to the expected row (None if rejected).
MOOD_LINES = {
    '"1","P1",2014-03-09 02:30:00,"mood",7': (1, "P1", SAMPLE_TIMESTAMP, "mood", 7.0),
    '007,NA,"2014-03-09 02:30:00.000000","a,""b""",-.5e1': (
        7,
        "NA",
        SAMPLE_TIMESTAMP,
        'a,"b"',
        -5.0,
    ),
    '1,"""",2014-03-09 02:30:00, é ,"NA"': (1, '"', SAMPLE_TIMESTAMP, " é ", None),
    "1,P1,2014-03-09 02:30:00,mood,": (1, "P1", SAMPLE_TIMESTAMP, "mood", None),
    '1,P1,2014-03-09 02:30:00,"'
    + 'x""' * 20_000
    + '",""': (1, "P1", SAMPLE_TIMESTAMP, 'x"' * 20_000, None),
    '1,P"1,2014-03-09 02:30:00,mood,7': None,
    '1,"",2014-03-09 02:30:00,mood,7': None,
    "-1,P1,2014-03-09 02:30:00,mood,7": None,
    "1234567890123456789,P1,2014-03-09 02:30:00,mood,7": None,
    "1,P1,2014-02-29 02:30:00,mood,7": None,
    "1,P1,2014-03-09 23:59:60,mood,7": None,
    "1,P1,2014-03-09 02:30:00.1234567,mood,7": None,
    "1,P1,2014-03-09 02:30:00,mood,1e400": None,
    "1,P1,2014-03-09 02:30:00,mood,NaN": None,
    "1,P1,2014-03-09 02:30:00,mood,7\n": None,
}


def test_mood_lines_are_parsed_strictly(spark):
    parsed = parse_lines(
        create_local_dataframe(spark, enumerate(MOOD_LINES), schemas.RAW_LINES),
        MOOD_CSV,
    )
    for _, text, status, *values in to_sorted_records(parsed):
        assert (status, tuple(values)) == (
            ("ok", MOOD_LINES[text]) if MOOD_LINES[text] else ("rejected", (None,) * 5)
        ), text


def test_rating_loader_accepts_epoch_seconds_and_logs_skipped_lines(
    spark, tmp_path, caplog
):
    (tmp_path / "ratings.dat").write_text(
        "1::2::5::86400\n1::3::4.5::2014-03-09 02:30:00\n1::x::4::5\n"
    )
    ratings = load_log(spark, str(tmp_path), RATING_LINES)
    assert to_sorted_records(ratings) == [
        (1, 2, 5.0, datetime(1970, 1, 2)),
        (1, 3, 4.5, SAMPLE_TIMESTAMP),
    ]
    assert "Skipped 1 lines" in caplog.text


def test_nan_in_a_table_becomes_null(spark):
    log = create_local_dataframe(
        spark, [(1, "P1", SAMPLE_TIMESTAMP, "mood", float("nan"))], schemas.MOOD_LOG
    )
    assert load_log(spark, log, MOOD_CSV).first().reading is None


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [f"line {number}" for number in range(1, 601)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with options(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        assert to_sorted_records(load_lines(spark, str(tmp_path / "*.txt"))) == list(
            enumerate(lines, 1)
        )


def test_missing_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no data files"):
        load_log(spark, str(tmp_path / "nothing"), MOOD_CSV)


def test_keyed_table_upserts_across_snapshots_and_ignores_uncommitted_version(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key int, x int", snapshot_every=3
    )
    expected = {}
    assert table.read().isEmpty()
    for version in range(5):
        changes = {version: version, 0: -version, 9: None if version else 1}
        table.upsert(
            create_local_dataframe(spark, changes.items(), table.schema), version
        )
        expected |= changes
        assert to_sorted_records(table.read()) == sorted(expected.items())
    (tmp_path / "version=5").mkdir()
    assert to_sorted_records(
        table.read(only=create_local_dataframe(spark, [(0,), (1,)], "key int"))
    ) == [(0, -4), (1, 1)]


def test_key_lookup_prunes_other_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], "key long, x long")
    table.upsert(spark.range(1000).selectExpr("id AS key", "id AS x"), 0)
    table.upsert(create_local_dataframe(spark, [(7, -7)], table.schema), 1)
    (key_partition,) = (tmp_path / "version=1").glob("key_part=*")
    other_files = [
        path
        for path in tmp_path.glob("version=0/*/*.parquet")
        if path.parent.name != key_partition.name
    ]
    for path in other_files:
        path.write_bytes(b"damaged on purpose, so that reading it would fail")
    assert len(other_files) == 15 and to_sorted_records(
        table.read(only=create_local_dataframe(spark, [(7,)], "key long"))
    ) == [(7, -7)]


def test_run_expires_own_old_versions_and_lists_previous_run_versions_as_superseded(
    spark, tmp_path
):
    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), ["key"], "key int, x int", snapshot_every=2)
        for _ in range(2)
    )
    for version in range(7):
        (table if version else previous_run_table).upsert(
            create_local_dataframe(spark, [(version, 1)], table.schema), version
        )
    table.upsert(create_local_dataframe(spark, [(6, 1)], table.schema), 6)
    assert files.list_numeric_suffixes(spark, str(tmp_path), "version=") == [
        0,
        4,
        5,
        6,
    ] and table.superseded() == [0]
    assert to_sorted_records(table.read()) == [(key, 1) for key in range(7)]


@pytest.mark.parametrize("write", [write_table, write_csv, write_parquet])
def test_write_overwrites_only_its_own_output(spark, tmp_path, write):
    (tmp_path / "not ours").write_text("kept")
    write(spark.range(5), str(tmp_path / "own"))
    assert write(spark.range(2), str(tmp_path / "own")).count() == 2
    for existing_path in (tmp_path, tmp_path / "not ours", tmp_path / "own" / ".."):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(existing_path))
    assert (tmp_path / "not ours").read_text() == "kept"


def test_write_excludes_task_output_from_interrupted_write(spark, tmp_path):
    spark.range(100, 105).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_200001010000_0001_m_000000")
    )
    assert to_sorted_records(write_parquet(spark.range(2), str(tmp_path))) == [
        (0,),
        (1,),
    ]
    assert files.is_complete(spark, str(tmp_path))


def test_append_scores_preserves_existing_records(spark, tmp_path):
    for score in (0.5, None):
        append_scores(spark, str(tmp_path), [("run", "a model", {"accuracy": score})])
    scores_df = (
        read_scores(spark, str(tmp_path))
        .filter("logged_at IS NOT NULL")
        .selectExpr("model_name", "scores.accuracy")
    )
    assert to_sorted_records(scores_df) == [("a model", 0.5), ("a model", None)]


def test_intermediates_use_shared_dir_and_are_cleaned_up_after_job(spark, tmp_path):
    (tmp_path / "not ours").write_text("")
    with mock.patch.object(type(spark.conf), "get", return_value=str(tmp_path)):
        retained_df = materialize(spark.range(3))
        with dropping_intermediates():
            intermediate_files = materialize(
                materialize(retained_df).filter("id > 0")
            ).inputFiles()
    assert all(
        Path(uri.removeprefix("file://")).is_relative_to(tmp_path)
        for uri in intermediate_files
    )
    assert not any(files.exists(spark, uri) for uri in intermediate_files)
    assert retained_df.count() == 3 and (tmp_path / "not ours").exists()


def test_scratch_path_requires_shared_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")
