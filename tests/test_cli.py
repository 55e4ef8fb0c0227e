"""Tests that the CLI exposes every job, stream and query."""

import pytest

from panelrank import cli
from panelrank.plans.mood import sql
from panelrank.sources.tables import load_source
from tests.support import assert_matches_sql


def run(spark, *args: object):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_command_supports_help(capsys):
    parser = cli.build_parser()
    for command, names in {
        "job": cli.JOBS,
        "stream": cli.STREAMS,
        "query": cli.find_queries(),
    }.items():
        for args in [[command], *([command, name] for name in names)]:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args([*args, "--help"])
    assert "--start-dates" in capsys.readouterr().out


def test_job_options_accept_paths_and_json(spark, odd_dir, tmp_path):
    options = [
        "--log",
        f"{odd_dir}/mood_log.parquet",
        "--output-dir",
        tmp_path,
        "--start-dates",
        '{"P0000000": "2015-01-01"}',
    ]
    panel = run(spark, "job", "mood-panel", *options)
    assert panel.filter("person_id = 'P0000000'").isEmpty() and not panel.isEmpty()


def test_query_writes_output(spark, odd_dir, tmp_path):
    run(
        spark,
        "query",
        "mood_weekly_counts",
        "--data-dir",
        odd_dir,
        "--output-dir",
        tmp_path,
    )
    assert_matches_sql(
        load_source(spark, tmp_path / "mood_weekly_counts"), sql.WEEKLY_COUNTS, odd_dir
    )


def test_stream_reads_from_inbox(spark, odd_dir, tmp_path):
    top_df = run(
        spark,
        "stream",
        "top-results",
        "--inbox",
        f"{odd_dir}/test_scores*",
        "--output-dir",
        tmp_path,
        "--k",
        1,
    )
    assert {row.result_rank for row in top_df.collect()} == {1}
