import pytest
from pyspark.sql import SparkSession

from panelrank.sources import files
from tests import made_up_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def restarted(monkeypatch):
    """Simulate a restart by treating every written output as owned by a previous application."""
    monkeypatch.setattr(files, "is_own", lambda spark, path: False)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Small edge-case tables with hot keys, duplicates, nulls, ties and malformed lines."""
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("odd"), made_up_tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def reordered_dir(tmp_path_factory) -> str:
    """The edge-case tables with their row order reversed."""
    tables = {
        name: rows[::-1]
        for name, rows in made_up_tables.make_edge_case_tables().items()
    }
    return made_up_tables.write_tables(tmp_path_factory.mktemp("reordered"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Input tables that are all empty except for the holiday calendar."""
    return made_up_tables.write_tables(
        tmp_path_factory.mktemp("empty"), {"holiday_calendar": made_up_tables.HOLIDAYS}
    )
