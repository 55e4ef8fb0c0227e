"""Loading input logs from tables or from delimited text files, which are parsed on read."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelrank.operators.ordering import with_row_number
from panelrank.operators.skew import ensure_parallelism
from panelrank.session import run_concurrently
from panelrank.sources import files, outputs, schemas
from panelrank.sources.delimited import LineFormat, parse_lines
from panelrank.sources.tables import (
    Source,
    load_source,
    conform_to_schema,
    is_text,
    write_table,
)
from panelrank.sources.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """All parsed lines with their status and typed values, plus the accepted and quarantine output tables."""

    lines: DataFrame
    accepted: DataFrame
    quarantine: DataFrame


def load_log(
    spark: SparkSession,
    source: Source,
    line_format: LineFormat,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Load a log with its declared schema, optionally selecting only `columns`; a source table may omit the rest.

    Text files are parsed once. Malformed lines are skipped and their count is logged.
    """
    schema = StructType(
        [line_format.schema[name] for name in columns or line_format.schema.names]
    )
    if not is_text(spark, source):
        return conform_to_schema(load_source(spark, source), schema)
    lines_df = spark.read.text(outputs.resolve_read_paths(spark, source)).selectExpr(
        "value AS line_text"
    )
    parsed_df = materialize(
        parse_lines(lines_df, line_format).select("line_status", *schema.names)
    )
    n_rejected = parsed_df.filter("line_status = 'rejected'").count()
    if n_rejected:
        logger.warning(
            "Skipped %d lines of %s that do not fit the declared schema.",
            n_rejected,
            source,
        )
    return parsed_df.filter("line_status = 'ok'").drop("line_status")


def load_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Load raw lines as (line_no, line_text). Text lines are numbered from 1, continuing across files in path order."""
    if not is_text(spark, source):
        return conform_to_schema(load_source(spark, source), schemas.RAW_LINES)
    lines_df = spark.read.text(outputs.resolve_read_paths(spark, source)).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        "monotonically_increasing_id() AS read_order",
    )
    numbered_df = with_row_number(
        materialize(lines_df), [], ["file_path", "block_start", "read_order"], "line_no"
    )
    return numbered_df.select("line_no", "line_text")


def ingest_lines(
    spark: SparkSession, source: Source, line_format: LineFormat, output_dir: str
) -> IngestResult:
    """Parse raw lines, writing typed records to ``accepted`` and rejected lines to ``quarantine``.

    A rerun overwrites both tables.
    """
    parsed_df = materialize(
        parse_lines(
            ensure_parallelism(load_lines(spark, source), "line_no"), line_format
        ).selectExpr(
            "* EXCEPT (line_text)",
            "if(line_status = 'rejected', line_text, NULL) AS line_text",
        )
    )
    valid_df = parsed_df.filter("line_status = 'ok'").select(*line_format.schema.names)
    rejected_df = parsed_df.filter("line_status = 'rejected'").select(
        "line_no", "line_text"
    )
    accepted_df, quarantine_df = run_concurrently(
        spark,
        lambda: write_table(valid_df, files.join_path(output_dir, "accepted")),
        lambda: write_table(rejected_df, files.join_path(output_dir, "quarantine")),
    )
    return IngestResult(parsed_df.drop("line_text"), accepted_df, quarantine_df)
