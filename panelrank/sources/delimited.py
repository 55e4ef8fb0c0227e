"""Strict parsing of delimited lines.

Spark's CSV reader trims, infers and coerces values. These parsers accept a line only if every field matches
its declared type exactly, and assign each line a status so that malformed lines can be quarantined.
"""

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from panelrank.functions.sql import array, listed, literal
from panelrank.sources import schemas

_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Format regex for each data type. The subsequent cast validates numeric ranges and calendar dates.
_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": _TIME,
}


@dataclass(frozen=True)
class LineFormat:
    """Schema and parsing options for a delimited text format.

    `missing` is the null marker; empty fields are also null. `header` is a regex that matches an entire
    header line. `quoting` allows any field to be double-quoted. `patterns` and `conversions` override the
    validation regex and SQL conversion per field, with ``{}`` as the placeholder for the raw text.
    """

    schema: StructType
    separator: str = ","
    missing: str = ""
    header: str | None = None
    quoting: bool = False
    patterns: dict[str, str] = field(default_factory=dict)
    conversions: dict[str, str] = field(default_factory=dict)


MOOD_CSV = LineFormat(
    schemas.MOOD_LOG,
    missing="NA",
    header='"","id","time","variable","value"',
    quoting=True,
    patterns={"row_no": r"\d{1,18}", "logged_at": _TIME + r"(?:\.\d{1,6})?"},
)
SEARCH_TRAIN_CSV = LineFormat(
    schemas.SEARCH_TRAIN, missing="NULL", header="srch_id(?:,.*)?"
)
SEARCH_TEST_CSV = LineFormat(
    schemas.SEARCH_TEST, missing="NULL", header="srch_id(?:,.*)?"
)
RATING_LINES = LineFormat(
    schemas.RATING_LOG,
    separator="::",
    patterns={"rated_at": rf"\d{{1,11}}|{_TIME}"},
    conversions={
        "rated_at": "if(contains({0}, '-'), try_cast({0} AS timestamp_ntz), "
        "TIMESTAMP_NTZ'1970-01-01' + INTERVAL '1' SECOND * try_cast({0} AS bigint))"
    },
)


def parse_lines(lines_df: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse ``line_text``, adding ``line_status`` ('ok', 'header' or 'rejected') and the typed columns.

    The typed columns are null unless the line is 'ok'. Malformed lines never raise errors or affect other lines.
    """
    columns = list(enumerate(line_format.schema))
    is_well_formed = _full_match_sql(
        re.escape(line_format.separator).join(
            _field_pattern(line_format, column) for _, column in columns
        )
    )
    split_df = lines_df.selectExpr(
        "*", f"if({is_well_formed}, {_split_fields_sql(line_format)}, NULL) AS _fields"
    )

    value_exprs = listed(
        f"{_convert_field_sql(line_format, column, f'_fields[{i}]')} AS {column.name}"
        for i, column in columns
    )
    in_range = " AND ".join(
        _in_range_sql(line_format, column, f"_fields[{i}]") for i, column in columns
    )
    record_expr = f"get(filter(array(struct({value_exprs})), typed -> _fields IS NOT NULL AND {in_range}), 0)"
    is_header = _full_match_sql(line_format.header) if line_format.header else "false"
    return split_df.selectExpr(
        *lines_df.columns, f"{record_expr} AS _typed"
    ).selectExpr(
        *lines_df.columns,
        f"CASE WHEN _typed IS NOT NULL THEN 'ok' WHEN {is_header} THEN 'header' ELSE 'rejected' END AS line_status",
        "_typed.*",
    )


def _full_match_sql(pattern: str) -> str:
    return "line_text RLIKE " + literal(rf"(?s)\A(?:{pattern})\z")


def _field_pattern(line_format: LineFormat, column: StructField) -> str:
    data_type = column.dataType.simpleString()
    if data_type == "string" and column.name not in line_format.patterns:
        excluded_chars = re.escape(line_format.separator) + (
            '"' if line_format.quoting else ""
        )
        unquoted, quoted = f"[^{excluded_chars}]++", '(?:[^"]++|"")++'
    else:
        unquoted = quoted = (
            line_format.patterns.get(column.name) or _PATTERNS[data_type]
        )
    if column.nullable:
        unquoted, quoted = (
            f"{pattern}|{re.escape(line_format.missing)}|"
            for pattern in (unquoted, quoted)
        )
    return (
        f'(?:"(?:{quoted})"|{unquoted})' if line_format.quoting else f"(?:{unquoted})"
    )


def _split_fields_sql(line_format: LineFormat) -> str:
    """Build a SQL expression that splits a well-formed line into an array of unquoted fields."""
    separator = re.escape(line_format.separator)
    if not line_format.quoting:
        return f"split(line_text, {literal(separator)}, -1)"
    skip_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{separator}]*+){separator}'
    capture_pattern = f'"?+((?<=")(?:[^"]++|"")*+|[^{separator}]*+)'
    patterns = (
        rf"\A(?:{skip_pattern}){{{field_index}}}{capture_pattern}"
        for field_index in range(len(line_format.schema))
    )
    return array(
        f"""replace(regexp_extract(line_text, {literal(p)}, 1), '""', '"')"""
        for p in patterns
    )


def _convert_field_sql(
    line_format: LineFormat, column: StructField, field_expr: str
) -> str:
    if column.name in line_format.conversions:
        return line_format.conversions[column.name].format(field_expr)
    cast_expr = f"try_cast({field_expr} AS {column.dataType.simpleString()})"
    return (
        f"if({_is_missing_sql(line_format, field_expr)}, NULL, {cast_expr})"
        if column.nullable
        else cast_expr
    )


def _in_range_sql(line_format: LineFormat, column: StructField, field_expr: str) -> str:
    if column.dataType.simpleString() == "double":
        return f"NOT (abs(typed.{column.name}) <=> double('inf'))"
    cast_succeeded = f"typed.{column.name} IS NOT NULL"
    return (
        f"({cast_succeeded} OR {_is_missing_sql(line_format, field_expr)})"
        if column.nullable
        else cast_succeeded
    )


def _is_missing_sql(line_format: LineFormat, field_expr: str) -> str:
    return f"{field_expr} IN ('', {literal(line_format.missing)})"
