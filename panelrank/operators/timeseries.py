"""Time series operators.

The window operators take panels: tables with one row per entity and day. Window partition size is
therefore bounded by the date range, regardless of how many raw events an entity has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.dates import seconds_between
from panelrank.functions.numeric import sorted_median
from panelrank.functions.sql import array, assign, to_aliased_columns

_ROLLING_FUNCTIONS = {
    "min": "min",
    "max": "max",
    "mean": "avg",
    "std": "stddev_samp",
    "sum": "sum",
}


def fill_calendar(
    df: DataFrame, date_col: str, zero_fill_cols: Sequence[str] = (), step_days: int = 1
) -> DataFrame:
    """Add a row for each missing date of a series, with 0 in `zero_fill_cols` and null elsewhere."""
    date_spine_df = df.agg(
        F.expr(
            f"explode(sequence(min({date_col}), max({date_col}), INTERVAL {step_days} DAY)) AS {date_col}"
        )
    )
    return date_spine_df.join(df, date_col, "left").fillna(0, list(zero_fill_cols))


def forward_fill(
    panel_df: DataFrame,
    entity_col: str,
    date_col: str,
    columns: Sequence[str],
    limit: int | None = None,
) -> DataFrame:
    """Fill nulls in numeric columns with the entity's last non-null value from at most `limit` rows back."""
    if limit is not None:
        window = _recent_rows(entity_col, date_col, limit + 1)
        return _aggregate_over_frame(
            panel_df, window, columns, "coalesce(later, earlier)", "folded"
        )
    window = f"PARTITION BY {entity_col} ORDER BY {date_col} ROWS UNBOUNDED PRECEDING"
    return assign(
        panel_df, {name: f"last({name}, true) OVER ({window})" for name in columns}
    )


def rolling_means(
    panel_df: DataFrame,
    entity_col: str,
    date_col: str,
    columns: Sequence[str],
    window_size: int,
) -> DataFrame:
    """Replace each column with its rolling mean over the last `window_size` rows, element-wise for arrays.

    A mean is null unless the window has `window_size` non-null values.
    """
    mean_expr = f"if(size(_recent) = {window_size}, folded / {window_size}, NULL)"
    return _aggregate_over_frame(
        panel_df,
        _recent_rows(entity_col, date_col, window_size),
        columns,
        "earlier + later",
        mean_expr,
    )


def fill_with_entity_mean(
    panel_df: DataFrame, entity_col: str, column: str
) -> DataFrame:
    """Fill nulls with the mean of the entity's non-null values."""
    return assign(
        panel_df,
        {column: f"coalesce({column}, avg({column}) OVER (PARTITION BY {entity_col}))"},
    )


def with_shifted(
    panel_df: DataFrame,
    entity_col: str,
    date_col: str,
    shifts: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lead or lag columns from ``{name: (column, offset)}``; a positive row offset leads, a negative one lags."""
    window = f"OVER (PARTITION BY {entity_col} ORDER BY {date_col})"
    return assign(
        panel_df,
        {
            name: f"lead({column}, {offset}) {window}"
            for name, (column, offset) in shifts.items()
        },
    )


def with_rolling(
    panel_df: DataFrame,
    entity_col: str,
    date_col: str,
    window_size: int,
    statistics: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add rolling statistics from ``{name: (column, statistic)}`` over each row and its `window_size` - 1 preceding rows.

    Supported statistics are min, max, median, mean, std and sum. They are computed per entity and ignore nulls.
    """
    window = _recent_rows(entity_col, date_col, window_size)
    median_cols = [
        name for name, (_, statistic) in statistics.items() if statistic == "median"
    ]
    rolling_exprs = {
        name: (
            f"sort_array(collect_list({column}) {window})"
            if name in median_cols
            else f"{_ROLLING_FUNCTIONS[statistic]}({column}) {window}"
        )
        for name, (column, statistic) in statistics.items()
    }
    return assign(
        assign(panel_df, rolling_exprs),
        {name: sorted_median(name) for name in median_cols},
    )


def activity_spans(
    events_df: DataFrame, entity_col: str, timestamp_col: str
) -> DataFrame:
    """Aggregate events to each entity's first and last timestamp per clock hour: (began_at, ended_at).

    This preserves every gap longer than an hour and leaves at most 24 rows per entity and day.
    """
    hourly_groups = events_df.groupBy(
        entity_col, F.expr(f"date({timestamp_col})"), F.expr(f"hour({timestamp_col})")
    )
    spans_df = hourly_groups.agg(
        *to_aliased_columns(
            {"began_at": f"min({timestamp_col})", "ended_at": f"max({timestamp_col})"}
        )
    )
    return spans_df.select(entity_col, "began_at", "ended_at")


def with_pause_before(spans_df: DataFrame, entity_col: str) -> DataFrame:
    """Add ``paused_at``, the latest end of the entity's preceding spans, and ``pause_seconds``, the gap since then."""
    window = f"PARTITION BY {entity_col} ORDER BY began_at, ended_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    with_prev_end_df = spans_df.selectExpr(
        "*", f"max(ended_at) OVER ({window}) AS paused_at"
    )
    return with_prev_end_df.selectExpr(
        "*", f"{seconds_between('paused_at', 'began_at')} AS pause_seconds"
    )


def merge_spans(
    spans_df: DataFrame, entity_col: str, max_gap_seconds: int
) -> DataFrame:
    """Merge an entity's spans that overlap or are at most `max_gap_seconds` apart."""
    span_id_expr = f"count_if(pause_seconds > {max_gap_seconds}) OVER (PARTITION BY {entity_col} ORDER BY began_at, ended_at)"
    numbered_df = with_pause_before(spans_df, entity_col).selectExpr(
        "*", f"{span_id_expr} AS span_no"
    )
    span_bounds = to_aliased_columns(
        {"began_at": "min(began_at)", "ended_at": "max(ended_at)"}
    )
    return numbered_df.groupBy(entity_col, "span_no").agg(*span_bounds).drop("span_no")


def _recent_rows(entity_col: str, date_col: str, window_size: int) -> str:
    return f"OVER (PARTITION BY {entity_col} ORDER BY {date_col} ROWS {window_size - 1} PRECEDING)"


def _aggregate_over_frame(
    panel_df: DataFrame,
    window: str,
    columns: Sequence[str],
    merge_expr: str,
    finish_expr: str,
) -> DataFrame:
    """Aggregate each column over a window frame, element-wise for arrays.

    `merge_expr` combines ``earlier`` and ``later``, and `finish_expr` transforms the result, ``folded``.
    Each row's values are packed into one nested array, which is far cheaper than a window aggregate per value.
    """
    array_cols = [
        name
        for name, dtype in panel_df.dtypes
        if name in columns and dtype.startswith("array")
    ]
    scalar_cols = [name for name in columns if name not in array_cols]
    packed_expr = array([array(f"double({name})" for name in scalar_cols), *array_cols])
    merge_lambda = f"(past, next) -> zip_with(past, next, (a, b) -> zip_with(a, b, (earlier, later) -> {merge_expr}))"
    agg_expr = (
        f"aggregate(slice(_recent, 2, size(_recent)), _recent[0], {merge_lambda})"
    )
    df = panel_df.selectExpr("*", f"collect_list({packed_expr}) {window} AS _recent")
    df = df.selectExpr(
        "*",
        f"transform({agg_expr}, own -> transform(own, folded -> {finish_expr})) AS _folded",
    )

    unpack_exprs = {
        name: f"get(get(_folded, 0), {i})" for i, name in enumerate(scalar_cols)
    }
    unpack_exprs |= {name: f"get(_folded, {i})" for i, name in enumerate(array_cols, 1)}
    return assign(df, unpack_exprs).drop("_recent", "_folded")
