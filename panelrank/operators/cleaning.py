"""Data cleaning operators for invalid, out-of-range and duplicate rows."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelrank.functions.sql import assign, listed, literal, to_aliased_columns
from panelrank.operators.joins import join_lookup

_SIGNED_TYPES = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


def drop_negative(
    df: DataFrame, value_col: str, where: str = "true", zero: bool = False
) -> DataFrame:
    """Drop rows that match `where` and have a negative value, or set the value to 0 if `zero`. Nulls are kept."""
    is_invalid = f"coalesce(({where}) AND {value_col} < 0, false)"
    return (
        assign(df, {value_col: f"if({is_invalid}, 0, {value_col})"})
        if zero
        else df.filter(f"NOT {is_invalid}")
    )


def drop_before_start_dates(
    df: DataFrame, entity_col: str, time_col: str, start_dates: Mapping[object, date]
) -> DataFrame:
    """Drop rows dated before their entity's start date. Entities not in `start_dates` are unaffected."""
    if not start_dates:
        return df
    start_date_map = f"map({listed(f'{literal(key)}, {literal(start_date)}' for key, start_date in start_dates.items())})"
    return df.filter(
        f"coalesce(try_element_at({start_date_map}, {entity_col}) <= date({time_col}), true)"
    )


def get_entity_spans(df: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """Return each entity's earliest and latest time as ``first_at`` and ``last_at``."""
    return df.groupBy(entity_col).agg(
        *to_aliased_columns(
            {"first_at": f"min({time_col})", "last_at": f"max({time_col})"}
        )
    )


def filter_within_spans(
    df: DataFrame, spans_df: DataFrame, entity_col: str, time_col: str
) -> DataFrame:
    """Keep rows within their entity's time span (inclusive). Entities without a span are dropped."""
    filtered_df = join_lookup(df, spans_df, [entity_col], "inner").filter(
        f"{time_col} BETWEEN first_at AND last_at"
    )
    return filtered_df.select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by ascending `order_by`. Aggregates map-side before the shuffle."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    last_df = df.groupBy(*keys).agg(
        *to_aliased_columns(
            {"_last": f"max(struct({listed([*order_by, *other_columns])}))"}
        )
    )
    return last_df.selectExpr(
        *[name if name in keys else f"_last.{name}" for name in df.columns]
    )


def first_non_null_values(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Return each column's first non-null value per key. The values may come from different rows."""
    aggregations = {
        name: f"min_by({name}, if({name} IS NULL, NULL, {order_by}))"
        for name in columns
    }
    return df.groupBy(*keys).agg(*to_aliased_columns(aggregations))


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str] | None = None
) -> DataFrame:
    """Return all rows with a duplicate key, adding the ``group_rows`` count and any per-key `aggregations`."""
    groups_df = df.groupBy(*keys).agg(
        *to_aliased_columns({"group_rows": "count(*)", **(aggregations or {})})
    )
    return join_lookup(df, groups_df.filter("group_rows > 1"), keys, "inner")


def downcast_integers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each integer column to the smallest type that holds all its values."""
    magnitudes = df.agg(
        *to_aliased_columns(
            {name: f"max(greatest({name}, ~{name}))" for name in columns}
        )
    ).first()
    target_types = {
        name: next(
            dtype
            for dtype, bits in _SIGNED_TYPES.items()
            if (magnitudes[name] or 0).bit_length() < bits
        )
        for name in columns
    }
    return assign(
        df, {name: f"CAST({name} AS {dtype})" for name, dtype in target_types.items()}
    )
