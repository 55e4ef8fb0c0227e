"""Reshaping between long, wide and array formats. Output columns are always known before a job runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import array, let, literal, to_aliased_columns
from panelrank.operators.skew import is_small, slice_count, split_large_groups


def stack_columns(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to one row per non-null value, as (`passthrough_cols`, column_no, value).

    Columns are identified by index because integers shuffle and hash faster than names. Use
    `restore_column_names` to map the indices back after aggregation.
    """
    unpivoted_df = df.selectExpr(
        *passthrough_cols, f"posexplode({array(columns)}) AS (column_no, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")


def restore_column_names(
    df: DataFrame, columns: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` with the name at that index of `columns`, as the first column."""
    return df.selectExpr(
        f"{array(map(literal, columns))}[column_no] AS {output_col}",
        "* EXCEPT (column_no)",
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    columns: Mapping[object, str],
) -> DataFrame:
    """Pivot from long to wide, averaging `value_col`; `columns` maps each pivot value to its output column.

    A wide row uses far more memory than a long one, so the input is first repartitioned into bounded partitions,
    and only hot keys use map-side aggregation. `df` should be cheap to scan several times.
    """
    agg_exprs = {
        column: f"avg(if({pivot_col} = {literal(pivot_value)}, {value_col}, NULL))"
        for pivot_value, column in columns.items()
    }

    def pivot(long_df: DataFrame) -> DataFrame:
        return long_df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs))

    if is_small(df):
        return pivot(df)
    split = split_large_groups(df, keys, is_cheap=True)
    wide_df = pivot(split.regular.repartition(slice_count(df, df.count()), *keys))
    return wide_df if split.large is None else wide_df.unionByName(pivot(split.large))


def day_matrix(
    df: DataFrame, entity_col: str, date_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Build one array per entity, with an element for every date from ``first_date`` through ``last_date``.

    `df` must have at most one row per entity and day, so the date range bounds the size of each array.
    """
    date_range = df.agg(
        F.expr(f"struct(min({date_col}) AS first_date, max({date_col}) AS last_date)")
    ).scalar()
    by_day_df = df.groupBy(entity_col).agg(
        *to_aliased_columns(
            {"by_day": f"map_from_entries(collect_list(({date_col}, {value_col})))"}
        )
    )
    array_expr = let(
        "known",
        "by_day",
        "transform(sequence(span.first_date, span.last_date), day -> known[day])",
    )
    return by_day_df.withColumn("span", date_range).selectExpr(
        entity_col, "span.*", f"{array_expr} AS {output_col}"
    )


def pack_arrays(df: DataFrame, column_groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns with one array column, at the position of the group's first column."""
    array_exprs = {
        columns[0]: f"{array(columns)} AS {name}"
        for name, columns in column_groups.items()
    }
    packed_cols = {column for columns in column_groups.values() for column in columns}
    return df.selectExpr(
        *[
            array_exprs.get(name, name)
            for name in df.columns
            if name in array_exprs or name not in packed_cols
        ]
    )


def unpack_arrays(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Expand each array into one column per element; the inverse of `pack_arrays`."""
    element_exprs = {
        name: [f"get({name}, {i}) AS {column}" for i, column in enumerate(columns)]
        for name, columns in column_groups.items()
    }
    return df.selectExpr(
        *[expr for name in df.columns for expr in element_exprs.get(name, [name])]
    )
