"""Ranks, running totals and dense indexing that avoid sorting a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.sql import assign, to_aliased_columns
from panelrank.operators.skew import (
    GROUP,
    SLICE,
    is_small,
    slice_count,
    slice_in_order,
    split_large_groups,
    task_count,
)

Order = Sequence[str | Column]
Amounts = Mapping[str, str]


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running: Amounts,
    overall: Amounts | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add per-group sums of non-null amounts: cumulative sums for `running` and group totals for `overall`.

    `order_by` must be unique within a group. Large groups are summed per slice, and each slice is then
    offset by the total of the preceding slices. Without keys, the table is treated as one large group.
    """
    overall = overall or {}
    if not keys:
        return _sliced_totals(
            df, keys, order_by, running, overall, 2 if is_small(df) else task_count(df)
        )
    split = split_large_groups(df, keys, probe)
    totals_df = _window_totals(split.regular, keys, order_by, running, overall)
    if split.large is None:
        return totals_df
    n_slices = slice_count(df, split.large_rows)
    return totals_df.unionByName(
        _sliced_totals(split.large, keys, order_by, running, overall, n_slices)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a one-based bigint row number within each group."""
    return with_running_totals(df, keys, order_by, {output_col: "1"}, probe=probe)


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most `k` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def dense_index(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Return the distinct values of a column with a zero-based index in ascending order."""
    numbered_df = with_row_number(df.select(column).distinct(), [], [column], index_col)
    return assign(numbered_df, {index_col: f"{index_col} - 1"})


def _window_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running: Amounts,
    overall: Amounts,
) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: F.expr(f"sum({amount})").over(window)
            for amounts, window in ((running, running_window), (overall, full_window))
            for name, amount in amounts.items()
        }
    )


def _sliced_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    running: Amounts,
    overall: Amounts,
    n_slices: int,
) -> DataFrame:
    sliced_df = slice_in_order(df, keys, order_by, n_slices)
    sum_exprs = {
        name: f"sum({amount})" for name, amount in {**running, **overall}.items()
    }
    prior_window = f"PARTITION BY {GROUP} ORDER BY {SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        sliced_df.groupBy(GROUP, SLICE)
        .agg(*to_aliased_columns(sum_exprs))
        .selectExpr(
            GROUP,
            SLICE,
            *[
                f"coalesce(sum({name}) OVER ({prior_window}), 0) AS _before_{name}"
                for name in running
            ],
            *[f"sum({name}) OVER (PARTITION BY {GROUP}) AS {name}" for name in overall],
        )
    )
    # A single group has only one offset row per slice. Without the broadcast hint, Spark reshuffles
    # all rows before it detects how small the offsets table is.
    offsets_df = offsets_df if keys else F.broadcast(offsets_df)
    local_totals_df = _window_totals(
        sliced_df.repartitionById(n_slices, SLICE),
        [GROUP, SLICE],
        order_by,
        running,
        {},
    )
    totals_df = assign(
        local_totals_df.join(offsets_df, [GROUP, SLICE]),
        {name: f"{name} + _before_{name}" for name in running},
    )
    return totals_df.drop(GROUP, SLICE, *[f"_before_{name}" for name in running])
