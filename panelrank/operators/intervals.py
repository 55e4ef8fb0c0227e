"""Interval overlap joins and aggregations between two large tables.

An interval is a pair of integer columns holding its inclusive start and end, such as day numbers. An interval with a
null key or endpoint, or that ends before it starts, overlaps nothing. Neither operator compares all intervals of a
key, explodes a long interval into its units, or requires one side to fit in memory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import array, assign, to_aliased_columns
from panelrank.operators.joins import (
    TILE_COLUMNS,
    salt_both_sides,
    join_lookup,
    union_all,
)
from panelrank.operators.ordering import with_running_totals
from panelrank.sources.workspace import materialize

SpanColumns = tuple[str, str]

# Bin width grows by a factor of 2 ** _LEVEL_BITS per level.
_LEVEL_BITS = 2

_CELL = ["_host", "_shift", "_bin"]


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spans: tuple[SpanColumns, SpanColumns],
) -> DataFrame:
    """Join rows with equal keys and overlapping `spans`, returning each pair exactly once.

    Each interval is assigned the level whose bins are just wide enough for it to span at most two. A pair is matched
    only at the level of its longer interval, whose side is ``_host``, so a row is replicated to at most two bins per
    level in use. Skewed bins are salted. Both tables should be cheap to scan and share only the key columns.
    """
    sides = [
        df.filter(f"{start} <= {end}").selectExpr("*", f"{_shift(start, end)} AS _own")
        for df, (start, end) in zip((left, right), spans, strict=True)
    ]
    used_levels = [side.agg(F.collect_set("_own")).first()[0] for side in sides]
    binned_dfs = []
    for side_idx, (side, (start, end)) in enumerate(zip(sides, spans, strict=True)):
        # When both intervals are at the same level, `_host` is the right side.
        join_levels = f"filter(CAST({array(map(str, used_levels[1 - side_idx]))} AS ARRAY<INT>), shift -> shift >= _own + {side_idx})"
        levels_df = side.selectExpr(
            "* EXCEPT (_own)",
            f"posexplode(array(_own) || {join_levels}) AS (_host, _shift)",
        )
        bins_expr = f"explode(sequence(shiftright(bigint({start}), _shift), shiftright(bigint({end}), _shift)))"
        binned_dfs.append(
            assign(
                levels_df,
                {
                    "_host": f"if(_host = 0, {side_idx}, {1 - side_idx})",
                    "_bin": bins_expr,
                },
            )
        )

    binned_left, binned_right = salt_both_sides(*binned_dfs, [*keys, *_CELL])
    (left_start, left_end), (right_start, right_end) = spans
    overlap_start = f"bigint(greatest({left_start}, {right_start}))"
    overlap_starts_in_bin = f"{overlap_start} <= least({left_end}, {right_end}) AND shiftright({overlap_start}, _shift) = _bin"
    return (
        binned_left.join(binned_right, [*keys, *_CELL, *TILE_COLUMNS])
        .filter(overlap_starts_in_bin)
        .drop(*_CELL, *TILE_COLUMNS)
    )


def sum_overlapping(
    queries_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    span: SpanColumns,
    amounts: Mapping[str, str],
    overlap_col: str,
) -> DataFrame:
    """Add to each query row the summed integer `amounts` of overlapping intervals, and the total overlap length.

    No pairs are generated, so the cost is one sort regardless of the number of overlaps. The intervals overlapping a
    query are those that start by its end minus those that end before its start, and running totals per key give both.
    The overlap length is written to `overlap_col`. Rows with no overlap get zeros. `queries_df` is scanned twice.
    """
    start, end = span
    endpoints_expr = (
        f"explode(map(bigint({start}), 1, bigint({end}) + 1, -1)) AS (_at, _change)"
    )
    changes_df = intervals_df.filter(f"{start} <= {end}").select(
        *keys, *to_aliased_columns(amounts), F.expr(endpoints_expr)
    )
    query_points_df = queries_df.filter(f"{start} <= {end}").selectExpr(
        *keys, f"explode(array({start}, {end})) AS _at"
    )
    deltas = {"_open": "_change", "_lag": "_change * _at"}
    for name in amounts:
        deltas |= {
            f"_started_{name}": f"if(_change > 0, {name}, 0)",
            f"_ended_{name}": f"if(_change < 0, {name}, 0)",
        }
    delta_aggs = to_aliased_columns(
        {f"{name}_here": f"coalesce(sum({delta}), 0)" for name, delta in deltas.items()}
    )
    events_df = (
        union_all([changes_df, query_points_df]).groupBy(*keys, "_at").agg(*delta_aggs)
    )
    totals_df = materialize(
        with_running_totals(
            events_df, keys, ["_at"], {name: f"{name}_here" for name in deltas}
        )
    )

    # The total length covered before a point is the point times the number of open intervals, minus `_lag`.
    start_exprs = [
        f"_at AS {start}",
        "_open * _at - _lag AS _before",
        *(f"_ended_{name}" for name in amounts),
    ]
    end_exprs = [
        f"_at AS {end}",
        "_open * (_at + 1) - _lag AS _through",
        *(f"_started_{name}" for name in amounts),
    ]
    joined_df = queries_df
    for endpoint, exprs in ((start, start_exprs), (end, end_exprs)):
        joined_df = join_lookup(
            joined_df,
            totals_df.selectExpr(*keys, *exprs),
            [*keys, endpoint],
            probe=queries_df,
        )
    sum_exprs = {name: f"_started_{name} - _ended_{name}" for name in amounts} | {
        overlap_col: "_through - _before"
    }
    output_exprs = {
        name: f"if({start} <= {end}, coalesce({expr}, 0), 0)"
        for name, expr in sum_exprs.items()
    }
    return joined_df.select(*queries_df.columns, *to_aliased_columns(output_exprs))


def _shift(start: str, end: str) -> str:
    """Return a SQL expression for the right shift that maps a position to its bin at the interval's level."""
    n_bits = f"length(bin(coalesce(try_subtract(bigint({end}), bigint({start})), -1)))"
    return f"least({n_bits} + pmod(-{n_bits}, {_LEVEL_BITS}), 63)"
