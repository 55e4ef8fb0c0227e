"""Expanding-window statistics over each row's history: the row and all preceding rows in its group.

Counts, min/max and moments use window functions. Quartiles use an O(n log n) numpy selection
instead, because a windowed ``percentile`` re-sorts the whole history for every row. A history too
large for one task is split into time slices, and each slice receives only the preceding values
that can determine one of its quartiles.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from panelrank.functions.sql import assign, listed, literal, to_aliased_columns
from panelrank.operators.batches import matrix_to_list_column
from panelrank.operators.buckets import BucketedTable
from panelrank.operators.joins import join_lookup, union_all
from panelrank.operators.ordering import with_row_number, with_running_totals
from panelrank.operators.skew import (
    GROUP,
    SLICE,
    slice_count,
    slice_in_order,
    split_large_groups,
    repartition_by_keys,
)
from panelrank.session import run_concurrently
from panelrank.sources.workspace import materialize

STATISTICS = ("last", "min", "max", "median", "mean", "p25", "p75", "std", "count")

# Flag column that sorts stored historical rows before new rows.
IS_NEW = "_is_new"

_QUARTILES = {"_p25": 0.25, "_median": 0.5, "_p75": 0.75}
_BANDS_PER_SLICE = 4

# Bands form a tree with a fan-out of 2 ** _BAND_TREE_BITS.
_BAND_TREE_BITS = 8

# Approximate quartiles split a history into blocks of at most 1/128 of the preceding rows and keep 256 values each.
# The rank error is at most 0.75/128 from the incomplete block plus 0.5/256 from downsampling, under 0.8% in total.
_SUMMARY_BITS = 8


def with_expanding_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    suffix: str,
    drop_copies: bool = False,
    past: BucketedTable | None = None,
) -> DataFrame:
    """Add ``STATISTIC_SUFFIX`` for each of `STATISTICS`, over an expanding window of a non-null double column.

    ``last`` is the previous row's value (the first row uses its own), and ``std`` is the sample standard deviation
    (0 for the first row). Quartiles are exact. `order_by` sorts ascending and must be unique within a group, except
    for duplicates that `drop_copies` removes in the same shuffle. `rows` should be cheap to scan twice.

    Historical rows in `past` contribute to the statistics but are not returned. Only groups that have new rows are
    used, and their historical rows stay in their buckets unless the group is skewed.
    """

    def prepare_rows(df: DataFrame) -> DataFrame:
        return (df.distinct() if drop_copies else df).fillna(False, IS_NEW)

    new_df = rows.selectExpr("*", f"true AS {IS_NEW}")
    split = (
        past.meet(new_df) if past else split_large_groups(new_df, keys, is_cheap=True)
    )
    result = _with_unsliced_statistics(
        prepare_rows(
            split.regular if past else repartition_by_keys(split.regular, keys)
        ),
        keys,
        order_by,
        value,
    )
    if split.large is not None:
        n_slices = slice_count(rows, split.large_rows)
        sliced_df = slice_in_order(prepare_rows(split.large), keys, order_by, n_slices)
        rows_per_band = max(1, split.large_rows // (n_slices * _BANDS_PER_SLICE))
        result = result.unionByName(
            _with_sliced_statistics(sliced_df, n_slices, order_by, value, rows_per_band)
        )
    quartile_exprs = {
        name: f"get(_quartiles, {i})" for i, name in enumerate(_QUARTILES)
    }
    result = assign(
        result,
        {**quartile_exprs, "_std": "if(_count = 1, 0D, sqrt(_squares / (_count - 1)))"},
    )
    return result.filter(IS_NEW).selectExpr(
        *rows.columns, *[f"_{name} AS {name}_{suffix}" for name in STATISTICS]
    )


def with_approximate_quartiles(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    suffix: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add an expanding ``count_SUFFIX``, plus ``p25``, ``median`` and ``p75`` with a rank error within 0.8%.

    A row's quartiles are computed from evenly spaced samples of each completed block in its history. This summary
    grows logarithmically with the history and depends on nothing else. Keys and values must not be null.
    """

    def block_size_expr(count_expr: str) -> str:
        return (
            f"shiftleft(1L, greatest(length(bin({count_expr})) - {_SUMMARY_BITS}, 0))"
        )

    numbered_df = materialize(with_row_number(rows, keys, order_by, "_count", probe))
    block_size = block_size_expr("_count - 1")
    weight_expr = f"greatest(shiftright({block_size}, {_SUMMARY_BITS}), 1) AS _weight"
    blocks_df = numbered_df.selectExpr(
        *keys,
        value,
        "_count",
        f"_count + pmod(-_count, {block_size}) AS _end",
        weight_expr,
    )
    ranked_df = with_row_number(
        blocks_df, [*keys, "_end"], [value, "_count"], "_rank", probe=blocks_df
    )
    summary_agg = F.sort_array(
        F.collect_list(F.struct("_end", value, "_weight"))
    ).alias("summary")
    summaries_df = (
        ranked_df.filter("(_rank - 1) % _weight = _weight div 2")
        .groupBy(*keys)
        .agg(summary_agg)
    )
    quartiles_udf = F.arrow_udf(
        _quartiles_at_block_ends,
        "array<struct<_end: bigint, _quartiles: array<double>>>",
    )
    aligned_df = numbered_df.selectExpr(
        "*", f"_count - _count % {block_size_expr('_count')} AS _end"
    )
    joined_df = join_lookup(
        aligned_df,
        summaries_df.select(*keys, F.inline(quartiles_udf("summary"))),
        [*keys, "_end"],
    )
    quartile_exprs = [
        f"_quartiles[{i}] AS {name[1:]}_{suffix}" for i, name in enumerate(_QUARTILES)
    ]
    return joined_df.selectExpr(
        *rows.columns, f"_count AS count_{suffix}", *quartile_exprs
    )


def _quartiles_at_block_ends(summaries: pa.Array) -> pa.Array:
    block_ends, values, weights = (
        field.to_numpy() for field in summaries.flatten().flatten()
    )
    offsets = np.concatenate([[0], np.cumsum(summaries.value_lengths().to_numpy())])
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    cum_weights = np.concatenate([[0], np.cumsum(weights)])
    end_indices = np.flatnonzero(cum_weights[1:] - cum_weights[starts] == block_ends)
    quartiles = matrix_to_list_column(
        _quartiles(
            values,
            weights,
            starts[end_indices],
            end_indices + 1,
            block_ends[end_indices],
        )
    )
    entries = pa.StructArray.from_arrays(
        [block_ends[end_indices], quartiles], ["_end", "_quartiles"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(end_indices, offsets), entries)


def _with_window_moments(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    window_spec = f"PARTITION BY {listed(keys)} ORDER BY {listed(order_by)}"
    expanding_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return rows.selectExpr(
        "*",
        f"count(*) {expanding_window} AS _count",
        f"min({value}) {expanding_window} AS _min",
        f"max({value}) {expanding_window} AS _max",
        f"avg({value}) {expanding_window} AS _mean",
        f"var_pop({value}) {expanding_window} * count(*) {expanding_window} AS _squares",
        f"coalesce(lag({value}) OVER ({window_spec}), {value}) AS _last",
    )


def _with_unsliced_statistics(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add moments and quartiles. Only the UDF inputs are sent to Python, in window order; the rest stay in the JVM."""

    @F.arrow_udf(ArrayType(DoubleType()))
    def quartiles_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for counts, values, is_new in _rebatch_by_history(batches):
            if counts[0] != 1 or ((counts[1:] != 1) & (np.diff(counts) != 1)).any():
                raise RuntimeError(
                    "The rows of a history did not arrive whole and in order."
                )
            ends = np.flatnonzero(is_new) + 1
            sizes = counts[is_new]
            yield _quartiles_for_new_rows(
                _quartiles(values, np.ones_like(counts), ends - sizes, ends, sizes),
                is_new,
            )

    moments_df = _with_window_moments(rows, keys, order_by, value).sortWithinPartitions(
        *keys, *order_by
    )
    # Each result depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    return moments_df.withColumn(
        "_quartiles", quartiles_udf.asNondeterministic()("_count", value, IS_NEW)
    )


def _with_sliced_statistics(
    sliced_df: DataFrame,
    n_slices: int,
    order_by: Sequence[str],
    value: str,
    rows_per_band: int,
) -> DataFrame:
    def add_quartiles(current: pa.Table, past: pa.Table) -> pa.Table:
        current = current.sort_by("_count")
        counts = current["_count"].to_numpy()
        is_new = current[IS_NEW].to_numpy()
        values = np.concatenate([past["value"].to_numpy(), current[value].to_numpy()])
        weights = np.concatenate([past["weight"].to_numpy(), np.ones_like(counts)])
        ends = past.num_rows + np.flatnonzero(is_new) + 1
        quartiles = _quartiles(
            values, weights, np.zeros_like(ends), ends, counts[is_new]
        )
        return current.append_column(
            "_quartiles", _quartiles_for_new_rows(quartiles, is_new)
        )

    prior_moments_df, band_counts_df = run_concurrently(
        sliced_df.sparkSession,
        lambda: materialize(_prior_slice_moments(sliced_df, order_by, value)),
        lambda: materialize(_banded_counts(sliced_df, value, rows_per_band)),
    )
    local_moments_df = _with_window_moments(
        sliced_df.repartitionById(n_slices, SLICE), [GROUP, SLICE], order_by, value
    )
    mean_delta = "(coalesce(_past_mean, _mean) - _mean)"
    past_fraction = "(_past_rows / (_past_rows + _count))"
    merge_exprs = {
        "_count": "_past_rows + _count",
        "_min": "least(_past_min, _min)",
        "_max": "greatest(_past_max, _max)",
        "_mean": f"_mean + {mean_delta} * {past_fraction}",
        "_squares": f"_squares + _past_squares + pow({mean_delta}, 2) * _count * {past_fraction}",
        "_last": "if(_count = 1, coalesce(_past_last, _last), _last)",
    }
    moments_df = assign(
        local_moments_df.join(prior_moments_df, [GROUP, SLICE]), merge_exprs
    ).select(*local_moments_df.columns)
    past_df = _summarize_prior_slices(band_counts_df, prior_moments_df).repartitionById(
        n_slices, SLICE
    )
    cogrouped = moments_df.groupBy(GROUP, SLICE).cogroup(past_df.groupBy(GROUP, SLICE))
    schema = moments_df.schema.toNullable().add("_quartiles", ArrayType(DoubleType()))
    return cogrouped.applyInArrow(add_quartiles, schema).drop(GROUP, SLICE)


def _prior_slice_moments(
    sliced_df: DataFrame, order_by: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and slice, with the slice's row count and the moments of all preceding slices."""
    slice_aggs = {
        "n": "count(*)",
        "low": f"min({value})",
        "high": f"max({value})",
        "mean": f"avg({value})",
        "squares": f"var_pop({value}) * count(*)",
        "closing": f"max_by({value}, struct({listed(order_by)}))",
    }
    window_spec = f"PARTITION BY {GROUP} ORDER BY {SLICE}"
    prior_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # Center the means on the first slice's mean to keep the sums of squares small.
    slices_df = (
        sliced_df.groupBy(GROUP, SLICE)
        .agg(*to_aliased_columns(slice_aggs))
        .selectExpr("*", f"first(mean) OVER ({window_spec}) AS base")
    )
    prior_count = f"sum(n) {prior_window}"
    centered_sum = f"sum(n * (mean - base)) {prior_window}"
    return slices_df.selectExpr(
        GROUP,
        SLICE,
        "n AS _own_rows",
        f"coalesce({prior_count}, 0) AS _past_rows",
        f"min(low) {prior_window} AS _past_min",
        f"max(high) {prior_window} AS _past_max",
        f"base + {centered_sum} / {prior_count} AS _past_mean",
        f"greatest(sum(squares + n * pow(mean - base, 2)) {prior_window} - pow({centered_sum}, 2) / {prior_count}, 0D) AS _past_squares",
        f"lag(closing) OVER ({window_spec}) AS _past_last",
    )


def _banded_counts(sliced_df: DataFrame, value: str, rows_per_band: int) -> DataFrame:
    """Count rows per slice and value, and assign each value a band: a value range of about `rows_per_band` rows."""
    values_df = sliced_df.selectExpr(GROUP, SLICE, f"{value} AS value")
    weight_agg = to_aliased_columns({"weight": "count(*)"})
    totals_df = (
        values_df.groupBy(GROUP, "value")
        .agg(*weight_agg)
        .withColumnRenamed(GROUP, "history")
    )
    ranked_df = with_running_totals(
        totals_df, ["history"], ["value"], {"through": "weight"}
    )
    bands_df = ranked_df.selectExpr(
        f"history AS {GROUP}",
        "value",
        f"(through - weight) div {rows_per_band} AS band",
    )
    return (
        values_df.groupBy(GROUP, SLICE, "value")
        .agg(*weight_agg)
        .join(bands_df, [GROUP, "value"])
    )


def _summarize_prior_slices(cells: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Summarize all rows preceding each slice as weighted values.

    A slice of b rows can shift a quartile by at most b ranks. Each slice traverses the band tree and expands only
    the nodes in that rank range, down to individual values. Every other node is collapsed to one of its values with
    the node's total weight. A slice therefore visits only a few nodes per level, regardless of the number of slices.
    """
    n_band_bits = (cells.agg(F.max("band")).first()[0] or 1).bit_length()
    final_ranks = [
        f"{literal(q)} * (_past_rows + _own_rows - 1)" for q in _QUARTILES.values()
    ]
    in_rank_range = " OR ".join(
        f"(below <= {rank} + 1 AND below + weight >= {rank} - _own_rows)"
        for rank in final_ranks
    )
    prior_window = f"OVER (PARTITION BY {GROUP}, band ORDER BY {SLICE} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sibling_window = f"OVER (PARTITION BY {GROUP}, {SLICE}, shiftright(band, {_BAND_TREE_BITS}) ORDER BY band)"

    frontier_df = slices_df.selectExpr(
        GROUP, SLICE, "_past_rows", "_own_rows", "0L AS below", "0L AS band"
    )
    collapsed_dfs = []
    for shift in reversed(range(0, n_band_bits, _BAND_TREE_BITS)):
        counts = cells.groupBy(GROUP, SLICE, F.shiftright("band", shift).alias("band"))
        counts = counts.agg(
            *to_aliased_columns({"weight": "sum(weight)", "value": "min(value)"})
        )
        children = f"sequence(shiftleft(band, {_BAND_TREE_BITS}), shiftleft(band + 1, {_BAND_TREE_BITS}) - 1)"
        combined_df = union_all(
            [assign(frontier_df, {"band": f"explode({children})"}), counts]
        )
        prior_counts_df = assign(
            combined_df,
            {
                "weight": f"sum(weight) {prior_window}",
                "value": f"min(value) {prior_window}",
            },
        ).dropna()
        nodes_df = materialize(
            assign(
                prior_counts_df,
                {"below": f"below + sum(weight) {sibling_window} - weight"},
            )
        )
        collapsed_dfs.append(
            nodes_df.filter(f"NOT ({in_rank_range})").select(
                GROUP, SLICE, "value", "weight"
            )
        )
        frontier_df = nodes_df.filter(in_rank_range).drop("weight", "value")

    exact_df = (
        cells.withColumnRenamed(SLICE, "source")
        .join(frontier_df, [GROUP, "band"])
        .filter(f"source < {SLICE}")
    )
    return union_all(
        [
            exact_df.groupBy(GROUP, SLICE, "value").agg(
                *to_aliased_columns({"weight": "sum(weight)"})
            ),
            *collapsed_dfs,
        ]
    )


def _rebatch_by_history(
    batches: Iterator[Sequence[pa.Array]],
) -> Iterator[list[np.ndarray]]:
    """Regroup sorted batches so that no history spans two batches. The first column must be the running count."""
    buffered = []
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch]
        buffered = (
            [np.append(*parts) for parts in zip(buffered, columns, strict=True)]
            if buffered
            else columns
        )
        if split_idx := len(buffered[0]) - buffered[0][-1]:
            yield [column[:split_idx] for column in buffered]
            buffered = [column[split_idx:] for column in buffered]
    if buffered:
        yield buffered


def _quartiles_for_new_rows(quartiles: np.ndarray, is_new: np.ndarray) -> pa.Array:
    """Build a list column with quartiles for new rows and empty arrays for all other rows."""
    return pa.ListArray.from_arrays(
        np.append(0, is_new.cumsum()) * len(_QUARTILES), quartiles.ravel()
    )


def _quartiles(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute the three quartiles of each weighted range ``values[start:end]``, given its total weight in `counts`."""
    positions = np.outer(list(_QUARTILES.values()), counts - 1)
    ranks = np.stack([np.floor(positions), np.ceil(positions)]).astype(np.int64)
    lower, upper = select_in_ranges(values, weights, starts, ends, ranks)
    return (lower + (positions - ranks[0]) * (upper - lower)).T


def select_in_ranges(
    values: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
) -> np.ndarray:
    """Return the value at a zero-based weighted rank in each of the given ranges of an array.

    All ranges traverse a wavelet matrix together, resolving one bit of the result per step.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    for bit in reversed(range(max(1, (len(unique_values) - 1).bit_length()))):
        is_low = (codes >> bit) & 1 == 0
        low_counts = np.concatenate([[0], np.cumsum(is_low)])
        low_weights = np.concatenate([[0], np.cumsum(weights * is_low)])
        weight_below = low_weights[ends] - low_weights[starts]
        in_high_branch = ranks >= weight_below
        ranks = ranks - weight_below * in_high_branch
        low_starts = low_counts[starts]
        low_ends = low_counts[ends]
        starts = np.where(
            in_high_branch, low_counts[-1] + starts - low_starts, low_starts
        )
        ends = np.where(in_high_branch, low_counts[-1] + ends - low_ends, low_ends)
        sort_order = np.argsort(~is_low, kind="stable")
        codes = codes[sort_order]
        weights = weights[sort_order]
    return unique_values[codes[starts]]
