"""Joins that choose a strategy based on the measured size of the smaller side."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.sql import listed, literal
from panelrank.operators.skew import (
    GROUP_ROWS,
    find_large_groups,
    input_bytes,
    is_small,
    materialize_if_needed,
)
from panelrank.settings import BROADCAST_BYTES, SLICE_ROWS

TILE_COLUMNS = ("_left_part", "_right_part")

# A stream's hot keys cannot be detected in advance, so every key is salted with this many values.
_STREAM_SALTS = 16


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, handling skewed join keys.

    A lookup derived from large tables is materialized and measured. If it is small enough it is broadcast
    to avoid shuffling `df`. Otherwise the join falls back to `join_salted`.
    """
    lookup_df = materialize_if_needed(lookup_df)
    if input_bytes(lookup_df) <= BROADCAST_BYTES.get(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, how, probe)


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt value.

    `probe` is a cheaper DataFrame to scan for hot keys instead of `df`. `how` can be any join type that does not
    return unmatched lookup rows.
    """
    keys = list(keys)
    if df.isStreaming:
        n_salts = _STREAM_SALTS
        marked_df = df
        marked_lookup_df = lookup_df
    elif hot_keys := find_large_groups(df if probe is None else probe, keys):
        n_salts = (
            f"(coalesce({GROUP_ROWS}, 0) div {SLICE_ROWS.get(df.sparkSession)} + 1)"
        )
        marked_df = hot_keys.mark(df)
        marked_lookup_df = hot_keys.mark(lookup_df)
    else:
        return df.join(lookup_df, keys, how)

    salted_df = marked_df.selectExpr(
        *df.columns, f"pmod(xxhash64({listed(df.columns)}), {n_salts}) AS _salt"
    )
    replicated_df = marked_lookup_df.selectExpr(
        *lookup_df.columns, f"explode(sequence(0L, {n_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salt_both_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add the salt columns `TILE_COLUMNS` to both tables, for a many-to-many join with skew on either side.

    Each side salts its hot keys, and the other side's rows for those keys are replicated for every salt value. Two
    rows with equal keys therefore match on exactly one pair of salts. Both tables should be cheap to scan twice.
    """
    sides = [left, right]
    rows_per_salt = SLICE_ROWS.get(left.sparkSession)
    for salted_idx, (df, salt_col) in enumerate(
        zip((left, right), TILE_COLUMNS, strict=True)
    ):
        hot_keys = None if is_small(df) else find_large_groups(df, keys)
        n_salts = f"(coalesce({GROUP_ROWS}, 0) div {rows_per_salt} + 1)"
        for side_idx, side in enumerate(sides):
            hashed_salt = f"pmod(xxhash64({listed(df.columns)}), {n_salts})"
            all_salts = f"explode(sequence(0L, {n_salts} - 1))"
            marked_df, salt_expr = (
                (
                    hot_keys.mark(side),
                    hashed_salt if side_idx == salted_idx else all_salts,
                )
                if hot_keys
                else (side, "0L")
            )
            sides[side_idx] = marked_df.selectExpr(
                *side.columns, f"{salt_expr} AS {salt_col}"
            )
    return sides


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(
    dfs_by_source: Mapping[str, DataFrame], source_col: str
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {source_col}", "*")
        for name, df in dfs_by_source.items()
    )


def symmetrize_pairs(pairs_df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Emit each unordered pair as both (a, b) and (b, a); a value paired with itself appears once."""
    forward = f"named_struct('{first_col}', {first_col}, '{second_col}', {second_col})"
    backward = f"named_struct('{first_col}', {second_col}, '{second_col}', {first_col})"
    return pairs_df.selectExpr(
        f"inline(array_distinct(array({forward}, {backward})))",
        f"* EXCEPT ({first_col}, {second_col})",
    )
