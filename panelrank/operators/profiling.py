"""Data profiling reports: column statistics, value distributions and cardinalities."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.dates import epoch_micros
from panelrank.functions.numeric import unsigned_bits
from panelrank.functions.sql import array, assign, literal, to_aliased_columns
from panelrank.operators.ordering import with_row_number, with_running_totals
from panelrank.operators.quantiles import QUARTILES, describe_counts
from panelrank.operators.reshape import restore_column_names, stack_columns
from panelrank.operators.skew import MERGE_GROUP
from panelrank.sources.tables import create_local_dataframe

# Sketch sizes, for standard errors of 0.8% in distinct counts and 0.01% in the rank of a quantile.
HLL_BITS = 14
KLL_SIZE = 12_000

_SUMMARY_COLUMNS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def approx_distinct(value_expr: str) -> str:
    """Build a SQL aggregate for the approximate distinct count of an integer or string expression.

    The HLL sketch is unioned with itself because a merged sketch's estimate is independent of input order.
    """
    sketch = f"hll_sketch_agg({value_expr}, {HLL_BITS})"
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def approx_quantiles(
    value_expr: str, quantiles: Sequence[float], data_type: str = "double"
) -> str:
    """Build a SQL aggregate for approximate quantiles of a double or bigint, as an array of observed values."""
    sketch = f"kll_sketch_agg_{data_type}({value_expr}, {KLL_SIZE})"
    return f"kll_sketch_get_quantile_{data_type}({sketch}, {array(map(literal, quantiles))})"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the type, null percentage, distinct count, moments and quartiles of numeric and timestamp columns.

    All statistics are exact and derived from one table of value counts. Timestamps get only count-based statistics.
    """
    counts_df = (
        _unpivot_values(df, df.columns)
        .groupBy("column_no", "value", "remainder")
        .agg(F.expr("count(*) AS frequency"))
    )
    stats_df = _column_metadata(df, df.columns).join(
        describe_counts(counts_df, ["column_no"], QUARTILES), "column_no", "left"
    )
    profile_df = stats_df.fillna(0, ["n_values", "n_distinct"]).withColumn(
        "n_rows", df.groupBy().count().scalar()
    )
    return profile_df.selectExpr(
        "column_name",
        "data_type",
        "n_values",
        "n_distinct",
        "try_divide(100D * (n_rows - n_values), n_rows) AS null_percent",
        *[
            f"if(data_type = 'timestamp_ntz', NULL, {name}) AS {name}"
            for name in _SUMMARY_COLUMNS
        ],
    )


def sketch_columns(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each column's exact count, min and max, with its approximate distinct count and quantiles.

    Only sketches and partial aggregates are shuffled.
    """
    partial_aggs = {
        "n_values": "count(*)",
        "distinct_values": f"hll_sketch_agg(xxhash64(value, remainder), {HLL_BITS})",
        "min_value": "min(value)",
        "ranks": f"kll_sketch_agg_double(value, {KLL_SIZE})",
        "max_value": "max(value)",
    }
    merged_kll = f"kll_merge_agg_double(ranks, {KLL_SIZE})"
    final_aggs = {
        "n_values": "sum(n_values)",
        "n_distinct": "hll_sketch_estimate(hll_union_agg(hll_union(distinct_values, distinct_values)))",
        "min_value": "min(min_value)",
        "points": f"kll_sketch_get_quantile_double({merged_kll}, {array(map(literal, quantiles.values()))})",
        "max_value": "max(max_value)",
    }
    partial_df = (
        assign(_unpivot_values(df, columns), {"tasks": MERGE_GROUP})
        .groupBy("column_no", "tasks")
        .agg(*to_aliased_columns(partial_aggs))
    )
    stats_df = partial_df.groupBy("column_no").agg(*to_aliased_columns(final_aggs))
    return (
        _column_metadata(df, columns)
        .join(stats_df, "column_no", "left")
        .fillna(0, ["n_values", "n_distinct"])
        .selectExpr(
            "column_name",
            "n_values",
            "n_distinct",
            "min_value",
            *[f"points[{i}] AS {name}" for i, name in enumerate(quantiles)],
            "max_value",
        )
    )


def value_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``row_share`` for each ``column_value`` among a column's non-null values."""
    counts_df = (
        stack_columns(df, columns)
        .groupBy("column_no", "value")
        .agg(F.expr("count(*) AS n_rows"))
    )
    totals_df = with_running_totals(
        counts_df, ["column_no"], ["value"], {}, {"total": "n_rows"}
    )
    shares_df = totals_df.selectExpr(
        "column_no", "value AS column_value", "n_rows", "n_rows / total AS row_share"
    )
    return restore_column_names(shares_df, columns)


def distinct_shares(df: DataFrame, unit_col: str, columns: Sequence[str]) -> DataFrame:
    """Count distinct units (``n_units``) per column and value, with their ``share`` of all units and rank (``place``)."""
    distinct_df = df.select(unit_col, *columns).distinct()
    counts_df = (
        stack_columns(distinct_df, columns, [unit_col])
        .distinct()
        .groupBy("column_no", "value")
        .agg(F.expr("count(*) AS n_units"))
    )
    ranked_df = with_row_number(
        counts_df, ["column_no"], [F.desc("n_units"), "value"], "place"
    )
    total_units = df.select(unit_col).distinct().groupBy().count().scalar()
    return restore_column_names(
        ranked_df.withColumn("share", F.col("n_units") / total_units), columns
    )


def id_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each ID column's cardinality (one-hot width), max ID, embedding table size and unsigned bit width."""
    agg_exprs = {
        "n_distinct": "count(*)",
        "max_id": "max(value)",
        "embedding_size": "try_add(max(value), 1)",
        "unsigned_bits": unsigned_bits("min(value)", "max(value)"),
    }
    stats_df = (
        stack_columns(df, columns)
        .distinct()
        .groupBy("column_no")
        .agg(*to_aliased_columns(agg_exprs))
    )
    report_df = _column_metadata(df, columns).join(stats_df, "column_no", "left")
    return report_df.select("column_name", *agg_exprs).fillna(0, ["n_distinct"])


def class_means(
    df: DataFrame, columns: Sequence[str], classes: Mapping[str, str]
) -> DataFrame:
    """Return one row per column with its mean in each class; `classes` maps output names to SQL conditions."""
    means_expr = array(
        f"struct({literal(column)} AS column_name, "
        + ", ".join(
            f"avg({column}) FILTER (WHERE {condition}) AS {name}"
            for name, condition in classes.items()
        )
        + ")"
        for column in columns
    )
    return df.agg(F.expr(f"inline({means_expr})"))


def variation(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``n_rows``, ``n_values``, ``mean``, sample ``std`` and coefficient of ``variation``."""
    agg_exprs = {
        "n_rows": "count(*)",
        "n_values": f"count({value_col})",
        "mean": f"avg({value_col})",
        "std": f"stddev({value_col})",
    }
    return assign(
        df.groupBy(*keys).agg(*to_aliased_columns(agg_exprs)),
        {"variation": "try_divide(std, mean)"},
    )


def _column_metadata(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    records = [(i, name, dtypes[name]) for i, name in enumerate(columns)]
    return create_local_dataframe(
        df.sparkSession, records, "column_no int, column_name string, data_type string"
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot non-null values as doubles. ``remainder`` holds the low bits that a bigint can lose in the cast."""
    dtypes = dict(df.dtypes)
    numeric_exprs = [
        epoch_micros(name) if dtypes[name] == "timestamp_ntz" else name
        for name in columns
    ]
    bigint_indices = [
        i
        for i, name in enumerate(columns)
        if dtypes[name] in ("bigint", "timestamp_ntz")
    ]
    low_bit_exprs = [
        f"int({numeric_exprs[i]} & 4095) AS _low{i}" for i in bigint_indices
    ]
    when_clauses = " ".join(f"WHEN {i} THEN _low{i}" for i in bigint_indices)
    return stack_columns(
        df, [f"double({expr})" for expr in numeric_exprs], low_bit_exprs
    ).selectExpr(
        "column_no",
        "value",
        f"{f'CASE column_no {when_clauses} ELSE 0 END' if when_clauses else 0} AS remainder",
    )
