"""Encoders that convert IDs and tokens to numeric model features."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.numeric import null_filled_array
from panelrank.functions.sql import (
    array,
    assign,
    let,
    listed,
    literal,
    to_aliased_columns,
)
from panelrank.operators.joins import join_lookup
from panelrank.operators.ordering import with_row_number
from panelrank.operators.reshape import stack_columns
from panelrank.operators.skew import input_bytes
from panelrank.session import map_concurrently
from panelrank.settings import BROADCAST_BYTES
from panelrank.sources.workspace import materialize

# Cardinality limit for dense encoding: each row stores a flag per category, and the list is embedded in the query plan.
MAX_DENSE_VALUES = 100_000


def one_hot(df: DataFrame, column: str, categories: Mapping[str, object]) -> DataFrame:
    """Add a dense 0/1 indicator column for each category, given as ``{output column: value}``."""
    return assign(
        df,
        {
            name: f"int({column} <=> {literal(value)})"
            for name, value in categories.items()
        },
    )


def fit_categories(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Return each column's sorted distinct non-null values. Raise ValueError if there are too many to encode densely."""

    def collect_categories(name: str) -> list:
        values = [
            row[0]
            for row in df.select(name)
            .dropna()
            .distinct()
            .orderBy(name)
            .head(MAX_DENSE_VALUES + 1)
        ]
        if len(values) > MAX_DENSE_VALUES:
            raise ValueError(
                f"{name} has more than {MAX_DENSE_VALUES} values. Encode it as a sparse vector."
            )
        return values

    return dict(
        zip(columns, map_concurrently(df.sparkSession, collect_categories, columns))
    )


def one_hot_expr(column: str, categories: Sequence) -> str:
    """Build a SQL expression that one-hot encodes `column` as an array with one 0/1 flag per category."""
    if not categories:
        return "CAST(array() AS ARRAY<INT>)"
    flags = f"array_repeat(0, place - 1) || array_repeat(1, int(place > 0)) || array_repeat(0, {len(categories)} - place)"
    return let(
        "place",
        f"int(coalesce(array_position({array(map(literal, categories))}, {column}), 0))",
        flags,
    )


def with_vector(
    df: DataFrame, columns: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Assemble numeric expressions into a Spark ML vector column, treating nulls as 0."""
    return df.withColumn(
        output_col, array_to_vector(F.expr(null_filled_array(columns)))
    )


def with_sparse_vector(
    df: DataFrame, numeric_columns: Sequence[str], id_columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a sparse vector of the numeric columns followed by a one-hot block for each non-null ID column.

    The vector is stored as ``vector_size``, ``entry_indices`` and ``entry_values``. Indices are 64-bit because
    a block of search IDs overflows the 32-bit indices of Spark ML vectors. IDs are indexed and joined on
    the executors. Only the block sizes, which are also returned, are collected to the driver.
    """
    ids_df = stack_columns(df, id_columns).distinct()
    index_df = materialize(with_row_number(ids_df, ["column_no"], ["value"], "place"))
    cardinalities = dict(index_df.groupBy("column_no").count().collect())
    block_sizes = {
        name: cardinalities.get(column_no, 0)
        for column_no, name in enumerate(id_columns)
    }

    joined_df, offset = df, len(numeric_columns)
    for column_no, name in enumerate(id_columns):
        lookup_df = index_df.filter(f"column_no = {column_no}").selectExpr(
            f"value AS {name}", f"place + {offset - 1} AS _{name}"
        )
        joined_df = join_lookup(joined_df, lookup_df, [name], probe=df)
        offset += block_sizes[name]

    indices = [
        f"if({name} != 0, {i}L, NULL)" for i, name in enumerate(numeric_columns)
    ] + [f"_{name}" for name in id_columns]
    values = [f"nullif(double({name}), 0D)" for name in numeric_columns] + ["1D"] * len(
        id_columns
    )
    vectors_df = joined_df.selectExpr(
        *df.columns,
        f"{offset}L AS vector_size",
        f"array_compact({array(indices)}) AS entry_indices",
        f"array_compact({array(values)}) AS entry_values",
    )
    return vectors_df, block_sizes


def count_tokens(df: DataFrame, tokens_col: str) -> DataFrame:
    """Count non-empty tokens by array position and return (field_no, token, n_lines), with 1-based ``field_no``."""
    exploded_df = df.selectExpr(f"posexplode({tokens_col}) AS (place, token)").filter(
        "token != ''"
    )
    return exploded_df.groupBy(F.expr("place + 1 AS field_no"), "token").agg(
        *to_aliased_columns({"n_lines": "count(*)"})
    )


def build_vocabulary(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Assign a 1-based ``token_id`` per field to tokens seen at least `min_count` times, most frequent first."""
    frequent_df = counts_df.filter(f"n_lines >= {min_count}")
    ranked_df = with_row_number(
        frequent_df, ["field_no"], [F.desc("n_lines"), "token"], "token_id"
    )
    return assign(ranked_df, {"token_id": "int(token_id)"})


def encode_tokens(
    df: DataFrame, key: str, tokens_col: str, n_fields: int, vocab_df: DataFrame
) -> DataFrame:
    """Replace a token array column with ``token_ids``, mapping out-of-vocabulary tokens to 0.

    The vocabulary is materialized to measure its size. If it fits the broadcast threshold, each field uses a
    broadcast join and `df` is not shuffled. Otherwise the tokens are exploded into one salted join, with the
    other columns attached only to each row's first token, and rows are reassembled using map-side aggregation.
    """
    other_columns = [name for name in df.columns if name not in (key, tokens_col)]
    vocab_df = materialize(vocab_df)
    if input_bytes(vocab_df) <= BROADCAST_BYTES.get(df.sparkSession):
        lookup_df = vocab_df.groupBy("token").agg(
            F.expr("map_from_entries(collect_list(struct(field_no, token_id)))")
        )
        fields = range(1, n_fields + 1)
        ids = array(f"coalesce(v{field}._ids[{field}], 0)" for field in fields)
        joins = " ".join(
            f"LEFT JOIN {{known}} v{field} ON v{field}._token = {tokens_col}[{field - 1}]"
            for field in fields
        )
        hint = f"/*+ BROADCAST({listed(f'v{field}' for field in fields)}) */"
        query = f"SELECT {hint} {listed([key, *other_columns])}, {ids} AS token_ids FROM {{rows}} {joins}"
        return df.sparkSession.sql(
            query, rows=df, known=materialize(lookup_df.toDF("_token", "_ids"))
        )

    exploded_df = df.selectExpr(
        key, *other_columns, f"posexplode({tokens_col}) AS (place, token)"
    ).selectExpr(
        key,
        "place + 1 AS field_no",
        "token",
        *[f"if(place = 0, {name}, NULL) AS {name}" for name in other_columns],
    )
    joined_df = join_lookup(
        exploded_df,
        vocab_df.select("field_no", "token", "token_id"),
        ["field_no", "token"],
    )
    ids = array(
        f"coalesce(max(if(field_no = {field}, token_id, NULL)), 0)"
        for field in range(1, n_fields + 1)
    )
    return joined_df.groupBy(key).agg(
        *to_aliased_columns(
            {
                **{name: f"first({name}, true)" for name in other_columns},
                "token_ids": ids,
            }
        )
    )
