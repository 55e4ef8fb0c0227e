"""Alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008).

Spark ML's ALS processes all interactions of a user or item in one task, and only supports 32-bit ids. Here the
interactions are range-partitioned once by user and once by item. Each partition receives the factors it needs and
pre-aggregates its ids' normal equation terms, so a typical id yields one row and a hot id one per partition it spans.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.draws import uniform
from panelrank.functions.sql import array, to_aliased_columns
from panelrank.learning.data import choose_num_partitions
from panelrank.operators.batches import matrix_to_list_column, list_column_to_matrix
from panelrank.operators.blocks import Block
from panelrank.operators.parts import Parts, pack_ranges, vector_parts
from panelrank.settings import SLICE_ROWS
from panelrank.sources.workspace import materialize

_MIN_INTERACTIONS_PER_PARTITION = 50_000
_SLICES_PER_PARTITION = 4
_NORMAL_EQUATION_SCHEMA = "products array<double>, sums array<double>, n_likes long"


def fit_implicit_factors(
    likes: DataFrame, n_factors: int, **als_kwargs
) -> tuple[DataFrame, DataFrame]:
    """Return the user and item factors from the final iteration of `iter_als_factors`."""
    *_, final_factors = iter_als_factors(likes, n_factors, **als_kwargs)
    return final_factors


def iter_als_factors(
    likes: DataFrame,
    n_factors: int,
    n_sweeps: int = 50,
    tolerance: float = 0.01,
    confidence: float = 10.0,
    ridge: float = 0.05,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield (user_id, factors) and (item_id, factors) DataFrames after each ALS iteration.

    `likes` must be materialized and contain distinct (user_id, item_id) pairs. Dot products are fitted to 1 for
    observed pairs, with weight 1 + `confidence`, and to 0 for all other pairs, with weight 1. Each id's L2 penalty is
    `ridge` times its interaction count. Iteration stops when the relative decrease in loss falls below `tolerance`.
    """
    likes = likes.selectExpr(
        "bigint(user_id) AS user_id", "bigint(item_id) AS item_id"
    ).dropna()
    triu_idx = np.triu_indices(n_factors)
    gram_expr = array(f"sum(f{i} * f{j})" for i, j in zip(*triu_idx))
    agg_exprs = {
        "products": array(f"sum(products[{i}])" for i in range(len(triu_idx[0]))),
        "sums": array(f"sum(sums[{i}])" for i in range(n_factors)),
        "n_likes": "sum(n_likes)",
    }
    partitions = {
        "user_id": _partition_by_range(likes, "user_id", "item_id"),
        "item_id": _partition_by_range(likes, "item_id", "user_id"),
    }

    def solve_factors(key: str, fixed_df: DataFrame) -> DataFrame:
        other_key = fixed_df.columns[0]
        flat_df = fixed_df.selectExpr(
            other_key, *[f"double(get(factors, {i})) AS f{i}" for i in range(n_factors)]
        )
        gram_triu = np.array(flat_df.agg(F.expr(gram_expr)).first()[0], float)

        def solve_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_likes = batch["n_likes"].to_numpy()
                lhs = np.zeros((batch.num_rows, n_factors, n_factors))
                lhs_triu = gram_triu + confidence * list_column_to_matrix(
                    batch["products"], len(gram_triu)
                )
                lhs[:, triu_idx[0], triu_idx[1]] = lhs[:, triu_idx[1], triu_idx[0]] = (
                    lhs_triu
                )
                lhs += ridge * n_likes[:, None, None] * np.eye(n_factors)
                rhs = (1 + confidence) * list_column_to_matrix(batch["sums"], n_factors)
                factors = np.linalg.solve(lhs, rhs[..., None])[..., 0]
                penalty = ridge * n_likes * (factors**2).sum(axis=1)
                loss = (1 + confidence) * n_likes - (rhs * factors).sum(axis=1)
                columns = [
                    batch[key],
                    matrix_to_list_column(factors.astype(np.float32)),
                    penalty,
                    loss,
                ]
                yield pa.record_batch(columns, [key, "factors", "penalty", "loss"])

        hashed_df = fixed_df.selectExpr(
            f"xxhash64({other_key}) AS other", "factors AS vector"
        )
        fixed_vectors = vector_parts(hashed_df, partitions[key].count, n_factors)
        partial_sums_df = (
            partitions[key]
            .with_vectors(
                fixed_vectors, n_factors, partial(_compute_normal_equation_terms, key)
            )
            .rows(f"{key} long, {_NORMAL_EQUATION_SCHEMA}")
        )
        sums_df = partial_sums_df.groupBy(key).agg(*to_aliased_columns(agg_exprs))
        return materialize(
            sums_df.mapInArrow(
                solve_batches,
                f"{key} long, factors array<float>, penalty double, loss double",
            )
        )

    init_expr = array(
        f"float({uniform(['item_id'], f'factor {i}')} - 0.25)" for i in range(n_factors)
    )
    items_df = materialize(
        likes.select("item_id")
        .distinct()
        .selectExpr("item_id", f"{init_expr} AS factors")
    )
    users_df = solve_factors("user_id", items_df)
    prev_loss = math.inf
    for _ in range(n_sweeps):
        items_df = solve_factors("item_id", users_df)
        users_df = solve_factors("user_id", items_df)
        yield users_df.select("user_id", "factors"), items_df.select(
            "item_id", "factors"
        )
        loss = (
            users_df.select("loss")
            .union(items_df.select("penalty"))
            .agg(F.sum("loss"))
            .first()[0]
        )
        if loss is None or loss >= (1 - tolerance) * prev_loss:
            return
        prev_loss = loss


def _partition_by_range(likes: DataFrame, key: str, other_key: str) -> Parts:
    """Range-partition the interactions by `key`. Each block's ``keys`` are the hashed `other_key` ids."""
    n_likes = likes.count()
    max_rows = _SLICES_PER_PARTITION * SLICE_ROWS.get(likes.sparkSession)
    n_partitions = max(
        choose_num_partitions(n_likes, _MIN_INTERACTIONS_PER_PARTITION),
        math.ceil(n_likes / max_rows),
    )

    def build_block(table: pa.Table) -> Block:
        table = table.sort_by([(key, "ascending"), ("other", "ascending")])
        ids, n_likes = np.unique(table[key].to_numpy(), return_counts=True)
        keys, key_indices = np.unique(table["other"].to_numpy(), return_inverse=True)
        return {
            "ids": ids,
            "n_likes": n_likes,
            "keys": keys,
            "places": key_indices.astype(np.int32),
        }

    hashed_df = likes.selectExpr(key, f"xxhash64({other_key}) AS other")
    return Parts.read(
        pack_ranges(hashed_df, [key, "other"], n_partitions, build_block), n_partitions
    )


def _compute_normal_equation_terms(
    key: str, likes: Block, factors: np.ndarray
) -> pa.Table:
    """Sum the fixed side's factors and their pairwise products for each id in a partition."""
    vectors = factors.T.take(likes["places"], axis=1)
    offsets = likes["n_likes"].cumsum() - likes["n_likes"]
    products = [
        np.add.reduceat(vectors[i] * vectors[j], offsets)
        for i, j in zip(*np.triu_indices(len(vectors)))
    ]
    terms = {
        "products": np.column_stack(products),
        "sums": np.add.reduceat(vectors, offsets, axis=1).T,
    }
    return pa.table(
        {
            key: likes["ids"],
            **{k: matrix_to_list_column(v) for k, v in terms.items()},
            "n_likes": likes["n_likes"],
        }
    )
