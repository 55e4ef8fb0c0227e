"""Exact top-k maximum inner product search that avoids scoring every user-item pair.

Items are indexed in a tree of bounding boxes: coarse cells at the top and a finer tree within each task. Each user
is first scored against the largest-norm items and the boxes furthest along the user's vector, which sets a score
threshold. A box's best corner is an upper bound on its items' scores, so most other boxes are pruned, increasingly
so as the number of items grows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelrank.functions.sql import array, to_aliased_columns
from panelrank.operators.batches import columns_to_matrix, list_column_to_matrix
from panelrank.operators.cells import (
    cell_size,
    fit_cells,
    meet_in_cells,
    with_cells,
    with_home_cell,
)
from panelrank.operators.joins import join_lookup, union_all
from panelrank.operators.kdtree import KDTree, norms
from panelrank.operators.ordering import top_rows, with_row_number
from panelrank.sources.workspace import materialize

# Round scores so that items with equal factors tie regardless of floating-point summation order.
_DECIMALS = 12
_SCORE_TOLERANCE = 2 * 10.0**-_DECIMALS
_N_TOP_NORM_ITEMS = 256
_LEAF_SIZE = 8
_N_TOP_LEAVES = 16
_USER_BATCH_SIZE = 128

_HAS_FACTORS = "exists(factors, x -> x != 0)"


def top_inner_products(
    users_df: DataFrame,
    items_df: DataFrame,
    excluded_df: DataFrame,
    n_factors: int,
    k: int,
) -> DataFrame:
    """Return (user_id, item_rank, item_id, score) for each user's top `k` items, breaking ties by item_id.

    `users_df` and `items_df` must be materialized and contain an id and ``factors``; `excluded_df` lists (user_id,
    item_id) pairs to skip. If either vector is all zeros the score is 0, so the lowest ids are taken without scoring.
    """
    results_df = search_boxes(
        users_df.filter(_HAS_FACTORS),
        items_df.filter(_HAS_FACTORS),
        excluded_df,
        n_factors,
        k,
    )
    complete_users_df = results_df.filter("to_beat > 0").select("user_id")
    incomplete_users_df = users_df.filter(_HAS_FACTORS).join(
        complete_users_df, "user_id", "left_anti"
    )
    candidates_df = union_all(
        [
            results_df.filter("item_id IS NOT NULL"),
            _zero_score_candidates(
                incomplete_users_df,
                items_df.filter(f"NOT {_HAS_FACTORS}"),
                excluded_df,
                k,
            ),
            _zero_score_candidates(
                users_df.filter(f"NOT {_HAS_FACTORS}"), items_df, excluded_df, k
            ),
        ]
    )
    top_k_df = top_rows(
        candidates_df, ["user_id"], [F.desc("score"), "item_id"], k, "item_rank"
    )
    return top_k_df.select("user_id", "item_rank", "item_id", "score")


def search_boxes(
    users_df: DataFrame,
    items_df: DataFrame,
    excluded_df: DataFrame,
    n_factors: int,
    k: int,
) -> DataFrame:
    """Return scored candidates that include each user's top `k`, plus a row per query with its ``n_scored`` count."""
    features = [f"f{i}" for i in range(n_factors)]
    norm_expr = (
        "sqrt(aggregate(factors, 0D, (total, x) -> total + pow(x, 2))) AS length"
    )
    points_df = items_df.selectExpr(
        "item_id",
        norm_expr,
        *[f"double(factors[{i}]) AS {f}" for i, f in enumerate(features)],
    )
    top_norm_df = materialize(
        points_df.orderBy(F.desc("length"), "item_id").limit(
            max(_N_TOP_NORM_ITEMS, 4 * k)
        )
    )
    remaining_df = points_df.join(F.broadcast(top_norm_df), "item_id", "left_anti")
    cell_tree, n_partitions = fit_cells(remaining_df, features, cell_size(items_df))
    indexed_items_df = materialize(with_home_cell(remaining_df, cell_tree, features))
    boxes = _Boxes.around_cells(cell_tree, indexed_items_df, features)

    def search_cells(
        queries_df: DataFrame, cell_items_df: DataFrame, partitions_per_cell: np.ndarray
    ) -> DataFrame:
        cell_exclusions_df = join_lookup(
            excluded_df, cell_items_df.select("item_id", "_cell"), ["item_id"], "inner"
        )
        exclusion_lists_df = cell_exclusions_df.groupBy("user_id", "_cell").agg(
            F.collect_list("item_id").alias("skipped")
        )
        joined_df = queries_df.join(exclusion_lists_df, ["user_id", "_cell"], "left")
        schema = StructType.fromDDL(
            "user_id long, item_id long, score double, to_beat double, n_scored long"
        )
        return materialize(
            meet_in_cells(
                joined_df,
                cell_items_df,
                partial(_search_partition, features, k),
                schema,
                partitions_per_cell,
            )
        )

    def find_candidate_cells(
        batch: pa.RecordBatch, is_first_pass: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        user_factors = list_column_to_matrix(batch["factors"], n_factors).astype(float)
        user_idx, cell_idx = boxes.promising(user_factors, batch["to_beat"].to_numpy())
        in_current_pass = (
            cell_idx == boxes.likeliest(user_factors, 1)[1][user_idx]
        ) == is_first_pass
        return user_idx[in_current_pass], cell_idx[in_current_pass]

    initial_queries_df = users_df.selectExpr(
        "user_id", "factors", "double('-inf') AS to_beat", "0L AS _cell"
    )
    results_df = search_cells(
        initial_queries_df,
        top_norm_df.withColumn("_cell", F.lit(0).cast("long")),
        np.ones(1),
    )
    for is_first_pass in [True, False] if len(n_partitions) > 1 else [True]:
        thresholds_df = results_df.groupBy("user_id").agg(
            F.max("to_beat").alias("to_beat")
        )
        bounded_queries_df = users_df.select("user_id", "factors").join(
            thresholds_df, "user_id"
        )
        results_df = results_df.unionByName(
            search_cells(
                with_cells(
                    bounded_queries_df,
                    partial(find_candidate_cells, is_first_pass=is_first_pass),
                ),
                indexed_items_df,
                n_partitions,
            )
        )
    return results_df


def _zero_score_candidates(
    users_df: DataFrame, items_df: DataFrame, excluded_df: DataFrame, k: int
) -> DataFrame:
    """Return at least the `k` lowest non-excluded item ids for each user, with a score of 0."""
    user_exclusions_df = materialize(
        excluded_df.join(users_df.select("user_id"), "user_id", "left_semi")
    )
    exclusion_counts_df = users_df.join(
        user_exclusions_df.groupBy("user_id").count(), "user_id", "left"
    )
    positions_df = exclusion_counts_df.selectExpr(
        "user_id", f"explode(sequence(1L, coalesce(count, 0) + {k})) AS place"
    )
    numbered_df = with_row_number(items_df.select("item_id"), [], ["item_id"], "place")
    eligible_df = join_lookup(positions_df, numbered_df, ["place"], "inner").join(
        user_exclusions_df, ["user_id", "item_id"], "left_anti"
    )
    return eligible_df.selectExpr("user_id", "item_id", "0D AS score")


class _Boxes:
    """Bounding boxes for each tree node: its items' extent in both directions on every axis, and their maximum norm."""

    def __init__(self, tree: KDTree, leaves: np.ndarray, extents: np.ndarray):
        self.left = tree.left
        self.extents = np.full(
            (len(tree.left), extents.shape[1]), np.finfo(np.float32).min, float
        )
        np.maximum.at(self.extents, leaves, extents)
        for node in np.flatnonzero(tree.left)[::-1]:
            self.extents[node] = self.extents[
                tree.left[node] : tree.left[node] + 2
            ].max(axis=0)

    @classmethod
    def around_cells(
        cls, cell_tree: KDTree, residents: DataFrame, features: list[str]
    ) -> "_Boxes":
        extent_exprs = [*features, *(f"-{name}" for name in features), "length"]
        cell_extents = (
            residents.groupBy("_cell")
            .agg(
                *to_aliased_columns(
                    {"extents": array(f"max({x})" for x in extent_exprs)}
                )
            )
            .toArrow()
        )
        return cls(
            cell_tree,
            cell_extents["_cell"].to_numpy(),
            list_column_to_matrix(cell_extents["extents"], len(extent_exprs)),
        )

    def likeliest(
        self, user_factors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (user, leaf) indices for up to `beam_width` leaves per user, by beam search on box center scores."""
        centers = np.subtract(*np.split(self.extents[:, :-1], 2, axis=1))
        beam = np.zeros((len(user_factors), 1), np.int64)
        while (left := self.left[beam]).any():
            nodes = np.hstack(
                [np.where(left > 0, left, beam), np.where(left > 0, left + 1, -1)]
            )
            scores = np.where(
                nodes >= 0,
                np.einsum("ijk,ik->ij", centers[nodes], user_factors),
                -np.inf,
            )
            beam = np.take_along_axis(
                nodes,
                np.argsort(-scores, axis=1, kind="stable")[:, :beam_width],
                axis=1,
            )
        return np.nonzero(beam >= 0)[0], beam[beam >= 0]

    def promising(
        self, user_factors: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (user, leaf) indices for the leaves whose upper bound meets the user's score threshold."""
        axis_weights = np.maximum(np.hstack([user_factors, -user_factors]), 0)
        user_norms = norms(user_factors, 2)
        user_idx = np.arange(len(user_factors))
        nodes = np.zeros(len(user_factors), np.int64)
        candidates = []
        while True:
            extents = self.extents[nodes]
            upper_bounds = np.minimum(
                np.einsum("ij,ij->i", axis_weights[user_idx], extents[:, :-1]),
                user_norms[user_idx] * extents[:, -1],
            )
            user_idx, nodes = (
                user_idx[upper_bounds >= thresholds[user_idx]],
                nodes[upper_bounds >= thresholds[user_idx]],
            )
            is_leaf = self.left[nodes] == 0
            candidates.append((user_idx[is_leaf], nodes[is_leaf]))
            if is_leaf.all():
                return tuple(map(np.concatenate, zip(*candidates)))
            user_idx = user_idx[~is_leaf].repeat(2)
            nodes = (self.left[nodes[~is_leaf], None] + [0, 1]).ravel()


def _search_partition(
    features: list[str], k: int, visitors: pa.Table, residents: pa.Table
) -> pa.Table:
    """Return each user's top `k` items in a partition, plus a row with the new threshold and number of pairs scored."""
    residents = residents.sort_by("item_id")
    item_ids = residents["item_id"].to_numpy()
    item_factors = columns_to_matrix(residents, features)
    tree = KDTree(item_factors, _LEAF_SIZE)
    results = []
    boxes = _Boxes(
        tree,
        tree.home(item_factors),
        np.column_stack([item_factors, -item_factors, norms(item_factors, 2)]),
    )
    for batch in visitors.to_batches(_USER_BATCH_SIZE):
        user_factors = list_column_to_matrix(batch["factors"], len(features)).astype(
            float
        )
        thresholds = batch["to_beat"].to_numpy().copy()
        excluded_user_idx = batch["skipped"].value_parent_indices().to_numpy()
        excluded_ids = batch["skipped"].flatten().to_numpy()
        positions = np.minimum(
            np.searchsorted(item_ids, excluded_ids), len(item_ids) - 1
        )
        excluded_pairs = (excluded_user_idx * len(item_ids) + positions)[
            item_ids[positions] == excluded_ids
        ]
        n_scored = 0
        # The first pass only raises the threshold. The second scores every item that could meet it.
        for is_first_pass in (True, False):
            leaves = (
                boxes.likeliest(user_factors, _N_TOP_LEAVES)
                if is_first_pass
                else boxes.promising(user_factors, thresholds)
            )
            user_idx, item_idx = tree.members(*leaves)
            scores = (
                np.einsum(
                    "ij,ij->i", user_factors[user_idx], item_factors[item_idx]
                ).round(_DECIMALS)
                + 0.0
            )
            n_scored += np.bincount(user_idx, minlength=len(batch))
            selected = np.flatnonzero(scores >= thresholds[user_idx])
            selected = selected[
                ~np.isin(
                    user_idx[selected] * len(item_ids) + item_idx[selected],
                    excluded_pairs,
                )
            ]
            selected = selected[
                np.lexsort((item_idx[selected], -scores[selected], user_idx[selected]))
            ]
            ranks = np.arange(1, len(selected) + 1) - np.searchsorted(
                user_idx[selected], user_idx[selected]
            )
            selected, kth_idx = selected[ranks <= k], selected[ranks == k]
            thresholds[user_idx[kth_idx]] = scores[kth_idx] - _SCORE_TOLERANCE * (
                1 + np.abs(scores[kth_idx])
            )
        results += [
            pa.table(
                {
                    "user_id": batch["user_id"].take(user_idx[selected]),
                    "item_id": item_ids[item_idx[selected]],
                    "score": scores[selected],
                }
            ),
            pa.table(
                {
                    "user_id": batch["user_id"],
                    "to_beat": thresholds,
                    "n_scored": n_scored,
                }
            ),
        ]
    return pa.concat_tables(results, promote_options="default")
