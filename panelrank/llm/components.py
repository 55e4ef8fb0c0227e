"""Connected components of a graph represented as an edge DataFrame."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.tasks import Columns, map_batches
from panelrank.operators.joins import join_salted
from panelrank.sources.workspace import materialize

EDGE_SCHEMA = "node bigint, parent bigint"

_EDGES_PER_BATCH = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes numbered from 0."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Reduce each component to a star graph, with one edge from every non-root node to the smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        find_component_roots(
            len(nodes), node_indices[: len(left)], node_indices[len(left) :]
        )
    ]
    return {"node": nodes[parents != nodes], "parent": parents[parents != nodes]}


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted.

    `edges` is undirected, with non-null `node` and `parent` columns. Each iteration contracts edges within each
    partition, links a node's parents to the smallest one, and halves path lengths by pointer jumping. No step
    collects a whole component or all edges of a node, and every iteration is materialized.
    """
    while True:
        edges = materialize(
            map_batches(edges.hint("rebalance", "parent"), _contract_edges, EDGE_SCHEMA)
        )
        roots = materialize(edges.groupBy("node").agg(F.min("parent").alias("root")))
        # Contraction leaves one parent per node per task, but `parent` can still be skewed, so salt that join.
        joined_edges = join_salted(
            edges.join(roots, "node"),
            roots.toDF("parent", "above"),
            ["parent"],
            probe=edges,
        )
        if not joined_edges.filter("parent != root OR above IS NOT NULL").count():
            return roots
        edges = joined_edges.selectExpr(
            "if(parent = root, node, root) AS node", "coalesce(above, parent) AS parent"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for first_batch in batches:
        buffer = [first_batch]
        while (
            sum(map(len, buffer)) < _EDGES_PER_BATCH
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
        edges = pa.concat_batches(buffer)
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
