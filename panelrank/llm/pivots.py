"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots. Similar vectors rank the pivots in nearly the same
order, so each vector is added to one posting list per pair of its top few pivots. Vectors in the same list whose
signatures share enough pivots become candidate pairs, which are verified by double-precision cosine similarity. Each
pair is verified only in the first list that contains it. Tasks emit only link counts and a spanning forest, so pairs
are never shuffled.

A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality they are all
linked to each other, so their links are counted without pairwise comparison. Pivots are placed at the centroids of
clusters in the sample, which makes the cost of a dense cluster of near-duplicates linear rather than quadratic.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.draws import uniform
from panelrank.llm.arrays import bounded_slices, hash_columns, find_runs
from panelrank.llm.components import connected_components, find_component_roots
from panelrank.llm.corpus import read_corpus_table
from panelrank.llm.tasks import (
    Columns,
    keep,
    map_batches,
    tidying,
    rebatch_by_key,
    with_struct_fields,
)
from panelrank.operators.batches import matrix_to_list_column, list_column_to_matrix
from panelrank.operators.joins import join_salted
from panelrank.operators.skew import repartition_by_keys
from panelrank.sources.workspace import materialize

# Maximum number of vector elements in the pivot sample. This also bounds the size of the pivot broadcast.
MAX_SAMPLE_VALUES = 1 << 22

_MIN_PIVOTS = 1024
_VALUES_PER_BATCH = 1 << 22
_NO_CORE = -1

# Safety margin on the core's cosine threshold, so that rounding errors cannot link a pair below `min_cosine`.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index parameters. All except `tile_rows` trade recall against compute cost."""

    sample_rows: int = 32_768
    signature_pivots: int = 16
    posted_pivots: int = 5
    min_shared: int = 7
    tile_rows: int = 1024


# With no pivots, each label is a single posting list compared all-pairs. Recall is perfect, but the cost is quadratic.
EXHAUSTIVE = PivotIndexConfig(
    sample_rows=0, signature_pivots=2, posted_pivots=2, min_shared=2
)


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the component's lowest id) and `kept`.

    Two rows are linked if the index finds the pair, they have the same non-null `label`, and the cosine similarity
    of their `embedding` is at least `min_cosine`. Pivots come from a hash-based sample of at most
    `index.sample_rows` distinct vectors, but every row is indexed. Identical vectors are indexed once, and long
    posting lists are compared in full, tile by tile. The default index misses about one link in a thousand, close to
    the threshold. `EXHAUSTIVE` misses none.

    A row has no links if its id is null or its embedding is null, empty, all zeros, or contains a null or non-finite
    value. Embeddings of different dimensions are never linked. Duplicate rows are linked to each other.
    Other columns are ignored, and empty input produces no rows.
    """
    spark = vectors.sparkSession
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    content_hash = F.when(
        is_valid, F.struct(F.xxhash64("label", "vector"), F.xxhash64("vector", "label"))
    )
    rows = vectors.select(
        "vec_id", "label", F.col("embedding").alias("vector")
    ).withColumn("content", content_hash)
    with tidying(spark):
        distinct = materialize(
            rows.filter("content IS NOT NULL")
            .groupBy("content", F.xxhash64("label", F.size("vector")).alias("scope"))
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.count("*").alias("copies"),
                F.first("vector").alias("vector"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        pivots = spark.sparkContext.broadcast(
            _choose_pivots(distinct, min_cosine, index.sample_rows)
        )
        signatures = materialize(
            _with_signatures(
                distinct.drop("content", "vec_id"), pivots, min_cosine, index
            )
        )
        verify = partial(_verify_tiles, min_cosine=min_cosine, index=index)
        verified_edges = map_batches(
            _tiles(signatures, index),
            verify,
            "node bigint, parent bigint, n_links bigint",
        )
        edges = materialize(verified_edges.unionByName(_build_core_edges(signatures)))
        roots = connected_components(
            edges.filter("node != parent").select("node", "parent")
        )
        link_counts = distinct.drop("vector").join(
            edges.groupBy("node").agg(F.sum("n_links").alias("n")), "node", "left"
        )
        members = materialize(
            link_counts.join(roots, "node", "left").selectExpr(
                "content",
                "vec_id",
                "coalesce(root, node) AS root",
                "coalesce(n, 0) + copies - 1 AS n_links",
            )
        )
        component_ids = members.groupBy("root").agg(
            F.min("vec_id").alias("component_id")
        )
        groups = keep(
            join_salted(members, component_ids, ["root"]).select(
                "content", "n_links", "component_id"
            )
        )
    return join_salted(
        keep(rows.select("vec_id", "content")), groups, ["content"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's component and its count of same-label neighbors with cosine similarity >= 0.98."""
    return embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _l2_normalize(list_column_to_matrix(vectors.take(rows), dim))


def _choose_pivots(
    distinct: DataFrame, min_cosine: float, sample_rows: int
) -> Mapping[int, np.ndarray]:
    """Select well-separated pivots for each vector dimension.

    If pivots were close together, noise would determine how near-duplicates rank them. More pivots make signatures
    more expensive and posting lists shorter. The two costs balance at the cube root of the row count.
    """
    n_vectors, max_dim = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_rows = min(
        sample_rows,
        max(_MIN_PIVOTS, int(8 * math.cbrt(n_vectors))),
        MAX_SAMPLE_VALUES // (max_dim or 1),
    )
    presampled = distinct.filter(
        F.expr(uniform(["content"], "pivot")) * n_vectors < 2 * n_rows
    )
    sample = (
        presampled.orderBy("content").limit(n_rows).toArrow()["vector"].combine_chunks()
    )
    max_cosine = math.cos(min(2.5 * math.acos(min_cosine), math.pi / 3))
    pivots = {}
    for _, unit_vectors in _group_by_dimension(sample):
        candidates = _compute_neighborhood_centroids(unit_vectors, min_cosine)
        is_selected = np.zeros(len(candidates), bool)
        for i, candidate in enumerate(candidates):
            is_selected[i] = not np.any(
                is_selected[:i] & (candidates[:i] @ candidate > max_cosine)
            )
        pivots[candidates.shape[1]] = candidates[is_selected]
    return pivots


def _compute_neighborhood_centroids(
    unit_vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the normalized centroid of each vector's neighborhood, sorted by descending neighbor count."""
    centroids = unit_vectors.copy()
    n_links = np.empty(len(unit_vectors), np.int64)
    for chunk in bounded_slices(
        np.full(len(unit_vectors), len(unit_vectors)), _VALUES_PER_BATCH
    ):
        is_link = unit_vectors[chunk] @ unit_vectors.T >= min_cosine
        centroids[chunk] += is_link @ unit_vectors
        n_links[chunk] = is_link.sum(axis=1)
    return _l2_normalize(centroids[np.argsort(-n_links, kind="stable")])


def _compute_signatures(
    unit_vectors: np.ndarray, pivots: np.ndarray, size: int
) -> np.ndarray:
    """Return each vector's `size` nearest pivot ids, nearest first, padded with fixed dummy ids if there are too few."""
    distances = -(unit_vectors @ pivots.T)
    if len(pivots) < size:
        distances = np.hstack(
            [distances, np.tile(2.0 + np.arange(size), (len(unit_vectors), 1))]
        )
    nearest = np.argpartition(distances, size - 1, axis=1)[:, :size]
    return np.take_along_axis(
        nearest,
        np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1),
        axis=1,
    )


def _with_signatures(
    distinct: DataFrame, pivots: Broadcast, min_cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Add `signature` and `core` columns. `core` is the nearest pivot if the vector is in its core, else `_NO_CORE`."""
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _CORE_MARGIN

    @F.arrow_udf("signature array<int>, core int")
    def compute_signature_and_core(vectors: pa.Array) -> pa.Array:
        signatures = np.empty((len(vectors), index.signature_pivots), np.int32)
        is_in_core = np.zeros(len(vectors), bool)
        for rows, unit_vectors in _group_by_dimension(vectors):
            dim_pivots = pivots.value.get(unit_vectors.shape[1], unit_vectors[:0])
            for chunk in bounded_slices(
                np.full(len(rows), len(dim_pivots)), _VALUES_PER_BATCH
            ):
                signatures[rows[chunk]] = _compute_signatures(
                    unit_vectors[chunk], dim_pivots, index.signature_pivots
                )
            if len(dim_pivots):
                is_in_core[rows] = (
                    np.einsum("ij,ij->i", unit_vectors, dim_pivots[signatures[rows, 0]])
                    >= core_cosine
                )
        cores = np.where(is_in_core, signatures[:, 0], _NO_CORE)
        return pa.StructArray.from_arrays(
            [matrix_to_list_column(signatures), cores], ["signature", "core"]
        )

    return with_struct_fields(distinct, compute_signature_and_core("vector"))


def _build_core_edges(signed: DataFrame) -> DataFrame:
    """Link each core member to the core's lowest node (`parent`), counting the core's other rows as `n_links`."""
    keys = ["scope", "core"]
    members = signed.filter(F.col("core") != _NO_CORE).select(*keys, "node", "copies")
    cores = members.groupBy(*keys).agg(
        F.min("node").alias("parent"), F.sum("copies").alias("n_rows")
    )
    return join_salted(members, cores, keys, "inner").selectExpr(
        "node", "parent", "n_rows - copies AS n_links"
    )


def _partition_posting_lists(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Compute partition counts for each posting list that has at least one pair to compare.

    In a list longer than `tile_rows`, the largest core (`inner_core`) gets its own `n_inner` partitions. All other
    rows go into `n_outer` partitions.
    """
    core_sizes = (
        postings.filter(F.col("core") != _NO_CORE).groupBy("list", "core").count()
    )
    largest_cores = core_sizes.groupBy("list").agg(
        F.max(F.struct("count", "core")).alias("largest")
    )
    sizes = (
        postings.groupBy("list")
        .agg(F.count("*").alias("n"))
        .join(largest_cores.hint("shuffle_hash"), "list", "left")
    )
    return (
        sizes.filter("n > coalesce(largest.count, 1)")
        .withColumn("apart", F.when(F.col("n") > tile_rows, F.col("largest")))
        .selectExpr(
            "list",
            "apart.core AS inner_core",
            f"ceil(coalesce(apart.count, 0) / {tile_rows}) AS n_inner",
            f"ceil((n - coalesce(apart.count, 0)) / {tile_rows}) AS n_outer",
        )
    )


def _tiles(signed: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Assign posting list members to tiles, then repartition and sort by `tile`.

    A tile pairs two partitions of a posting list. Two inner-core partitions are never paired.
    """
    pairs = [
        (F.col("signature")[a], F.col("signature")[b])
        for a, b in combinations(range(index.posted_pivots), 2)
    ]
    list_keys = F.array(
        *[
            F.struct(F.least(*pair).alias("low"), F.greatest(*pair).alias("high"))
            for pair in pairs
        ]
    )
    postings = signed.select("node", "scope", "core", F.inline(list_keys))
    postings = postings.select(
        "node", "core", "high", F.xxhash64("scope", "low", "high").alias("list")
    )
    partition_counts = materialize(_partition_posting_lists(postings, index.tile_rows))
    candidates = join_salted(postings.drop("core"), partition_counts, ["list"], "inner")
    by_node = candidates.groupBy("node").agg(
        F.collect_list(F.struct("high", *partition_counts.columns)).alias("lists")
    )
    members = signed.join(by_node, "node").select(*signed.columns, F.inline("lists"))
    partition_pairs = members.selectExpr(
        "*",
        "if(core = inner_core, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS part",
        "explode(sequence(0L, n_outer + if(core = inner_core, 0, n_inner) - 1)) AS other_part",
    )
    tiled = partition_pairs.selectExpr(
        "xxhash64(list, least(part, other_part), greatest(part, other_part)) AS tile",
        "int(sign(part - other_part)) AS side",
        "high",
        *signed.columns,
    )
    return repartition_by_keys(tiled, ["tile"]).sortWithinPartitions("tile")


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float, index: PivotIndexConfig
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "tile"):
        for rows, unit_vectors in _group_by_dimension(batch["vector"]):
            members = batch.drop_columns("vector").take(rows)
            tiles, sides, high_pivots, nodes, copies, cores = (
                members[name].to_numpy()
                for name in ("tile", "side", "high", "node", "copies", "core")
            )
            signatures = list_column_to_matrix(
                members["signature"], index.signature_pivots
            )
            tiles = hash_columns(tiles, members["scope"].to_numpy())
            n_links = np.zeros(len(rows), np.int64)
            parents = nodes.copy()
            for start, length in zip(*find_runs(tiles), strict=True):
                tile = slice(start, start + length)
                is_candidate = _find_candidate_pairs(
                    signatures[tile], sides[tile], high_pivots[start], index
                )
                is_candidate &= (cores[tile, None] != cores[tile]) | (
                    cores[tile] == _NO_CORE
                )
                if is_candidate.any():
                    is_link = is_candidate & (
                        unit_vectors[tile] @ unit_vectors[tile].T >= min_cosine
                    )
                    n_links[tile] = (is_link | is_link.T) @ copies[tile]
                    parents[tile] = nodes[tile][
                        find_component_roots(length, *np.nonzero(is_link))
                    ]
            yield {
                "node": nodes[n_links > 0],
                "parent": parents[n_links > 0],
                "n_links": n_links[n_links > 0],
            }


def _find_candidate_pairs(
    signatures: np.ndarray, sides: np.ndarray, high: int, index: PivotIndexConfig
) -> np.ndarray:
    """Return a mask of a tile's unique pairs that share enough pivots and no posting list with lower pivot ids."""
    pivots, inverse = np.unique(signatures, return_inverse=True)
    in_signature, is_posted = np.zeros((2, len(signatures), len(pivots)), np.float32)
    rows = np.arange(len(signatures))[:, None]
    in_signature[rows, inverse], is_posted[rows, inverse[:, : index.posted_pivots]] = (
        1,
        1,
    )
    is_posted = is_posted[:, pivots <= high]
    is_ordered = sides[:, None] < sides if sides[0] else rows < rows.T
    return (
        is_ordered
        & (in_signature @ in_signature.T >= index.min_shared)
        & (is_posted @ is_posted.T == 2)
    )
