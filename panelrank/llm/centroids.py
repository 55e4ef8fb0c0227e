"""K-means on integer coordinates, with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's gap is the distance to its second-nearest centroid minus the distance to its nearest. One iteration can
shrink the gap by at most the shift of the assigned centroid plus the largest shift of any other centroid. Each cluster
accumulates this amount as its drift and keeps its members in a heap keyed by gap plus drift at their last scan. Entries
therefore never need updating: an iteration pops only those with key <= drift, rescans them exactly and reinserts them.

Vectors are materialized once, in blocks cached on the executors. Each block holds its part of every cluster's heap.
An iteration materializes only the heaps (8 bytes per vector) and aggregates only the deltas of the cluster sums.
All arithmetic is exact, so the result matches standard k-means regardless of partitioning.
"""

import hashlib
import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.corpus import read_corpus_table
from panelrank.llm.tasks import Columns, map_batches
from panelrank.operators.batches import list_column_to_matrix
from panelrank.operators.blocks import combine, pack, unpacked
from panelrank.operators.skew import input_bytes
from panelrank.sources.tables import create_local_dataframe
from panelrank.sources.workspace import cached, drop_materialized, materialize

# Centroids are serialized into every task, so their size is capped.
MAX_CENTROID_VALUES = 1 << 20

_BLOCK_VALUES = 1 << 19
_DISTANCES_PER_BATCH = 1 << 20
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 64 << 20

# Bounds are fixed-point integers with this scale. A heap entry packs a bound (high bits) and a block row index.
_DISTANCE_SCALE = 16
_INDEX_BITS = 20
_MAX_DISTANCE_BOUND = 1 << 42

_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_CLUSTER_SCHEMA = "cluster int, n_vectors bigint, cluster_inertia bigint, inertia bigint, centroid array<double>"


@dataclass(frozen=True)
class Clustering:
    """Result of `cluster_vectors`.

    `assignments` maps each `vec_id` to its `cluster` and squared `distance`. `clusters` holds each cluster's
    `n_vectors`, sum of squared distances (`cluster_inertia`) and `centroid` in input units, plus the total `inertia`.
    `centroids` holds the exact integer centroids, and `n_scanned` the number of vectors scanned per assignment step.
    """

    assignments: DataFrame
    clusters: DataFrame
    centroids: list[list[int]]
    n_scanned: list[int]


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    n_clusters: int,
    n_rounds: int,
    scale: int = 1024,
    seed: int = 3,
) -> Clustering:
    """Run k-means on the `embedding` column, quantizing each component x to floor(`scale` * x).

    The initial centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each iteration assigns every
    vector to its nearest centroid (ties go to the lower cluster id) and updates each centroid to the floor of its
    members' mean. Empty clusters keep their centroid. The returned assignments use the final centroids.

    Vectors that are null, do not match `dimensions`, or contain a null or non-finite component are dropped.
    Duplicate rows are kept, and null ids sort last during initialization. The number of clusters is capped at the
    number of valid vectors; with none, both tables are empty. Distances and sums that overflow 64 bits are null.
    Other columns are ignored.
    """
    if not 0 < n_clusters * dimensions <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"Clusters times dimensions must lie between 1 and {MAX_CENTROID_VALUES}."
        )
    spark = vectors.sparkSession
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(double(x) * {scale}) < double('inf'))"
    valid_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        is_valid
    )
    initial_df = valid_df.orderBy(
        F.expr(f"sha2('{seed}:' || vec_id, 256)").asc_nulls_last(), "embedding"
    ).limit(n_clusters)
    centroids = _to_python_ints(
        _quantize_embeddings(initial_df.toArrow()["embedding"], dimensions, scale)
    )
    if not len(centroids):
        return Clustering(
            create_local_dataframe(spark, [], _ASSIGNMENT_SCHEMA),
            create_local_dataframe(spark, [], _CLUSTER_SCHEMA),
            [],
            [],
        )

    blocks = map_batches(
        valid_df,
        partial(_split_into_blocks, dimensions, scale),
        "vec_ids array<bigint>, points binary",
    )
    blocks = materialize(
        blocks.withColumn("block", F.monotonically_increasing_id()), large_rows=True
    )
    size_bytes = input_bytes(blocks)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(size_bytes / _MAX_TASK_BYTES),
        min(n_cores, size_bytes // _MIN_TASK_BYTES),
    )
    with cached(blocks.repartition(n_tasks, "block")) as cached_blocks:
        state = _KMeansState(cached_blocks, n_tasks, centroids)
        state.assign()
        for _ in range(n_rounds):
            if not state.move_centroids():
                break
            state.assign()
        assignments = materialize(
            map_batches(
                state.with_heaps(),
                partial(_compute_assignment_distances, state.centroids),
                _ASSIGNMENT_SCHEMA,
            )
        )
    drop_materialized(state.heaps)
    drop_materialized(blocks)
    return Clustering(
        assignments,
        _summarize_clusters(assignments, state, scale),
        state.centroids.tolist(),
        state.n_scanned,
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster (k=8, 10 iterations), squared distance, inertia values and centroid hash."""
    clustering = cluster_vectors(
        read_corpus_table(spark, data_dir, "embeddings"),
        dimensions=64,
        n_clusters=8,
        n_rounds=10,
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    digest_col = (
        F.lit(digests).cast("array<string>")[F.col("cluster")].alias("centroid_sha256")
    )
    joined_df = clustering.assignments.join(F.broadcast(clustering.clusters), "cluster")
    return joined_df.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest_col
    )


class _KMeansState:
    """Iteration state: centroids, per-cluster drifts and `totals` (coordinate sums, then count), and the heaps."""

    def __init__(self, blocks: DataFrame, n_tasks: int, centroids: np.ndarray):
        self.blocks = blocks
        self.n_tasks = n_tasks
        self.centroids = centroids
        self.drifts, self.totals = [0] * len(centroids), 0
        self.heaps: DataFrame | None = None
        self.n_scanned: list[int] = []

    def with_heaps(self) -> DataFrame:
        """Join each block to its heaps, shuffling only the heaps."""
        if self.heaps is None:
            return self.blocks.selectExpr(
                "*", "CAST(NULL AS ARRAY<ARRAY<BIGINT>>) AS heaps"
            )
        heaps = self.heaps.select("block", "heaps").repartition(self.n_tasks, "block")
        return self.blocks.join(heaps.hint("shuffle_hash"), "block")

    def assign(self) -> None:
        rescan = partial(_rescan_expired, self.centroids, self.drifts)
        schema = "block bigint, heaps array<array<bigint>>, content binary"
        previous_heaps, self.heaps = self.heaps, materialize(
            map_batches(self.with_heaps().drop("vec_ids"), rescan, schema)
        )
        if previous_heaps is not None:
            drop_materialized(previous_heaps)
        block_deltas = self.heaps.select("content").coalesce(self.n_tasks)
        delta = combine(block_deltas, unpacked, self.n_tasks, self.centroids.nbytes)
        self.totals = self.totals + delta[:, :-1]
        self.n_scanned.append(delta[:, -1].sum())

    def move_centroids(self) -> bool:
        """Update the centroids and drifts. Return False if no centroid moved, meaning k-means has converged."""
        sums = self.totals[:, :-1]
        counts = self.totals[:, -1:]
        new_centroids = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.centroids
        )
        sq_shifts = ((new_centroids - self.centroids) ** 2).sum(axis=1)
        shifts = [
            _scaled_floor_sqrt(sq_shift) + 1 if sq_shift else 0
            for sq_shift in sq_shifts
        ]
        *_, second_largest, largest = sorted([0, *shifts])
        self.drifts = [
            drift + shift + (second_largest if shift == largest else largest)
            for drift, shift in zip(self.drifts, shifts)
        ]
        self.centroids = new_centroids
        return largest > 0


def _quantize_embeddings(
    embeddings: pa.Array, dimensions: int, scale: int
) -> np.ndarray:
    return np.floor(
        list_column_to_matrix(embeddings, dimensions).astype(np.float64) * scale
    )


def _split_into_blocks(
    dimensions: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows_per_block = max(1, _BLOCK_VALUES // dimensions)
    for batch in batches:
        for indices in np.array_split(
            np.arange(batch.num_rows), math.ceil(batch.num_rows / rows_per_block)
        ):
            points = _quantize_embeddings(
                batch["embedding"].take(indices), dimensions, scale
            )
            max_abs = np.abs(points).max()
            downcast_points = (
                points.astype(np.min_scalar_type(-1 - int(max_abs)))
                if max_abs < 1 << 31
                else points
            )
            vec_ids = pa.ListArray.from_arrays(
                [0, len(indices)], batch["vec_id"].take(indices)
            )
            yield {"vec_ids": vec_ids, "points": [pack(downcast_points)]}


def _rescan_expired(
    centroids: np.ndarray, drifts: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Reassign vectors with expired bounds, yielding each block's heaps and per-cluster deltas and scan counts."""
    for batch in batches:
        for block, points, stored_heaps in zip(
            batch["block"], unpacked(batch, "points"), batch["heaps"], strict=True
        ):
            if stored_heaps.is_valid:
                heaps = [
                    heap.values.to_numpy().tolist() for heap in stored_heaps.values
                ]
                expired = [
                    _pop_expired(heap, drift)
                    for heap, drift in zip(heaps, drifts, strict=True)
                ]
                indices = np.concatenate(expired)
                prev_clusters = np.repeat(
                    np.arange(len(heaps)),
                    [len(member_indices) for member_indices in expired],
                )
            else:
                heaps, indices, prev_clusters = (
                    [[] for _ in drifts],
                    np.arange(len(points)),
                    np.full(len(points), -1),
                )

            scanned, exact_centroids = _to_exact_dtype(points[indices], centroids)
            nearest, gaps = _scan(scanned, exact_centroids)
            for index, cluster, gap in zip(
                indices.tolist(), nearest.tolist(), gaps, strict=True
            ):
                heapq.heappush(
                    heaps[cluster],
                    min(gap + drifts[cluster], _MAX_DISTANCE_BOUND) << _INDEX_BITS
                    | index,
                )

            contributions = np.column_stack(
                [scanned, np.ones(len(scanned), scanned.dtype)]
            )
            delta = np.zeros((len(heaps), contributions.shape[1] + 1), scanned.dtype)
            is_added = nearest != prev_clusters
            is_removed = (nearest != prev_clusters) & (prev_clusters >= 0)
            np.add.at(delta[:, :-1], nearest[is_added], contributions[is_added])
            np.subtract.at(
                delta[:, :-1], prev_clusters[is_removed], contributions[is_removed]
            )
            delta[:, -1] = np.bincount(nearest, minlength=len(heaps))
            yield {
                "block": [block.as_py()],
                "heaps": [heaps],
                "content": [pack(_to_python_ints(delta))],
            }


def _pop_expired(heap: list[int], drift: int) -> np.ndarray:
    """Pop the entries whose bound is at most `drift` and return their row indices."""
    entries = []
    while heap and heap[0] >> _INDEX_BITS <= drift:
        entries.append(heapq.heappop(heap))
    return _unpack_indices(np.array(entries, np.int64))


def _scan(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each point's nearest centroid and a lower bound on its gap."""
    nearest = np.zeros(len(points), np.int64)
    gaps = []
    if len(centroids) == 1:
        return nearest, [_MAX_DISTANCE_BOUND] * len(points)
    batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids))
    for batch_slice in (
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ):
        batch = points[batch_slice]
        sq_distances = (
            (batch * batch).sum(axis=1)[:, None]
            - 2 * (batch @ centroids.T)
            + (centroids * centroids).sum(axis=1)
        )
        nearest[batch_slice] = sq_distances.argmin(axis=1)
        two_nearest = np.partition(sq_distances, 1, axis=1)[:, :2].tolist()
        gaps += [
            _scaled_floor_sqrt(second) - _scaled_floor_sqrt(first) - 1
            for first, second in two_nearest
        ]
    return nearest, gaps


def _compute_assignment_distances(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for vec_ids, points, heaps in zip(
            batch["vec_ids"], unpacked(batch, "points"), batch["heaps"], strict=True
        ):
            indices = _unpack_indices(heaps.values.flatten().to_numpy())
            clusters = np.repeat(
                np.arange(len(centroids)), heaps.values.value_lengths().to_numpy()
            )
            members, exact_centroids = _to_exact_dtype(points[indices], centroids)
            sq_distances = ((members - exact_centroids[clusters]) ** 2).sum(axis=1)
            fits_int64 = sq_distances < 1 << 63
            distances = pa.array(
                np.where(fits_int64, sq_distances, 0).astype(np.int64), mask=~fits_int64
            )
            yield {
                "vec_id": vec_ids.values.take(indices),
                "cluster": clusters,
                "distance": distances,
            }


def _summarize_clusters(
    assignments: DataFrame, state: _KMeansState, scale: int
) -> DataFrame:
    inertia_expr = F.expr("if(count(distance) = count(*), try_sum(distance), NULL)")
    inertias = dict(assignments.groupBy("cluster").agg(inertia_expr).collect())
    total = sum(
        1 << 63 if inertia is None else inertia for inertia in inertias.values()
    )
    records = [
        (
            cluster,
            count,
            inertias.get(cluster, 0),
            total if total < 1 << 63 else None,
            (centroid / scale).tolist(),
        )
        for cluster, (count, centroid) in enumerate(
            zip(state.totals[:, -1], state.centroids, strict=True)
        )
    ]
    return create_local_dataframe(assignments.sparkSession, records, _CLUSTER_SCHEMA)


def _to_exact_dtype(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return both arrays as float64 if squared distances and sums stay exact, otherwise as Python ints."""
    points = points.astype(np.float64)
    float_centroids = centroids.astype(np.float64)
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(float_centroids).max()))
    return (
        (points, float_centroids)
        if 4 * points.shape[1] * max_abs**2 < 1 << 53
        else (_to_python_ints(points), centroids)
    )


def _to_python_ints(values: np.ndarray) -> np.ndarray:
    return np.frompyfunc(int, 1, 1)(values)


def _unpack_indices(entries: np.ndarray) -> np.ndarray:
    return entries & ~(-1 << _INDEX_BITS)


def _scaled_floor_sqrt(sq_distance: float) -> int:
    return math.isqrt(int(sq_distance) * _DISTANCE_SCALE**2)
