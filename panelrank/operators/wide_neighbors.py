"""Approximate k-nearest-neighbour search for high-dimensional vectors, where spatial partitioning is ineffective.

Vectors are compared only within the hash buckets defined by `projections`. The number of hash tables needed depends on
how much closer neighbours are than other vectors, so it is calibrated: one scan finds the exact neighbours of a few
query vectors, and tables are added until enough of those pairs collide. Clustered embeddings need only a few tables,
while random noise needs many.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelrank.functions.draws import DEFAULT_SEED, uniform
from panelrank.functions.sql import let, literal
from panelrank.operators.batches import list_column_to_matrix
from panelrank.operators.blocks import combine
from panelrank.operators.joins import TILE_COLUMNS, salt_both_sides, union_all
from panelrank.operators.projections import ProjectionHash, Vectors, find_nearest_points
from panelrank.operators.skew import repartition_by_keys, task_count
from panelrank.sources.workspace import drop_materialized, freeing_shuffles, materialize

logger = logging.getLogger(__name__)

# If at most this many vectors share a dimension, they are searched as a single bucket.
_SMALL_INPUT_ROWS = 256

_MIN_BITS = 4
_SAMPLE_PER_BUCKET = 32

# Search hash tables in batches of this size to limit how many copies of the vectors are on disk at once.
_TABLES_PER_WAVE = 3

_NEIGHBORS_SCHEMA = "id bigint, neighbors array<struct<distance: double, id: bigint>>"


@dataclass(frozen=True)
class HashingConfig:
    """Search settings. `recall` is the target fraction of exact neighbours to find, measured on `trial_rows` vectors.

    The hashes are fitted on a sample of at most `sample_values` components, or `trial_rows` vectors if that is larger.
    All vectors are indexed and searched. The search raises ValueError if `max_tables` cannot reach the target recall.
    """

    recall: float = 0.95
    bucket_rows: int = 2048
    n_probes: int = 4
    max_tables: int = 2000
    trial_rows: int = 512
    sample_values: int = 1 << 22
    seed: int = DEFAULT_SEED


def approximate_neighbors(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    config: HashingConfig = HashingConfig(),
) -> DataFrame:
    """Return `key_col` and ``neighbors``: the ``distance`` and ``id`` of `k` approximate neighbours, nearest first.

    Keys must be unique integers. Distances are exact Euclidean distances, and only vectors of the same dimension are
    compared. A row has fewer than `k` neighbours only if there are not enough such vectors. Duplicate vectors are
    neighbours at distance 0. A row is excluded if its key is null, or if its vector is null, empty or has a null or
    non-finite component.
    """
    if k < 1 or not 0 < config.recall <= 1:
        raise ValueError(
            "At least one neighbour is needed, and a recall above 0 and up to 1."
        )
    is_valid = (
        "id IS NOT NULL AND width > 0 AND forall(vector, x -> abs(x) < double('inf'))"
    )
    renamed_df = df.selectExpr(
        f"bigint({key_col}) AS id",
        f"{vector_col} AS vector",
        f"size({vector_col}) AS width",
    )
    valid_df = materialize(renamed_df.where(is_valid))
    counts_by_dim = dict(
        valid_df.groupBy("width")
        .count()
        .where(f"count > {_SMALL_INPUT_ROWS}")
        .collect()
    )
    small_groups = valid_df.where(~F.col("width").isin(list(counts_by_dim))).groupBy(
        "width"
    )
    neighbor_dfs = [
        small_groups.applyInArrow(
            lambda group: _find_bucket_neighbors(
                k, _to_vectors(group), _to_vectors(group)
            ),
            _NEIGHBORS_SCHEMA,
        )
    ]
    neighbor_dfs += [
        _search_neighbors(valid_df.where(f"width = {dim}"), dim, n_rows, k, config)
        for dim, n_rows in counts_by_dim.items()
    ]
    return union_all(neighbor_dfs).selectExpr(
        f"id AS {key_col}", f"slice(sort_array(neighbors), 1, {k}) AS neighbors"
    )


def _search_neighbors(
    df: DataFrame, dim: int, n_rows: int, k: int, config: HashingConfig
) -> DataFrame:
    n_bits = max(_MIN_BITS, math.ceil(math.log2(n_rows / config.bucket_rows)))
    sample_size = max(
        min(_SAMPLE_PER_BUCKET << n_bits, config.sample_values // dim),
        config.trial_rows,
        64 * k,
    )
    randomized_df = df.selectExpr(
        "*", f"{uniform(['id'], 'hash sample', config.seed)} AS draw"
    )
    sample = _to_vectors(
        randomized_df.where(f"draw < {literal(sample_size / n_rows)}")
        .toArrow()
        .sort_by("draw")
    )
    tables = _fit_hash_tables(
        sample,
        *_exact_neighbor_pairs(df, sample.take(slice(config.trial_rows)), k),
        n_bits,
        config,
    )

    deduplicate_expr = "filter(ordered, (neighbor, place) -> NOT neighbor.id <=> get(ordered, place - 1).id)"
    top_k = F.expr(
        let(
            "ordered",
            "sort_array(flatten(collect_list(neighbors)))",
            f"slice({deduplicate_expr}, 1, {k})",
        )
    )
    previous_dfs = []
    with freeing_shuffles(df.sparkSession):
        for table_batch in batched(tables, _TABLES_PER_WAVE):
            candidates_df = _search_buckets(
                df, table_batch, config.n_probes, k, standby=sample.take(slice(k + 1))
            )
            merged_df = materialize(
                union_all([candidates_df, *previous_dfs])
                .groupBy("id")
                .agg(top_k.alias("neighbors"))
            )
            for previous_df in previous_dfs:
                drop_materialized(previous_df)
            previous_dfs = [merged_df]
    return merged_df


def _exact_neighbor_pairs(
    df: DataFrame, queries: Vectors, k: int
) -> tuple[Vectors, Vectors]:
    """Return aligned queries and exact neighbours, with each query repeated once per neighbour.

    Neighbours take the query's id so that they get the same jitter. This is correct for a large group of duplicate
    neighbours, since any of them is a valid match.
    """

    def scan_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        points = _to_vectors(batch)
        indices, distances = find_nearest_points(queries.values, points.values, k + 1)
        distances[points.ids[indices] == queries.ids[:, None]] = np.inf
        yield merge_top_k(np.dstack([distances, points.values[indices]]))

    def merge_top_k(*partial_results: np.ndarray) -> np.ndarray:
        candidates = np.hstack(partial_results)
        return np.take_along_axis(
            candidates, np.argsort(candidates[..., :1], axis=1, kind="stable")[:, :k], 1
        )

    n_tasks = task_count(df)
    top_k = combine(
        df.coalesce(n_tasks),
        scan_batch,
        n_tasks,
        k * queries.values.nbytes,
        merge_top_k,
    )
    query_indices, ranks = np.nonzero(np.isfinite(top_k[..., 0]))
    return queries.take(query_indices), Vectors(
        queries.ids[query_indices], top_k[query_indices, ranks, 1:]
    )


def _fit_hash_tables(
    sample: Vectors,
    queries: Vectors,
    neighbors: Vectors,
    n_bits: int,
    config: HashingConfig,
) -> list[ProjectionHash]:
    tables = []
    has_collision = np.zeros(len(queries.ids), bool)
    while has_collision.mean() < config.recall:
        if len(tables) == config.max_tables:
            raise ValueError(
                f"{len(tables)} hash tables find only {has_collision.mean():.0%} of the neighbours. "
                "Allow more tables, more probes or larger buckets."
            )
        tables.append(ProjectionHash.fit(sample, n_bits, [config.seed, len(tables)]))
        has_collision |= (
            tables[-1].buckets(queries, config.n_probes)
            == tables[-1].buckets(neighbors)
        ).any(axis=1)
    logger.info(
        "%d tables of %d buckets have a recall of %.3f on trial.",
        len(tables),
        1 << n_bits,
        has_collision.mean(),
    )
    return tables


def _search_buckets(
    df: DataFrame,
    tables: Sequence[ProjectionHash],
    n_probes: int,
    k: int,
    standby: Vectors,
) -> DataFrame:
    """Find the nearest candidates in each bucket a row probes, padding undersized buckets with `standby` vectors."""
    empty_result = to_arrow_schema(StructType.fromDDL(_NEIGHBORS_SCHEMA)).empty_table()

    def search_bucket(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries):
            return empty_result
        candidate_vectors = [_to_vectors(candidates)] if len(candidates) else []
        if len(candidates) <= k:
            candidate_vectors.append(
                standby.take(~np.isin(standby.ids, candidates["id"].to_numpy()))
            )
        return _find_bucket_neighbors(
            k,
            _to_vectors(queries),
            Vectors(*map(np.concatenate, zip(*candidate_vectors))),
        )

    vectors_df = df.select("id", "vector")
    schema = StructType([*vectors_df.schema]).add("bucket", "long")
    salted_dfs = salt_both_sides(
        *(
            vectors_df.mapInArrow(partial(_assign_buckets, tables, probe_count), schema)
            for probe_count in (n_probes, 1)
        ),
        ["bucket"],
    )
    queries, candidates = (
        repartition_by_keys(salted_df, ["bucket", *TILE_COLUMNS]).groupBy(
            "bucket", *TILE_COLUMNS
        )
        for salted_df in salted_dfs
    )
    return queries.cogroup(candidates).applyInArrow(search_bucket, _NEIGHBORS_SCHEMA)


def _assign_buckets(
    tables: Sequence[ProjectionHash], n_probes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _to_vectors(batch)
        for table_index, table in enumerate(tables):
            for buckets in table.buckets(vectors, n_probes).T:
                yield batch.append_column(
                    "bucket", pa.array(buckets * len(tables) + table_index)
                )


def _find_bucket_neighbors(k: int, queries: Vectors, points: Vectors) -> pa.Table:
    indices, distances = find_nearest_points(queries.values, points.values, k + 1)
    ids = points.ids[indices]
    non_self_mask = ids != queries.ids[:, None]
    entries = pa.StructArray.from_arrays(
        [distances[non_self_mask], ids[non_self_mask]], ["distance", "id"]
    )
    offsets = np.append(0, non_self_mask.sum(axis=1).cumsum())
    return pa.table(
        {"id": queries.ids, "neighbors": pa.ListArray.from_arrays(offsets, entries)}
    )


def _to_vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    return Vectors(
        batch["id"].to_numpy(),
        list_column_to_matrix(batch["vector"], len(batch["vector"][0])).astype(float),
    )
