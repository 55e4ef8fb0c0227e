"""Near-duplicate document detection using SimHash and an inverted index keyed by byte position and value.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d bytes. The index has one posting list
per byte position and value. Counting a pair's collisions across those lists gives its number of matching bytes,
and the exact Hamming distance is computed only for pairs that reach 8 - d.

A single posting list would hold 1/256 of the corpus, so the index is sharded by the bytes under a few masks
(routes), chosen so that every near-duplicate pair matches under at least one. An oversized shard is split again
using routes of 8 - d bytes, which limits it to 256 ** d distinct fingerprints.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.arrays import bounded_slices, offsets, ranges, find_runs
from panelrank.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from panelrank.llm.corpus import read_documents
from panelrank.llm.tasks import (
    Columns,
    keep,
    map_batches,
    make_text_udf,
    tidying,
    rebatch_by_key,
)
from panelrank.llm.words import HASH_SEED, Words, find_chunk_offsets
from panelrank.operators.joins import join_lookup, join_salted
from panelrank.sources.workspace import materialize

N_BYTES = 8

_SHINGLES_PER_BATCH = 1 << 16
_PAIR_COUNTS_PER_BATCH = 1 << 19


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are word n-grams, with A-Z
    lowercased, joined by a space. A text with fewer than `shingle_words` words is a single shingle.
    A null text, or one without words, has fingerprint 0. Long texts are processed in 1 MB chunks.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )(text).fingerprint


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `group_key` and `component_id`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and grouping is transitive.
    `group_key` is the group's lowest fingerprint and `component_id` is its lowest id. Shards with more than
    `shard_size` fingerprints are split, which does not affect the result.

    Null texts, empty texts and duplicate rows are grouped like any others. Rows that share an id are grouped
    independently by their text. A group in which every id is null has a null `component_id`. Other columns
    are ignored, and empty input produces no rows.
    """
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, or no byte is sure to be shared."
        )
    with tidying(docs.sparkSession):
        fingerprint = simhash("text", shingle_words).alias("fingerprint")
        rows = keep(
            docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
        )
        distinct = materialize(
            rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        edges = map_batches(
            _shard_fingerprints(
                distinct.select("fingerprint"), max_distance, shard_size
            ),
            partial(_verify_candidate_pairs, max_distance=max_distance),
            EDGE_SCHEMA,
        )
        with_roots = distinct.join(
            connected_components(edges).toDF("fingerprint", "root"),
            "fingerprint",
            "left",
        )
        members = materialize(
            with_roots.selectExpr(
                "fingerprint", "doc_id", "coalesce(root, fingerprint) AS group_key"
            )
        )
        component_ids = members.groupBy("group_key").agg(
            F.min("doc_id").alias("component_id")
        )
        groups = keep(join_salted(members.drop("doc_id"), component_ids, ["group_key"]))
    return join_salted(rows, groups, ["fingerprint"]).select(
        *rows.columns, "group_key", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept, with null ids ordered last. Ties are broken by row hashes.
    """
    id_columns = {
        "unnamed": F.col("doc_id").isNull(),
        "doc_id": F.coalesce("doc_id", F.lit(0)),
    }
    keys = [*id_columns, "text_hash"]
    groups = near_duplicate_groups(docs, shingle_words, max_distance).withColumns(
        id_columns
    )
    canonical_keys = (
        groups.groupBy("group_key")
        .agg(F.min(F.struct(*keys)).alias("first"))
        .select("first.*")
    )
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    dedup_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    deduplicated = (
        rows.withColumns(id_columns)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return deduplicated.join(canonical_keys, keys, "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its component id at Hamming distance <= 2."""
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> Columns:
    # A long text always arrives in its own batch, so only single-text batches need chunking.
    parts = (
        [texts]
        if len(texts) > 1
        else ([chunk] for chunk in _overlapping_chunks(texts[0], shingle_words))
    )
    majority = np.packbits(
        sum(_sum_bit_votes(part, shingle_words) for part in parts) > 0,
        axis=1,
        bitorder="little",
    )
    return {"fingerprint": majority.view("<i8").ravel()}


def _overlapping_chunks(text: bytes, shingle_words: int) -> Iterator[bytes]:
    """Split a text into overlapping chunks of bounded size that together contain exactly its shingles."""
    words, is_short = [], True
    for start, stop in pairwise([*find_chunk_offsets(text), len(text)]):
        words += text[start:stop].split()
        if len(words) >= shingle_words:
            yield b" ".join(words)
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield b" ".join(words)


def _sum_bit_votes(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Sum the votes for each text and bit: +1 per shingle hash with the bit set, and -1 per hash without it."""
    words = Words([b" ".join(text.lower().split()) for text in texts])
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    first_words = ranges(words.bounds[:-1], n_shingles)
    last_words = (
        first_words + np.repeat(np.minimum(words.counts, shingle_words), n_shingles) - 1
    )
    data, digest = words.data, xxhash.xxh64_intdigest
    votes = np.zeros((len(texts), 64), np.int64)
    for i in range(0, len(first_words), _SHINGLES_PER_BATCH):
        first = first_words[i : i + _SHINGLES_PER_BATCH]
        last = last_words[i : i + _SHINGLES_PER_BATCH]
        shingles = zip(
            words.starts[first].tolist(), words.ends[last].tolist(), strict=True
        )
        hashes = np.array(
            [digest(data[start:end], HASH_SEED) for start, end in shingles], np.uint64
        ).view(np.int64)
        text_indices = words.text_numbers[first]
        starts, _ = find_runs(text_indices)
        votes[text_indices[starts]] += np.stack(
            [np.add.reduceat((hashes >> bit) & 1, starts) for bit in range(64)], axis=1
        )
    return 2 * votes - n_shingles[:, None]


def _byte_mask(positions: Iterable[int]) -> Column:
    """Return a bigint bitmask that selects the given byte positions."""
    selected = set(positions)
    mask = bytes(255 * (position in selected) for position in range(N_BYTES))
    return F.lit(int.from_bytes(mask, "little", signed=True)).cast("bigint")


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Explode each fingerprint into one row per `route`, then repartition and sort by `shard`."""
    n_blocks = min(N_BYTES, max_distance + 2)
    routes = [
        [
            position
            for position in range(N_BYTES)
            if position % n_blocks in matching_blocks
        ]
        for matching_blocks in combinations(range(n_blocks), n_blocks - max_distance)
    ]
    shard = F.xxhash64("route", F.col("fingerprint").bitwiseAND(F.col("route"))).alias(
        "shard"
    )
    routed = fingerprints.withColumn(
        "route", F.explode(F.array(*map(_byte_mask, routes)))
    ).select("*", shard)
    oversized = routed.groupBy("shard").count().filter(F.col("count") > shard_size)

    refined_routes = F.when(F.col("count").isNull(), F.array("route"))
    for route in routes:
        supersets = [
            combo
            for combo in combinations(range(N_BYTES), N_BYTES - max_distance)
            if set(route) <= set(combo)
        ]
        refined_routes = refined_routes.when(
            F.col("route") == _byte_mask(route), F.array(*map(_byte_mask, supersets))
        )
    rerouted = join_lookup(routed, oversized, ["shard"]).select(
        "fingerprint", F.explode(refined_routes).alias("route")
    )
    return (
        rerouted.select("*", shard)
        .repartition("shard")
        .sortWithinPartitions("shard", "fingerprint")
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "shard"):
        distinct, _ = find_runs(
            batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()
        )
        _, sizes = find_runs(batch["shard"].to_numpy()[distinct])
        rows = distinct[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        fingerprints = batch["fingerprint"].to_numpy()[rows]
        shards = np.repeat(np.arange(len(sizes)), sizes)
        is_indexed = (
            batch["route"].to_numpy()[rows].view(np.uint8).reshape(-1, N_BYTES) == 0
        )
        # If the route alone guarantees enough matching bytes, index one of them so that every pair collides.
        is_indexed[np.arange(len(rows)), is_indexed.argmin(axis=1)] = (
            is_indexed.sum(axis=1) <= max_distance
        )
        n_route_bytes = N_BYTES - is_indexed.sum(axis=1)
        for left, right, n_collisions in _count_pair_collisions(
            fingerprints, shards, is_indexed
        ):
            is_candidate = n_collisions + n_route_bytes[left] >= N_BYTES - max_distance
            first = fingerprints[left[is_candidate]]
            second = fingerprints[right[is_candidate]]
            is_near_duplicate = (
                np.bitwise_count((first ^ second).view(np.uint64)) <= max_distance
            )
            yield to_star_edges(first[is_near_duplicate], second[is_near_duplicate])


def _count_pair_collisions(
    fingerprints: np.ndarray, shards: np.ndarray, is_indexed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded batches of row pairs that share a posting list within a shard, with their collision counts."""
    row_indices, positions = np.nonzero(is_indexed)
    values = fingerprints.view(np.uint8).reshape(-1, N_BYTES)[row_indices, positions]
    list_keys = (shards[row_indices] * N_BYTES + positions) * 256 + values
    order = np.argsort(list_keys, kind="stable")
    postings = row_indices[order]
    next_posting = np.argsort(order) + 1
    n_pairs = np.searchsorted(list_keys[order], list_keys, "right") - next_posting
    bounds = offsets(is_indexed.sum(axis=1))
    for rows in bounded_slices(
        np.diff(offsets(n_pairs)[bounds]), _PAIR_COUNTS_PER_BATCH
    ):
        block = slice(bounds[rows.start], bounds[rows.stop])
        left = np.repeat(row_indices[block], n_pairs[block])
        right = postings[ranges(next_posting[block], n_pairs[block])]
        pairs, counts = np.unique(left * len(fingerprints) + right, return_counts=True)
        yield *np.divmod(pairs, len(fingerprints)), counts
