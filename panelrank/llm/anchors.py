"""Route each word window to the single reference shard that could contain an earlier duplicate of it.

A window's anchor is its minimizer: the minimum hash of its word n-grams. Identical windows have the same anchor, and
adjacent windows usually do too, so a few bytes for every fourth word identify all windows that may occur in two
documents. The shard key is derived from the section of the first document with that anchor, which co-locates the
windows of a duplicated passage. Hash collisions add work but never change the result.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelrank.llm.arrays import hash_columns, ranges, find_runs
from panelrank.llm.tasks import Columns, map_batches, iter_text_batches, rebatch_by_key
from panelrank.llm.words import Words, hash_words
from panelrank.operators.skew import input_bytes, task_count
from panelrank.sources.workspace import materialize

SECTION_WORDS = 1024

# A candidate covers `n_windows` windows of a document, starting at word `first`. `version` distinguishes texts that
# share an id. `demand` is set only on the first document's candidate, and counts the other windows that look it up.
CANDIDATE_SCHEMA = "doc_id bigint, version bigint, first int, n_windows int, route bigint, crowded boolean, demand bigint"

_ENTRY_DTYPES = {
    "anchor": "u4",
    "doc_id": "i8",
    "version": "u4",
    "first": "i4",
    "n_windows": "i2",
    "absent": "i4",
}
_PACKED_ENTRY_SCHEMA = "bucket int, is_sent boolean, " + ", ".join(
    f"{name} binary" for name in _ENTRY_DTYPES
)

# A task holds one anchor bucket in memory at a time. Each bucket covers at most `_BUCKET_BYTES` of stored text.
_BUCKETS_PER_TASK, _BUCKET_BYTES = 2, 32 << 20

# Cap the bucket count: a DataFrame that is not backed by storage has an unknown size, which is treated as huge.
_MAX_BUCKETS = 1 << 24

# If an anchor occurs in more documents than this within a batch, only one representative entry is shuffled.
_BATCH_HOT_ANCHOR_THRESHOLD = 8


def find_candidate_windows(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return candidates for all windows whose anchor occurs in multiple documents.

    `docs` must have `doc_id`, `version` and `text`. Windows with the same anchor get the same `route`. An anchor is
    hot (`crowded`) if it occurs in more than `crowd` documents, or in many within one batch. Its windows would
    overload a shard, so its route is the anchor itself.
    """
    n_tasks = task_count(docs)
    n_buckets = max(
        n_tasks * _BUCKETS_PER_TASK,
        min(input_bytes(docs) // _BUCKET_BYTES, _MAX_BUCKETS),
    )
    pack_entries = partial(_pack_entries, window=window, n_buckets=n_buckets)
    packs = materialize(map_batches(docs, pack_entries, _PACKED_ENTRY_SCHEMA))
    by_bucket = (
        packs.filter("is_sent")
        .repartitionById(n_tasks, "bucket")
        .sortWithinPartitions("bucket")
    )
    candidates = map_batches(
        by_bucket, partial(_compare_entries, crowd=crowd), CANDIDATE_SCHEMA
    )
    return materialize(
        candidates.union(
            map_batches(
                packs.filter("NOT is_sent"),
                _emit_hot_anchor_candidates,
                CANDIDATE_SCHEMA,
            )
        )
    )


def _build_anchor_entries(
    texts: Sequence[bytes], keys: pa.RecordBatch, window: int
) -> dict[str, np.ndarray]:
    """Build one entry per run of consecutive windows with the same anchor and section."""
    words = Words(texts)
    codes, unique_words = words.encode()
    hashes = np.pad(hash_words(unique_words)[codes], (0, window))
    ngram_size = (window + 1) // 2
    ngram_hashes = hash_columns(
        *[
            hashes[shift : len(hashes) - ngram_size + shift]
            for shift in range(ngram_size)
        ]
    )
    minimizers = reduce(
        np.minimum,
        [
            ngram_hashes[shift : shift + len(words)]
            for shift in range(window - ngram_size + 1)
        ],
    )
    window_starts = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    starts, lengths = find_runs(
        minimizers[window_starts],
        window_starts - words.places[window_starts] % SECTION_WORDS,
    )
    entry_starts = window_starts[starts]
    doc_indices = words.text_numbers[entry_starts]
    return {
        "anchor": minimizers[entry_starts],
        **{
            name: keys[name].to_numpy().astype(_ENTRY_DTYPES[name])[doc_indices]
            for name in keys.schema.names
        },
        "first": words.places[entry_starts].astype(np.int32),
        "n_windows": lengths.astype(np.int16),
    }


def _pack_entries(
    batches: Iterator[pa.RecordBatch], window: int, n_buckets: int
) -> Iterator[Columns]:
    """Serialize each batch's entries, grouped by anchor bucket. `absent` counts the windows that skip the shuffle."""
    for unsorted_batch in batches:
        # Sort so that each anchor's first entry belongs to its lowest doc_id.
        batch = unsorted_batch.sort_by("doc_id")
        keys = batch.select(["doc_id", "version"])
        chunks = [
            _build_anchor_entries(texts, keys[rows], window)
            for rows, texts in iter_text_batches(batch["text"])
        ]
        entries = {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }
        entries["anchor"] %= n_buckets << 32

        order = np.argsort(entries["anchor"], kind="stable")
        starts, lengths = find_runs(entries["anchor"][order])
        is_hot = _count_documents(entries, order, starts) > _BATCH_HOT_ANCHOR_THRESHOLD
        skips_shuffle, entries["absent"] = np.zeros(len(order), bool), np.zeros(
            len(order), np.int32
        )
        skips_shuffle[order[ranges(starts[is_hot] + 1, lengths[is_hot] - 1)]] = True
        representatives = order[starts[is_hot]]
        entries["absent"][representatives] = (lengths[is_hot] - 1) * entries[
            "n_windows"
        ][representatives]

        group_keys = (entries["anchor"] >> 32).astype(
            np.min_scalar_type(2 * n_buckets)
        ) * 2 + skips_shuffle
        order = np.argsort(group_keys, kind="stable")
        starts, lengths = find_runs(group_keys[order])
        groups = [
            order[start : start + length]
            for start, length in zip(starts, lengths, strict=True)
        ]
        packed = {
            name: [entries[name][rows].astype(dtype).tobytes() for rows in groups]
            for name, dtype in _ENTRY_DTYPES.items()
        }
        yield {
            "bucket": group_keys[order[starts]] // 2,
            "is_sent": ~skips_shuffle[order[starts]],
            **packed,
        }


def _unpack_entries(packs: pa.RecordBatch) -> dict[str, np.ndarray]:
    entries = {
        name: np.frombuffer(b"".join(packs[name].to_pylist()), dtype)
        for name, dtype in _ENTRY_DTYPES.items()
    }
    sizes = [
        len(anchors) // entries["anchor"].itemsize
        for anchors in packs["anchor"].to_pylist()
    ]
    entries["anchor"] = (
        np.repeat(packs["bucket"].to_numpy().astype(np.int64) << 32, sizes)
        | entries["anchor"]
    )
    return entries


def _count_documents(
    entries: dict[str, np.ndarray], order: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Count distinct documents per anchor. `order` must group the entries by anchor, then by document."""
    document_starts, _ = find_runs(entries["anchor"][order], entries["doc_id"][order])
    return np.diff(
        np.searchsorted(document_starts, starts), append=len(document_starts)
    )


def _compare_entries(
    batches: Iterator[pa.RecordBatch], crowd: int
) -> Iterator[Columns]:
    for packs in rebatch_by_key(batches, "bucket"):
        entries = _unpack_entries(packs)
        order = np.argsort(entries["anchor"])
        _, lengths = find_runs(entries["anchor"][order])
        order = order[np.repeat(lengths > 1, lengths) | (entries["absent"][order] != 0)]
        order = order[
            np.lexsort(
                [
                    entries[name][order]
                    for name in ("first", "version", "doc_id", "anchor")
                ]
            )
        ]

        starts, lengths = find_runs(entries["anchor"][order])
        first_entries = order[starts]
        n_documents = _count_documents(entries, order, starts)
        n_unshuffled, n_windows = (
            np.add.reduceat(entries[name][order], starts)
            for name in ("absent", "n_windows")
        )
        is_hot = (n_documents > crowd) | (n_unshuffled != 0)
        candidates = {
            name: entries[name][order]
            for name in ("doc_id", "version", "first", "n_windows")
        }
        section_hash = hash_columns(
            candidates["doc_id"][starts],
            candidates["version"][starts],
            candidates["first"][starts] // SECTION_WORDS,
        )
        candidates["route"] = np.repeat(
            np.where(
                is_hot, entries["anchor"][first_entries], section_hash.view(np.int64)
            ),
            lengths,
        )
        candidates["crowded"] = np.repeat(is_hot, lengths)
        candidates["demand"] = np.zeros(len(order), np.int64)
        candidates["demand"][starts] = (
            n_unshuffled + n_windows - entries["n_windows"][first_entries]
        )
        is_shared = np.repeat(is_hot | (n_documents > 1), lengths)
        yield {name: column[is_shared] for name, column in candidates.items()}


def _emit_hot_anchor_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entries in map(_unpack_entries, batches):
        count = len(entries["anchor"])
        yield {
            **entries,
            "route": entries["anchor"],
            "crowded": np.ones(count, bool),
            "demand": np.zeros(count, int),
        }
