"""Substring deduplication: remove every word n-gram (window) that already occurs in an earlier document.

The corpus is matched against itself, in shards of about one document section. Documents are streamed through the
suffix automata of those shards, and their matching statistics give the spans to remove. Matching every document
against every shard would be quadratic, so `anchors` first identifies the single candidate shard for each window.

The most frequently referenced automata are broadcast, up to a limit on their serialized size, and matched map-side,
so boilerplate and large duplicate groups are never shuffled to a shard. The remaining passages are shuffled to their
shard instead. Both paths compare the actual words, so the result is exact and independent of what was broadcast.
"""

import marshal
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.anchors import SECTION_WORDS, find_candidate_windows
from panelrank.llm.arrays import find, ranges, find_runs
from panelrank.llm.automaton import SuffixAutomaton
from panelrank.llm.corpus import read_documents
from panelrank.llm.segments import Segments
from panelrank.llm.tasks import (
    Columns,
    keep,
    map_batches,
    make_text_udf,
    iter_text_batches,
    tidying,
)
from panelrank.llm.words import Words, find_chunk_offsets
from panelrank.operators.skew import repartition_by_keys, task_count
from panelrank.settings import BROADCAST_BYTES
from panelrank.sources.workspace import materialize

_KEY_COLUMNS = ["doc_id", "version"]
_SPAN_SCHEMA = "doc_id bigint, version bigint, first int, stop int"
_SPAN_REMOVAL_SCHEMA = "kept binary, n_words bigint, n_removed bigint, removed_spans array<struct<first: int, stop: int>>"

_MAX_BROADCAST_SHARDS = 5000
_AUTOMATON_BYTES_PER_WORD = 48
_MAX_CACHED_PASSAGES = 100_000


def remove_repeated_spans(
    docs: DataFrame, window: int = 13, crowd: int = 512
) -> DataFrame:
    """Remove from each `text` every sequence of `window` words that also occurs in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Whitespace after a removed span is also removed, and the rest of the text is unchanged. Adds `n_words` (before
    removal), `n_removed` and `removed_spans`, the maximal ranges [first, stop) of removed words, replacing any
    columns with those names. `crowd` limits the documents per anchor in a shard, and does not affect the result.

    Every row is kept, even if all its words are removed, and a null text stays null. Repeats within a document or
    between rows with the same id are kept. Rows with a null id are left unchanged and never cause removals.
    Empty input produces no rows. Long texts are matched in overlapping 1 MB segments, with the same result.
    """
    deduplicated = _deduplicate_substrings(docs, window, crowd)
    stat_cols = ["n_words", "n_removed", "removed_spans"]
    return deduplicated.select(
        F.col("row").dropFields(*stat_cols).alias("row"), *stat_cols
    ).select("row.*", *stat_cols)


def without_repeated_spans(
    docs: DataFrame, window: int = 13, crowd: int = 512
) -> DataFrame:
    """Deduplicate texts as in `remove_repeated_spans`, but return only the original columns of `docs`."""
    return _deduplicate_substrings(docs, window, crowd).select("row.*")


def document_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word counts for 13-gram deduplication, and the SHA-256 of the space-joined kept words."""
    kept_words = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def _deduplicate_substrings(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    """Return each input row as a `row` struct with deduplicated text, plus the word counts and removed spans."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    keys = [
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.crc32("text").alias("version"),
    ]
    with tidying(docs.sparkSession):
        spans = keep(
            _find_repeated_spans(docs.select(*keys, "text").dropna(), window, crowd)
        )
    joined = docs.select(*keys, F.struct("*").alias("row")).join(
        spans.hint("shuffle_hash"), _KEY_COLUMNS, "left"
    )
    result = joined.select(
        "row",
        make_text_udf(_remove_spans_from_texts, _SPAN_REMOVAL_SCHEMA)(
            "row.text", "spans"
        ).alias("cut"),
    )
    cleaned_text = F.when(
        F.col("row.text").isNotNull(), F.col("cut.kept").cast("string")
    )
    return result.select(
        F.col("row").withField("text", cleaned_text).alias("row"), "cut.*"
    )


def _find_repeated_spans(texts: DataFrame, window: int, crowd: int) -> DataFrame:
    segments = Segments(texts, overlap=window - 1)
    docs = segments.rows
    candidates = find_candidate_windows(segments.rows, window, crowd)
    shards = docs.sparkSession.sparkContext.broadcast(
        _build_broadcast_shards(docs, candidates, window)
    )
    candidate = F.struct("first", "n_windows", "route", "crowded")
    n_tasks = task_count(docs)
    by_document = (
        candidates.repartition(n_tasks, *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.collect_list(candidate).alias("leads"))
    )
    map_output = materialize(
        map_batches(
            docs.repartition(n_tasks, *_KEY_COLUMNS).join(
                by_document.hint("shuffle_hash"), _KEY_COLUMNS
            ),
            partial(_match_documents, shards=shards, window=window),
            f"{_SPAN_SCHEMA}, route bigint, passage binary",
        )
    )
    shards.destroy()
    # `crowded` windows have no route and only match identical windows. Hashing them spreads a hot anchor over all tasks.
    passages = map_output.filter("passage IS NOT NULL").withColumn(
        "route", F.coalesce("route", F.xxhash64("passage"))
    )
    sorted_passages = repartition_by_keys(passages, ["route"]).sortWithinPartitions(
        "route", "doc_id"
    )
    matched = map_batches(
        sorted_passages, partial(_match_passages, window=window), _SPAN_SCHEMA
    )
    spans = segments.in_documents(
        matched.union(map_output.filter("passage IS NULL").select(matched.columns))
    )
    return spans.groupBy(*_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("first", "stop"))).alias("spans")
    )


def _build_broadcast_shards(
    docs: DataFrame, candidates: DataFrame, window: int
) -> tuple:
    """Build the most frequently referenced automata on the executors, and collect as many as fit the broadcast limit.

    Returns the sorted routes they cover, each route's shard index, and each shard's `doc_id` and serialized automaton.
    """
    max_bytes = BROADCAST_BYTES.get(docs.sparkSession)
    by_demand = [F.desc("demand"), *_KEY_COLUMNS, "first"]
    cumulative = Window.orderBy(*by_demand).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    top_shards = (
        candidates.filter("demand > 0")
        .groupBy(*_KEY_COLUMNS, F.expr(f"first div {SECTION_WORDS} AS section"))
        .agg(
            F.sum("demand").alias("demand"),
            F.min("first").alias("first"),
            F.expr(f"max(first + n_windows) + {window - 1} AS stop"),
            F.collect_set("route").alias("routes"),
        )
        .orderBy(*by_demand)
        .limit(_MAX_BROADCAST_SHARDS)
        .withColumn("n_words", F.expr("sum(stop - first)").over(cumulative))
        .filter(F.col("n_words") * _AUTOMATON_BYTES_PER_WORD <= max_bytes)
    )
    automaton = make_text_udf(_build_automata, "automaton binary")(
        "text", "first", "stop"
    ).automaton
    automata = docs.join(F.broadcast(top_shards), _KEY_COLUMNS).select(
        *top_shards.columns, automaton.alias("automaton")
    )
    with_sizes = automata.withColumn(
        "n_bytes", F.expr("sum(length(automaton) + 16 * size(routes))").over(cumulative)
    )
    shards = (
        with_sizes.filter(F.col("n_bytes") <= max_bytes)
        .select("routes", "doc_id", "automaton")
        .collect()
    )
    routes = np.fromiter(
        chain.from_iterable(shard.routes for shard in shards), np.int64
    )
    shard_indices = np.repeat(
        np.arange(len(shards)), [len(shard.routes) for shard in shards]
    )
    source_ids = np.array([shard.doc_id for shard in shards], np.int64)
    return (
        np.sort(routes),
        shard_indices[np.argsort(routes)],
        source_ids,
        [bytes(shard.automaton) for shard in shards],
    )


def _build_automata(
    texts: Sequence[bytes], firsts: pa.Array, stops: pa.Array
) -> Columns:
    serialized = []
    for text, first, stop in zip(
        texts, firsts.to_pylist(), stops.to_pylist(), strict=True
    ):
        automaton, interned_words = SuffixAutomaton(), {}
        automaton.add(
            [
                interned_words.setdefault(word, word)
                for word in text.split(maxsplit=stop)[first:stop]
            ]
        )
        serialized.append(
            marshal.dumps((automaton.moves, automaton.links, automaton.lengths))
        )
    return {"automaton": serialized}


@dataclass
class _Windows:
    """Candidate windows for a batch of documents, sorted by document and starting word offset (`first`)."""

    document: np.ndarray
    first: np.ndarray
    route: np.ndarray
    crowded: np.ndarray

    @classmethod
    def of(cls, candidates: pa.ListArray) -> "_Windows":
        first, lengths, route, is_hot = (
            field.to_numpy(zero_copy_only=False)
            for field in candidates.flatten().flatten()
        )
        document = np.repeat(
            np.arange(len(candidates)), candidates.value_lengths().to_numpy()
        )
        order = np.lexsort([first, document])
        indices = np.repeat(order, lengths[order])
        return cls(
            document[indices],
            ranges(first[order], lengths[order]),
            route[indices],
            is_hot[indices],
        )

    def stretches(
        self, mask: np.ndarray, *group_keys: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (index, document, first word, length) for each run of consecutive selected windows with equal keys."""
        starts, lengths = find_runs(
            mask, self.document, self.first - np.arange(len(self.first)), *group_keys
        )
        starts, lengths = starts[mask[starts]], lengths[mask[starts]]
        columns = (starts, self.document[starts], self.first[starts], lengths)
        return zip(*(column.tolist() for column in columns), strict=True)


def _match_documents(
    batches: Iterator[pa.RecordBatch], shards: Broadcast, window: int
) -> Iterator[Columns]:
    """Yield spans matched by the broadcast automata, plus unresolved spans with their words in `passage`."""
    routes, shard_indices, source_ids, automata = shards.value
    min_doc_ids: dict[bytes, int] = {}
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            words = [text.split() for text in texts]
            doc_ids = batch["doc_id"][rows].to_pylist()
            windows = _Windows.of(batch["leads"][rows])
            window_shards = np.append(shard_indices, -1)[find(routes, windows.route)]
            window_shards[
                np.append(source_ids, 0)[window_shards]
                >= np.array(doc_ids)[windows.document]
            ] = -1
            is_matched = _match_windows(windows, words, window_shards, automata, window)
            matches = windows.stretches(is_matched)
            spans = [
                (doc, first, first + length + window - 1, None, None)
                for _, doc, first, length in matches
            ]

            passage_keys = np.where(
                windows.crowded, -1 - windows.first, windows.first // SECTION_WORDS
            )
            for offset, doc, first, length in windows.stretches(
                ~is_matched, windows.route, passage_keys
            ):
                stop = first + length + window - 1
                route = windows.route[offset]
                passage = b" ".join(words[doc][first:stop])
                if windows.crowded[offset]:
                    # A window this task already emitted for a lower id is a known duplicate, so it can skip the shuffle.
                    route, min_doc_ids[passage] = None, min(
                        doc_ids[doc], min_doc_ids.get(passage, doc_ids[doc])
                    )
                    passage = None if min_doc_ids[passage] < doc_ids[doc] else passage
                spans.append((doc, first, stop, route, passage))
            if len(min_doc_ids) > _MAX_CACHED_PASSAGES:
                min_doc_ids.clear()

            doc_indices, *columns = zip(*spans, strict=True)
            keys = {
                name: batch[name][rows].take(np.array(doc_indices))
                for name in _KEY_COLUMNS
            }
            yield {
                **keys,
                **dict(
                    zip(("first", "stop", "route", "passage"), columns, strict=True)
                ),
            }


def _match_windows(
    windows: _Windows,
    words: Sequence[list[bytes]],
    window_shards: np.ndarray,
    automata: Sequence[bytes],
    window: int,
) -> np.ndarray:
    """Return a mask of the windows that occur in their broadcast shard.

    `window_shards` is -1 for windows that have no broadcast shard from a document with a lower id.
    """
    is_matched = np.zeros(len(window_shards), bool)
    runs = sorted(
        (window_shards[run[0]], *run)
        for run in windows.stretches(window_shards >= 0, window_shards)
    )
    for shard_index, shard_runs in groupby(runs, itemgetter(0)):
        automaton = SuffixAutomaton(*marshal.loads(automata[shard_index]))
        for _, offset, doc, first, length in shard_runs:
            for start, stop in automaton.matched_windows(
                words[doc][first : first + length + window - 1], window
            ):
                is_matched[offset + start : offset + stop] = True
    return is_matched


def _match_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    names = ("route", "doc_id", "version", "first", "passage")
    rows = chain.from_iterable(
        zip(*(batch[name].to_pylist() for name in names), strict=True)
        for batch in batches
    )
    spans = chain.from_iterable(
        _match_shard_passages(passages, window)
        for _, passages in groupby(rows, itemgetter(0))
    )
    for span_batch in batched(spans, 10_000):
        yield dict(
            zip(
                ("doc_id", "version", "first", "stop"),
                zip(*span_batch, strict=True),
                strict=True,
            )
        )


def _match_shard_passages(
    passages: Iterator[tuple], window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Match each document's passages against those with lower ids, adding only unmatched windows to the automaton."""
    automaton, pending = SuffixAutomaton(), set()
    for doc_id, doc_passages in groupby(passages, itemgetter(1)):
        while pending:
            automaton.add(pending.pop())
        for _, _, version, first, passage in doc_passages:
            words = passage.split()
            matched = (
                automaton.matched_windows(words, window) if automaton.moves[0] else []
            )
            for start, stop in matched:
                yield doc_id, version, first + start, first + stop + window - 1
            for (_, start), (stop, _) in pairwise(
                [(0, 0), *matched, (len(words) - window + 1, 0)]
            ):
                if start < stop:
                    pending.add(tuple(words[start : stop + window - 1]))


def _remove_spans_from_texts(texts: Sequence[bytes], spans: pa.ListArray) -> Columns:
    """Remove each span from its first word up to the next kept word, or to the end of the text if there is none."""
    text_indices, word_ranges = _merge_spans(spans)
    n_words, byte_offsets = _locate_words(
        texts, np.repeat(text_indices, 2), word_ranges.ravel()
    )
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    splits = byte_offsets.tolist()
    cleaned = list(texts)
    for i in np.unique(text_indices):
        kept_bounds = [0, *splits[2 * bounds[i] : 2 * bounds[i + 1]], len(texts[i])]
        cleaned[i] = b"".join(
            texts[i][start:end] for start, end in batched(kept_bounds, 2)
        )
    removed = pa.StructArray.from_arrays(
        [pa.array(column, pa.int32()) for column in word_ranges.T], ["first", "stop"]
    )
    return {
        "kept": cleaned,
        "n_words": n_words,
        "n_removed": np.bincount(
            text_indices, word_ranges[:, 1] - word_ranges[:, 0], len(texts)
        ).astype(np.int64),
        "removed_spans": pa.ListArray.from_arrays(bounds, removed),
    }


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Merge each text's sorted spans where they overlap or are adjacent. Returns their text indices and word ranges."""
    base = np.repeat(
        np.arange(len(spans)) << 32, spans.value_lengths().fill_null(0).to_numpy()
    )
    firsts, stops = (base + field.to_numpy() for field in spans.flatten().flatten())
    max_stops = np.maximum.accumulate(stops)
    is_start = firsts > np.append(-1, max_stops)[:-1]
    return (
        base[is_start] >> 32,
        np.column_stack([firsts[is_start], max_stops[np.roll(is_start, -1)]])
        - base[is_start, None],
    )


def _locate_words(
    texts: Sequence[bytes], text_indices: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the starting byte offset of each requested word.

    An index past the last word maps to the end of the text.
    """
    sizes = np.array([len(text) for text in texts])
    chunk_offsets = [find_chunk_offsets(text) for text in texts]
    n_words, byte_offsets, ends = (
        np.zeros_like(sizes),
        sizes[text_indices],
        np.zeros_like(sizes),
    )
    for i in range(1, max(map(len, chunk_offsets)) + 1):
        starts, ends = ends, np.array(
            [
                offsets[i] if i < len(offsets) else size
                for offsets, size in zip(chunk_offsets, sizes)
            ]
        )
        words = Words(
            [
                text[start:end]
                for text, start, end in zip(texts, starts, ends, strict=True)
            ]
        )
        local_indices = word_indices - n_words[text_indices]
        in_chunk = np.flatnonzero(
            (local_indices >= 0) & (local_indices < words.counts[text_indices])
        )
        rows = text_indices[in_chunk]
        byte_offsets[in_chunk] = (
            starts[rows]
            + words.starts[words.bounds[rows] + local_indices[in_chunk]]
            - words.text_starts[rows]
        )
        n_words += words.counts
    return n_words, byte_offsets
