"""Token alignment between two tokenizers, per document and aggregated over the corpus.

Used to distil a model into one with a different vocabulary, or to transfer token-level labels. Texts are aligned
within their input partitions. Only id pair counts are shuffled, never texts or token lists.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import bounded_slices, find, offsets, find_runs
from panelrank.llm.corpus import read_documents
from panelrank.llm.shared_cuts import A_ENDS, B_ENDS, BOTH_END
from panelrank.llm.tasks import (
    Columns,
    find_frequency_threshold,
    map_batches,
    cache_per_worker,
    iter_text_batches,
)
from panelrank.llm.tokenizer_pair import TokenizerPair
from panelrank.llm.vocabularies import read_vocabulary, tokenizer_file
from panelrank.sources.workspace import materialize

A_FILE = "byte_bpe_50k.json"
B_FILE = "piece_bpe_32k.model"

# Maximum number of id pair counts to broadcast, at 17 bytes each. Less frequent pairs are looked up with a join.
MAX_BROADCAST_PAIRS = 1 << 20

_ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "steps")

# An id pair and its row index within a slice of rows are bit-packed into a single integer sort key.
_ID_BITS, _ROW_BITS = 26, 10
_PAIR_KEY_EXPR = f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair"
_LINKS_PER_BATCH = 1 << 18


def align_tokens(
    docs: DataFrame, byte_level_file: str, sentencepiece_file: str
) -> DataFrame:
    """Tokenize and align each space-prefixed `text`, returning `doc_id`, `a_ids`, `b_ids` and `steps` per input row.

    A is a byte-level tokenizer in the JSON format of the tokenizers library, and B is a SentencePiece model that adds
    the leading space itself. Two tokens are linked if their byte spans overlap. `steps` has one character per link:
    ``a`` if A's token ends first, ``b`` if B's does, and ``=`` if both end together, which closes a group.

    A text gets no tokens if it is null or empty, or if either tokenization does not round-trip to its bytes. Special
    token strings are treated as ordinary text. Long texts are aligned in full, one megabyte at a time. Rows with a
    null or duplicate id are processed normally, other columns are ignored, and empty input returns no rows.
    """
    vocabularies = read_vocabulary(byte_level_file), read_vocabulary(sentencepiece_file)
    get_tokenizers = cache_per_worker(docs.sparkSession, vocabularies, TokenizerPair)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                a_ids, b_ids, steps = get_tokenizers().align(texts)
                step_buffers = [
                    None,
                    pa.py_buffer(steps.bounds.astype(np.int32)),
                    pa.py_buffer(steps.values),
                ]
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "a_ids": pa.ListArray.from_arrays(
                        a_ids.bounds, a_ids.values.astype(np.int32)
                    ),
                    "b_ids": pa.ListArray.from_arrays(
                        b_ids.bounds, b_ids.values.astype(np.int32)
                    ),
                    "steps": pa.Array.from_buffers(
                        pa.string(), len(texts), step_buffers
                    ),
                }

    schema = "doc_id bigint, a_ids array<int>, b_ids array<int>, steps string"
    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), align_batches, schema
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the rows containing each linked (`a_id`, `b_id`) pair (`n_docs`) and flag each A id's top pair (`is_best`).

    Duplicate rows are counted separately, and all tied pairs are flagged. Counts are pre-aggregated per batch.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            slice_counts = [
                (pair_counts.pairs, pair_counts.n_rows)
                for pair_counts in _iter_pair_counts(*batch.columns)
            ]
            pairs, n_rows = _sum_by_key(
                *map(np.concatenate, zip(*slice_counts, strict=True))
            )
            yield {
                "a_id": pairs >> _ID_BITS,
                "b_id": pairs % (1 << _ID_BITS),
                "n_docs": n_rows,
            }

    partial_counts = map_batches(
        aligned.select(*_ALIGNMENT_COLUMNS),
        count_pairs,
        "a_id int, b_id int, n_docs bigint",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    # Skew is bounded: even for a frequent A id, the window partition has at most one row per B id.
    return counts.selectExpr(
        "*", "n_docs = max(n_docs) OVER (PARTITION BY a_id) AS is_best"
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace the alignment columns with `n_best` (number of best links) and `count_sum` (sum of `n_docs` over links).

    `counts` is a materialized result of `count_links`. Links missing from it count as 0, and rows without links get 0.
    """
    min_docs, has_rare = find_frequency_threshold(counts, "n_docs", broadcast_pairs)
    frequent = (
        counts.filter(F.col("n_docs") >= min_docs)
        .selectExpr(_PAIR_KEY_EXPR, "n_docs", "is_best")
        .toArrow()
        .sort_by("pair")
    )
    pairs, n_docs, is_best = (column.to_numpy() for column in frequent.columns)
    lookup = aligned.sparkSession.sparkContext.broadcast(
        (pairs, np.append(n_docs, 0), np.append(is_best, False))
    )

    @F.arrow_udf(
        "struct<n_best: bigint, count_sum: bigint, rare: array<struct<pair: bigint, n: bigint>>>"
    )
    def score(*alignment: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_pair_counts(batch, *lookup.value)
                for batch in _iter_pair_counts(*alignment)
            ]
        )

    scored = aligned.withColumn("_links", score(*_ALIGNMENT_COLUMNS)).drop(
        *_ALIGNMENT_COLUMNS
    )
    score_columns = {name: F.col("_links")[name] for name in ("n_best", "count_sum")}
    if has_rare:
        scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
        rare_links = scored.selectExpr("_row", "inline(_links.rare)").join(
            counts.selectExpr(_PAIR_KEY_EXPR, "*"), "pair"
        )
        rare_sums = F.expr(
            "struct(sum(n * int(is_best)) AS n_best, sum(n * n_docs) AS count_sum) AS _rare"
        )
        scored = scored.join(rare_links.groupBy("_row").agg(rare_sums), "_row", "left")
        score_columns = {
            name: column + F.zeroifnull(F.col("_rare")[name])
            for name, column in score_columns.items()
        }
    return scored.withColumns(score_columns).drop("_links", "_row", "_rare")


def alignment_digest() -> Column:
    """Return the SHA-256 of an alignment's groups serialized as ``a1,a2|b1;a3|b2,b3``, or '' if it has no tokens."""

    @F.arrow_udf("string")
    def digest(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        n_ids = 1 + max(pc.max(ids.flatten()).as_py() or 0 for ids in (a_ids, b_ids))
        id_strings = pa.array(np.arange(n_ids).repeat(3)).cast(pa.string())
        prefixed_ids = pc.binary_join_element_wise(
            pa.array(list(",;|") * n_ids), id_strings, ""
        )
        hashers = [None] * len(steps)
        for chunk in _iter_alignment_chunks(a_ids, b_ids, steps):
            for row, text in chunk.spell(prefixed_ids):
                if hashers[row] is None:
                    hashers[row] = hashlib.sha256(text[1:])
                else:
                    hashers[row].update(text)
        return pa.array(
            [hasher.hexdigest() if hasher else "" for hasher in hashers], pa.string()
        )

    return digest(*_ALIGNMENT_COLUMNS)


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score its links by corpus frequency."""
    docs = read_documents(spark, data_dir)
    aligned = materialize(
        align_tokens(docs, tokenizer_file(A_FILE), tokenizer_file(B_FILE)),
        large_rows=True,
    )
    with_stats = aligned.withColumns(
        {
            "n_a": F.size("a_ids"),
            "n_b": F.size("b_ids"),
            "n_links": F.octet_length("steps"),
            "groups_sha256": alignment_digest(),
        }
    )
    # Each link ends one token, except the last link of a group, which ends two.
    with_group_counts = with_stats.selectExpr("*", "n_a - n_links + n_b AS n_groups")
    scored = score_links(with_group_counts, materialize(count_links(aligned)))
    numeric_columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
    ]
    return scored.select(
        *[F.col(name).cast("bigint") for name in numeric_columns], "groups_sha256"
    )


@dataclass(frozen=True)
class _AlignmentChunk:
    """Consecutive complete alignment groups from one or more rows. `rows` holds the row index of each link."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    steps: np.ndarray
    rows: np.ndarray

    def pairs(self) -> np.ndarray:
        a_indices, b_indices = (
            offsets(self.steps[:-1] != other_ends) for other_ends in (B_ENDS, A_ENDS)
        )
        return (
            self.a_ids[a_indices].astype(np.int64) << _ID_BITS | self.b_ids[b_indices]
        )

    def spell(self, prefixed_ids: pa.Array) -> Iterator[tuple[int, memoryview]]:
        """Serialize each row's groups. `prefixed_ids` holds every id prefixed with ``,``, ``;`` and ``|`` in turn."""
        last_links = np.flatnonzero(self.steps == BOTH_END)
        a_group_ends = np.flatnonzero(self.steps[self.steps != B_ENDS] == BOTH_END) + 1
        group_starts = np.append(0, last_links + np.arange(2, len(last_links) + 2))
        b_starts = group_starts[:-1] + np.diff(a_group_ends, prepend=0)
        delimiters = np.zeros(group_starts[-1], np.int32)
        delimiters[group_starts[:-1]], delimiters[b_starts] = 1, 2
        is_a = np.logical_xor.accumulate(delimiters > 0)
        ids = np.empty_like(delimiters)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = self.a_ids, self.b_ids

        _, offset_buffer, text = prefixed_ids.take(3 * ids + delimiters).buffers()
        first_groups = find_runs(self.rows[last_links])[0]
        bounds = np.frombuffer(offset_buffer, np.int32, len(ids) + 1)[
            group_starts[np.append(first_groups, -1)]
        ].tolist()
        for row, start, end in zip(
            self.rows[last_links[first_groups]].tolist(), bounds, bounds[1:]
        ):
            yield row, memoryview(text)[start:end]


@dataclass(frozen=True)
class _PairCounts:
    """Id pair counts for a slice of `size` rows.

    `pairs` holds the distinct pairs and `n_rows` the number of rows containing each. `rows` and `n_links` hold the
    row index and link count of each (pair, row) combination, ordered by pair.
    """

    size: int
    pairs: np.ndarray
    n_rows: np.ndarray
    rows: np.ndarray
    n_links: np.ndarray


def _iter_alignment_chunks(
    a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> Iterator[_AlignmentChunk]:
    a_remaining = a_ids.flatten().to_numpy()
    b_remaining = b_ids.flatten().to_numpy()
    step_bytes = b"".join(steps.cast(pa.binary()).to_pylist())
    row_bounds = offsets(pc.binary_length(steps).to_numpy())
    start = 0
    while start < len(step_bytes):
        end = step_bytes.find(BOTH_END, start + _LINKS_PER_BATCH) + 1 or len(step_bytes)
        chunk_steps = np.frombuffer(step_bytes, np.uint8, end - start, start)
        n_a = np.count_nonzero(chunk_steps != B_ENDS)
        n_b = np.count_nonzero(chunk_steps != A_ENDS)
        rows = np.repeat(
            np.arange(len(steps)), np.diff(np.clip(row_bounds, start, end))
        )
        yield _AlignmentChunk(a_remaining[:n_a], b_remaining[:n_b], chunk_steps, rows)
        start = end
        a_remaining = a_remaining[n_a:]
        b_remaining = b_remaining[n_b:]


def _iter_pair_counts(
    a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array
) -> Iterator[_PairCounts]:
    for rows in bounded_slices(
        pc.binary_length(steps).to_numpy(), _LINKS_PER_BATCH, 1 << _ROW_BITS
    ):
        keys = n_links = np.empty(0, np.int64)
        for chunk in _iter_alignment_chunks(a_ids[rows], b_ids[rows], steps[rows]):
            new_keys, new_counts = np.unique(
                chunk.pairs() << _ROW_BITS | chunk.rows, return_counts=True
            )
            if len(keys):
                new_keys, new_counts = _sum_by_key(
                    np.append(keys, new_keys), np.append(n_links, new_counts)
                )
            keys, n_links = new_keys, new_counts
        starts, n_rows = find_runs(keys >> _ROW_BITS)
        yield _PairCounts(
            rows.stop - rows.start,
            keys[starts] >> _ROW_BITS,
            n_rows,
            keys & ~(-1 << _ROW_BITS),
            n_links,
        )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, indices = np.unique(keys, return_inverse=True)
    return unique_keys, _sum_by_index(indices, values, len(unique_keys))


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _score_pair_counts(
    counts: _PairCounts, pairs: np.ndarray, n_docs: np.ndarray, is_best: np.ndarray
) -> pa.Array:
    """Sum each row's scores over `pairs`, and return its unmatched pairs as `rare`.

    The last elements of `n_docs` and `is_best` are the defaults for unmatched pairs.
    """
    indices = np.repeat(find(pairs, counts.pairs), counts.n_rows)
    sums = [
        _sum_by_index(counts.rows, counts.n_links * values[indices], counts.size)
        for values in (is_best, n_docs)
    ]
    missing = np.flatnonzero(indices == len(pairs))
    missing = missing[np.argsort(counts.rows[missing])]
    missing_pairs = counts.pairs[
        np.searchsorted(offsets(counts.n_rows), missing, "right") - 1
    ]
    entries = pa.StructArray.from_arrays(
        [missing_pairs, counts.n_links[missing]], ["pair", "n"]
    )
    rare = pa.ListArray.from_arrays(
        offsets(np.bincount(counts.rows[missing], minlength=counts.size)), entries
    )
    return pa.StructArray.from_arrays([*sums, rare], ["n_best", "count_sum", "rare"])
