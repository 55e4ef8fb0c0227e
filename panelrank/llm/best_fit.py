"""Pack documents into as few training sequences as possible, without splitting any document that fits in one.

Packing uses only the piece lengths. Pieces are hash-partitioned into shards of bounded size, so that every shard has
the same length distribution, and each shard is solved by `bin_completion`. Partially filled sequences are then
reshuffled into new shards, with their current packing as the incumbent, until the sequence count stops decreasing.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import offsets, ranges, find_runs
from panelrank.llm.bin_completion import complete_bins
from panelrank.llm.corpus import read_documents
from panelrank.llm.packing import TOKEN_BYTES, TOKENIZER_FILE
from panelrank.llm.tasks import (
    Columns,
    map_batches,
    cache_per_worker,
    iter_text_batches,
)
from panelrank.llm.tokens import TextEncoder
from panelrank.llm.vocabularies import read_vocabulary, tokenizer_file
from panelrank.operators.joins import union_all
from panelrank.sources.workspace import materialize

SEQUENCE_LENGTH = 4096
SHARD_PIECES = 1 << 15

# Search budget of a shard, in steps per piece. Small shards are budgeted as if they had `_MIN_PIECES` pieces.
STEPS_PER_PIECE = 64
_MIN_PIECES = 1000

_SHARDS_PER_TASK = 16
_PIECE_BYTES = 2 << 20
_PLACEMENT_SCHEMA = (
    "_row bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean"
)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece` (0-based), `start` (token offset), `length`, `tokens`.

    Each document is encoded as its `text` followed by `end_id`, in little-endian unsigned 32-bit ids. Only documents
    longer than `sequence_length` are split, into full sequences plus a remainder. Null or empty text encodes to just
    `end_id`. Rows with a null or duplicate id are processed normally. Special token strings are treated as ordinary
    text. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, read_vocabulary(tokenizer_path), TextEncoder
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], _PIECE_BYTES):
                ids = get_encoder().encode(texts, end_id)
                n_pieces = -(-np.diff(ids.bounds) // sequence_length)
                doc_indices = np.repeat(np.arange(len(texts)), n_pieces)
                piece_indices = ranges(np.zeros_like(n_pieces), n_pieces)
                bounds = np.append(
                    ids.bounds[doc_indices] + piece_indices * sequence_length,
                    len(ids.values),
                )
                token_buffers = [
                    None,
                    pa.py_buffer((bounds * TOKEN_BYTES).astype(np.int32)),
                    pa.py_buffer(ids.values),
                ]
                yield {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "piece": piece_indices,
                    "start": piece_indices * sequence_length,
                    "length": np.diff(bounds),
                    "tokens": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), token_buffers
                    ),
                }

    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize_and_split, schema
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_pieces: int = SHARD_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece of `length` tokens a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Every row, including duplicates, is assigned once and keeps its other columns. Pieces of equal length are
    interchangeable. Rows whose length is null, below 1 or above `sequence_length` get nulls. Empty input returns no
    rows. If the pieces come from `split_documents`, the result has the columns `packing.assemble_sequences` expects.
    """
    with_row_ids = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )
    placements = with_row_ids.filter(
        F.col("length").between(1, sequence_length)
    ).selectExpr(
        "_row",
        "bigint(length) AS length",
        "_row AS sequence_id",
        "0L AS offset",
        f"length = {sequence_length} AS is_full",
    )
    pack_shard = partial(_pack_shard, sequence_length, steps_per_piece)
    completed = []
    prev_padding = math.inf
    n_shards = math.inf
    while n_shards > 1:
        unfilled = placements.filter("NOT is_full")
        padding_expr = F.sum(F.expr(f"if(offset = 0, {sequence_length}L, 0L) - length"))
        n_pieces, padding = unfilled.agg(
            F.count("*"), F.zeroifnull(padding_expr)
        ).first()
        if not sequence_length <= padding < prev_padding:
            break
        completed.append(placements.filter("is_full"))
        prev_padding = padding
        n_shards = math.ceil(n_pieces / shard_pieces)
        parallelism = pieces.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(min(n_shards, 2 * parallelism), n_shards // _SHARDS_PER_TASK)
        shard_id = F.pmod(
            F.xxhash64("sequence_id", F.lit(len(completed))), n_shards
        ).cast("int")
        shards = (
            unfilled.withColumn("shard", shard_id)
            .repartitionById(n_tasks, "shard")
            .groupBy("shard")
        )
        placements = materialize(
            shards.applyInArrow(lambda table: pack_shard(table), _PLACEMENT_SCHEMA)
        )
    all_placements = union_all([*completed, placements]).select(
        "_row", "sequence_id", "offset"
    )
    return with_row_ids.join(all_placements.hint("shuffle_hash"), "_row", "left").drop(
        "_row"
    )


def best_fit_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and return each piece's placement and checksum."""
    pieces = split_documents(
        read_documents(spark, data_dir), tokenizer_file(TOKENIZER_FILE)
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    )


def _pack_shard(capacity: int, steps_per_piece: int, shard: pa.Table) -> pa.Table:
    """Repack a shard of whole sequences. Each new sequence uses the row id of its first piece as its id."""
    shard = shard.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    row_ids = shard["_row"].to_numpy()
    lengths = shard["length"].to_numpy()
    sizes = lengths.tolist()
    starts = [*find_runs(shard["sequence_id"].to_numpy())[0].tolist(), len(row_ids)]
    current_bins = [sizes[start:end] for start, end in zip(starts, starts[1:])]
    bins = complete_bins(
        sizes, capacity, steps_per_piece * max(len(sizes), _MIN_PIECES), current_bins
    )

    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    n_slots = [len(contents) for contents in bins]
    slot_row_ids = np.empty_like(row_ids)
    bin_starts = np.repeat(offsets(n_slots)[:-1], n_slots)
    slot_row_ids[np.argsort(slot_sizes, kind="stable")] = row_ids[
        np.argsort(lengths, kind="stable")
    ]
    token_offsets = offsets(slot_sizes)
    return pa.table(
        {
            "_row": slot_row_ids,
            "length": slot_sizes,
            "sequence_id": slot_row_ids[bin_starts],
            "offset": token_offsets[:-1] - token_offsets[bin_starts],
            "is_full": np.repeat(
                [sum(contents) == capacity for contents in bins], n_slots
            ),
        }
    )
