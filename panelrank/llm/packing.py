"""Sequence packing: concatenate document tokens and split them into fixed-length training sequences.

The first pass tokenizes each document and stores it with its offset within its partition. A prefix sum over the
partition totals makes those offsets global, and the second pass splits each document at sequence boundaries.
Tokens are not shuffled until `assemble_sequences`, and are serialized as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import offsets
from panelrank.llm.corpus import read_corpus_table
from panelrank.llm.tasks import (
    Columns,
    map_batches,
    cache_per_worker,
    iter_text_batches,
)
from panelrank.llm.tokens import TextEncoder
from panelrank.llm.vocabularies import read_vocabulary, tokenizer_file
from panelrank.sources.tables import create_local_dataframe
from panelrank.sources.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
TOKEN_BYTES = 4

_PIECE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Return one boundary record per segment, the part of a document that falls within a single sequence.

    Columns: `doc_id`, `start` (token offset within the document), `length`, `doc_tokens`, `sequence_id`,
    `offset` (within the sequence) and `tokens`. Documents are packed in input partition and row order,
    each terminated by `eos_id`, and every sequence except the last is full.

    A null or empty text produces only `eos_id`, and long texts span multiple sequences. Rows with null or duplicate
    ids are packed normally. Special-token strings are encoded as ordinary text. Other columns are ignored, and empty
    input returns no rows.
    """
    spark = docs.sparkSession
    get_encoder = cache_per_worker(spark, read_vocabulary(tokenizer_path), TextEncoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_offset = 0
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], _PIECE_BYTES):
                encoded = get_encoder().encode(texts, eos_id)
                token_ids, bounds = encoded.values, encoded.bounds
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "part": [TaskContext.get().partitionId()] * len(texts),
                    "part_offset": partition_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "tokens": [
                        token_ids[start:end].tobytes()
                        for start, end in pairwise(bounds)
                    ],
                }
                partition_offset += len(token_ids)

    schema = (
        "doc_id bigint, part int, part_offset bigint, doc_tokens bigint, tokens binary"
    )
    tokenized = materialize(
        map_batches(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize, schema
        )
    )
    # This collects one row per input partition, regardless of the number of documents.
    totals = sorted(tokenized.groupBy("part").sum("doc_tokens").collect())
    partition_starts = zip(
        [part for part, _ in totals],
        offsets([total for _, total in totals])[:-1].tolist(),
        strict=True,
    )
    docs_with_offsets = tokenized.join(
        F.broadcast(
            create_local_dataframe(
                spark, partition_starts, "part int, part_start bigint"
            )
        ),
        "part",
    )
    return _split_at_sequence_boundaries(
        docs_with_offsets.withColumn("doc_start", F.expr("part_start + part_offset")),
        sequence_length,
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `n_tokens`, `tokens` and its document `boundaries`.

    A short sequence is padded to `sequence_length` with `pad_id`, unless its length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "start", "length", "tokens"))
        ).alias("pieces"),
    )
    n_padded_bytes = F.expr(
        f"int(if(bit_count(n_tokens) = 1, n_tokens, {sequence_length}) * {TOKEN_BYTES})"
    )
    tokens = F.aggregate("pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            tokens, n_padded_bytes, F.lit(pad_id.to_bytes(TOKEN_BYTES, "little"))
        ).alias("tokens"),
        F.transform("pieces", lambda segment: segment.dropFields("tokens")).alias(
            "boundaries"
        ),
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of each segment's tokens, so readers can verify the data they load."""
    checksum = F.crc32("tokens").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def packed_document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document segment after packing into 2048-token sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_checksums(pack_documents(docs, tokenizer_file(TOKENIZER_FILE))).drop(
        "tokens"
    )


def _split_at_sequence_boundaries(
    docs_with_offsets: DataFrame, sequence_length: int
) -> DataFrame:
    sequence_id_expr = f"explode(sequence(doc_start div {sequence_length}, (doc_start + doc_tokens - 1) div {sequence_length})) AS sequence_id"
    return (
        docs_with_offsets.selectExpr("*", sequence_id_expr)
        .selectExpr(
            "*", f"greatest(sequence_id * {sequence_length} - doc_start, 0) AS start"
        )
        .selectExpr(
            "*",
            f"least((sequence_id + 1) * {sequence_length} - doc_start, doc_tokens) - start AS length",
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            f"(doc_start + start) % {sequence_length} AS offset",
            f"substring(tokens, start * {TOKEN_BYTES} + 1, length * {TOKEN_BYTES}) AS tokens",
        )
    )
