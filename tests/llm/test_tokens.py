"""Test byte-level BPE and sequence packing against the tokenizer libraries run on unchunked texts."""

import base64
import zlib
from functools import cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrank.llm import byte_bpe, packing
from panelrank.llm.vocabularies import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, prose(i, 30 * i).title()) for i in range(20)),
    (100, "It's  they'll\n\n  we'd've 3.14, x=y;\r\n   " * 50),
    (101, prose(101, 60_000)),
    (102, "漢字。" * 2000 + " " * 3000 + "ab" * 2000),
]


@cache
def plain_encoding() -> tiktoken.Encoding:
    lines = Path(tokenizer_file(byte_bpe.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@settings(database=None, deadline=None)
@given(st.text("as't1 \n\t\r,.!é  \x1c\x85漢", max_size=40), st.integers(1, 5))
def test_splitting_at_safe_boundaries_preserves_token_ids(text, chunk_chars):
    chunks = list(byte_bpe.split_at_safe_boundaries(text, chunk_chars))
    assert sum(
        map(plain_encoding().encode_ordinary, chunks), []
    ) == plain_encoding().encode_ordinary(text)


@pytest.mark.parametrize("chunk_chars", [50, 1 << 16])
def test_token_ids_match_tiktoken_and_round_trip(spark, chunk_chars):
    rank_file = tokenizer_file(byte_bpe.RANK_FILE)
    decoded = byte_bpe.decode_tokens(
        byte_bpe.encode_texts(documents(spark, ROWS), rank_file, chunk_chars), rank_file
    )
    assert collect_sorted_rows(
        decoded, "doc_id", "token_ids", "decoded", "tokens"
    ) == sort_rows(
        (
            doc_id,
            plain_encoding().encode_ordinary(text or ""),
            (text or "").encode(),
            "extra",
        )
        for doc_id, text in ROWS
    )


def test_regex_match_too_long_for_tiktoken_round_trips(spark):
    rank_file = tokenizer_file(byte_bpe.RANK_FILE)
    docs = documents(spark, [(1, "a" + " " * 1_100_000 + "b")])
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, rank_file), rank_file)
    assert decoded.filter("decoded = binary(text)").count() == 1


def test_decoding_keeps_partial_characters_and_returns_null_for_invalid_ids(spark):
    partial_char_ids = plain_encoding().encode_ordinary("😀")[:1]
    df = documents(
        spark,
        enumerate([partial_char_ids, [], None, [5, None], [-1], [10**6]]),
        "doc_id bigint, ids array<int>",
    )
    decoded = byte_bpe.decode_tokens(
        df.withColumn("token_ids", df.ids), tokenizer_file(byte_bpe.RANK_FILE)
    )
    assert [data for _, data in collect_sorted_rows(decoded, "doc_id", "decoded")] == [
        "😀".encode()[:3],
        b"",
        *[None] * 4,
    ]


@pytest.mark.parametrize(
    ("name", "size"), [(packing.TOKENIZER_FILE, 2048), ("byte_bpe_50k.json", 100)]
)
def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, name, size
):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    packed_df = packing.pack_documents(
        documents(spark, ROWS), tokenizer_file(name), size
    )
    pieces = (
        packing.with_checksums(packed_df).orderBy("sequence_id", "offset").collect()
    )

    rebuilt, position = [], 0
    for piece in pieces:
        if piece.start == 0:
            rebuilt.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.sequence_id, piece.offset) == divmod(
            position, size
        ) and 0 < piece.length <= size - piece.offset
        assert piece.start == len(rebuilt[-1][2]) and piece.ids_crc32 == zlib.crc32(
            piece.tokens
        )
        rebuilt[-1][2].extend(np.frombuffer(piece.tokens, "<u4").tolist())
        position += piece.length
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in ROWS
    ]
    assert sort_rows(rebuilt) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in encoded
    )

    sequences = (
        packing.assemble_sequences(packed_df, size, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    for sequence, (_, seq_pieces) in zip(
        sequences, groupby(pieces, lambda piece: piece.sequence_id), strict=True
    ):
        seq_pieces = list(seq_pieces)
        n_pads = 0 if sequence.n_tokens.bit_count() == 1 else size - sequence.n_tokens
        assert (
            sequence.tokens
            == b"".join(piece.tokens for piece in seq_pieces)
            + (7).to_bytes(4, "little") * n_pads
        )
        assert sequence.boundaries == [
            (piece.offset, piece.doc_id, piece.start, piece.length)
            for piece in seq_pieces
        ]


def test_empty_tables_and_null_text(spark):
    rank_file = tokenizer_file(byte_bpe.RANK_FILE)
    tokenizer_path = tokenizer_file(packing.TOKENIZER_FILE)
    assert not byte_bpe.decode_tokens(
        byte_bpe.encode_texts(documents(spark, []), rank_file), rank_file
    ).collect()
    assert not packing.assemble_sequences(
        packing.pack_documents(documents(spark, []), tokenizer_path)
    ).collect()
    eos_only_df = packing.pack_documents(documents(spark, [(1, None)]), tokenizer_path)
    assert collect_sorted_rows(eos_only_df) == [(1, 0, 1, 1, 0, 0, b"\1\0\0\0")]
