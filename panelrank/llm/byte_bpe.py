"""Byte-level BPE using a tiktoken rank file: encode text to token ids, and decode ids back to their exact bytes."""

import base64
import re
from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.arrays import offsets
from panelrank.llm.corpus import read_documents
from panelrank.llm.tasks import (
    Columns,
    cache_per_worker,
    make_text_udf,
    with_struct_fields,
)
from panelrank.llm.vocabularies import read_vocabulary, tokenizer_file

RANK_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that the rank files were trained with. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe chunk boundaries: whitespace after non-whitespace, and punctuation after a letter or digit.
# No match of the split pattern spans these positions or depends on the text after them.
_SAFE_BOUNDARY_PATTERN = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[A-Za-z0-9])(?=[!-/:-@])"
)


def encode_texts(
    docs: DataFrame, rank_file: str, chunk_chars: int = 1 << 16
) -> DataFrame:
    """Encode each row's `text` into a `token_ids` column, without a shuffle.

    Long texts are encoded in chunks of about `chunk_chars`, split only where the ids are unaffected. Special token
    strings are treated as ordinary text. Null and empty texts get an empty array, and invalid UTF-8 bytes are
    replaced with U+FFFD. All rows, including duplicates, and all other columns are preserved. An existing
    `token_ids` column is overwritten. Empty input returns no rows.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        read_vocabulary(rank_file),
        partial(_Encoder, chunk_chars=chunk_chars),
    )

    def encode(texts: Sequence[bytes]) -> Columns:
        encoded = [
            get_encoder().encode(text.decode(errors="replace")) for text in texts
        ]
        return {
            "token_ids": pa.ListArray.from_arrays(
                offsets([len(ids) for ids in encoded]), np.concatenate(encoded)
            )
        }

    return with_struct_fields(
        docs, make_text_udf(encode, "token_ids array<int>")("text")
    )


def decode_tokens(df: DataFrame, rank_file: str) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column, overwriting any existing column of that name.

    The output stays binary because a slice of ids may end mid-character. An empty array decodes to empty bytes.
    The result is null if the array is null, or contains an id that is null or missing from the rank file.
    """
    get_token_bytes = cache_per_worker(
        df.sparkSession, read_vocabulary(rank_file), _load_token_bytes
    )

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(get_token_bytes(), ids.values) for ids in token_ids], pa.binary()
        )

    return df.withColumn("decoded", decode("token_ids"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    rank_file = tokenizer_file(RANK_FILE)
    decoded = decode_tokens(
        encode_texts(read_documents(spark, data_dir), rank_file), rank_file
    )
    return decoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def split_at_safe_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters."""
    start = 0
    while boundary := _SAFE_BOUNDARY_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _read_ranks(content: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in content.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class _Encoder:
    def __init__(self, content: bytes, chunk_chars: int):
        self.ranks = _read_ranks(content)
        self.chunk_chars = chunk_chars
        self.splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [
                self._encode_chunk(chunk)
                for chunk in split_at_safe_boundaries(text, self.chunk_chars)
            ]
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self.chunk_chars:
            return self.splitting.encode_to_numpy(chunk, disallowed_special=()).view(
                np.int32
            )
        # Pre-tokenize in Python, since a very long match causes a stack overflow in tiktoken's own splitter.
        matches = (match[0] for match in regex.finditer(SPLIT_PATTERN, chunk))
        return np.fromiter(
            (
                token
                for match in matches
                for token in self.unsplit.encode_ordinary(match)
            ),
            np.int32,
        )


def _load_token_bytes(content: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in _read_ranks(content).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )


def _decode(token_bytes: pa.Array, ids: pa.Array | None) -> bytes | None:
    if ids is None:
        return None
    try:
        tokens = token_bytes.take(ids)
    except pa.ArrowIndexError:
        return None
    return (
        None
        if tokens.null_count
        else tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
    )
