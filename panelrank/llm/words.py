"""Vectorized word tokenization of UTF-8 text batches, without allocating a Python object per word."""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from panelrank.llm.arrays import bounded_slices, offsets

WHITESPACE = b" \t\n\v\f\r"

# Matches the seed of Spark's xxhash64, so that a word hashes identically in Python tasks and in SQL.
HASH_SEED = 42

# Intermediate arrays are many times larger than the text, so long texts are processed in chunks of about this size.
CHUNK_BYTES = 1 << 20

_WORD_SEPARATOR = re.compile(b"[%s]" % WHITESPACE)


class Words:
    """The flattened words of a batch of texts. Text `i` spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    `starts`, `ends` and `text_starts` are byte offsets into `data`, which holds the texts joined by spaces.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        self.separators = separators
        self.data = b" ".join([b"", *texts, b""])
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_boundaries[::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(word_boundaries, self.text_starts) // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary of distinct words."""
        buffers = [
            offsets(self.ends - self.starts),
            self.data.translate(None, self.separators),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(
            pa.binary()
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each word."""
    digests = map(
        xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False), repeat(HASH_SEED)
    )
    return np.fromiter(digests, np.uint64, len(words))


def find_chunk_offsets(
    text: bytes, boundary: re.Pattern | None = _WORD_SEPARATOR
) -> list[int]:
    """Return chunk start offsets: 0, then the first `boundary` match at least `CHUNK_BYTES` past the previous start."""
    starts = [0]
    while boundary and (match := boundary.search(text, starts[-1] + CHUNK_BYTES)):
        starts.append(match.start())
    return starts


def batch_chunks(
    texts: Sequence[bytes], boundary: re.Pattern | None = _WORD_SEPARATOR
) -> tuple[Iterator[list[bytes]], np.ndarray]:
    """Split texts into chunks and return size-bounded batches of them, plus the offsets delimiting each text's chunks."""
    chunk_offsets = [find_chunk_offsets(text, boundary) for text in texts]
    spans = [
        (text, *span)
        for text, starts in zip(texts, chunk_offsets)
        for span in zip(starts, [*starts[1:], len(text)])
    ]
    slices = bounded_slices([end - start for _, start, end in spans], 2 * CHUNK_BYTES)
    batches = (
        [text[start:end] for text, start, end in spans[batch_slice]]
        for batch_slice in slices
    )
    return batches, offsets([len(starts) for starts in chunk_offsets])


def batch_chunks_with_text_ids(
    texts: Sequence[bytes],
) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Yield the batches of `batch_chunks` with each chunk's source text index and whether it is that text's last chunk."""
    (batches, bounds), offset = batch_chunks(texts), 0
    for chunks in batches:
        chunk_ids = np.arange(offset, offset + len(chunks))
        offset = offset + len(chunks)
        text_ids = np.searchsorted(bounds, chunk_ids, "right") - 1
        yield chunks, text_ids, chunk_ids + 1 == bounds[text_ids + 1]
