"""Corpus tokenization with a word-level cache, so that cost scales with the number of distinct words."""

import json
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelrank.llm.arrays import Ragged, find, offsets
from panelrank.llm.words import WHITESPACE, Words, hash_words, batch_chunks

_WORDS_PER_CALL = 256


class WordCache:
    """A cache of `compute` results for each distinct word. It is cleared once it exceeds `max_bytes`."""

    def __init__(
        self,
        compute: Callable[[list[bytes]], Sequence[Ragged]],
        max_bytes: int = 96 << 20,
    ):
        self.compute, self.max_bytes = compute, max_bytes
        self._forget()

    def look_up(self, words: pa.Array) -> list[Ragged]:
        """Return each output table of `compute` with one row per word, computing any cache misses."""
        n_bytes = sum(
            table.values.nbytes + table.bounds.nbytes for table in self.tables
        )
        if n_bytes + self.hashes.nbytes + self.rows.nbytes > self.max_bytes:
            self._forget()
        hashes, first_idx, inverse = np.unique(
            hash_words(words), return_index=True, return_inverse=True
        )
        is_miss = find(self.hashes, hashes) == len(self.hashes)
        if is_miss.any():
            for table, new in zip(
                self.tables,
                self.compute(words.take(first_idx[is_miss]).to_pylist()),
                strict=True,
            ):
                _extend_in_place(table.bounds, new.bounds[1:] + len(table.values))
                _extend_in_place(table.values, new.values)
            insert_idx = np.searchsorted(self.hashes, hashes[is_miss])
            self.rows = np.insert(
                self.rows, insert_idx, len(self.rows) + np.arange(len(insert_idx))
            )
            self.hashes = np.insert(self.hashes, insert_idx, hashes[is_miss])
        rows = self.rows[np.searchsorted(self.hashes, hashes)][inverse]
        return [table.take(rows) for table in self.tables]

    def _forget(self) -> None:
        self.hashes, self.rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self.tables = [
            Ragged(table.values.copy(), table.bounds.copy())
            for table in self.compute([])
        ]


class TextEncoder:
    """A text encoder that caches ids per word if the tokenizer drops whitespace and uses an end-of-word suffix."""

    def __init__(self, content: bytes):
        self.tokenizer = load_plain_tokenizer(content)
        has_word_suffix = bool(json.loads(content)["model"].get("end_of_word_suffix"))
        self.is_wordwise = has_word_suffix and not self._encode(WHITESPACE.decode()).ids
        self.cache = WordCache(self._encode_words)

    def encode(self, texts: Sequence[bytes], eos_id: int) -> Ragged:
        """Return each text's token ids followed by `eos_id`, as little-endian unsigned 32-bit integers."""
        if self.is_wordwise:
            batches, bounds = batch_chunks(texts)
            ids = Ragged.concat(
                [self._encode_wordwise(chunks) for chunks in batches]
            ).joined(bounds)
        else:
            encoded = [
                self._encode(text.decode(errors="replace")).ids for text in texts
            ]
            ids = Ragged(
                np.fromiter(chain.from_iterable(encoded), np.uint32),
                offsets([len(seq) for seq in encoded]),
            )
        ids_with_eos = np.insert(ids.values, ids.bounds[1:], eos_id).astype(
            "<u4", copy=False
        )
        return Ragged(ids_with_eos, ids.bounds + np.arange(len(ids.bounds)))

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _encode_wordwise(self, texts: Sequence[bytes]) -> Ragged:
        words = Words(texts)
        codes, distinct_words = words.encode()
        return self.cache.look_up(distinct_words)[0].take(codes).joined(words.bounds)

    def _encode_words(self, words: Sequence[bytes]) -> list[Ragged]:
        """Encode words in batches, which is several times faster than one tokenizer call per word."""
        parts = [Ragged(np.empty(0, np.uint32), offsets([]))]
        for batch in batched(
            (word.decode(errors="replace") for word in words), _WORDS_PER_CALL
        ):
            encoded, word_starts = self._encode(" ".join(batch)), offsets(
                [len(word) + 1 for word in batch]
            )
            first_tokens = np.searchsorted(
                [start for start, _ in encoded.offsets], word_starts
            )
            parts.append(Ragged(np.array(encoded.ids, np.uint32), first_tokens))
        return [Ragged.concat(parts)]


def load_plain_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding that treats special-token strings as ordinary text."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def _extend_in_place(array: np.ndarray, values: np.ndarray) -> None:
    """Append `values` in place to avoid copying the whole cache on every batch. `array` must have no views."""
    array.resize(len(array) + len(values), refcheck=False)
    array[len(array) - len(values) :] = values
