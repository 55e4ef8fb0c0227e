"""Encode texts with a byte-level tokenizer (A) and a SentencePiece model (B), and align the two token sequences."""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from panelrank.llm.arrays import Ragged, offsets
from panelrank.llm.shared_cuts import alignment_steps
from panelrank.llm.tokens import WordCache, load_plain_tokenizer
from panelrank.llm.words import batch_chunks

# SentencePiece's space marker.
_PIECE_SPACE = "▁"

# Whitespace characters across all Unicode versions, and the last two UTF-8 bytes of each.
_SPACES = tuple(
    chr(code).encode()
    for code in range(0x3001)
    if chr(code).isspace() or code == 0x180E
)
_SPACE_ENDINGS = [space[-2:] for space in _SPACES]

# A word starts at a space that is not preceded by whitespace and is not the last byte of the text.
_WORD_START = re.compile(
    b"(?= .)" + b"".join(b"(?<!%s)" % re.escape(end) for end in _SPACE_ENDINGS),
    re.DOTALL,
)

_WORDS_PER_CALL = 256


class TokenizerPair:
    """A pair of tokenizers loaded from their serialized file contents.

    If both tokenize each word independently of its context, as is typical, every word start is a shared token
    boundary. Each distinct word is then encoded and aligned once. Otherwise each text is treated as a single word.
    """

    def __init__(self, contents: tuple[bytes, bytes]):
        self.a = load_plain_tokenizer(contents[0])
        self.b = SentencePieceProcessor(model_proto=contents[1])
        pieces = _piece_bytes(self.b)
        self.token_bytes = _vocabulary_to_bytes(self.a.get_vocab()), pa.array(
            pieces, pa.binary()
        )
        self.token_sizes = [
            pc.binary_length(table).to_numpy() for table in self.token_bytes
        ]
        self.id_type = np.min_scalar_type(max(map(len, self.token_bytes)))
        self.is_wordwise = _splits_at_words(json.loads(contents[0])) and not any(
            b" " in p.lstrip(b" ") for p in pieces
        )
        self.ends_space = np.zeros((256, 256), bool)
        for suffix in _SPACE_ENDINGS:
            self.ends_space[
                suffix[0] if len(suffix) == 2 else slice(None), suffix[-1]
            ] = True
        self.cache = WordCache(self._align_words)

    def align(self, texts: Sequence[bytes]) -> list[Ragged]:
        """Return A's token ids, B's token ids and the alignment steps for each text, prefixed with a space.

        All three are empty for a text that does not round-trip through both tokenizers.
        """
        prefixed = [b" " + text if text else b"" for text in texts]
        batches, bounds = batch_chunks(
            prefixed, _WORD_START if self.is_wordwise else None
        )
        *tables, n_mismatches = zip(*map(self._align_chunks, batches), strict=True)
        has_mismatch = np.add.reduceat(np.concatenate(n_mismatches), bounds[:-1]) > 0
        merged = [Ragged.concat(parts).joined(bounds) for parts in tables]
        return (
            [table.emptied(has_mismatch) for table in merged]
            if has_mismatch.any()
            else merged
        )

    def _align_chunks(
        self, chunks: Sequence[bytes]
    ) -> tuple[Ragged, Ragged, Ragged, np.ndarray]:
        data = np.frombuffer(b"".join(chunks), np.uint8)
        chunk_bounds = offsets([len(chunk) for chunk in chunks])
        is_start = np.zeros(len(data) + 1, bool)
        if self.is_wordwise:
            spaces = np.flatnonzero(data == ord(" "))
            is_start[spaces] = ~self.ends_space[data[spaces - 2], data[spaces - 1]]
            is_start[chunk_bounds - 1] = False
        is_start[chunk_bounds] = True
        word_bounds = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()

        codes = words.indices.to_numpy().astype(np.int64)
        first_words = np.searchsorted(word_bounds, chunk_bounds)
        tables = self.cache.look_up(words.dictionary)
        n_mismatches = np.diff(
            offsets((np.diff(tables[0].bounds) == 0)[codes])[first_words]
        )
        return (
            *(table.take(codes).joined(first_words) for table in tables),
            n_mismatches,
        )

    def _align_words(self, words: Sequence[bytes]) -> list[Ragged]:
        """Align the concatenated words and split the result by word. Words that fail to round-trip get empty rows."""
        encoded = [
            part
            for batch in batched(words, _WORDS_PER_CALL)
            for part in self._encode(batch)
        ]
        a_ids, b_ids, sizes = map(
            np.concatenate, zip(self._nothing(0), *encoded, strict=True)
        )
        a_bounds, b_bounds = (
            offsets(table[ids])
            for table, ids in zip(self.token_sizes, (a_ids, b_ids), strict=True)
        )
        steps, a_steps = alignment_steps(a_bounds[1:], b_bounds[1:])
        a_starts, b_starts = (
            np.searchsorted(bounds, offsets(sizes)) for bounds in (a_bounds, b_bounds)
        )
        return [
            Ragged(a_ids, a_starts),
            Ragged(b_ids, b_starts),
            Ragged(steps, np.append(0, a_steps + 1)[a_starts]),
        ]

    def _encode(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield A's ids, B's ids and word sizes, bisecting batches that lose a word boundary or fail to round-trip."""
        if len(words) == 1 or (
            self.is_wordwise and not any(word.endswith(_SPACES) for word in words[:-1])
        ):
            data = b"".join(words)
            text = data.decode(errors="replace")
            a_ids = np.array(
                self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                self.id_type,
            )
            b_ids = np.array(self.b.encode(text[1:]), self.id_type)
            if (
                _decode_to_bytes(self.token_bytes[0], a_ids)
                == data
                == _decode_to_bytes(self.token_bytes[1], b_ids)
            ):
                yield a_ids, b_ids, np.fromiter(map(len, words), np.int64)
                return
        if len(words) == 1:
            yield self._nothing(1)
        else:
            yield from self._encode(words[: len(words) // 2])
            yield from self._encode(words[len(words) // 2 :])

    def _nothing(self, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.empty(0, self.id_type),
            np.empty(0, self.id_type),
            np.zeros(n_words, np.int64),
        )


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_standard
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _vocabulary_to_bytes(vocabulary: dict[str, int]) -> pa.Array:
    """Decode a byte-level vocabulary into raw bytes, indexed by token id.

    Visible Latin-1 bytes represent themselves; all other bytes are mapped to code points starting at U+0100.
    """
    remapped_bytes = [
        byte
        for byte in range(256)
        if chr(byte).isspace() or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", errors="replace"
        )
    return pa.array(token_bytes, pa.binary())


def _piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(model.get_piece_size()))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )
        for piece_id, piece in pieces
    ]


def _decode_to_bytes(token_bytes: pa.Array, ids: np.ndarray) -> bytes:
    tokens = token_bytes.take(ids)
    return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()
