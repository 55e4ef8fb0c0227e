"""Test cross-tokenizer alignment against a brute-force, all-pairs reference implementation."""

import hashlib
import json
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelrank.llm import alignment, words
from panelrank.llm.corpus import read_documents
from panelrank.llm.shared_cuts import alignment_steps, find_shared_boundaries
from panelrank.llm.tokenizer_pair import TokenizerPair
from panelrank.llm.vocabularies import tokenizer_file
from panelrank.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import sample_dir

FILES = tokenizer_file(alignment.A_FILE), tokenizer_file(alignment.B_FILE)

WHITESPACE_ROWS = list(
    enumerate(
        [" ", "a ", "a  b \n c\n", "   x　   y", "a piece's ▁ space", "<s> <0x41> �"]
    )
)


@cache
def plain_tokenizers() -> tuple[Tokenizer, SentencePieceProcessor, dict[str, int]]:
    a_tokenizer = Tokenizer.from_file(FILES[0])
    a_tokenizer.encode_special_tokens = True
    printable_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = {chr(byte): byte for byte in printable_bytes}
    byte_decoder |= {
        chr(256 + n): byte
        for n, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    return a_tokenizer, SentencePieceProcessor(model_file=FILES[1]), byte_decoder


def reference_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return each tokenizer's tokens as (id, start byte, exclusive end byte)."""
    a_tokenizer, b_tokenizer, byte_decoder = plain_tokenizers()
    if not text:
        return [[], []]
    a_ids = a_tokenizer.encode(" " + text, add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(byte_decoder[char] for char in a_tokenizer.id_to_token(token))
        for token in a_ids
    ]
    pieces = [
        (b_tokenizer.is_byte(token), b_tokenizer.id_to_piece(token)) for token in b_ids
    ]
    b_bytes = [
        bytes([int(p[1:-1], 16)]) if is_byte else p.replace("▁", " ").encode()
        for is_byte, p in pieces
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [[], []]
    return [
        [
            (token, *span)
            for token, span in zip(
                ids, pairwise(accumulate(map(len, token_bytes), initial=0))
            )
        ]
        for ids, token_bytes in ((a_ids, a_bytes), (b_ids, b_bytes))
    ]


def reference_report(rows: list[tuple]) -> list[tuple]:
    summaries = []
    for doc_id, text in rows:
        a, b = (np.array(side, int).reshape(-1, 3) for side in reference_tokens(text))
        links = [
            (a_id, b_id)
            for a_id, start, end in a
            for b_id in b[(b[:, 1] < end) & (start < b[:, 2]), 0]
        ]
        boundaries = [0, *np.intersect1d(a[:, 2], b[:, 2])]
        groups = [
            "|".join(
                ",".join(map(str, side[(low < side[:, 2]) & (side[:, 2] <= high), 0]))
                for side in (a, b)
            )
            for low, high in pairwise(boundaries)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        summaries.append(
            ((doc_id, len(a), len(b), len(groups), len(links)), links, digest)
        )
    counts = Counter(pair for _, links, _ in summaries for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sort_rows(
        (
            *sizes,
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            digest,
        )
        for sizes, links, digest in summaries
    )


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair(tuple(Path(path).read_bytes() for path in FILES))


def ragged_to_lists(ragged) -> list[list[int]]:
    return [ragged.values[start:end].tolist() for start, end in pairwise(ragged.bounds)]


@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_divide_and_conquer_finds_all_shared_boundaries(a_inner, b_inner):
    a_ends, b_ends = (np.array([*sorted(inner), 100]) for inner in (a_inner, b_inner))
    a_is_shared, b_is_shared = find_shared_boundaries(a_ends, b_ends)
    assert (
        a_ends[a_is_shared].tolist()
        == b_ends[b_is_shared].tolist()
        == [*sorted(a_inner & b_inner), 100]
    )
    expected_steps = [
        " ab="[(end in a_inner) + 2 * (end in b_inner)]
        for end in sorted(a_inner | b_inner)
    ]
    assert (
        alignment_steps(a_ends, b_ends)[0].tobytes().decode()
        == "".join(expected_steps) + "="
    )


def test_long_interval_without_shared_boundary_forms_one_group():
    a_is_shared, _ = find_shared_boundaries(
        np.arange(2, 2_000_001, 2), np.append(np.arange(1, 2_000_000, 2), 2_000_000)
    )
    assert np.flatnonzero(a_is_shared).tolist() == [999_999]


TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85 ᠎ 　▁'.é漢😀\x00",
    "  ",
    "'s",
    "the",
    "Ra",
    "42",
    "<|endoftext|>",
    "</s>",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS + [" "] * 6), max_size=14).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(pair, texts):
    pair.cache.max_bytes = 4000
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "CHUNK_BYTES", 5 * len(texts))
        a_ids, b_ids, _ = pair.align([text.encode() for text in texts])
    expected = [
        [[token for token, _, _ in side] for side in reference_tokens(text)]
        for text in texts
    ]
    assert [
        list(sides) for sides in zip(ragged_to_lists(a_ids), ragged_to_lists(b_ids))
    ] == expected


def test_tokenizer_without_word_splitting_receives_full_texts():
    config = json.loads(Path(FILES[0]).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    config_json = json.dumps(config)
    text = "it's  a\n\n test, 'tis 12a"
    a_ids, _, _ = TokenizerPair(
        (config_json.encode(), Path(FILES[1]).read_bytes())
    ).align([text.encode(), b""])
    assert ragged_to_lists(a_ids) == [
        Tokenizer.from_str(config_json).encode(" " + text).ids,
        [],
    ]


def test_report_matches_brute_force_on_edge_case_and_sample_documents(spark, tmp_path):
    sample = collect_sorted_rows(
        read_documents(spark, sample_dir("sf0.001")).filter("n_chars < 3000"),
        "doc_id",
        "text",
    )
    rows = [
        *EDGE_CASE_ROWS,
        *WHITESPACE_ROWS,
        *sample,
        *[(n, "many short copies") for n in range(3500)],
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(
        alignment.document_token_alignment(spark, str(tmp_path))
    ) == reference_report(rows)


def test_aligns_text_spanning_multiple_chunks(spark, tmp_path):
    sentence, n_repeats = prose(1, 40), 9000
    ((*_, n_links, _, _, _),) = sentence_report = reference_report([(1, sentence)])
    a, b = reference_tokens(sentence)
    boundaries = sorted({0} | {end for *_, end in a} & {end for *_, end in b})
    groups = [
        "|".join(
            ",".join(str(token) for token, _, end in side if low < end <= high)
            for side in (a, b)
        )
        for low, high in pairwise(boundaries)
    ]
    documents(spark, [(1, " ".join([sentence] * n_repeats))]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    digest = hashlib.sha256(";".join(groups * n_repeats).encode()).hexdigest()
    assert len(sentence) * n_repeats > 2 * words.CHUNK_BYTES and n_links
    assert collect_sorted_rows(
        alignment.document_token_alignment(spark, str(tmp_path))
    ) == [(1, *(n_repeats * count for count in sentence_report[0][1:-1]), digest)]


@pytest.mark.parametrize("broadcast_pairs", [0, 150])
def test_non_broadcast_pairs_fall_back_to_join(spark, broadcast_pairs):
    rows = [*EDGE_CASE_ROWS, *((n, prose(n, 30, n_distinct=200)) for n in range(40))]
    aligned_df = materialize(alignment.align_tokens(documents(spark, rows), *FILES))
    scored_df = alignment.score_links(
        aligned_df, materialize(alignment.count_links(aligned_df)), broadcast_pairs
    )
    assert collect_sorted_rows(scored_df) == sort_rows(
        (row[0], *row[5:7]) for row in reference_report(rows)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(alignment.document_token_alignment(spark, str(tmp_path)))
        == []
    )
