"""Test best-fit packing against an exhaustive search, and document pieces against the tokenizer's output."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelrank.llm import best_fit, packing
from panelrank.llm.bin_completion import best_fit_decreasing as best_fit_bins
from panelrank.llm.bin_completion import complete_bins
from panelrank.llm.corpus import read_documents
from panelrank.llm.vocabularies import tokenizer_file
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import sample_dir

TOKENIZER = tokenizer_file(packing.TOKENIZER_FILE)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count over all item orders, using bitmask DP on (bins used, last bin's load)."""
    dp = {0: (0, capacity)}
    for mask in range(1, 1 << len(sizes)):
        transitions = [
            (*dp[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        ]
        dp[mask] = min(
            (n, load + size) if load + size <= capacity else (n + 1, size)
            for n, load, size in transitions
        )
    return dp[(1 << len(sizes)) - 1][0]


def assert_valid_packing(bins, sizes: list[int], capacity: int) -> None:
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(0 < sum(contents) <= capacity for contents in bins)


def get_packed_lengths(packed_df) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that their offsets are contiguous."""
    by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sum(by_sequence[sequence_id])
        by_sequence[sequence_id].append(length)
    return list(by_sequence.values())


def reference_token_ids(texts) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 40).flatmap(
        lambda limit: st.tuples(
            st.just(limit), st.lists(st.integers(1, limit), max_size=9)
        )
    )
)
def test_small_instances_are_solved_optimally(instance):
    capacity, sizes = instance
    bins = complete_bins(sizes, capacity, max_steps=10**6)
    assert_valid_packing(bins, sizes, capacity)
    assert len(bins) == optimal_bin_count(sizes, capacity)


def test_search_is_optimal_when_best_fit_exceeds_lower_bound():
    rng = random.Random(0)
    n_searched = 0
    n_improved = 0
    while n_searched < 120:
        sizes = [rng.randint(14, 58) for _ in range(11)]
        if len(greedy_bins := best_fit_bins(sizes, 100)) > -(-sum(sizes) // 100):
            bins = complete_bins(sizes, 100, max_steps=10**6)
            assert_valid_packing(bins, sizes, 100)
            assert len(bins) == optimal_bin_count(sizes, 100)
            n_searched = n_searched + 1
            n_improved = n_improved + (len(bins) < len(greedy_bins))
    assert 10 < n_improved < n_searched


def test_search_returns_best_known_solution_at_step_limit():
    sizes = np.random.default_rng(1).integers(300, 1500, 2000).tolist()
    bin_counts = []
    for max_steps in (0, 500, 10**6):
        bins = complete_bins(sizes, 4096, max_steps)
        assert_valid_packing(bins, sizes, 4096)
        bin_counts.append(len(bins))
    assert (
        len(best_fit_bins(sizes, 4096))
        >= max(bin_counts)
        > bin_counts[-1]
        == -(-sum(sizes) // 4096)
    )
    assert len(complete_bins(sizes, 4096, 0, known=bins)) == len(bins)


def test_sharded_packing_is_near_optimal_with_skewed_lengths(spark):
    lengths = [*np.random.default_rng(2).integers(1, 70, 4000).tolist(), *[37] * 2000]
    packed_df = best_fit.assign_pieces_to_sequences(
        create_local_dataframe(spark, zip(lengths), "length int"), 100, shard_pieces=150
    )
    assert_valid_packing(sequences := get_packed_lengths(packed_df), lengths, 100)
    assert len(sequences) <= len(complete_bins(lengths, 100, max_steps=10**6)) + 2


def test_invalid_lengths_are_unassigned_and_large_pieces_get_separate_sequences(spark):
    rows = [(n, length) for n, length in enumerate([None, 0, -3, 101, 100, *[51] * 40])]
    packed_df = best_fit.assign_pieces_to_sequences(
        create_local_dataframe(spark, rows, "offset int, length bigint"),
        100,
        shard_pieces=8,
    )
    assert collect_sorted_rows(
        packed_df.filter("sequence_id IS NULL"), "length"
    ) == sort_rows(zip([None, 0, -3, 101]))
    assert sorted(get_packed_lengths(packed_df.dropna())) == [[51]] * 40 + [[100]]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, prose(n, 3 * n)) for n in range(40)]
    pieces_df = best_fit.assign_pieces_to_sequences(
        best_fit.split_documents(documents(spark, rows), TOKENIZER, 96), 96
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(pieces_df, 96).collect():
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        for piece, end in zip(
            sequence.boundaries,
            accumulate(piece.length for piece in sequence.boundaries),
        ):
            pieces_by_doc[piece.doc_id][piece.start] = tokens[end - piece.length : end]
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        assert pieces_by_doc[doc_id] == {
            start: ids[start : start + 96].tolist() for start in range(0, len(ids), 96)
        }


def test_edge_case_long_and_sample_documents_pack_into_fewest_sequences(
    spark, tmp_path
):
    boundary_rows = [(9100 + n, "a " * (4094 + n)) for n in range(3)]
    sample = collect_sorted_rows(
        read_documents(spark, sample_dir("sf0.001")), "doc_id", "text"
    )
    rows = [*EDGE_CASE_ROWS, *boundary_rows, (9200, prose(1, 400_000)), *sample]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = best_fit.best_fit_document_pieces(spark, str(tmp_path))
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 4096)
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert_valid_packing(
        sequences := get_packed_lengths(packed_df), [row[3] for row in expected], 4096
    )
    assert len(sequences) == -(-sum(row[3] for row in expected) // 4096)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            best_fit.assign_pieces_to_sequences(
                best_fit.split_documents(documents(spark, []), TOKENIZER)
            )
        )
        == []
    )
