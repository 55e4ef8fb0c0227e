"""Test substring deduplication against a brute-force index of all word windows."""

import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import substrings
from panelrank.llm.automaton import SuffixAutomaton
from panelrank.llm.substrings import remove_repeated_spans, without_repeated_spans
from panelrank.settings import BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_words,
)
from tests.support import options

short_texts = st.text("abc", max_size=14)


def reference_removal(rows: list[tuple], window: int) -> list[tuple]:
    """Return the expected ID, word count, removed word count and remaining words for each row."""

    def get_ngrams(text: str | None) -> list[tuple]:
        return list(zip(*(split_words(text)[shift:] for shift in range(window))))

    min_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids.update(dict.fromkeys(get_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {
            position for start in starts for position in range(start, start + window)
        }
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed
        ]
        results.append((doc_id, len(split_words(text)), len(removed), remaining_words))
    return sort_rows(results)


def collect_removal(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in df.collect()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build texts with nested quotations (a third sharing a footer), a near-duplicate cluster and periodic texts."""
    rng = random.Random(2)
    texts = [prose(0, 40_000), "ha " * 3000, "ha\n" * 20, "ha ho " * 900]
    for seed in range(1, 150):
        source = rng.choice(texts).split()
        start = rng.randrange(len(source))
        quoted = source[start : start + rng.choice([11, 12, 13, 14, 30, 2500])]
        footer = prose(777, 18) if seed % 3 == 0 else ""
        texts.append(
            " ".join(
                [prose(seed, rng.randrange(30)), *quoted, prose(-seed, 20), footer]
            )
        )
    for _ in range(80):
        words = prose(888, 100).split()
        words[rng.randrange(100)] = rng.choice(["Edited", "edited"])
        texts.append("  ".join(words))
    rng.shuffle(texts)
    shared = prose(999, 40)
    id_edge_cases = [
        (None, texts[5]),
        (None, shared),
        (500, shared),
        (500, shared),
        (500, f"x {shared}"),
    ]
    return [
        *enumerate(texts, -20),
        *id_edge_cases,
        (501, f"{shared} {shared}"),
        *EDGE_CASE_ROWS,
    ]


@settings(database=None, deadline=None)
@given(st.lists(short_texts, max_size=4), short_texts)
def test_matching_statistics_equal_brute_force_suffix_search(passages, text):
    automaton = SuffixAutomaton()
    for passage in passages:
        automaton.add(passage)
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in passage for passage in ["", *passages])
        )
        for end in range(1, len(text) + 1)
    ]
    assert list(automaton.matching_statistics(text)) == expected


@pytest.mark.parametrize(
    ("broadcast_bytes", "crowd"), [(16 << 20, 512), (60_000, 3), (-1, 512)]
)
def test_removal_matches_reference_for_any_broadcast_threshold(
    spark, rows, broadcast_bytes, crowd
):
    with options(
        spark,
        {
            BROADCAST_BYTES.key: broadcast_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 60,
        },
    ):
        assert collect_removal(
            remove_repeated_spans(documents(spark, rows), crowd=crowd)
        ) == reference_removal(rows, 13)


@pytest.mark.parametrize("window", [1, 6])
def test_short_windows_match_reference_on_small_vocabulary(spark, window):
    rows = [
        (seed % 35, prose(seed, 25, n_distinct=3)) for seed in range(40)
    ] + EDGE_CASE_ROWS
    assert collect_removal(
        remove_repeated_spans(documents(spark, rows), window)
    ) == reference_removal(rows, window)


def test_segmenting_long_texts_preserves_texts_and_spans(spark, rows, monkeypatch):
    subset = [row for row in rows if len(row[1] or "") < 3000]
    columns = ("doc_id", "text", "n_words", "removed_spans")
    unsegmented = collect_sorted_rows(
        remove_repeated_spans(documents(spark, subset)), *columns
    )
    # Make segments shorter than a window so that each overlap spans several other segments.
    for module in ("words", "segments"):
        monkeypatch.setattr(f"panelrank.llm.{module}.CHUNK_BYTES", 40)
    segmented = remove_repeated_spans(documents(spark, subset))
    assert (
        collect_removal(segmented) == reference_removal(subset, 13)
        and collect_sorted_rows(segmented, *columns) == unsegmented
    )


def test_span_removal_peak_memory_stays_below_input_size():
    text = b"ab cd " * 5_000_000
    spans = [{"first": 1, "stop": 3}, {"first": 2, "stop": 9_000_001}]
    tracemalloc.start()
    result = substrings._remove_spans_from_texts([text], pa.array([spans]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        result["kept"] == [b"ab cd " * 500_000]
        and result["n_words"] == 10_000_000
        and peak_bytes < len(text)
    )


def test_span_removal_preserves_layout_and_other_columns(spark):
    docs = documents(
        spark,
        [(1, "a b c d"), (2, " x\n\na b\tc d y  b c d\n"), (3, None), (4, "b c d")],
    )
    assert collect_sorted_rows(
        remove_repeated_spans(docs, window=3),
        "doc_id",
        "text",
        "removed_spans",
        "spans",
    ) == [
        (1, "a b c d", [], "extra"),
        (2, " x\n\ny  ", [(1, 5), (6, 9)], "extra"),
        (3, None, [], "extra"),
        (4, "", [(0, 3)], "extra"),
    ]


def test_empty_table_preserves_schema(spark):
    docs = documents(spark, [])
    deduplicated_df = without_repeated_spans(docs)
    assert deduplicated_df.isEmpty() and deduplicated_df.dtypes == docs.dtypes
