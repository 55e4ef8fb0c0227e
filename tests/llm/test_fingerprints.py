"""Test fingerprints against a reference SimHash, and block-table search against an all-pairs comparison."""

import random
import re

import pytest
import xxhash

from panelrank.llm.fingerprints import (
    MAX_WEIGHT,
    fingerprint_texts,
    fingerprint_similarity,
    find_fingerprint_neighbors,
)
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words, votes = re.split(rb"\s+", (text or "").lower().encode()), [0] * 64
    for word, next_word in zip(words, [*words[1:], None]):
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            term_hash
            if next_word is None
            else xxhash.xxh64_intdigest(next_word, term_hash)
        )
        votes = [
            vote + min(len(word), MAX_WEIGHT) * (1 if term_hash >> bit & 1 else -1)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_without_python_udfs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, prose(1, 20_000)),
        (2, "x" * 500 + " and a few words"),
        (3, "ab cd"),
        (4, "ab cd"),
    ]
    fingerprints_df = fingerprint_texts(documents(spark, rows), ["doc_id", "weight"])
    assert collect_sorted_rows(fingerprints_df) == sort_rows(
        {(doc_id, "extra", reference_fingerprint(text)) for doc_id, text in rows}
    )
    assert not re.search(
        "Python|Arrow|Pandas",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_similarity_decreases_with_edit_size(spark):
    words = prose(1, 1000).split()
    texts = [
        " ".join([*words[: 1000 - n_edited], prose(2, n_edited)]).strip()
        for n_edited in (0, 10, 250, 1000)
    ]
    fingerprints_df = fingerprint_texts(documents(spark, enumerate(texts)))
    original = fingerprints_df.where("doc_id = 0").select("fingerprint").scalar()
    identical, small_edit, large_edit, unrelated = (
        row[1]
        for row in collect_sorted_rows(
            fingerprints_df.select(
                "doc_id", fingerprint_similarity("fingerprint", original)
            )
        )
    )
    assert identical == 1 and small_edit > 0.88 > large_edit > 0.65 > unrelated


@pytest.mark.parametrize(
    ("radius", "leading_blocks", "cell_size"),
    [(3, 3, 1024), (3, 1, 8), (5, 2, 30), (0, 1, 8)],
)
def test_block_tables_find_exact_neighbors_within_hamming_radius(
    spark, radius, leading_blocks, cell_size
):
    rng = random.Random(3)
    centers = [0, 1 << 63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    values = [
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for center in centers * 50
    ]
    fingerprints_df = create_local_dataframe(
        spark,
        [(None, 1), *((to_signed_int64(value), 1) for value in values)],
        "fingerprint bigint, table int",
    )
    expected = {
        a: sorted(
            {to_signed_int64(b) for b in values if 0 < (a ^ b).bit_count() <= radius}
        )
        for a in values
    }
    neighbors_df = find_fingerprint_neighbors(
        fingerprints_df, radius, leading_blocks, cell_size
    )
    assert collect_sorted_rows(neighbors_df) == sort_rows(
        (to_signed_int64(value), neighbors)
        for value, neighbors in expected.items()
        if neighbors
    )


def test_empty_input_returns_no_rows(spark):
    assert not find_fingerprint_neighbors(
        fingerprint_texts(documents(spark, []))
    ).collect()
