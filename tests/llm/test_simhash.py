"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from functools import cache
from itertools import combinations

import pytest
import xxhash

from panelrank.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_components,
    sort_rows,
    prose,
    split_words,
)
from tests.support import force_large_scale_plans


@cache
def plain_fingerprint(text: str | None) -> int:
    words = [word.lower() for word in split_words(text)]
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows: list[tuple], max_distance: int) -> list[tuple]:
    fingerprints = [(doc_id, plain_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    groups = reference_components(
        distinct,
        [
            (a, b)
            for a, b in combinations(distinct, 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in rows_with_id
                    if other_value in groups[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, texts = random.Random(1), [prose(99, 70_000)]
    for seed, n_copies in enumerate([150, 20, 5, 2, 1, 1]):
        for _ in range(n_copies):
            words = prose(seed, 400).split()
            words[rng.randrange(400)] = rng.choice(["Edited", "changed"])
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def collect_groups(df) -> list[tuple]:
    return sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    )


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_groups_match_brute_force(spark, rows, max_distance):
    groups_df = near_duplicate_groups(documents(spark, rows), max_distance=max_distance)
    assert collect_groups(groups_df) == sort_rows(reference_groups(rows, max_distance))


def test_split_shards_and_salted_joins_preserve_all_links(spark, rows):
    with force_large_scale_plans(spark, 20):
        actual = collect_groups(
            near_duplicate_groups(documents(spark, rows), shard_size=3)
        )
    assert actual == sort_rows(reference_groups(rows, 2))
    assert (
        len({group for _, _, group in actual})
        < len({value for _, value, _ in actual}) - 50
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    # A doc_id with two dissimilar texts represents two groups, so use the fingerprint to distinguish its rows.
    expected = {
        (doc_id, value, "extra")
        for doc_id, value, group in reference_groups(rows, 2)
        if doc_id == group
    }
    assert sort_rows(
        (row.doc_id, plain_fingerprint(row.text), row.key)
        for row in deduplicated_df.collect()
    ) == sort_rows(expected)


def test_empty_table_has_no_groups_and_invalid_max_distance_raises(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=8)


@pytest.mark.parametrize(
    "text", [prose(1, 300), "two     Words", "a b c", "   " * 9], ids=range(4)
)
def test_chunking_preserves_fingerprint(spark, monkeypatch, text):
    monkeypatch.setattr("panelrank.llm.words.CHUNK_BYTES", 3)
    assert documents(spark, [(1, text)]).select(simhash("text")).collect()[0][
        0
    ] % 2**64 == plain_fingerprint(text)
