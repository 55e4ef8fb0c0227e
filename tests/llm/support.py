"""Small synthetic corpora for the tests."""

import random
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.sources.tables import create_local_dataframe

# Nulls, blanks, unusual whitespace and characters, a duplicate row, one ID with two texts, and int64 boundary IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "Two\tWORDS"),
    (9006, "ÉCOLE İstanbul straße 漢字 😀 a b c d e\x00f g\x1ch é J̌"),
    (9007, "a row that comes twice"),
    (9007, "a row that comes twice"),
    (9008, "one id with this text"),
    (9008, "and with quite another one"),
    (None, "a row that has no id"),
    (None, None),
    (-(2**63), "the lowest id's <|endoftext|> 1234 ${x}"),
    (2**63 - 1, "the highest id!!"),
]

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "score row key copy count first stop version spans cut kept n_words fingerprint component_id text_hash words word "
    "place term weight token_ids decoded tokens start offset length lang_pred toxic_spans toxic n node vector content"
).split()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose column name collisions in operators."""
    extra_columns = {name: F.lit("extra") for name in [*CLASHING_NAMES, "odd.name"]}
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .withColumns(extra_columns)
    )


@cache
def vocabulary(letters: str, size: int) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(size)]


def prose(
    seed: int, n_words: int, letters: str = "abcdefghijklmnop", n_distinct: int = 3000
) -> str:
    """Generate random text from the alphabet `letters`. Texts with the same alphabet share a vocabulary."""
    return " ".join(
        random.Random(seed).choices(vocabulary(letters, n_distinct), k=n_words)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components
