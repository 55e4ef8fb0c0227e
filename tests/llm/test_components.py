"""Test connected components and the batch helpers used by the operators."""

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm.components import connected_components
from panelrank.llm.tasks import rebatch_by_key
from panelrank.llm.words import Words
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import reference_components
from tests.support import force_large_scale_plans, options


def test_chain_and_star_graphs_match_reference_across_partitions(spark):
    chain = random.Random(0).sample(range(-500, 500), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, 1000 + n) for n in range(200)),
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    with force_large_scale_plans(spark, 50), options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        roots = dict(
            connected_components(
                create_local_dataframe(spark, edges, "node bigint, parent bigint")
            ).collect()
        )
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert roots == {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \t\n\x0bé\x1c\x00").map(str.encode), max_size=5))
def test_words_match_bytes_split(texts):
    words = Words(texts)
    codes, vocabulary = words.encode()
    assert vocabulary.take(codes).to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 6)), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_size):
    keys = sorted(keys)
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))
