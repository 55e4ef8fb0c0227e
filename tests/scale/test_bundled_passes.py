"""Optimizations that keep repeated boosting passes cheap: feature bundling and executor-resident blocks."""

from unittest import mock

import numpy as np
import pytest
from panelrank.operators import blocks
from panelrank.operators.blocks import Blocks


def test_most_block_updates_skip_materialization(spark):
    with mock.patch.object(
        blocks, "materialize", wraps=blocks.materialize
    ) as materialize_spy:
        with Blocks(
            spark.range(100), lambda matrix: {"values": matrix}, n_tasks=2
        ) as cached_blocks:
            for _ in range(9):
                cached_blocks.update(lambda block: {"values": block["values"] + 1})
            assert cached_blocks.combine(lambda block: block["values"].sum()) == sum(
                range(9, 109)
            )
    assert materialize_spy.call_count == 2


def test_large_table_is_packed_into_blocks_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MANY_BLOCKS_BYTES", 0)
    df = spark.range(100, numPartitions=1)
    with Blocks(
        df, lambda matrix: {"ids": matrix[:, 0]}, n_tasks=2, block_rows=10
    ) as cached_blocks:
        ids_per_block = cached_blocks.combine(
            lambda block: [block["ids"].tolist()], merge=list.__add__
        )
    assert sorted(ids_per_block) == np.arange(100).reshape(10, 10).tolist()
