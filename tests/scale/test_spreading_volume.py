"""Tests that label spreading shuffles and stores only the data it needs."""

import re

import numpy as np
from panelrank.operators.ordering import with_row_number
from tests.support import options


def test_global_row_numbering_uses_broadcast_join(spark, capsys):
    with options(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with_row_number(spark.range(100), [], ["id"], "number").explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"]
