"""Split long texts into overlapping segments, so that n-gram matching runs in parallel with bounded memory.

Each segment is a row with its document's id and its own `version`. It also includes the first `overlap` words of the
next segment, so every n-gram of `overlap + 1` words is fully contained in exactly one segment.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.tasks import Columns, map_batches
from panelrank.llm.words import CHUNK_BYTES, Words, find_chunk_offsets
from panelrank.sources.workspace import materialize

_SEGMENT_SCHEMA = (
    "doc_id bigint, version bigint, text binary, whole_version bigint, n_before int"
)


class Segments:
    """Documents with long texts split into segments, exposed as `rows` (`doc_id`, `version`, `text`).

    Only the segments are materialized. Short texts are read directly from the input.
    """

    def __init__(self, docs: DataFrame, overlap: int):
        is_long = F.octet_length("text") > CHUNK_BYTES
        segments = map_batches(
            docs.filter(is_long),
            partial(_split_into_segments, overlap=overlap),
            _SEGMENT_SCHEMA,
        )
        materialized = materialize(
            segments.withColumn("text", F.col("text").cast("string")), large_rows=True
        )
        self.rows = docs.filter(~is_long).union(materialized.select(docs.columns))
        self._origins = materialized.drop("text").distinct()

    def in_documents(self, spans: DataFrame) -> DataFrame:
        """Convert word ranges [`first`, `stop`) from offsets in `rows` to offsets in the original documents."""
        return spans.join(self._origins, ["doc_id", "version"], "left").select(
            "doc_id",
            F.coalesce("whole_version", "version").alias("version"),
            *[
                (F.col(bound) + F.zeroifnull("n_before")).alias(bound)
                for bound in ("first", "stop")
            ],
        )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], overlap: int
) -> Iterator[Columns]:
    overlap_pattern = re.compile(rb"(?:\s+\S+){0,%d}" % overlap)
    for batch in batches:
        for doc_id, version, scalar in zip(
            batch["doc_id"].to_pylist(), batch["version"].to_pylist(), batch["text"]
        ):
            text = scalar.as_buffer().to_pybytes()
            word_offset = 0
            for segment_version, (start, end) in enumerate(
                pairwise([*find_chunk_offsets(text), len(text)]), version
            ):
                yield {
                    "doc_id": [doc_id],
                    "version": [segment_version % 2**32],
                    "text": [text[start : overlap_pattern.match(text, end).end()]],
                    "whole_version": [version],
                    "n_before": [word_offset],
                }
                word_offset += len(Words([text[start:end]]))
