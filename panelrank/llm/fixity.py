"""Fixity audits of replicated WARC archives using Merkle trees.

An archive's records form the leaves of its tree. Each internal node covers a fixed range of byte offsets and hashes
its children's positions and digests in order. Each replica is hashed once, in place. An audit compares the roots,
then descends level by level to the corrupt records, reading only the children of mismatched nodes.

Tasks stream archives through a small buffer and emit nodes as they complete, so archives can be of any size.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.tasks import Columns, map_batches
from panelrank.llm.warc import Archive, list_archives, read_archives, split_records
from panelrank.operators.joins import join_lookup, union_all, union_with_source
from panelrank.sources import files
from panelrank.sources.tables import create_local_dataframe
from panelrank.sources.workspace import materialize, new_scratch_path

# Right shift from child to parent position, per level: 64 KiB of offsets, two levels with fan-out 32, then the root.
_SPAN_BITS = (16, 5, 5, 37)
ROOT_LEVEL = len(_SPAN_BITS)

_TASK_BYTES = 256 << 20
_NODES_PER_BATCH = 10_000

_SIDES = ("primary", "replica")
_TREE_SCHEMA = "archive string, level int, place bigint, digest binary, length bigint, record_id string, is_valid boolean"


class _Node(NamedTuple):
    level: int
    place: int
    digest: bytes
    length: int
    record_id: str | None = None
    is_valid: bool = True


def write_trees(archives: DataFrame, path: str) -> DataFrame:
    """Write a Merkle tree per (`archive`, `content`) row to a new directory, partitioned by level, and read them back.

    Each node has a position (`place`, the byte offset for leaves), a `digest`, the total `length` of its records,
    and a flag for whether they all pass their checksums. Null content and null archive names are treated as empty.
    """
    normalized_df = archives.select(
        F.coalesce("archive", F.lit("")).alias("archive"), "content"
    )
    map_batches(normalized_df, _hash_archives, _TREE_SCHEMA).write.partitionBy(
        "level"
    ).parquet(path)
    return read_trees(archives.sparkSession, path)


def write_folder_trees(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Write Merkle trees like `write_trees` for every file under `folder`, regardless of name or size.

    Tasks open files through PyArrow filesystems, falling back to `read_archives` for schemes only Spark supports.
    """
    uri = re.sub(
        "^s3[an]:", "s3:", quote(files.qualify_path(spark, folder), safe="/:@")
    )
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return write_trees(read_archives(spark, folder), path)
    file_sizes = list_archives(spark, folder)
    n_tasks = min(
        max(
            spark.sparkContext.defaultParallelism,
            sum(file_sizes.values()) // _TASK_BYTES,
        ),
        len(file_sizes) + 1,
    )
    archive_names = create_local_dataframe(
        spark, zip(file_sizes), "archive string"
    ).repartition(n_tasks)
    map_batches(
        archive_names, partial(_hash_files, uri), _TREE_SCHEMA
    ).write.partitionBy("level").parquet(path)
    return read_trees(spark, path)


def read_trees(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TREE_SCHEMA).parquet(path)


def compare_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two replicas' Merkle trees and return a `finding` per `archive` or per affected record.

    Archive-level findings are 'identical', 'archive_missing' (primary only) and 'archive_unexpected' (replica only).
    Other archives get record-level findings: 'altered', 'moved' (same bytes at a different offset), 'missing',
    'unexpected', or 'unreadable' for bytes that do not parse as a record. Each side reports its `offset`, `length`
    and `is_valid` flag, which identifies the corrupt copy.

    Records with the same id are paired in offset order, and duplicate archives with identical content count once.
    Records gzipped together form a single leaf with id '*'. Two empty replicas return no rows.
    """
    nodes = union_with_source({"primary": primary, "replica": replica}, "side")
    roots = materialize(
        _pair_nodes_by_key(
            nodes.filter(F.col("level") == ROOT_LEVEL), "archive", "place"
        )
    )
    mismatches = roots.filter("primary.digest != replica.digest")
    for level in reversed(range(ROOT_LEVEL)):
        children = nodes.filter(F.col("level") == level).withColumn(
            "parent", F.shiftright("place", _SPAN_BITS[level])
        )
        parents = mismatches.selectExpr("archive", "place AS parent")
        node_pairs = _pair_nodes_by_key(
            join_lookup(children, parents, ["archive", "parent"], "inner"),
            "archive",
            "place",
        )
        mismatches = materialize(
            node_pairs.filter("NOT primary.digest <=> replica.digest")
        )

    presence_cases = "CASE WHEN replica IS NULL THEN 'archive_missing' WHEN primary IS NULL THEN 'archive_unexpected'"
    archives = roots.selectExpr(
        "*",
        f"{presence_cases} WHEN primary.digest = replica.digest THEN 'identical' END AS finding",
    )
    return union_all(
        [archives.filter("finding IS NOT NULL"), _compare_records(mismatches)]
    ).selectExpr(
        "archive",
        "finding",
        "record_id",
        *[
            f"{side}.{field} AS {side}_{field}"
            for side in _SIDES
            for field in ("offset", "length", "is_valid")
        ],
    )


def audit_replicas(
    spark: SparkSession, primary_dir: str, replica_dir: str, tree_dir: str | None = None
) -> DataFrame:
    """Hash and compare two archive directories. Pass `tree_dir` to keep the trees for later audits."""
    tree_dir = tree_dir or new_scratch_path(spark, "trees")
    folders = {"primary": primary_dir, "replica": replica_dir}
    trees = [
        write_folder_trees(spark, folder, files.join_path(tree_dir, side))
        for side, folder in folders.items()
    ]
    return compare_trees(*trees)


def _hash_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for name, content in zip(
            batch["archive"].to_pylist(), batch["content"], strict=True
        ):
            yield from _build_merkle_tree(
                name, Archive(pa.BufferReader(content.as_buffer() or b""))
            )


def _hash_files(uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    filesystem, folder = FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            yield from _build_merkle_tree(name, Archive(file))


def _build_merkle_tree(name: str, archive: Archive) -> Iterator[Columns]:
    nodes = (_build_leaf_node(archive, *record) for record in split_records(archive))
    for level in range(1, ROOT_LEVEL + 1):
        nodes = _add_tree_level(nodes, level)
    for batch in batched(
        nodes if archive.size else [_build_parent_node(ROOT_LEVEL, 0, [])],
        _NODES_PER_BATCH,
    ):
        yield {
            "archive": [name] * len(batch),
            **dict(zip(_Node._fields, zip(*batch, strict=True), strict=True)),
        }


def _build_leaf_node(
    archive: Archive, offset: int, length: int, record_id: str | None, is_valid: bool
) -> _Node:
    hasher = hashlib.sha256()
    for chunk in archive.parts(offset, length):
        hasher.update(chunk)
    return _Node(0, offset, hasher.digest(), length, record_id, is_valid)


def _add_tree_level(nodes: Iterator[_Node], level: int) -> Iterator[_Node]:
    """Yield all lower-level nodes, inserting each parent at `level` after its children."""
    children, shift = [], _SPAN_BITS[level - 1]
    for node in nodes:
        yield node
        if node.level == level - 1:
            if children and children[0].place >> shift != node.place >> shift:
                yield _build_parent_node(level, children[0].place >> shift, children)
                children = []
            children.append(node)
    yield _build_parent_node(level, children[0].place >> shift, children)


def _build_parent_node(level: int, position: int, children: list[_Node]) -> _Node:
    hash_input = bytes([level]) + b"".join(
        child.place.to_bytes(8) + child.digest for child in children
    )
    length = sum(child.length for child in children)
    is_valid = all(child.is_valid for child in children)
    return _Node(
        level, position, hashlib.sha256(hash_input).digest(), length, None, is_valid
    )


def _pair_nodes_by_key(nodes: DataFrame, *keys: str) -> DataFrame:
    """Pivot to one row per key, with each side's node as a struct, or null if that side has none."""
    node_struct = F.struct(
        F.col("place").alias("offset"), "digest", "length", "record_id", "is_valid"
    )
    return nodes.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col("side") == side, node_struct)).alias(side)
            for side in _SIDES
        ]
    )


def _compare_records(leaves: DataFrame) -> DataFrame:
    """Classify mismatched leaves, pairing by record id because inserted or deleted bytes shift all later offsets."""
    leaves_by_side = {
        side: leaves.filter(f"{side} IS NOT NULL").select(
            "archive", "place", f"{side}.*"
        )
        for side in _SIDES
    }
    offset_window = Window.partitionBy("archive", "record_id", "side").orderBy("place")
    occurrence = F.when(F.col("record_id").isNull(), F.col("place")).otherwise(
        F.row_number().over(offset_window)
    )
    numbered_leaves = union_with_source(leaves_by_side, "side").withColumn(
        "copy", occurrence
    )
    finding_expr = """CASE WHEN record_id IS NULL THEN 'unreadable' WHEN replica IS NULL THEN 'missing'
        WHEN primary IS NULL THEN 'unexpected' WHEN primary.digest = replica.digest THEN 'moved' ELSE 'altered' END"""
    return _pair_nodes_by_key(
        numbered_leaves, "archive", "record_id", "copy"
    ).withColumn("finding", F.expr(finding_expr))
