"""Versioned outputs that a later run replaces atomically, without modifying an earlier run's files.

An output is a directory of immutable versions, plus a manifest of the committed ones::

    submission/20140321T120000-3fa85f64/part-00000.csv
    submission/20140322T093000-b7c1d20e/part-00000.csv
    submission/_manifest/000001.20140321T120000-3fa85f64
    submission/_manifest/000002.20140322T093000-b7c1d20e

The manifest marks the directory as managed by this library, and its last entry points to the current version. Entries
are empty files, so commits are atomic even on object stores without rename support. A run that stops before committing
leaves the previous version current, and readers that are still scanning that version are never affected.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from panelrank.sources import files

logger = logging.getLogger(__name__)

MANIFEST = "_manifest"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version if the block succeeds.

    Raises FileExistsError if the path is non-empty and not managed by this library. If two runs publish
    concurrently, both versions stay intact and one of them becomes current.
    """
    names = files.list_names(spark, path)
    if names and MANIFEST not in names:
        raise FileExistsError(
            f"{path} holds files that are no output of this library. Choose another folder."
        )
    fs, manifest_path = files.get_filesystem_and_path(
        spark, files.join_path(path, MANIFEST)
    )
    fs.mkdirs(manifest_path)

    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    yield files.join_path(path, version)
    next_seq_no = (
        max((seq_no for seq_no, _ in _list_manifest_entries(spark, path)), default=0)
        + 1
    )
    files.write_text(
        spark, files.join_path(path, MANIFEST, f"{next_seq_no:06}.{version}"), ""
    )
    logger.info("Wrote %s.", files.join_path(path, version))


def current(spark: SparkSession, path: str) -> str | None:
    """Return the directory of an output's current version, or None if no version has been committed."""
    entries = _list_manifest_entries(spark, path)
    return files.join_path(path, entries[-1][1]) if entries else None


def get_version_statuses(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each version directory to 'current', 'superseded' or 'unfinished', in commit order with unfinished last.

    Superseded and unfinished versions are not read, so they are safe to delete once no run is active.
    """
    names = files.list_names(spark, path)
    if MANIFEST not in names:
        raise files.MissingStateError(f"There is no output at {path}.")
    committed = [version for _, version in _list_manifest_entries(spark, path)]
    statuses = dict.fromkeys(committed, "superseded") | dict.fromkeys(
        committed[-1:], "current"
    )
    versions = [
        *committed,
        *(name for name in names if name != MANIFEST and name not in statuses),
    ]
    return {
        files.join_path(path, name): statuses.get(name, "unfinished")
        for name in versions
        if name in names
    }


def resolve_read_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Resolve each output matching a path or glob pattern to its current version, leaving other paths unchanged."""
    output_dirs = {
        manifest_path.removesuffix(f"/{MANIFEST}")
        for manifest_path in files.glob(spark, files.join_path(pattern, MANIFEST))
    }
    if not output_dirs:
        return [str(pattern)]
    resolved_paths = [
        current(spark, match) if match in output_dirs else match
        for match in files.glob(spark, pattern)
    ]
    if not any(resolved_paths):
        raise files.MissingStateError(f"No run has completed the output at {pattern}.")
    return [path for path in resolved_paths if path]


def _list_manifest_entries(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    parts = (
        name.partition(".")
        for name in files.list_names(spark, files.join_path(path, MANIFEST))
    )
    return sorted(
        (int(seq_no), version) for seq_no, _, version in parts if seq_no.isdigit()
    )
