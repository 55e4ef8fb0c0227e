"""Folder listing and small text file I/O for any Hadoop-compatible file system available to the session."""

import json
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import SparkSession

# The only entry left in the output folder when a Spark write is interrupted before commit.
_UNCOMMITTED_FOLDER = "_temporary"

_owned_folders: set[tuple[str, str]] = set()


class MissingStateError(FileNotFoundError):
    """Raised when state that an upstream job should have written is missing."""


def join_path(folder: str, *names: str) -> str:
    """Append path components to a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(path, "_SUCCESS"))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` marker to flag a folder with multiple outputs as complete."""
    write_text(spark, join_path(path, "_SUCCESS"), "")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_numeric_suffixes(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the numeric suffixes of folder entries named ``<prefix><number>``, in ascending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or []]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Search a path or glob pattern recursively and return the name of the first data file, or None."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        file_iter = fs.listFiles(match.getPath(), True)
        while file_iter.hasNext():
            name = file_iter.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def is_own(spark: SparkSession, path: str) -> bool:
    """Return whether this application owns the folder, meaning it claimed the path before it existed."""
    return (spark.sparkContext.applicationId, str(path)) in _owned_folders


def claim_folder(spark: SparkSession, path: str) -> bool:
    """Claim an output folder and return whether this application owns it and may therefore overwrite it.

    A pre-existing folder can be written to only if it has no output yet; otherwise raise `FileExistsError`.
    """
    if not exists(spark, path):
        _owned_folders.add((spark.sparkContext.applicationId, str(path)))
    elif not is_own(spark, path) and set(list_names(spark, path)) - {
        _UNCOMMITTED_FOLDER
    }:
        raise FileExistsError(
            f"{path} holds files that this run did not write. Delete it or choose another folder."
        )
    return is_own(spark, path)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise `FileExistsError` if the path exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"There is no file at {path}.")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    write_text(spark, path, json.dumps(content, indent=1) + "\n")


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))


def read_column_list(
    spark: SparkSession,
    path: str | None,
    known: Sequence[str],
    default: tuple[str, str],
) -> list[str]:
    """Read one column name per line, trimmed and deduplicated. Raise `ValueError` for names not in `known`.

    Lines starting with # are comments. If no path is given, read the (package, file) resource in `default`.
    """
    package, name = default
    text = (
        read_text(spark, path)
        if path
        else resources.files(package).joinpath(name).read_text()
    )
    lines = (line.strip() for line in text.splitlines())
    names = list(
        dict.fromkeys(line for line in lines if line and not line.startswith("#"))
    )
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(f"{path or name} names unknown columns: {', '.join(unknown)}")
    return names
