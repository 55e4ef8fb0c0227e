"""Write web pages to WARC archives and parse records from potentially corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.sources import files
from panelrank.sources.tables import create_local_dataframe

# Sentinel id for a gzip member containing multiple records, which have no separate byte ranges in the file.
MULTI_RECORD_ID = "*"

_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(rb"WARC/\d\.\d{1,8}\r\n|\x1f\x8b\x08")
_HEADER = re.compile(
    rb"^(content-length|warc-record-id|warc-block-digest):[ \t]*(\S+)",
    re.IGNORECASE | re.MULTILINE,
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 16
_INFLATE_BYTES = 1 << 14
_STEP_BYTES = 1 << 20
_STEPS_PER_WINDOW = 8


class Record(NamedTuple):
    """A byte range of an archive. A range that cannot be parsed as a record has no id and is marked invalid."""

    offset: int
    length: int
    record_id: str | None = None
    is_valid: bool = False


class Archive:
    """A random-access reader that buffers a few megabytes at a time from an open file of any size."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self._start = 0
        self._window = memoryview(b"")

    def read(self, offset: int, length: int) -> memoryview:
        """Read `length` bytes at `offset`, or fewer at EOF. `length` must be at most a few times `_STEP_BYTES`."""
        offset, end = min(offset, self.size), min(offset + length, self.size)
        if offset < self._start or end > self._start + len(self._window):
            # Start the window slightly earlier, because each record is reread to verify its digest.
            self._start = max(offset - _STEP_BYTES, 0)
            self._window = memoryview(
                self.file.read_at(_STEPS_PER_WINDOW * _STEP_BYTES, self._start)
            )
        return self._window[offset - self._start : end - self._start]

    def parts(self, offset: int, length: int) -> Iterator[memoryview]:
        return (
            self.read(offset + pos, min(_STEP_BYTES, length - pos))
            for pos in range(0, length, _STEP_BYTES)
        )

    def next_start(self, position: int) -> int | None:
        """Return the offset of the next candidate uncompressed record or gzip member at or after `position`."""
        for offset in range(position, self.size, _STEP_BYTES):
            if match := _RECORD_START.search(self.read(offset, 2 * _STEP_BYTES)):
                return offset + match.start()
        return None


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, records_per_file: int = 20_000
) -> None:
    """Write each row's `url` and `html` to a new folder as a WARC resource record with a SHA-256 block digest.

    The record id is a hash of `page_id`, `url` and `html`. Nulls are written as empty strings, and duplicate rows
    are preserved. Other columns are ignored.
    """
    block = F.coalesce("html", F.lit(""))
    id_hash = F.md5(F.concat_ws("\n", "page_id", "url", F.sha2(block, 256)))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": F.regexp_replace(
            id_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
        ),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()
    ]
    records = pages.select(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), block)
    )
    records.write.option("maxRecordsPerFile", records_per_file).text(
        folder, lineSep=_BLANK_LINE.decode()
    )


def list_archives(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list file sizes under `folder`, keyed by relative path. Only `_SUCCESS` markers are skipped."""
    fs, root = files.get_filesystem_and_path(spark, folder)
    sizes, dir_queue = {}, [("", root)]
    for prefix, directory in dir_queue:
        for status in fs.listStatus(directory):
            path = status.getPath()
            if status.isDirectory():
                dir_queue.append((f"{prefix}{path.getName()}/", path))
            elif path.getName() != "_SUCCESS":
                sizes[prefix + path.getName()] = status.getLen()
    return sizes


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under `folder`, with its relative path (`archive`) and full `content` (under 2 GiB).

    Spark skips names that start with a dot or an underscore, so a non-empty file on such a path raises ``ValueError``.
    """
    sizes = list_archives(spark, folder)
    if hidden := [
        name for name, size in sizes.items() if size and re.search(r"(^|/)[._]", name)
    ]:
        raise ValueError(
            f"Spark cannot read {hidden[0]} in {folder}, as it takes that name for a hidden one."
        )
    prefix = files.qualify_path(spark, folder).rstrip("/") + "/"
    raw_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    df = raw_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("archive"), "content"
    )
    return df.union(
        create_local_dataframe(
            spark, [(name, b"") for name, size in sizes.items() if not size], df.schema
        )
    )


def split_records(content: Archive | bytes) -> Iterator[Record]:
    """Yield records covering every byte of a plain or gzipped archive, resuming at the next record after corruption."""
    archive = (
        content if isinstance(content, Archive) else Archive(pa.BufferReader(content))
    )
    prev_end = position = 0
    while (start := archive.next_start(position)) is not None:
        record = (
            _read_plain_record
            if archive.read(start, 4) == b"WARC"
            else _read_gzip_record
        )(archive, start)
        if record is None:
            position = start + 1
            continue
        if record.offset > prev_end:
            yield Record(prev_end, record.offset - prev_end)
        yield record
        prev_end = position = record.offset + record.length
    if prev_end < archive.size:
        yield Record(prev_end, archive.size - prev_end)


class _Header(NamedTuple):
    size: int
    block_size: int
    record_id: str | None
    digest: str


def _parse_header(data: bytes | memoryview) -> _Header | None:
    """Parse the header at the start of `data`. Return None if it is unterminated or has no valid Content-Length."""
    terminator = re.search(_BLANK_LINE, data)
    matches = _HEADER.findall(bytes(data[: terminator.start()])) if terminator else []
    fields = {
        name.lower().decode(): value.decode(errors="replace")
        for name, value in reversed(matches)
    }
    if not re.fullmatch(r"[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    return _Header(
        terminator.end(),
        int(length),
        fields.get("warc-record-id"),
        fields.get("warc-block-digest", ""),
    )


def _read_plain_record(archive: Archive, offset: int) -> Record | None:
    header = _parse_header(archive.read(offset, _MAX_HEADER_BYTES))
    if (
        header is None
        or archive.read(offset + header.size + header.block_size, len(_BLANK_LINE))
        != _BLANK_LINE
    ):
        return None
    is_valid = _digest_matches(
        header.digest, archive.parts(offset + header.size, header.block_size)
    )
    return Record(
        offset,
        header.size + header.block_size + len(_BLANK_LINE),
        header.record_id,
        is_valid,
    )


def _digest_matches(expected: str, block: Iterable[bytes | memoryview]) -> bool:
    """Consume a block and check it against the expected hex or base32 digest. Unknown algorithms always pass."""
    algorithm, _, value = expected.lower().partition(":")
    hashers = [hashlib.new(algorithm)] if algorithm in _DIGEST_ALGORITHMS else []
    for chunk in block:
        for hasher in hashers:
            hasher.update(chunk)
    digests = (
        (h.hexdigest(), base64.b32encode(h.digest()).decode().lower().rstrip("="))
        for h in hashers
    )
    return all(value.rstrip("=") in encodings for encodings in digests)


class _GzipMemberReader:
    """A streaming decompressor for the gzip member at a given offset. Corrupt data raises ``zlib.error``."""

    def __init__(self, archive: Archive, offset: int):
        self.archive = archive
        self.position = offset
        self.inflater = zlib.decompressobj(31)
        self.held = b""

    def peek(self, size: int) -> bytes:
        while len(self.held) < size and not self.inflater.eof:
            if not (compressed := self.archive.read(self.position, _INFLATE_BYTES)):
                raise zlib.error("The member is cut short.")
            self.held += self.inflater.decompress(compressed)
            self.position += len(compressed) - len(self.inflater.unused_data)
        return self.held[:size]

    def take(self, size: int) -> Iterator[bytes]:
        while chunk := self.peek(min(size, _STEP_BYTES)):
            self.held, size = self.held[len(chunk) :], size - len(chunk)
            yield chunk


def _read_gzip_record(archive: Archive, offset: int) -> Record | None:
    """Read one gzip member. It is valid if it contains only complete records with matching digests."""
    reader = _GzipMemberReader(archive, offset)
    record_ids = []
    is_valid = True
    try:
        while header := _parse_header(reader.peek(_MAX_HEADER_BYTES)):
            record_ids = [MULTI_RECORD_ID if record_ids else header.record_id]
            is_valid &= b"".join(reader.take(header.size)).startswith(b"WARC/")
            is_valid &= _digest_matches(header.digest, reader.take(header.block_size))
            is_valid &= b"".join(reader.take(len(_BLANK_LINE))) == _BLANK_LINE
        while b"".join(reader.take(_STEP_BYTES)):
            is_valid = False
    except zlib.error:
        return None
    return Record(
        offset,
        reader.position - offset,
        *record_ids,
        is_valid=is_valid and bool(record_ids),
    )
