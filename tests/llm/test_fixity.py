"""Test WARC archives and fixity audits. All pages and corruption are synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm.fixity import ROOT_LEVEL, audit_replicas, compare_trees, write_trees
from panelrank.llm.warc import (
    MULTI_RECORD_ID,
    Archive,
    read_archives,
    split_records,
    write_archives,
)
from panelrank.sources.tables import create_local_dataframe
from tests.llm.support import documents, sort_rows, prose, collect_sorted_rows

ARCHIVE_SCHEMA = "archive string, content binary, level string"


def make_warc_record(record_id: int, block: bytes | None = None) -> bytes:
    block = prose(record_id, 1500).encode() if block is None else block
    return (
        b"WARC/1.0\r\nWARC-Record-ID: <%d>\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(block), block)
    )


RECORDS = [make_warc_record(record_id) for record_id in range(300)]


def write_archive_trees(spark, output_dir, archives: list[tuple]):
    return write_trees(
        create_local_dataframe(
            spark, [(*archive, "extra") for archive in archives], ARCHIVE_SCHEMA
        ),
        str(output_dir),
    )


def test_pages_round_trip_and_audit_detects_corrupted_byte(spark, tmp_path):
    nested_record = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    htmls = [None, "", nested_record, prose(1, 500_000), "<p>twice", "<p>twice"]
    rows = [
        (None, "http://example.org/a\r\nb" if html else None, html) for html in htmls
    ]
    pages_df = documents(spark, rows, "page_id bigint, url string, html string")
    write_archives(pages_df, str(tmp_path / "a b"), datetime(2020, 1, 1, tzinfo=UTC))
    archives = dict(read_archives(spark, str(tmp_path / "a b")).collect())
    records = [
        (content, record)
        for content in archives.values()
        for record in split_records(content)
    ]
    blocks = [
        content[r.offset :][: r.length].split(b"\r\n\r\n", 1)[1][:-4]
        for content, r in records
    ]
    assert sorted(blocks) == sorted((html or "").encode() for html in htmls) and all(
        r.is_valid for _, r in records
    )

    (tmp_path / "copy").mkdir()
    for name, content in archives.items():
        (tmp_path / "copy" / name).write_bytes(
            content.replace("é".encode(), "è".encode())
        )
    findings_df = audit_replicas(
        spark, str(tmp_path / "a b"), str(tmp_path / "copy")
    ).filter("finding != 'identical'")
    assert collect_sorted_rows(
        findings_df, "finding", "primary_is_valid", "replica_is_valid"
    ) == [("altered", True, False)]


def test_locates_each_type_of_corruption(spark, tmp_path):
    intact = b"".join(RECORDS)
    gzipped = [gzip.compress(content, mtime=0) for content in RECORDS[:5]]
    cases = {
        "same": (intact, intact),
        "altered": (
            intact,
            intact.replace(RECORDS[250], RECORDS[250][:-9] + b"#" + RECORDS[250][-8:]),
        ),
        "dropped": (intact, intact.replace(RECORDS[297], b"")),
        "cut": (intact, intact[:-10]),
        "grown": (intact, intact + RECORDS[0]),
        "zipped": (
            b"".join(gzipped),
            b"".join(gzipped).replace(
                gzipped[2], gzipped[2][:50] + b"####" + gzipped[2][54:]
            ),
        ),
        "emptied": (RECORDS[0], None),
        None: (b"", None),
    }
    primary = [(name, content) for name, (content, _) in cases.items()] + [
        ("lost", intact),
        ("same", intact),
    ]
    replica = [(name, content) for name, (_, content) in cases.items()] + [
        ("new", b"junk")
    ]
    findings_df = compare_trees(
        write_archive_trees(spark, tmp_path / "a", primary),
        write_archive_trees(spark, tmp_path / "b", replica),
    )

    offsets = [intact.index(content) for content in RECORDS]
    dropped_length = len(RECORDS[297])
    gzip_offset = len(gzipped[0] + gzipped[1])
    assert collect_sorted_rows(
        findings_df,
        "archive",
        "finding",
        "record_id",
        "primary_offset",
        "replica_offset",
    ) == sort_rows(
        [
            ("", "identical", None, 0, 0),
            ("same", "identical", None, 0, 0),
            ("lost", "archive_missing", None, 0, None),
            ("new", "archive_unexpected", None, None, 0),
            ("altered", "altered", "<250>", offsets[250], offsets[250]),
            ("dropped", "missing", "<297>", offsets[297], None),
            ("dropped", "moved", "<298>", offsets[298], offsets[298] - dropped_length),
            ("dropped", "moved", "<299>", offsets[299], offsets[299] - dropped_length),
            ("cut", "missing", "<299>", offsets[299], None),
            ("cut", "unreadable", None, None, offsets[299]),
            ("grown", "unexpected", "<0>", None, len(intact)),
            ("zipped", "missing", "<2>", gzip_offset, None),
            ("zipped", "unreadable", None, None, gzip_offset),
            ("emptied", "missing", "<0>", 0, None),
        ]
    )


def reference_findings(name: str, primary: bytes, replica: bytes) -> list[tuple]:
    """Return the expected findings by comparing all records of two archives directly, without a Merkle tree."""
    primary_records, replica_records = (
        {
            (record.record_id, record.offset, content[record.offset :][: record.length])
            for record in split_records(content)
        }
        for content in (primary, replica)
    )
    primary_only, replica_only = (
        {key or offset: (offset, data) for key, offset, data in diff}
        for diff in (
            primary_records - replica_records,
            replica_records - primary_records,
        )
    )
    findings = []
    for key in primary_only | replica_only:
        (primary_offset, before), (replica_offset, after) = (
            diff.get(key, (None, None)) for diff in (primary_only, replica_only)
        )
        kind = (
            "missing"
            if not after
            else (
                "unexpected"
                if not before
                else "moved" if before == after else "altered"
            )
        )
        findings.append(
            (
                name,
                *((kind, key) if isinstance(key, str) else ("unreadable", None)),
                primary_offset,
                replica_offset,
            )
        )
    return findings or [(name, "identical", None, 0, 0)]


def test_findings_match_reference_under_random_corruption_including_hidden_files(
    spark, tmp_path
):
    rng, expected = random.Random(5), []
    for i, name in enumerate(
        ["_u.warc", ".hidden", "_sub/a%20b.warc.gz", *(f"{n}.warc" for n in range(20))]
    ):
        records = rng.sample(RECORDS, 40)
        primary = replica = b"".join(
            gzip.compress(record, mtime=0) if i % 2 else record for record in records
        )
        for _ in range(i % 5):
            offset = rng.randrange(len(replica))
            replica = (
                replica[:offset]
                + rng.randbytes(rng.choice([0, 1, 300]))
                + replica[offset + rng.choice([0, 1, 20_000]) :]
            )
        replica = b"" if i == 0 else replica
        for side, content in (("primary", primary), ("replica", replica)):
            (tmp_path / side / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / side / name).write_bytes(content)
        expected += reference_findings(name, primary, replica)
    findings_df = audit_replicas(
        spark, str(tmp_path / "primary"), str(tmp_path / "replica")
    )
    actual = collect_sorted_rows(
        findings_df,
        "archive",
        "finding",
        "record_id",
        "primary_offset",
        "replica_offset",
    )
    assert actual == sort_rows(expected)
    with pytest.raises(ValueError, match="hidden"):
        read_archives(spark, str(tmp_path / "primary"))


def test_verifies_digests_in_gzip_members_and_uses_sentinel_id_for_multi_record_members():
    def make_record_with_digest(digest_input: bytes) -> bytes:
        digest_header = (
            b"WARC-Block-Digest: sha1:%b\r\ncontent-length"
            % hashlib.sha1(digest_input).hexdigest().encode()
        )
        return make_warc_record(1, b"block" * 500_000).replace(
            b"content-length", digest_header
        )

    valid = make_record_with_digest(b"block" * 500_000)
    invalid = make_record_with_digest(b"other")
    members = [
        valid,
        invalid,
        valid + valid,
        valid + invalid + valid,
        valid + b"junk",
        valid[:-1],
        b"junk",
    ]
    actual = [
        (record.record_id, record.is_valid)
        for record in split_records(b"".join(map(gzip.compress, members)))
    ]
    assert [record_id for record_id, _ in actual] == [
        "<1>",
        "<1>",
        MULTI_RECORD_ID,
        MULTI_RECORD_ID,
        "<1>",
        "<1>",
        None,
    ]
    assert [is_valid for _, is_valid in actual] == [
        True,
        False,
        True,
        False,
        False,
        False,
        False,
    ]


def test_reads_large_archive_with_bounded_memory(tmp_path):
    with open(tmp_path / "large.warc", "wb") as file:
        file.write(
            make_warc_record(1, b"").replace(b"length: 0", b"length: 100000000")[:-4]
        )
        file.seek(100_000_000, 1)
        file.write(b"\r\n\r\n" + bytes(5_000_000) + RECORDS[2])
    tracemalloc.start()
    with pa.OSFile(str(tmp_path / "large.warc")) as file:
        record_ids = [record.record_id for record in split_records(Archive(file))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_ids == ["<1>", None, "<2>"] and peak_bytes < 40 << 20


def test_skips_subtrees_with_matching_digests(spark, tmp_path):
    primary_df = write_archive_trees(spark, tmp_path / "a", [("x", b"".join(RECORDS))])
    replica_df = write_archive_trees(
        spark, tmp_path / "b", [("x", b"".join(RECORDS[:-1]))]
    )
    assert primary_df.filter(f"level = {ROOT_LEVEL}").count() == 1
    pruned_replica_df = replica_df.filter("level > 0 OR place > 1000000")
    assert collect_sorted_rows(
        compare_trees(primary_df, pruned_replica_df), "finding", "record_id"
    ) == [("missing", "<299>")]


def test_empty_replicas_return_no_findings(spark, tmp_path):
    assert not compare_trees(
        write_archive_trees(spark, tmp_path / "a", []),
        write_archive_trees(spark, tmp_path / "b", []),
    ).collect()


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.binary(max_size=9)
        | st.sampled_from(
            [
                make_warc_record(1, b"x"),
                make_warc_record(2, b"y")[:-3],
                gzip.compress(b"z"),
            ]
        )
    )
)
def test_records_and_gaps_cover_input_exactly(parts):
    content = b"".join(parts)
    assert (
        b"".join(
            content[record.offset :][: record.length]
            for record in split_records(content)
        )
        == content
    )
