"""All pages and archives here, including the deliberately corrupted ones, are synthetic test data."""

import gzip
import io
import json
import os
import zipfile
from datetime import UTC, datetime

import pytest

from riskloom.llm.warc_records import (
    build_record,
    index_line,
    parse_record,
    payload_digest,
)
from riskloom.llm.web_archives import read_index, read_records, write_packages
from riskloom.llm.zip_directory import read_directory
from riskloom.operators.small_tables import local_table
from tests.llm.corpora import collect_by_id, random_text, with_conflicting_columns

CAPTURED_AT = datetime(2025, 3, 1, tzinfo=UTC)


def make_pages_df(spark, rows):
    return local_table(spark, rows, "page_id bigint, url string, html string")


def round_trip(spark, output_dir, pages_df, **options):
    write_packages(pages_df, str(output_dir), CAPTURED_AT, **options)
    return read_records(read_index(spark, str(output_dir)), range_bytes=3000)


def read_archive_members(data: bytes) -> dict[str, bytes]:
    def read_range(offset: int, length: int) -> bytes:
        return data[offset : offset + length]

    return {
        member.name: b"".join(member.chunks(read_range))
        for member in read_directory(read_range, len(data))
    }


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    bodies = [
        f"<p>é\r\n\r\nWARC/1.1\r\n{random_text(page_id % 50, page_id % 50)}</p>"
        for page_id in range(200)
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    output_dir = tmp_path / "with space 100%"
    actual = collect_by_id(
        round_trip(
            spark,
            output_dir,
            make_pages_df(spark, rows),
            min_revisit_bytes=60,
            package_bytes=80_000,
        ),
        "page_id",
    )
    for page_id, url, body in rows:
        record, payload = actual[page_id], body.encode()
        assert (record.url, record.payload_bytes, record.payload_digest) == (
            url,
            len(payload),
            payload_digest(payload),
        )
        is_revisit = page_id >= 50 and len(payload) >= 60
        expected = (
            ("revisit", None, page_id % 50)
            if is_revisit
            else ("response", payload, None)
        )
        assert (record.record_type, record.payload, record.refers_to) == expected

    packages = [zipfile.ZipFile(path) for path in output_dir.glob("*.wacz")]
    assert len(packages) > 1 and all(package.testzip() is None for package in packages)
    assert (
        sum(
            gzip.decompress(p.read("archive/data.warc.gz")).count(b"WARC-Type: ")
            for p in packages
        )
        == 200
    )
    filtered_index_df = read_index(spark, str(output_dir)).filter("url LIKE '%/7_'")
    assert set(collect_by_id(read_records(filtered_index_df), "page_id")) == set(
        range(70, 80)
    )
    with pytest.raises(FileExistsError):
        write_packages(make_pages_df(spark, rows), str(output_dir), CAPTURED_AT)


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = random_text(1_000_000, 1)
    rows = [
        (1, None, None),
        (2, "http://a/b c\r\nX: y", ""),
        (3, "u", long_text),
        (3, "u", long_text),
        (None, "u", "gone"),
    ]
    edge_case_df = with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "digest", "original"
    )
    actual = (
        round_trip(spark, tmp_path / "odd", edge_case_df)
        .select("page_id", "url", "payload_bytes", "refers_to")
        .collect()
    )
    expected = [
        (1, "urn:page:1", 0, None),
        (2, "http://a/b%20c%0D%0AX:%20y", 0, 1),
        *2 * [(3, "u", len(long_text), None)],
    ]
    assert sorted(actual) == expected
    assert round_trip(spark, tmp_path / "empty", edge_case_df.limit(0)).count() == 0


def test_reads_third_party_package_with_two_warc_files_and_gzipped_index(
    spark, tmp_path
):
    uncompressed = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    compressed, entry = build_record(
        5, "http://example.org/", b"body", None, CAPTURED_AT
    )
    index_lines = [
        b"!meta 0 {}\n",
        b"key 0 "
        + json.dumps(
            {"filename": "a.warc", "offset": "3", "length": str(len(uncompressed))}
        ).encode()
        + b"\n",
        index_line(
            entry | {"filename": "b.warc.gz", "offset": 0, "length": len(compressed)},
            CAPTURED_AT,
        ),
    ]
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )
        package.writestr("archive/a.warc", b"..." + uncompressed)
        package.writestr("archive/b.warc.gz", compressed)
    records_df = read_records(read_index(spark, str(tmp_path))).select(
        "record_type", "page_id", "payload"
    )
    assert sorted(records_df.collect()) == [
        ("resource", None, b"hi"),
        ("response", 5, b"body"),
    ]


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10], ids=["zip", "zip64"])
def test_reads_central_directory_when_comment_contains_eocd_signature(
    monkeypatch, limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    contents = {"first": b"x" * 100, "é/second": b"", "third": b"abc" * 500}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for compression, (name, data) in zip(
            [zipfile.ZIP_STORED] * 2 + [zipfile.ZIP_DEFLATED], contents.items()
        ):
            package.writestr(name, data, compression)
        package.comment = b"PK\x05\x06" + b"\x01" * 30
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit == 10)
    assert read_archive_members(buffer.getvalue()) == contents
    with pytest.raises(ValueError, match="not a complete ZIP"):
        read_archive_members(buffer.getvalue()[:-40])


def test_finds_member_beyond_4_gib_with_small_range_reads(tmp_path):
    read_sizes = []
    with open(tmp_path / "sparse.zip", "w+b") as file:

        def read_range(offset: int, length: int) -> bytes:
            read_sizes.append(length)
            return os.pread(file.fileno(), length, offset)

        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
        (member,) = read_directory(read_range, file.seek(0, os.SEEK_END))
        assert member.header_offset == 5 << 30 and list(member.chunks(read_range)) == [
            b"away"
        ]
    assert sum(read_sizes) < 70_000


def test_rejects_corrupted_records():
    compressed, _ = build_record(1, "u", b"payload", None, CAPTURED_AT)
    uncompressed = gzip.decompress(compressed)
    for corrupted in (
        compressed[:-5],
        uncompressed[:-10],
        uncompressed.replace(b"payload", b"PAYLOAD"),
        b"noise",
    ):
        with pytest.raises(ValueError):
            parse_record(corrupted)
