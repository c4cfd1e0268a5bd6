"""Tests for writing and reading WARC files. The pages and corrupt files are synthetic."""

import gzip
import tracemalloc
from base64 import b32decode, b32encode
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha1

import pytest

from orderlake.llm import jobs, warc
from orderlake.llm.warc_files import read_file, write_file
from tests.helpers import collect_as_dict, collect_rows
from tests.llm.corpora import create_df, run_duckdb_statement

PAGES_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(payload: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <x:{len(payload)}>\r\n{extra_headers}"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def round_trip(spark, archive_dir, pages_df, **options):
    warc.write_archives(
        warc.pages_to_chunks(pages_df, **options), str(archive_dir), in_order=True
    )
    return warc.index_records(warc.read_archives(spark, str(archive_dir)))


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    delimiter_html = "ñ\r\n\r\nWARC/1.1\r\n\0"
    long_html = "🌿" * 500_000
    rows = [
        (5, "http://a/\r\nWARC-Type: x y", delimiter_html),
        (2, None, delimiter_html),
        (None, "n", delimiter_html),
    ]
    rows += [
        (-1, "e", None),
        (7, "f", ""),
        (8, "g", long_html),
        (8, "g", long_html),
        (9, "h", long_html),
    ]
    pages_df = create_df(spark, rows, PAGES_SCHEMA, "payload", "record_id", "uri")
    index_df = round_trip(spark, tmp_path / "two words%", pages_df)
    original_ids = [2, None, 2, None, -1, None, None, 8]
    assert collect_rows(index_df, *INDEX_COLUMNS) == Counter(
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids, strict=True)
        for payload in [(html or "").encode()]
    )
    assert (5, "http://a/%0D%0AWARC-Type:%20x%20y") in collect_rows(
        index_df, "page_id", "target_uri"
    )


def test_skips_deduplication_of_small_payloads_with_broadcast_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", 0)
    pages_df = create_df(
        spark, [(n, "u", "x" * (3 + n % 2)) for n in range(4)], PAGES_SCHEMA
    )
    index_df = round_trip(spark, tmp_path, pages_df, min_revisit_bytes=4)
    assert collect_as_dict(index_df, "page_id", "refers_to") == {
        0: None,
        1: None,
        2: None,
        3: 1,
    }


def test_writes_standard_warc_format(spark, tmp_path):
    pages_df = create_df(spark, [(1, "http://a/", "hello")], PAGES_SCHEMA)
    index_df = round_trip(
        spark, tmp_path, pages_df, captured_at=datetime(2025, 1, 2, tzinfo=UTC)
    )
    (archive_path,) = tmp_path.iterdir()
    block = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += "Content-Length: 5\r\n\r\nhello"
    assert gzip.decompress(archive_path.read_bytes()).decode() == (
        f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: {index_df.first().record_id}\r\n"
        "WARC-Date: 2025-01-02T00:00:00Z\r\nWARC-Target-URI: http://a/\r\nWARC-Page-ID: 1\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'hello')}\r\n"
        "Content-Type: application/http; msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        round_trip(spark, tmp_path, pages_df)


def test_shuffled_chunks_are_reassembled_and_read_with_running_digests(spark, tmp_path):
    payload = "0123456789ñ".encode()
    chunks_df = warc.pages_to_chunks(
        create_df(spark, [(1, "u", payload.decode())], PAGES_SCHEMA), chunk_bytes=1
    )
    warc.write_archives(chunks_df.repartition(5), str(tmp_path))
    result_df = warc.read_archives(spark, str(tmp_path), chunk_bytes=4)
    columns = ("chunk_no", "is_last", "data", "bytes_so_far", "digest_so_far")
    assert sorted(collect_rows(result_df, *columns)) == [
        (chunk_no, end == 12, payload[end - 4 : end], end, digest(payload[:end]))
        for chunk_no, end in enumerate((4, 8, 12))
    ]


def test_streams_large_record_with_bounded_memory(tmp_path):
    uri = (tmp_path / "huge.warc.gz").as_uri()
    size = 64 << 20
    block = bytes(1 << 16)
    header = (
        f"WARC/1.1\r\nWARC-Record-ID: <x>\r\nContent-Length: {size}\r\n\r\n".encode()
    )
    tracemalloc.start()
    write_file(uri, [(header, False), *[(block, False)] * 1023, (block, True)], level=1)
    bytes_read = sum(len(chunk.data) for chunk in read_file(uri, 1 << 16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak_bytes < size / 20


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(record(b"") + record(b"\xff\r\n\r\n"))
    index_df = warc.index_records(warc.read_archives(spark, str(tmp_path)))
    assert collect_as_dict(index_df, "record_id", "payload_bytes") == {
        "<x:0>": 0,
        "<x:5>": 5,
    }


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (record(b"abcdef")[:-6], "cut short"),
        (
            record(b"abc", f"WARC-Payload-Digest: sha1:{digest(b'abd')}\r\n"),
            "does not match",
        ),
        (b"<html>\r\n\r\n", "lacks its version"),
    ],
)
def test_corrupt_archive_raises_error(tmp_path, content, problem):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError, match=problem):
        list(read_file((tmp_path / "damaged.warc").as_uri(), 2))


def test_empty_input_produces_no_records(spark, tmp_path):
    for archive_dir in (tmp_path, tmp_path / "absent"):
        assert round_trip(
            spark, archive_dir, create_df(spark, [], PAGES_SCHEMA)
        ).isEmpty()


def test_sample_matches_sql(spark, sample):
    rows = collect_rows(jobs.archive_pages(spark, sample), *INDEX_COLUMNS).elements()
    hex_digest_rows = Counter(
        (*row[:2], b32decode(row[2]).hex(), *row[3:]) for row in rows
    )
    assert (
        hex_digest_rows
        == run_duckdb_statement(sample, jobs.statement("page_records"))[1]
    )
