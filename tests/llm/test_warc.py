"""Tests for WARC archives: lossless round trips, file layout, and handling of corrupt data."""

import hashlib
import io
import random
import struct
from base64 import b16encode, b32encode, b64encode

import pytest
import zstandard
from pyspark.errors import PySparkException

from tapehouse.llm import queries, statements
from tapehouse.llm.warc import (
    DICTIONARY_MAGIC,
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.builders import column, make_df, rows
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import generate_text

PAGES_SCHEMA = "page_id long, url string, html string, digest int"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:example:1>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_payloads_or_errors(archive: bytes, max_record_bytes: int = 1000) -> list:
    return [
        row.get("problem") or row["payload"]
        for row in read_records(io.BytesIO(archive), max_record_bytes)
    ]


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path
):
    at_limit = "é" * 50
    below_limit = "é" * 49 + "a"
    nested_record = RECORD.decode() + "\x00"
    htmls = [
        at_limit,
        at_limit,
        below_limit,
        below_limit,
        None,
        "",
        nested_record,
        generate_text(0, 400_000),
    ]
    records = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    records += [
        records[0],
        (None, None, at_limit),
        (9, "http://example.org/\r\nWARC-Type: revisit", at_limit),
    ]
    write_archives(make_df(spark, PAGES_SCHEMA, records), str(tmp_path / "out"))
    resolved_df = resolve_revisits(
        read_archives(spark, str(tmp_path / "out")), "page_id", "payload"
    )
    expected = [
        (i, "response", i, (html or "").encode())
        for i, html in enumerate(htmls)
        if i != 1
    ]
    expected += [expected[0], *[(i, "revisit", 0, at_limit.encode()) for i in (1, 9)]]
    actual = rows(
        resolved_df, "page_id", "record_type", "original.page_id", "original.payload"
    )
    assert actual == [*sorted(expected), (None, "response", None, at_limit.encode())]
    assert {"about:blank", "http://example.org/%0D%0AWARC-Type: revisit"} < set(
        column(resolved_df, "url")
    )
    assert column(resolved_df.filter("record_type = 'revisit'"), "payload") == [
        b"",
        b"",
    ]


def test_archives_start_with_dictionary_and_have_one_frame_per_record(spark, tmp_path):
    records = [
        (
            i,
            f"http://example.org/{i}",
            f"<html><body><p>{generate_text(i, 80)}</p></body></html>",
        )
        for i in range(400)
    ]
    write_archives(
        make_df(spark, PAGES_SCHEMA, records).coalesce(1),
        str(tmp_path / "out"),
        archive_bytes=90_000,
    )
    files = list((tmp_path / "out").glob("[!.]*.warc.zst"))
    locations = rows(
        read_archives(spark, str(tmp_path / "out")), "page_id", "archive", "offset"
    )
    assert len(files) > 1 and [page_id for page_id, _, _ in locations] == list(
        range(400)
    )
    for file in files:
        data, offsets = file.read_bytes(), [
            offset for _, archive, offset in locations if archive.endswith(file.name)
        ]
        magic, size = struct.unpack_from("<II", data)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
        )
        decompressed_frames = b"".join(
            decompressor.decompress(data[offset:]) for offset in sorted(offsets)
        )
        assert magic == DICTIONARY_MAGIC and decompressed_frames.count(
            b"WARC/1.1\r\n"
        ) == len(offsets)
        assert (
            decompressor.stream_reader(io.BytesIO(data), read_across_frames=True).read()
            == decompressed_frames
        )
        assert "unreadable frame" in read_payloads_or_errors(data[8 + size :])[0]


@pytest.mark.parametrize(
    "old, new, problem",
    [
        (b"WARC/1.0", b"HTTP/1.0", "version"),
        (b"WARC-Date", b"Other-Date", "warc-date"),
        (b"2026-01-01T00:00:00Z", b"1 January 2026", "no UTC time"),
        (b"warc-type:", b"warc-type", "no name"),
        (b"Length: 5", b"Length: 4", "Content-Length"),
        (b"Length: 5", b"Length: five", "Content-Length"),
        (b"hello\r\n\r\n", b"hello\r\n", "blank lines"),
        (
            b"Content-",
            b"WARC-Payload-Digest: sha256:" + b"0" * 64 + b"\r\nContent-",
            "digest",
        ),
    ],
)
def test_corrupt_record_does_not_affect_adjacent_records(old, new, problem):
    first, error, last = read_payloads_or_errors(
        b"".join(map(zstandard.compress, [RECORD, RECORD.replace(old, new), RECORD]))
    )
    assert first == last == b"hello" and problem in error


@pytest.mark.parametrize("header", [b"WARC-Block-Digest", b"WARC-Payload-Digest"])
@pytest.mark.parametrize(
    "algorithm, encode",
    [("sha1", b32encode), ("sha256", b64encode), ("md5", b16encode)],
)
def test_verifies_digests_from_other_crawlers(header, algorithm, encode):
    digest_header = b"%b: %b:%b\r\nContent-" % (
        header,
        algorithm.encode(),
        encode(hashlib.new(algorithm, b"hello").digest()),
    )
    record = RECORD.replace(b"Content-", digest_header)
    payload, error = read_payloads_or_errors(
        zstandard.compress(record)
        + zstandard.compress(record.replace(b"hello", b"jello"))
    )
    assert payload == b"hello" and "digest" in error


@pytest.mark.parametrize(
    "stated", [b"sha1:AAAA\r\nWARC-Truncated: length", b"unheard-of:AAAA"]
)
def test_unverifiable_digest_is_not_an_error(stated):
    record = RECORD.replace(
        b"Content-", b"WARC-Payload-Digest: %b\r\nContent-" % stated
    )
    assert read_payloads_or_errors(zstandard.compress(record)) == [b"hello"]


def test_archive_too_large_for_one_row_is_streamed(spark, tmp_path):
    rng, archive_dir, max_length_key = (
        random.Random(0),
        str(tmp_path / "50% #1"),
        "spark.sql.sources.binaryFile.maxLength",
    )
    records = [
        (i, None, rng.randbytes(rng.randrange(60_000)).hex()) for i in range(200)
    ]
    write_archives(make_df(spark, PAGES_SCHEMA, records).coalesce(1), archive_dir)
    expected = rows(
        read_archives(spark, archive_dir), "page_id", "archive", "offset", "payload"
    )
    spark.conf.set(max_length_key, 1000)
    try:
        actual = rows(
            read_archives(spark, archive_dir, whole_file_bytes=1000),
            "page_id",
            "archive",
            "offset",
            "payload",
        )
    finally:
        spark.conf.unset(max_length_key)
    assert actual == expected and [row[-1] for row in actual] == [
        html.encode() for _, _, html in records
    ]


def test_reading_stops_at_truncated_or_oversized_frame():
    record_frame = zstandard.compress(RECORD)
    skippable_frame = struct.pack("<II", 0x184D2A53, 2) + b"ab"
    assert (
        read_payloads_or_errors(record_frame + skippable_frame + record_frame)
        == [b"hello"] * 2
        and read_payloads_or_errors(b"") == []
    )
    for corrupt_tail in (
        record_frame[:-1],
        record_frame[:3],
        skippable_frame[:-1],
        b"not a frame" + record_frame,
    ):
        payload, error = read_payloads_or_errors(record_frame + corrupt_tail)
        assert payload == b"hello" and "unreadable frame" in error
    assert "more than 50 bytes" in read_payloads_or_errors(record_frame, 50)[0]


def test_corruption_raises_in_strict_mode_and_is_reported_otherwise(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes((zstandard.compress(RECORD) * 2)[:-5])
    with pytest.raises(PySparkException, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()
    permissive_rows = rows(
        read_archives(spark, str(tmp_path), strict=False), "record_id", "problem"
    )
    assert permissive_rows == [
        ("<urn:example:1>", None),
        (None, "unreadable frame: it is cut off"),
    ]


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_archives(make_df(spark, PAGES_SCHEMA), str(tmp_path / "out"))
    assert rows(read_archives(spark, str(tmp_path / "out"))) == []
    with pytest.raises(PySparkException, match="already exists"):
        write_archives(make_df(spark, PAGES_SCHEMA), str(tmp_path / "out"))


def test_archived_pages_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.archived_pages(spark, sample_dir),
        run_sql(sample_dir, statements.ARCHIVED_PAGES),
    )
