"""Reader and writer for web archives in the Zstandard WARC format (`.warc.zst`).

An archive starts with a skippable frame containing a compression dictionary. Each record is a separate frame,
which allows random access by offset. Other skippable frames are ignored. Files are written with Spark's built-in
writer, so any file system is supported and task retries leave no orphaned files.
"""

import hashlib
import io
import re
import struct
from base64 import b32encode, b64encode
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sha2,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tapehouse.llm.workspace import Workspace
from tapehouse.storage.folders import matching, move_file

# Constants defined by the WARC 1.1 and Zstandard WARC specifications.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.zst"
DATE_FORMAT = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_FRAME_HEAD = "<II"
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*chunked")
_DICTIONARY_BYTES = 64 << 10
_TRAINING_RECORDS = 500
_TRAINING_RECORD_BYTES = 16 << 10
_READ_STEP, _BATCH_BYTES = 4 << 10, 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one record per row of `pages` (page_id, url, html) to archives of about `archive_bytes` in a new directory.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the smallest page_id is written as a response, and the rest as revisits of it with no payload.
    Duplicate rows are all written, and a row with a null page_id is a response. A null url is written as
    `about:blank`, and line breaks in a url are percent-encoded. Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    duplicates = pages.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = duplicates.agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    ).where(col("copies") > 1)
    with Workspace() as workspace:
        dictionary = _train_dictionary(
            pages.withColumn("original", col("page_id")).select(
                _serialize_record(captured_at)
            )
        )
        records = pages.join(workspace.keep(duplicates), "digest", "left").select(
            _serialize_record(captured_at)
        )

        def compress_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            serialized_records = (
                record.as_py() for batch in batches for record in batch.column(0)
            )
            for archive in _build_archives(
                serialized_records, dictionary, archive_bytes
            ):
                yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

        archives = records.mapInArrow(compress_partition, "archive binary").select(
            col("archive").cast("string")
        )
        archives.write.option("maxRecordsPerFile", 1).text(
            output_dir, compression="none", lineSep="\n"
        )
    for part_file in matching(pages.sparkSession, f"{output_dir}/part-*.txt"):
        move_file(
            pages.sparkSession, part_file, part_file.removesuffix(".txt") + SUFFIX
        )


def read_archives(
    spark: SparkSession,
    input_dir: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
    whole_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Read archives of any size from a directory, returning one row per record.

    The columns are archive, offset, record_id, record_type, url, page_id, refers_to (a record_id), headers (keyed by
    lowercase name), payload (without HTTP headers) and problem. A record is corrupt if its version, required headers,
    date, length, terminator or digests are invalid, or if it decompresses to more than `max_record_bytes`. This fails
    the job if `strict`, and otherwise produces a row with only archive, offset and problem. Reading continues after a
    corrupt record, but a corrupt frame ends its archive because the next frame boundary is unknown.

    Spark loads archives of up to `whole_file_bytes` in full. Larger archives produce the same rows, but are streamed
    a few megabytes at a time and must be on a file system that PyArrow supports: mounted, HDFS, S3 or GCS.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path, content in (
            file
            for batch in batches
            for file in zip(batch["path"].to_pylist(), batch["content"])
        ):
            with _open_archive(path, content) as archive:
                for row in read_records(archive, max_record_bytes):
                    if strict and "problem" in row:
                        raise CorruptArchiveError(
                            f"{path} at byte {row['offset']}: {row['problem']}"
                        )
                    rows.append(row | {"archive": path})
                    buffered_bytes += len(row.get("payload", b"")) + _READ_STEP
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(input_dir)
    )
    # The length filter is pushed down to the scan, so it applies before a file is opened.
    small_files = files.where(col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > whole_file_bytes).select("path")
    records = small_files.unionByName(large_files, allowMissingColumns=True).mapInArrow(
        parse_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    headers = col("headers")
    return records.select(
        "archive",
        "offset",
        headers["warc-record-id"].alias("record_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["warc-refers-to"].alias("refers_to"),
        "headers",
        "payload",
        "problem",
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns from the response that stores each record's payload.

    A response resolves to itself. `original` is null for a revisit whose response is not in `records`.
    """
    responses = records.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    responses = responses.select(
        col("record_id").alias("original_id"), F.struct(*columns).alias("original")
    )
    join_condition = coalesce("refers_to", "record_id") == col("original_id")
    return records.join(responses.hint("rebalance"), join_condition, "left").drop(
        "original_id"
    )


def read_records(archive: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Yield the `offset` of each record in a seekable archive, with either its `headers` and `payload` or a `problem`."""
    decompressor = zstandard.ZstdDecompressor()
    archive_size = archive.seek(0, io.SEEK_END)
    offset = archive.seek(0)
    try:
        while offset < archive_size:
            magic, frame_size = struct.unpack(
                _FRAME_HEAD, archive.read(struct.calcsize(_FRAME_HEAD))
            )
            if magic & ~0xF != SKIPPABLE_MAGIC:
                archive.seek(offset)
                yield {"offset": offset} | _parse_record(
                    _decompress_frame(decompressor, archive, max_record_bytes)
                )
            elif archive.tell() + frame_size > archive_size:
                raise CorruptArchiveError("a skippable frame is cut off")
            elif magic != DICTIONARY_MAGIC:
                archive.seek(frame_size, io.SEEK_CUR)
            elif frame_size > max_record_bytes:
                raise CorruptArchiveError(
                    f"the dictionary holds more than {max_record_bytes} bytes"
                )
            else:
                decompressor = _load_dictionary(
                    archive.read(frame_size), max_record_bytes
                )
            offset = archive.tell()
    except (CorruptArchiveError, zstandard.ZstdError, struct.error) as error:
        yield {"offset": offset, "problem": f"unreadable frame: {error}"}


def _open_archive(path: str, content: pa.BinaryScalar) -> BinaryIO:
    """Open `content` if Spark loaded it, or else the file at `path`, mapping Hadoop's S3 URI schemes to PyArrow's."""
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    filesystem, file_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    )
    return io.BufferedReader(filesystem.open_input_file(file_path), _BATCH_BYTES)


def _load_dictionary(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading frame's dictionary, which may itself be compressed."""
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress_frame(
            zstandard.ZstdDecompressor(), io.BytesIO(content), max_bytes
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, source: BinaryIO, max_bytes: int
) -> bytes:
    """Decompress the next frame, leaving `source` positioned at the end of that frame."""
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        if not (chunk := source.read(_READ_STEP)):
            raise CorruptArchiveError("it is cut off")
        content += stream.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"it holds more than {max_bytes} bytes")
    source.seek(-len(stream.unused_data), io.SEEK_CUR)
    return bytes(content)


def _parse_record(record: bytes) -> dict:
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        return {"problem": "no WARC version line"}
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        return {"problem": "a header has no name"}
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        return {"problem": f"missing headers: {', '.join(missing)}"}
    if not DATE_FORMAT.fullmatch(headers["warc-date"]):
        return {"problem": f"WARC-Date is {headers['warc-date']}, which is no UTC time"}
    if not body.endswith(_BLANK_LINE):
        return {"problem": "no blank lines at the end"}
    block = body.removesuffix(_BLANK_LINE)
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        return {
            "problem": f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        }
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    if _is_digest_mismatch(headers.get("warc-block-digest", ""), block):
        return {"problem": "the block does not match its digest"}
    # The digest covers the complete payload as sent, and crawlers disagree on whether that includes chunk framing.
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    is_verifiable = not is_partial and not _CHUNKED.search(http_headers)
    if is_verifiable and _is_digest_mismatch(
        headers.get("warc-payload-digest", ""), payload
    ):
        return {"problem": "the payload does not match its digest"}
    return {"headers": headers, "payload": payload}


def _is_digest_mismatch(digest_header: str, content: bytes) -> bool:
    """Return whether `algorithm:digest` (base 16, 32 or 64) fails to match `content`. Unknown algorithms return False."""
    label, _, expected = digest_header.rstrip("=").partition(":")
    if (algorithm := label.lower().replace("-", "")) not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, content, usedforsecurity=False).digest()
    base32, base64 = (
        encode(digest).decode().rstrip("=") for encode in (b32encode, b64encode)
    )
    return (
        expected.lower() != digest.hex()
        and expected.upper() != base32
        and expected != base64
    )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive the ID of its original."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(captured_at: datetime) -> Column:
    """Encode a page (page_id, url, payload, digest, original) as a binary WARC record."""
    is_revisit = coalesce(col("original") < col("page_id"), lit(False))
    http_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers = format_string(http_template, length("payload"))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace(col("url"), lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_headers) + length(stored_payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_text = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_headers)
    return concat(header_text.cast("binary"), stored_payload, lit(_BLANK_LINE)).alias(
        "record"
    )


def _train_dictionary(records: DataFrame) -> bytes:
    """Train a compression dictionary on a small sample of records.

    Return empty bytes if there are too few samples. The dictionary only affects the compression ratio.
    """
    rows = records.select(substring("record", 1, _TRAINING_RECORD_BYTES)).take(
        _TRAINING_RECORDS
    )
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, [bytes(row[0]) for row in rows], k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archives(
    records: Iterator[bytes], dictionary: bytes, archive_bytes: int
) -> Iterator[bytes]:
    """Compress records into archives, yielding each archive without its final byte.

    Spark's text writer appends a line feed, so each archive ends with a one-byte skippable frame to hold it.
    """
    compressor = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    compressed_dict = zstandard.compress(dictionary)
    dict_frame = (
        struct.pack(_FRAME_HEAD, DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
        if dictionary
        else b""
    )
    frames = map(compressor.compress, records)
    for first_frame in frames:
        archive = bytearray(dict_frame + first_frame)
        while len(archive) < archive_bytes and (frame := next(frames, None)):
            archive += frame
        archive += struct.pack(_FRAME_HEAD, SKIPPABLE_MAGIC, 1)
        yield archive
