"""Write web pages as WARC 1.1 archives and read records from any such archive."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    isnull,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    translate,
    try_parse_url,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from galeworks.llm.columns import digest
from galeworks.llm.frames import join_lookup
from galeworks.sources.files import Folder

WARC_RECORD_SCHEMA = """
    archive string, record_no bigint, record_id string, record_type string,
    concurrent_to array<string>, refers_to string, target_uri string, date string,
    payload_digest string, warc_header string, http_header string, payload binary, error string
"""
_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by conv() and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 8 << 20
_FIELD_PATTERN = re.compile(r"^([\w-]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of ``payload`` in uppercase base32, as used in WARC headers."""
    hex_digest = sha1(payload)
    groups = (
        conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
    )
    padded = concat(*(lpad(group, 8, "0") for group in groups))
    return translate(padded, _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(capture_key: Column, record_type: str) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes identical records."""
    hex_digest = md5(concat(lit(record_type), capture_key.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _format_fields(fields: dict[str, Column | str]) -> Column:
    """Format each non-null field as a ``name: value`` line."""
    lines = (concat(lit(f"{name}: "), lit(fields[name]), lit(_CRLF)) for name in fields)
    return concat_ws("", *lines)


def _format_header(first_line: Column | str, fields: dict[str, Column | str]) -> Column:
    return concat(lit(first_line), lit(_CRLF), _format_fields(fields), lit(_CRLF))


def _with_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's ``capture`` key and, for duplicate payloads, the ``original`` capture."""
    html = coalesce("html", lit(""))
    # Strip control characters, since a line break in a URL would terminate its header.
    url = regexp_replace(replace("url", lit(" "), lit("%20")), r"[\x00-\x1f]", "")
    pages = pages.select(
        "page_id",
        digest("page_id", "url", html).alias("capture"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        html.alias("html"),
    )
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    content_hash = unhex(sha2("html", 256))
    sort_key = struct(
        isnull("page_id").alias("unnumbered"), "page_id", "capture", "url"
    )
    eligible = pages.where(octet_length("html") >= min_revisit_bytes)
    originals = eligible.groupBy(content_hash.alias("content")).agg(
        F.min(sort_key).alias("original"), count("*").alias("pages")
    )
    joined = join_lookup(
        pages, content_hash, originals.where("pages > 1").drop("pages")
    )
    is_revisit = col("original.capture") != col("capture")
    return joined.withColumn("original", when(is_revisit, col("original")))


def _build_capture_records(pages: DataFrame, date: str) -> DataFrame:
    """Serialise each page's request, response and metadata into a binary ``records`` array."""
    is_revisit = isnotnull("original")
    content_length = octet_length("html").cast("string")
    target = coalesce(nullif(try_parse_url("url", lit("FILE")), lit("")), lit("/"))
    request_headers = {"Host": try_parse_url("url", lit("HOST"))}
    response_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": content_length,
    }
    blocks = pages.withColumns(
        {
            "response_id": _record_id(col("capture"), "response"),
            "request": _format_header(
                format_string("GET %s HTTP/1.1", target), request_headers
            ),
            "response": concat_ws(
                "",
                _format_header("HTTP/1.1 200 OK", response_headers),
                when(~is_revisit, col("html")),
            ),
            "metadata": _format_fields({"page-id": col("page_id").cast("string")}),
        }
    )

    def build_record(
        record_type: str, content_type: str, extra_fields: dict[str, Column]
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": _record_id(col("capture"), record_type),
            "WARC-Date": date,
            "WARC-Target-URI": col("url"),
            **extra_fields,
            "Content-Type": content_type,
            "Content-Length": octet_length(record_type).cast("string"),
        }
        return concat(
            _format_header("WARC/1.1", fields), col(record_type), lit(_CRLF * 2)
        ).cast("binary")

    concurrent_fields = {"WARC-Concurrent-To": col("response_id")}
    response_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("response_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("html"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(col("original.capture"), "response"),
        "WARC-Refers-To-Target-URI": col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    records = array(
        build_record("request", "application/http; msgtype=request", concurrent_fields),
        build_record("response", "application/http; msgtype=response", response_fields),
        build_record("metadata", "application/warc-fields", concurrent_fields),
    )
    return blocks.select(records.alias("records"))


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record as a gzip member, omitting the final zero byte that the writer appends.

    A member ends with the most significant byte of its uncompressed length, which is 0 below
    16 MiB. If a row's last byte is nonzero, an empty member is appended, which readers skip.
    """

    def compress_records(records: list[bytes]) -> bytes:
        data = b"".join(zlib.compress(record, level=1, wbits=31) for record in records)
        return (data + zlib.compress(b"", wbits=31) if data[-1] else data)[:-1]

    for batch in batches:
        compressed = [compress_records(records.as_py()) for records in batch["records"]]
        yield pa.record_batch({"members": pa.array(compressed, pa.binary())})


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    pages_per_archive: int = 10_000,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files to the new directory ``path``.

    Each page gets a request, a response and a metadata record containing its id. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last)
    keeps the response and the others get a revisit record referring to it. Null html is written as
    an empty payload and a missing URL as ``about:blank``. Duplicate rows produce identical records,
    including their ids, so they are read back as a single capture.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    captures = _build_capture_records(
        _with_original_captures(pages, min_revisit_bytes),
        f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
    )
    # The text writer preserves raw bytes and commits each task's files once on any file system.
    gzip_members = captures.mapInArrow(_compress, "members binary").selectExpr(
        "string(members)"
    )
    gzip_members.write.option("maxRecordsPerFile", pages_per_archive).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.reveal(name, name.removesuffix(".txt") + ".warc.gz")


def _read_record(stream: BinaryIO) -> dict | None:
    """Read the next record, framed by Content-Length so a payload is never parsed as a header."""
    while (line := stream.readline()).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a version line")
    lines = [line]
    while (line := stream.readline()).strip():
        lines.append(line)
    header = b"".join(lines).decode(errors="replace")
    pairs = [
        (name.lower(), " ".join(value.split()))
        for name, value in _FIELD_PATTERN.findall(header)
    ]
    fields = dict(pairs)
    length = int(fields.get("content-length", -1))
    if length < 0 or len(payload := stream.read(length)) < length:
        raise ValueError("a record lacks its length or is cut short")
    http_header = None
    if fields.get("content-type", "").startswith("application/http"):
        http_header_bytes, payload, *_ = (
            *_BLANK_LINE_PATTERN.split(payload, maxsplit=1),
            b"",
        )
        http_header = http_header_bytes.decode(errors="replace")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "concurrent_to": [
            value for name, value in pairs if name == "warc-concurrent-to"
        ],
        "refers_to": fields.get("warc-refers-to"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": fields.get("warc-payload-digest"),
        "warc_header": header,
        "http_header": http_header,
        "payload": payload,
    }


def _iter_records(archive: str, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    location = {"archive": archive, "record_no": 0}
    try:
        while record := _read_record(stream):
            yield location | record
            location["record_no"] += 1
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield location | {"error": str(exc)}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives at ``path``, one :data:`WARC_RECORD_SCHEMA` row per record.

    For HTTP records, ``payload`` is the raw body; for others it is the whole content block. A
    corrupt archive yields the records before the corruption, then one row with ``error`` set. Each
    archive is read by a single task and must fit in that task's memory in compressed form.
    """
    schema = to_arrow_schema(StructType.fromDDL(WARC_RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_bytes = [], 0
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                for record in _iter_records(archive.as_py(), content.as_py()):
                    buffer.append(record)
                    num_bytes += len(record.get("warc_header", "")) + len(
                        record.get("payload", b"")
                    )
                    if num_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, num_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, WARC_RECORD_SCHEMA
    )
