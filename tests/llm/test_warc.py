"""Tests for WARC round trips and for assembling synthetic records into captures."""

import base64
import gzip
import hashlib
import zlib

from pyspark.sql.types import ArrayType

from galeworks.llm.captures import assemble_captures, resolve_revisits
from galeworks.llm.queries import warc_round_trip
from galeworks.llm.warc import read_warc, write_warc
from galeworks.schemas import LONG, STRING, record
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, records, values

PAGE_SCHEMA = record(page_id=LONG, url=STRING, html=STRING)
LINKED_RECORD_SCHEMA = record(
    record_id=STRING, record_type=STRING, concurrent_to=ArrayType(STRING)
)
# A payload that looks like the start of another WARC record.
PAYLOAD_WITH_WARC_HEADER = (
    "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\n\x00é😀"
)


def pages(spark, *rows):
    return make_df(
        spark, PAGE_SCHEMA, *(dict(zip(PAGE_SCHEMA.names, row)) for row in rows)
    )


def make_linked_records(spark, *rows):
    return make_df(
        spark,
        LINKED_RECORD_SCHEMA,
        *(dict(zip(LINKED_RECORD_SCHEMA.names, row)) for row in rows),
    )


def test_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    rows = [
        (5, "https://a.example/x?y=1", PAYLOAD_WITH_WARC_HEADER),
        (2, "https://a.example/a b\r\nWARC-Type: resource", PAYLOAD_WITH_WARC_HEADER),
        (None, "https://b.example", PAYLOAD_WITH_WARC_HEADER),
        (3, None, None),
        (4, "", ""),
        (6, "not a url", "long " * (1 << 22)),
    ]
    path = str(tmp_path / "warc")
    write_warc(
        with_conflicting_columns(pages(spark, *rows, rows[0], rows[1]), "capture"), path
    )
    captures_df = resolve_revisits(
        assemble_captures(read_warc(spark, path))
    ).selectExpr(
        "string(metadata[0].payload)",
        "response.record_type",
        "sha1(coalesce(original.response.payload, response.payload))",
        "response.payload_digest",
        "size(requests)",
    )
    expected = []
    for page_id, _, html in rows:
        sha1 = hashlib.sha1((html or "").encode())
        record_type = "response" if page_id in (2, 3, 6) else "revisit"
        payload_digest = "sha1:" + base64.b32encode(sha1.digest()).decode()
        metadata = f"page-id: {page_id}\r\n" if page_id else ""
        expected.append((metadata, record_type, sha1.hexdigest(), payload_digest, 1))
    assert values(captures_df, "*") == sorted(expected)


def test_each_record_is_a_gzip_member_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    rows = [(n, "https://a.example/", "tiny") for n in range(3)]
    path = tmp_path / "warc"
    write_warc(
        pages(spark, *rows).coalesce(1),
        str(path),
        min_revisit_bytes=5,
        pages_per_archive=2,
    )
    archives = sorted(path.glob("*.warc.gz"))
    members = []
    for archive in archives:
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(archives) == 2
    assert [member.split(b"\r\n")[:2] for member in members] == [
        [b"WARC/1.1", b"WARC-Type: " + record_type]
        for record_type in (b"request", b"response", b"metadata")
    ] * 3


def test_reads_third_party_archives_and_flags_corrupt_records(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Concurrent-To: <a>\r\nWARC-Concurrent-To:\r\n <b>"
        b"\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    # The last three files are deliberately corrupted.
    file_contents = [
        valid_record,
        valid_record + valid_record[:-5],
        gzip.compress(valid_record) + b"junk",
        valid_record + b"junk",
    ]
    for index, content in enumerate(file_contents):
        (tmp_path / f"{index}.warc").write_bytes(content)
    parsed_rows = records(read_warc(spark, str(tmp_path)), "archive", "record_no")
    expected_valid = (["<a>", "<b>"], b"hi", False)
    expected_corrupt = (None, None, True)
    actual = [
        (row["concurrent_to"], row["payload"], bool(row["error"]))
        for row in parsed_rows
    ]
    assert actual == [expected_valid, *[expected_valid, expected_corrupt] * 3]


def test_resolves_links_bidirectionally_and_through_one_intermediate_record(spark):
    records_df = make_linked_records(
        spark,
        *[("r1", "response", ["q1"])] * 2,
        ("q1", "request", None),
        ("m1", "metadata", ["q1", None]),
        ("r2", "revisit", []),
        *[("q2", "request", ["r2"])] * 2,
        ("m2", "metadata", ["r3", "r2"]),
        ("r3", "resource", ["r2"]),
        ("q4", "request", ["missing"]),
        ("info", "warcinfo", []),
        (None, "response", []),
        ("untyped", None, ["r1"]),
    )
    captures_df = assemble_captures(
        with_conflicting_columns(records_df, "capture_id", "record", "other")
    )
    id_exprs = (
        "capture_id",
        "response.record_id AS r",
        "requests.record_id AS q",
        "metadata.record_id",
    )
    assert values(captures_df.selectExpr(*id_exprs), "*") == [
        ("q4", None, ["q4"], []),
        ("r1", "r1", ["q1"], ["m1"]),
        ("r2", "r2", ["q2"], ["m2"]),
        ("r3", "r3", [], []),
    ]


def test_oversized_capture_is_split_across_rows(spark):
    metadata_rows = ((f"m{n}", "metadata", ["r"]) for n in range(99))
    parts = records(
        assemble_captures(
            make_linked_records(spark, ("r", "response", []), *metadata_rows), 25
        ),
        "part",
    )
    assert [row["response"] is not None for row in parts] == [True, False, False, False]
    assert sum(len(row["metadata"]) for row in parts) == 99


def test_query_resolves_revisits_to_original_response_size_and_id(spark, tmp_path):
    rows = [(9, "u", "é"), (-1, "v", "é"), (2, None, None), (3, "w", "")]
    pages(spark, *rows).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = warc_round_trip(spark, str(tmp_path))
    assert values(
        result_df, "page_id", "payload_bytes", "record_type", "refers_to"
    ) == [
        (-1, 2, "response", None),
        (2, 0, "response", None),
        (3, 0, "revisit", 2),
        (9, 2, "revisit", -1),
    ]
