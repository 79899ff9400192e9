"""Tests for WARC reading and revisit resolution. All captures are synthetic."""

from __future__ import annotations

import gzip
import random

import pytest
from pyspark.sql.functions import col, length, lit

from pitchpace.llm.http_headers import canonicalize_url
from pitchpace.llm.revisits import resolve_revisits
from pitchpace.llm.warc_files import read_warc
from tests.llm.corpus import to_multiset

SCHEMA = "warc_headers string, http_headers string, payload binary"
REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def make_warc_headers(record_type, record_id, url, seconds, *extra_headers) -> str:
    date = (
        f"2024-01-01T00:{seconds // 60:02d}:{seconds % 60:02d}Z"
        if seconds >= 0
        else "yesterday"
    )
    headers = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, f"warc-date: {date}", *extra_headers])


def make_response_record(
    record_id, url, seconds, *headers, status=200, warc=()
) -> tuple:
    http_headers = "\r\n".join([f"HTTP/1.1 {status} Fine", *headers])
    return (
        make_warc_headers("response", record_id, url, seconds, *warc),
        http_headers,
        f"body of {record_id}".encode(),
    )


def make_revisit_record(
    record_id, url, seconds, *headers, status=304, warc=(REVISIT_PROFILE_HEADER,)
) -> tuple:
    http_headers = "\r\n".join([f"HTTP/1.1 {status} Not Modified", *headers])
    return (
        make_warc_headers("revisit", record_id, url, seconds, *warc),
        http_headers,
        b"",
    )


def collect_resolved_records(spark, records) -> dict:
    resolved_df = resolve_revisits(spark.createDataFrame(records, SCHEMA))
    return {row.record_id: row for row in resolved_df.collect()}


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_canonical_urls(spark):
    expected = {
        "<HTTP://User:pw@Example.COM:80>": "http://example.com/",
        "https://example.com:443/A?b=2&utm_source=x&a=1#top": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?gclid=1": "https://example.com:80/",
        "http://example.com:8080/a/#x?y": "http://example.com:8080/a/",
        "http://h/a/../b": "http://h/b",
        "http://h/../a/./b//c/..": "http://h/a/b//",
        "http://h/.well/a.b/%2E%2e/.": "http://h/.well/",
        "http://%48/%7Eu%2f%c3%A9%zz%?%61=%26": "http://h/~u%2F%C3%A9%zz%?a=%26",
        "dns:example.com": "dns:example.com",
        " ": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonicalize_url(col("url"))).collect()) == expected


def test_as_of_join_matches_brute_force_when_hot_url_spans_partitions(
    spark, many_ranges
):
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 8 + [f"http://{host}.example/" for host in "abxy"]
    responses = [(rng.randrange(100), f"full{n}", rng.choice(urls)) for n in range(14)]
    responses += [
        (seconds, f"{record_id}-twin", url) for seconds, record_id, url in responses[:4]
    ]
    revisits = [(rng.randrange(100), f"visit{n}", rng.choice(urls)) for n in range(900)]
    records = [
        make_response_record(record_id, url, seconds)
        for seconds, record_id, url in responses
    ]
    records += [
        make_revisit_record(record_id, url.upper() + "#again", seconds)
        for seconds, record_id, url in revisits
    ]
    actual = collect_resolved_records(spark, records)
    assert len(actual) == len(revisits)
    for seconds, record_id, url in revisits:
        earlier_responses = [
            response
            for response in responses
            if response[2] == url and response[0] < seconds
        ]
        original_id = max(earlier_responses)[1] if earlier_responses else None
        assert actual[record_id].original_id == original_id
        assert actual[record_id].payload == (
            original_id and f"body of {original_id}".encode()
        )


def test_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon, 01 Jan 2024"
    friday = "Last-Modified: Fri, 05 Jan 2024"
    cases = [
        (['ETag: "a"', monday], ['etag:  "a" ', friday], "resolved"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], "mismatch"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        (['ETag: "a"', monday], [monday], "resolved"),
        ([monday], [friday], "mismatch"),
        (['ETag: "a"'], [monday], "unverified"),
        (["ETag:", "Age: 1"], [], "resolved"),
    ]
    records = [
        make_response_record(f"full{n}", f"http://h/{n}", 1, *case[0])
        for n, case in enumerate(cases)
    ]
    records += [
        make_revisit_record(n, f"http://h/{n}", 2, *case[1])
        for n, case in enumerate(cases)
    ]
    warc_cases = {
        "WARC-Payload-Digest: sha1:AAA": "resolved",
        "WARC-Payload-Digest: sha1:BBB": "mismatch",
        "WARC-Payload-Digest: sha256:BBB": "unverified",
        "WARC-Refers-To: digested": "resolved",
        "WARC-Refers-To: another": "mismatch",
    }
    records.append(
        make_response_record(
            "digested", "http://h/", 1, monday, warc=[next(iter(warc_cases))]
        )
    )
    records += [
        make_revisit_record(
            header, "http://h/", 2, warc=[REVISIT_PROFILE_HEADER, header]
        )
        for header in warc_cases
    ]
    actual = collect_resolved_records(spark, records)
    expected = {str(n): case[2] for n, case in enumerate(cases)} | warc_cases
    assert {record_id: row.outcome for record_id, row in actual.items()} == expected
    expected_validators = {"0": ["etag"], "4": ["last-modified"], "6": [], "7": []}
    expected_validators |= {"WARC-Refers-To: another": ["refers-to"]}
    assert {
        record_id: actual[record_id].checked for record_id in expected_validators
    } == expected_validators
    assert all(
        (row.payload is None) == (row.outcome != "resolved") for row in actual.values()
    )


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 12",
        "Set-Cookie: a",
        "set-cookie: b",
        "Link: x,\r\n y",
        "Age: 1",
    ]
    revisit_headers = [
        "content-length: 0",
        "SET-COOKIE: c",
        "Connection: close, Age",
        "Age: 9",
        "Vary: x",
    ]
    records = [
        make_response_record("full", "http://h", 1, *stored_headers),
        make_revisit_record("visit", "http://h/", 2, *revisit_headers),
    ]
    expected = [
        "HTTP/1.1 200 Fine",
        stored_headers[0],
        *stored_headers[3:],
        "SET-COOKIE: c",
        "Vary: x",
    ]
    assert collect_resolved_records(spark, records)[
        "visit"
    ].http_headers == "\r\n".join(expected)


def test_edge_case_records(spark):
    url = "http://h/"
    large_record = make_response_record("large", "http://large/", 1)[:2] + (
        b"\xff" * 5_000_000,
    )
    records = [
        *[make_response_record("full", url, 1)[:2] + (None,)] * 2,
        make_response_record("failed", url, 2, status=503),
        make_response_record("cut", url, 3, warc=["WARC-Truncated: length"]),
        make_response_record("undated", url, -1),
        large_record,
        (None, None, None),
        ("", "", b""),
        *[make_revisit_record("twice", url, 9)] * 2,
        (make_revisit_record("bare", url, 9)[0], None, None),
        make_revisit_record("of large", "http://large/", 9),
        make_revisit_record("no date", url, -1),
        make_revisit_record("no url", "", 9),
        make_revisit_record("not 304", url, 9, status=200),
        make_revisit_record("same instant", url, 1),
        make_revisit_record(
            "other profile", url, 9, warc=["WARC-Profile: identical-payload-digest"]
        ),
    ]
    conflicting_columns = {
        name: lit(1) for name in ("url", "range", "outcome", "record_key", "capture")
    }
    actual = resolve_revisits(
        spark.createDataFrame(records, SCHEMA).withColumns(conflicting_columns)
    )
    assert to_multiset(
        actual.select("record_id", "outcome", length("payload"))
    ) == to_multiset(
        [(record_id, "resolved", 0) for record_id in ("twice", "twice", "bare")]
        + [
            (record_id, "malformed", None)
            for record_id in ("no date", "no url", "not 304")
        ]
        + [("of large", "resolved", 5_000_000), ("same instant", "no_original", None)]
    )
    assert collect_resolved_records(spark, []) == {}


def serialize_warc_record(record: tuple) -> bytes:
    block = f"{record[1]}\r\n\r\n".encode() + record[2]
    return (
        f"{record[0]}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_reader_recovers_after_corrupt_records(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).isEmpty()
    bodies = [random.Random(n).randbytes(n * 3000) for n in range(20)] + [
        b"a" * 5_000_000
    ]
    raw_records = [
        serialize_warc_record(make_response_record("a", "http://h/", 1)[:2] + (body,))
        for body in bodies
    ]
    gzip_members = list(map(gzip.compress, raw_records))
    gzip_members[3] = gzip_members[3][:500] + b"?" + gzip_members[3][501:]
    gzip_members[9] = gzip_members[9][:500]
    gzip_members[15:15] = [b"\0junk\x1f\x8b\x08junk"]
    raw_records[1:1] = [b"junk\nWARC/junk\nmore junk\n"]
    raw_records[5:5] = [b"WARC/1.0\r\nWARC-Type: response\r\n\r\n"]
    (tmp_path / "crawl.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(gzip_members) + gzip_members[1][:100]
    )
    actual = read_warc(spark, str(tmp_path)).collect()
    for suffix, corrupt_indices, n_errors in [(".warc", (), 2), (".gz", (3, 9), 4)]:
        rows = [row for row in actual if row.path.endswith(suffix)]
        expected_payloads = [
            body for n, body in enumerate(bodies) if n not in corrupt_indices
        ]
        assert [row.payload for row in rows if not row.error] == expected_payloads
        assert len(rows) == len(expected_payloads) + n_errors


def test_revisits_resolve_across_uncompressed_gzipped_and_truncated_files(
    spark, tmp_path
):
    body = b"\x00\xff\r\n\r\nWARC/1.0\r\n"
    revisits = [
        serialize_warc_record(make_revisit_record(record_id, "http://h/", 5))
        for record_id in ("one", "two", "three")
    ]
    (tmp_path / "first crawl.warc").write_bytes(
        serialize_warc_record(make_response_record("a", "http://h/", 1)[:2] + (body,))
    )
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, revisits[:2]))
    )
    (tmp_path / "damaged.warc").write_bytes(revisits[2] + revisits[0][:-20])
    records = read_warc(spark, str(tmp_path))
    assert [row.error for row in records.collect() if row.error] == [
        "the last record is cut off"
    ]
    actual = resolve_revisits(records).select("record_id", "payload")
    assert to_multiset(actual) == to_multiset(
        (record_id, body) for record_id in ("one", "two", "three")
    )
