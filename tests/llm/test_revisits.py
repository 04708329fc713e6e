"""Test WARC parsing and revisit resolution. All records are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, lit

from pricepact.llm.revisits import canonicalize_url, resolve_revisits
from pricepact.llm.warc import parse_records, read_records
from tests.llm.corpus import by_id, table
from tests.support import rows_of

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def make_warc_record(
    warc_type, record_id, url, hour, status, headers=(), body=b"", fields=()
) -> bytes:
    http_header = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""])
    block = http_header.encode() + body if status else b""
    timestamp = datetime(2024, 1, 1) + timedelta(hours=hour)
    warc_header = [
        "WARC/1.1",
        *fields,
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
    ]
    warc_header += [f"WARC-Target-URI: {url}", f"WARC-Date: {timestamp.isoformat()}Z"]
    return (
        "\r\n".join([*warc_header, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
    )


def make_response(
    record_id, url, hour, *headers, status=200, body=b"page", fields=()
) -> bytes:
    return make_warc_record(
        "response", record_id, url, hour, status, headers, body, fields
    )


def make_revisit(record_id, url, hour, *headers, status=304, fields=()) -> bytes:
    return make_warc_record(
        "revisit", record_id, url, hour, status, headers, fields=(*fields, NOT_MODIFIED)
    )


def parse_and_resolve(spark, records):
    raw_df = table(spark, [(record,) for record in records], "record binary")
    return resolve_revisits(
        parse_records(raw_df).withColumns({"url": lit(1), "row": lit(2)})
    )


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://me@Example.COM:80?b=2&utm_source=x&a=1#top>": "http://example.com/?a=1&b=2",
        "https://example.com:443/A/b/?": "https://example.com/A/b/",
        "https://example.com:80/@x": "https://example.com:80/@x",
        "/relative": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert (
        dict(rows_of(urls_df.select("url", canonicalize_url(col("url"))))) == expected
    )


def test_etag_and_last_modified_determine_outcome(spark):
    date = "Last-Modified: Monday"
    other_date = "Last-Modified: Tuesday"
    cases = [
        (['ETag: "a"', date], ['etag: "a"', other_date], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "mismatch"),
        (['ETag: "a"', date], ['ETag: "b"', date], "mismatch"),
        (['ETag: "a"', date], [date], "resolved"),
        ([date], [other_date], "mismatch"),
        (['ETag: "a"'], [date], "unverified"),
        ([], [], "resolved"),
    ]
    records = [
        make_revisit("empty", "http://h/0", 2, status=None, fields=['WARC-Etag: "a"'])
    ]
    for n, (original_headers, revisit_headers, _) in enumerate(cases):
        records.append(make_response("r", f"http://h/{n}", 1, *original_headers))
        records.append(make_revisit(n, f"HTTP://H/{n}", 2, *revisit_headers))
    outcomes = [outcome for *_, outcome in cases] + ["resolved"]
    actual = rows_of(
        parse_and_resolve(spark, records), "record_id", "outcome", "payload"
    )
    assert [row[1:] for row in sorted(actual)] == [
        (outcome, b"page" if outcome == "resolved" else None) for outcome in outcomes
    ]


def test_revisit_resolves_to_latest_prior_complete_response(spark, no_broadcasts):
    rng = random.Random(0)
    urls = [f"http://h/{page}" for page in "aaabc"]
    captures = [(f"{n:03}", rng.choice(urls), rng.randrange(300)) for n in range(500)]
    complete = captures[:40]
    failed = captures[40:70]
    truncated = captures[70:100]
    revisits = captures[100:]
    complete.append(("tie", *complete[0][1:]))
    records = [make_response(*row) for row in complete * 2] + [
        make_response(*row, status=404) for row in failed
    ]
    records += [
        make_response(*row, fields=["WARC-Truncated: length"]) for row in truncated
    ]
    records += [make_revisit(*row) for row in revisits]
    expected = {
        record_id: max(
            (row[::-1] for row in complete if row[1] == url and row[2] < hour),
            default=[None],
        )[-1]
        for record_id, url, hour in revisits
    }
    assert rows_of(
        parse_and_resolve(spark, records), "record_id", "original_id"
    ) == rows_of(table(spark, expected.items(), "name string, original string"))


def test_reads_archives_and_merges_allowed_headers(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.1\r\n" + b"x" * 5_000_000
    original_headers = [
        "Content-Length: 9",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old,\r\n folded",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 5",
    ]
    members = [
        make_response("first", "http://h", 1, *original_headers, body=body),
        make_response("x", "http://i", 1),
    ]
    compressed = b"".join(gzip.compress(member + b"\r\n\r\n") for member in members)
    (tmp_path / "a.warc.gz").write_bytes(compressed)
    (tmp_path / "b.warc").write_bytes(
        make_revisit("again", "http://h/", 99, *revisit_headers) + b"\r\n\r\n"
    )
    actual = by_id(
        resolve_revisits(parse_records(read_records(spark, str(tmp_path)))), "record_id"
    )
    assert actual["again"]["payload"] == body
    assert [
        f"{header['name']}: {header['value']}" for header in actual["again"]["headers"]
    ] == [
        "Content-Length: 9",
        "Server: old, folded",
        "set-cookie: c",
        "Age: 5",
    ]


def test_handles_malformed_and_unsupported_records(spark):
    undated = make_revisit("undated", "http://h", 5, fields=["WARC-Date: never"])
    digest = make_revisit(
        "other", "http://h", 5, fields=["WARC-Profile: identical-payload-digest"]
    )
    records = [
        None,
        b"",
        b"\xff\xfe",
        make_response("r", "http://h", 1),
        undated,
        undated,
        digest,
    ]
    records += [make_response("r", "nowhere", 1), make_revisit("lost", "nowhere", 5)]
    assert rows_of(parse_and_resolve(spark, records), "record_id", "outcome") == [
        (record_id, "no_original") for record_id in ("lost", "undated", "undated")
    ]
    assert parse_and_resolve(spark, []).isEmpty()


def test_normalizes_percent_encoding_and_dot_segments(spark):
    paths = {
        "/%7euser/%41%2fb%c3%a9?q=%7A%26": "/~user/A%2Fb%C3%A9?q=z%26",
        "/100%/%zz/%2541/%40%5b%60%7b": "/100%/%zz/%2541/%40%5B%60%7B",
        "/a/./b/../c": "/a/c",
        "/a/b/%2e%2E": "/a/",
        "/../../a//.well/..b/.": "/a//.well/..b/",
        "/a?next=/b/../c": "/a?next=/b/../c",
    }
    rows = [(path, f"http://a.example{path}") for path in paths]
    urls_df = table(spark, rows, "path string, url string")
    actual = dict(rows_of(urls_df.select("path", canonicalize_url(col("url")))))
    assert actual == {
        raw_path: f"http://a.example{path}" for raw_path, path in paths.items()
    }


def test_recovers_records_from_truncated_archives(spark, tmp_path):
    # Simulate corruption: a truncated gzip stream and a Content-Length far beyond the file size.
    random_body = random.Random(0).randbytes(50_000)
    members = [
        make_response("whole", "http://h", 1),
        make_response("cut", "http://h", 2, body=random_body),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(map(gzip.compress, members))[:-20_000]
    )
    bad_length_record = make_response("vast", "http://h", 3).replace(
        b"Length: ", b"Length: 999999999999"
    )
    (tmp_path / "b.warc").write_bytes(
        make_revisit("again", "http://h", 4) + bad_length_record
    )
    records_df = parse_records(read_records(spark, str(tmp_path)))
    assert rows_of(records_df.filter("truncated"), "record_id") == [("cut",), ("vast",)]
    assert rows_of(resolve_revisits(records_df), "original_id", "payload") == [
        ("whole", b"page")
    ]
