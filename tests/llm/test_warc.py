"""Archives round-trip every payload and refer to equal ones."""

from __future__ import annotations

import gzip
import hashlib
from collections import defaultdict
from pathlib import Path

from regiograph.llm.warc import page_archives, read_archives, write_archives


def plain(pages):
    groups = defaultdict(list)
    for page_id, html in pages:
        groups[html or ""].append(page_id)
    out = []
    for page_id, html in pages:
        body, first = (html or "").encode(), min(groups[html or ""])
        again = len(body) >= 100 and page_id != first
        out.append((page_id, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None))
    return sorted(out)


def test_pages_match_plain_digests(spark, data_root):
    for size in ("sf0.001", "odd"):
        pages = [tuple(r) for r in spark.read.parquet(f"{data_root}/{size}/pages.parquet").select("page_id", "html").collect()]
        assert sorted(map(tuple, page_archives(spark, f"{data_root}/{size}").collect())) == plain(pages)


def test_chunks_join_to_the_payload(spark, scratch_dir):
    pages = [(1, "http://a b/\n", "é" * 5000), (2, None, "é" * 5000), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n"), (6, "u", "short"), (7, "u", "short")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, chunk_no string")
    archives = write_archives(df, f"{scratch_dir}/archives", chunk_bytes=999)
    rows = sorted(read_archives(archives, chunk_bytes=777).collect(), key=lambda r: (r.record_id, r.chunk_no))
    for page_id, _, html in pages:
        own, body = [r for r in rows if r.record_id == str(page_id)], (html or "").encode()
        if page_id == 2:
            assert [(r.record_type, r.refers_to, r.stated_bytes, bytes(r.chunk)) for r in own] == [("revisit", "1", 10000, b"")]
            continue
        assert b"".join(bytes(r.chunk) for r in own) == body
        assert [r.chunk_no for r in own] == list(range(len(own))) and [r.last for r in own] == [False] * (len(own) - 1) + [True]
        for i, r in enumerate(own):
            assert r.digest_so_far == hashlib.sha256(body[:777 * (i + 1)]).hexdigest()
        assert own[-1].digest_so_far == own[-1].stated_digest and own[-1].bytes_so_far == len(body)
    assert {r.url for r in rows if r.record_id == "1"} == {"http://a%20b/%0A"}
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in Path(scratch_dir, "archives").iterdir())
    assert whole.count(b"WARC-Record-ID") == len(pages)


def test_no_pages(spark, scratch_dir):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(df, scratch_dir)).count() == 0


def test_archives_of_other_writers(spark, scratch_dir):
    """Made-up records: other ids, no digest, no HTTP length, and one without a payload."""
    def record(kind, content, body, *more):
        head = [f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:6c1e-%s>" % kind, f"Content-Type: {content}", f"content-length:{len(body)}", *more]
        return gzip.compress("\r\n".join(["WARC/1.0", *head, "", ""]).encode() + body + b"\r\n\r\n")

    body = b"<p>\r\n\r\n</p>" + b"x" * 3_000_000
    path = Path(scratch_dir, "other.warc.gz")
    path.write_bytes(record("warcinfo", "application/warc-fields", b"software: made up\r\n") + record("request", "application/http", b"GET / HTTP/1.1\r\n\r\n")
                     + record("response", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body, "WARC-Target-URI: http://a/")
                     + record("revisit", "application/http; msgtype=response", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <urn:uuid:6c1e-response>"))
    rows = read_archives(spark.createDataFrame([(str(path),)], "archive string")).orderBy("record_id", "chunk_no").collect()
    assert b"".join(bytes(r.chunk) for r in rows if r.record_type == "response") == body
    last = [r for r in rows if r.last]
    assert [(r.record_id, r.refers_to, r.stated_digest, r.bytes_so_far) for r in last] == [
        ("urn:uuid:6c1e-response", None, None, len(body)), ("urn:uuid:6c1e-revisit", "urn:uuid:6c1e-response", None, 0)]
    assert last[0].digest_so_far == hashlib.sha256(body).hexdigest()
