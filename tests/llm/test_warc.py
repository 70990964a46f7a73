import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, warc


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def expected(pages, least=0):
    payloads = {k: (html or "").encode() for k, html in pages.items()}
    last = {}
    for key, data in sorted(payloads.items()):
        last[data] = key
    for key, data in payloads.items():
        stored = last[data] if len(data) >= least else key
        yield key, len(data), digest(data), "response" if stored == key else "revisit", None if stored == key else stored


def test_archive_of_all_pages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = sorted(jobs.web_archive(spark, folder).collect())
    assert [tuple(r) for r in got] == sorted(expected(pages))


def test_odd_pages_and_filters(spark, workdir):
    pages = {1: "", 2: None, 3: "a\r\n\r\nWARC/1.1\r\n\r\nb", 4: "é" * 70_000, 5: "é" * 70_000, -6: "x", 7: "x"}
    rows = [(k, None if k == 1 else f"http://a.example/{k}\nx", html) for k, html in pages.items()]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as stored", "2 as size")
    warc.write_warc(frame, f"{workdir}/a", least_revisit_bytes=1)
    got = warc.read_warc(spark, f"{workdir}/a").select("*", warc.id_of("record_id").alias("id"))
    rows = {r.id: r for r in got.collect()}
    for key, size, sha, kind, stored in expected(pages, least=1):
        r = rows[key]
        assert (r.http_length, r.payload_digest, r.record_type) == (size, f"sha1:{sha}", kind)
        assert r.refers_to == (stored and f"<urn:record:{stored}>")
        assert r.payload == (None if stored else (pages[key] or "").encode())
        assert r.target_uri == (None if key == 1 else f"http://a.example/{key}%0Ax")
    revisits = got.where((F.col("record_type") == "revisit") & F.col("target_uri").isin("http://a.example/4%0Ax"))
    assert [r.id for r in revisits.collect()] == [4]
    assert warc.read_warc(spark, f"{workdir}/a", payload=False).where("payload is null").count() == len(pages)
    warc.write_warc(frame.where("false"), f"{workdir}/b")
    assert warc.read_warc(spark, f"{workdir}/b").collect() == []


def test_payloads_of_rejected_records_are_skipped():
    part = lambda kind, body: (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n")
    parts = [part("request", b"GET / HTTP/1.1\r\n\r\n"), part("resource", b"\r\n\r\nabc"), part("metadata", b"")]
    wanted = lambda headers: headers["warc-type"] != "request"
    for data in (b"".join(parts), gzip.compress(b"".join(parts)), b"".join(map(gzip.compress, parts))):
        found = list(warc.records(io.BytesIO(data), wanted, True))
        assert [(r[0], r[-1]) for r in found] == [("resource", b"\r\n\r\nabc"), ("metadata", b"")]
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(parts[1][:-8]), wanted, True))
