"""WARC archives: written as text files by Spark, read by a data source of their own.

The writer stores every payload once. Of records with equal payloads, the one
with the largest id is a ``response``, and the others are ``revisit`` records
that refer to it and hold headers only.

The reader makes one partition of each file, or of a few small ones. It parses
the headers of a record first. Filters on its header columns are pushed down,
and the payload of a record that they reject, or that is not asked for, is
skipped without being decoded.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull

HEADER_COLUMNS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", http_length long, payload binary"
PARTITION_BYTES = 16 << 20
BATCH_BYTES = 16 << 20


def base32(digits: Column | str) -> Column:
    """A column of 40 hexadecimal digits, such as SHA-1 gives, in upper-case base32, as WARC headers have it."""
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, 1 + k, 5), 16, 32), 4, "0") for k in range(0, 40, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(
    pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
    fetched: Column | None = None, least_revisit_bytes: int = 0,
) -> None:
    """Write one record per page to gzip-compressed WARC files in the folder ``path``.

    Payloads shorter than ``least_revisit_bytes`` are always stored in full. A
    NULL page is an empty one. ``fetched`` is the time of capture, by default
    that of writing. ``id`` must be a unique integer; other columns are ignored.
    """
    fetched = F.coalesce(fetched, F.current_timestamp()) if fetched is not None else F.current_timestamp()
    pages = pages.select(
        F.col(id).cast("long").alias("id"), F.col(url).alias("url"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"),
        F.date_format(fetched, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    # Only ids and digests are shuffled to find equal payloads, and each payload once to meet its verdict.
    pages = pages.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    digests = pages.select("id", "digest", "size")
    stored = digests.where(F.col("size") >= least_revisit_bytes).groupBy("digest", "size") \
        .agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(stored, ["digest", "size"]).where("id < stored").select("id", "stored")

    pages = pages.join(revisits, "id", "left")
    is_revisit = F.col("stored").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    # Characters that would end a header line are percent-encoded.
    uri = F.regexp_replace(F.regexp_replace(F.col("url"), "\r", "%0D"), "\n", "%0A")
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", record_uri(F.col("id"))),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Date", F.col("date")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32("digest"))),
        F.when(is_revisit, F.concat(
            line("WARC-Refers-To", record_uri(F.col("stored"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("size"))),
        F.lit("\r\n"))
    record = F.concat(headers, http, F.when(is_revisit, "").otherwise(F.col("payload").cast("string")))
    pages.select(record).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def record_uri(id: Column) -> Column:
    """The record id that stands for an integer id."""
    return F.concat(F.lit("<urn:record:"), id, F.lit(">"))


def id_of(uri: Column | str) -> Column:
    """The integer id in a record id that the writer made."""
    return F.regexp_extract(uri, r"^<urn:record:(-?\d+)>$", 1).try_cast("long")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: one row for each record of the WARC files in a folder.

    Files may be plain or compressed with gzip. The path is local or one that
    Arrow's file systems open, such as hdfs or s3. With ``.option("payload",
    "false")`` payloads are NULL and never decoded.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


class Files(InputPartition):
    """Some files that one task reads."""

    def __init__(self, paths: list[str]):
        super().__init__(paths)


class WarcReader(DataSourceReader):
    """Plans the files and reads records whose headers pass the filters."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.allowed: list[tuple[str, set]] = []  # header column, values that pass

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADER_COLUMNS and isinstance(f, (EqualTo, EqualNullSafe)):
                self.allowed.append((column, {f.value}))
            elif column in HEADER_COLUMNS and isinstance(f, In):
                self.allowed.append((column, set(f.value)))
            elif not (column == "record_type" and isinstance(f, IsNotNull)):  # every record has a type
                yield f

    def partitions(self) -> list[InputPartition]:
        store, root = _store(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and not re.match(r"[._]", f.base_name))
        planned, room = [], 0
        for path, size in files:
            if size > room:
                planned.append([])
                room = PARTITION_BYTES
            planned[-1].append(path)
            room -= size
        return [Files(paths) for paths in planned] or [Files([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        store, _ = _store(self.path)
        rows, size = [], 0
        for path in partition.value:
            with store.open_input_stream(path, compression=None) as file:
                for row in records(file, self._passes, self.payload):
                    rows.append(row)
                    size += 500 + len(row[-1] or b"")
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    def _passes(self, headers: dict[str, str]) -> bool:
        return all(headers.get(HEADER_COLUMNS[c].lower()) in values for c, values in self.allowed)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    plain = re.sub(r"^file:/*", "/", path)
    return (fs.LocalFileSystem(), plain) if plain.startswith("/") else fs.FileSystem.from_uri(path)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [*[pa.string()] * len(HEADER_COLUMNS), pa.int64(), pa.binary()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [*HEADER_COLUMNS, "http_length", "payload"])


class Unpacked:
    """A buffered stream of bytes that may be compressed as one or more gzip members."""

    def __init__(self, file: BinaryIO):
        self.file, self.buffer = file, bytearray()
        start = file.read(2)
        self.inflate = zlib.decompressobj(31) if start == b"\x1f\x8b" else None
        self._take(start)

    def _take(self, data: bytes) -> None:
        while self.inflate and data:
            self.buffer += self.inflate.decompress(data)
            data = self.inflate.unused_data
            if self.inflate.eof:
                self.inflate = zlib.decompressobj(31)
        self.buffer += data

    def _more(self) -> bool:
        data = self.file.read(1 << 20)
        self._take(data)
        return bool(data)

    def until(self, end: bytes) -> bytes | None:
        """What comes before the next ``end``, which is passed over; None at the end of the stream."""
        start = 0
        while (at := self.buffer.find(end, start)) < 0:
            start = max(0, len(self.buffer) - len(end) + 1)
            if not self._more():
                return None
        found = bytes(self.buffer[:at])
        del self.buffer[: at + len(end)]
        return found

    def take(self, size: int) -> bytes:
        """The next ``size`` bytes."""
        while len(self.buffer) < size and self._more():
            pass
        if len(self.buffer) < size:
            raise ValueError("a WARC record ends early")
        found = bytes(self.buffer[:size])
        del self.buffer[:size]
        return found

    def skip(self, size: int) -> None:
        """Pass over ``size`` bytes without keeping them."""
        while size > 0:
            step = min(size, len(self.buffer)) or (0 if self._more() else size)
            del self.buffer[:step]
            size -= step


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def records(file: BinaryIO, passes: Callable[[dict[str, str]], bool], payload: bool) -> Iterator[tuple]:
    """The rows of a WARC file whose headers pass; bodies of other records are skipped."""
    stream = Unpacked(file)
    while (lines := stream.until(b"\r\n\r\n")) is not None:
        headers = _headers(lines.lstrip(b"\r\n"))
        rest = int(headers["content-length"])
        if not passes(headers):
            stream.skip(rest + 4)
            continue
        body = length = None
        if headers.get("content-type", "").startswith("application/http"):
            http = stream.until(b"\r\n\r\n")
            rest -= len(http) + 4
            length = _headers(http).get("content-length")
        if payload and headers["warc-type"] != "revisit":
            body = stream.take(rest)
            rest = 0
        stream.skip(rest + 4)
        yield (*(headers.get(h.lower()) for h in HEADER_COLUMNS.values()), int(length) if length else None, body)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the WARC files in a folder, with filters on headers pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
